"""Directory-based storage for a model's artifacts."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmood.scratch import Measured, read_with_size
from reelmood.sources.filesystem import FileSystem


class ModelFolder:
    """Parquet tables plus a manifest, written last so that a partial save is never loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.settings, self._schemas = {}, {}
        self._files = FileSystem(spark, path)
        self._manifest = f"{path}/model.json"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ModelFolder":
        """Open a saved model, raising `FileNotFoundError` if it is missing or incomplete."""
        folder = cls(spark, path)
        manifest_json = folder._files.read_text(folder._manifest)
        if not manifest_json:
            raise FileNotFoundError(f"no completely saved model in {path}")
        manifest = json.loads(manifest_json)
        folder.settings, folder._schemas = manifest["settings"], manifest["schemas"]
        return folder

    @contextmanager
    def saving(self, **settings: object) -> Iterator["ModelFolder"]:
        """Overwrite any previous save with the artifacts written inside the `with` block."""
        self._files.write_text(self._manifest, "")
        yield self
        self.settings = settings
        manifest = {"settings": settings, "schemas": self._schemas}
        self._files.write_text(self._manifest, json.dumps(manifest))

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self._schemas[name] = df.schema.jsonValue()

    def read(self, name: str) -> Measured:
        schema = StructType.fromJson(self._schemas[name])
        return read_with_size(self.spark, f"{self.path}/{name}", schema)
