"""Exports to external systems: JSON Lines files and document stores."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as JSON Lines, including null fields."""
    lines = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    lines.write.text(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a JSON Lines folder, failing on malformed records instead of returning null rows."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)


@dataclass(frozen=True)
class DocumentCollection:
    """A collection in any store with a Spark connector, configured by format and options."""

    format: str
    options: Mapping[str, str]
    schema: str

    def append(self, documents: DataFrame) -> None:
        """Append one document per row, keeping existing documents."""
        fields = StructType.fromDDL(self.schema).fieldNames()
        writer = (
            documents.select(*fields).write.format(self.format).options(**self.options)
        )
        writer.mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format(self.format)
            .options(**self.options)
            .schema(self.schema)
            .load()
        )
