"""Load label files and ad hoc query texts into the input table schemas."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.schemas import INPUT_TABLES


def read_label_files(
    spark: SparkSession, files: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Read tab-separated label files, given as (split, orientation, path), as raw lines.

    Each corpus has one file. `line_offset` increases monotonically within a file: it is the start
    offset of the block that a task read plus the line's index within that block.
    """
    block_window = Window.partitionBy("block_start").orderBy("arrival")

    def read_file(split: str, orientation: str, path: str) -> DataFrame:
        lines_df = spark.read.text(path).select(
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("arrival"),
            "value",
        )
        return lines_df.select(
            (F.col("block_start") + F.row_number().over(block_window) - 1).alias(
                "line_offset"
            ),
            F.lit(split).alias("split"),
            F.lit(orientation).alias("orientation"),
            F.col("value").alias("raw_line"),
        )

    return reduce(DataFrame.unionByName, (read_file(*file_spec) for file_spec in files))


def queries_from_texts(
    spark: SparkSession, queries: Sequence[str | Sequence[str]]
) -> DataFrame:
    """Build an unannotated `query_texts` table from in-memory texts.

    Each element is one query: a single text, or several texts to be combined. IDs start at 1.
    """
    query_text_pairs = [
        (query_id, text)
        for query_id, texts in enumerate(queries, start=1)
        for text in ([texts] if isinstance(texts, str) else texts)
    ]
    now = datetime.now(UTC)
    rows = [
        (text_id, query_id, now, text, None)
        for text_id, (query_id, text) in enumerate(query_text_pairs, start=1)
    ]
    return spark.createDataFrame(rows, INPUT_TABLES["query_texts"])
