"""Corpus tables, each stored as `<name>.parquet` in the data directory.

- `documents`: doc_id, text, lang, source and n_chars.
- `labels`: doc_id and quality (0 or 1), for a subset of the documents.
- `pages`: page_id, url and html.
- `embeddings`: vec_id and embedding (a numeric array).
"""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using the schema of its Parquet files, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
