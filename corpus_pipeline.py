"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the `documents` schema. The script takes an input directory and a new output directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.jaccard import drop_near_duplicates
from reelmood.llm.queries import (
    build_training_mix,
    with_language_predictions,
    with_tokenizer_round_trip,
)
from reelmood.llm.substrings import remove_duplicate_passages
from reelmood.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from reelmood.scratch import materialize_scoped
from reelmood.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no close language match, and impute null `lang` values.

    Languages are learned from the labelled documents; if there are none, all rows are dropped.
    """
    accepted_df = with_language_predictions(docs).filter(~F.col("rejected"))
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents this empties."""
    was_modified = F.col("n_removed") > 0
    deduped_df = remove_duplicate_passages(docs).filter(
        ~was_modified | (F.col("text") != "")
    )
    n_chars = F.when(was_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the training mix weights. Upsampling produces duplicate rows."""
    return build_training_mix(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 hashes of the ids and the decoded text."""
    return with_tokenizer_round_trip(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir)).frame
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the tokenized corpus")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
