"""Shared helpers that load and prepare query inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.models.vocabulary import filter_train_split
from reelmood.operators.annotation import Annotator
from reelmood.operators.calls import make_replay_annotator
from reelmood.operators.facts import join_labels, to_facts
from reelmood.operators.labels import decode_labels
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.lexicon import Lexicon
from reelmood.operators.profiles import build_weighted_entries
from reelmood.operators.queries import query_mentions
from reelmood.operators.reviews import filter_numbered_files
from reelmood.sources.stages import filter_by_scope
from reelmood.sources.tables import read_table, repartition_small_scan


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived facts."""
    return read_table(spark, data_dir, "genre_mentions")


def read_training_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived facts of the training split."""
    return filter_train_split(facts(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode each review's film and genres."""
    return decode_labels(read_table(spark, data_dir, "label_rows"))


def read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files, repartitioning small scans so text processing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "review_files"), "file_path"
    )


def read_query_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mentions of all query texts, without lemmatization."""
    return query_mentions(read_table(spark, data_dir, "query_texts"))


def service(spark: SparkSession, data_dir: str) -> Annotator:
    """Build an annotator that replays the annotation service's call log."""
    return make_replay_annotator(read_table(spark, data_dir, "annotator_calls"))


def lexicon(spark: SparkSession, data_dir: str, key_col: str = "file_path") -> Lexicon:
    """Load the opinion lexicon for annotating texts keyed by `key_col`."""
    return Lexicon(read_table(spark, data_dir, "opinion_words"), key_col)


def build_lexicon_entries(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Build weighted profile entries from review files annotated with the lexicon."""
    files = filter_numbered_files(
        filter_by_scope(read_review_texts(spark, data_dir), split=split)
    )
    labelled_reviews = join_labels(files, labels(spark, data_dir))
    annotated_reviews = lexicon(spark, data_dir).with_mentions(labelled_reviews)
    return build_weighted_entries(to_facts(annotated_reviews))


def lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    """Build a lemmatizer from the noun tables."""
    table_names = ("noun_index", "noun_exceptions", "noun_rules")
    return Lemmatizer(*(read_table(spark, data_dir, name) for name in table_names))
