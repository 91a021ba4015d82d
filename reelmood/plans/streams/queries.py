"""Streaming jobs that process all data currently available in an input table."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.jobs.classification import train_bayes
from reelmood.jobs.matching import store_training_profiles
from reelmood.plans import inputs
from reelmood.scratch import create_scratch_folder
from reelmood.sources.tables import stream_table
from reelmood.streaming import annotation, profiling, queries


def stream_review_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate review files with the lexicon as they arrive."""
    files = stream_table(spark, data_dir, "review_files")
    lexicon = inputs.lexicon(spark, data_dir)
    return annotation.annotate_reviews(
        files, lexicon, create_scratch_folder(spark)
    ).run()


def stream_latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each file's latest successful annotation, handling duplicate and late log rows.

    The latest call is the one with the highest call id, so a late-arriving older call never
    overwrites it.
    """
    calls = stream_table(spark, data_dir, "annotator_calls")
    return annotation.track_latest_answers(calls, create_scratch_folder(spark)).run()


def stream_annotator_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the annotation service's calls, failures and late log rows per hour.

    Each call is counted once, in the UTC hour in which it was made. A call is late if it was logged
    more than an hour after it was made.
    """
    calls = stream_table(spark, data_dir, "annotator_calls")
    return annotation.watch_health(calls, create_scratch_folder(spark)).run()


def stream_genre_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the facts of annotated reviews as the reviews arrive.

    Reviews without a label are quarantined.
    """
    reviews = stream_table(spark, data_dir, "annotated_reviews")
    labels = inputs.labels(spark, data_dir)
    return profiling.append_facts(reviews, labels, create_scratch_folder(spark)).run()


def stream_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain profile statistics, adding and removing entries as new facts change their means.

    Weights are omitted because any new fact can change the weights of entries in all genres.
    """
    facts = stream_table(spark, data_dir, "genre_mentions")
    return profiling.maintain_profiles(facts, create_scratch_folder(spark)).run()


def stream_query_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each query's best-matching stored profile as its texts arrive, in any order."""
    output_dir = create_scratch_folder(spark)
    profiles = store_training_profiles(inputs.facts(spark, data_dir), output_dir)
    texts = stream_table(spark, data_dir, "query_texts")
    return queries.track_best_matches(texts, profiles, output_dir).run()


def stream_text_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming text's most likely genre with a saved Naive Bayes model.

    Returns one row per text and orientation. Texts are classified individually, not grouped by
    query.
    """
    output_dir = create_scratch_folder(spark)
    model = train_bayes(inputs.facts(spark, data_dir), output_dir)
    return queries.label_texts(
        stream_table(spark, data_dir, "query_texts"), model, output_dir
    ).run()
