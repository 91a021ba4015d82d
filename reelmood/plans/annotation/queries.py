"""Entity and sentiment extraction for review files and submitted texts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.mentions import extract_mentions
from reelmood.jobs import extraction
from reelmood.operators import queries
from reelmood.operators.agreement import compare_annotations
from reelmood.operators.annotation import parse_successful_results
from reelmood.operators.calls import count_entity_names
from reelmood.operators.facts import explode_mentions
from reelmood.operators.model_annotator import Model, load_phrase_model, model_annotator
from reelmood.operators.stats import PAGE_SIZE
from reelmood.plans import inputs
from reelmood.schemas import REVIEW_KEY
from reelmood.scratch import create_scratch_folder
from reelmood.sources.tables import read_table
from reelmood.sources.workspace import Workspace


def extract_review_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: return each successfully annotated review file with cleaned, lemmatized mentions.

    Uses the first successful call within four attempts; files without one go to a failure log.
    Mentions keep their order and duplicates, and are not trimmed.
    """
    return extraction.extract_entities(
        read_table(spark, data_dir, "review_files"),
        inputs.service(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
        create_scratch_folder(spark),
    )


def annotate_with_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate reviews with the opinion lexicon, as a fallback for the annotation service.

    Returns one row per mention. Every word of five or more letters is a mention and takes the
    sentiment of its sentence. `pos` is the zero-based position of the mention within its file.
    """
    texts = inputs.read_review_texts(spark, data_dir).select("file_path", "body")
    return explode_mentions(
        inputs.lexicon(spark, data_dir).with_mentions(texts), position="pos"
    )


def annotate_with_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Model] = load_phrase_model,
    retry_delay: float = 0.0,
) -> DataFrame:
    """Annotate every review file with a Python model, returning its mentions or its last error.

    The default model runs locally in the Spark task, so it needs no delay between retries.
    """
    results = extraction.store_answers(
        inputs.read_review_texts(spark, data_dir),
        model_annotator(load_model, retry_delay=retry_delay),
        create_scratch_folder(spark),
    )
    mentions = F.when(
        F.col("entities").isNotNull(), extract_mentions("entities")
    ).alias("mentions")
    return results.select(
        "file_path", *REVIEW_KEY, "state", "attempts", "last_error", mentions
    )


def annotation_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files were annotated within four attempts, which failed, and which are pending.

    Returns one row per file. `extra_calls` counts calls made after it reached a terminal state.
    """
    return extraction.report_retries(
        read_table(spark, data_dir, "review_files"),
        read_table(spark, data_dir, "annotator_calls"),
        create_scratch_folder(spark),
    )


def resume_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an extraction and return only the newly added annotations.

    A numbered file is pending if its corpus has no stored row with its id. Only pending files are
    sent to the annotator.
    """
    return extraction.resume_extraction(
        read_table(spark, data_dir, "review_files"),
        read_table(spark, data_dir, "annotated_reviews"),
        inputs.service(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
        create_scratch_folder(spark),
    )


def upsert_annotated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert annotations from newer review files into the stored ones and return the result.

    If a review has several successfully annotated files, the most recently modified one is used.
    `action` is `kept`, `replaced` or `inserted`.
    """
    return extraction.upsert_annotations(
        read_table(spark, data_dir, "review_files"),
        read_table(spark, data_dir, "annotated_reviews"),
        inputs.service(spark, data_dir),
        inputs.lemmatizer(spark, data_dir),
        create_scratch_folder(spark),
    )


def incremental_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resume and upsert jobs and return their log of files that failed annotation.

    Returns one row per job and file. `effect` is the impact on the review: `covered` by another of
    its files, `stale` with its old annotation, or `missing`. Lemmatization is skipped because it
    does not affect the log.
    """
    output_dir = create_scratch_folder(spark)
    files = read_table(spark, data_dir, "review_files")
    existing_annotations = read_table(spark, data_dir, "annotated_reviews")
    for job in (extraction.resume_extraction, extraction.upsert_annotations):
        job(
            files,
            existing_annotations,
            inputs.service(spark, data_dir),
            None,
            output_dir,
        )
    return Workspace(spark, output_dir).incremental_failures.read()


def compare_annotators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the lexicon and the service on each successfully annotated file.

    Use this before replacing the service with the lexicon. Counts the union and intersection of
    their entities, and compares sentiment on the intersection. Neither side is lemmatized.
    """
    service_results = inputs.service(spark, data_dir)(
        read_table(spark, data_dir, "review_files")
    )
    lexicon_results = inputs.lexicon(spark, data_dir).with_mentions(
        inputs.read_review_texts(spark, data_dir)
    )
    return compare_annotations(
        parse_successful_results(service_results), lexicon_results
    )


def entity_lemma_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw entity name from the service to its cleaned form, lemma and mention count.

    Returns one row per distinct raw name, for validating the noun tables. `via` is `exception`,
    `rule` or `none`.
    """
    name_counts = count_entity_names(read_table(spark, data_dir, "annotator_calls"))
    lemma_trace = inputs.lemmatizer(spark, data_dir).trace(name_counts)
    return lemma_trace.select(
        "raw_name", "cleaned", "lemma", "via", "entity", "n_mentions"
    )


def annotate_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemmatized mentions of each query, numbered across all its texts.

    `pos` is zero-based, ordered by text id and then by position in the text. Entities are trimmed
    after the lemma lookup.
    """
    texts = read_table(spark, data_dir, "query_texts")
    mentions = queries.query_mentions(texts, inputs.lemmatizer(spark, data_dir))
    return queries.number_mentions(mentions)


def query_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query entity's count, mean, standard deviation and running pairwise average.

    Shows how far the order-dependent pairwise average, which the matchers use by default, differs
    from the arithmetic mean.
    """
    return queries.summarize_queries(inputs.read_query_mentions(spark, data_dir))


def query_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each query's classifier input: salient entities, their means and standard deviations.

    Returns one row per query with three sorted sets. Each set is deduplicated independently, so
    their positions may not align.
    """
    texts = read_table(spark, data_dir, "query_texts")
    stats = queries.compute_salient_query_stats(
        texts, inputs.lemmatizer(spark, data_dir)
    )
    return queries.build_feature_rows(stats)


def query_feature_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the `query_feature_rows` sets in pages of `page_size` values to bound row size."""
    texts = read_table(spark, data_dir, "query_texts")
    stats = queries.compute_salient_query_stats(
        texts, inputs.lemmatizer(spark, data_dir)
    )
    return queries.build_feature_pages(stats, page_size)
