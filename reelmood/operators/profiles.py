"""Build genre and film profiles: the entities their reviews mention, with sentiment statistics.

Weights are always computed from all facts. The salience filter is applied afterwards, since
filtering first would change each entity's document frequency across genres.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmood.functions.statistics import (
    SALIENCE_THRESHOLD,
    score_desc,
    smoothed_idf,
    is_salient,
)
from reelmood.operators.facts import (
    join_labels,
    explode_mentions,
    prepare_profile_facts,
    trim_entities,
    filter_facts_with_genre,
)
from reelmood.operators.ordering import top_k
from reelmood.operators.stats import entity_stats
from reelmood.operators.weights import (
    collect_corpus_totals,
    with_tfidf,
    with_weight_and_index,
)
from reelmood.schemas import BAG_KEY, CORPUS, ENTRY_KEY
from reelmood.scratch import Measured, materialize, materialize_with_size


def compute_profile_stats(
    facts: DataFrame,
    by: Sequence[str] = CORPUS,
    histogram: bool = False,
    threshold: float = SALIENCE_THRESHOLD,
) -> DataFrame:
    """Compute statistics per genre and trimmed entity, flagging profile entries as `salient`.

    Non-salient groups are needed only for their counts, so their histograms are set to null.
    """
    stats = entity_stats(
        prepare_profile_facts(facts), [*by, "genre", "entity"], histogram
    )
    stats = stats.withColumn("salient", is_salient(threshold=threshold))
    if histogram:
        stats = stats.withColumn(
            "sent_hist", F.when(F.col("salient"), F.col("sent_hist"))
        )
    return stats


def build_salient_entries(facts: DataFrame, histogram: bool = False) -> DataFrame:
    """Build unweighted profile entries for callers that only compare sentiment."""
    return (
        compute_profile_stats(facts, histogram=histogram)
        .filter("salient")
        .drop("salient")
    )


def build_weighted_entries(
    facts: DataFrame, by: Sequence[str] = CORPUS, histogram: bool = False
) -> DataFrame:
    """Build profile entries with `tfidf`, skipping the sort that a vocabulary index requires."""
    stats = compute_profile_stats(facts, by, histogram)
    return (
        with_tfidf(stats, by, count="num_sents").filter("salient").drop("df", "salient")
    )


def build_genre_profiles(
    stats: DataFrame, corpora: list[Row] | None = None
) -> DataFrame:
    """Build the published profiles from stored `compute_profile_stats` output.

    Returns the salient rows with their TF-IDF weight and vocabulary index.
    """
    entries = with_weight_and_index(stats, "num_sents", corpora).filter("salient")
    return entries.select(
        *ENTRY_KEY, "tfidf", "vocab_index", "avg_sent", "std_sent", "sent_hist"
    )


def mean_profiles(facts: DataFrame) -> DataFrame:
    """Build legacy profiles: every untrimmed entity with its weight, index and mean `sentiment`."""
    stats = materialize(entity_stats(filter_facts_with_genre(facts)).drop("std_sent"))
    return with_weight_and_index(stats, "num_sents").select(
        *ENTRY_KEY, "tfidf", "vocab_index", F.col("avg_sent").alias("sentiment")
    )


def top_entries_by_weight(
    entries: DataFrame, k: int, profile_key: Sequence[str] = BAG_KEY
) -> DataFrame:
    """Return each profile's top `k` entries by TF-IDF, with their `rank`."""
    return top_k(entries, profile_key, [score_desc("tfidf"), "entity"], k)


def collect_row_counts(stats: DataFrame) -> list[Row]:
    """Collect per-corpus counts of genres, facts, aggregated rows and salient entries."""
    n_facts = F.sum("num_sents")
    n_entries = F.count_if("salient")
    return collect_corpus_totals(
        stats, n_facts.alias("n_facts"), n_entries.alias("n_entries")
    )


def count_rows_per_stage(facts: DataFrame) -> DataFrame:
    """Count each genre's rows after every stage from facts to weighted profile entries."""
    spellings = filter_facts_with_genre(facts).groupBy(*ENTRY_KEY)
    spellings = spellings.agg(
        F.count("*").alias("n"), F.sum("sentiment").alias("total")
    )
    stats = (
        trim_entities(spellings)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum("n").alias("tf"),
            F.count("*").alias("n_spellings"),
            is_salient(F.sum("total") / F.sum("n")).alias("salient"),
        )
    )
    stage_counts = {
        "facts": F.sum("tf"),
        "mean_profile": F.sum("n_spellings"),
        "entity_stats": F.count("*"),
        "full_profile": F.count_if("salient"),
        "weighted": F.count_if(F.col("salient") & (F.col("tfidf") > 0)),
    }
    return (
        with_tfidf(stats)
        .groupBy(*BAG_KEY)
        .agg(*(n_rows.alias(stage) for stage, n_rows in stage_counts.items()))
        .unpivot(list(BAG_KEY), list(stage_counts), "stage", "n_rows")
    )


def compute_film_stats(reviews: DataFrame, labels: DataFrame) -> Measured:
    """Compute statistics per film and trimmed entity across all corpora."""
    film_reviews = join_labels(reviews, labels.filter(F.col("film_id").isNotNull()))
    mentions = trim_entities(
        explode_mentions(film_reviews.select("film_id", "mentions"))
    )
    return materialize_with_size(entity_stats(mentions, ["film_id", "entity"]))


def compute_film_idf(stats: Measured) -> DataFrame:
    """Return a join-ready table of each entity's `df` and `idf`, treating films as documents.

    Unlike genres, films are unbounded in number, so they are counted with an aggregation rather
    than a window.
    """
    n_films = F.lit(stats.frame.select("film_id").distinct().count())
    idf = smoothed_idf(n_films, F.count("*")).alias("idf")
    entities = stats.frame.groupBy("entity").agg(F.count("*").alias("df"), idf)
    return stats.reduced_to(entities).for_join()


def film_profiles(reviews: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Return each film's top `k` salient entities by TF-IDF."""
    stats = compute_film_stats(reviews, labels)
    entries = stats.frame.filter(is_salient()).join(compute_film_idf(stats), "entity")
    weighted = entries.withColumn("tfidf", F.col("num_sents") * F.col("idf"))
    return top_entries_by_weight(weighted, k, ["film_id"]).select(
        "film_id", "entity", "rank", "num_sents", "tfidf", "avg_sent", "std_sent"
    )
