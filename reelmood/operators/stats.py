"""Per-entity sentiment statistics and their per-genre listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmood.functions.arrays import collect_sorted
from reelmood.functions.histograms import (
    PROFILE_BINS,
    BinSpec,
    add_histograms,
    build_histogram,
    get_bin_index,
)
from reelmood.functions.statistics import is_salient, sample_stddev
from reelmood.operators.ordering import number_rows
from reelmood.schemas import BAG_KEY, CORPUS, ENTRY_KEY
from reelmood.scratch import materialize_with_size

PAGE_SIZE = 1000


def entity_stats(
    mentions: DataFrame, keys: Sequence[str] = ENTRY_KEY, histogram: bool = False
) -> DataFrame:
    """Compute `num_sents`, `avg_sent`, `std_sent` and optionally `sent_hist` for each group.

    All four have fixed-size state, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    sentiment = F.col("sentiment").cast("double")
    agg_exprs = [
        F.count("*").alias("num_sents"),
        F.avg(sentiment).alias("avg_sent"),
        sample_stddev(sentiment).alias("std_sent"),
    ]
    if histogram:
        mentions = mentions.withColumn("bin_no", get_bin_index("sentiment"))
        agg_exprs.append(build_histogram("bin_no").alias("sent_hist"))
    return mentions.groupBy(*keys).agg(*agg_exprs)


def compute_sentiment_histograms(
    mentions: DataFrame, keys: Sequence[str] = BAG_KEY, bins: BinSpec = PROFILE_BINS
) -> DataFrame:
    """Compute each group's `sent_hist` over `bins`, counting unbinned values in `n_outside`."""
    binned = mentions.withColumn("bin_no", get_bin_index("sentiment", bins))
    return binned.groupBy(*keys).agg(
        build_histogram("bin_no", bins).alias("sent_hist"),
        F.count_if(F.col("bin_no").isNull()).alias("n_outside"),
    )


def merge_stats(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Merge a batch's statistics into the stored statistics without rereading the facts.

    `action` records whether each group was kept, updated or inserted. Variances are combined with
    the parallel algorithm of Chan, Golub and LeVeque (1979), which avoids catastrophic
    cancellation.
    """

    def select_moments(stats: DataFrame, prefix: str) -> DataFrame:
        return stats.select(
            *keys,
            F.col("num_sents").alias(f"{prefix}_n"),
            F.col("avg_sent").alias(f"{prefix}_mean"),
            (F.pow("std_sent", 2) * (F.col("num_sents") - 1)).alias(
                f"{prefix}_squares"
            ),
            F.col("sent_hist").alias(f"{prefix}_hist"),
        )

    old_n = F.zeroifnull("old_n")
    new_n = F.zeroifnull("new_n")
    n = old_n + new_n
    delta = F.zeroifnull(F.col("new_mean") - F.col("old_mean"))
    within_sum_squares = F.zeroifnull("old_squares") + F.zeroifnull("new_squares")
    total_sum_squares = within_sum_squares + delta * delta * old_n * new_n / n
    action = (
        F.when(new_n == 0, "kept").when(old_n == 0, "inserted").otherwise("updated")
    )
    joined = select_moments(stored, "old").join(
        select_moments(batch, "new"), list(keys), "full"
    )
    return joined.select(
        *keys,
        n.alias("num_sents"),
        (F.coalesce("old_mean", "new_mean") + delta * new_n / n).alias("avg_sent"),
        F.sqrt(total_sum_squares / F.greatest(n - 1, F.lit(1))).alias("std_sent"),
        add_histograms("old_hist", "new_hist").alias("sent_hist"),
        action.alias("action"),
    )


def build_stats_report(stats: DataFrame) -> DataFrame:
    """Flag the salient groups and number each corpus's rows by genre and entity, descending."""
    flagged = materialize_with_size(stats.withColumn("salient", is_salient()))
    order = [F.desc("genre"), F.desc("entity")]
    return number_rows(flagged.frame, CORPUS, order, "row_no", row_bound=flagged.n_rows)


def value_counts(
    facts: DataFrame,
    column: str,
    list_col: str,
    total_col: str,
    page_size: int | None = None,
) -> DataFrame:
    """Collect the distinct values of `column` and their counts `n` into one row per genre or page.

    Values are counted before they are collected, but without `page_size` a row still grows with
    the number of distinct values in its genre. No other job depends on these unbounded rows.
    """
    counts = facts.groupBy(*BAG_KEY, column).agg(F.count("*").alias("n"))
    return _group_by_genre_page(counts, column, page_size).agg(
        collect_sorted(column, "n").alias(list_col), F.sum("n").alias(total_col)
    )


def genre_bags(facts: DataFrame) -> DataFrame:
    """Return each genre's entity counts and total number of mentions."""
    return value_counts(facts, "entity", "entities", "entity_count")


def genre_sentiments(facts: DataFrame) -> DataFrame:
    """Return each genre's exact sentiment distribution."""
    return value_counts(facts, "sentiment", "sentiments", "n_values")


def paginate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], page_size: int
) -> DataFrame:
    """Add a zero-based `page_no` that splits each sorted group into pages of `page_size` rows."""
    materialized = materialize_with_size(df)
    numbered = number_rows(
        materialized.frame, keys, order_by, "page_no", 0, materialized.n_rows
    )
    return numbered.withColumn("page_no", F.floor(F.col("page_no") / page_size))


def build_bag_pages(facts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build `genre_bags` in pages of `page_size` entities, for bags too large for a single row."""
    return value_counts(facts, "entity", "entities", "entity_count", page_size)


def build_sentiment_pages(facts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build `genre_sentiments` in pages of `page_size` values."""
    return value_counts(facts, "sentiment", "sentiments", "n_values", page_size)


def explode_bags(bags: DataFrame, run_length: int = 1000) -> DataFrame:
    """Explode whole or paginated bags back to one row per mention.

    Each entity's count is split into runs of up to `run_length`, which are repartitioned so that
    no single task generates all the rows for a hot entity.
    """
    run_starts = F.sequence(
        F.lit(0).cast("long"), F.col("n") - 1, F.lit(run_length).cast("long")
    )
    runs = (
        bags.select(*BAG_KEY, F.inline("entities"))
        .filter(F.col("n") > 0)
        .withColumn("start", F.explode(run_starts))
        .repartition(*ENTRY_KEY, "start")
    )
    n_repeats = F.least(F.col("n") - F.col("start"), F.lit(run_length)).cast("int")
    return runs.select(
        *BAG_KEY, F.explode(F.array_repeat("entity", n_repeats)).alias("entity")
    )


def build_stat_lists(stats: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect salient entities with their means and standard deviations per genre or page."""
    return _group_by_genre_page(stats.filter(is_salient()), "entity", page_size).agg(
        F.count("*").alias("n_entities"),
        collect_sorted("entity", "avg_sent", "std_sent").alias("stats"),
    )


def _group_by_genre_page(
    df: DataFrame, order_by: str, page_size: int | None
) -> GroupedData:
    if page_size is None:
        return df.groupBy(*BAG_KEY)
    return paginate(df, BAG_KEY, [order_by], page_size).groupBy(*BAG_KEY, "page_no")
