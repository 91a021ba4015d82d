"""TF-IDF with genres as documents, computed on long-format (genre, entity, count) rows."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelmood.functions.statistics import smoothed_idf, lookup_group_value
from reelmood.operators.ordering import number_rows
from reelmood.schemas import BAG_KEY, CORPUS
from reelmood.scratch import materialize, materialize_with_size

MIN_BAG_PERCENT = 1
HASHED_FEATURES = 1024


def count_terms(facts: DataFrame, group_cols: Sequence[str] = CORPUS) -> DataFrame:
    """Count the mentions per genre and entity as the term frequency, `tf`."""
    return facts.groupBy(*group_cols, "genre", "entity").agg(F.count("*").alias("tf"))


def count_genres_per_corpus(df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Return a column with the genre count of each row's corpus. `df` should be materialized."""
    bag_keys = df.select(*group_cols, "genre").distinct().collect()
    return lookup_group_value(group_cols, Counter(key[:-1] for key in bag_keys))


def with_tfidf(
    counts: DataFrame,
    group_cols: Sequence[str] = CORPUS,
    term: str = "entity",
    count: str = "tf",
    min_df: int = 1,
    genres: DataFrame | None = None,
) -> DataFrame:
    """Add `df`, the number of genres containing the term, and `tfidf`, which is 0 below `min_df`.

    `counts` has one row per genre and term, so each window partition has at most one row per genre
    and hot terms cause no skew. `genres` is a materialized DataFrame containing every genre. If
    omitted, `counts` is materialized and used instead, so the upstream facts are scanned only once.
    """
    if genres is None:
        counts = genres = materialize(counts)
    doc_freq = F.count("*").over(Window.partitionBy(term, *group_cols)).cast("int")
    weight = F.col(count) * smoothed_idf(
        count_genres_per_corpus(genres, group_cols), F.col("df")
    )
    tfidf = F.when(F.col("df") >= min_df, weight).otherwise(0.0)
    return counts.withColumn("df", doc_freq).withColumn("tfidf", tfidf)


def compute_entity_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    count: str = "tf",
    n_bags: Column | None = None,
) -> DataFrame:
    """Compute `total_count`, `n_genres` and `idf` per entity.

    Pass `n_bags`, the number of genres per corpus, to avoid recomputing it.
    """
    n_bags = count_genres_per_corpus(counts, group_cols) if n_bags is None else n_bags
    return (
        counts.groupBy(*group_cols, "entity")
        .agg(
            F.sum(count).alias("total_count"),
            F.count("*").cast("int").alias("n_genres"),
        )
        .withColumn("idf", smoothed_idf(n_bags, F.col("n_genres")))
    )


def with_vocab_index(
    totals: DataFrame, group_cols: Sequence[str], max_rows: int | None
) -> DataFrame:
    """Add a zero-based `vocab_index`, ordered by descending frequency and then by entity name."""
    return number_rows(
        totals,
        group_cols,
        [F.desc("total_count"), "entity"],
        "vocab_index",
        0,
        max_rows,
    )


def collect_corpus_totals(counts: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect the sums of any `extra_aggs`, then `n_groups` and `n_genres`, for each corpus.

    `counts` should be materialized.
    """
    genre_rows = (
        counts.groupBy(*BAG_KEY)
        .agg(*extra_aggs, F.count("*").alias("n_groups"))
        .collect()
    )
    totals = defaultdict(Counter)
    for row in genre_rows:
        sums = {
            name: value for name, value in row.asDict().items() if name not in BAG_KEY
        }
        totals[row.split, row.orientation].update(sums, n_genres=1)
    return [
        Row(**dict(zip(CORPUS, corpus)), **sums)
        for corpus, sums in sorted(totals.items())
    ]


def with_weight_and_index(
    counts: DataFrame, count: str = "tf", corpus_totals: list[Row] | None = None
) -> DataFrame:
    """Add `tfidf` and a per-corpus `vocab_index` to materialized counts, with no vocabulary limit.

    Pass `corpus_totals` to reuse an existing result of `collect_corpus_totals`.
    """
    corpus_totals = (
        collect_corpus_totals(counts) if corpus_totals is None else corpus_totals
    )
    n_bags = lookup_group_value(
        CORPUS, {(row.split, row.orientation): row.n_genres for row in corpus_totals}
    )
    max_rows = max((row.n_groups for row in corpus_totals), default=0)
    vocabulary = with_vocab_index(
        compute_entity_totals(counts, CORPUS, count, n_bags), CORPUS, max_rows
    )
    return counts.join(vocabulary, [*CORPUS, "entity"]).select(
        *counts.columns, (F.col(count) * F.col("idf")).alias("tfidf"), "vocab_index"
    )


def is_frequent(min_percent: float = MIN_BAG_PERCENT) -> Column:
    """Return a predicate for entities that make up at least `min_percent` of their bag."""
    return 100 * F.col("tf") >= min_percent * F.col("bag_size")


def select_frequent_terms(
    facts: DataFrame, min_percent: float = MIN_BAG_PERCENT
) -> DataFrame:
    """Filter to entities with at least `min_percent` of their bag, then compute their TF-IDF."""
    bag_sizes = materialize_with_size(
        facts.groupBy(*BAG_KEY).agg(F.count("*").alias("bag_size"))
    )
    counts = count_terms(facts).join(bag_sizes.for_join(), list(BAG_KEY))
    return with_tfidf(
        counts.filter(is_frequent(min_percent)), genres=bag_sizes.frame
    ).drop("df")


def compute_hashed_tfidf(
    facts: DataFrame, n_features: int = HASHED_FEATURES
) -> DataFrame:
    """Return each entity with its hash `bucket` and that bucket's count and TF-IDF in the genre."""
    bucket = F.pmod(F.xxhash64("entity"), n_features).cast("int").alias("bucket")
    bucket_counts = materialize_with_size(
        facts.groupBy(*BAG_KEY, bucket).agg(F.count("*").alias("bucket_tf"))
    )
    bucket_weights = bucket_counts.view(
        with_tfidf(
            bucket_counts.frame,
            term="bucket",
            count="bucket_tf",
            genres=bucket_counts.frame,
        )
    )
    counts = count_terms(facts).select("*", bucket)
    return counts.join(bucket_weights.for_join(), [*BAG_KEY, "bucket"]).select(
        *counts.columns, "bucket_tf", "tfidf"
    )
