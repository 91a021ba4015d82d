"""Profile comparisons across genres, orientations and splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.histograms import histogram_jaccard
from reelmood.functions.statistics import score_desc, is_salient
from reelmood.operators.facts import prepare_profile_facts
from reelmood.operators.ordering import number_rows
from reelmood.operators.stats import entity_stats
from reelmood.scratch import materialize, materialize_with_size


def compute_genre_similarity(entries: DataFrame) -> DataFrame:
    """Compute TF-IDF cosine similarity and mean histogram Jaccard similarity per genre pair.

    Genres are paired by a self-join on shared entities. An entity has at most one entry per genre,
    so the join fan-out is bounded by the number of genres rather than by its mention count.
    """
    entries = materialize(
        entries.select("orientation", "genre", "entity", "tfidf", "sent_hist")
    )
    norms = entries.groupBy("orientation", "genre").agg(
        F.sqrt(F.sum(F.pow("tfidf", 2))).alias("norm")
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        columns = ("genre", "tfidf", "sent_hist", "norm")
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})

    genre_pairs = (
        add_suffix(entries, "a")
        .join(add_suffix(entries, "b"), ["orientation", "entity"])
        .filter(F.col("genre_a") < F.col("genre_b"))
        .groupBy("orientation", "genre_a", "genre_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.sum(F.col("tfidf_a") * F.col("tfidf_b")).alias("product"),
            F.avg(histogram_jaccard("sent_hist_a", "sent_hist_b")).alias(
                "mean_jaccard"
            ),
        )
    )
    cosine = F.try_divide("product", F.col("norm_a") * F.col("norm_b")).alias("cosine")
    return (
        genre_pairs.join(add_suffix(norms, "a"), ["orientation", "genre_a"])
        .join(add_suffix(norms, "b"), ["orientation", "genre_b"])
        .select("orientation", "genre_a", "genre_b", "n_shared", cosine, "mean_jaccard")
    )


def compute_polarity_contrast(facts: DataFrame) -> DataFrame:
    """Rank entities salient in both orientations by their absolute sentiment gap, per genre."""

    def compute_salient_stats(orientation: str) -> DataFrame:
        orientation_facts = prepare_profile_facts(facts).filter(
            F.col("orientation") == orientation
        )
        stats = entity_stats(orientation_facts, ["genre", "entity"], histogram=True)
        return stats.filter(is_salient()).select(
            "genre",
            "entity",
            F.col("num_sents").alias(f"n_{orientation}"),
            F.col("avg_sent").alias(f"{orientation}_avg"),
            F.col("sent_hist").alias(f"{orientation}_hist"),
        )

    joined = compute_salient_stats("pos").join(
        compute_salient_stats("neg"), ["genre", "entity"]
    )
    contrasts = materialize_with_size(
        joined.select(
            "genre",
            "entity",
            "n_pos",
            "n_neg",
            "pos_avg",
            "neg_avg",
            (F.col("pos_avg") - F.col("neg_avg")).alias("gap"),
            histogram_jaccard("pos_hist", "neg_hist").alias("jaccard"),
        )
    )
    order_by = [score_desc(F.abs("gap")), "entity"]
    return number_rows(
        contrasts.frame, ["genre"], order_by, "rank", row_bound=contrasts.n_rows
    )


def compute_split_drift(facts: DataFrame) -> DataFrame:
    """Measure how each profile's entries differ between the training and test splits."""

    def salient_mean(split: str) -> Column:
        mean = F.avg(F.when(F.col("split") == split, F.col("sentiment")))
        return F.when(is_salient(mean), mean).alias(split)

    grouped = prepare_profile_facts(facts).groupBy("orientation", "genre", "entity")
    train_mean = F.col("train")
    test_mean = F.col("test")
    return (
        grouped.agg(salient_mean("train"), salient_mean("test"))
        .filter(train_mean.isNotNull() | test_mean.isNotNull())
        .groupBy("orientation", "genre")
        .agg(
            F.count_if(train_mean.isNotNull() & test_mean.isNotNull()).alias("n_both"),
            F.count_if(test_mean.isNull()).alias("n_train_only"),
            F.count_if(train_mean.isNull()).alias("n_test_only"),
            F.count_if(train_mean * test_mean < 0).alias("n_flipped"),
            F.avg(F.abs(train_mean - test_mean)).alias("mean_shift"),
        )
    )
