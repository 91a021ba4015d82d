"""Prepare queries (unseen texts grouped by `query_id`) for classification and matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.mentions import compute_sentiment
from reelmood.functions.statistics import MEAN_DECIMALS, is_salient
from reelmood.functions.text import clean_name
from reelmood.operators.facts import trim_entities
from reelmood.operators.folding import fold_in_order
from reelmood.operators.lemmas import Lemmatizer
from reelmood.operators.ordering import number_rows
from reelmood.operators.stats import PAGE_SIZE, entity_stats, paginate
from reelmood.scratch import materialize, materialize_with_size

QUERY_ENTITY_KEY = ("query_id", "entity")
MENTION_ORDER = ("text_id", "list_pos")


def query_mentions(
    texts: DataFrame, lemmatizer: Lemmatizer | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode each text's annotations to one row per named entity, cleaned and trimmed.

    With `keep_empty`, a text with no entities is kept as a row with a null entity.
    """
    exploded = texts.select(
        "query_id", "text_id", F.posexplode_outer("entities").alias("list_pos", "found")
    )
    if not keep_empty:
        exploded = exploded.filter(F.col("found.name").isNotNull())
    mentions = exploded.select(
        "query_id",
        *MENTION_ORDER,
        clean_name("found.name").alias("entity"),
        compute_sentiment(F.col("found.sentiment")).alias("sentiment"),
    )
    return trim_entities(lemmatizer.lemmatize(mentions) if lemmatizer else mentions)


def extract_entity_names(texts: DataFrame, key: str = "query_id") -> DataFrame:
    """Extract cleaned, untrimmed entity names. A key with no entities gets a null entity."""
    names = texts.select(key, F.explode_outer("entities.name").alias("name"))
    return names.select(key, clean_name("name").alias("entity"))


def number_mentions(mentions: DataFrame) -> DataFrame:
    """Assign each mention a zero-based position across all texts of its query."""
    materialized = materialize_with_size(mentions)
    numbered = number_rows(
        materialized.frame, ["query_id"], MENTION_ORDER, "pos", 0, materialized.n_rows
    )
    return numbered.select("query_id", "pos", "text_id", "entity", "sentiment")


def fold_queries(mentions: DataFrame) -> DataFrame:
    """Reduce mentions to one `query_sent` per query and entity, averaged pairwise in text order."""
    folded = fold_in_order(mentions, QUERY_ENTITY_KEY, MENTION_ORDER)
    return folded.select(*QUERY_ENTITY_KEY, F.col("sentiment").alias("query_sent"))


def compute_query_distributions(
    mentions: DataFrame, histogram: bool = False
) -> DataFrame:
    """Compute `n_query`, `query_avg`, `query_std` and optionally `query_hist` per query entity."""
    return entity_stats(mentions, QUERY_ENTITY_KEY, histogram).withColumnsRenamed(
        {
            "num_sents": "n_query",
            "avg_sent": "query_avg",
            "std_sent": "query_std",
            "sent_hist": "query_hist",
        }
    )


def summarize_queries(mentions: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation and folded sentiment of each query entity."""
    mentions = materialize(mentions)
    joined = entity_stats(mentions, QUERY_ENTITY_KEY).join(
        fold_queries(mentions), list(QUERY_ENTITY_KEY)
    )
    return joined.withColumnsRenamed(
        {"num_sents": "n_mentions", "query_sent": "folded_sent"}
    )


def compute_salient_query_stats(
    texts: DataFrame, lemmatizer: Lemmatizer | None = None
) -> DataFrame:
    """Compute statistics of each query's salient entities, for use as classifier input.

    An entity mentioned once uses its absolute sentiment as the standard deviation. Non-salient
    rows are kept with a null entity so that every query remains in the output.
    """
    stats = entity_stats(
        query_mentions(texts, lemmatizer, keep_empty=True), QUERY_ENTITY_KEY
    )
    stddev = F.when(F.col("num_sents") == 1, F.abs("avg_sent")).otherwise(
        F.col("std_sent")
    )
    return stats.withColumns(
        {"entity": F.when(is_salient(), F.col("entity")), "std_sent": stddev}
    )


def build_feature_rows(stats: DataFrame) -> DataFrame:
    """Collect sorted sets of salient entities, means and standard deviations for each query."""

    def collect_sorted_set(value: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("entity").isNotNull(), value)))

    return stats.groupBy("query_id").agg(
        collect_sorted_set(F.col("entity")).alias("entities"),
        collect_sorted_set(F.round("avg_sent", MEAN_DECIMALS)).alias("avg_sents"),
        collect_sorted_set(F.round("std_sent", MEAN_DECIMALS)).alias("std_sents"),
    )


def build_feature_pages(stats: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build paginated `build_feature_rows` output, with up to `page_size` values of each set."""

    def build_feature(kind: str, entity: Column, value: Column) -> Column:
        value = F.round(value, MEAN_DECIMALS)
        return F.struct(
            F.lit(kind).alias("kind"), entity.alias("entity"), value.alias("value")
        )

    def collect_features(kind: str, column: str) -> Column:
        value = F.when(F.col("kind") == kind, F.col(column))
        return F.sort_array(F.collect_list(value)).alias(kind)

    features = F.array(
        build_feature("entities", F.col("entity"), F.lit(0.0)),
        build_feature("avg_sents", F.lit(""), F.col("avg_sent")),
        build_feature("std_sents", F.lit(""), F.col("std_sent")),
    )
    # Non-salient rows emit a placeholder so that every query has at least one page.
    placeholder = F.array(build_feature("none", F.lit(""), F.lit(0.0)))
    row_features = F.when(F.col("entity").isNotNull(), features).otherwise(placeholder)
    distinct_features = stats.select("query_id", F.inline(row_features)).distinct()
    paged = paginate(
        distinct_features, ["query_id", "kind"], ["entity", "value"], page_size
    )
    return paged.groupBy("query_id", "page_no").agg(
        collect_features("entities", "entity"),
        collect_features("avg_sents", "value"),
        collect_features("std_sents", "value"),
    )
