"""Label propagation of genres from labelled to unlabelled reviews over the review-entity graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.operators.facts import prepare_profile_facts
from reelmood.operators.joins import broadcast_or_salted_join
from reelmood.schemas import BAG_KEY, CORPUS, REVIEW_KEY, UNKNOWN_GENRE
from reelmood.scratch import Measured, materialize, materialize_with_size

_REVIEW_KEY = list(REVIEW_KEY)
_ENTITY_KEY = [*CORPUS, "entity"]


def propagate_genres(facts: DataFrame, iterations: int = 5) -> DataFrame:
    """Return a `score` for each unlabelled review and each genre propagated to it.

    A labelled review is clamped to a uniform distribution over its genres. Each iteration sets
    every entity to the mean of all its reviews, then every unlabelled review to the mean of its
    entities. The contribution of labelled reviews is constant, so it is summed once and the
    iterations process only the edges of unlabelled reviews. All genres are propagated together as
    one vector.
    """
    facts = prepare_profile_facts(facts)
    review_genres = materialize(facts.select(*_REVIEW_KEY, "genre").distinct())
    genres = _index_genres(review_genres)
    width = genres.frame.agg(F.max("genre_no") + 1).first()[0] or 1
    seeds, edges = _build_graph(
        facts, _build_label_vectors(review_genres, genres, width), width
    )

    def propagate_to_reviews(entities: Measured) -> DataFrame:
        messages = broadcast_or_salted_join(edges, entities, _ENTITY_KEY, _REVIEW_KEY)
        return messages.groupBy(*_REVIEW_KEY).agg(_sum_vectors(width, "weight"))

    def run_iteration(reviews: Measured) -> DataFrame:
        messages = edges.join(reviews.for_join(), _REVIEW_KEY).select(
            *_ENTITY_KEY, "vector"
        )
        combined = messages.unionByName(seeds.frame)
        return propagate_to_reviews(
            seeds.reduced_to(combined.groupBy(*_ENTITY_KEY).agg(_sum_vectors(width)))
        )

    reviews = materialize_with_size(propagate_to_reviews(seeds))
    for _ in range(iterations - 1):
        reviews = reviews.replaced_by(run_iteration)
    return (
        reviews.frame.select(
            *_REVIEW_KEY, F.posexplode("vector").alias("genre_no", "score")
        )
        .filter(F.col("score") > 0)
        .join(genres.for_join(), [*CORPUS, "genre_no"])
        .select(*_REVIEW_KEY, "genre", "score")
    )


def _index_genres(review_genres: DataFrame) -> Measured:
    """Assign each known genre a zero-based vector index within its corpus."""
    known_genres = (
        review_genres.filter(F.col("genre") != UNKNOWN_GENRE)
        .select(*BAG_KEY)
        .distinct()
    )
    index = F.row_number().over(Window.partitionBy(*CORPUS).orderBy("genre")) - 1
    return materialize_with_size(known_genres.withColumn("genre_no", index))


def _build_label_vectors(
    review_genres: DataFrame, genres: Measured, width: int
) -> Measured:
    """Build each review's fixed label `vector`, which is null for unlabelled reviews."""
    genre_indices = F.col("places")
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.array_contains(genre_indices, i).cast("int")
        / F.size(genre_indices),
    )
    return materialize_with_size(
        review_genres.join(genres.for_join(), list(BAG_KEY), "left")
        .groupBy(*_REVIEW_KEY)
        .agg(F.collect_list("genre_no").alias("places"))
        .select(*_REVIEW_KEY, F.when(F.size(genre_indices) > 0, vector).alias("vector"))
    )


def _build_graph(
    facts: DataFrame, labels: Measured, width: int
) -> tuple[Measured, DataFrame]:
    """Return the entity seed vectors and the weighted edges of unlabelled reviews.

    Each entity that occurs in an unlabelled review is seeded with the sum of its labelled reviews'
    vectors. An edge's `weight` is normalized by the degrees of both endpoints, which turns the
    sums in both propagation steps into means.
    """
    unlabelled = materialize_with_size(
        facts.filter(F.col("genre") == UNKNOWN_GENRE)
        .select(*_REVIEW_KEY, "entity")
        .distinct()
        .join(
            labels.for_join().filter(F.col("vector").isNull()), _REVIEW_KEY, "left_semi"
        )
    )
    target_entities = unlabelled.reduced_to(
        unlabelled.frame.select(*_ENTITY_KEY).distinct()
    )
    entities = materialize_with_size(
        broadcast_or_salted_join(
            facts.select(*_REVIEW_KEY, "entity"),
            target_entities,
            _ENTITY_KEY,
            _REVIEW_KEY,
            "left_semi",
        )
        .distinct()
        .join(labels.for_join(), _REVIEW_KEY)
        .groupBy(*_ENTITY_KEY)
        .agg(_sum_vectors(width), F.count("*").alias("n_reviews"))
    )
    review_degrees = unlabelled.frame.groupBy(*_REVIEW_KEY).agg(
        F.count("*").alias("n_entities")
    )
    weight = 1 / F.col("n_reviews") / F.col("n_entities")
    edges = (
        broadcast_or_salted_join(unlabelled.frame, entities, _ENTITY_KEY, _REVIEW_KEY)
        .join(unlabelled.reduced_to(review_degrees).for_join(), _REVIEW_KEY)
        .select(*_REVIEW_KEY, "entity", weight.alias("weight"))
    )
    return entities.view(entities.frame.drop("n_reviews")), materialize(edges)


def _sum_vectors(width: int, weight: str = "1") -> Column:
    """Compute the element-wise weighted sum of `vector`, using fixed-size aggregation state."""
    sums = ", ".join(f"sum(vector[{i}] * {weight})" for i in range(width))
    return F.expr(f"array({sums})").alias("vector")
