"""Column expressions for annotator responses and per-review arrays of entity mentions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.arrays import array_sum, bind_once
from reelmood.functions.text import clean_name, number_or_zero
from reelmood.schemas import MENTIONS_TYPE


def make_mention(entity: Column, sentiment: Column) -> Column:
    """Build an (entity, sentiment) mention struct."""
    return F.struct(entity.alias("entity"), sentiment.alias("sentiment"))


def compute_sentiment(raw_sentiment: Column) -> Column:
    """Return score times magnitude, cast to a 32-bit float to match the stored precision."""
    return (
        number_or_zero(raw_sentiment["score"])
        * number_or_zero(raw_sentiment["magnitude"])
    ).cast("float")


def extract_mentions(response: Column | str, drop_empty: bool = False) -> Column:
    """Extract normalized mentions from a raw response, preserving order. Never returns null.

    A name without letters, such as `1979`, becomes an empty string unless `drop_empty` is set.
    """
    named_entities = F.filter(response, lambda entity: entity["name"].isNotNull())
    mentions = F.transform(
        named_entities,
        lambda entity: make_mention(
            clean_name(entity["name"]), compute_sentiment(entity["sentiment"])
        ),
    )
    if drop_empty:
        mentions = F.filter(mentions, lambda mention: F.trim(mention["entity"]) != "")
    return F.coalesce(mentions, F.array().cast(MENTIONS_TYPE))


def sort_mentions(mentions: Column | str) -> Column:
    """Stably sort mentions by entity."""
    indexed_mentions = F.transform(
        mentions,
        lambda mention, index: F.struct(
            mention["entity"].alias("entity"),
            index.alias("place"),
            mention.alias("item"),
        ),
    )
    return F.sort_array(indexed_mentions)["item"]


def pairwise_average(values: Column) -> Column:
    """Reduce a non-empty array with `(acc + x) / 2`, starting from its first value.

    Later values have more weight: 1, 4, 7 gives 4.75.
    """
    return F.aggregate(values, values[0].cast("double"), lambda acc, x: (acc + x) / 2)


def plain_average(values: Column) -> Column:
    """Return the arithmetic mean of a non-empty array."""
    return array_sum(values) / F.size(values)


def aggregate_mentions_by_entity(
    mentions: Column | str, average_fn: Callable[[Column], Column] = pairwise_average
) -> Column:
    """Return one mention per entity, sorted by entity, combining sentiments with `average_fn`.

    The array is sorted once and sliced at entity boundaries, which is efficient for long arrays.
    """

    def aggregate_sorted(sorted_mentions: Column) -> Column:
        def mark_group_start(mention: Column, index: Column) -> Column:
            return F.when(
                ~mention["entity"].eqNullSafe(
                    F.get(sorted_mentions, index - 1)["entity"]
                ),
                index,
            )

        def aggregate_groups(group_starts: Column) -> Column:
            def aggregate_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(
                    F.get(group_starts, group_index + 1), F.size(sorted_mentions)
                )
                values = F.slice(sorted_mentions, start + 1, end - start)["sentiment"]
                return make_mention(
                    sorted_mentions[start]["entity"], bind_once(values, average_fn)
                )

            return F.transform(group_starts, aggregate_group)

        return bind_once(
            F.array_compact(F.transform(sorted_mentions, mark_group_start)),
            aggregate_groups,
        )

    return bind_once(sort_mentions(mentions), aggregate_sorted)
