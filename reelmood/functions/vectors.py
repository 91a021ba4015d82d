"""Sparse-to-dense array conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_dense_array(size: Column, indices: Column, values: Column) -> Column:
    """Build an array of `size` doubles with `values` at the ascending `indices` and 0 elsewhere."""
    starts = F.array_prepend(indices, -1)
    stops = F.array_append(indices, size.cast("int"))
    gaps = F.zip_with(starts, stops, lambda start, stop: stop - start - 1)
    segments = F.zip_with(
        gaps,
        values,
        lambda gap, value: F.array_append(F.array_repeat(F.lit(0.0), gap), value),
    )
    # The last gap has no matching value, so slice off the null that zip_with pads it with.
    return F.slice(F.flatten(segments), 1, size.cast("int"))
