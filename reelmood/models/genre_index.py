"""Label encoding for genres."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.models.vocabulary import MODEL_KEY
from reelmood.scratch import Measured


def fit_genre_index(
    df: DataFrame, frequency: Column, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Index each model's genres from 0, by the `frequency` aggregate descending, then by name."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("frequency"), "genre")
    genres = df.groupBy(*by, "genre").agg(frequency.alias("frequency"))
    return genres.select(
        *by, "genre", (F.row_number().over(rank_window) - 1).alias("genre_id")
    )


def encode_genres(df: DataFrame, index: Measured) -> DataFrame:
    """Add `genre_id`, which is null for genres not seen in training."""
    return df.join(index.for_join(), [*MODEL_KEY, "genre"], "left")


def decode_genres(
    df: DataFrame, index: Measured, output_col: str = "genre"
) -> DataFrame:
    """Look up the genre name for each `genre_id` and add it as `output_col`."""
    genre_names = index.for_join().select(
        *MODEL_KEY, "genre_id", F.col("genre").alias(output_col)
    )
    return df.join(genre_names, [*MODEL_KEY, "genre_id"], "left")
