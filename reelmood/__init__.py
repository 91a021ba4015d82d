"""Entity-level sentiment analytics for genre-labelled film reviews, on Apache Spark."""

__version__ = "0.1.0"
