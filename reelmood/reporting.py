"""Short run reports, written to the `reelmood` logger."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

LOGGER = logging.getLogger("reelmood")


def log_report(
    title: str, report: DataFrame | Iterable[Row], level: int = logging.INFO
) -> None:
    """Collect a summary table and log each row. Expects at most one row per corpus or genre."""
    for row in report.collect() if isinstance(report, DataFrame) else report:
        fields = " ".join(f"{name}={value}" for name, value in row.asDict().items())
        LOGGER.log(level, "%s: %s", title, fields)
