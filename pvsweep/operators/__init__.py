"""DataFrame -> DataFrame operators of the cleaning job, keyed by site and input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INPUT_KEY = ["site_id", "inverter", "mppt"]


def first_by(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Per key, ``order``'s smallest value and the ``values`` of that row, nulls included.

    One ``min_by`` per scalar column keeps the aggregation buffer mutable, so Spark plans a
    hash aggregate with map-side combining rather than a sort-based one.
    """
    return df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in values if c != order])
