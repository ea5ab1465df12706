"""Deduplicate records by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with all its columns.

    This uses an aggregation rather than a window, so map-side partial aggregation shuffles only one
    row per key per task, even for keys with billions of rows. It also works on streams.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_record = F.max(F.struct(*order_by, *value_columns)).alias("last")
    return df.groupBy(*keys).agg(latest_record).select(*keys, "last.*")
