"""Size-bounded collect and broadcast helpers for model parameters and per-group aggregates."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import checkpoint

MAX_SMALL_ROWS = 100_000
ROWS_PER_SALT = 1_000_000

# Maximum number of keys to salt. Less frequent keys hold too small a share of rows to cause skew.
MAX_HOT_KEYS = 100_000


def local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_if_small(table: DataFrame, limit: int | None = None) -> list[Row] | None:
    """Collect ``table`` to the driver, or return None if it has more than ``limit`` rows."""
    limit = MAX_SMALL_ROWS if limit is None else limit
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_parameter_rows(table: DataFrame, description: str) -> list[Row]:
    """Collect a model parameter table, whose size is independent of the portfolio size."""
    rows = collect_if_small(table)
    if rows is None:
        raise ValueError(
            f"More than {MAX_SMALL_ROWS:,} {description}: too many for one model."
        )
    return rows


class LookupTable:
    """A narrow lookup table, computed once and joined to large inputs on low-cardinality keys.

    Such join keys are inherently skewed. A small table is collected into ``rows`` and broadcast. A
    larger one is checkpointed and joined with ``salted_join``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = collect_if_small(table)
        if self.rows is None:
            self.table = checkpoint(table)
        else:
            self.table = local_table(table.sparkSession, self.rows, table.schema)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to ``rows`` using an inner or left join."""
        if self.rows is not None:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``rows`` to spread them across tasks.

    Only the rows of ``table`` with hot keys are replicated, once per salt value.
    """
    salt_counts_df = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_n_salts")
    )
    hot_key_rows = (
        salt_counts_df.where("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .take(MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(
        local_table(rows.sparkSession, hot_key_rows, salt_counts_df.schema)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Use a hash rather than a random number so the salt is deterministic across task retries.
    salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df = (
        rows.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_n_salts")
    )
    replicated_df = (
        table.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def materialize(table: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse: as a local relation if small, else as a checkpoint."""
    return LookupTable(table, keys=()).table
