"""DataFrame helpers shared by the corpus operators: checkpointing, salting and joining results."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint, get_parallelism

# Results refer to positions in a specific text, so the join key includes the text hash.
TEXT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its upstream shuffle files.

    A multi-step job then only needs enough local disk for its largest step.
    """
    conf = df.sparkSession.conf
    # A DataFrame captures this setting when it is created.
    with _conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(df_with_cleanup)


def with_salt(df: DataFrame, source_col: str) -> DataFrame:
    """Add a ``salt`` column: the hash of ``source_col`` modulo the session's parallelism.

    To handle skew, aggregate by key and salt, total the partial aggregates with a window, and join
    the totals back on key and salt. No step shuffles all rows of a hot key to one partition.
    """
    n_salts = get_parallelism(df.sparkSession)
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(source_col), F.lit(n_salts)).cast("int")
    )


def text_key_columns() -> list[Column]:
    """Return the expressions that compute ``TEXT_KEY`` for a document."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_text_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column, Column], Mapping[str, Column]],
    measures: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns of ``build_columns(result, measured)``.

    ``results`` must have at most one row per ``TEXT_KEY``. ``result`` is the document's matching
    row, or null. ``measured`` is the value of ``measures``, which is computed before the join so
    that the text is shuffled only if it is used downstream.
    """
    doc_col = unique_column_name(docs, "own")
    result_col = unique_column_name(docs, "found")
    measured = F.lit(0) if measures is None else measures
    left = docs.withColumn(
        doc_col, F.struct(*text_key_columns(), measured.alias("measured"))
    )
    right = results.select(F.struct("*").alias(result_col))
    join_condition = [
        F.col(doc_col)[name].eqNullSafe(F.col(result_col)[name]) for name in TEXT_KEY
    ]
    joined = left.join(right, join_condition, "left")
    return joined.withColumns(
        dict(build_columns(F.col(result_col), F.col(doc_col)["measured"]))
    ).drop(doc_col, result_col)
