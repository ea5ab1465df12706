"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import importlib.util
import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame

from riskloom.catalog import jobs
from riskloom.sources.schemas import SCHEMAS

Rows = DataFrame | pa.Table


def run_concurrently(tasks: Mapping[str, Callable]) -> dict[str, Future]:
    """Run slow, independent tasks concurrently. Each future holds its test's result or error."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def collect_job_sql() -> dict[str, str]:
    """Return each job's reference SQL, if defined as ``<JOB_NAME>`` in ``<job module>_sql``."""
    sql_by_job = {}
    for name, job in jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            sql_by_job[name] = getattr(
                importlib.import_module(sql_module), name.upper(), None
            )
    return {name: sql for name, sql in sql_by_job.items() if sql}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in (*SCHEMAS, "documents", "pages"):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.from_arrow(pyarrow.dataset.dataset(path).to_table()).create(name)
        return pa.table(conn.sql(sql))


def assert_tables_equal(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows in any row order, with floats within ``tolerance``."""
    actual_table, expected_table = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert [(f.name, str(f.type)) for f in actual_table.schema] == [
        (f.name, str(f.type)) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        assert all(
            _values_match(left[name], right[name], tolerance) for name in left
        ), (left, right)


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), mode)


def pair_auc(labels, scores) -> float:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    concordance = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((concordance.mean() + 1) / 2)


def fit_reference_logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression; return the coefficients (intercept first) and loss.

    Uses the fixed Hessian bound of Böhning and Lindsay rather than the library's solver.
    """
    design = np.column_stack([np.ones(len(y)), x])
    inv_hessian_bound = np.linalg.inv(
        c * design.T @ design / 4 + np.eye(design.shape[1])
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(20_000):
        step = inv_hessian_bound @ (
            c * design.T @ (1 / (1 + np.exp(-design @ coefs)) - y) + coefs
        )
        coefs -= step
        if np.abs(step).max() < 1e-11:
            break
    log_odds = design @ coefs
    return (
        coefs,
        c * (np.logaddexp(0, log_odds) - y * log_odds).sum() + coefs @ coefs / 2,
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in table.column_names if name not in exact_cols]
    return table.sort_by(
        [(name, "ascending") for name in (*exact_cols, *float_cols)]
    ).to_pylist()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right
