"""Batched fitting of multiple logistic regressions in shared passes over the data.

Cross-validation and stepwise selection need dozens of fits with the objective of
``logistic.fit_logistic``. Fitting them separately would take around a thousand full scans. Instead,
each pass aggregates the loss, gradient and Hessian of every unconverged fit, and all fits converge
in a few Newton steps.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import outcome_counts
from riskloom.session import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 100

# A fit stops after the first step whose expected relative improvement is within this tolerance.
# Newton's method converges quadratically, so the remaining error is orders of magnitude smaller.
CONVERGENCE_TOLERANCE = 1e-4


@dataclass
class RegressionFit:
    """Solver state for one regression on the given ``columns`` (indices) and ``group`` of rows.

    The first element of ``coefs`` is the intercept. Pass ``coefs`` to warm-start the solver.
    """

    columns: Sequence[int]
    c: float = 1.0
    group: int = 0
    coefs: np.ndarray | None = None
    objective: float = np.inf
    is_done: bool = False

    def __post_init__(self) -> None:
        if self.coefs is None:
            self.coefs = np.zeros(len(self.columns) + 1)
        self._step = np.zeros_like(self.coefs)

    @property
    def loss(self) -> float:
        """The summed log-loss, excluding the L2 penalty."""
        return float(self.objective - self.coefs @ self.coefs / 2) / self.c

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the loss, gradient and Hessian at the current coefficients."""
        n_coefs = len(self.coefs)
        objective = self.c * sums[0] + self.coefs @ self.coefs / 2
        if objective > self.objective:
            # The last step increased the objective, so backtrack by half.
            self._step /= 2
            self.coefs = self.coefs - self._step
            return
        gradient = self.c * sums[1 : n_coefs + 1] + self.coefs
        hessian = self.c * sums[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.eye(
            n_coefs
        )
        self._step = -np.linalg.solve(hessian, gradient)
        self.coefs = self.coefs + self._step
        expected_gain = -gradient @ self._step / 2
        self.is_done = bool(expected_gain <= CONVERGENCE_TOLERANCE * objective)
        self.objective = float(objective - expected_gain if self.is_done else objective)


class DesignMatrix:
    """Training data cached as binary matrix blocks that tasks can read without conversion."""

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks

    def solve(self, fits: Sequence[RegressionFit]) -> None:
        """Run all fits to convergence, updating their ``coefs`` and ``objective`` in place."""
        for _ in range(MAX_ITERATIONS):
            active_fits = [fit for fit in fits if not fit.is_done]
            if not active_fits:
                return
            for fit, sums in zip(active_fits, self._sum_up(active_fits)):
                fit.advance(sums)
        raise ArithmeticError(
            f"The regressions did not converge in {MAX_ITERATIONS} passes."
        )

    def _sum_up(self, fits: Sequence[RegressionFit]) -> list[np.ndarray]:
        """Aggregate each fit's loss, gradient and Hessian in one pass.

        The result size depends on the number of coefficients, not on the row count.
        """
        points = [(fit.group, list(fit.columns), fit.coefs) for fit in fits]
        end_offsets = np.cumsum(
            [1 + len(fit.coefs) + len(fit.coefs) ** 2 for fit in fits]
        )
        partial_sums = self._blocks.mapInArrow(
            partial(_partial_sums, points, end_offsets), "slot bigint, amount double"
        )
        totals = partial_sums.groupBy("slot").agg(F.sum("amount"))
        indices, values = (column.to_numpy() for column in totals.toArrow().columns)
        return np.split(
            np.bincount(indices, values, minlength=end_offsets[-1]), end_offsets[:-1]
        )


@contextmanager
def open_design(
    rows: DataFrame, columns: Sequence[str], group: str | None = None
) -> Iterator[DesignMatrix]:
    """Yield a cached design matrix of the non-null ``columns`` and the label.

    ``group`` optionally names an integer column that assigns rows to groups.
    """
    counts = rows.groupBy(
        (F.col(group) if group else F.lit(0)).alias("group"), *columns
    ).agg(*outcome_counts("n_samples"))
    design_df = counts.select(
        "group", "n_samples", "n_bad", F.lit(1.0).alias("constant"), *columns
    )
    packed = design_df.mapInArrow(
        _pack_design_blocks, "group bigint, width bigint, block binary"
    )
    blocks = checkpoint(packed).persist()
    try:
        yield DesignMatrix(blocks)
    finally:
        blocks.unpersist()


def _pack_design_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise one matrix per batch and group.

    The matrix rows are the sample counts, the bad counts, the constant 1, then each feature.
    """
    for batch in batches:
        groups, *arrays = (column.to_numpy() for column in batch.columns)
        matrix = np.array(arrays, dtype=np.float64)
        for group in np.unique(groups):
            block = matrix[:, groups == group]
            yield pa.record_batch(
                {
                    "group": [int(group)],
                    "width": [block.shape[1]],
                    "block": [block.tobytes()],
                }
            )


def _partial_sums(
    points: list[tuple], ends: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum every fit's loss, gradient and Hessian over a partition into one sparse vector."""
    sums = np.zeros(ends[-1])
    for row in (row for batch in batches for row in batch.to_pylist()):
        matrix = np.frombuffer(row["block"]).reshape(-1, row["width"])
        n_samples = matrix[0]
        n_bad = matrix[1]
        inputs = matrix[2:]
        for (group, columns, coefs), fit_sums in zip(points, np.split(sums, ends[:-1])):
            if group != row["group"]:
                continue
            x = inputs[[0, *(column_idx + 1 for column_idx in columns)]]
            log_odds = coefs @ x
            good_loss = np.logaddexp(0, log_odds)
            prob = np.exp(log_odds - good_loss)
            loss = n_samples @ good_loss - n_bad @ log_odds
            hessian = (x * (n_samples * prob * (1 - prob))) @ x.T
            fit_sums += np.concatenate(
                [[loss], x @ (n_samples * prob - n_bad), hessian.ravel()]
            )
    indices = np.flatnonzero(sums)
    yield pa.record_batch({"slot": indices, "amount": sums[indices]})
