"""Deterministic splits, folds and samples based on account ids and a seed.

Accounts are ordered by a hash of their id. Unlike a random number generator, this ordering is
stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import digest
from riskloom.operators.features import labelled
from riskloom.operators.ordering import sort_groups

SEED = 42
TEST_SHARE = 0.3

# Each pass of the split boundary search extends the hash prefix by this many hex digits.
DIGITS_PER_PASS = 3
BUCKETS_PER_PASS = 16**DIGITS_PER_PASS
DIGEST_DIGITS = 32

PrefixCounts = list[tuple[str, int]]


def compute_holdout_sizes(
    n_good: int, n_bad: int, test_share: float = TEST_SHARE
) -> dict[int, int]:
    """How many accounts of each label go to test: the share rounded up, divided by class size."""
    n_accounts = n_good + n_bad
    n_test = math.ceil(Fraction(str(test_share)) * n_accounts)
    n_test_good = math.floor(
        Fraction(n_test * n_good, max(n_accounts, 1)) + Fraction(1, 2)
    )
    return {0: n_test_good, 1: n_test - n_test_good}


def hash_prefix(seed: int = SEED) -> Column:
    """Return the id's hash prefix, which determines the split unless a boundary shares it."""
    return F.substring(digest(seed, F.col("id")), 1, DIGITS_PER_PASS)


@dataclass(frozen=True)
class SplitBoundaries:
    """Train/test boundaries, stored as the label, hash and id of each class's last test account.

    Within each class, test accounts come first in hash order. Reusing saved boundaries on a later
    portfolio keeps every account in its original split.

    ``prefix`` optionally names a column with the ``hash_prefix`` precomputed from the same seed.
    Only the few accounts whose prefix matches a boundary are then rehashed.
    """

    seed: int
    last_test_accounts: Sequence[tuple[int, str, int]]

    @classmethod
    def find(
        cls,
        accounts: DataFrame,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
        prefix: str | None = None,
    ) -> SplitBoundaries:
        """Find the split boundaries without sorting or shuffling the accounts."""
        id_hash = digest(seed, F.col("id")).alias("digest")
        prefix_expr = (F.col(prefix) if prefix else hash_prefix(seed)).alias("start")
        hashed_df = labelled(accounts).select("label", id_hash, "id", prefix_expr)
        boundaries = _find_split_boundaries(hashed_df, test_share)
        return cls(seed, [(label, *boundary) for label, boundary in boundaries.items()])

    def column(self, accounts: DataFrame, prefix: str | None = None) -> Column:
        """Build a column that assigns each account to ``train``, ``test`` or ``unlabelled``."""
        id_hash = digest(self.seed, F.col("id"))
        if prefix:
            boundary_prefixes = [
                last_hash[:DIGITS_PER_PASS]
                for _, last_hash, _ in self.last_test_accounts
            ]
            id_hash = F.when(F.col(prefix).isin(boundary_prefixes), id_hash).otherwise(
                F.col(prefix)
            )
        sort_key = F.struct(id_hash, "id")
        id_type = accounts.schema["id"].dataType
        test_conditions = [
            (F.col("label") == label)
            & (sort_key <= F.struct(F.lit(last_hash), F.lit(last_id).cast(id_type)))
            for label, last_hash, last_id in self.last_test_accounts
        ]
        return (
            F.when(reduce(or_, test_conditions, F.lit(False)), "test")
            .when(F.col("label").isin(0, 1), "train")
            .otherwise("unlabelled")
        )


def build_split_column(
    accounts: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Find the ``SplitBoundaries`` for ``accounts`` and return the split assignment column."""
    return SplitBoundaries.find(accounts, test_share, seed).column(accounts)


def split_accounts(
    accounts: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled accounts with an exactly sized ``split``, stratified by label."""
    return labelled(accounts).withColumn(
        "split", build_split_column(accounts, test_share, seed)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("split") == split)


def assign_folds(accounts: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Return the labelled accounts with a ``fold_no``, assigned round-robin within each class."""
    hashed_df = labelled(accounts).withColumn("_digest", digest(seed, F.col("id")))
    ranked_df = sort_groups(hashed_df, ["label"], ["_digest", "id"]).numbered()
    fold = (F.col("place") % n_folds).cast("int")
    return ranked_df.withColumn("fold_no", fold).drop("_digest", "place", "group_size")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a one-based row number in ``rank_col``.

    Each task keeps only its local top ``k``, which avoids a global sort.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def draw_sample(accounts: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` accounts, or all if there are fewer, numbered by ``draw_no``.

    For a given seed, a smaller sample is a prefix of a larger one.
    """
    hashed_df = accounts.withColumn("_digest", digest("sample", seed, F.col("id")))
    # The smallest hashes have the most leading zeros. Prefilter to just enough of them so that
    # the final task does not merge ``size`` rows from each of thousands of upstream tasks.
    leading_zeros = F.regexp_extract("_digest", "^0*", 0)
    counts = hashed_df.groupBy(leading_zeros).count().collect()
    eligible_prefixes = [
        z
        for z, _ in counts
        if sum(n for other, n in counts if other.startswith(z)) >= size
    ]
    candidates = hashed_df.where(
        F.col("_digest").startswith(max(eligible_prefixes, default=""))
    )
    return top_k(candidates, ["_digest", "id"], size, "draw_no").drop("_digest")


def _find_split_boundaries(
    hashed_df: DataFrame, test_share: float
) -> dict[int, tuple[str, int]]:
    """Find the hash and id of each label's last test account by iteratively extending a prefix."""
    width = DIGITS_PER_PASS
    buckets = _count_prefixes(hashed_df, width)
    n_good, n_bad = (sum(size for _, size in buckets[label]) for label in (0, 1))
    ranks = {
        label: n
        for label, n in compute_holdout_sizes(n_good, n_bad, test_share).items()
        if n
    }
    if not ranks:
        return {}

    while True:
        prefixes, sizes = {}, {}
        for label in ranks:
            prefixes[label], sizes[label], ranks[label] = _find_bucket(
                buckets[label], ranks[label]
            )
        candidates = _filter_by_prefixes(hashed_df, prefixes)
        if max(sizes.values()) <= BUCKETS_PER_PASS:
            break
        if width >= DIGEST_DIGITS:
            raise ValueError("Accounts cannot be split unless their ids are unique.")
        width += DIGITS_PER_PASS
        buckets = _count_prefixes(candidates, width)

    rows = sorted(candidates.collect())
    return {
        label: [(row.digest, row.id) for row in rows if row.label == label][rank - 1]
        for label, rank in ranks.items()
    }


def _count_prefixes(hashed_df: DataFrame, width: int) -> dict[int, PrefixCounts]:
    """Return up to ``BUCKETS_PER_PASS`` (prefix, count) pairs per label, sorted by prefix."""
    prefix_expr = (
        F.col("start") if width == DIGITS_PER_PASS else F.substring("digest", 1, width)
    )
    counts = sorted(hashed_df.groupBy("label", prefix_expr).count().collect())
    return {
        label: [(prefix, n) for row_label, prefix, n in counts if row_label == label]
        for label in (0, 1)
    }


def _find_bucket(buckets: PrefixCounts, rank: int) -> tuple[str, int, int]:
    """Locate a one-based rank and return its bucket's prefix and size, and the rank within it."""
    for prefix, size in buckets:
        if rank <= size:
            return prefix, size, rank
        rank -= size
    raise ValueError("The test share must lie between 0 and 1.")


def _filter_by_prefixes(hashed_df: DataFrame, prefixes: Mapping[int, str]) -> DataFrame:
    # A precomputed prefix in ``start`` filters out nearly all rows before they are hashed.
    conditions = [
        (F.col("label") == label)
        & (F.col("start") == prefix[:DIGITS_PER_PASS])
        & F.col("digest").startswith(prefix)
        for label, prefix in prefixes.items()
    ]
    return hashed_df.where(reduce(or_, conditions))
