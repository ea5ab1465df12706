"""Arithmetic helpers with explicit null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow at billions of rows."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def digest(*parts: Column | str | int) -> Column:
    """Return the hex MD5 of the colon-joined parts, for deterministic pseudo-random ordering."""
    return F.md5(F.concat_ws(":", *[F.lit(part).cast("string") for part in parts]))


def digest_to_fraction(hex_digest: Column) -> Column:
    """Map a hex digest to its approximate quantile among all digests, in [0, 1)."""
    prefix_value = F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("bigint")
    return prefix_value / 16**8
