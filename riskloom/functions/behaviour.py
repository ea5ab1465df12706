"""Usage and repayment features derived from an account's monthly history."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sqltext import number, quoted

NEGLIGIBLE_BILL = 100
MAX_REPAY_RATIO = 2.0
SEVERE_DELAY_MONTHS = 3


def monthly_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null monthly values, or null if all are null."""
    sum_sql = " + ".join(f"coalesce({quoted(name)}, 0L)" for name in columns)
    count_sql = " + ".join(f"double({quoted(name)} IS NOT NULL)" for name in columns)
    return F.expr(f"try_divide(double({sum_sql}), {count_sql})")


def utilization(avg_bill: str = "avg_bill", limit: str = "limit_bal") -> Column:
    """Return the mean bill divided by the credit limit, with the limit floored at 1."""
    return F.expr(f"{quoted(avg_bill)} / if({quoted(limit)} < 1, 1, {quoted(limit)})")


def repay_ratio(avg_pay: str = "avg_pay", avg_bill: str = "avg_bill") -> Column:
    """Return the payment-to-bill ratio clipped to [0, 2], or 1 if the bill is negligible."""
    pay_sql = quoted(avg_pay)
    bill_sql = quoted(avg_bill)
    ratio_sql = (
        f"least(greatest({pay_sql} / {bill_sql}, 0D), {number(MAX_REPAY_RATIO)})"
    )
    return F.expr(
        f"if({bill_sql} > {NEGLIGIBLE_BILL}, if({pay_sql} IS NULL, NULL, {ratio_sql}), 1D)"
    )


def max_delay(status_cols: Sequence[str]) -> Column:
    """Return the worst repayment status, which is negative for an account that never revolved."""
    return F.expr(f"greatest({', '.join(map(quoted, status_cols))})")


def delay_count(status_cols: Sequence[str]) -> Column:
    """Count the months in arrears. The result is never null."""
    return F.expr(" + ".join(f"if({quoted(name)} > 0, 1, 0)" for name in status_cols))


def severe_delay(worst_status: str = "max_delay") -> Column:
    """Return 1 if the account has been three or more months past due, otherwise 0."""
    return F.expr(f"if({quoted(worst_status)} >= {SEVERE_DELAY_MONTHS}, 1, 0)")
