"""Roll the six-month account history forward using monthly statements."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import HISTORY_FIELDS, NUMERIC_FEATURES, MONTH_INDICES
from riskloom.functions.sqltext import quoted
from riskloom.operators.features import add_behaviour_features

# The month in slot 1 of the account table, and the month end the portfolio is rolled forward to.
SNAPSHOT_MONTH = date(2024, 9, 1)
CLOSING_MONTH = date(2024, 12, 1)

BEFORE_PREFIX = "before_"

# Struct fields are ordered so that max() selects the latest month, then its latest restatement.
_FIGURES_STRUCT = f"struct({', '.join(HISTORY_FIELDS)}) AS figures"
_STATEMENT_STRUCT = f"struct(month_no, posted_at, statement_id, {_FIGURES_STRUCT})"


def to_month_number(month: date) -> int:
    """Convert a date to the number of months since year 0, for month arithmetic."""
    return month.year * 12 + month.month - 1


def roll_forward(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Roll the history of cleaned accounts forward to ``to_month`` and recompute their features.

    Months without a statement are null and are never forward-filled.
    ``n_statement_months`` counts the new months that have a statement. Statements are reduced to
    one row per account in a single aggregation, whose shuffle the join reuses.
    """
    months = _get_new_months(snapshot_month, to_month)
    return _shift_history(
        accounts_df.join(
            _pivot_statements_by_slot(statements_df, months), "id", "left"
        ),
        len(months),
    )


def roll_forward_with_baseline(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Like ``roll_forward``, but keep the snapshot's numeric features as ``before_<feature>``."""
    months = _get_new_months(snapshot_month, to_month)
    joined_df = add_behaviour_features(
        accounts_df.join(_pivot_statements_by_slot(statements_df, months), "id", "left")
    )
    with_baseline_df = joined_df.selectExpr(
        "*", *[f"{name} AS {BEFORE_PREFIX}{name}" for name in NUMERIC_FEATURES]
    )
    return _shift_history(with_baseline_df, len(months))


def with_timeline(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date,
    to_month: date,
) -> DataFrame:
    """Add a ``timeline`` array of monthly values from the start of the history to ``to_month``."""
    history_structs = [
        F.struct(*[F.col(f"{field}_{slot}").alias(field) for field in HISTORY_FIELDS])
        for slot in reversed(MONTH_INDICES)
    ]
    pivoted_df = _pivot_statements_by_slot(
        statements_df, _get_months_after(snapshot_month, to_month)
    )
    new_columns = pivoted_df.columns[1:]
    joined_df = accounts_df.join(pivoted_df, "id", "left")
    return joined_df.withColumn(
        "timeline", F.array(*history_structs, *new_columns)
    ).drop(*new_columns)


def build_month_end_snapshots(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Build month-end account snapshots from ``snapshot_month`` up to but excluding ``to_month``.

    ``month_no`` is the calendar month, continuing past 12 in later years. ``next_status`` is the
    following month's repayment status and is the only column that contains future data.
    """
    months = _get_months_after(snapshot_month, to_month)
    history_columns = {
        f"{field}_{slot}": (field, slot)
        for field in HISTORY_FIELDS
        for slot in MONTH_INDICES
    }

    # Reference columns directly in each snapshot. Indexing into a timeline generates so much
    # code that the JVM no longer compiles the stage once it also scores the snapshots.
    def build_snapshot_sql(offset: int) -> str:
        def get_source_column(field: str, slot: int) -> str:
            return (
                f"{field}_{slot - offset}"
                if slot > offset
                else f"new_{offset - slot + 1}.{field}"
            )

        fields_sql = ", ".join(
            f"{get_source_column(*field_slot)} AS {name}"
            for name, field_slot in history_columns.items()
        )
        month_no = snapshot_month.month + offset
        next_status = get_source_column("pay_status", 0)
        return f"struct({fields_sql}, {month_no} AS month_no, {next_status} AS next_status)"

    snapshots_df = accounts_df.join(
        _pivot_statements_by_slot(statements_df, months), "id", "left"
    ).selectExpr(
        *[quoted(name) for name in accounts_df.columns if name not in history_columns],
        f"inline(array({', '.join(map(build_snapshot_sql, range(len(months))))}))",
    )
    columns = [*map(quoted, accounts_df.columns), "month_no", "next_status"]
    return add_behaviour_features(snapshots_df.selectExpr(*columns))


def find_delinquency_episodes(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date = SNAPSHOT_MONTH,
    to_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Find runs of consecutive delinquent months per account, with timing, severity and outcome.

    Months are numbered relative to the snapshot year. A missing status closes an episode with an
    ``unknown`` ending. Episodes are found with array functions, so no window is needed.
    """
    timeline = F.col("timeline")
    first_month = snapshot_month.month - len(MONTH_INDICES) + 1
    statuses = timeline["pay_status"]

    def is_delinquent(idx: Column) -> Column:
        return F.coalesce(F.get(statuses, idx) > 0, F.lit(False))

    def find_boundaries(direction: int) -> Column:
        indices = F.sequence(F.lit(0), F.size(timeline) - 1)
        return F.filter(
            indices, lambda idx: is_delinquent(idx) & ~is_delinquent(idx + direction)
        )

    episodes_df = (
        with_timeline(accounts_df, statements_df, snapshot_month, to_month)
        .select("id", timeline, find_boundaries(1).alias("ends"))
        .select("*", F.posexplode(find_boundaries(-1)).alias("run", "start"))
    )
    start, end = F.col("start"), F.get("ends", "run")
    episode_months = F.slice(timeline, start + 1, end - start + 1)
    ending = (
        F.when(end == F.size(timeline) - 1, "open")
        .when(F.get(statuses, end + 1).isNull(), "unknown")
        .otherwise("cured")
    )
    return episodes_df.select(
        "id",
        (F.col("run") + 1).alias("episode_no"),
        (start + first_month).alias("start_month"),
        (end + first_month).alias("end_month"),
        F.array_max(episode_months["pay_status"]).alias("peak_status"),
        F.array_max(episode_months["bill_amt"]).alias("peak_bill"),
        ending.alias("ending"),
        (start - F.get("ends", F.col("run") - 1)).alias("months_since_previous"),
    )


def build_rolling_history(
    accounts_df: DataFrame,
    statements_df: DataFrame,
    snapshot_month: date = SNAPSHOT_MONTH,
) -> DataFrame:
    """Build each account's history and features for the six months ending at its ``latest_month``.

    This is a single aggregation with fixed-size state per account, so both inputs may be streams.
    Statements are stored in a six-slot ring buffer indexed by month number modulo six. The latest
    statement in each slot is enough to reconstruct the most recent six months.
    """
    ring_size = len(MONTH_INDICES)
    snapshot_no = to_month_number(snapshot_month)
    months_sql = ", ".join(
        f"struct({', '.join(f'{field}_{slot} AS {field}' for field in HISTORY_FIELDS)})"
        for slot in MONTH_INDICES
    )
    snapshot_df = accounts_df.selectExpr(
        "id", f"struct(limit_bal, array({months_sql}) AS months) AS book"
    )
    updates_df = _filter_statements_between(statements_df, snapshot_no + 1).selectExpr(
        "id", f"{_STATEMENT_STRUCT} AS news"
    )
    ring_sql = ", ".join(
        f"max(news) FILTER (WHERE news.month_no % {ring_size} = {i})"
        for i in range(ring_size)
    )
    state_df = (
        snapshot_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("book").alias("book"),
            F.expr(f"array({ring_sql})").alias("ring"),
            F.expr(f"coalesce(max(news.month_no), {snapshot_no})").alias("last_no"),
        )
    )

    def build_slot_sql(slot: int) -> str:
        month = f"(last_no - {slot - 1})"
        ring_entry = f"ring[{month} % {ring_size}]"
        return f"""CASE WHEN {month} <= {snapshot_no} THEN book.months[{snapshot_no} - {month}]
                        WHEN {ring_entry}.month_no = {month} THEN {ring_entry}.figures END AS month_{slot}"""

    history_df = (
        state_df.where("book IS NOT NULL")
        .selectExpr("*", *map(build_slot_sql, MONTH_INDICES))
        .selectExpr(
            "id",
            "make_date(int(last_no DIV 12), last_no % 12 + 1, 1) AS latest_month",
            "book.limit_bal",
            *[
                f"month_{n}.{field} AS {field}_{n}"
                for field in HISTORY_FIELDS
                for n in MONTH_INDICES
            ],
        )
    )
    return add_behaviour_features(history_df)


def _get_new_months(snapshot_month: date, to_month: date) -> Sequence[int]:
    """Return the month numbers to add to the history, in descending order."""
    months = range(to_month_number(to_month), to_month_number(snapshot_month), -1)
    if not months:
        raise ValueError("The history can only be moved to a month after the snapshot.")
    return months[: len(MONTH_INDICES)]


def _get_months_after(snapshot_month: date, to_month: date) -> Sequence[int]:
    """The numbers of all months after the snapshot's, the earliest first."""
    return range(
        to_month_number(snapshot_month) + 1,
        _get_new_months(snapshot_month, to_month)[0] + 1,
    )


def _pivot_statements_by_slot(
    statements_df: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Pivot to one row per id, with each month's latest statement values in ``new_<slot>``."""
    slot_exprs = [
        F.expr(
            f"(max({_STATEMENT_STRUCT}) FILTER (WHERE month_no = {month})).figures AS new_{slot}"
        )
        for slot, month in enumerate(months, start=1)
    ]
    return (
        _filter_statements_between(statements_df, min(months), max(months))
        .groupBy("id")
        .agg(*slot_exprs)
    )


def _shift_history(accounts_df: DataFrame, n_new_months: int) -> DataFrame:
    """Prepend the ``new_<slot>`` months to the history and recompute the features."""
    slot_exprs = {
        f"{field}_{slot}": F.col(
            f"new_{slot}.{field}"
            if slot <= n_new_months
            else f"{field}_{slot - n_new_months}"
        )
        for field in HISTORY_FIELDS
        for slot in MONTH_INDICES
    }
    new_columns = [f"new_{slot}" for slot in MONTH_INDICES[:n_new_months]]
    n_present = sum(F.col(name).isNotNull().cast("int") for name in new_columns)
    shifted_df = accounts_df.withColumns(
        {**slot_exprs, "n_statement_months": n_present}
    ).drop(*new_columns)
    return add_behaviour_features(shifted_df)


def _to_month_start(month_no: int) -> date:
    return date(month_no // 12, month_no % 12 + 1, 1)


def _filter_statements_between(
    statements_df: DataFrame, first_month: int, last_month: int | None = None
) -> DataFrame:
    """Select a month range and add ``month_no``. Filtering by date allows predicate pushdown."""
    month = F.col("statement_month")
    statements_df = statements_df.where(month >= _to_month_start(first_month))
    if last_month is not None:
        statements_df = statements_df.where(month < _to_month_start(last_month + 1))
    return statements_df.withColumn("month_no", F.year(month) * 12 + F.month(month) - 1)
