"""The declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from riskloom.columns import (
    RAW_BILL_COLUMNS,
    RAW_LABEL,
    RAW_PAYMENT_COLUMNS,
    RAW_STATUS_COLUMNS,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ACCOUNT_FIELDS = {
    "limit_bal": _LONG,
    **dict.fromkeys(("sex", "education", "marriage", "age", *RAW_STATUS_COLUMNS), _INT),
    **dict.fromkeys((*RAW_BILL_COLUMNS, *RAW_PAYMENT_COLUMNS), _LONG),
    RAW_LABEL: _INT,
}

SCHEMAS = {
    "accounts": _schema(id=_LONG, **_ACCOUNT_FIELDS),
    "account_lines": _schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT),
    "account_updates": _schema(
        update_id=_LONG,
        id=_LONG,
        changed_at=_TIME,
        is_closed=BooleanType(),
        **_ACCOUNT_FIELDS
    ),
    "monthly_statements": _schema(
        statement_id=_LONG,
        id=_LONG,
        statement_month=DateType(),
        pay_status=_INT,
        bill_amt=_LONG,
        pay_amt=_LONG,
        posted_at=_TIME,
    ),
    "score_log": _schema(
        score_id=_LONG, id=_LONG, model_name=_TEXT, prob=_DOUBLE, scored_at=_TIME
    ),
    "outcome_reports": _schema(
        report_id=_LONG, id=_LONG, defaulted=_INT, reported_at=_TIME
    ),
    "scorecard_terms": _schema(scorecard=_TEXT, feature=_TEXT, coef=_DOUBLE),
    "scorecard_bins": _schema(
        scorecard=_TEXT,
        feature=_TEXT,
        bin_idx=_INT,
        lower_bound=_DOUBLE,
        upper_bound=_DOUBLE,
        woe=_DOUBLE,
    ),
}

ACCOUNT_SCHEMA = SCHEMAS["accounts"]
ACCOUNT_COLUMNS = tuple(ACCOUNT_SCHEMA.names)
AMOUNT_COLUMNS = (
    "limit_bal",
    *RAW_BILL_COLUMNS,
    *RAW_PAYMENT_COLUMNS,
    "bill_amt",
    "pay_amt",
)
