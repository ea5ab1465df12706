"""Column names, category codes and column ordering for account data."""

# Each account has six months of history. Month 1 is the most recent.
MONTH_INDICES = (1, 2, 3, 4, 5, 6)
HISTORY_FIELDS = ("pay_status", "bill_amt", "pay_amt")

STATUS_COLUMNS = tuple(f"pay_status_{month}" for month in MONTH_INDICES)
BILL_COLUMNS = tuple(f"bill_amt_{month}" for month in MONTH_INDICES)
PAYMENT_COLUMNS = tuple(f"pay_amt_{month}" for month in MONTH_INDICES)
HISTORY_COLUMNS = (*STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS)
LATEST_BILL = BILL_COLUMNS[0]

# Column names in the issuer's raw data. The latest status is pay_0, and there is no pay_1.
RAW_STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
RAW_BILL_COLUMNS = tuple(f"bill_amt{month}" for month in MONTH_INDICES)
RAW_PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in MONTH_INDICES)
RAW_LABEL = "default_payment_next_month"

RAW_COLUMN_MAPPING = {
    **dict(
        zip(
            (*RAW_STATUS_COLUMNS, *RAW_BILL_COLUMNS, *RAW_PAYMENT_COLUMNS),
            HISTORY_COLUMNS,
        )
    ),
    RAW_LABEL: "label",
}

# Labels for the demographic codes. Undocumented codes found in the data map to "other".
CATEGORY_LABELS = {
    "sex": {1: "male", 2: "female"},
    "education": {
        0: "other",
        1: "graduate",
        2: "university",
        3: "high_school",
        4: "other",
        5: "other",
        6: "other",
    },
    "marriage": {0: "other", 1: "married", 2: "single", 3: "other"},
}
UNDOCUMENTED_CODES = {"education": (0, 5, 6), "marriage": (0,)}
DEMOGRAPHICS = tuple(CATEGORY_LABELS)
UNKNOWN_LEVEL = "unknown"

# Repayment statuses: -2 no spend, -1 paid on time, 0 revolving, 1 to 8 months past due.
STATUS_CODES = tuple(range(-2, 9))

# Levels that are dummy-encoded in the model view, and the baseline levels (all indicators 0).
INDICATOR_LEVELS = {
    "sex": ("male",),
    "education": ("university", "graduate", "high_school"),
    "marriage": ("single", "married"),
}
BASELINE_LEVELS = {"sex": "female", "education": "other", "marriage": "other"}
INDICATORS = tuple(
    f"{category}_{level}"
    for category, levels in INDICATOR_LEVELS.items()
    for level in levels
)

BEHAVIOUR_FEATURES = (
    "avg_pay",
    "avg_bill",
    "utilization",
    "repay_ratio",
    "max_delay",
    "delay_count",
    "severe_delay",
)
NUMERIC_FEATURES = ("limit_bal", "age", *HISTORY_COLUMNS, *BEHAVIOUR_FEATURES)
MODEL_FEATURES = (*NUMERIC_FEATURES, *INDICATORS)

# Features that are binned for the scorecard. Their order breaks ties in rankings.
WOE_CANDIDATES = (
    "limit_bal",
    "age",
    "utilization",
    "repay_ratio",
    "max_delay",
    "delay_count",
    "avg_pay",
    "avg_bill",
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
