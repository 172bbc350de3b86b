"""Column names of the stage tables, in their stored order."""

# The eight fields a landed transaction record carries.
TRANSACTION_FIELDS = (
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "amount_eur",
    "currency",
    "country",
    "transaction_type",
    "generated_scenario",
)

# Load lineage added to every bronze row.
LINEAGE_COLUMNS = ("ingested_at", "source_file")

# Code columns that cleaning trims and upper-cases (ids are left as sent).
CODE_COLUMNS = ("currency", "country", "transaction_type", "generated_scenario")

SILVER_COLUMNS = TRANSACTION_FIELDS + LINEAGE_COLUMNS

# The five model features, in the order the forest numbers them (0..4).
FEATURE_COLUMNS = (
    "amount_deviation_ratio",
    "transaction_count_1h",
    "transaction_count_24h",
    "is_new_country",
    "distinct_countries_24h",
)

FEATURE_TABLE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "amount_eur",
    "currency",
    "country",
    "transaction_type",
) + FEATURE_COLUMNS + ("generated_scenario",)

# The published analyst queue.
GOLD_COLUMNS = (
    "analyst_queue_rank",
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "ml_risk_score",
    "anomaly_score_raw",
    "model_outlier_flag",
    "amount_eur",
    "currency",
    "country",
    "transaction_type",
) + FEATURE_COLUMNS + ("scored_at",)
