"""Declared schemas of the raw feeds and of the tables the mart publishes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feeds as delivered: name of the table -> declared columns and types.
LEDGER = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("loan_start_date", T.DateType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("installment_num", T.StringType()),
        T.StructField("loan_amt", T.DoubleType()),
        T.StructField("due_amt", T.DoubleType()),
        T.StructField("paid_amt", T.StringType()),
        T.StructField("overdue_amt", T.DoubleType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ATTRIBUTES = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.StringType()),
        T.StructField("SSN", T.StringType()),
        T.StructField("Occupation", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

FINANCIALS = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Annual_Income", T.StringType()),
        T.StructField("Monthly_Inhand_Salary", T.DoubleType()),
        T.StructField("Num_Bank_Accounts", T.IntegerType()),
        T.StructField("Num_Credit_Card", T.IntegerType()),
        T.StructField("Interest_Rate", T.IntegerType()),
        T.StructField("Num_of_Loan", T.StringType()),
        T.StructField("Type_of_Loan", T.StringType()),
        T.StructField("Credit_Utilization_Ratio", T.DoubleType()),
        T.StructField("Credit_History_Age", T.StringType()),
        T.StructField("Total_EMI_per_month", T.DoubleType()),
        T.StructField("Amount_invested_monthly", T.StringType()),
        T.StructField("Payment_Behaviour", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

SIGNALS = [f"fe_{i}" for i in range(1, 21)]

CLICKSTREAM = T.StructType(
    [T.StructField("Customer_ID", T.StringType())]
    + [T.StructField(s, T.IntegerType()) for s in SIGNALS]
    + [T.StructField("snapshot_date", T.DateType())]
)

# Feed name -> (raw table name, declared schema).
FEEDS: dict[str, tuple[str, T.StructType]] = {
    "loans": ("lms_loan_daily", LEDGER),
    "attributes": ("features_attributes", ATTRIBUTES),
    "financials": ("features_financials", FINANCIALS),
    "clickstream": ("feature_clickstream", CLICKSTREAM),
}

# Silver ledger: typed inputs plus the delinquency columns, in output order.
SILVER_LOANS = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("loan_start_date", T.DateType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("installment_num", T.IntegerType()),
        T.StructField("loan_amt", T.FloatType()),
        T.StructField("due_amt", T.FloatType()),
        T.StructField("paid_amt", T.FloatType()),
        T.StructField("overdue_amt", T.FloatType()),
        T.StructField("balance", T.FloatType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("mob", T.IntegerType()),
        T.StructField("installments_missed", T.IntegerType()),
        T.StructField("first_missed_date", T.DateType()),
        T.StructField("dpd", T.IntegerType()),
        T.StructField("is_current", T.IntegerType()),
        T.StructField("is_overdue", T.IntegerType()),
        T.StructField("payment_ratio", T.DoubleType()),
        T.StructField("balance_ratio", T.DoubleType()),
        T.StructField("overdue_severity", T.DoubleType()),
    ]
)

SILVER_FINANCIALS = T.StructType(
    FINANCIALS.fields
    + [
        T.StructField("Annual_Income_Clean", T.FloatType()),
        T.StructField("Num_of_Loan_Clean", T.IntegerType()),
        T.StructField("Credit_History_Age_Months", T.IntegerType()),
        T.StructField("debt_to_income_ratio", T.DoubleType()),
        T.StructField("savings_rate", T.DoubleType()),
        T.StructField("credit_card_intensity", T.DoubleType()),
        T.StructField("Payment_Behaviour_Category", T.StringType()),
    ]
)

SILVER_ATTRIBUTES = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("SSN", T.StringType()),
        T.StructField("Occupation", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("Occupation_Category", T.StringType()),
        T.StructField("Age_Group", T.StringType()),
        T.StructField("Age_Risk_Score", T.IntegerType()),
    ]
)

SILVER_CLICKSTREAM = T.StructType(
    CLICKSTREAM.fields
    + [
        T.StructField("positive_behavior_score", T.LongType()),
        T.StructField("negative_behavior_score", T.LongType()),
        T.StructField("total_engagement_score", T.LongType()),
        T.StructField("behavioral_variance", T.DoubleType()),
    ]
)

LABEL_STORE = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("label_def", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

ROLLUP_COLUMNS = [
    "Total_Loan_Amount",
    "Current_Outstanding_Balance",
    "Active_Loans_Count",
    "Avg_DPD",
    "Max_DPD",
    "Total_Overdue_Amount",
    "Max_Overdue_Amount",
    "Avg_Payment_Ratio",
    "Overdue_Count",
    "Total_Installments",
    "Avg_Overdue_Severity",
    "Overdue_Rate",
]

# Feature-store column groups, in published order.
FEATURE_CLICKSTREAM = SIGNALS + [
    "positive_behavior_score",
    "negative_behavior_score",
    "total_engagement_score",
]
FEATURE_DEMOGRAPHIC = ["Age", "Occupation_Category", "Age_Group", "Age_Risk_Score"]
FEATURE_FINANCIAL = [
    "Annual_Income_Clean",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Credit_Utilization_Ratio",
    "Credit_History_Age_Months",
    "debt_to_income_ratio",
    "savings_rate",
    "credit_card_intensity",
    "Payment_Behaviour_Category",
]
FEATURE_LOAN = [
    "Total_Loan_Amount",
    "Current_Outstanding_Balance",
    "Active_Loans_Count",
    "Avg_DPD",
    "Max_DPD",
    "Total_Overdue_Amount",
    "Max_Overdue_Amount",
    "Overdue_Rate",
    "Avg_Payment_Ratio",
    "Avg_Overdue_Severity",
]
FEATURE_METADATA = ["feature_creation_timestamp", "feature_store_version"]
FEATURE_STORE_COLUMNS = (
    ["Customer_ID"]
    + FEATURE_CLICKSTREAM
    + FEATURE_DEMOGRAPHIC
    + FEATURE_FINANCIAL
    + FEATURE_LOAN
    + FEATURE_METADATA
    + ["snapshot_date"]
)
