"""Independent SQL statements of what the core jobs compute, for checking them.

They are written for DuckDB over views named like the raw tables
(`lms_loan_daily`, `features_attributes`, `features_financials`,
`feature_clickstream`, `lms_flex_daily`) and spell out the same rules without Spark. The tests
run them next to the Spark jobs and compare the results row for row.
"""

from __future__ import annotations

from creditmart.functions import attributes
from creditmart.schemas import FEATURE_STORE_COLUMNS, FEEDS

RANGE = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1"
ALL_MONTHS = "day(snapshot_date) = 1"
INT_TEXT = r"'^([+-]?[0-9]+)([.][0-9]*)?$'"


def _lint(expr: str) -> str:
    return f"TRY_CAST(regexp_extract(trim({expr}), {INT_TEXT}, 1) AS INTEGER)"


def _num(expr: str, kind: str) -> str:
    # Text with an underscore left in it is not a number.
    return f"(CASE WHEN contains({expr}, '_') THEN NULL ELSE TRY_CAST(trim({expr}) AS {kind}) END)"


def _zero(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0 ELSE {expr} END)"


def silver_loans_cte(where: str = RANGE, source: str = "lms_loan_daily") -> str:
    """CTE `silver` holding silver ledger rows of `source` selected by `where`."""
    return f"""
typed AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure,
         {_lint('installment_num')} AS installment_num,
         CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
         {_num('paid_amt', 'FLOAT')} AS paid_amt,
         CAST(overdue_amt AS FLOAT) AS overdue_amt, CAST(balance AS FLOAT) AS balance,
         snapshot_date, ingested_at
  FROM {source} WHERE {where}
),
missed AS (
  SELECT *, installment_num AS mob,
         TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER)
           AS installments_missed
  FROM typed
),
filled AS (
  SELECT loan_id, Customer_ID, loan_start_date,
         coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
         CAST({_zero('loan_amt')} AS FLOAT) AS loan_amt, CAST({_zero('due_amt')} AS FLOAT) AS due_amt,
         CAST({_zero('paid_amt')} AS FLOAT) AS paid_amt, CAST({_zero('overdue_amt')} AS FLOAT) AS overdue_amt,
         CAST({_zero('balance')} AS FLOAT) AS balance,
         snapshot_date, ingested_at, coalesce(mob, 0) AS mob,
         coalesce(installments_missed, 0) AS installments_missed
  FROM missed
),
dated AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled
),
silver AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date, ingested_at, mob, installments_missed, first_missed_date,
         CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END
              AS INTEGER) AS dpd,
         CASE WHEN overdue_amt = 0 THEN 1 ELSE 0 END AS is_current,
         CASE WHEN overdue_amt > 0 THEN 1 ELSE 0 END AS is_overdue,
         CAST(paid_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE) + 0.01, 0) AS payment_ratio,
         CAST(balance AS DOUBLE) / NULLIF(CAST(loan_amt AS DOUBLE), 0) AS balance_ratio,
         CASE WHEN overdue_amt > 0 THEN CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)
              ELSE 0.0 END AS overdue_severity
  FROM dated
)"""


def dedup_latest_cte(where: str = RANGE) -> str:
    """CTE `latest`: one ledger row per loan and month snapshot, the latest version sent."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingested_at DESC,
         Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance) AS rn
  FROM lms_loan_daily WHERE {where}
),
latest AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date, ingested_at
  FROM ranked WHERE rn = 1
)"""


def silver_financials_cte(where: str = RANGE) -> str:
    return f"""
fin_repaired AS (
  SELECT *,
         CASE WHEN suffix(Annual_Income, '_') THEN replace(Annual_Income, '_', '') ELSE Annual_Income END AS inc,
         CASE WHEN suffix(Num_of_Loan, '_') THEN replace(Num_of_Loan, '_', '') ELSE Num_of_Loan END AS nol,
         CAST(regexp_extract(Credit_History_Age, '([0-9]+) Years and ([0-9]+) Months', 1) AS VARCHAR) AS chy,
         CAST(regexp_extract(Credit_History_Age, '([0-9]+) Years and ([0-9]+) Months', 2) AS VARCHAR) AS chm
  FROM features_financials WHERE {where}
),
silver_fin AS (
  SELECT Customer_ID, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate,
         Num_of_Loan, Type_of_Loan, Credit_Utilization_Ratio, Credit_History_Age, Total_EMI_per_month,
         Amount_invested_monthly, Payment_Behaviour, snapshot_date,
         {_num('inc', 'FLOAT')} AS Annual_Income_Clean,
         {_lint('nol')} AS Num_of_Loan_Clean,
         coalesce(TRY_CAST(12 * CAST(TRY_CAST(chy AS INTEGER) AS BIGINT) + TRY_CAST(chm AS INTEGER) AS INTEGER), 0)
           AS Credit_History_Age_Months,
         Total_EMI_per_month / NULLIF(Monthly_Inhand_Salary + 0.01, 0) AS debt_to_income_ratio,
         {_num('Amount_invested_monthly', 'DOUBLE')} / NULLIF(Monthly_Inhand_Salary + 0.01, 0) AS savings_rate,
         CAST(Num_Credit_Card AS DOUBLE) / greatest(coalesce(Num_Bank_Accounts, 1), 1) AS credit_card_intensity,
         CASE WHEN Payment_Behaviour LIKE '%Low_spent%' THEN 'Low_Spender'
              WHEN Payment_Behaviour LIKE '%High_spent%' THEN 'High_Spender'
              ELSE 'Medium_Spender' END AS Payment_Behaviour_Category
  FROM fin_repaired
)"""

def silver_attributes_cte(where: str = RANGE) -> str:
    return f"""
attr_typed AS (
  SELECT Customer_ID, Name, {_lint('Age')} AS Age, SSN, Occupation, snapshot_date
  FROM features_attributes WHERE {where}
),
silver_attr AS (
  SELECT *,
         CASE WHEN Occupation IN ('Doctor', 'Engineer', 'Lawyer', 'Scientist', 'Teacher') THEN 'Professional'
              WHEN Occupation IN ('Executive', 'Manager') THEN 'Management'
              WHEN Occupation IN ('Architect', 'Developer') THEN 'Technology'
              WHEN Occupation IN ('Business', 'Entrepreneur') THEN 'Business'
              WHEN Occupation IN ('Mechanic', 'Technician') THEN 'Skilled_Trade'
              ELSE 'Other' END AS Occupation_Category,
         CASE WHEN Age < 25 THEN 'Young_Adult' WHEN Age < 35 THEN 'Young_Professional'
              WHEN Age < 50 THEN 'Mid_Career' WHEN Age < 65 THEN 'Senior_Professional'
              ELSE 'Retirement_Age' END AS Age_Group,
         CASE WHEN Age < 22 THEN 3 WHEN Age < 30 THEN 2 WHEN Age < 50 THEN 1 WHEN Age < 65 THEN 2
              ELSE 3 END AS Age_Risk_Score
  FROM attr_typed
)"""


def _signals(fmt: str, idx: range, sep: str = " + ") -> str:
    return sep.join(fmt.format(i=i) for i in idx)


def silver_clickstream_cte(where: str = RANGE) -> str:
    return f"""
silver_click AS (
  SELECT Customer_ID, {_signals('fe_{i}', range(1, 21), ', ')}, snapshot_date,
         CAST({_signals('(CASE WHEN fe_{i} > 0 THEN fe_{i} ELSE 0 END)', range(1, 11))} AS BIGINT)
           AS positive_behavior_score,
         CAST({_signals('(CASE WHEN fe_{i} < 0 THEN -CAST(fe_{i} AS BIGINT) ELSE 0 END)', range(11, 21))} AS BIGINT)
           AS negative_behavior_score,
         CAST({_signals('abs(CAST(fe_{i} AS BIGINT))', range(1, 21))} AS BIGINT) AS total_engagement_score,
         ({_signals('CAST(fe_{i} AS DOUBLE) * CAST(fe_{i} AS DOUBLE)', range(1, 21))}) / 20.0 AS behavioral_variance
  FROM feature_clickstream WHERE {where}
)"""

ROLLUP_SELECT = """
  SELECT Customer_ID, snapshot_date,
         sum(CAST(loan_amt AS DOUBLE)) AS Total_Loan_Amount,
         sum(CAST(balance AS DOUBLE)) AS Current_Outstanding_Balance,
         count(loan_id) AS Active_Loans_Count,
         avg(dpd) AS Avg_DPD, max(dpd) AS Max_DPD,
         sum(CAST(overdue_amt AS DOUBLE)) AS Total_Overdue_Amount,
         max(overdue_amt) AS Max_Overdue_Amount,
         avg(payment_ratio) AS Avg_Payment_Ratio,
         CAST(sum(is_overdue) AS BIGINT) AS Overdue_Count,
         count(*) AS Total_Installments,
         avg(overdue_severity) AS Avg_Overdue_Severity,
         CAST(sum(is_overdue) AS BIGINT) / count(*) AS Overdue_Rate
  FROM {source} GROUP BY Customer_ID, snapshot_date"""

BRONZE_LOANS_SQL = f"SELECT * FROM lms_loan_daily WHERE {RANGE}"
BRONZE_ATTRIBUTES_SQL = f"SELECT * FROM features_attributes WHERE {RANGE}"
BRONZE_FINANCIALS_SQL = f"SELECT * FROM features_financials WHERE {RANGE}"
BRONZE_CLICKSTREAM_SQL = f"SELECT * FROM feature_clickstream WHERE {RANGE}"
MONTH_RANGE_SLICE_SQL = BRONZE_LOANS_SQL

SILVER_LOANS_SQL = f"WITH {silver_loans_cte()} SELECT * FROM silver"
SILVER_FINANCIALS_SQL = f"WITH {silver_financials_cte()} SELECT * FROM silver_fin"
SILVER_ATTRIBUTES_SQL = f"WITH {silver_attributes_cte()} SELECT * FROM silver_attr"
SILVER_CLICKSTREAM_SQL = f"WITH {silver_clickstream_cte()} SELECT * FROM silver_click"

LABEL_STORE_SQL = f"""WITH {silver_loans_cte()}
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM silver WHERE mob = 6"""

CUSTOMER_LOAN_ROLLUP_SQL = f"WITH {silver_loans_cte()} {ROLLUP_SELECT.format(source='silver')}"

FEATURE_STORE_SQL = f"""WITH {silver_loans_cte()}, {silver_financials_cte()}, {silver_attributes_cte()},
{silver_clickstream_cte()},
rollup AS ({ROLLUP_SELECT.format(source='silver')})
SELECT c.Customer_ID, {_signals('c.fe_{i}', range(1, 21), ', ')},
       c.positive_behavior_score, c.negative_behavior_score, c.total_engagement_score,
       a.Age, a.Occupation_Category, a.Age_Group, a.Age_Risk_Score,
       f.Annual_Income_Clean, f.Monthly_Inhand_Salary, f.Num_Bank_Accounts, f.Num_Credit_Card, f.Interest_Rate,
       f.Credit_Utilization_Ratio, f.Credit_History_Age_Months, f.debt_to_income_ratio, f.savings_rate,
       f.credit_card_intensity, f.Payment_Behaviour_Category,
       r.Total_Loan_Amount, r.Current_Outstanding_Balance, r.Active_Loans_Count, r.Avg_DPD, r.Max_DPD,
       r.Total_Overdue_Amount, r.Max_Overdue_Amount, r.Overdue_Rate, r.Avg_Payment_Ratio, r.Avg_Overdue_Severity,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS feature_creation_timestamp, 'v1.0' AS feature_store_version,
       c.snapshot_date
FROM silver_click c
JOIN silver_attr a ON a.Customer_ID = c.Customer_ID AND a.snapshot_date = c.snapshot_date
JOIN silver_fin f ON f.Customer_ID = c.Customer_ID AND f.snapshot_date = c.snapshot_date
JOIN rollup r ON r.Customer_ID = c.Customer_ID AND r.snapshot_date = c.snapshot_date"""

LABEL_STORE_READBACK_SQL = LABEL_STORE_SQL
FEATURE_STORE_READBACK_SQL = FEATURE_STORE_SQL

BACKFILL_SQL = f"""WITH {silver_loans_cte()}, {silver_financials_cte()}, {silver_attributes_cte()},
{silver_clickstream_cte()},
rollup AS ({ROLLUP_SELECT.format(source='silver')}),
months AS (SELECT CAST(m AS DATE) AS snapshot_date
           FROM range(DATE '2023-01-01', DATE '2024-12-02', INTERVAL 1 MONTH) t(m)),
fs AS (
  SELECT c.snapshot_date FROM silver_click c
  JOIN silver_attr a ON a.Customer_ID = c.Customer_ID AND a.snapshot_date = c.snapshot_date
  JOIN silver_fin f ON f.Customer_ID = c.Customer_ID AND f.snapshot_date = c.snapshot_date
  JOIN rollup r ON r.Customer_ID = c.Customer_ID AND r.snapshot_date = c.snapshot_date
),
counts AS (
  SELECT 'bronze_loans' AS t, snapshot_date FROM silver
  UNION ALL SELECT 'silver_loans', snapshot_date FROM silver
  UNION ALL SELECT 'bronze_attributes', snapshot_date FROM silver_attr
  UNION ALL SELECT 'silver_attributes', snapshot_date FROM silver_attr
  UNION ALL SELECT 'bronze_financials', snapshot_date FROM silver_fin
  UNION ALL SELECT 'silver_financials', snapshot_date FROM silver_fin
  UNION ALL SELECT 'bronze_clickstream', snapshot_date FROM silver_click
  UNION ALL SELECT 'silver_clickstream', snapshot_date FROM silver_click
  UNION ALL SELECT 'label_store', snapshot_date FROM silver WHERE mob = 6
  UNION ALL SELECT 'feature_store', snapshot_date FROM fs
),
tables AS (SELECT unnest(['bronze_loans', 'bronze_attributes', 'bronze_financials', 'bronze_clickstream',
                          'silver_loans', 'silver_financials', 'silver_attributes', 'silver_clickstream',
                          'label_store', 'feature_store']) AS t)
SELECT tables.t AS "table", months.snapshot_date,
       CAST((SELECT count(*) FROM counts WHERE counts.t = tables.t AND counts.snapshot_date = months.snapshot_date)
            AS BIGINT) AS rows
FROM tables CROSS JOIN months"""


# Ledger quality and loan history ------------------------------------------------------

LEDGER_DEDUP_LATEST_SQL = f"WITH {dedup_latest_cte()} SELECT * FROM latest"

DUPLICATE_LEDGER_ROWS_SQL = f"""
WITH v AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
         overdue_amt, balance, snapshot_date, ingested_at, count(*) AS n
  FROM lms_loan_daily WHERE {ALL_MONTHS}
  GROUP BY ALL
)
SELECT loan_id, snapshot_date, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflict' END AS kind,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v GROUP BY loan_id, snapshot_date HAVING sum(n) > 1"""

LEDGER_GAP_DETECTION_SQL = f"""
WITH s AS (SELECT DISTINCT loan_id, snapshot_date FROM lms_loan_daily WHERE {ALL_MONTHS}),
b AS (SELECT loan_id, min(snapshot_date) AS f, max(snapshot_date) AS l FROM s GROUP BY loan_id),
c AS (SELECT loan_id, f, l, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
      FROM b)
SELECT c.loan_id, c.m AS missing_month, c.f AS first_snapshot, c.l AS last_snapshot
FROM c
WHERE c.m > c.f AND c.m < c.l
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.loan_id = c.loan_id AND s.snapshot_date = c.m)"""


def _quarantine_part(field: str, reason: str, cond: str, raw: str) -> str:
    return (
        f"SELECT loan_id, snapshot_date, ingested_at, '{field}' AS field, '{reason}' AS reason, "
        f"CAST({raw} AS VARCHAR) AS raw_value FROM r WHERE {cond}"
    )


LEDGER_QUARANTINE_SQL = f"""
WITH r AS (SELECT * FROM lms_loan_daily WHERE {RANGE})
""" + "\nUNION ALL\n".join(
    [
        _quarantine_part(
            "installment_num", "unparsable",
            f"installment_num IS NOT NULL AND NOT regexp_matches(trim(installment_num), {INT_TEXT})",
            "installment_num",
        ),
        _quarantine_part(
            "paid_amt", "unparsable", f"paid_amt IS NOT NULL AND {_num('paid_amt', 'DOUBLE')} IS NULL", "paid_amt"
        ),
        _quarantine_part("Customer_ID", "null", "Customer_ID IS NULL", "NULL"),
        _quarantine_part("loan_start_date", "null", "loan_start_date IS NULL", "NULL"),
    ]
    + [_quarantine_part(a, "null", f"{a} IS NULL", "NULL") for a in ["loan_amt", "due_amt", "overdue_amt", "balance"]]
)

OFF_CYCLE_SNAPSHOT_ROWS_SQL = """
SELECT 'lms_loan_daily' AS feed, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       count(*) AS rows, count(DISTINCT loan_id) AS distinct_keys
FROM lms_loan_daily WHERE day(snapshot_date) <> 1 GROUP BY 2
UNION ALL
SELECT 'feature_clickstream', CAST(date_trunc('month', snapshot_date) AS DATE),
       count(*), count(DISTINCT Customer_ID)
FROM feature_clickstream WHERE day(snapshot_date) <> 1 GROUP BY 2"""

CUSTOMER_KEY_MISMATCH_SQL = r"""
WITH known AS (
  SELECT Customer_ID FROM features_attributes WHERE Customer_ID IS NOT NULL
  UNION SELECT Customer_ID FROM features_financials WHERE Customer_ID IS NOT NULL
  UNION SELECT Customer_ID FROM feature_clickstream WHERE Customer_ID IS NOT NULL
),
lk AS (SELECT Customer_ID, count(*) AS ledger_rows FROM lms_loan_daily WHERE Customer_ID IS NOT NULL GROUP BY 1),
n AS (
  SELECT Customer_ID,
         translate(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_id,
         ledger_rows
  FROM lk WHERE Customer_ID NOT IN (SELECT Customer_ID FROM known)
)
SELECT Customer_ID, normalized_id, ledger_rows FROM n WHERE normalized_id IN (SELECT Customer_ID FROM known)"""

_DEDUP_ALL_SILVER = f"{dedup_latest_cte(ALL_MONTHS)}, {silver_loans_cte('TRUE', 'latest')}"
_DEDUP_RANGE_SILVER = f"{dedup_latest_cte(RANGE)}, {silver_loans_cte('TRUE', 'latest')}"

LOAN_CURRENT_STATE_SQL = f"""WITH {_DEDUP_ALL_SILVER},
agg AS (SELECT loan_id, max(snapshot_date) AS ms, count(DISTINCT snapshot_date) AS months_seen,
               bool_or(coalesce(dpd >= 30, false)) AS ever_30dpd
        FROM silver GROUP BY loan_id)
SELECT s.loan_id, s.Customer_ID, s.snapshot_date, s.mob, s.dpd, s.balance, s.overdue_amt, s.ingested_at,
       a.months_seen, a.ever_30dpd
FROM silver s JOIN agg a ON s.loan_id = a.loan_id AND s.snapshot_date = a.ms"""

FIRST_DEFAULT_MONTH_SQL = f"""WITH {_DEDUP_ALL_SILVER}
SELECT loan_id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(*) AS months_observed,
       min(snapshot_date) FILTER (WHERE dpd >= 30) AS first_default_date,
       arg_min(mob, snapshot_date) FILTER (WHERE dpd >= 30) AS mob_at_default,
       (min(snapshot_date) FILTER (WHERE dpd >= 30)) IS NOT NULL AS defaulted
FROM silver GROUP BY loan_id"""

CURE_EVENTS_SQL = f"""WITH {_DEDUP_ALL_SILVER}
SELECT a.loan_id, b.snapshot_date AS cure_month, a.dpd AS dpd_before, a.overdue_amt AS arrears_cleared
FROM silver a JOIN silver b
  ON a.loan_id = b.loan_id AND b.snapshot_date = CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE)
WHERE a.is_overdue = 1 AND b.is_current = 1"""

# Portfolio -------------------------------------------------------------------------------

BUCKET = """CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN '0' WHEN dpd < 30 THEN '1-29'
             WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END"""

DPD_BUCKET_DISTRIBUTION_SQL = f"""WITH {_DEDUP_RANGE_SILVER},
c AS (SELECT snapshot_date, {BUCKET} AS bucket, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS balance
      FROM silver GROUP BY 1, 2)
SELECT snapshot_date, bucket, loans, balance, loans / sum(loans) OVER (PARTITION BY snapshot_date) AS share FROM c"""

PAYMENT_SHORTFALL_BY_MONTH_SQL = f"""WITH {_DEDUP_RANGE_SILVER}
SELECT snapshot_date, {BUCKET} AS bucket, count(*) AS loans,
       sum(CAST(due_amt AS DOUBLE)) AS due, sum(CAST(paid_amt AS DOUBLE)) AS paid,
       sum(greatest(CAST(due_amt AS DOUBLE) - CAST(paid_amt AS DOUBLE), 0)) AS shortfall,
       count(*) FILTER (WHERE CAST(paid_amt AS DOUBLE) < CAST(due_amt AS DOUBLE)) AS short_loans,
       sum(CAST(paid_amt AS DOUBLE)) / nullif(sum(CAST(due_amt AS DOUBLE)), 0) AS collection_rate
FROM silver WHERE due_amt > 0 GROUP BY 1, 2"""

ROLL_RATE_MATRIX_SQL = f"""WITH {_DEDUP_RANGE_SILVER},
b AS (SELECT loan_id, snapshot_date, {BUCKET} AS bucket FROM silver),
c AS (SELECT x.snapshot_date AS from_month, x.bucket AS from_bucket, y.bucket AS to_bucket, count(*) AS loans
      FROM b x JOIN b y ON x.loan_id = y.loan_id AND y.snapshot_date = CAST(x.snapshot_date + INTERVAL 1 MONTH AS DATE)
      GROUP BY 1, 2, 3)
SELECT from_month, from_bucket, to_bucket, loans,
       loans / sum(loans) OVER (PARTITION BY from_month, from_bucket) AS rate
FROM c"""

_FORECAST_BUCKETS = "['0', '1-29', '30-59', '60-89', '90+', 'unknown']"


def _forecast_steps(horizon: int = 12) -> str:
    """CTEs s1..s<horizon>: each step's shares are the previous shares times the pooled rates."""
    return ",\n".join(
        f"""s{k} AS (SELECT bk.bucket, coalesce(sum(prev.share * p.p), 0) AS share
       FROM buckets bk LEFT JOIN p ON p.c = bk.bucket LEFT JOIN s{k - 1} prev ON prev.bucket = p.a
       GROUP BY bk.bucket)"""
        for k in range(1, horizon + 1)
    )


ROLL_RATE_FORECAST_SQL = f"""WITH {_DEDUP_RANGE_SILVER},
b AS (SELECT loan_id, snapshot_date, {BUCKET} AS bucket FROM silver),
moves AS (SELECT x.bucket AS a, y.bucket AS c, count(*) AS n
          FROM b x JOIN b y ON x.loan_id = y.loan_id AND y.snapshot_date = CAST(x.snapshot_date + INTERVAL 1 MONTH AS DATE)
          WHERE x.snapshot_date BETWEEN DATE '2023-12-01' AND DATE '2024-11-01' GROUP BY 1, 2),
buckets AS (SELECT unnest({_FORECAST_BUCKETS}) AS bucket),
p AS (SELECT a, c, n / sum(n) OVER (PARTITION BY a) AS p FROM moves
      UNION ALL SELECT bucket, bucket, 1.0 FROM buckets WHERE bucket NOT IN (SELECT a FROM moves)),
last_month AS (SELECT bucket, count(*) AS c FROM b WHERE snapshot_date = DATE '2024-12-01' GROUP BY 1),
s0 AS (SELECT bk.bucket, coalesce(l.c, 0) / (SELECT sum(c) FROM last_month) AS share
       FROM buckets bk LEFT JOIN last_month l USING (bucket)),
{_forecast_steps()}
""" + "\nUNION ALL\n".join(f"SELECT {k} AS horizon, bucket, share FROM s{k}" for k in range(13))

VINTAGE_DEFAULT_CURVE_SQL = f"""WITH {_DEDUP_ALL_SILVER},
r AS (SELECT loan_start_date AS vintage, loan_id, mob, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS bad
      FROM silver WHERE loan_start_date IS NOT NULL),
g AS (SELECT vintage, mob, count(DISTINCT loan_id) AS loans,
             count(DISTINCT loan_id) FILTER (WHERE bad = 1) AS bad FROM r GROUP BY 1, 2),
fb AS (SELECT vintage, loan_id, min(mob) AS fm FROM r WHERE bad = 1 GROUP BY 1, 2)
SELECT g.vintage, g.mob, g.loans, g.bad, g.bad / g.loans AS bad_rate,
       (SELECT count(*) FROM fb WHERE fb.vintage = g.vintage AND fb.fm <= g.mob) AS cumulative_bad
FROM g"""

PORTFOLIO_BALANCE_BY_MONTH_SQL = f"""WITH {_DEDUP_RANGE_SILVER}
SELECT snapshot_date, count(*) AS loans, count(DISTINCT Customer_ID) AS customers,
       sum(CAST(loan_amt AS DOUBLE)) AS principal, sum(CAST(balance AS DOUBLE)) AS outstanding,
       coalesce(sum(CASE WHEN overdue_amt > 0 THEN CAST(overdue_amt AS DOUBLE) END), 0.0) AS overdue,
       CAST(sum(is_overdue) AS BIGINT) AS overdue_loans,
       CAST(count(*) FILTER (WHERE mob = 0) AS BIGINT) AS new_loans
FROM silver GROUP BY snapshot_date"""

_DEDUP_ROLLUP = f"{_DEDUP_RANGE_SILVER}, rollup AS ({ROLLUP_SELECT.format(source='silver')})"

TOP_EXPOSURE_CUSTOMERS_SQL = f"""WITH {_DEDUP_ROLLUP},
k AS (SELECT * FROM rollup WHERE Customer_ID IS NOT NULL),
r AS (SELECT snapshot_date, Customer_ID, Current_Outstanding_Balance, Active_Loans_Count,
             row_number() OVER (PARTITION BY snapshot_date ORDER BY Current_Outstanding_Balance DESC, Customer_ID)
               AS rank,
             Current_Outstanding_Balance / sum(Current_Outstanding_Balance) OVER (PARTITION BY snapshot_date) AS share
      FROM k)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, Customer_ID, Current_Outstanding_Balance, Active_Loans_Count, share
FROM r WHERE rank <= 10"""

EXPOSURE_CONCENTRATION_SQL = f"""WITH {_DEDUP_ROLLUP},
k AS (SELECT snapshot_date, Customer_ID, Current_Outstanding_Balance AS b FROM rollup
      WHERE Customer_ID IS NOT NULL AND Current_Outstanding_Balance > 0),
t AS (SELECT snapshot_date, count(*) AS customers, sum(b) AS total, sum(b * b) AS sq FROM k GROUP BY 1),
top AS (SELECT snapshot_date, Customer_ID, b,
               row_number() OVER (PARTITION BY snapshot_date ORDER BY b DESC, Customer_ID) AS rn FROM k)
SELECT t.snapshot_date, t.customers, t.total, t.sq / (t.total * t.total) AS hhi,
       top.Customer_ID AS top_customer, top.b / t.total AS top_share
FROM t JOIN top ON top.snapshot_date = t.snapshot_date AND top.rn = 1"""

CUSTOMER_ROLLING_DELINQUENCY_SQL = f"""WITH {silver_loans_cte(ALL_MONTHS)},
rollup AS ({ROLLUP_SELECT.format(source='silver')}),
ri AS (SELECT *, year(snapshot_date) * 12 + month(snapshot_date) AS mi FROM rollup WHERE Customer_ID IS NOT NULL)
SELECT a.Customer_ID, a.snapshot_date, max(b.Max_DPD) AS max_dpd_3m,
       CAST(sum(b.Overdue_Count) AS BIGINT) AS overdue_count_3m, CAST(count(*) AS INTEGER) AS months_in_window,
       a.Current_Outstanding_Balance - max(CASE WHEN b.mi = a.mi - 1 THEN b.Current_Outstanding_Balance END)
         AS balance_change
FROM ri a JOIN ri b ON a.Customer_ID = b.Customer_ID AND b.mi BETWEEN a.mi - 2 AND a.mi
WHERE a.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
GROUP BY a.Customer_ID, a.snapshot_date, a.Current_Outstanding_Balance"""

# Labels ------------------------------------------------------------------------------------

LABEL_RULE_GRID_SQL = f"""WITH {silver_loans_cte()},
rules AS (SELECT t, k FROM (VALUES (30), (60), (90)) a(t), (VALUES (3), (6), (12)) b(k))
SELECT s.loan_id, s.Customer_ID, CASE WHEN s.dpd >= r.t THEN 1 ELSE 0 END AS label,
       CAST(r.t AS VARCHAR) || 'dpd_' || CAST(r.k AS VARCHAR) || 'mob' AS label_def, s.snapshot_date
FROM silver s JOIN rules r ON s.mob = r.k"""

EVER_DELINQUENT_LABEL_SQL = f"""WITH {_DEDUP_ALL_SILVER},
w AS (SELECT loan_id, max(dpd) AS max_dpd FROM silver WHERE mob <= 6 GROUP BY loan_id)
SELECT s.loan_id, s.Customer_ID, w.max_dpd, CASE WHEN w.max_dpd >= 30 THEN 1 ELSE 0 END AS label,
       '30dpd_ever_6mob' AS label_def, s.snapshot_date
FROM silver s LEFT JOIN w ON s.loan_id = w.loan_id
WHERE s.mob = 6 AND s.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"""

LABEL_RATE_BY_MONTH_SQL = f"""WITH {silver_loans_cte()}
SELECT snapshot_date, count(*) AS labels, count(*) FILTER (WHERE dpd >= 30) AS positives,
       (count(*) FILTER (WHERE dpd >= 30)) / count(*) AS default_rate,
       count(*) FILTER (WHERE dpd IS NULL) AS null_dpd, count(*) FILTER (WHERE dpd IN (28, 29)) AS feb_short
FROM silver WHERE mob = 6 GROUP BY snapshot_date"""

OCCUPATION_AGE_DEFAULT_RATE_SQL = f"""WITH {silver_loans_cte()}, {silver_attributes_cte()},
l AS (SELECT Customer_ID, snapshot_date, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label FROM silver WHERE mob = 6)
SELECT a.Occupation_Category, a.Age_Group, count(*) AS labels, CAST(sum(l.label) AS BIGINT) AS positives,
       sum(l.label) / count(*) AS default_rate
FROM l JOIN silver_attr a ON a.Customer_ID = l.Customer_ID AND a.snapshot_date = l.snapshot_date
GROUP BY 1, 2"""

_PIT = "snapshot_date BETWEEN DATE '2022-12-01' AND DATE '2025-02-01' AND day(snapshot_date) = 1"
_PIT_FEATURES = ("Age, Annual_Income_Clean, debt_to_income_ratio, Credit_History_Age_Months, "
                 "positive_behavior_score, negative_behavior_score, total_engagement_score, Max_DPD, Overdue_Rate")


def _feature_rows_cte(where: str) -> str:
    return f"""{silver_loans_cte(where)}, {silver_financials_cte(where)}, {silver_attributes_cte(where)},
{silver_clickstream_cte(where)},
rollup AS ({ROLLUP_SELECT.format(source='silver')}),
fs AS (
  SELECT c.Customer_ID, c.snapshot_date, c.positive_behavior_score, c.negative_behavior_score,
         c.total_engagement_score, a.Age, f.Annual_Income_Clean, f.debt_to_income_ratio,
         f.Credit_History_Age_Months, r.Max_DPD, r.Overdue_Rate
  FROM silver_click c
  JOIN silver_attr a ON a.Customer_ID = c.Customer_ID AND a.snapshot_date = c.snapshot_date
  JOIN silver_fin f ON f.Customer_ID = c.Customer_ID AND f.snapshot_date = c.snapshot_date
  JOIN rollup r ON r.Customer_ID = c.Customer_ID AND r.snapshot_date = c.snapshot_date
),
lab AS (SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, snapshot_date
        FROM silver WHERE mob = 6)"""


TRAINING_SET_POINT_IN_TIME_SQL = f"""WITH {_feature_rows_cte(_PIT)}
SELECT l.loan_id, l.Customer_ID, l.label, l.snapshot_date, f.snapshot_date AS feature_date,
       {', '.join('f.' + c.strip() for c in _PIT_FEATURES.split(','))}
FROM lab l JOIN fs f
  ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)"""

LABEL_STORE_FEATURE_LEAKAGE_CHECK_SQL = f"""WITH {_feature_rows_cte(_PIT)},
pit AS (SELECT l.label, l.snapshot_date, f.snapshot_date AS feature_date, f.Max_DPD FROM lab l JOIN fs f
          ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)),
same AS (SELECT l.label, l.snapshot_date, f.snapshot_date AS feature_date, f.Max_DPD FROM lab l JOIN fs f
          ON f.Customer_ID = l.Customer_ID AND f.snapshot_date = l.snapshot_date)
SELECT 'point_in_time' AS "check", count(*) AS rows,
       count(*) FILTER (WHERE feature_date >= snapshot_date) AS leaking_rows,
       count(*) FILTER (WHERE Max_DPD >= 30 AND label = 1) AS max_dpd_at_label FROM pit
UNION ALL
SELECT 'same_month', count(*), count(*) FILTER (WHERE feature_date >= snapshot_date),
       count(*) FILTER (WHERE Max_DPD >= 30 AND label = 1) FROM same"""

# Profiles -----------------------------------------------------------------------------------

_SIGNAL_LIST = ", ".join(f"fe_{i}" for i in range(1, 21))

CLICKSTREAM_SIGNAL_STATS_SQL = f"""
WITH c AS (SELECT * FROM feature_clickstream WHERE {RANGE}),
u AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (v FOR signal IN ({_SIGNAL_LIST})))
SELECT snapshot_date, signal, count(v) AS n, count(*) - count(v) AS nulls, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM u GROUP BY snapshot_date, signal"""

CLICKSTREAM_OUTLIER_ROWS_SQL = f"""
WITH c AS (SELECT * FROM feature_clickstream WHERE {RANGE}),
u AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (v FOR signal IN ({_SIGNAL_LIST}))),
s AS (SELECT snapshot_date, signal, avg(v) AS mu, stddev_pop(v) AS sd FROM u GROUP BY 1, 2)
SELECT u.Customer_ID, u.snapshot_date, u.signal, u.v AS value, (u.v - s.mu) / s.sd AS z
FROM u JOIN s ON s.snapshot_date = u.snapshot_date AND s.signal = u.signal
WHERE u.v IS NOT NULL AND s.sd > 0 AND abs(u.v - s.mu) > 4 * s.sd"""

_RATIO_MEASURES = ["Annual_Income_Clean", "debt_to_income_ratio", "savings_rate", "credit_card_intensity",
                   "Credit_History_Age_Months"]

FINANCIAL_RATIO_STATS_BY_MONTH_SQL = f"WITH {silver_financials_cte()}\n" + "\nUNION ALL\n".join(
    f"""SELECT snapshot_date, '{m}' AS measure, count({m}) AS n, count(*) - count({m}) AS nulls,
       avg(CAST({m} AS DOUBLE)) AS mean, min(CAST({m} AS DOUBLE)) AS min, max(CAST({m} AS DOUBLE)) AS max
FROM silver_fin GROUP BY snapshot_date"""
    for m in _RATIO_MEASURES
)

PAYMENT_BEHAVIOUR_MIX_SQL = f"""WITH {silver_financials_cte()},
c AS (SELECT snapshot_date, Payment_Behaviour_Category, count(*) AS rows, count(DISTINCT Customer_ID) AS customers,
             count(*) FILTER (WHERE NOT coalesce(Payment_Behaviour LIKE '%Low_spent%'
                                                 OR Payment_Behaviour LIKE '%High_spent%', false)) AS from_junk
      FROM silver_fin GROUP BY 1, 2)
SELECT snapshot_date, Payment_Behaviour_Category, rows, customers, from_junk,
       rows / sum(rows) OVER (PARTITION BY snapshot_date) AS share
FROM c"""

OCCUPATION_UNMAPPED_VALUES_SQL = rf"""WITH {silver_attributes_cte()},
o AS (SELECT Occupation, count(*) AS rows, count(DISTINCT Customer_ID) AS customers
      FROM silver_attr WHERE Occupation_Category = 'Other' GROUP BY Occupation),
t AS (SELECT unnest(['Doctor', 'Engineer', 'Lawyer', 'Scientist', 'Teacher', 'Executive', 'Manager', 'Architect',
                     'Developer', 'Business', 'Entrepreneur', 'Mechanic', 'Technician']) AS title)
SELECT o.Occupation, o.rows, o.customers, t.title AS near_title
FROM o LEFT JOIN t ON lower(regexp_replace(o.Occupation, '^\s+|\s+$', '', 'g')) = lower(t.title)"""

CUSTOMER_FEED_COVERAGE_SQL = f"""
WITH k AS (
  SELECT DISTINCT Customer_ID, snapshot_date, 'loans' AS feed FROM lms_loan_daily WHERE {RANGE}
  UNION SELECT DISTINCT Customer_ID, snapshot_date, 'attributes' FROM features_attributes WHERE {RANGE}
  UNION SELECT DISTINCT Customer_ID, snapshot_date, 'financials' FROM features_financials WHERE {RANGE}
  UNION SELECT DISTINCT Customer_ID, snapshot_date, 'clickstream' FROM feature_clickstream WHERE {RANGE}
),
g AS (SELECT Customer_ID, snapshot_date, bool_or(feed = 'loans') AS in_loans,
             bool_or(feed = 'attributes') AS in_attributes, bool_or(feed = 'financials') AS in_financials,
             bool_or(feed = 'clickstream') AS in_clickstream
      FROM k WHERE Customer_ID IS NOT NULL GROUP BY 1, 2)
SELECT *, in_loans AND in_attributes AND in_financials AND in_clickstream AS complete FROM g"""

FEED_JOIN_LOSS_SQL = f"""WITH {silver_loans_cte()}, {silver_financials_cte()}, {silver_attributes_cte()},
{silver_clickstream_cte()},
rollup AS ({ROLLUP_SELECT.format(source='silver')}),
months AS (SELECT CAST(m AS DATE) AS snapshot_date
           FROM range(DATE '2023-01-01', DATE '2024-12-02', INTERVAL 1 MONTH) t(m)),
j1 AS (SELECT c.Customer_ID, c.snapshot_date FROM silver_click c
       JOIN silver_attr a ON a.Customer_ID = c.Customer_ID AND a.snapshot_date = c.snapshot_date),
j2 AS (SELECT j1.* FROM j1 JOIN silver_fin f ON f.Customer_ID = j1.Customer_ID AND f.snapshot_date = j1.snapshot_date),
j3 AS (SELECT j2.* FROM j2 JOIN rollup r ON r.Customer_ID = j2.Customer_ID AND r.snapshot_date = j2.snapshot_date)
SELECT m.snapshot_date,
  (SELECT count(*) FROM silver_click x WHERE x.snapshot_date = m.snapshot_date) AS clickstream_rows,
  (SELECT count(*) FROM silver_attr x WHERE x.snapshot_date = m.snapshot_date) AS attributes_rows,
  (SELECT count(*) FROM silver_fin x WHERE x.snapshot_date = m.snapshot_date) AS financials_rows,
  (SELECT count(*) FROM rollup x WHERE x.snapshot_date = m.snapshot_date) AS rollup_rows,
  (SELECT count(*) FROM j1 x WHERE x.snapshot_date = m.snapshot_date) AS after_attributes,
  (SELECT count(*) FROM j2 x WHERE x.snapshot_date = m.snapshot_date) AS after_financials,
  (SELECT count(*) FROM j3 x WHERE x.snapshot_date = m.snapshot_date) AS after_rollup
FROM months m"""

# Customer histories ---------------------------------------------------------------------------

OCCUPATION_HISTORY_SQL = f"""
WITH m AS (SELECT Customer_ID, snapshot_date, max(Occupation) AS Occupation FROM features_attributes
           WHERE {ALL_MONTHS} AND Customer_ID IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN lag(Occupation) OVER w IS NOT DISTINCT FROM Occupation
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
      FROM m WINDOW w AS (PARTITION BY Customer_ID ORDER BY snapshot_date)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY Customer_ID ORDER BY snapshot_date) AS version FROM c),
g AS (SELECT Customer_ID, version, any_value(Occupation) AS Occupation, min(snapshot_date) AS valid_from,
             count(*) AS months FROM v GROUP BY 1, 2)
SELECT Customer_ID, Occupation, valid_from,
       lead(valid_from) OVER (PARTITION BY Customer_ID ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY Customer_ID ORDER BY valid_from) IS NULL AS is_current, months
FROM g"""

FINANCIALS_MONTH_OVER_MONTH_SQL = f"""WITH {silver_financials_cte(ALL_MONTHS)},
d AS (SELECT DISTINCT * FROM silver_fin),
u AS (SELECT Customer_ID, snapshot_date, any_value(Annual_Income_Clean) AS inc,
             any_value(Monthly_Inhand_Salary) AS sal, any_value(debt_to_income_ratio) AS dti
      FROM d WHERE Customer_ID IS NOT NULL GROUP BY 1, 2 HAVING count(*) = 1)
SELECT a.Customer_ID, a.snapshot_date, CAST(a.inc AS DOUBLE) - CAST(b.inc AS DOUBLE) AS income_change,
       a.sal - b.sal AS salary_change, a.dti - b.dti AS dti_change
FROM u a JOIN u b ON a.Customer_ID = b.Customer_ID
  AND b.snapshot_date = CAST(a.snapshot_date - INTERVAL 1 MONTH AS DATE)
WHERE a.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"""

CUSTOMER_LOAN_COUNT_MISMATCH_SQL = f"""WITH {silver_loans_cte()}, {silver_financials_cte()},
l AS (SELECT Customer_ID, snapshot_date, count(DISTINCT loan_id) AS ledger_loans FROM silver GROUP BY 1, 2)
SELECT f.Customer_ID, f.snapshot_date, f.Num_of_Loan_Clean AS reported,
       coalesce(l.ledger_loans, 0) AS ledger_loans,
       CAST(f.Num_of_Loan_Clean - coalesce(l.ledger_loans, 0) AS BIGINT) AS difference
FROM silver_fin f LEFT JOIN l ON l.Customer_ID = f.Customer_ID AND l.snapshot_date = f.snapshot_date
WHERE f.Num_of_Loan_Clean IS NULL OR f.Num_of_Loan_Clean <> coalesce(l.ledger_loans, 0)"""


# Numeric columns of the feature store: signals, scores, demographics, financials and loan rollup.
_FEATURE_NUMERIC = (
    [f"fe_{i}" for i in range(1, 21)]
    + ["positive_behavior_score", "negative_behavior_score", "total_engagement_score", "Age", "Age_Risk_Score",
       "Annual_Income_Clean", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
       "Credit_Utilization_Ratio", "Credit_History_Age_Months", "debt_to_income_ratio", "savings_rate",
       "credit_card_intensity", "Total_Loan_Amount", "Current_Outstanding_Balance", "Active_Loans_Count", "Avg_DPD",
       "Max_DPD", "Total_Overdue_Amount", "Max_Overdue_Amount", "Overdue_Rate", "Avg_Payment_Ratio",
       "Avg_Overdue_Severity"]
)

EXPECTED_LOSS_PROVISION_SQL = f"""WITH {dedup_latest_cte(ALL_MONTHS)},
{silver_loans_cte("true", "latest")},
bucketed AS (
  SELECT *, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN '0' WHEN dpd < 30 THEN '1-29'
                 WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM silver
),
outcomes AS (
  SELECT snapshot_date, bucket, EXISTS (
    SELECT 1 FROM silver l WHERE l.loan_id = b.loan_id AND l.dpd >= 90
       AND l.snapshot_date > b.snapshot_date AND l.snapshot_date <= b.snapshot_date + INTERVAL 12 MONTH) AS bad
  FROM bucketed b
),
book AS (
  SELECT snapshot_date, bucket, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS balance
  FROM bucketed WHERE {RANGE} GROUP BY ALL
),
rated AS (
  SELECT b.snapshot_date, b.bucket, b.loans, b.balance, count(o.bucket) AS history_rows,
         CASE WHEN b.bucket = '90+' THEN 1.0
              ELSE CAST(count(*) FILTER (o.bad) AS DOUBLE) / NULLIF(count(o.bucket), 0) END AS pd
  FROM book b LEFT JOIN outcomes o ON o.bucket = b.bucket AND o.snapshot_date <= b.snapshot_date - INTERVAL 12 MONTH
  GROUP BY b.snapshot_date, b.bucket, b.loans, b.balance
)
SELECT *, balance * pd * 0.45 AS expected_loss FROM rated"""

FEATURE_CORRELATION_MATRIX_SQL = """
WITH fs AS (SELECT row_number() OVER () AS rid, * FROM ({feature_store})),
long AS (SELECT rid, feature, v
         FROM (SELECT rid, {typed} FROM fs)
         UNPIVOT INCLUDE NULLS (v FOR feature IN ({numeric}))),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS x, b.v AS y
          FROM long a JOIN long b ON a.rid = b.rid AND a.feature < b.feature)
SELECT feature_a, feature_b, count(x * y) AS n,
       CASE WHEN count(x * y) >= 2 AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
                 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(y, x) END AS corr
FROM pairs GROUP BY feature_a, feature_b""".format(
    feature_store=FEATURE_STORE_SQL,
    typed=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURE_NUMERIC),
    numeric=", ".join(_FEATURE_NUMERIC),
)


_DIRTY = {
    "Annual_Income": (
        f"suffix(Annual_Income, '_') AND {_num('Annual_Income', 'FLOAT')} IS NULL "
        f"AND {_num('inc', 'FLOAT')} IS NOT NULL",
        "Annual_Income IS NOT NULL AND Annual_Income_Clean IS NULL",
    ),
    "Num_of_Loan": (
        f"suffix(Num_of_Loan, '_') AND {_lint('Num_of_Loan')} IS NULL AND {_lint('nol')} IS NOT NULL",
        "Num_of_Loan IS NOT NULL AND Num_of_Loan_Clean IS NULL",
    ),
    "Credit_History_Age": (
        "false",
        "Credit_History_Age IS NOT NULL AND NOT regexp_matches(Credit_History_Age, '([0-9]+) Years and ([0-9]+) Months')",
    ),
    "Amount_invested_monthly": (
        "false",
        f"Amount_invested_monthly IS NOT NULL AND {_num('Amount_invested_monthly', 'DOUBLE')} IS NULL",
    ),
    "Monthly_Inhand_Salary": ("false", "false"),
    "Payment_Behaviour": (
        "false",
        "Payment_Behaviour IS NOT NULL AND NOT (Payment_Behaviour LIKE '%Low_spent%' "
        "OR Payment_Behaviour LIKE '%High_spent%')",
    ),
}

FINANCIAL_DIRTY_VALUE_PROFILE_SQL = (
    f"WITH {silver_financials_cte()},\nd AS (SELECT f.*, "
    f"{_num('inc', 'FLOAT')} AS Annual_Income_Clean, {_lint('nol')} AS Num_of_Loan_Clean FROM fin_repaired f)\n"
) + "\nUNION ALL\n".join(
    f"""SELECT snapshot_date, '{column}' AS "column", count(*) AS total, count(*) - count({column}) AS nulls,
       count(*) FILTER (WHERE {repaired}) AS repaired, count(*) FILTER (WHERE {unusable}) AS unusable
FROM d GROUP BY snapshot_date"""
    for column, (repaired, unusable) in _DIRTY.items()
)

_NULL_PROFILE_COLUMNS = [
    c for c in FEATURE_STORE_COLUMNS
    if c not in ("Customer_ID", "snapshot_date", "feature_creation_timestamp", "feature_store_version")
]

FEATURE_NULL_PROFILE_SQL = f"WITH fs AS ({FEATURE_STORE_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT snapshot_date, '{c}' AS "column", count(*) AS rows, count(*) - count({c}) AS nulls,
       (count(*) - count({c})) / count(*) AS null_share FROM fs GROUP BY snapshot_date"""
    for c in _NULL_PROFILE_COLUMNS
)

ROW_COUNT_AUDIT_SQL = BACKFILL_SQL.replace(
    "counts AS (",
    """counts AS (
  SELECT 'raw_loans' AS t, CAST(date_trunc('month', snapshot_date) AS DATE) AS snapshot_date FROM lms_loan_daily
  UNION ALL SELECT 'raw_attributes', CAST(date_trunc('month', snapshot_date) AS DATE) FROM features_attributes
  UNION ALL SELECT 'raw_financials', CAST(date_trunc('month', snapshot_date) AS DATE) FROM features_financials
  UNION ALL SELECT 'raw_clickstream', CAST(date_trunc('month', snapshot_date) AS DATE) FROM feature_clickstream
  UNION ALL SELECT 'customer_loan_rollup', snapshot_date FROM rollup
  UNION ALL""",
).replace(
    "'label_store', 'feature_store']) AS t)",
    "'label_store', 'feature_store', 'raw_loans', 'raw_attributes', 'raw_financials', 'raw_clickstream',\n"
    "                          'customer_loan_rollup']) AS t)",
).replace('SELECT tables.t AS "table", months.snapshot_date,', "SELECT tables.t AS stage, months.snapshot_date,")

RERUN_MONTH_SQL = f"""SELECT "table", rows, rows AS rows_before FROM ({BACKFILL_SQL}) AS full_run
WHERE snapshot_date = DATE '2024-03-01'"""



def _decile_bins(values: str, keys: str) -> str:
    """CTEs `ranked`, `edges`: exact decile edges of the non-null `v` of `values` per feature.

    Edge k is the least value with at least k/10 of the values at or below it.
    """
    return f"""
ranked AS (SELECT feature, v,
                  count(*) OVER (PARTITION BY feature ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                  count(*) OVER (PARTITION BY feature) AS n
           FROM ({values}) WHERE v IS NOT NULL),
edges AS (SELECT feature, k, min(v) FILTER (WHERE le * 10 >= k * n) AS e
          FROM ranked, range(1, 10) t(k) GROUP BY feature, k)"""


def _bin(long: str) -> str:
    return (f"CASE WHEN {long}.v IS NULL THEN 11 ELSE 1 + (SELECT count(*) FROM edges "
            f"WHERE edges.feature = {long}.feature AND {long}.v > edges.e) END")


_PSI_FEATURES = ["Annual_Income_Clean", "debt_to_income_ratio", "Credit_History_Age_Months",
                 "total_engagement_score", "Max_DPD", "Overdue_Rate"]

FEATURE_DRIFT_PSI_SQL = f"""
WITH fs AS ({FEATURE_STORE_SQL}),
long AS (SELECT snapshot_date, feature, v
         FROM (SELECT snapshot_date, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PSI_FEATURES)} FROM fs)
         UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_PSI_FEATURES)}))),
{_decile_bins("SELECT feature, v FROM long WHERE snapshot_date = DATE '2023-01-01'", "feature")},
binned AS (SELECT snapshot_date, feature, {_bin("long")} AS bin FROM long),
counts AS (SELECT snapshot_date, feature, bin, count(*) AS c FROM binned GROUP BY ALL),
totals AS (SELECT snapshot_date, feature, sum(c) AS rows FROM counts GROUP BY ALL),
grid AS (SELECT t.snapshot_date, t.feature, t.rows, b.bin,
                coalesce(c.c, 0) / t.rows AS m
         FROM totals t CROSS JOIN range(1, 12) b(bin)
         LEFT JOIN counts c ON c.snapshot_date = t.snapshot_date AND c.feature = t.feature AND c.bin = b.bin),
base AS (SELECT feature, bin, m AS b FROM grid WHERE snapshot_date = DATE '2023-01-01')
SELECT g.snapshot_date, g.feature, CAST(max(g.rows) AS BIGINT) AS rows,
       sum((greatest(g.m, 0.0001) - greatest(coalesce(base.b, 0), 0.0001))
           * ln(greatest(g.m, 0.0001) / greatest(coalesce(base.b, 0), 0.0001))) AS psi
FROM grid g LEFT JOIN base ON base.feature = g.feature AND base.bin = g.bin
GROUP BY g.snapshot_date, g.feature"""

_IV_FEATURES = ["Age", "Annual_Income_Clean", "debt_to_income_ratio", "Credit_History_Age_Months",
                "positive_behavior_score", "negative_behavior_score", "total_engagement_score", "Max_DPD",
                "Overdue_Rate"]

INFORMATION_VALUE_BY_FEATURE_SQL = f"""
WITH ts AS ({TRAINING_SET_POINT_IN_TIME_SQL}),
long AS (SELECT label, feature, v
         FROM (SELECT label, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _IV_FEATURES)} FROM ts)
         UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_IV_FEATURES)}))),
{_decile_bins("SELECT feature, v FROM long", "feature")},
binned AS (SELECT feature, label, {_bin("long")} AS bin FROM long),
counts AS (SELECT feature, bin, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
           FROM binned GROUP BY ALL),
totals AS (SELECT feature, sum(n0) AS t0, sum(n1) AS t1 FROM counts GROUP BY ALL)
SELECT c.feature, CAST(max(t.t0 + t.t1) AS BIGINT) AS rows, CAST(max(t.t1) AS BIGINT) AS positives,
       CASE WHEN max(t.t0) > 0 AND max(t.t1) > 0 THEN
         sum((greatest(c.n0 / nullif(t.t0, 0), 0.0001) - greatest(c.n1 / nullif(t.t1, 0), 0.0001))
             * ln(greatest(c.n0 / nullif(t.t0, 0), 0.0001) / greatest(c.n1 / nullif(t.t1, 0), 0.0001))) END AS iv
FROM counts c JOIN totals t USING (feature)
GROUP BY c.feature"""


_LATEST = ["Age_Group", "Payment_Behaviour_Category", "debt_to_income_ratio", "Max_DPD", "Overdue_Rate",
           "total_engagement_score"]

# Among several rows of a customer's latest month the pick is the greatest by the listed columns in order.
CUSTOMER_LATEST_FEATURES_SQL = f"""
SELECT Customer_ID, snapshot_date, {", ".join(_LATEST)}
FROM ({FEATURE_STORE_SQL}) AS fs
WHERE Customer_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Customer_ID
                           ORDER BY snapshot_date DESC, {", ".join(c + " DESC NULLS LAST" for c in _LATEST)}) = 1"""


# DuckDB's names of the column types the feeds use, as Spark names them.
_SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END"""


def _feed_check(table: str, declared) -> str:
    values = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in declared.fields)
    return f"""SELECT '{table}' AS feed, coalesce(d.c, f.column_name) AS "column", d.t AS declared_type,
       f.found_type,
       CASE WHEN d.c IS NULL THEN 'extra' WHEN f.column_name IS NULL THEN 'missing'
            WHEN d.t <> f.found_type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM (VALUES {values}) AS d(c, t)
FULL JOIN (SELECT column_name, {_SPARK_TYPE} AS found_type FROM (DESCRIBE {table})) AS f ON f.column_name = d.c"""


FEED_SCHEMA_VALIDATION_SQL = "\nUNION ALL\n".join(_feed_check(table, declared) for table, declared in FEEDS.values())


MISSING_DEFAULT_LABELS_SQL = f"""WITH {silver_loans_cte()},
loans AS (
  SELECT loan_id, CAST(min(snapshot_date - to_months(mob)) AS DATE) AS first_month, max(snapshot_date) AS last_snapshot
  FROM silver GROUP BY loan_id
),
due AS (SELECT *, CAST(first_month + INTERVAL 6 MONTH AS DATE) AS due_month FROM loans)
SELECT loan_id, first_month, due_month, last_snapshot,
       CASE WHEN EXISTS (SELECT 1 FROM silver s WHERE s.loan_id = due.loan_id AND s.snapshot_date = due_month) THEN 'other_mob'
            WHEN last_snapshot < due_month THEN 'ended' ELSE 'gap' END AS reason
FROM due
WHERE due_month BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.loan_id = due.loan_id AND s.mob = 6)"""

# The ledger as known k months later, for every k, is written out in full here.
PORTFOLIO_RESTATEMENT_HISTORY_SQL = f"""WITH arrived AS (
  SELECT l.*, k FROM lms_loan_daily l, range(1, 13) AS r(k)
  WHERE {ALL_MONTHS} AND ingested_at < CAST(snapshot_date + to_months(CAST(k AS INTEGER)) AS TIMESTAMP) AT TIME ZONE 'UTC'
),
known AS (
  SELECT * REPLACE (loan_id || '/' || k AS loan_id) FROM arrived
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date, k ORDER BY ingested_at DESC, Customer_ID, loan_start_date,
                             tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance) = 1
),
{silver_loans_cte("TRUE", "known")},
numbered AS (SELECT *, CAST(split_part(loan_id, '/', -1) AS INTEGER) AS k, regexp_replace(loan_id, '/[0-9]+$', '') AS loan FROM silver)
SELECT snapshot_date, k AS months_after, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS outstanding,
       sum(CASE WHEN overdue_amt > 0 THEN CAST(overdue_amt AS DOUBLE) ELSE 0 END) AS overdue, sum(CAST(paid_amt AS DOUBLE)) AS paid,
       count(*) FILTER (WHERE first_k > 1) AS late_loans
FROM (SELECT *, min(k) OVER (PARTITION BY loan, snapshot_date) AS first_k FROM numbered) AS n
GROUP BY snapshot_date, k"""

LOAN_PREPAYMENT_EVENTS_SQL = f"""WITH latest AS (
  SELECT *, {_lint('installment_num')} AS elapsed FROM lms_flex_daily WHERE {ALL_MONTHS}
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingested_at DESC) = 1
)
SELECT loan_id, Customer_ID, snapshot_date, tenure - elapsed AS months_early, {_num('paid_amt', 'DOUBLE')} - due_amt AS prepaid_amt
FROM latest WHERE lower(trim(loan_status)) = 'closed' AND balance = 0 AND elapsed < tenure
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1"""


_BOOK_COLUMNS = """Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance,
  snapshot_date, ingested_at"""
#: CTEs `book`, both ledgers with the ledger's name before `loan_id`, and `silver`, the same rows typed.
_BOOK = f"""book AS (
  SELECT 'lms_loan_daily/' || loan_id AS loan_id, {_BOOK_COLUMNS}, NULL AS loan_status FROM lms_loan_daily WHERE {ALL_MONTHS}
  UNION ALL SELECT 'lms_flex_daily/' || loan_id, {_BOOK_COLUMNS}, loan_status FROM lms_flex_daily WHERE {ALL_MONTHS})"""

FALLBACK_DEFAULT_RATES_SQL = f"""WITH {_feature_rows_cte(_PIT)},
pairs AS (
  SELECT l.label, a.Occupation_Category AS o, a.Age_Group AS g, f.Payment_Behaviour_Category AS p
  FROM lab l
  JOIN silver_click c ON c.Customer_ID = l.Customer_ID AND c.snapshot_date = CAST(l.snapshot_date - INTERVAL 6 MONTH AS DATE)
  JOIN silver_attr a ON a.Customer_ID = c.Customer_ID AND a.snapshot_date = c.snapshot_date
  JOIN silver_fin f ON f.Customer_ID = c.Customer_ID AND f.snapshot_date = c.snapshot_date
  JOIN rollup r ON r.Customer_ID = c.Customer_ID AND r.snapshot_date = c.snapshot_date),
grid AS (
  SELECT * FROM (SELECT unnest({[*attributes.OCCUPATION_CLASSES, attributes.OTHER_OCCUPATION]}) AS o),
    (SELECT unnest({[*[b for _, b in attributes.AGE_BANDS], attributes.AGE_BAND_ELSE]}) AS g),
    (SELECT unnest(['Low_Spender', 'Medium_Spender', 'High_Spender']) AS p)),
counted AS (
  SELECT grid.*, count(label) FILTER (WHERE x.o = grid.o AND x.g = grid.g AND x.p = grid.p) AS n3,
         count(label) FILTER (WHERE x.o = grid.o AND x.g = grid.g) AS n2, count(label) FILTER (WHERE x.o = grid.o) AS n1,
         coalesce(sum(label) FILTER (WHERE x.o = grid.o AND x.g = grid.g AND x.p = grid.p), 0) AS d3,
         sum(label) FILTER (WHERE x.o = grid.o AND x.g = grid.g) AS d2, sum(label) FILTER (WHERE x.o = grid.o) AS d1,
         count(label) AS n0, sum(label) AS d0
  FROM grid LEFT JOIN pairs x ON TRUE GROUP BY ALL)
SELECT o AS Occupation_Category, g AS Age_Group, p AS Payment_Behaviour_Category, n3 AS pairs, d3 AS positives,
       CASE WHEN n3 >= 100 THEN 'combination' WHEN n2 >= 100 THEN 'occupation_age' WHEN n1 >= 100 THEN 'occupation' ELSE 'all' END AS level,
       CASE WHEN n3 >= 100 THEN d3 / n3 WHEN n2 >= 100 THEN d2 / n2 WHEN n1 >= 100 THEN d1 / n1 ELSE d0 / nullif(n0, 0) END AS default_rate
FROM counted"""

TIME_TO_DEFAULT_CURVE_SQL = f"""WITH {_BOOK},
latest AS (
  SELECT * FROM book QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingested_at DESC) = 1),
{silver_loans_cte('TRUE', 'latest')},
months AS (
  SELECT s.loan_id, s.snapshot_date, date_trunc('month', min(s.loan_start_date) OVER (PARTITION BY s.loan_id)) AS vintage,
         coalesce(dpd >= 30, FALSE) OR coalesce(lower(trim(loan_status)) = 'written_off', FALSE) AS bad
  FROM silver s JOIN latest l ON s.loan_id = l.loan_id AND s.snapshot_date = l.snapshot_date),
loans AS (
  SELECT CAST(vintage AS DATE) AS vintage, bool_or(bad) AS defaulted,
         CAST(date_diff('month', vintage, coalesce(min(snapshot_date) FILTER (WHERE bad), max(snapshot_date))) AS INTEGER) AS age
  FROM months WHERE vintage IS NOT NULL GROUP BY loan_id, months.vintage),
ends AS (
  SELECT vintage, age, (SELECT count(*) FROM loans o WHERE o.vintage = l.vintage AND o.age >= l.age) AS at_risk,
         count(*) FILTER (WHERE defaulted) AS defaults, count(*) FILTER (WHERE NOT defaulted) AS leavers
  FROM loans l GROUP BY vintage, age)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY vintage ORDER BY age) AS survival FROM ends"""

#: Every pair of a grant and another loan of the same customer, which only small tables allow.
EXPOSURE_AT_GRANT_SQL = f"""WITH {_BOOK}, {silver_loans_cte('TRUE', 'book')},
first_rows AS (
  SELECT * FROM book QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date, ingested_at DESC,
                                                Customer_ID DESC NULLS LAST, loan_start_date DESC NULLS LAST) = 1),
grants AS (
  SELECT loan_id, Customer_ID, loan_start_date FROM first_rows WHERE Customer_ID IS NOT NULL AND loan_start_date IS NOT NULL),
days AS (SELECT DISTINCT loan_start_date AS day FROM grants),
known AS (
  SELECT day, s.* FROM days JOIN silver s ON s.ingested_at < CAST(day AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY day, s.loan_id ORDER BY s.snapshot_date DESC, s.ingested_at DESC,
                             s.Customer_ID DESC NULLS LAST, s.balance DESC, s.dpd DESC NULLS LAST) = 1),
owed AS (
  SELECT DISTINCT k.day, k.loan_id, k.Customer_ID, k.dpd, b.balance
  FROM known k JOIN book b ON b.loan_id = k.loan_id AND b.snapshot_date = k.snapshot_date AND b.ingested_at = k.ingested_at
    AND b.Customer_ID = k.Customer_ID AND CAST(b.balance AS FLOAT) = k.balance
  WHERE b.balance > 0)
SELECT split_part(g.loan_id, '/', 1) AS ledger, split_part(g.loan_id, '/', 2) AS loan_id, g.Customer_ID, g.loan_start_date,
       count(o.loan_id) AS other_loans, coalesce(sum(o.balance), 0) AS exposure, max(o.dpd) AS worst_dpd
FROM grants g LEFT JOIN owed o ON o.day = g.loan_start_date AND o.Customer_ID = g.Customer_ID AND o.loan_id <> g.loan_id
GROUP BY ALL"""

#: The rollup is built anew for every delivery that touched a customer month.
ROLLUP_CHANGE_FEED_SQL = f"""WITH {_BOOK},
sent AS (
  SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS delivery_date FROM book
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)
    ORDER BY ingested_at DESC, {', '.join(f'{c} DESC NULLS LAST' for c in ('Customer_ID', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'))}) = 1),
{silver_loans_cte('TRUE', 'sent')},
spans AS (
  SELECT b.loan_id, b.snapshot_date, b.Customer_ID, b.delivery_date, coalesce(b.balance, 0) AS owed, s.dpd,
         lead(b.delivery_date) OVER (PARTITION BY b.loan_id, b.snapshot_date ORDER BY b.delivery_date) AS until
  FROM sent b JOIN silver s ON s.loan_id = b.loan_id AND s.snapshot_date = b.snapshot_date AND s.ingested_at = b.ingested_at),
days AS (
  SELECT Customer_ID, snapshot_date, delivery_date AS day FROM spans WHERE Customer_ID IS NOT NULL
  UNION SELECT Customer_ID, snapshot_date, until FROM spans WHERE Customer_ID IS NOT NULL AND until IS NOT NULL),
totals AS (
  SELECT d.day AS delivery_date, d.Customer_ID, d.snapshot_date, count(s.loan_id) AS loans,
         CAST(round(coalesce(sum(CAST(s.owed AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS outstanding, max(s.dpd) AS max_dpd
  FROM days d LEFT JOIN spans s ON s.Customer_ID = d.Customer_ID AND s.snapshot_date = d.snapshot_date
    AND s.delivery_date <= d.day AND (s.until IS NULL OR s.until > d.day)
  GROUP BY ALL)
SELECT * FROM totals
QUALIFY row(loans, outstanding, max_dpd) IS DISTINCT FROM
        lag(row(loans, outstanding, max_dpd)) OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY delivery_date)"""

# Job name -> SQL stating its result.
RESULT_SQL: dict[str, str] = {
    "time_to_default_curve": TIME_TO_DEFAULT_CURVE_SQL,
    "exposure_at_grant": EXPOSURE_AT_GRANT_SQL,
    "rollup_change_feed": ROLLUP_CHANGE_FEED_SQL,
    "bronze_loans": BRONZE_LOANS_SQL,
    "bronze_attributes": BRONZE_ATTRIBUTES_SQL,
    "bronze_financials": BRONZE_FINANCIALS_SQL,
    "bronze_clickstream": BRONZE_CLICKSTREAM_SQL,
    "silver_loans": SILVER_LOANS_SQL,
    "silver_financials": SILVER_FINANCIALS_SQL,
    "silver_attributes": SILVER_ATTRIBUTES_SQL,
    "silver_clickstream": SILVER_CLICKSTREAM_SQL,
    "label_store": LABEL_STORE_SQL,
    "feature_store": FEATURE_STORE_SQL,
    "month_range_slice": MONTH_RANGE_SLICE_SQL,
    "backfill": BACKFILL_SQL,
    "label_store_readback": LABEL_STORE_READBACK_SQL,
    "feature_store_readback": FEATURE_STORE_READBACK_SQL,
    "ledger_dedup_latest": LEDGER_DEDUP_LATEST_SQL,
    "duplicate_ledger_rows": DUPLICATE_LEDGER_ROWS_SQL,
    "ledger_gap_detection": LEDGER_GAP_DETECTION_SQL,
    "ledger_quarantine": LEDGER_QUARANTINE_SQL,
    "off_cycle_snapshot_rows": OFF_CYCLE_SNAPSHOT_ROWS_SQL,
    "customer_key_mismatch": CUSTOMER_KEY_MISMATCH_SQL,
    "clickstream_signal_stats": CLICKSTREAM_SIGNAL_STATS_SQL,
    "clickstream_outlier_rows": CLICKSTREAM_OUTLIER_ROWS_SQL,
    "customer_feed_coverage": CUSTOMER_FEED_COVERAGE_SQL,
    "occupation_history": OCCUPATION_HISTORY_SQL,
    "financial_dirty_value_profile": FINANCIAL_DIRTY_VALUE_PROFILE_SQL,
    "row_count_audit": ROW_COUNT_AUDIT_SQL,
    "rerun_month": RERUN_MONTH_SQL,
    "feed_schema_validation": FEED_SCHEMA_VALIDATION_SQL,
    "portfolio_restatement_history": PORTFOLIO_RESTATEMENT_HISTORY_SQL,
    "loan_prepayment_events": LOAN_PREPAYMENT_EVENTS_SQL,
}
