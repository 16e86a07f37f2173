"""Questions to both ledgers, on made-up loans whose answers are worked out by hand; extreme arrears."""

import datetime as dt
from pyspark.sql import types as T

from creditmart import schemas
from creditmart.operators import loan_book, portfolio
from creditmart.sources.lake import fresh_dir


def day(month, d=1, year=2023):
    return dt.date(year, month, d)


def row(loan, customer, start, month, arrived, overdue=0.0, balance=100.0, num="1", due=10.0):
    at = dt.datetime.combine(arrived, dt.time(), dt.timezone.utc)
    return (loan, customer, start, 12, num, 1000.0, due, "10", overdue, balance, month, at)


def book(spark, fixed, flexible=()):
    flex_schema = T.StructType([*schemas.LEDGER.fields, T.StructField("loan_status", T.StringType())])
    return loan_book.loan_book(spark.createDataFrame(fixed, schemas.LEDGER), spark.createDataFrame(list(flexible), flex_schema))


def test_loans_that_leave_are_neither_good_nor_bad(spark):
    fixed = [row("A", "c", day(1), day(m), day(m, 3), overdue=20.0 if m == 3 else 0.0) for m in (1, 2, 3, 4)]
    fixed += [row("B", "c", day(1), day(m), day(m, 3)) for m in (1, 2)]
    fixed += [row("C", "c", day(1, 20), day(m), day(m, 3)) for m in (2, 3, 4, 5)]
    # A correction takes back what would have been a default.
    fixed += [row("D", "c", day(1), day(2), day(2, 3), overdue=50.0), row("D", "c", day(1), day(2), day(2, 9)), row("E", "c", None, day(2), day(2, 3))]
    flexible = [(*row("A", "c", day(1), day(2), day(2, 3)), " Written_Off")]
    found = loan_book.time_to_default(book(spark, fixed, flexible)).orderBy("age").collect()
    assert [tuple(r)[1:5] for r in found] == [(1, 5, 1, 2), (2, 2, 1, 0), (4, 1, 0, 1)]
    assert [round(r["survival"], 6) for r in found] == [0.8, 0.4, 0.4]


def test_debt_counts_as_known_on_the_day_of_the_grant(spark):
    fixed = [
        row("A", "c", day(1), day(1), day(1, 3), balance=100.0),
        row("A", "c", day(1), day(2), day(2, 3), balance=90.0, overdue=10.0),
        row("A", "c", day(1), day(2), day(5, 3), balance=5.0),  # arrives after the next grant
        row("B", "c", day(3), day(3), day(3, 4), balance=500.0),
        row("B", "c", day(3), day(2), day(2, 27), balance=0.5),  # the loan's own rows never count
        row("C", "other", day(4), day(4), day(4, 2)),
        row("D", "c", day(6), day(6), day(6, 2)),
        row("B", "moved", day(3), day(5), day(5, 9)),  # from now on another customer's debt
    ]
    found = {r["loan_id"]: tuple(r)[4:] for r in loan_book.exposure_at_grant(book(spark, fixed)).collect()}
    assert found == {"A": (0, 0.0, None), "B": (1, 90.0, 31), "C": (0, 0.0, None), "D": (1, 5.0, 0)}


def test_expected_loss_uses_only_outcomes_known_by_the_month(spark):
    def silver(last_month_of_a):
        # Loan A turns bad after exactly twelve months, B after thirteen, C ends before.
        rows = [("A", day(1), 0, 100.0), ("A", last_month_of_a, 90, 100.0), ("B", day(1), 0, 50.0), ("B", day(2, year=2024), 95, 50.0)]
        rows += [("C", day(1), 0, 10.0), ("D", day(1, year=2024), 0, 200.0), ("E", day(1, year=2024), None, 7.0)]
        return spark.createDataFrame(rows, "loan_id string, snapshot_date date, dpd int, balance double")

    found = {(r[0], r[1]): tuple(r)[2:] for r in portfolio.expected_loss(silver(day(1, year=2024)), loss_share=0.3).collect()}
    assert found[day(1), "0"] == (3, 160.0, 0, None, None)
    loans, balance, history, chance, loss = found[day(1, year=2024), "0"]
    assert (loans, balance, history) == (1, 200.0, 3) and abs(chance - 1 / 3) < 1e-12 and abs(loss - 20) < 1e-9
    assert found[day(1, year=2024), "90+"] == (1, 100.0, 0, 1.0, 30.0)
    assert found[day(1, year=2024), "unknown"] == (1, 7.0, 0, None, None)
    later = {(r[0], r[1]): r["pd"] for r in portfolio.expected_loss(silver(day(3, year=2024))).collect()}
    assert later[day(1, year=2024), "0"] == 0.0
