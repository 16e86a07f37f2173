"""The loan rollup kept by deliveries, on made-up loans, against a rebuild from all rows."""

from pyspark.sql import DataFrameWriter

from creditmart.plans import queries, rollup_feed
from creditmart.sources.lake import fresh_dir
from tests.test_loan_book import book, day, row

COLUMNS = ["delivery_date", "Customer_ID", "snapshot_date", "loans", "outstanding", "max_dpd"]


def rows_of(df):
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=repr)


def test_corrections_take_back_what_they_replace(spark):
    folder = fresh_dir(spark, "rollup-feed-test")
    first = [
        row("A", "c", day(1), day(2), day(2, 3), overdue=20.0, balance=100.0),
        row("B", "c", day(1), day(2), day(2, 3), balance=50.25),
        row("N", None, day(1), day(2), day(2, 3)),
    ]
    rollup_feed.update(book(spark, first), folder)
    expected = [(day(2, 3), "c", day(2), 2, 150.25, 62)]
    assert rows_of(rollup_feed.read_changes(spark, folder)) == expected

    # The greatest days past due fall, then a loan moves away, then the last one does; one row only repeats.
    later = [
        row("A", "c", day(1), day(2), day(2, 5), balance=100.0),
        row("B", "c", day(1), day(2), day(2, 6), balance=50.25),
        row("B", "d", day(1), day(2), day(2, 7), balance=50.25),
        row("A", None, day(1), day(2), day(2, 8), balance=100.0),
    ]
    rollup_feed.update(book(spark, [*first, *later[:2]]), folder)
    rollup_feed.update(book(spark, [*first, *later]), folder)
    rollup_feed.update(book(spark, [*first, *later]), folder)
    expected += [
        (day(2, 5), "c", day(2), 2, 150.25, 0),
        (day(2, 7), "c", day(2), 1, 100.0, 0),
        (day(2, 7), "d", day(2), 1, 50.25, 0),
        (day(2, 8), "c", day(2), 0, 0.0, None),
    ]
    assert rows_of(rollup_feed.read_changes(spark, folder)) == sorted(expected, key=repr)
    stands = {r["Customer_ID"]: tuple(r)[2:] for r in rollup_feed.read_rollup(spark, folder).collect()}
    assert stands == {"c": (0, 0.0, None), "d": (1, 50.25, 0)}


def test_several_runs_equal_one(spark, odd_dir):
    months = queries._loan_book_months(spark, odd_dir)
    folder = fresh_dir(spark, "rollup-feed-runs")
    for until in ("2023-06-10", "2024-02-01", "2030-01-01"):
        rollup_feed.update(months.where(f"ingested_at < timestamp'{until}'"), folder)
    assert rows_of(rollup_feed.read_changes(spark, folder)) == rows_of(queries.rollup_change_feed(spark, odd_dir))


def test_months_are_written_without_sorting_all_rows(spark, monkeypatch):
    setting, write, held = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(setting)

    def noted(self, path, *args, **options):
        held.append(int(spark.conf.get(setting)))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rollup_feed.update(book(spark, [row("A", "c", day(1), day(2), day(2, 3))]), fresh_dir(spark, "rollup-feed-test"))
    assert min(held) >= 28 and spark.conf.get(setting) == before
