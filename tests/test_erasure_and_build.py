"""Erasing customers and building from CSV files end in the tables that a plain backfill would write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart import schemas
from creditmart.operators.months import months_in_range
from creditmart.plans import build, pipeline
from creditmart.sources.csv_feed import csv_writer
from creditmart.sources.feeds import FeedSchemaError, read_feed
from creditmart.sources.lake import Lake, fresh_dir

START, END = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
HOT = "CU9999999999"


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return {feed: read_feed(spark, odd_dir, feed) for feed in schemas.FEEDS}


def tables(ctx):
    rows = {t: ctx.read(t, months_in_range(START, END)).collect() for t in pipeline.BACKFILL_TABLES}
    return {t: sorted(tuple(map(str, r)) for r in found) for t, found in rows.items()}


def built(spark, raw):
    ctx = pipeline.context(spark, "", fresh_dir(spark, "mart"), raw=raw)
    pipeline.backfill(ctx, START, END)
    return ctx


def test_erased_customers_leave_no_row_and_other_months_stay(spark, raw):
    # The customer's keys of one month are made up in other spellings; the other month has none of them.
    there = F.col("snapshot_date") == F.lit(START)
    odd = {f: df.where(F.coalesce(F.trim("Customer_ID") != HOT, F.lit(True)) | there) for f, df in raw.items()}
    odd["loans"] = odd["loans"].withColumn("Customer_ID", F.when(F.col("Customer_ID") == HOT, " cu9999999999 ").otherwise(F.col("Customer_ID")))
    ctx = built(spark, odd)
    before = {t: ctx.lake.stored_writes(t, [END])[END] for t in pipeline.BACKFILL_TABLES}
    erased = {(r.table, r.snapshot_date): (r.rows_erased, r.rows_left) for r in pipeline.erase_customers(ctx, [HOT.lower()]).collect()}
    assert erased["bronze_loans", START][0] > 0 and erased["bronze_loans", END][0] == 0
    assert before == {t: ctx.lake.stored_writes(t, [END])[END] for t in pipeline.BACKFILL_TABLES}
    theirs = F.coalesce(F.upper(F.trim("Customer_ID")) == HOT, F.lit(False))
    assert tables(ctx) == tables(built(spark, {f: df.where(~theirs) for f, df in odd.items()}))
    again = pipeline.erase_customers(ctx, [HOT, "nobody"]).collect()
    assert {(r.table, r.snapshot_date): (r.rows_erased, r.rows_left) for r in again} == {k: (0, left) for k, (_, left) in erased.items()}


@pytest.fixture
def shuffled(monkeypatch):
    """The tables written after a shuffle of their rows."""
    tables, write = [], Lake.write_months

    def noted(self, table, df, months, schema, run_id=None, rebalance=True):
        tables.extend([table] if rebalance else [])
        return write(self, table, df, months, schema, run_id, rebalance)

    monkeypatch.setattr(Lake, "write_months", noted)
    return tables


def test_erasing_does_not_shuffle_what_stays(spark, raw, shuffled):
    ctx = built(spark, raw)
    shuffled.clear()
    erased = pipeline.erase_customers(ctx, [HOT])
    assert erased.where("rows_erased > 0").count() > 0 and shuffled == []


def test_only_the_stores_are_shuffled_by_month(spark, raw, shuffled):
    built(spark, raw)
    assert sorted(shuffled) == ["label_store"]


def test_late_rows_are_landed_without_a_shuffle(spark, raw, shuffled):
    ctx = pipeline.context(spark, "", fresh_dir(spark, "late"), raw=raw)
    assert pipeline.late_row_reprocess(ctx, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), START, END).count() > 0
    assert not {"bronze_loans", "silver_loans"} & {*shuffled}


def test_build_from_csv_files_equals_a_backfill(spark, raw, capsys):
    files, lake = fresh_dir(spark, "files"), fresh_dir(spark, "lake")
    for feed, (table, _) in schemas.FEEDS.items():
        csv_writer(raw[feed]).csv(f"{files}/{table}.csv")
    stored = build.main([files, lake, "--start", str(START), "--end", str(END)]).collect()
    assert "feature_store: " in capsys.readouterr().out
    no_empty = {
        feed: df.select([F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else f.name for f in df.schema])
        for feed, df in raw.items()
    }
    expected = tables(built(spark, no_empty))
    ctx = build.context(spark, files, lake)
    assert tables(ctx) == expected
    counts = {}
    for r in stored:
        counts[r.table] = counts.get(r.table, 0) + r.rows
    assert counts == {t: len(rows) for t, rows in expected.items()}


def test_a_file_without_a_declared_column_stops_the_build(spark, raw):
    files, lake = fresh_dir(spark, "files"), fresh_dir(spark, "lake")
    for feed, (table, _) in schemas.FEEDS.items():
        csv_writer(raw[feed].limit(5).drop("fe_20")).csv(f"{files}/{table}.csv")
    with pytest.raises(FeedSchemaError, match="fe_20"):
        build.main([files, lake])
    assert pipeline.context(spark, "", lake, raw=raw).lake.manifest().isEmpty()
