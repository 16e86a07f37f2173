"""Table jobs on the lake: re-runs, interrupted backfills and late rows end in the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart import schemas
from creditmart.operators.months import months_in_range
from creditmart.plans import pipeline
from creditmart.sources.feeds import read_feed
from creditmart.sources.lake import fresh_dir

START, END = dt.date(2023, 1, 1), dt.date(2023, 6, 1)
MONTHS = months_in_range(START, END)


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return {feed: read_feed(spark, odd_dir, feed) for feed in schemas.FEEDS}


def _tables(ctx):
    out = {}
    for table in pipeline.BACKFILL_TABLES:
        df = ctx.lake.read(table, pipeline.TABLES[table].schema).where(F.col("snapshot_date").isin(MONTHS))
        out[table] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def full_run(spark, raw):
    ctx = pipeline.context(spark, "", fresh_dir(spark, "full"), raw=raw)
    audit = pipeline.backfill(ctx, START, END).collect()
    return ctx, audit, _tables(ctx)


def test_backfill_audit_matches_stored_rows(full_run):
    ctx, audit, tables = full_run
    assert len(audit) == len(pipeline.BACKFILL_TABLES) * len(MONTHS)
    per_table = {}
    for r in audit:
        per_table[r["table"]] = per_table.get(r["table"], 0) + r["rows"]
    assert per_table == {t: len(rows) for t, rows in tables.items()}


def test_rerun_is_idempotent(spark, raw, full_run):
    _, _, expected = full_run
    ctx = pipeline.context(spark, "", fresh_dir(spark, "twice"), raw=raw)
    pipeline.backfill(ctx, START, END)
    pipeline.backfill(ctx, START, END)
    assert _tables(ctx) == expected


def test_month_that_becomes_empty_is_cleared(spark, raw):
    ctx = pipeline.context(spark, "", fresh_dir(spark, "empty"), raw=raw)
    pipeline.backfill(ctx, START, END)
    gone = MONTHS[2]
    emptier = {f: df.where(F.col("snapshot_date") != F.lit(gone)) for f, df in raw.items()}
    later = pipeline.context(spark, "", ctx.lake.root, raw=emptier)
    result = {r["table"]: r["rows"] for r in pipeline.rerun_month(later, gone).collect()}
    assert set(result.values()) == {0}
    for table in pipeline.BACKFILL_TABLES:
        assert later.read(table, [gone]).count() == 0
        assert later.read(table, [MONTHS[1]]).count() == ctx.read(table, [MONTHS[1]]).count()


def test_resume_after_interruption_equals_full_run(spark, raw, full_run):
    _, _, expected = full_run
    root = fresh_dir(spark, "resume")
    ctx = pipeline.context(spark, "", root, raw=raw)
    pipeline.build_tables(ctx, pipeline.BACKFILL_TABLES[:5], MONTHS[:3])
    # An unrecorded second copy of one month's files, as left by a task retried after a crash.
    ctx.read("silver_loans", [MONTHS[1]]).drop("snapshot_date").write.mode("append").parquet(
        f"{ctx.lake.path('silver_loans')}/snapshot_date={MONTHS[1].isoformat()}"
    )
    resumed = pipeline.resume_backfill(pipeline.context(spark, "", root, raw=raw), START, END).collect()
    assert _tables(ctx) == expected
    flags = {(r["table"], r["snapshot_date"]): r["rebuilt"] for r in resumed}
    assert flags[("bronze_loans", MONTHS[0])] is False
    assert flags[("silver_loans", MONTHS[1])] is True
    assert flags[("silver_loans", MONTHS[0])] is False
    assert flags[("feature_store", MONTHS[0])] is True
    again = pipeline.resume_backfill(pipeline.context(spark, "", root, raw=raw), START, END).collect()
    assert not any(r["rebuilt"] for r in again)


def test_csv_bronze_lands_text_and_gives_the_same_tables(spark, raw, full_run):
    _, _, expected = full_run
    ctx = pipeline.context(spark, "", fresh_dir(spark, "csv_bronze"), raw=raw, bronze_as_csv=True)
    pipeline.backfill(ctx, START, END)
    assert _tables(ctx) == expected
    landed = spark.read.text(ctx.lake.path("bronze_loans")).limit(1).collect()[0]["value"]
    assert landed.startswith('"loan_id","Customer_ID"')


def test_preview_is_repeatable(spark, full_run):
    ctx, _, _ = full_run
    schema = pipeline.TABLES["label_store"].schema
    first = ctx.lake.preview("label_store", schema, ["snapshot_date", "loan_id"]).collect()
    again = ctx.lake.preview("label_store", schema, ["snapshot_date", "loan_id"]).collect()
    assert first == again and len(first) == min(20, ctx.lake.read("label_store", schema).count())
    assert [(r["snapshot_date"], r["loan_id"]) for r in first] == sorted((r["snapshot_date"], r["loan_id"]) for r in first)


def test_resume_rebuilds_what_an_unfinished_second_backfill_made_stale(spark, raw, full_run):
    _, _, expected = full_run
    root = fresh_dir(spark, "stale")
    old = dict(raw, loans=raw["loans"].withColumn("overdue_amt", F.lit(0.0)))
    pipeline.build_tables(pipeline.context(spark, "", root, raw=old), pipeline.BACKFILL_TABLES, MONTHS)
    now = pipeline.context(spark, "", root, raw=raw)
    pipeline.build_tables(now, pipeline.BACKFILL_TABLES[:4], MONTHS)  # stopped after bronze
    pipeline.resume_backfill(now, START, END)
    assert _tables(now) == expected


def test_labels_of_another_rule_have_their_own_store(spark, raw, full_run):
    _, _, expected = full_run
    root = fresh_dir(spark, "rules")
    usual = pipeline.context(spark, "", root, raw=raw)
    pipeline.build_tables(usual, pipeline.BACKFILL_TABLES, MONTHS)
    stricter = pipeline.context(spark, "", root, dpd=60, raw=raw)
    pipeline.rerun_month(stricter, MONTHS[1])
    assert _tables(usual)["label_store"] == expected["label_store"]
    rules = {r[0] for r in stricter.read("label_store", MONTHS).select("label_def").distinct().collect()}
    assert rules <= {"60dpd_6mob"}
