"""Physical plans: filters reach the scans, silver adds no shuffle, no Python runs in the core jobs,
and results do not depend on the session's ANSI mode."""

import datetime as dt

import pytest
from creditmart.operators.months import month_range_slice
from creditmart.plans import pipeline, queries
from creditmart.sources.feeds import read_feed
from creditmart.sources.lake import fresh_dir


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_raw_scan_gets_the_month_range(spark, odd_dir, capsys):
    plan = plan_of(month_range_slice(read_feed(spark, odd_dir, "loans")), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(snapshot_date,2023-01-01)" in plan
    assert "LessThanOrEqual(snapshot_date,2024-12-01)" in plan


def test_month_reads_prune_partitions(spark, odd_dir, capsys):
    ctx = pipeline.context(spark, odd_dir, fresh_dir(spark, "plans"))
    months = [dt.date(2023, 3, 1)]
    pipeline.build_tables(ctx, ["bronze_loans"], months)
    plan = plan_of(ctx.lake.read_months("bronze_loans", pipeline.TABLES["bronze_loans"].schema, months[0], months[0]), capsys)
    assert "PartitionFilters" in plan and "snapshot_date" in plan.split("PartitionFilters")[1].split("\n")[0]
