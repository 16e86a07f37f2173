"""Tables that jobs keep between runs: corrections replace what was stored, and lost rows show in the counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators import history, ledger
from creditmart.plans import audit, pipeline, queries
from creditmart.sources import lake
from creditmart.sources.lake import derived_table, fresh_dir, upsert

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def ledger_rows(spark, *rows):
    """Silver ledger rows made up for the test: loan, month, day of arrival, days past due."""
    values = [(loan, month, dt.datetime(2024, 5, day), "C1", 1, dpd, 10.0, 0.0) for loan, month, day, dpd in rows]
    return spark.createDataFrame(
        values, "loan_id string, snapshot_date date, ingested_at timestamp, Customer_ID string, mob int, dpd int, balance float, overdue_amt float"
    )


def test_a_corrected_month_clears_the_arrears_of_a_loan(spark):
    path = fresh_dir(spark, "state")
    months = [[("A", FEB, 2, 0)], [("A", JAN, 1, 45), ("B", JAN, 1, 31)], [("A", JAN, 9, 0)], [("A", FEB, 2, 0)]]
    for rows in months:
        state = upsert(spark, path, ledger.loan_state_rows(ledger_rows(spark, *rows)), ledger.merge_loan_state)
    found = {r.loan_id: (r.snapshot_date, r.months_seen, r.ever_30dpd) for r in ledger.loan_current_state(state).collect()}
    assert found == {"A": (FEB, 2, False), "B": (JAN, 1, True)}


def test_occupation_months_merge_in_any_order(spark):
    path = fresh_dir(spark, "occupations")
    for month, title in [(MAR, "Chef"), (JAN, "Chef"), (FEB, None), (JAN, "Chef")]:
        rows = spark.createDataFrame([("C1", month, title)], "Customer_ID string, snapshot_date date, Occupation string")
        stored = upsert(spark, path, rows, history.merge_occupation_months)
    versions = history.occupation_history(stored).orderBy("valid_from").collect()
    assert [(v.Occupation, v.valid_from, v.valid_to, v.months) for v in versions] == [("Chef", JAN, FEB, 1), (None, FEB, MAR, 1), ("Chef", MAR, None, 1)]


def test_cures_need_the_very_next_month(spark):
    rows = [("A", JAN, 40, 1), ("A", FEB, 0, 0), ("B", JAN, 40, 1), ("B", MAR, 0, 0), ("C", FEB, 9, 1), ("C", MAR, 12, 1), ("C", APR, 0, 0), (None, JAN, 9, 1), (None, FEB, 0, 0)]
    silver = spark.createDataFrame(
        [(loan, month, dpd, late, 1 - late, 5.0 * late) for loan, month, dpd, late in rows],
        "loan_id string, snapshot_date date, dpd int, is_overdue int, is_current int, overdue_amt double",
    )
    assert {tuple(r) for r in ledger.cure_events(silver).collect()} == {("A", FEB, 40, 5.0), ("C", APR, 12, 5.0)}


def test_audit_counts_stored_rows_and_join_losses_are_logged(spark, odd_dir):
    ctx = pipeline.context(spark, odd_dir, fresh_dir(spark, "audit"))
    pipeline.build_tables(ctx, list(pipeline.TABLES), [JAN])
    before = {r.stage: r.rows for r in audit.row_count_audit(ctx, JAN, JAN).collect()}
    assert before["silver_attributes"] == before["bronze_attributes"] > 1
    schema = pipeline.TABLES["silver_attributes"].schema
    fewer = ctx.lake.read("silver_attributes", schema).limit(before["silver_attributes"] - 1).checkpoint()
    ctx.lake.write_months("silver_attributes", fewer, [JAN], schema)
    after = {r.stage: r.rows for r in audit.row_count_audit(ctx, JAN, JAN).collect()}
    assert {stage for stage in after if after[stage] != before[stage]} == {"silver_attributes"}
    logged = spark.read.parquet(ctx.lake.path(pipeline.JOIN_LOSS)).where(F.col("snapshot_date") == JAN).collect()
    assert [(r.run_id, r.attributes_rows, r.after_rollup) for r in logged] == [(ctx.run_id, before["silver_attributes"], before["feature_store"])]


def test_a_derived_table_is_built_once_per_state_of_its_source(spark, monkeypatch):
    source, builds = fresh_dir(spark, "source"), []
    month = lambda loan, date: spark.createDataFrame([(loan, date)], "loan_id string, snapshot_date date")

    def found() -> list[tuple]:
        def build():
            builds.append(1)
            return spark.read.parquet(source)

        table = derived_table(spark, "loans-seen", source, month("A", JAN).schema, build)
        return sorted(tuple(r) for r in table.collect())

    month("A", JAN).where("false").write.parquet(source)
    assert found() == [] and found() == [] and len(builds) == 1
    month("A", JAN).write.mode("append").parquet(source)
    assert found() == found() == [("A", JAN)] and len(builds) == 2
    month("B", FEB).write.mode("overwrite").parquet(source)
    assert found() == found() == [("B", FEB)] and len(builds) == 3
    monkeypatch.setattr(lake, "_exists", lambda *_: False)
    assert found() == [("B", FEB)] and len(builds) == 4


@pytest.mark.parametrize("job", [
    "ledger_dedup_latest",
    
    
])
def test_reports_read_the_stored_ledger_and_not_the_raw_one(spark, odd_dir, job):
    files = getattr(queries, job)(spark, odd_dir).inputFiles()
    assert files and all("latest-ledger" in f for f in files)
