"""Correlation matrix, multiset diff and CSV deliveries against brute-force answers."""

import datetime as dt
import math

import numpy as np
import pytest

from creditmart import schemas
from creditmart.operators import profiles
from creditmart.sources import csv_feed
from creditmart.sources.feeds import FeedSchemaError
from creditmart.sources.lake import Lake, fresh_dir


def _pearson(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2:
        return len(pairs), None
    a = np.array([p[0] for p in pairs], dtype=float)
    b = np.array([p[1] for p in pairs], dtype=float)
    if a.max() == a.min() or b.max() == b.min():
        return len(pairs), None
    return len(pairs), float(np.corrcoef(a, b)[0, 1])


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        a = float(rng.normal(1e6, 10))
        b = a * 0.5 + float(rng.normal(0, 3)) if i % 5 else None
        c = 7 if i % 2 else None
        d = int(rng.integers(-5, 5))
        rows.append((a, b, c, d, "text"))
    df = spark.createDataFrame(rows, "A double, b double, c int, d bigint, e string").repartition(4)
    cols = profiles.numeric_columns(df)
    assert cols == ["A", "b", "c", "d"]
    got = {(r["feature_a"], r["feature_b"]): (r["n"], r["corr"]) for r in profiles.correlation_matrix(df, cols).collect()}
    assert len(got) == 6
    for i, x in enumerate(cols):
        for y in cols[i + 1 :]:
            n, want = _pearson([r[i] for r in rows], [r[cols.index(y)] for r in rows])
            gn, gc = got[(x, y)]
            assert gn == n
            if want is None:
                assert gc is None
            else:
                assert gc == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_csv_delivery_binds_by_name_and_keeps_spaces(spark):
    root = fresh_dir(spark, "csv")
    # Invented delivery: columns in another order, a padded key, an empty field and a bad number.
    text = (
        '"snapshot_date","ingested_at","balance","overdue_amt","paid_amt","due_amt","loan_amt",'
        '"installment_num","tenure","loan_start_date","Customer_ID","loan_id"\n'
        '"2023-02-01","2023-02-03T10:00:00.123456","100.5","","  7.25","10","1000","1","6","2023-01-01","CU1 ","LN1"\n'
        '"2023-03-01","2023-03-02T00:00:00.000000","x","0","","10","1000","2","6","2023-01-01","","LN1"\n'
    )
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").write.text(f"{root}/delivery")
    rows = csv_feed.read_csv_feed(spark, f"{root}/delivery", "loans").orderBy("snapshot_date").collect()
    assert [f.name for f in csv_feed.read_csv_feed(spark, f"{root}/delivery", "loans").schema.fields] == schemas.LEDGER.fieldNames()
    first, second = rows
    assert first["Customer_ID"] == "CU1 " and first["paid_amt"] == "  7.25"
    assert first["overdue_amt"] is None and first["balance"] == 100.5 and first["tenure"] == 6
    assert first["ingested_at"] == dt.datetime(2023, 2, 3, 10, 0, 0, 123456)
    assert second["Customer_ID"] is None and second["paid_amt"] is None and second["balance"] is None


def test_csv_delivery_missing_column_is_rejected(spark):
    root = fresh_dir(spark, "csv_missing")
    spark.createDataFrame([('"loan_id","snapshot_date"\n"LN1","2023-01-01"',)], "value string").write.text(f"{root}/d")
    with pytest.raises(FeedSchemaError):
        csv_feed.read_csv_feed(spark, f"{root}/d", "loans")


def test_feed_missing_a_column_is_not_landed(spark, odd_dir):
    from creditmart.plans import pipeline
    from creditmart.sources.feeds import read_feed

    root = fresh_dir(spark, "broken_feed")
    for feed, (table, _) in schemas.FEEDS.items():
        df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        if feed == "loans":
            df = df.drop("balance")
        df.write.parquet(f"{root}/{table}.parquet")
    with pytest.raises(FeedSchemaError):
        read_feed(spark, root, "loans")
    with pytest.raises(FeedSchemaError):
        pipeline.context(spark, root, fresh_dir(spark, "never_written"))


def test_line_breaks_in_quoted_fields_land_unchanged(spark):
    root = fresh_dir(spark, "csv_lines")
    rows = [("CU1", "Ada\nLovelace, \"Countess\"", "36", None, "Writer\n", dt.date(2023, 1, 1)), ("CU2", "B", "40", "x", "Cook", dt.date(2023, 1, 1))]
    sent = spark.createDataFrame(rows, schemas.ATTRIBUTES)
    csv_feed.csv_writer(sent).csv(f"{root}/delivery")
    found = csv_feed.read_csv_feed(spark, f"{root}/delivery", "attributes", multi_line=True)
    assert sorted(map(tuple, found.collect())) == sorted(rows)
    lake = Lake(spark, f"{root}/lake", csv_tables=frozenset(["bronze_attributes"]))
    lake.write_months("bronze_attributes", sent, [dt.date(2023, 1, 1)], schemas.ATTRIBUTES, "run")
    assert sorted(map(tuple, lake.read("bronze_attributes", schemas.ATTRIBUTES).collect())) == sorted(rows)
