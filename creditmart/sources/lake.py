"""Month-partitioned Parquet tables of the mart.

Each table lives under `<root>/<table>/snapshot_date=YYYY-MM-DD/`. A write
replaces exactly the months of the requested range: months that have rows are
swapped in by dynamic partition overwrite, months of the range that are now
empty are overwritten with an empty file, and months outside the range are
never touched. Row counts per month are read back from the write's own files.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditmart.sources import csv_feed

PARTITION = "snapshot_date"
# Hidden column naming the write that produced a row; readers never select it.
WRITTEN_BY = "_written_by"
MANIFEST = "_manifest"
# Files that a task holds open at once, one per month; with more months it sorts the rest.
OPEN_FILES = 64

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("written_by", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: `spark.checkpoint.dir`.

    When a local session names none, a fresh local folder is created and registered
    as its checkpoint folder. On a cluster such a folder would not be shared, so the
    setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="creditmart-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one run's tables."""
    return f"{shared_root(spark)}/creditmart/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_months(spark: SparkSession) -> Iterator[None]:
    """Meanwhile a task that writes several months has a file open for each, and so need not sort its rows by month.

    Sorting would hold all rows of a task in memory, or spill them to disk.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with a known schema, or an empty frame of that schema if nothing was written yet.

    A read with a given schema only finds out that the folder is missing when it
    runs, so the folder is listed first (a footer read, no data).
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return spark.read.schema(schema).parquet(path).select([F.col(f.name) for f in schema.fields])


def upsert(spark: SparkSession, path: str, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merges `rows` into the keyed table at `path` and returns it as stored.

    Each merge writes a new `version=<n>` folder from the newest one, so readers keep a whole
    table meanwhile and a failed merge leaves the last version in force. Removing old versions
    is up to the table's owner. One job at a time may write to a table.
    """
    newest = read_or_empty(spark, path, T.StructType([T.StructField("version", T.IntegerType())])).agg(F.max("version")).first()[0]
    version = 0 if newest is None else newest + 1
    merged = merge(rows.where("false") if newest is None else spark.read.schema(rows.schema).parquet(f"{path}/version={newest}"), rows)
    merged.write.parquet(f"{path}/version={version}")
    return spark.read.schema(merged.schema).parquet(f"{path}/version={version}")


def derived_table(
    spark: SparkSession, name: str, source_path: str, schema: T.StructType, build: Callable[[], DataFrame]
) -> DataFrame:
    """The table `name` that `build` makes from the files at `source_path`, by month, built once for each state of these files.

    The state is every file's path, length and time of change, so new or rewritten files lead to a
    new table. A list in the shared folder names the finished tables, and jobs of other sessions
    find them there too. Jobs that start at the same time may each build the table, which
    does no harm. Old tables are for the folder's owner to remove; a missing one is built again.
    A `name` stands for one set of rules: when `build` changes, so must the name.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path)
    file = F.xxhash64("path", "modificationTime", "length")
    # One row, whatever the number of files; their contents are not read.
    n_files, total, mixed = files.agg(F.count(F.lit(1)), F.sum(file.cast("decimal(38,0)")), F.bit_xor(file)).first()
    state = f"{source_path}|{n_files}|{total}|{mixed}"

    finished = f"{shared_root(spark)}/creditmart/derived-tables"
    entries = read_or_empty(spark, finished, T.StructType([T.StructField(c, T.StringType()) for c in ("name", "state", "path")]))
    found = entries.where((F.col("name") == name) & (F.col("state") == state)).agg(F.max("path")).first()[0]
    if found is None or not _exists(spark, found):
        found = fresh_dir(spark, name)
        build().hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(found)
        # Each entry has a folder of its own, so that jobs never write to the same one.
        entry = spark.createDataFrame([(name, state, found)], "name string, state string, path string")
        entry.coalesce(1).write.parquet(f"{finished}/entry={uuid.uuid4().hex}")
    return spark.read.schema(schema).parquet(found).select([F.col(f.name) for f in schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def without_partition(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != PARTITION])


class Lake:
    """A folder of month-partitioned tables plus a manifest of completed table months.

    Tables are Parquet, except those named in `csv_tables`, which are stored as
    headered CSV text (every field quoted, spaces kept) and read back by header
    name with their declared types.
    """

    def __init__(self, spark: SparkSession, root: str, csv_tables: frozenset = frozenset()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.csv_tables = frozenset(csv_tables)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_months(
        self,
        table: str,
        df: DataFrame,
        months: list[dt.date],
        schema: T.StructType,
        run_id: str | None = None,
        rebalance: bool = True,
    ) -> dict[dt.date, int]:
        """Replaces `months` of `table` with the rows of `df` and returns rows per month.

        `rebalance` brings the rows of a month together, so that few files hold it. Rows
        that were read month by month already lie that way and need no shuffle.

        `df` must hold only rows of those months; it is evaluated once. Rows per
        month are then counted from the write-token column of the written files
        (one constant, dictionary-encoded column), and months of the range the
        write did not reach are cleared.
        """
        ordered = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if not months:
            return {}
        # Every row carries the token of the write that made it, so the months this
        # write replaced, and their rows, can be told apart from months it left alone.
        token = uuid.uuid4().hex
        stamped = (ordered.hint("rebalance", PARTITION) if rebalance else ordered).withColumn(WRITTEN_BY, F.lit(token))
        if table in self.csv_tables:
            writer = csv_feed.csv_writer(stamped).format("csv")
        else:
            writer = stamped.write.format("parquet").option("compression", "zstd")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).save(
            self.path(table)
        )
        written = self.stored_writes(table, months)
        counts = {m: rows if last == token else 0 for m, (rows, _, last) in written.items()}
        empty = self.spark.createDataFrame([], without_partition(schema))
        for month, rows in counts.items():
            if rows == 0:
                target = f"{self.path(table)}/{PARTITION}={month.isoformat()}"
                if table in self.csv_tables:
                    csv_feed.csv_writer(empty).mode("overwrite").csv(target)
                else:
                    empty.write.mode("overwrite").parquet(target)
        self.record(table, counts, run_id, token)
        return counts

    def stored_writes(self, table: str, months: list[dt.date]) -> dict[dt.date, tuple[int, str | None, str | None]]:
        """Per month the rows stored, and the least and greatest token of the writes that made them.

        Both tokens are the same where a single write made all rows that carry one.
        """
        stamps = T.StructType([T.StructField(WRITTEN_BY, T.StringType()), T.StructField(PARTITION, T.DateType())])
        found = (
            self.read(table, stamps)
            .where(F.col(PARTITION).isin(months))
            .groupBy(PARTITION)
            .agg(F.count(F.lit(1)).alias("n"), F.min(WRITTEN_BY).alias("first"), F.max(WRITTEN_BY).alias("last"))
            .collect()
        )
        # At most one row per month of the range.
        by_month = {r[PARTITION]: (int(r["n"]), r["first"], r["last"]) for r in found}
        return {m: by_month.get(m, (0, None, None)) for m in months}

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Every month of a table, with the partition column restored; empty if never written."""
        if table in self.csv_tables:
            try:
                # Written by many tasks, so no file is too large for one.
                text = csv_feed.read_csv_text(self.spark, self.path(table), multi_line=True)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                    return self.spark.createDataFrame([], schema)
                raise
            if PARTITION not in text.columns:
                return self.spark.createDataFrame([], schema)
            return csv_feed.cast_to_schema(text, schema, f"table {table}")
        return read_or_empty(self.spark, self.path(table), schema)

    def preview(self, table: str, schema: T.StructType, keys: list[str], rows: int = 20) -> DataFrame:
        """A repeatable preview: the first `rows` rows of a table in `keys` order (a top-k, not a sort of it all)."""
        return self.read(table, schema).orderBy(*keys).limit(rows)

    def read_months(self, table: str, schema: T.StructType, start: dt.date, end: dt.date) -> DataFrame:
        """Months `start`..`end` of a table; the date filter prunes partitions."""
        return self.read(table, schema).where(F.col(PARTITION).between(F.lit(start), F.lit(end)))

    def record(self, table: str, counts: dict[dt.date, int], run_id: str | None, written_by: str | None = None) -> None:
        """Appends completed table months to the manifest, after their data is committed.

        Each table appends under its own `table=<name>` folder, so tables written by
        concurrent jobs never share a staging folder.
        """
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(m, int(n), run_id or "", written_by, now) for m, n in counts.items()]
        if rows:
            entries = T.StructType([f for f in MANIFEST_SCHEMA.fields if f.name != "table"])
            self.spark.createDataFrame(rows, entries).coalesce(1).write.mode("append").parquet(
                f"{self.path(MANIFEST)}/table={table}"
            )

    def manifest(self) -> DataFrame:
        return self.read(MANIFEST, MANIFEST_SCHEMA)

