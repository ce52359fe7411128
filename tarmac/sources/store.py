"""Keyed Parquet tables for the KPI results.

A store is a folder holding one folder per table.  Tables have a primary key;
writing a batch *upserts*: keys in the batch replace stored rows, other
stored keys stay, and measures are replaced, never added up.

Every write produces a new version folder ``version=<n>``, and a ``_COMMITTED``
marker written after the data makes it current.  Nothing is rewritten in place, so
a reader sees the old rows or the new rows, never a half-written table, and an
interrupted write leaves an uncommitted folder that is ignored.  What a version
holds depends on the table spec:

* **Snapshot tables** (no partition column): all rows.  Readers take the newest
  committed version.
* **Partitioned tables** (``partition_by`` set, the airport table): all rows of the
  airports that the batch touches, one folder per airport, dates descending.

The marker lists the folders that make up the table as of its version.  So a reader
opens one marker and one folder per airport, however many versions came before, and can
ask for an earlier version as long as its folders are kept.

Upserts check the batch before writing: a NULL key, a key present twice or a
value that does not fit the stored type fails the write and leaves the table
as it was.  The store assumes one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.components import reliable_checkpoint
from tarmac.schemas import KPI_TABLES, TableSpec

COMMIT_MARKER = "_COMMITTED"
#: Lists the folders of partitions that a version leaves without rows.
EMPTIED_MARKER = "_EMPTIED"
VERSION_PREFIX = "version="
INT_MAX = 2_147_483_647


class StoreError(ValueError):
    """A batch that may not be written (bad keys, missing columns, overflow)."""


# --- file system helpers (Hadoop FS, so any cluster file system works) --------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; its presence is the fact it records."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = reader.lines().collect(jvm.java.util.stream.Collectors.joining("\n"))
    reader.close()
    return text


def remove_path(spark: SparkSession, path: str) -> None:
    remove_paths(spark, [path])


def remove_paths(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders of one file system, with few calls for each, as there may be many."""
    if paths:
        fs, _ = _fs(spark, paths[0])
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for p in paths:
            fs.delete(path(p), True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def partition_value(folder: str) -> str:
    """The value that a partition folder such as ``airport_code=ABC`` stands for."""
    value = unquote(folder.split("/")[-1].split("=", 1)[-1])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


# --- batch checks --------------------------------------------------------------

def conform_to_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind the stored columns by name and cast them to the stored types.

    A missing column is an error naming it (it is never filled with NULL);
    extra columns (such as ``delayed_flights``) are dropped.  Casts run in ANSI
    mode, so a count too large for ``int`` raises instead of wrapping.
    """
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise StoreError(f"{spec.name}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def check_batch(batch: DataFrame, spec: TableSpec) -> None:
    """Fail on NULL keys, repeated keys or counts above the int range.

    One small aggregation job over the batch (already aggregated KPI rows).
    """
    missing = [c for c in spec.columns if c not in batch.columns]
    if missing:
        raise StoreError(f"{spec.name}: missing column(s) {', '.join(missing)}")
    any_null = F.lit(False)
    for k in spec.key:
        any_null = any_null | F.col(k).isNull()
    per_key = batch.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("total_flights").cast("bigint")).alias("_max_flights"),
    )
    stats = per_key.agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_rows_per_key"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n")).otherwise(0)), F.lit(0)).alias("null_keys"),
        F.max("_max_flights").alias("max_flights"),
    ).first()
    if stats["null_keys"]:
        raise StoreError(f"{spec.name}: {stats['null_keys']} row(s) with a NULL key")
    if stats["max_rows_per_key"] > 1:
        raise StoreError(f"{spec.name}: a key appears {stats['max_rows_per_key']} times")
    if stats["max_flights"] is not None and stats["max_flights"] > INT_MAX:
        raise StoreError(f"{spec.name}: total_flights {stats['max_flights']} exceeds int")


# --- the store -----------------------------------------------------------------

class KpiStore:
    """Keyed KPI tables under ``root`` (any Hadoop-compatible folder)."""

    # Committed versions kept: the current one and the one before it, which a
    # reader that started before the last commit may still read.
    KEEP_VERSIONS = 2

    def __init__(self, spark: SparkSession, root: str, tables: tuple[TableSpec, ...] = KPI_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {t.name: t for t in tables}
        self._written: dict[str, list[str]] = {}

    def spec(self, name: str) -> TableSpec:
        return self.tables[name]

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # creation -----------------------------------------------------------------

    def create_kpi_tables(self) -> None:
        """Create the store and its tables; repeating it changes nothing."""
        for spec in self.tables.values():
            tdir = self.table_dir(spec.name)
            make_dirs(self.spark, tdir)
            if spec.partition_by is None and self._committed(spec) is None:
                empty = self.spark.createDataFrame([], spec.schema)
                self.commit_staged(self.write_version(empty, spec), spec.name)

    # reading ------------------------------------------------------------------

    def _versions(self, spec: TableSpec) -> list[str]:
        return [d for d in list_dirs(self.spark, self.table_dir(spec.name))
                if d.startswith(VERSION_PREFIX)]

    def _folders(self, spec: TableSpec, version: str) -> list[str] | None:
        """Folders, relative to the table's, that hold its rows as of ``version``; None if the
        version isn't committed."""
        marker = read_marker(self.spark, f"{self.table_dir(spec.name)}/{version}/{COMMIT_MARKER}")
        return None if marker is None else marker.split("\n") if marker else []

    def _committed(self, spec: TableSpec, before: str | None = None) -> str | None:
        """The newest committed version (before the version ``before``, if given)."""
        for version in reversed(self._versions(spec)):
            if (before is None or version < before) and path_exists(
                    self.spark, f"{self.table_dir(spec.name)}/{version}/{COMMIT_MARKER}"):
                return version
        return None

    def versions(self, name: str) -> list[int]:
        """Numbers of the committed versions that can still be read, oldest first."""
        spec = self.spec(name)
        held = {v: self._folders(spec, v) for v in self._versions(spec)}
        return [int(v[len(VERSION_PREFIX):]) for v, folders in held.items() if folders is not None
                and all(path_exists(self.spark, f"{self.table_dir(name)}/{f}") for f in folders)]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table's rows, current or as of a ``version``, with the declared schema (so a code
        such as '001' stays text and a header-only table still has every column)."""
        spec = self.spec(name)
        if not path_exists(self.spark, self.table_dir(name)):
            raise StoreError(f"{name}: table does not exist; call create_kpi_tables first")
        if version is None:
            at = self._committed(spec)
        elif version in self.versions(name):
            at = f"{VERSION_PREFIX}{version:012d}"
        else:
            raise StoreError(f"{name}: version {version} is not kept")
        if at is None and spec.partition_by is None:
            raise StoreError(f"{name}: table does not exist; call create_kpi_tables first")
        folders = self._folders(spec, at) if at else []
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        if spec.partition_by and all(f.startswith(f"{at}/") for f in folders):
            folders = [at]
        df = self.spark.read.schema(spec.schema).option("basePath", self.table_dir(name)) \
            .parquet(*[f"{self.table_dir(name)}/{f}" for f in folders])
        if spec.partition_by:
            # Keys are never NULL, but an empty partition value is read back as NULL.
            df = df.withColumn(spec.partition_by, F.coalesce(spec.partition_by, F.lit("")))
        return df.select(*spec.columns)

    # writing ------------------------------------------------------------------

    def write_version(self, rows: DataFrame, spec: TableSpec) -> str:
        """Write ``rows`` as the next version, which stays invisible until it is committed."""
        existing = self._versions(spec)
        n = int(existing[-1][len(VERSION_PREFIX):]) + 1 if existing else 1
        path = f"{self.table_dir(spec.name)}/{VERSION_PREFIX}{n:012d}"
        self._written.setdefault(spec.name, []).append(path)
        if spec.partition_by is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            write_clustered(rows, path, spec)
        return path

    def stage_upsert(self, batch: DataFrame, name: str, checked: bool = False,
                     removed: DataFrame | None = None) -> str:
        """Check the batch and write the merged rows as a version not yet visible to readers.

        Returns the version's folder for :meth:`commit_staged`.  ``removed`` has keys whose
        stored rows go.  ``checked`` skips the key checks for a batch the caller has checked;
        such a batch should be cheap to read again, as it is used more than once."""
        spec = self.spec(name)
        if not checked:
            batch = reliable_checkpoint(batch)
            check_batch(batch, spec)
        new = conform_to_table(batch, spec)
        replaced = new.select(*spec.key)
        if removed is not None:
            replaced = replaced.union(removed.select(*spec.key))
        stored = self.read(name)
        if spec.partition_by:
            touched = replaced.select(spec.partition_by).distinct()
            stored = stored.join(touched, spec.partition_by, "left_semi")
        merged = stored.join(replaced, list(spec.key), "left_anti").unionByName(new)
        path = self.write_version(merged, spec)
        if spec.partition_by and removed is not None:
            written = {partition_value(p) for p in list_dirs(self.spark, path)}
            emptied = {row[0] for row in touched.collect()} - written
            write_marker(self.spark, f"{path}/{EMPTIED_MARKER}", "\n".join(
                f.split("/")[-1] for f in self._folders(spec, self._committed(spec) or "") or []
                if partition_value(f) in emptied))
        return path

    def commit_staged(self, staged: str, name: str) -> None:
        """Make a written version current.  Repeating it changes nothing."""
        spec, version = self.spec(name), staged.split("/")[-1]
        if not path_exists(self.spark, f"{staged}/{COMMIT_MARKER}"):
            folders = [version]
            if spec.partition_by:
                own = [p for p in list_dirs(self.spark, staged) if "=" in p]
                gone = {*own, *(read_marker(self.spark, f"{staged}/{EMPTIED_MARKER}") or "").split("\n")}
                before = self._committed(spec, before=version)
                kept = self._folders(spec, before) if before else []
                folders = [f for f in kept if f.split("/")[-1] not in gone] + [f"{version}/{p}" for p in own]
            write_marker(self.spark, f"{staged}/{COMMIT_MARKER}", "\n".join(folders))
        self._prune(spec)

    def _prune(self, spec: TableSpec) -> None:
        """Remove folders that this store object wrote in this run and that none of the newest
        ``KEEP_VERSIONS`` versions needs."""
        kept: set[str] = set()
        at = None
        for _ in range(self.KEEP_VERSIONS):
            at = self._committed(spec, before=at)
            if at is None:
                return
            kept.update([at, *(self._folders(spec, at) or [])])
        in_use = {f.split("/")[0] for f in kept}
        left = []
        for path in self._written.get(spec.name, []):
            version = path.split("/")[-1]
            if version < at and version not in in_use:
                remove_path(self.spark, path)
                continue
            left.append(path)
            if spec.partition_by and version < at:
                remove_paths(self.spark, [f"{path}/{part}" for part in list_dirs(self.spark, path)
                                          if f"{version}/{part}" not in kept])
        self._written[spec.name] = left

    def upsert(self, batch: DataFrame, name: str, removed: DataFrame | None = None) -> None:
        """Upsert ``batch`` (rows with the table's key and measures) into ``name`` and drop the
        stored rows whose keys are in ``removed``."""
        self.commit_staged(self.stage_upsert(batch, name, removed=removed), name)

    # scans for the reports ----------------------------------------------------

    def scan_airline_kpis(self) -> DataFrame:
        return self.read("delays_by_airline").select(
            "airline", "delay_rate", "avg_delay_minutes", "total_flights")

    def scan_weekday_kpis(self) -> DataFrame:
        return self.read("delays_by_weekday").select(
            "day_of_week", "delay_rate", "avg_delay_minutes", "total_flights")

    def scan_airport_kpis(self) -> DataFrame:
        return self.read("delays_by_airport").select(
            "airport_code", "flight_date", "delay_rate", "avg_delay_minutes", "total_flights")

    def scan_airport_days(self, airport_code: str) -> DataFrame:
        """All stored days of one airport, latest date text first.

        The code must match exactly; one that isn't stored gives no rows.  Only that
        airport's folder is read."""
        return self.read("delays_by_airport").where(F.col("airport_code") == airport_code) \
            .orderBy(F.desc("flight_date"))


def write_clustered(rows: DataFrame, path: str, spec: TableSpec) -> None:
    """Write ``rows`` into the new folder ``path``, one folder per
    ``spec.partition_by`` value, rows sorted by ``spec.sort_desc`` descending.

    Rows are hash-partitioned by the partition column first so each airport is
    written by one task into one file, rather than one file per task per
    airport.  The partition count is explicit so adaptive execution does not
    coalesce the write into a few tasks that each write hundreds of folders.
    """
    p = spec.partition_by
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = rows.repartition(n, p)
    if spec.sort_desc:
        laid_out = laid_out.sortWithinPartitions(p, F.desc(spec.sort_desc))
    laid_out.write.mode("errorifexists").partitionBy(p).parquet(path)


def create_kpi_tables(spark: SparkSession, root: str,
                      tables: tuple[TableSpec, ...] = KPI_TABLES) -> KpiStore:
    """Create the store at ``root`` with its three keyed tables (idempotent)."""
    store = KpiStore(spark, root, tables)
    store.create_kpi_tables()
    return store


def upsert_by_key(df: DataFrame, store: KpiStore, name: str) -> None:
    """Upsert ``df`` into table ``name``: matching keys replaced, other keys kept."""
    store.upsert(df, name)


def fresh_store(spark: SparkSession, parent: str, label: str = "kpi-store") -> KpiStore:
    """A new, empty store in a new folder under ``parent``."""
    store = KpiStore(spark, os.path.join(parent, f"{label}-{uuid.uuid4().hex[:12]}"))
    store.create_kpi_tables()
    return store
