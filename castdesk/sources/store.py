"""Versioned Parquet table store for job outputs.

Plain Parquet cannot ``DELETE`` or overwrite a table that the same job is
reading.  Each write therefore goes to a new version directory
``<root>/<table>/v<NNNNNN>``; a version is visible once Spark has written its
``_SUCCESS`` marker, and readers take the highest visible version.  A failed
job leaves the previous version intact and a rerun starts from it again.

Tables that are merged by key are dealt into buckets by a hash of the key.  Their
versions are lists of bucket folders: a merge writes only the buckets that hold
its keys, and the new version names the old folders of all others.

The store root must be a folder every executor can reach (HDFS, object
storage, a shared mount).  It comes from the session setting
``castdesk.store.dir``, else from ``<spark.checkpoint.dir>/castdesk-store``.
Only a local-mode session with neither set gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "castdesk.store.dir"
# Rows of a bucket, on average, when a table is first dealt into buckets.
BUCKET_ROWS = 100_000
# Versions of a merged table whose folders outlast the run that made them.
KEPT_VERSIONS = 2
_BUCKET = "castdesk_bucket"
_LISTED = [_BUCKET, "buckets", "keys", "folder"]


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme Spark reads)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating one only for local mode.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; this
    function never invents a machine-local one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="castdesk-checkpoint-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store for this session."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/castdesk-store"


def lasting_root(spark: SparkSession, tables_dir: str) -> str | None:
    """Folder that holds what jobs have stored for ``tables_dir``.

    All jobs of all sessions share it when ``castdesk.store.dir`` is set.
    Otherwise it is None, and each job keeps its outputs to itself.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if not configured:
        return None
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{configured.rstrip('/')}/tables-{name}"


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the store root for one job run."""
    return f"{store_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Tables kept as numbered Parquet versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    def _versions(self, name: str, unfinished: bool = False) -> list[int]:
        """Numbers of the finished versions, or of all folders."""
        fs, base = hadoop_fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            entry = status.getPath().getName()
            if entry.startswith("v") and entry[1:].isdigit():
                marker = status.getPath().suffix("/_SUCCESS")
                if unfinished or fs.exists(marker):
                    found.append(int(entry[1:]))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def next_version(self, name: str) -> int:
        """Number after the last version, whether or not that one was finished."""
        return max(self._versions(name, unfinished=True), default=0) + 1

    def _next_path(self, name: str) -> str:
        return self.path(name, self.next_version(name))

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str) -> DataFrame:
        """Current version of ``name``."""
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return self._read_version(name, versions[-1])

    def _read_version(self, name: str, version: int) -> DataFrame:
        rows = self.spark.read.parquet(self.path(name, version))
        if rows.columns != _LISTED:
            return rows
        return self._read_folders(name, [r["folder"] for r in rows.collect()])

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{name}/{f}" for f in sorted(folders)])

    def _buckets(self, name: str, keys: list[str]) -> dict[int, str] | None:
        """Folder of each bucket by number, if the current version is dealt by ``keys``.

        Buckets without rows have no folder; the number of buckets is under -1.
        """
        versions = self._versions(name)
        rows = self.spark.read.parquet(self.path(name, versions[-1])) if versions else None
        if rows is None or rows.columns != _LISTED:
            return None
        listed = rows.collect()  # one row per bucket
        if listed[0]["keys"] != ",".join(keys):
            return None
        return {r[_BUCKET]: r["folder"] for r in listed} | {-1: listed[0]["buckets"]}

    def upsert(self, name: str, current: DataFrame, batch: DataFrame,
               keys: list[str]) -> DataFrame:
        """Merge ``batch`` into ``name`` by ``keys`` (see ``merge_by_key``) as a new version.

        Only the buckets that hold a key of the batch are read and written.  ``current``
        is the table's content where it is not yet dealt by these keys; then all of it
        is dealt once.  Folders that this store object made and that none of the last
        KEPT_VERSIONS versions names are removed.
        """
        folders = self._buckets(name, keys)
        if folders is None:
            count = 1 + current.count() // BUCKET_ROWS
            folders, old = {}, current
        else:
            count = folders.pop(-1)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
        if folders:
            touched = {r[0] for r in batch.select(bucket).distinct().collect()}
            old = self._read_folders(name, [f for b, f in folders.items() if b in touched]
                                     or list(folders.values())[:1])
            if touched.isdisjoint(folders):
                old = old.limit(0)
        version = self.next_version(name)
        data = f"data/v{version:06d}-{uuid.uuid4().hex[:8]}"
        merged = merge_by_key(old, batch, keys).withColumn(_BUCKET, bucket)
        # a task sorts all that it writes, so large buckets are split among several
        merged.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
            f"{self.root}/{name}/{data}")
        fs, at = hadoop_fs(self.spark, f"{self.root}/{name}/{data}")
        written = [status.getPath().getName() for status in fs.listStatus(at)]
        folders |= {int(w.partition("=")[2]): f"{data}/{w}" for w in written if "=" in w}
        if not folders:
            return self.write(name, current.limit(0))
        listed = [(b, count, ",".join(keys), f) for b, f in sorted(folders.items())]
        self.spark.createDataFrame(listed, f"{_BUCKET} int, buckets int, keys string, folder string"
                                   ).coalesce(1).write.parquet(self.path(name, version))
        self._made.setdefault(name, []).extend(f"{data}/{w}" for w in written if "=" in w)
        self._remove_superseded(name)
        return self.read(name)

    def superseded(self, name: str) -> list[str]:
        """Bucket folders of ``name`` that none of its last KEPT_VERSIONS versions names.

        They may be deleted once no reader of an older version is left.
        """
        fs, at = hadoop_fs(self.spark, f"{self.root}/{name}/data")
        if not fs.exists(at):
            return []
        named = set()
        for version in self._versions(name)[-KEPT_VERSIONS:]:
            rows = self.spark.read.parquet(self.path(name, version))
            if rows.columns == _LISTED:
                named |= {r["folder"] for r in rows.collect()}
        every = [f"data/{v.getPath().getName()}/{b.getPath().getName()}"
                 for v in fs.listStatus(at) for b in fs.listStatus(v.getPath()) if b.isDirectory()]
        return sorted(set(every) - named)

    def _remove_superseded(self, name: str) -> None:
        made = self._made.get(name, [])
        for folder in set(self.superseded(name)) & set(made):
            fs, at = hadoop_fs(self.spark, f"{self.root}/{name}/{folder}")
            fs.delete(at, True)
            made.remove(folder)

    def read_since(self, name: str, version: int = 1) -> DataFrame:
        """Rows of all finished versions of ``name`` from ``version`` on, for tables kept as a log."""
        return self.spark.read.parquet(*[self.path(name, v) for v in self._versions(name)
                                         if v >= version])

    def files(self, name: str) -> list[str]:
        """Data files of the current version of ``name``, in order."""
        fs, folder = hadoop_fs(self.spark, self.path(name, self._versions(name)[-1]))
        found = [status.getPath() for status in fs.listStatus(folder)]
        return sorted(at.toString() for at in found if at.getName().startswith("part-"))

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        target = self._next_path(name)
        df.write.mode("errorifexists").options(**options).parquet(target)
        return self.spark.read.parquet(target)

    def write_partitioned(self, name: str, df: DataFrame, column: str, **options) -> DataFrame:
        """Like ``write``, with one folder per value of ``column`` so readers
        filtering on it scan only that folder."""
        target = self._next_path(name)
        df.write.mode("errorifexists").options(**options).partitionBy(column).parquet(target)
        return self.spark.read.parquet(target)


def merge_by_key(old: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert: every old row whose key is absent from ``batch``, plus ``batch``.

    All old rows of a batch key are replaced, repeats included; other rows
    pass through unchanged.  Keys compare with null-safe equality, so a NULL
    key in the batch replaces the NULL-key rows.  The anti join shuffles both
    sides on the key (or broadcasts a small batch) and never pairs rows
    beyond one per key on the batch side.
    """
    batch_keys = batch.select(*keys).distinct()
    condition = None
    for key in keys:
        term = old[key].eqNullSafe(batch_keys[key])
        condition = term if condition is None else condition & term
    kept = old.join(batch_keys, condition, "left_anti")
    return kept.unionByName(batch.select(*old.columns))


def reject_repeated_keys(batch: DataFrame, keys: list[str], what: str) -> None:
    """Raise when ``batch`` holds a key more than once."""
    repeated = (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).limit(1).collect())
    if repeated:
        shown = {k: repeated[0][k] for k in keys}
        raise ValueError(f"{what} batch repeats key {shown}")

