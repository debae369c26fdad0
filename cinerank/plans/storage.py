"""Committed table folders and file-system helpers on Hadoop's FileSystem API.

Spark's job commit writes a ``_SUCCESS`` marker only after every task's output has been
committed, so a folder with the marker is a whole write and a folder without it is a
stopped one. The tables here build on that:

* ``SnapshotTable``: each commit writes the full table to a new numbered folder;
  readers take the newest committed folder. Replacing a table is one commit.
* ``AppendTable``: each commit adds a numbered batch folder; readers take the union of
  the committed batches. Adding rows never rewrites what is stored. A commit can also take the
  place of whole buckets of earlier batches.

Entries are Hive-style partition folders ``batch=<number>-<attempt>`` (and, for a
bucketed table, ``<bucket>=<n>`` below them), so a reader loads the root as one
partitioned table and partition pruning keeps only committed entries and wanted buckets.

A stopped write leaves a folder without the marker, which readers ignore and the next
commit skips over, so the stored table stays whole. Paths may be on any Hadoop file
system (HDFS, object stores, local), and all listing happens on the driver over folder
names only; no data passes through it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# Entries are partition folders ``batch=<number>-<attempt>`` so a reader can load the root
# once and let partition pruning keep the committed entries.
BATCH_COLUMN = "batch"
_VERSION_PREFIX = f"{BATCH_COLUMN}="
# Notes of replaced buckets, in a folder that table scans skip.
_REPLACED = "_replaced"
_REPLACED_SCHEMA = f"{BATCH_COLUMN} string, buckets array<int>"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its folders; False if it is there already."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.createNewFile(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; fails when the target exists or the move fails."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and work tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local session without
    one gets a fresh temporary folder, since there every task runs on this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    import tempfile

    base = tempfile.mkdtemp(prefix="cinerank-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def shared_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the session's shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/cinerank/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Buckets:
    """Hash buckets of one column, stored as partition folders ``<name>=<n>``.

    A reader that needs only some key values reads only their buckets' folders, which
    Spark never lists or opens for the rest.
    """

    column: str
    count: int
    name: str

    def of(self, col: Column | str | None = None) -> Column:
        value = F.col(self.column) if col is None else (F.col(col) if isinstance(col, str) else col)
        return F.pmod(F.xxhash64(value), F.lit(self.count)).cast("int")


class _NumberedFolders:
    """Folders ``batch=<number>-<attempt>`` under a root; a number counts once one of its
    attempts is committed. A retried write takes a new attempt folder, so a stopped
    attempt is never overwritten or deleted, only ignored."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, buckets: Buckets | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self.columns = [field.name for field in spark.createDataFrame([], schema).schema.fields]

    def _attempts(self) -> dict[int, list[str]]:
        found: dict[int, list[str]] = {}
        for name in child_names(self.spark, self.root):
            number, _, _ = name[len(_VERSION_PREFIX) :].partition("-")
            if name.startswith(_VERSION_PREFIX) and number.isdigit():
                found.setdefault(int(number), []).append(f"{self.root}/{name}")
        return found

    def committed(self) -> dict[int, str]:
        """Number -> the first committed attempt folder of that number.

        One glob over ``batch=*/_SUCCESS`` finds every committed entry in a single
        listing, however many batches a long-running stream has written.
        """
        result: dict[int, str] = {}
        for folder in self._committed_names():
            number = folder.rsplit("/", 1)[1][len(_VERSION_PREFIX) :].partition("-")[0]
            result.setdefault(int(number), folder)
        return result

    def _committed_names(self) -> list[str]:
        """All committed entry folders, oldest number first."""
        fs, pattern = _fs_path(self.spark, f"{self.root}/{_VERSION_PREFIX}*/{SUCCESS_MARKER}")
        statuses = fs.globStatus(pattern) or []
        names = sorted(status.getPath().getParent().getName() for status in statuses)
        return [
            f"{self.root}/{name}"
            for name in names
            if name[len(_VERSION_PREFIX) :].partition("-")[0].isdigit()
        ]

    def committed_folders(self) -> list[str]:
        return list(self.committed().values())

    def next_number(self) -> int:
        numbers = list(self._attempts())
        return max(numbers) + 1 if numbers else 1

    def write_number(self, df: DataFrame, number: int) -> str:
        """Write ``df`` as entry ``number`` unless that entry is committed already.

        Returns the committed folder of the entry. Replaying a write with the same
        number after it committed is a no-op, which makes retries idempotent.
        """
        existing = self.committed().get(number)
        return self._write(df, number) if existing is None else existing

    def written_once(self, key: str) -> str | None:
        """The committed folder of the write with this key, if there is one."""
        return next((f for f in self._committed_names() if f"-{key}-" in f.rsplit("/", 1)[1]), None)

    def write_once(self, df: DataFrame, key: str) -> str:
        """Write ``df`` as a new entry unless a write with the same key is committed.

        The key (letters and digits) names the write and not its place in the table, so writers
        that share a table never take each other's entries for their own.
        """
        return self.written_once(key) or self._write(df, self.next_number(), f"{key}-")

    def _write(self, df: DataFrame, number: int, key: str = "") -> str:
        folder = f"{self.root}/{_VERSION_PREFIX}{number:012d}-{key}{uuid.uuid4().hex[:12]}"
        if self.buckets is None:
            df.write.mode("errorifexists").parquet(folder)
        else:
            # Rebalancing on the bucket keeps each bucket in few, full-sized files: adaptive
            # execution splits a hot movie's bucket and merges small ones, instead of
            # every task writing a small file into every bucket.
            (
                df.withColumn(self.buckets.name, self.buckets.of())
                .hint("rebalance", self.buckets.name)
                .write.mode("errorifexists")
                .partitionBy(self.buckets.name)
                .parquet(folder)
            )
        return folder

    def _scan(self, folders: list[str], buckets: list[int] | None = None) -> DataFrame | None:
        """The root read as one partitioned table, kept to the given entry folders and buckets.

        With ``buckets``, only their folders are listed, in one go for all entries.
        """
        if not folders:
            return None
        schema = f"{self.schema}, {BATCH_COLUMN} string"
        if self.buckets is not None:
            schema = f"{schema}, {self.buckets.name} int"
        names = [folder.rsplit("/", 1)[1][len(_VERSION_PREFIX) :] for folder in folders]
        path = self.root
        if buckets is not None:
            wanted = ",".join(map(str, buckets))
            path = f"{self.root}/{_VERSION_PREFIX}{{{','.join(names)}}}/{self.buckets.name}={{{wanted}}}"
            fs, pattern = _fs_path(self.spark, path)
            if not fs.globStatus(pattern):
                return None
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(path)
            .where(F.col(BATCH_COLUMN).isin(names))
        )

    def _read(self, folders: list[str]) -> DataFrame:
        scanned = self._scan(folders)
        if scanned is None:
            return self.spark.createDataFrame([], self.schema)
        return scanned.select(*self.columns)

    def _read_buckets(self, folders: list[str], values: list[int]) -> DataFrame:
        if self.buckets is None:
            raise ValueError(f"{self.root} is not stored in buckets")
        scanned = self._scan(folders, values) if values else None
        if scanned is None:
            return self.spark.createDataFrame([], self.schema)
        return scanned.where(F.col(self.buckets.name).isin(values)).select(*self.columns)


class SnapshotTable(_NumberedFolders):
    """A table replaced whole on each commit; readers see the newest committed version.

    Only the newest folder is read, so older versions, kept as history, cost no listing.
    """

    def read(self) -> DataFrame:
        folders = self.committed_folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = self.schema
        if self.buckets is not None:
            schema = f"{schema}, {self.buckets.name} int"
        return self.spark.read.schema(schema).parquet(folders[-1]).select(*self.columns)

    def commit(self, df: DataFrame, number: int | None = None) -> str:
        return self._write(df, self.next_number()) if number is None else self.write_number(df, number)


class AppendTable(_NumberedFolders):
    """A table grown by committed batches; readers see the union of all of them.

    Writers that run at once may take the same number. Their batches all count; only a second
    write with the same key does not.
    """

    def committed_folders(self) -> list[str]:
        found: dict[str, str] = {}
        for folder in self._committed_names():
            parts = folder.rsplit("/", 1)[1][len(_VERSION_PREFIX) :].split("-")
            found.setdefault(parts[1] if len(parts) > 2 else folder, folder)
        return list(found.values())

    def read(self) -> DataFrame:
        return self._read(self.committed_folders())

    def read_buckets(self, values: list[int], folders: list[str] | None = None) -> DataFrame:
        """The rows whose bucket is one of ``values``, reading only those folders.

        ``folders`` are the batches to read, by default all that are committed.
        """
        return self._read_buckets(self.committed_folders() if folders is None else folders, values)

    def replace_buckets(self, df: DataFrame, values: list[int], folders: list[str]) -> str:
        """Put ``df`` in the place of all rows that these batches hold in these buckets.

        The note of what is replaced is written first and counts only once the new batch is
        committed, so readers see the old rows or the new ones. Batches that others add meanwhile
        stay. Two replacements of the same buckets must not run at once.
        """
        key = f"r{uuid.uuid4().hex}"
        names = [folder.rsplit("/", 1)[1][len(_VERSION_PREFIX) :] for folder in folders]
        notes = self.spark.createDataFrame([(name, values) for name in names], _REPLACED_SCHEMA)
        notes.coalesce(1).write.parquet(f"{self.root}/{_REPLACED}/{key}")
        return self._write(df, self.next_number(), f"{key}-")

    def _replaced(self) -> dict[frozenset[int], list[str]]:
        """Sets of buckets, with the batches in which a later one replaced them."""
        notes = [
            f"{self.root}/{_REPLACED}/{key}"
            for key in child_names(self.spark, f"{self.root}/{_REPLACED}")
            if self.written_once(key)
        ]
        gone: dict[str, set[int]] = {}
        for row in self.spark.read.schema(_REPLACED_SCHEMA).parquet(*notes).collect() if notes else []:
            gone.setdefault(row[BATCH_COLUMN], set()).update(row["buckets"])
        found: dict[frozenset[int], list[str]] = {}
        for name, buckets in gone.items():
            found.setdefault(frozenset(buckets), []).append(name)
        return found

    def _scan(self, folders: list[str], buckets: list[int] | None = None) -> DataFrame | None:
        scanned = super()._scan(folders, buckets)
        if scanned is not None and self.buckets is not None:
            for replaced, names in self._replaced().items():
                gone = F.col(BATCH_COLUMN).isin(names) & F.col(self.buckets.name).isin(sorted(replaced))
                scanned = scanned.where(~gone)
        return scanned

    def append(self, df: DataFrame, number: int | None = None) -> str:
        return self._write(df, self.next_number()) if number is None else self.write_number(df, number)
