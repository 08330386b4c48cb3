"""Table scans and versioned Parquet snapshots.

A table that is rewritten by an upsert lives in a folder of numbered snapshots::

    <table>/v000001/   part files + _SUCCESS
    <table>/v000002/   ...
    <table>/_commits/v000002.json
    <table>/_marks/v000002.json
    <table>/_layout.json

A writer always creates the next number, so a crash mid-write leaves an incomplete
folder that readers skip (they take the newest folder holding ``_SUCCESS``) and the
previous snapshot stays readable.  The commit note is written after the data commit
and is what marks the input of that run as consumed.  A mark, which names that input, is
written before the data, so it counts from the moment that the snapshot is complete.  One
writer per table.

A table with a key is bucketed by it.  An upsert then reads the stored rows where they lie and moves
only the incoming ones.  Spark keeps bucketing in its catalog, so snapshots are registered there under a name made from their path;
the files alone are enough to register them again in another session.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession

from eventflat.sources import fs

_VERSION = re.compile(r"^v(\d{6,})$")
_SUCCESS = "_SUCCESS"
_COMMITS = "_commits"
_MARKS = "_marks"
_LAYOUT = "_layout.json"
BUCKET_BYTES = 128 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; fails when it is missing."""
    return spark.read.parquet(table_path(tables_dir, name))


def scanned_bytes(df: DataFrame) -> int:
    """Size of the stored tables that ``df`` reads; no job runs.  Rows that don't come from files count as nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 1 << 60)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class SnapshotTable:
    """A table kept as numbered, immutable Parquet snapshots.

    With ``key`` it is bucketed by that column.  The number of buckets is set with the first snapshot, from its size unless ``buckets``
    is given, and stays.  With ``keep``, writing a snapshot removes those that this object wrote before the
    last ``keep`` ones; without it all stay.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str | None = None, buckets: int | None = None, keep: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.keep = keep
        self.last_note: dict | None = None
        self._new_buckets = buckets
        self._written: list[int] = []

    def _versions(self) -> list[tuple[int, str]]:
        found = []
        for name in fs.list_names(self.spark, self.root):
            match = _VERSION.match(name)
            if match:
                found.append((int(match.group(1)), name))
        return sorted(found)

    def complete_versions(self) -> list[int]:
        return [
            number
            for number, name in self._versions()
            if fs.exists(self.spark, f"{self.root}/{name}/{_SUCCESS}")
        ]

    def path_of(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest_path(self) -> str | None:
        complete = self.complete_versions()
        return self.path_of(complete[-1]) if complete else None

    def buckets(self) -> int | None:
        """How many buckets the stored snapshots have; None when there are none."""
        path = f"{self.root}/{_LAYOUT}"
        if self.key is None or not fs.exists(self.spark, path):
            return None
        layout = json.loads(fs.read_text(self.spark, path))
        return layout["buckets"] if layout["key"] == self.key else None

    def read(self) -> DataFrame | None:
        complete = self.complete_versions()
        return self.read_version(complete[-1]) if complete else None

    def read_or(self, seed: DataFrame | None) -> DataFrame | None:
        """The newest snapshot, or ``seed`` when the table has none yet."""
        current = self.read()
        return current if current is not None else seed

    def read_before(self, version: int, seed: DataFrame | None) -> DataFrame | None:
        """The complete snapshot before ``version``, or ``seed`` when that was the first."""
        earlier = [v for v in self.complete_versions() if v < version]
        return self.read_version(earlier[-1]) if earlier else seed

    def read_version(self, version: int) -> DataFrame:
        path, buckets = self.path_of(version), self.buckets()
        if not buckets:
            return self.spark.read.parquet(path)
        name = self._catalog_name(version)
        if not self.spark.catalog.tableExists(name):
            fields = ", ".join(
                f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({_quoted(self.key)}) "
                f"INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(name)

    def _catalog_name(self, version: int) -> str:
        return "eventflat_" + hashlib.sha256(self.path_of(version).encode()).hexdigest()[:24]

    def marked_version(self, mark: dict) -> int | None:
        """The complete snapshot written for ``mark``, if there is one.

        A replayed input is the newest of its ``stream``, so the search ends at that stream's newest mark.
        """
        for version, name in reversed(self._versions()):
            path = f"{self.root}/{_MARKS}/{name}.json"
            if not (fs.exists(self.spark, f"{self.root}/{name}/{_SUCCESS}") and fs.exists(self.spark, path)):
                continue
            found = json.loads(fs.read_text(self.spark, path))
            if found and found["stream"] == mark["stream"]:
                return version if found == mark else None
        return None

    def has_note(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/{_COMMITS}/v{version:06d}.json")

    def write_note(self, version: int, note: dict) -> None:
        record = {"version": version, "path": f"{self.root}/v{version:06d}", **note}
        self.last_note = record
        fs.write_text(self.spark, f"{self.root}/{_COMMITS}/v{version:06d}.json", json.dumps(record, default=str))

    def write(self, df: DataFrame, note=None, mark: dict | None = None) -> str:
        """Write ``df`` as the next snapshot and return its path.

        The commit note lands only after Spark's job commit has written ``_SUCCESS``.
        ``note`` is a dict, or a function returning one that is called after the write
        (for counts of what was written).  ``mark`` names the input: its ``stream`` and batch.
        """
        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        path = self.path_of(number)
        mark_path = f"{self.root}/{_MARKS}/v{number:06d}.json"
        if mark or fs.exists(self.spark, mark_path):
            # A job that died before its data may have left its mark; this snapshot must not inherit it.
            fs.write_text(self.spark, mark_path, json.dumps(mark))
        if self.key is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            self._write_bucketed(df, number)
        self.write_note(number, (note() if callable(note) else note) or {})
        self._written.append(number)
        while self.keep and len(self._written) > self.keep:
            self._remove_own(self._written.pop(0))
        return path

    def _write_bucketed(self, df: DataFrame, version: int) -> None:
        buckets = self.buckets()
        if buckets is None:
            cores = self.spark.sparkContext.defaultParallelism
            buckets = self._new_buckets or min(20_000, max(cores, scanned_bytes(df) // BUCKET_BYTES))
            fs.write_text(self.spark, f"{self.root}/{_LAYOUT}", json.dumps({"key": self.key, "buckets": buckets}))
        name = self._catalog_name(version)
        # A name left by a failed write of the same number; dropping it leaves files alone.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        df.write.bucketBy(buckets, self.key).format("parquet").option("path", self.path_of(version)).saveAsTable(name)

    def _remove_own(self, version: int) -> None:
        if self.key is not None:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(version)}")
        fs.delete_own(self.spark, self.path_of(version))

    def known_rows(self, key: str) -> int | None:
        """A row count this writer noted for the newest snapshot, if it wrote it."""
        note = self.last_note
        if note is None or key not in note or note.get("path") != self.latest_path():
            return None
        return int(note[key])

    def latest_note(self) -> dict | None:
        """The commit note of the newest snapshot, reading that one note only."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/{_COMMITS}") if n.endswith(".json")]
        if not names:
            return None
        newest = max(names, key=lambda n: int(n[1:-len(".json")]) if n[1:-len(".json")].isdigit() else -1)
        return json.loads(fs.read_text(self.spark, f"{self.root}/{_COMMITS}/{newest}"))

    def commit_notes(self) -> list[dict]:
        notes = []
        for name in fs.list_names(self.spark, f"{self.root}/{_COMMITS}"):
            if name.endswith(".json"):
                notes.append(json.loads(fs.read_text(self.spark, f"{self.root}/{_COMMITS}/{name}")))
        return notes

