"""A folder of warehouse tables whose states are named by small manifest files.

Parquet files cannot be updated in place, so every write goes to a new folder.  What a table consists
of is said by the newest manifest: for each table, the folders that hold it and, for tables kept by
month, which months are current in which folder.  A write that replaces some months leaves the files
of all others alone.

A manifest appears in one step, after its data are complete.  So a write that stops half-way changes
nothing that a reader sees, and several tables can change together.  Earlier manifests stay, and so do
the folders they name: any earlier state can be published again.

For each part the manifest also keeps its number of rows and its least and greatest load time, which
lets a reader skip months without changes, and what each load did, so these counts can't be lost
between a write and its report.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from copy import deepcopy
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFESTS = "_manifests"
#: Begins the names of folders that tables are written to, which lets Spark read several as one table.
_WRITE = "_written="
#: Rows are mostly text, which this makes about a third smaller than Spark's default does.
COMPRESSION = "zstd"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is not set, a folder in Spark's warehouse is used, which all
    executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def micros(moment: datetime) -> int:
    """Microseconds since the epoch; a moment without a time zone is taken as UTC."""
    moment = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def instant(us: int | None) -> datetime | None:
    """An aware UTC datetime from microseconds since the epoch (no local time zone involved)."""
    return None if us is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(us))


class TableStore:
    """Tables under ``root``, read through the newest manifest."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._lock = RLock()
        self._written: set[str] = set()

    # -- manifests ---------------------------------------------------------
    def _names(self, folder: str) -> list[str]:
        path = self._Path(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def version(self) -> int:
        """Number of the newest manifest, 0 if there is none."""
        return max((int(n[:-5]) for n in self._names(_MANIFESTS) if n.endswith(".json") and n[0] != "_"), default=0)

    def manifest(self, version: int | None = None) -> dict:
        """``tables`` (parts by table name) and ``loads`` (what each load did) of a version."""
        version = self.version() if version is None else version
        if not version:
            return {"tables": {}, "loads": []}
        stream = self._fs.open(self._Path(f"{self.root}/{_MANIFESTS}/{version:08d}.json"))
        try:
            return json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, change: Callable[[dict], None]) -> int:
        """Make the newest manifest, altered by ``change``, the next one; returns its number."""
        with self._lock:
            version = self.version() + 1
            manifest = self.manifest(version - 1)
            change(manifest)
            path = self._Path(f"{self.root}/{_MANIFESTS}/{version:08d}.json")
            draft = self._Path(f"{self.root}/{_MANIFESTS}/_{uuid.uuid4().hex}")
            stream = self._fs.create(draft, False)
            try:
                stream.write(bytearray(json.dumps(manifest).encode()))
            finally:
                stream.close()
            if not self._fs.rename(draft, path):
                raise RuntimeError(f"another writer has published version {version} of {self.root}")
            self._written.add(f"{_MANIFESTS}/{version:08d}.json")
            return version

    def publish_all(self, changes: Changes) -> None:
        """Publish what a draft has worked out, state by state."""
        for change in changes.made:
            self.publish(change)
        self._written |= changes.written

    def parts(self, name: str) -> list[dict]:
        return self.manifest()["tables"].get(name, [])

    def exists(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    # -- reading -----------------------------------------------------------
    def read(
        self, name: str, schema: T.StructType, only: list[str] | None = None, since: datetime | None = None
    ) -> DataFrame:
        """The table as the newest manifest has it; an empty frame with ``schema`` if it has none.

        ``only`` limits it to some months (or other values it is kept by), ``since`` to parts that hold
        rows loaded after a moment.
        """
        return self.frame(self.parts(name), schema, only, since)

    def frame(
        self, parts: list[dict], schema: T.StructType, only: list[str] | None = None, since: datetime | None = None
    ) -> DataFrame:
        # parts kept alike are read as one, so that a table written in many steps takes no more planning than another
        places: dict[tuple[str, bool], list[str]] = {}
        for part in parts:
            wanted = only is None or part["value"] is None or part["value"] in only
            if wanted and (since is None or part["most"] is None or part["most"] > micros(since)):
                folder = f"{self.root}/{part['folder']}"
                base = folder.rsplit("/", 1)[0] if _WRITE in folder else folder
                places.setdefault((base, part["value"] is None), []).append(folder if part["value"] is None else f"{folder}/{part['by']}={escaped(part['value'])}")
        out = None
        for (base, _), paths in sorted(places.items()):
            df = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            # the columns that folders are named by would come last
            df = df.select(*schema.names)
            out = df if out is None else out.unionByName(df)
        return self.spark.createDataFrame([], schema) if out is None else out

    # -- writing -----------------------------------------------------------
    def save(
        self,
        name: str,
        df: DataFrame,
        schema: T.StructType,
        by: str | None = None,
        sort: list[str] | None = None,
        stats: dict[str | None, dict] | None = None,
    ) -> list[dict]:
        """Write rows to a new folder and return its parts, for a manifest to name.

        With ``by`` there is a part for each value of that column.  ``sort`` keeps rows that are read
        together close to each other.  ``stats`` has rows, least and most (load times) for each value.
        """
        folder = f"{name}/{_WRITE}{uuid.uuid4().hex[:16]}"
        out = df.select(*[f.name for f in schema.fields])
        if by:
            # adaptive execution splits big values into several files and merges small ones
            out = out.hint("rebalance", by).sortWithinPartitions(by, *(sort or []))
        writer = out.write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        self._written.add(folder)
        values = [unquote(n.split("=", 1)[1]) for n in self._names(folder) if n.startswith(f"{by}=")] if by else [None]
        unknown = {"rows": None, "least": None, "most": None}
        return [{"folder": folder, "by": by, "value": v} | (stats or {}).get(v, unknown) for v in sorted(values, key=str)]

    def write(self, name: str, df: DataFrame, schema: T.StructType, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table by ``df`` and return it read back."""
        parts = self.save(name, df, schema, by=partition_by[0] if partition_by else None)
        self.publish(lambda manifest: manifest["tables"].update({name: parts}))
        return self.frame(parts, schema)

    def create_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """Drop and recreate a table without rows."""
        return self.write(name, self.spark.createDataFrame([], schema), schema)

    def append(self, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Add a run's few rows to a log table; what it has already stays as it is."""
        parts = self.save(name, df.coalesce(1), schema)
        self.publish(lambda manifest: manifest["tables"].update({name: manifest["tables"].get(name, []) + parts}))
        return self.read(name, schema)


    # -- rows that are needed for one load only -------------------------------
    def fix(self, df: DataFrame) -> DataFrame:
        """The rows written and read back, until ``clear`` removes them."""
        folder = f"_work/{uuid.uuid4().hex[:16]}"
        self._written.add(folder)
        df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def clear(self) -> None:
        """Remove what ``fix`` has written through this object."""
        for folder in [f for f in self._written if f.startswith("_work/")]:
            self._remove(folder)

    def _remove(self, folder: str) -> None:
        if folder not in self._written and folder.rsplit("/", 1)[0] not in self._written:
            raise ValueError(f"{folder} was not written by this run")
        self._fs.delete(self._Path(f"{self.root}/{folder}"), True)
        self._written.discard(folder)

    def drop_history(self) -> list[str]:
        """Remove all data that the newest manifest doesn't name, with the manifests that do.

        Only what this object has written is removed.  Returns the folders that hold earlier states
        written by others, for whoever runs the warehouse to remove.
        """
        with self._lock:
            self.clear()
            newest = self.version()
            parts = [p for parts in self.manifest(newest)["tables"].values() for p in parts]
            current = {p["folder"] for p in parts}
            months = {(p["folder"], p["value"]) for p in parts}
            tables = [n for n in self._names("") if n[0] not in "_."]
            old = [f"{t}/{n}" for t in tables for n in self._names(t) if f"{t}/{n}" not in current]
            old += [f"{_MANIFESTS}/{n}" for n in self._names(_MANIFESTS) if n.endswith(".json") and int(n[:-5]) < newest]
            # months that a later write has replaced
            for folder, by in {(p["folder"], p["by"]) for p in parts if p["by"]}:
                values = {n: unquote(n.split("=", 1)[1]) for n in self._names(folder) if n.startswith(f"{by}=")}
                old += [f"{folder}/{n}" for n, value in values.items() if (folder, value) not in months]
            for folder in old:
                if folder in self._written or folder.rsplit("/", 1)[0] in self._written:
                    self._remove(folder)
            return [f for f in old if self._fs.exists(self._Path(f"{self.root}/{f}"))]


@dataclass(frozen=True)
class Changes:
    """Changes of a manifest, in order, and the folders written for them."""

    made: list[Callable[[dict], None]]
    written: set[str]


class Draft(TableStore):
    """The tables of a store as they will be: what is published here shows here alone, until the store publishes it too."""

    def __init__(self, store: TableStore) -> None:
        super().__init__(store.spark, store.root)
        self._state = store.manifest()
        self._made: list[Callable[[dict], None]] = []

    def manifest(self, version: int | None = None) -> dict:
        return deepcopy(self._state) if version is None else super().manifest(version)

    def publish(self, change: Callable[[dict], None]) -> int:
        with self._lock:
            state = self.manifest()
            change(state)
            self._state = state
            self._made.append(change)
            return len(self._made)

    def taken(self) -> Changes:
        """What was published here since the last call, for another store; rows needed for that alone are removed."""
        self.clear()
        changes = Changes(self._made, self._written)
        self._made, self._written = [], set()
        return changes


def escaped(value: str) -> str:
    """A value as it stands in the name of a folder that Spark has written."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)


def replaced(parts: list[dict], values: set, new: list[dict]) -> list[dict]:
    """A table's parts with those of some values exchanged for new ones."""
    return [p for p in parts if p["value"] not in values] + new
