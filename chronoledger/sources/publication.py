"""Tables published together under lasting names.

A publication is a small manifest that says which folders hold each table now.
Writers fill new folders, which no reader knows of, and then write the next
manifest; it counts once it is complete.  So readers find the old tables or the
new ones, never a part or a mix, and a job that breaks off changes nothing.

Tables may be cut into parts by a hash of their key.  A change to few keys then
reads and replaces the parts that hold them and leaves the others alone.  Rows
that never change again go to the part ``SETTLED``, which only grows.

One job publishes to a folder at a time.  Folders of earlier publications stay,
as plans made from them may still be running.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoledger.sources.versions import committed_versions, started_versions, version_path

MANIFEST = "published"
MANIFEST_SCHEMA = "name string, part int, folder string, n_rows long, columns string"
SETTLED = -1
PARTS = 16

_PART = "_part"


class Entry(NamedTuple):
    """A folder with rows of a table; ``part`` is None for a table that isn't cut into parts."""

    name: str
    part: int | None
    folder: str
    n_rows: int
    columns: str  # the schema as JSON, so that readers need not look for it


def n_rows(entries: Iterable[Entry]) -> int:
    return sum(e.n_rows for e in entries)


def part_of(key: Column | str, parts: int = PARTS) -> Column:
    """The part of a table that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class Store:
    """The tables published below ``root``."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root
        self.parts = parts
        self._manifests = os.path.join(root, MANIFEST)

    def entries(self) -> list[Entry]:
        """The newest complete publication: some rows a table, however large the tables are."""
        versions = committed_versions(self.spark, self._manifests)
        if not versions:
            return []
        newest = self.spark.read.schema(MANIFEST_SCHEMA).parquet(version_path(self._manifests, versions[-1]))
        return [Entry(*r) for r in newest.collect()]

    def read(self, name: str, parts: Iterable[int] | None = None, entries: list[Entry] | None = None) -> DataFrame | None:
        """A published table, or the given parts of it; None if nothing is published there."""
        wanted = None if parts is None else set(parts)
        found = [e for e in (self.entries() if entries is None else entries) if e.name == name and (wanted is None or e.part in wanted)]
        if not found:
            return None
        columns = StructType.fromJson(json.loads(found[-1].columns))
        return self.spark.read.schema(columns).parquet(*(os.path.join(self.root, e.folder) for e in found))

    def write(self, name: str, rows: DataFrame) -> list[Entry]:
        """Write a whole table, not yet visible."""
        folder = os.path.join(name, uuid.uuid4().hex[:12])
        path = os.path.join(self.root, folder)
        rows.write.parquet(path)
        return [Entry(name, None, folder, self.spark.read.schema(rows.schema).parquet(path).count(), rows.schema.json())]

    def write_parts(self, name: str, rows: DataFrame, part: Column) -> list[Entry]:
        """Write rows into the folder of their part, not yet visible."""
        folder = os.path.join(name, uuid.uuid4().hex[:12])
        path = os.path.join(self.root, folder)
        # Small parts share a task, large ones are split.
        rows.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        written = self.spark.read.schema(f"{_PART} int").parquet(path).groupBy(_PART).count().collect()
        entries = [Entry(name, r[0], os.path.join(folder, f"{_PART}={r[0]}"), r[1], rows.schema.json()) for r in written]
        return entries or [Entry(name, SETTLED, folder, 0, rows.schema.json())]

    def publish(self, replaced: Iterable[Entry] = (), added: Iterable[Entry] = (), dropped: Iterable[str] = ()) -> None:
        """Make written folders visible, all at once.

        ``replaced`` folders take the place of the same parts of their table, or of
        the whole table if they hold all of it; ``added`` ones and settled rows join
        those there.  Nothing published before stays in the tables ``dropped``.
        """
        new = [*replaced, *added]
        whole = {*dropped, *(e.name for e in replaced if e.part is None)}
        gone = {(e.name, e.part) for e in replaced if e.part != SETTLED}
        kept = [e for e in self.entries() if e.name not in whole and (e.name, e.part) not in gone]
        entries = kept + new
        filled = {e.name for e in entries if e.n_rows}
        # An empty folder is only needed to know the columns of a table without rows.
        entries = [tuple(e) for e in entries if e.n_rows or e.name not in filled]
        started = started_versions(self.spark, self._manifests)
        rows = self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
        rows.coalesce(1).write.parquet(version_path(self._manifests, started[-1] + 1 if started else 0))

    def replace(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish whole tables together and return them read back."""
        entries = [e for name, rows in tables.items() for e in self.write(name, rows)]
        self.publish(entries)
        return {name: self.read(name, entries=entries) for name in tables}
