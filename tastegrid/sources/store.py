"""Versioned table storage with atomic commits.

A job writes its data to new subdirectories (parts) and then commits a small manifest, ``_versions/<number>.json``,
which lists the parts of each table. Readers use the latest manifest. An interrupted job therefore
leaves the previous version readable, multi-table updates are atomic, and nothing is ever
overwritten or deleted. Each output directory supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from tastegrid.session import union_all
from tastegrid.sources.filesystem import Folder

log = logging.getLogger(__name__)

MANIFEST_DIR = "_versions"
# When a Parquet table exceeds this many parts, its newest parts are compacted.
MAX_PARTS = 16


class StoredTable(NamedTuple):
    """Table metadata, with parts listed oldest first. In a keyed table, the latest row per key takes precedence."""

    schema: str
    parts: list[str]
    key: list[str]
    sorted_by: str | None = None


@dataclass
class Version:
    """A snapshot of a store's tables and metadata (``notes``), such as parameters. Version 0 is empty."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]

    def paths(self, name: str) -> list[str]:
        """Return the directories that contain a table's data files."""
        if name not in self.tables:
            raise FileNotFoundError(f"{self.root} holds no finished table '{name}'")
        return [f"{self.root}/{part}" for part in self.tables[name].parts]

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table as of this version."""
        return self._read_parts(name, self.paths(name))

    def _read_parts(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read parts, merging by key if set. Only changes are aggregated; the large base part is just anti-joined."""
        key = self.tables[name].key
        reader = self.spark.read.schema(self.tables[name].schema)
        if not key or len(paths) == 1:
            return reader.parquet(*paths)
        base_df, *delta_dfs = map(reader.parquet, paths)
        changes_df = union_all(
            df.withColumn("_order", lit(order)) for order, df in enumerate(delta_dfs)
        )
        if len(delta_dfs) > 1:
            latest_row = max_by(struct(*base_df.columns), "_order").alias("newest")
            changes_df = changes_df.groupBy(*key).agg(latest_row).select("newest.*")
        unchanged_df = base_df.join(
            reader.parquet(*paths[1:]).select(*key), key, "left_anti"
        )
        return unchanged_df.unionByName(changes_df.drop("_order")).select(
            *base_df.columns
        )


class PendingVersion(Version):
    """An uncommitted version. ``replace``, ``append`` and ``upsert`` read back and return the rows they wrote."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df``."""
        self.tables.pop(name, None)
        return self._add(name, df, [])

    def append(
        self, name: str, df: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table. Sorting its parts by a column enables file skipping for filters on that column."""
        return self._add(name, df, [], sorted_by)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Update or insert rows by their unique, non-null key, writing only those rows."""
        return self._add(name, df, list(key))

    def route(
        self,
        df: DataFrame,
        tables: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
        file_format: str = "parquet",
        apart_by: Sequence[str] = (),
    ) -> None:
        """Write each row to the table named in its ``table`` column, in a single pass.

        ``tables`` maps each table name to its columns. ``apart_by`` lists additional partition columns.
        """
        part = self._new_part("-".join(tables))
        df.write.format(file_format).partitionBy("table", *apart_by).save(
            f"{self.root}/{part}"
        )
        part_dir = Folder(self.spark, f"{self.root}/{part}")
        for name, columns in tables.items():
            if not append:
                self.tables.pop(name, None)
            part_dir.make(f"table={name}")
            self._register(name, f"{part}/table={name}", df.select(*columns), [])

    def replace_text(self, name: str, lines_df: DataFrame) -> None:
        """Replace a table with text files written from a single string column, preserving row order."""
        part = self._new_part(name)
        lines_df.write.text(f"{self.root}/{part}")
        self.tables.pop(name, None)
        self._register(name, part, lines_df, [])

    def _add(
        self, name: str, df: DataFrame, key: list[str], sorted_by: str | None = None
    ) -> DataFrame:
        if name in self.tables:
            df = df.to(StructType.fromDDL(self.tables[name].schema))
        part = self._new_part(name)
        (df.orderBy(sorted_by, *df.columns) if sorted_by else df).write.parquet(
            f"{self.root}/{part}"
        )
        self._register(name, part, df, key, sorted_by)
        if len(self.tables[name].parts) > MAX_PARTS:
            self._merge_newest(name)
        return self._read_parts(name, [f"{self.root}/{part}"])

    def _merge_newest(self, name: str) -> None:
        """Compact the newest parts, stopping at one larger than their total size to limit write amplification."""
        table = self.tables[name]
        root_dir = Folder(self.spark, self.root)
        sizes = [root_dir.size(part) for part in table.parts]
        start_index = len(sizes) - 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        merged_df = self._read_parts(name, self.paths(name)[start_index:])
        self.tables[name] = table._replace(parts=table.parts[:start_index])
        self._add(name, merged_df, table.key, table.sorted_by)

    def _new_part(self, label: str) -> str:
        return f"{label}/v{self.number}-{uuid.uuid4().hex[:12]}"

    def _register(
        self,
        name: str,
        part: str,
        df: DataFrame,
        key: list[str],
        sorted_by: str | None = None,
    ) -> None:
        existing_parts = self.tables[name].parts if name in self.tables else []
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        self.tables[name] = StoredTable(schema, [*existing_parts, part], key, sorted_by)


class VersionedStore:
    """An output directory of versioned tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/{MANIFEST_DIR}")

    def current(self) -> Version:
        """Return the latest committed version."""
        # Version numbers are contiguous, so binary search finds the latest without a large directory listing.
        low, high = 0, 1
        while self._manifests.has(f"{high}.json"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._manifests.has(f"{mid}.json") else (low, mid)
            )
        return self.version(low)

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        manifest = (
            json.loads(self._manifests.read_text(f"{number}.json"))
            if number
            else {"tables": {}, "notes": {}}
        )
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Version(self.spark, self.root, number, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version."""
        return self.current().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents in a new version and return the rows read back from storage."""
        with self.publish() as version:
            return version.replace(name, df)

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[PendingVersion]:
        """Yield a pending version based on the current one, and commit it if the block exits without error."""
        current = self.current()
        pending = PendingVersion(
            self.spark,
            self.root,
            current.number + 1,
            current.tables,
            current.notes | notes,
        )
        yield pending
        manifest = {
            "tables": {name: table._asdict() for name, table in pending.tables.items()},
            "notes": pending.notes,
        }
        self._manifests.create_text(
            f"{pending.number}.json", json.dumps(manifest, indent=1)
        )
        log.info("Published version %d of %s", pending.number, self.root)
