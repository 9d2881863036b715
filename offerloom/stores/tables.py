"""Parquet-backed tables with three write modes: full replace, append and upsert by key.

Writes never overwrite or delete previously written data, so concurrent readers are unaffected
and a failed write leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.keyed import latest_per_key
from offerloom.operators.reshaping import literal_rows
from offerloom.schema import to_ddl
from offerloom.session import CHANGES_PER_COMPACTION, configured_limit
from offerloom.stores.folder import Folder

_METADATA_FILE = "_table.json"
_COMPACTED_WRITES_FILE = "_folded.json"


class SnapshotTable:
    """A versioned table where each write is a full snapshot and the highest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def versions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return [
            name
            for name in self.folder.names()
            if name[0] == "v" and name[1:].isdigit()
        ]

    def next_version(self) -> str:
        """Return the name of the next version."""
        latest = max((int(name[1:]) for name in self.versions()), default=0)
        return f"v{latest + 1:08d}"

    def current(self) -> Folder | None:
        """Return the folder of the latest version, or None before the first write."""
        versions = self.versions()
        return self.folder / versions[-1] if versions else None

    @contextmanager
    def replacing(self) -> Iterator[Folder]:
        """Yield a staging folder and commit it as the current version if the block succeeds."""
        with self.folder.publishing(self.next_version()) as staging:
            yield staging

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as the current version and return a DataFrame over the written files."""
        with self.replacing() as staging:
            rows.write.partitionBy(*partition_by).parquet(staging.path)
        return self.folder.spark.read.schema(rows.schema).parquet(self.current().path)

    def read(self) -> DataFrame:
        """Read the current version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self.folder.spark.read.parquet(current.path)


class AppendTable:
    """An append-only table whose writes are idempotent by write ID.

    The table is created if it does not exist. ``base`` is the path of existing Parquet data that
    seeds the table; it is read in place and never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: dict[str, str],
        base: str | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self.layout = layout
        base = base and Folder(spark, base).address
        metadata_json = self.folder.read_note(_METADATA_FILE)
        if metadata_json is None:
            metadata_json = json.dumps({"layout": layout, "base": base})
            self.folder.write_note(_METADATA_FILE, metadata_json)
        metadata = json.loads(metadata_json)
        if metadata["layout"] != layout or base not in (None, metadata["base"]):
            raise ValueError(f"{path} already holds a different table: {metadata}")
        self.base = metadata["base"]

    @staticmethod
    def layout_at(spark: SparkSession, path: str) -> dict[str, str]:
        """Return the schema that the table at ``path`` was created with."""
        metadata_json = Folder(spark, path).read_note(_METADATA_FILE)
        if metadata_json is None:
            raise FileNotFoundError(f"there is no table at {path}")
        return json.loads(metadata_json)["layout"]

    def has(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed."""
        return (self.folder / write_id).exists()

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Append ``rows``, casting to the table schema and filling missing columns with null.

        Returns False without writing if ``write_id`` was already committed.
        """
        if self.has(write_id):
            return False
        quoted_columns = {name: f"`{name}`" for name in rows.columns}
        cast_exprs = [
            f"CAST({quoted_columns.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in self.layout.items()
        ]
        with self.folder.publishing(write_id) as staging:
            rows.selectExpr(*cast_exprs).write.parquet(staging.path)
        return True

    def read(self) -> DataFrame:
        """Read ``base`` and all committed writes."""
        return self.read_paths(
            [self.folder.path, self.base] if self.base else [self.folder.path]
        )

    def read_writes(self, write_ids: Sequence[str]) -> DataFrame:
        """Read only the given writes, skipping IDs that have not been committed."""
        return self.read_paths(
            [f"{self.folder.path}/{wid}" for wid in write_ids if self.has(wid)]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read Parquet data with this table's schema; columns missing from the files are null."""
        if not paths:
            return literal_rows(self.folder.spark, [], self.layout)
        reader = self.folder.spark.read.schema(to_ddl(self.layout))
        return reader.option("recursiveFileLookup", True).parquet(*paths)


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each key.

    An upsert only appends its own rows, so its cost is independent of table size and the result
    is independent of write order. Reads merge these changes into the latest snapshot, and
    ``compact`` writes the result as a new snapshot. Compaction runs automatically once
    ``spark.offerloom.changesPerCompaction`` writes are pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: dict[str, str],
        key: Sequence[str],
        base: str | None = None,
    ) -> None:
        self.key = list(key)
        versioned_schema = layout | {"version": "array<bigint>"}
        self._changes = AppendTable(spark, f"{path}/changes", versioned_schema, base)
        self._snapshots = SnapshotTable(spark, f"{path}/snapshots")
        self._retired = Folder(spark, f"{path}/retired")

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Upsert ``rows``, which include a ``version``. Return False if already committed."""
        if (self._retired / write_id).exists() or not self._changes.write(
            rows, write_id
        ):
            return False
        _, _, pending = self._state()
        if len(pending) >= configured_limit(
            self._retired.spark, CHANGES_PER_COMPACTION
        ):
            # If a concurrent compaction commits first, its snapshot is sufficient.
            with suppress(FileExistsError):
                self.compact()
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key. Rows inherited from ``base`` have a null version."""
        base_path, _, pending = self._state()
        return self._merge(base_path, pending)

    def compact(self) -> None:
        """Merge all pending changes into a new snapshot so that reads become a plain scan."""
        base_path, compacted, pending = self._state()
        self._publish(self._merge(base_path, pending), compacted, pending)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which must be unique by key."""
        _, compacted, pending = self._state()
        self._publish(rows, compacted, pending)

    def _state(self) -> tuple[str | None, list[str], list[str]]:
        """Return the snapshot (or base) path, compacted write IDs and pending write IDs."""
        snapshot = self._snapshots.current()
        write_ids = self._changes.folder.names()
        if snapshot is None:
            return self._changes.base, [], write_ids
        compacted = set(json.loads(snapshot.read_note(_COMPACTED_WRITES_FILE)))
        return (
            snapshot.path,
            sorted(compacted & set(write_ids)),
            sorted(set(write_ids) - compacted),
        )

    def _publish(
        self, rows: DataFrame, compacted: list[str], pending: list[str]
    ) -> None:
        with self._snapshots.replacing() as staging:
            rows.sortWithinPartitions(*self.key).write.parquet(staging.path)
            staging.write_note(_COMPACTED_WRITES_FILE, json.dumps(compacted + pending))
        # Archive only the previous snapshot's changes; newer ones may still have active readers.
        for write_id in compacted:
            (self._changes.folder / write_id).move_into(self._retired)

    def _merge(self, base_path: str | None, pending: list[str]) -> DataFrame:
        change_paths = [
            f"{self._changes.folder.path}/{write_id}" for write_id in pending
        ]
        rows = self._changes.read_paths(
            [base_path, *change_paths] if base_path else change_paths
        )
        return latest_per_key(rows, self.key, ["version"]) if pending else rows
