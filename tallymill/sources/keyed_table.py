"""A merge-on-read Parquet table with one current row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import null_safe_join_condition
from tallymill.operators.duplicates import keep_last
from tallymill.sources import folders
from tallymill.sources.files import write_parquet

_FULL = "full"
_CHANGES = "changes"
_MERGED = "merged"


@dataclass(frozen=True)
class KeyedTable:
    """A directory of versioned Parquet datasets: a full snapshot followed by deltas.

    An upsert writes only the changed rows, regardless of table size. Writes never modify datasets
    they read, and partial writes are invisible to readers, so any write is safe to retry.
    Deltas are compacted every ``compact_after`` upserts. A new snapshot is written only once they
    reach ``rewrite_share`` of the current snapshot's size. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    compact_after: int = 16
    rewrite_share: float = 0.2

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed snapshot exists, optionally before the given version."""
        return bool(self._live(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        live_datasets = self._live(before)
        if not live_datasets:
            raise FileNotFoundError(f"No table at {self.path}")
        rows = self.spark.read.parquet(f"{self.path}/{live_datasets[0]}")
        if len(live_datasets) == 1:
            return rows
        changes = self._changes(rows, live_datasets[1:])
        unchanged = rows.join(
            changes, null_safe_join_condition(rows, changes, self.keys), "left_anti"
        )
        return unchanged.unionByName(
            changes.filter(~F.col("_deleted")).select(*rows.columns)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Atomically create or overwrite the table."""
        self._write(rows, self._version_to_write(version), _FULL)

    def upsert(
        self, rows: DataFrame, version: int | None = None, deleted: str | None = None
    ) -> None:
        """Upsert one row per key, deleting keys for which the ``deleted`` column is true.

        Streaming jobs pass their batch ID as ``version`` to make replays idempotent.
        """
        version = self._version_to_write(version)
        if deleted is None:
            rows = rows.withColumn("_deleted", F.lit(False))
        else:
            rows = rows.withColumnRenamed(deleted, "_deleted")
        if not self.exists(before=version):
            self._write(
                rows.filter(~F.col("_deleted")).drop("_deleted"), version, _FULL
            )
            return
        self._write(
            rows.withColumn("_version", F.lit(version).cast("long")), version, _CHANGES
        )
        if len(live_datasets := self._live()) > self.compact_after:
            self._compact(live_datasets, version)

    def superseded(self) -> list[str]:
        """List directories no longer needed to read the table or replay the last write."""
        retained = self._live(before=self._next_version() - 1)
        if not retained:
            return []
        stale = (
            name
            for name in self._datasets()
            if name < retained[-1] and name not in retained
        )
        return [f"{self.path}/{name}" for name in stale]

    def _changes(self, rows: DataFrame, names: list[str]) -> DataFrame:
        """Return the latest change for each key in the named datasets."""
        schema = f"{rows.schema.toDDL()}, _version bigint, _deleted boolean"
        changes = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )
        return (
            keep_last(changes, self.keys, ["_version"]) if len(names) > 1 else changes
        )

    def _compact(self, names: list[str], version: int) -> None:
        snapshot_size, *delta_sizes = (
            folders.size_in_bytes(self.spark, f"{self.path}/{name}") for name in names
        )
        if sum(delta_sizes) >= self.rewrite_share * snapshot_size:
            self._write(self.read(), version, _FULL)
        else:
            self._write(self._changes(self.read(), names[1:]), version, _MERGED)

    def _datasets(self) -> list[str]:
        names = folders.list_dir(self.spark, self.path)
        return [name for name in names if name.endswith((_FULL, _CHANGES, _MERGED))]

    def _live(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot, its latest compacted delta, and any later deltas."""
        live_datasets = []
        for name in reversed(self._datasets()):
            in_range = before is None or _parse_version(name) < before
            is_compacted = (
                live_datasets
                and live_datasets[-1].endswith(_MERGED)
                and not name.endswith(_FULL)
            )
            if (
                in_range
                and not is_compacted
                and folders.is_committed(self.spark, f"{self.path}/{name}")
            ):
                live_datasets.append(name)
                if name.endswith(_FULL):
                    return live_datasets[::-1]
        return []

    def _next_version(self) -> int:
        live_datasets = self._live()
        return _parse_version(live_datasets[-1]) + 1 if live_datasets else 0

    def _version_to_write(self, requested: int | None) -> int:
        next_version = self._next_version()
        if requested is not None and requested < next_version - 1:
            raise ValueError(
                f"{self.path} is past version {requested}; was saved progress lost?"
            )
        return next_version if requested is None else requested

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        write_parquet(rows, f"{self.path}/{version:012d}-{kind}")


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
