"""Versioned result tables on plain Parquet folders, supporting replace and merge."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.latest import get_latest_records
from riskloom.sources.folders import Folder, MissingOutputError

MAX_CHANGE_SETS = 32
IS_DELETED = "is_deleted"


class VersionedTable:
    """A merge-on-read table whose versions are snapshots (``rows``) or change sets (``changes``).

    A merge writes only the changed rows, and a read applies them to the latest snapshot. The
    snapshot is bucketed by key, so both operations scan it once and shuffle only the changes. Once
    ``max_change_sets`` have accumulated, they are compacted into a new snapshot. Only one writer at
    a time is supported. ``keys`` are required only for merging and must not be null.

    With ``order`` columns, a change is applied only if it sorts after the stored row. Deletions
    are then kept as tombstones, so that an older, late-arriving change cannot undo them.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        max_change_sets: int = MAX_CHANGE_SETS,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.order = list(order)
        self.max_change_sets = max_change_sets

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.current_version() is not None

    def read(self) -> DataFrame:
        """Return the table's current rows. Later writes do not affect the returned DataFrame."""
        return _drop_deleted_rows(self._rows_and_deletions())

    def replace(self, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write ``df`` as a new snapshot and read it back. Keyed tables always use Parquet."""
        with self.folder.new_version() as version:
            if self.keys:
                version.write_bucketed("rows", df, self.keys)
            else:
                version.write_table("rows", df, file_format)
        return version.read_table("rows")

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows by key, and delete the keys whose ``is_deleted`` is true.

        ``changes`` must have one row per key. The merge is idempotent.
        """
        if not self.keys:
            raise ValueError("A table needs keys to be merged into.")
        changes = _with_deletion_flag(changes)
        if not self.exists():
            self._write_full(changes)
            return
        if self.order:
            changes = self._newer_than_stored(changes)
        with self.folder.new_version() as version:
            version.write_table("changes", changes)
            version.write_manifest("merge", {"keys": self.keys})
        if len(self.versions_in_use()) > self.max_change_sets:
            self._write_full(self._rows_and_deletions())

    def versions_in_use(self) -> list[Folder]:
        """Return the latest snapshot and later change sets. Older versions are safe to expire."""
        active_versions = []
        for version in self.folder.finished_versions():
            active_versions.append(version)
            if (version / "rows").exists():
                return active_versions[::-1]
        raise MissingOutputError(f"No finished table in {self.folder.path}")

    def _write_full(self, df: DataFrame) -> None:
        self.replace(df if self.order else _drop_deleted_rows(df))

    def _rows_and_deletions(self) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        snapshot_version, *change_versions = self.versions_in_use()
        snapshot = _with_deletion_flag(snapshot_version.read_table("rows"))
        if not change_versions:
            return snapshot
        keys = change_versions[-1].read_manifest("merge")["keys"]
        changes = _get_latest_changes(
            [version.read_table("changes") for version in change_versions], keys
        )
        unchanged = snapshot.join(changes.select(keys), keys, "left_anti").select(
            snapshot.columns
        )
        return unchanged.unionByName(changes)

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        """Keep the changes that have a new key or are newer than the stored row.

        The snapshot and change sets are joined separately because a union would lose the
        snapshot's bucketing.
        """
        snapshot_version, *change_versions = self.versions_in_use()
        stored_dfs = [snapshot_version.read_table("rows")]
        if change_versions:
            stored_dfs.append(
                _get_latest_changes(
                    [v.read_table("changes") for v in change_versions], self.keys
                )
            )
        sort_key = F.struct(*self.order)
        is_newer = F.col("stored").isNull() | (sort_key > F.col("stored"))
        for stored_df in stored_dfs:
            stored_sort_keys = stored_df.select(*self.keys, sort_key.alias("stored"))
            changes = (
                changes.join(stored_sort_keys, self.keys, "left")
                .where(is_newer)
                .drop("stored")
            )
        return changes


def _get_latest_changes(change_sets: list[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    numbered = [df.withColumn("set_no", F.lit(i)) for i, df in enumerate(change_sets)]
    return get_latest_records(
        reduce(DataFrame.unionByName, numbered), keys, ["set_no"]
    ).drop("set_no")


def _with_deletion_flag(df: DataFrame) -> DataFrame:
    return df if IS_DELETED in df.columns else df.withColumn(IS_DELETED, F.lit(False))


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(IS_DELETED)).drop(IS_DELETED)
