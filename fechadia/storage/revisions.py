"""Crash-safe partition overwrites for a Parquet table that is both source and target.

Spark replaces partitions one at a time on commit. If the application crashes mid-commit, a table
that was also the input can lose rows or be left with a partially applied, non-idempotent change.
Each revision is therefore fully staged first, then copied into the table, then marked as applied.
The next writer recovers any revision that was staged but not marked as applied.

A table supports one writer at a time. Reads never modify it.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fechadia.errors import DataCheckError
from fechadia.storage.datasets import (
    PartitionStrategy,
    PartitionSizes,
    OverwriteMode,
    files_by_count,
    partition_name,
    collect_partition_names,
    publish,
    publish_empty_folders,
    read_if_published,
    read_published,
)
from fechadia.storage.filesystem import Location, ScratchDirectory

_STAGED = "_staged"
_APPLIED = "_applied"
# Name prefixes for the start and completion markers of a numbered load.
_BEGUN, _LOADED = "begun-", "load-"


class RevisedTable:
    """A Parquet table partitioned by ``folder_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        folder_column: str = "data_venda",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder_column = folder_column
        self._root = Location(spark, path)

    def begin(self) -> None:
        """Recover interrupted revisions. Call at the start of a change, before any reads."""
        recover_interrupted_revisions(self.spark, self.path)

    def empty_old_stages(self) -> None:
        """Truncate staged data left by interrupted writers. Call after ``begin``."""
        staging_dirs = [
            f"{attempt_id}/rows" for attempt_id in (self._root / _STAGED).names()
        ]
        publish_empty_folders(
            self.spark, f"{self.path}/{_STAGED}", staging_dirs, self.schema
        )

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. The result is empty before the first write.

        A revision is visible once staged. Until it is marked as applied, its partitions are read
        from staging, because those in the table may be partially overwritten.
        """
        if folders is None:
            df = read_if_published(self.spark, self.path, self.schema)
        else:
            folders = list(folders)
            df = read_published(self.spark, self.path, self.schema, folders=folders)
        partition = partition_name(self.folder_column)
        for stage, manifest in _find_pending_revisions(self._root):
            staged_df = read_published(self.spark, (stage / "rows").uri, self.schema)
            replaced_partitions = [
                *collect_partition_names(staged_df, self.folder_column),
                *manifest["vacated"],
            ]
            selected_df = (
                staged_df
                if folders is None
                else staged_df.filter(partition.isin(folders))
            )
            df = df.filter(~partition.isin(replaced_partitions)).union(selected_df)
        return df

    def folders(self) -> list[str]:
        """Return the names of the existing partition directories."""
        return [
            name
            for name in self._root.names()
            if name.startswith(f"{self.folder_column}=")
        ]

    def is_new(self) -> bool:
        """Return True if no revision has been recorded yet."""
        return not (self._root / _APPLIED).exists()

    def create(self, rows: DataFrame, revision: str = "first") -> None:
        """Write a new table's initial rows, skipping staging because there is no data to lose.

        Any output from an interrupted initial write is replaced.
        """
        if stale_partitions := self.folders():
            self.revise(rows, revision, vacated=stale_partitions)
            return
        rows = rows.to(self.schema)
        overwrite_mode = OverwriteMode.WRITTEN_FOLDERS
        publish(
            rows, self.path, folder_column=self.folder_column, replace=overwrite_mode
        )
        self.record(revision)

    def append(
        self, rows: DataFrame, arrange: PartitionStrategy = files_by_count
    ) -> None:
        """Append ``rows`` as new files, by default a bounded number per partition."""
        publish(
            rows,
            self.path,
            folder_column=self.folder_column,
            replace=OverwriteMode.NOTHING,
            arrange=arrange,
        )

    def append_load(
        self, rows: DataFrame, load: int, sizes: PartitionSizes | None = None
    ) -> bool:
        """Append ``rows`` with a ``load`` ID column. Return False if the load was already applied.

        Partial output from an interrupted attempt at the same load is replaced. See
        ``files_by_count`` for ``sizes``.
        """
        self.begin()
        revision = f"{_LOADED}{load}"
        start_marker = f"{_BEGUN}{load}"
        if self.has_applied(revision):
            return False
        if self.has_applied(start_marker):
            is_current_load = F.col("load") == load
            if dirty_partitions := collect_partition_names(
                self.read().filter(is_current_load), self.folder_column
            ):
                self.revise(
                    self.read(dirty_partitions).filter(~is_current_load),
                    vacated=dirty_partitions,
                )
        self.record(start_marker)
        self.append(
            rows.withColumn("load", F.lit(load)), partial(files_by_count, sizes=sizes)
        )
        self.record(revision)
        return True

    def require_whole_loads(self) -> None:
        """Raise ``DataCheckError`` if a load is incomplete, as its retry would undo other changes."""
        if incomplete_loads := self.numbers(_BEGUN) - self.numbers(_LOADED):
            raise DataCheckError(
                f"offer the unfinished loads {sorted(incomplete_loads)} again first"
            )

    def numbers(self, kind: str) -> set[int]:
        """Return the numeric suffixes of pending and applied revisions prefixed with ``kind``."""
        pending_names = [
            manifest["revision"] for _, manifest in _find_pending_revisions(self._root)
        ]
        names = [*pending_names, *(self._root / _APPLIED).names()]
        return {int(name.removeprefix(kind)) for name in names if name.startswith(kind)}

    def has_applied(self, revision: str) -> bool:
        return (self._root / _APPLIED / revision).exists()

    def record(self, revision: str) -> None:
        """Mark ``revision`` as applied, for changes made outside ``revise``."""
        (self._root / _APPLIED / revision).touch()

    def revise(
        self,
        rows: DataFrame,
        revision: str | None = None,
        vacated: Iterable[str] = (),
        sorted_by: Iterable[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        sizes: PartitionSizes | None = None,
    ) -> None:
        """Overwrite every partition present in ``rows`` and mark ``revision`` as applied.

        Partitions listed in ``vacated`` are truncated unless ``rows`` has data for them. Each new
        file is sorted by the ``sorted_by`` columns. ``check`` validates the staged rows; if it
        raises, the table is left unchanged. See ``files_by_count`` for ``sizes``.
        """
        attempt_id = uuid.uuid4().hex
        stage = ScratchDirectory(self.spark, f"{self.path}/{_STAGED}/{attempt_id}")
        rows.to(self.schema).write.parquet((stage / "rows").uri)
        if check:
            check(read_published(self.spark, (stage / "rows").uri, self.schema))
        manifest = {
            "revision": revision or attempt_id,
            "schema": self.schema.jsonValue(),
            "folder_column": self.folder_column,
            "vacated": sorted(vacated),
            "sorted_by": list(sorted_by),
        }
        (stage / "manifest.json").write_text(json.dumps(manifest))
        (stage / "ready").touch()
        _apply_staged_revision(self.spark, self._root, stage, manifest, sizes)
        stage.remove()


def recover_interrupted_revisions(spark: SparkSession, path: str) -> None:
    """Apply revisions fully staged by interrupted runs. Staged files are kept but never reused."""
    table = Location(spark, path)
    for stage, manifest in _find_pending_revisions(table):
        _apply_staged_revision(spark, table, stage, manifest)


def _find_pending_revisions(table: Location) -> Iterator[tuple[Location, dict]]:
    """Yield the directory and manifest of each fully staged revision not yet marked as applied."""
    for attempt_id in (table / _STAGED).names():
        stage = table / _STAGED / attempt_id
        if {"ready", "manifest.json"} <= set(stage.names()):
            manifest = json.loads((stage / "manifest.json").read_text())
            if not (table / _APPLIED / manifest["revision"]).exists():
                yield stage, manifest


def _apply_staged_revision(
    spark: SparkSession,
    table: Location,
    stage: Location,
    manifest: dict,
    sizes: PartitionSizes | None = None,
) -> None:
    schema = StructType.fromJson(manifest["schema"])
    folder_column = manifest["folder_column"]
    staged_df = read_published(spark, (stage / "rows").uri, schema)

    def repartition_and_sort(df: DataFrame, partition_column: str) -> DataFrame:
        sort_columns = [partition_column, *manifest.get("sorted_by", [])]
        return files_by_count(df, partition_column, sizes=sizes).sortWithinPartitions(
            sort_columns
        )

    publish(
        staged_df,
        table.uri,
        folder_column=folder_column,
        replace=OverwriteMode.WRITTEN_FOLDERS,
        arrange=repartition_and_sort,
    )
    if manifest["vacated"]:
        empty_partitions = set(manifest["vacated"]) - collect_partition_names(
            staged_df, folder_column
        )
        publish_empty_folders(spark, table.uri, empty_partitions, schema)
    (table / _APPLIED / manifest["revision"]).touch()
