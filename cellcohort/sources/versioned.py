"""Keyed Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and a numbered commit file then lists the subfolders that make
up each table. An interrupted job writes no commit, so readers keep seeing the previous version.
An upsert writes only the changed rows, which are merged with the base on read. Rows whose keys are
known to be new can be appended separately, and are read without that join.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cellcohort.schemas import BOOLEAN, INTEGER, Table
from cellcohort.sources.filesystem import SharedPath
from cellcohort.workspace import run_concurrently

DELETED = "deleted"
MAX_CHANGE_FOLDERS = 16

_VERSION_COLUMN = "commit_no"


class _Layout(NamedTuple):
    """A table and its data subfolders: the ``base`` snapshot, subsequent ``changes``, and
    ``added`` rows whose keys occur in no other subfolder."""

    table: Table
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    added: Sequence[str] = ()

    def to_json(self) -> dict:
        metadata = {"columns": self.table.schema.toDDL(), "key": self.table.key}
        return metadata | {
            "base": self.base,
            "changes": self.changes,
            "added": self.added,
        }

    @classmethod
    def from_json(cls, name: str, fields: dict) -> "_Layout":
        table = Table(name, StructType.fromDDL(fields["columns"]), tuple(fields["key"]))
        return cls(table, fields["base"], fields["changes"], fields.get("added", ()))


class VersionedTables:
    """The tables under ``root`` as of their latest commit.

    Only one job should write at a time. A writer with a stale version fails, but simultaneous
    commits are detected as a conflict only on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        commit = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._layouts = {
            name: _Layout.from_json(name, fields) for name, fields in commit.items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._layouts

    def read(self, table: Table | str) -> DataFrame:
        """Return a snapshot of a table, unaffected by later commits.

        A table passed by name must exist; a ``Table`` that has not been written reads as empty.
        """
        return self._merged(
            self._layouts[table] if isinstance(table, str) else self._layout(table)
        )

    def read_apart(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Split :meth:`read` into merged rows and rows appended in or since the last upsert."""
        layout = self._layout(table)
        return self._merged(layout._replace(added=())), self._scan(table, layout.added)

    def written_keys(self, table: Table) -> DataFrame:
        """Return every key in the table's folders, including those of replaced and deleted rows."""
        layout = self._layout(table)
        return self._scan(table, [*layout.base, *layout.changes, *layout.added]).select(
            *table.key
        )

    def replace(self, contents: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in one commit."""
        self.commit(replace=contents, upsert={})

    def upsert(self, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert rows by key in one commit. A row with ``deleted`` set to true deletes its key."""
        self.commit(replace={}, upsert=changes)

    def commit(
        self,
        replace: Mapping[Table, DataFrame],
        upsert: Mapping[Table, DataFrame],
        add: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Apply overwrites, upserts and appends in one atomic commit.

        Keys in ``add`` must not occur in the table's :meth:`written_keys` or its other new rows.
        """
        add = add or {}
        results = run_concurrently(
            self.spark,
            *(partial(self._write, t, df.select(t.columns)) for t, df in add.items()),
            *(partial(self._write_base, table, df) for table, df in replace.items()),
            *(partial(self._write_changes, table, df) for table, df in upsert.items()),
        )
        layouts = self._layouts | {
            layout.table.name: layout for layout in results[len(add) :]
        }
        for table, folder in zip(add, results):
            layout = layouts.get(table.name, _Layout(table))
            layouts[table.name] = layout._replace(added=[*layout.added, folder])
        commit = {name: layout.to_json() for name, layout in layouts.items()}
        self._commit_file(self.version + 1).publish_text(json.dumps(commit, indent=1))
        self.version, self._layouts = self.version + 1, layouts

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids listing files."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _layout(self, table: Table) -> _Layout:
        return self._layouts.get(table.name, _Layout(table))._replace(table=table)

    def _write_base(self, table: Table, df: DataFrame) -> _Layout:
        return _Layout(table, base=[self._write(table, df.select(table.columns))])

    def _write_changes(self, table: Table, df: DataFrame) -> _Layout:
        deleted = col(DELETED) if DELETED in df.columns else lit(False)
        version = lit(self.version + 1).cast(INTEGER)
        delta_df = df.select(
            *table.columns, deleted.alias(DELETED), version.alias(_VERSION_COLUMN)
        )
        layout = self._layout(table)
        changes = [*layout.changes, self._write(table, delta_df)]
        layout = _Layout(table, [*layout.base, *layout.added], changes)
        return (
            self._compacted(layout)
            if len(layout.changes) > MAX_CHANGE_FOLDERS
            else layout
        )

    def _compacted(self, layout: _Layout) -> _Layout:
        """Compact the changes into one folder, or into the base once they reach its size."""
        if self._size(layout.changes) >= self._size(layout.base):
            return self._write_base(layout.table, self._merged(layout))
        return layout._replace(
            changes=[self._write(layout.table, self._latest_changes(layout))]
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/{self.version + 1:08d}-{uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def _merged(self, layout: _Layout) -> DataFrame:
        table = layout.table
        if not layout.changes:
            return self._scan(table, [*layout.base, *layout.added])
        if layout.added:
            merged_df = self._merged(layout._replace(added=()))
            return merged_df.unionByName(self._scan(table, layout.added))
        upserts_df = (
            self._latest_changes(layout).where(~col(DELETED)).select(table.columns)
        )
        if not layout.base:
            return upserts_df
        base_df = self._scan(table, layout.base)
        changes_df = self._scan(table, layout.changes)
        join_condition = [
            base_df[column].eqNullSafe(changes_df[column]) for column in table.key
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    def _latest_changes(self, layout: _Layout) -> DataFrame:
        changelog = layout.table.with_columns(
            **{DELETED: BOOLEAN, _VERSION_COLUMN: INTEGER}
        )
        changes_df = self._scan(changelog, layout.changes)
        if len(layout.changes) == 1:
            return changes_df
        latest = max_by(struct(*changelog.values), _VERSION_COLUMN).alias("latest")
        return (
            changes_df.groupBy(*changelog.key)
            .agg(latest)
            .select(*changelog.key, "latest.*")
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            SharedPath(self.spark, f"{self.root}/{folder}").size() for folder in folders
        )
