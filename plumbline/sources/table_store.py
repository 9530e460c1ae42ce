"""Parquet tables with atomic multi-table commits.

A commit writes new Parquet folders (parts), then publishes a small manifest of the active parts.
Nothing is modified in place, so a failed job leaves the existing tables intact, and upsert cost
scales with the new rows rather than the table size. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.files import ManagedFolder, SharedPath

# Reduces existing and new rows to one row per key. Must be associative: merging incrementally
# must give the same result as merging all rows at once.
MergeFunction = Callable[[DataFrame], DataFrame]

# Tiered compaction threshold: this many parts with the same commit count are compacted into one.
# An unbounded stream therefore leaves few parts, and each row is rewritten only a few times.
_PARTS_PER_REWRITE = 16


@dataclass(frozen=True)
class ChangeSet:
    """The contents of a commit: rows to add, tables to overwrite and JSON metadata to store."""

    add: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class TableStore:
    """Versioned tables under `folder`. Rows are upserted for tables in `merges`, else appended.

    `partitions` maps table names to partition columns, which enables partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merges: Mapping[str, MergeFunction] | None = None,
        partitions: Mapping[str, str] | None = None,
    ):
        self._spark, self._folder = spark, folder
        self._merges = merges or {}
        self._partitions = partitions or {}
        self._own_parts: dict[str, ManagedFolder] = {}
        version_files = self._path("_versions").child_names()
        if manifests := [name for name in version_files if name.endswith(".json")]:
            self._state = json.loads(
                self._path(f"_versions/{manifests[-1]}").read_text()
            )
        else:
            self._state = {"version": 0, "tables": {}, "notes": {}}

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._state["notes"]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        if name not in self._state["tables"]:
            raise FileNotFoundError(f"{self._folder} has no table {name!r} yet")
        parts = self._parts(name)
        rows = self._scan(name, parts)
        return self._merged(name, rows) if len(parts) > 1 else rows

    def commit(self, changes: ChangeSet) -> None:
        """Commit `changes` atomically. Rows to upsert must already be unique by key.

        DataFrames read before this commit remain valid until the next commit.
        """
        self._expire_own_parts()
        new_parts = {}

        def write_table(name: str) -> tuple[str, dict]:
            if name in changes.replace:
                rows = changes.replace[name]
                retained = {}
                n_commits = 1
            else:
                rows, retained, n_commits = self._with_due_parts(
                    name, changes.add[name]
                )
            folder = ManagedFolder(
                self._spark, f"{self._folder}/{name}", f"{self.version + 1:08d}"
            )
            rows.write.parquet(folder.path, "append", self._partitions.get(name))
            part = f"{name}/{folder.name}"
            new_parts[part] = folder
            return name, {
                "schema": rows.schema.jsonValue(),
                "parts": retained | {part: n_commits},
            }

        entries = dict(
            map_concurrently(self._spark, write_table, [*changes.add, *changes.replace])
        )
        manifest = {
            "version": self.version + 1,
            "tables": self._state["tables"] | entries,
            "notes": {**self.notes, **changes.notes},
        }
        temp_path = self._path(f"_versions/{uuid.uuid4().hex}.draft")
        temp_path.create_text(json.dumps(manifest))
        temp_path.rename(self._path(f"_versions/{manifest['version']:08d}.json"))
        self._state = manifest
        self._own_parts |= new_parts

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted parts. Those from earlier runs need a retention job."""
        return [
            f"{self._folder}/{name}/{child}"
            for name in self._state["tables"]
            for child in self._path(name).child_names()
            if f"{name}/{child}" not in self._parts(name)
        ]

    def _with_due_parts(
        self, name: str, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, int], int]:
        """Combine new rows with any parts due for compaction.

        Return the combined rows, the retained parts and the number of commits combined.
        """
        retained, n_commits = self._parts(name), 1
        while (
            len(tier := [p for p in retained if retained[p] == n_commits]) + 1
            >= _PARTS_PER_REWRITE
        ):
            rows = self._merged(name, rows.unionByName(self._scan(name, tier)))
            retained = {
                part: count for part, count in retained.items() if part not in tier
            }
            n_commits *= _PARTS_PER_REWRITE
        return rows, retained, n_commits

    def _scan(self, name: str, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][name]["schema"])
        reader = self._spark.read.schema(schema)
        paths = [f"{self._folder}/{p}" for p in parts]
        if name in self._partitions:
            return reduce(DataFrame.union, map(reader.parquet, paths)).select(
                schema.names
            )
        return reader.parquet(*paths)

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        return self._merges[name](rows) if name in self._merges else rows

    def _expire_own_parts(self) -> None:
        active_parts = {
            part for name in self._state["tables"] for part in self._parts(name)
        }
        for part in self._own_parts.keys() - active_parts:
            self._own_parts.pop(part).remove()

    def _parts(self, name: str) -> dict[str, int]:
        """Map each of the table's part folders to the number of commits it contains."""
        return self._state["tables"].get(name, {}).get("parts", {})

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{relative_path}")
