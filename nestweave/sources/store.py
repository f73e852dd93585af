"""A versioned store of Parquet tables with atomic multi-table commits.

Data is always written to new directories. A commit takes effect when a small versioned manifest
listing each table's directories is published, so an interrupted job leaves the previous version
readable and is safe to rerun. Committed data is never deleted. Assumes a single writer.

    <location>/<table>/<unique name>/part-*.parquet
    <location>/_versions/<number>.json
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from nestweave.frames import prefilter_by_keys, run_concurrently, create_small_dataframe
from nestweave.sources import files


@dataclass(frozen=True)
class Store:
    """A snapshot of the tables in a location; version 0 is the empty store.

    ``notes`` holds small JSON metadata committed with the data, such as applied batch IDs.
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Store:
        """Open the store in ``location`` at the given version, defaulting to the latest."""
        version = _find_latest_version(spark, location) if version is None else version
        if not version:
            return cls(spark, location)
        manifest = json.loads(files.read_text(spark, _manifest_path(location, version)))
        return cls(spark, location, version, **manifest)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        parts = self.tables[name]["parts"] if name in self else []
        return [f"{self.location}/{name}/{part}" for part in parts]

    def read(
        self, name: str, default_schema: str | StructType | None = None
    ) -> DataFrame:
        """Read a table. A missing table is empty if ``default_schema`` is given, else an error."""
        if name not in self and default_schema is None:
            raise FileNotFoundError(f"{self.location} holds no table {name!r}")
        schema = (
            StructType.fromJson(self.tables[name]["schema"])
            if name in self
            else default_schema
        )
        return self.spark.read.schema(schema).parquet(*self.folders(name))

    def sizes(self) -> DataFrame:
        """Return the row count of each table as ``(table, rows)``."""
        counts = (self.read(name).select(lit(name), count("*")) for name in self.tables)
        empty_df = create_small_dataframe(self.spark, [], "table STRING, rows BIGINT")
        return reduce(DataFrame.union, counts, empty_df)

    def added_since(self, snapshot: Store, name: str) -> DataFrame:
        """Return the rows written to a table since an earlier snapshot."""
        new_dirs = set(self.folders(name)) - set(snapshot.folders(name))
        return self.spark.read.schema(self.read(name).schema).parquet(*sorted(new_dirs))

    def missing(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table."""
        if name not in self:
            return df
        existing = prefilter_by_keys(self.read(name), df.select(*keys))
        return df.join(existing, list(keys), "left_anti").select(df.columns)

    def refuse_existing(self, *names: str) -> None:
        """Raise ``FileExistsError`` if any of the tables exists."""
        if existing := sorted(name for name in names if name in self):
            raise FileExistsError(
                f"{self.location} already holds {', '.join(existing)}"
            )

    def create(self, **tables: DataFrame) -> Store:
        """Commit new tables, failing if any already exists."""
        self.refuse_existing(*tables)
        return self.commit(replace=tables)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Store:
        """Atomically commit table overwrites, appends and ``notes`` as one new version.

        A no-op commit does not create a version.
        """
        append = append or {}
        writes = {**(replace or {}), **append}
        tables = dict(self.tables)
        written_parts = run_concurrently(
            self.spark, lambda item: self._write(*item), list(writes.items())
        )
        for name, parts in zip(writes, written_parts):
            if name in append and name in self:
                tables[name] = {**tables[name], "parts": tables[name]["parts"] + parts}
            else:
                tables[name] = {
                    "schema": writes[name].schema.jsonValue(),
                    "parts": parts,
                }
        manifest = {"tables": tables, "notes": {**self.notes, **(notes or {})}}
        if manifest == {"tables": self.tables, "notes": self.notes}:
            return self
        path = _manifest_path(self.location, self.version + 1)
        files.write_text_atomically(self.spark, path, json.dumps(manifest))
        return Store(self.spark, self.location, self.version + 1, **manifest)

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new part directory and return ``[part]``, or ``[]`` if it is empty."""
        part = files.unique_name("rows")
        part_dir = f"{self.location}/{name}/{part}"
        if files.write_parquet(df, part_dir)["rows"]:
            return [part]
        files.remove(self.spark, part_dir)
        return []


def _manifest_path(location: str, version: int) -> str:
    return f"{location}/_versions/{version:010d}.json"


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search; contiguous versions need no file listing."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(location, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
