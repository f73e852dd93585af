"""Incremental tables maintained through batch appends and periodic compaction."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from nestweave.sources.store import Store

# A large table is compacted once it reaches this many directories.
MAX_PARTS = 16


@dataclass
class BatchChanges:
    """The tables to overwrite and the rows to append for one batch."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class IncrementalAggregate:
    """A stored aggregate with mergeable partial results, such as sums and maxima.

    Each batch appends its partial aggregates, which are merged on read. After ``max_parts``
    batches the table is compacted to one row per key, so large tables are rarely rewritten.
    """

    name: str
    schema: str
    combine: Mapping[str, Callable[[str], Column]]
    max_parts: int = 1

    def read(self, store: Store) -> DataFrame:
        """Read the table, merging partial aggregates into one row per key."""
        partials = store.read(self.name, self.schema)
        return (
            self._combined(partials) if len(store.folders(self.name)) > 1 else partials
        )

    def add(self, store: Store, df: DataFrame, **append: DataFrame) -> BatchChanges:
        """Return the changes that merge ``df`` into the aggregate and append to other tables."""
        if len(store.folders(self.name)) < self.max_parts:
            return BatchChanges(append={self.name: self._combined(df), **append})
        all_rows = df.select(self._columns).unionByName(store.read(self.name))
        return BatchChanges({self.name: self._combined(all_rows)}, append)

    @property
    def _columns(self) -> Sequence[str]:
        return StructType.fromDDL(self.schema).names

    def _combined(self, df: DataFrame) -> DataFrame:
        group_keys = [column for column in self._columns if column not in self.combine]
        agg_exprs = [
            agg_fn(column).alias(column) for column, agg_fn in self.combine.items()
        ]
        return df.groupBy(group_keys).agg(*agg_exprs)
