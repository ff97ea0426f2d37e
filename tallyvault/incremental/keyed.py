"""Merge-on-read tables of current state per key, where an upsert reads and writes only the affected keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyvault.sources.files import Location
from tallyvault.sources.layers import (
    REMOVED,
    STEP,
    get_current_rows,
    build_layered_schema,
    get_latest_per_key,
    merge_layers,
    drop_tombstones,
)
from tallyvault.sources.lookups import lookup_by_keys
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

# Compact the table when it has more layers than this.
MAX_LAYERS = 16


class KeyedTable:
    """A table with a non-null `key` and a bounded number of rows per key.

    Each change appends a delta layer with the new rows for its keys. Deltas are periodically compacted into one layer,
    and merged into the base layer only once they outgrow it, so full rewrites become increasingly rare.
    Each layer is sorted by key, so a small change can skip most of the data.
    """

    def __init__(self, location: Location, schema: StructType, key: str):
        self._key = key
        self._table = VersionedTable(
            location, build_layered_schema(schema, key), sort_by=key
        )

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def last_step(self) -> int:
        return self._table.last_step

    def read(self) -> DataFrame:
        return get_current_rows(*self._table.first_and_later_writes(), self._key)

    def rows_of(self, keys_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Look up the current rows for the keys in `keys_df`."""
        return drop_tombstones(
            get_latest_per_key(lookup_by_keys(self._table, keys_df, scratch), self._key)
        )

    def put(self, df: DataFrame, step: int) -> None:
        """Upsert `df`, replacing all existing rows for its keys."""
        self._add_layer(df.withColumn(REMOVED, lit(False)), step)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step: int | None = None,
    ) -> None:
        """Merge `df` unless `step` was already applied. `merge_fn` reduces each key's old and new rows to its next state."""
        step = self.last_step + 1 if step is None else step
        if step > self.last_step:
            with ScratchSpace(self._table.location.spark) as scratch:
                self.put(
                    merge_fn(
                        self.rows_of(df, scratch).unionByName(
                            df, allowMissingColumns=True
                        )
                    ),
                    step,
                )

    def follow(self, source: "KeyedTable", condition: Column) -> None:
        """Sync this table with the rows of `source` that match `condition`, copying only the changed keys."""
        if source.last_step > self.last_step:
            changed_df = source._table.read_after(self.last_step).filter(
                col(STEP) > self.last_step
            )
            if source.last_step > self.last_step + 1:
                changed_df = get_latest_per_key(changed_df, self._key)
            value_columns = {
                name: when(condition, col(name))
                for name in self._table.schema.names
                if name != self._key
            }
            self._add_layer(
                changed_df.withColumns(
                    value_columns | {REMOVED: ~condition.eqNullSafe(True)}
                ),
                source.last_step,
            )

    def _add_layer(self, df: DataFrame, step: int) -> None:
        table = self._table
        table.append(
            (df if table.exists else df.filter(~col(REMOVED))).withColumn(
                STEP, lit(step)
            ),
            step,
        )
        if len(table.folders) > MAX_LAYERS:
            base_size, *delta_sizes = table.folder_sizes()
            base_df, deltas_df = table.first_and_later_writes()
            if sum(delta_sizes) < base_size:
                table.replace_later_writes(get_latest_per_key(deltas_df, self._key))
            else:
                table.replace(
                    merge_layers(base_df, deltas_df, self._key).filter(~col(REMOVED))
                )
