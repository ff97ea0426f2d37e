"""Merge-on-read for keyed tables: each change appends new rows for a key, and the rows with its highest step win."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

STEP, REMOVED = "_step", "_removed"


def build_layered_schema(schema: StructType, key: str) -> StructType:
    """Extend `schema` with the step that wrote each row and a tombstone flag that marks a deleted key."""
    step_field = StructField(STEP, LongType(), metadata={"key": key})
    return StructType([*schema, step_field, StructField(REMOVED, BooleanType())])


def get_key_column(schema: StructType) -> str | None:
    """Return the key column of a schema from `build_layered_schema`, or None if the schema is not layered."""
    return schema[STEP].metadata["key"] if STEP in schema.names else None


def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with the highest step for each key."""
    is_latest = col(STEP) == F.max(STEP).over(Window.partitionBy(key))
    return (
        df.withColumn("_is_newest", is_latest).filter("_is_newest").drop("_is_newest")
    )


def merge_layers(base_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest rows per key from both inputs. Avoids a window over the large `base_df` (one step per key)."""
    return (
        base_df.join(updates_df.select(key), key, "left_anti")
        .select(*base_df.columns)
        .unionByName(get_latest_per_key(updates_df, key))
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(REMOVED)).drop(STEP, REMOVED)


def get_current_rows(base_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    return drop_tombstones(merge_layers(base_df, updates_df, key))
