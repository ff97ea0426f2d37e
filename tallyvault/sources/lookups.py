"""Look up a small set of keys in a large table without a full scan.

The table's files are sorted by key and written in small pages, for which Parquet records min/max statistics. When the
keys are pushed down as a filter, the reader skips every row group and page that cannot contain them. Each key therefore
costs about one page read per table folder, regardless of the folder's size.

With too many keys for pushdown, the table is scanned but still not shuffled: either the keys or a Bloom filter built
from them is broadcast. Only above roughly 12 million keys does the whole table go into the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyvault.operators.bloom import Sieve
from tallyvault.operators.joins import try_broadcast
from tallyvault.session import default_settings
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.versioned import VersionedTable

# Caps the keys collected to the driver. With more keys than this, or than the table has pages, scan and join instead.
MAX_KEYS = 16_384
BYTES_PER_PAGE = 32 << 10

# Below this many pages, shuffling the table is faster than measuring the size of the key set.
FEW_PAGES = 1_024

# Spark tests a page against each key of an IN list only up to this length, and nests the predicates equally deep.
MAX_KEYS_PER_IN_FILTER = 128
_IN_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_KEYS_PER_IN_FILTER)
}


def lookup_by_keys(
    table: VersionedTable, lookup_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the rows of `table` whose key (its string or integer sort column) appears in `lookup_df`."""
    table_df = table.read()
    key = table.sort_by
    num_pages = sum(table.folder_sizes()) // BYTES_PER_PAGE
    # Cast to the table's key type, because equal integers of different widths hash differently.
    keys_df = (
        lookup_df.select(col(key).try_cast(table_df.schema[key].dataType).alias(key))
        .dropna()
        .distinct()
    )
    is_large_table = num_pages >= FEW_PAGES
    key_limit = min(num_pages, MAX_KEYS)
    if is_large_table:
        keys_df = scratch.store(keys_df)
    if (
        key_limit
        and len(collected_keys := keys_df.limit(key_limit + 1).toArrow()[0])
        <= key_limit
    ):
        with default_settings(table_df.sparkSession, _IN_FILTER_PUSHDOWN_CONF):
            return scratch.store(
                table_df.filter(
                    _build_in_filter(key, sorted(collected_keys.to_pylist()))
                )
            )
    candidates_df, keys_df = (
        _prepare_join_sides(table_df, keys_df, key, scratch)
        if is_large_table
        else (table_df, keys_df)
    )
    return candidates_df.join(keys_df, key, "left_semi").select(*table_df.columns)


def _prepare_join_sides(
    table_df: DataFrame, keys_df: DataFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides, broadcasting the keys or Bloom-filtering the table to avoid shuffling unmatched rows."""
    if (broadcast_keys_df := try_broadcast(keys_df)) is not None:
        return table_df, broadcast_keys_df
    candidates_df, _ = Sieve(keys_df, key, scratch).split(table_df, key)
    return candidates_df, keys_df


def _build_in_filter(key: str, sorted_values: list[str] | list[int]) -> Column:
    """Build the filter in SQL, since the Column API makes a JVM call per literal. Hex literals need no escaping."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in sorted_values
    ]
    chunks = [
        literals[start : start + MAX_KEYS_PER_IN_FILTER]
        for start in range(0, len(literals), MAX_KEYS_PER_IN_FILTER)
    ]
    predicates = [
        f"`{key}` >= {chunk[0]} AND `{key}` <= {chunk[-1]} AND `{key}` IN ({', '.join(chunk)})"
        for chunk in chunks
    ]
    return expr(" OR ".join(predicates) or "false")
