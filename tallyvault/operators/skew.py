"""Hot key detection and data skew mitigation."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    grouping,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, StructType

from tallyvault.operators.joins import join_null_safe, unique_column_name
from tallyvault.session import get_shuffle_partitions

# The hot key threshold is the average shuffle partition's row count, clamped to these bounds. The setting overrides it.
HOT_KEY_ROWS_SETTING = "spark.tallyvault.hotKeyRows"
MIN_HOT_KEY_THRESHOLD = 50_000
MAX_HOT_KEY_THRESHOLD = 1_000_000

# Limits the number of keys collected and broadcast. Any key outside the top MAX_HOT_KEYS holds less than
# 1 / MAX_HOT_KEYS of the rows, and is still fully processed by the regular plan.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key at the minimum hot key threshold.
SAMPLES_PER_HOT_KEY = 50

# Number of salt buckets for a key exactly at the threshold. Larger keys get proportionally more.
SALT_BUCKETS_PER_HOT_KEY = 10
MAX_SALT_BUCKETS = 4_096

# Target number of rows sorted or grouped per task, regardless of table size.
ROWS_PER_TASK = 250_000

# Types included in the salt hash. Float sums and collected arrays may be nondeterministic across task retries.
_EXACT_TYPES = {
    "boolean",
    "integer",
    "long",
    "decimal",
    "string",
    "binary",
    "date",
    "timestamp",
    "timestamp_ntz",
}


class HotKeys:
    """The skewed values of `key`, including null, detected by sampling `rows`.

    Sampling only affects how work is distributed. Results are the same whichever keys are detected.
    """

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        threshold_override = int(spark.conf.get(HOT_KEY_ROWS_SETTING, "0"))
        sample_fraction = min(
            1.0, SAMPLES_PER_HOT_KEY / (threshold_override or MIN_HOT_KEY_THRESHOLD)
        )
        estimated_counts = (
            rows.select(key)
            .sample(sample_fraction, seed=0)
            .rollup(key)
            .agg(
                (F.count("*") / sample_fraction).alias("rows"),
                grouping(key).alias("is_total"),
            )
            .filter(
                (col("is_total") == 1)
                | (col("rows") >= (threshold_override or MIN_HOT_KEY_THRESHOLD))
            )
            .orderBy(desc("is_total"), desc("rows"))
            .limit(MAX_HOT_KEYS + 1)
            .toArrow()
        )
        total_rows, *key_counts = estimated_counts["rows"].to_pylist() or [0]
        threshold = threshold_override or min(
            max(total_rows / get_shuffle_partitions(spark), MIN_HOT_KEY_THRESHOLD),
            MAX_HOT_KEY_THRESHOLD,
        )
        hot_key_counts = [count for count in key_counts if count >= threshold]

        self.key = key
        self.estimated_total = int(total_rows)
        self.estimated_rows = int(sum(hot_key_counts))
        self.piece_rows = ceil(threshold / SALT_BUCKETS_PER_HOT_KEY)
        if self:
            num_buckets = least(
                F.ceil(col("rows") / self.piece_rows), lit(MAX_SALT_BUCKETS)
            ).cast("int")
            self._pieces = spark.createDataFrame(
                estimated_counts.slice(1, len(hot_key_counts))
            ).select(key, num_buckets.alias("_pieces"))

    def __bool__(self) -> bool:
        return self.estimated_rows > 0

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, "left_semi") if self else rows.limit(0)

    def other_rows(self, rows: DataFrame) -> DataFrame:
        return self._match(rows, "left_anti") if self else rows

    def others_by_key(self, rows: DataFrame) -> DataFrame:
        """Return `other_rows`, repartitioned by key."""
        return repartition_by_size(
            self.other_rows(rows),
            [self.key],
            self.estimated_total - self.estimated_rows,
        )

    def distinct_hot_rows(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Deduplicate `hot_rows`, keeping task size bounded for aggregations and windows by key and `spread_by`.

        A plain `distinct` is limited to the configured number of tasks. If that is too few, rows are first deduplicated
        within chunks of each input partition, so that a heavily duplicated row does not overload one task.
        Rows are sorted before chunking, which keeps the chunks deterministic across task retries.
        """
        hot_df = self.hot_rows(rows)
        salt_col = unique_column_name(rows, "_salt")
        if _fits_default_tasks(hot_df, self.estimated_rows):
            return hot_df.distinct()
        chunk_id = floor(monotonically_increasing_id() / self.piece_rows)
        salted = hot_df.sortWithinPartitions(*hot_df.columns).withColumn(
            salt_col, chunk_id
        )
        partially_deduplicated = (
            repartition_by_size(salted, salted.columns, self.estimated_rows)
            .distinct()
            .drop(salt_col)
        )
        return repartition_by_size(
            partially_deduplicated, [self.key, *spread_by], self.estimated_rows
        ).distinct()

    def join(
        self, facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting each hot key's fact rows across several tasks.

        The salt is the row hash plus the input partition id. The hash distributes a key that is concentrated
        in a few partitions, as in a table sorted by that key, and the partition id distributes exact duplicates.
        Unlike a random salt, both are deterministic across task retries.
        """
        if not self:
            return facts.join(lookup, list(on), how)
        num_buckets_col = unique_column_name(facts, "_pieces")
        salt_col = unique_column_name(facts, "_salt")
        num_buckets = coalesce(num_buckets_col, lit(1))
        salt = when(
            num_buckets > 1, pmod(_row_hash(facts) + spark_partition_id(), num_buckets)
        ).otherwise(0)
        salted_facts = self._match(facts, "left", num_buckets_col).withColumn(
            salt_col, salt.cast("int")
        )
        replicated_lookup = self._match(lookup, "left", num_buckets_col).withColumn(
            salt_col, explode(sequence(lit(0), num_buckets - 1))
        )
        return (
            salted_facts.drop(num_buckets_col)
            .join(replicated_lookup.drop(num_buckets_col), [*on, salt_col], how)
            .drop(salt_col)
        )

    def _match(
        self, rows: DataFrame, how: str, num_buckets_col: str = "_pieces"
    ) -> DataFrame:
        return join_null_safe(
            rows,
            broadcast(self._pieces.toDF(self.key, num_buckets_col)),
            [self.key],
            how,
        )


def get_task_count(num_rows: int) -> int:
    return ceil(num_rows / ROWS_PER_TASK)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str | Column], num_rows: int, in_order: bool = False
) -> DataFrame:
    """Hash partition `rows` by `keys`, or range partition if `in_order`, sizing partitions from the estimate `num_rows`.

    Adaptive query execution never gives an aggregation or window more partitions than configured, and coalesces them
    by compressed size. The partition count is therefore left to it only when one task per core is enough.
    """
    repartition = rows.repartitionByRange if in_order else rows.repartition
    if _fits_default_tasks(rows, num_rows):
        return repartition(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return repartition(ceil(get_task_count(num_rows) / num_cores) * num_cores, *keys)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key`, salting any values on which `facts` is skewed."""
    return HotKeys(facts, key).join(facts, lookup, [key], how)


def apply_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform`, a chain of aggregations and windows whose keys all include `key`, with skew handling.

    Regular keys are shuffled once by `key`, and every step reuses that partitioning. Hot keys are not
    co-located: each step partially aggregates them and then shuffles by its own finer-grained keys.

    If the first step only deduplicates, partial aggregation leaves too many rows. In that case, pass the finer-grained
    keys as `spread_by`, and the hot key rows will come from `HotKeys.distinct_hot_rows`.
    """
    hot_keys = HotKeys(rows, key)
    result = transform(hot_keys.others_by_key(rows))
    if not hot_keys:
        return result
    return result.unionByName(
        transform(
            hot_keys.distinct_hot_rows(rows, spread_by)
            if spread_by
            else hot_keys.hot_rows(rows)
        )
    )


def _fits_default_tasks(rows: DataFrame, num_rows: int) -> bool:
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return get_task_count(num_rows) <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )


def _row_hash(rows: DataFrame) -> Column:
    def is_exact_type(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_exact_type(field.dataType) for field in data_type)
        return data_type.typeName() in _EXACT_TYPES

    escaped_names = [
        field.name.replace("`", "``")
        for field in rows.schema
        if is_exact_type(field.dataType)
    ]
    return F.hash(lit(0), *[col(f"`{name}`") for name in escaped_names]).cast("long")
