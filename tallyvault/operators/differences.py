"""Diff two tables without shuffling the parts that are equal.

The first scan hashes rows into buckets. Each bucket sums its row count, row hashes and a checksum of each hash, with
a positive sign for one table and a negative sign for the other. The sums are order-independent, so each task emits
one row per bucket. If all sums in a bucket are 0, the tables match there, with an error probability of about 2^-64.

If exactly one row in a bucket differs, the sums are multiples of that row's terms, so its hash can be recovered (as
in an invertible Bloom filter; Eppstein, Goodrich, Uyeda and Varghese, 2011). A second scan selects only that row from
such a bucket, regardless of table size, and all rows from buckets with several differences, then compares them exactly.

Thousands of scattered differences affect every bucket. Their number can be estimated from the sums, because a sum of
n random values grows as sqrt(n) (Alon, Matias and Szegedy, 1996). If they are few relative to the rows in their
buckets, an intermediate scan shuffles only the hashes of those rows, and a Bloom filter of the hashes that do not
cancel out selects the rows to compare. A hash collision between two differing rows can then mask both, with a
probability of 10^-8 for a million differences.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    try_multiply,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from tallyvault.operators.bloom import MAX_PREFILTER_KEYS, Sieve
from tallyvault.operators.joins import unique_column_name
from tallyvault.sources.scratch import ScratchSpace

# Number of hash buckets, which bounds the broadcast size.
BUCKETS = 2_048

# A clustered table has separate buckets per region. The total must stay well below the number of rows per task.
NUM_REGIONS = 512
BUCKETS_PER_REGION = 128

# The hash-only scan is worthwhile if it prunes at least this many rows and this fraction of all rows.
MIN_ROWS_SPARED = 4_000_000
MIN_PRUNED_FRACTION = 0.75


def _row_hash(columns: list[str]) -> Column:
    # Spark's hash skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    return xxhash64(*[expr for name in columns for expr in (isnull(name), col(name))])


def _terms(row_hash: Column) -> dict[str, Column]:
    """Return one row's contribution to its bucket's sums. Hashes are split into 32-bit halves to avoid overflow."""
    terms = {"copies": lit(1)}
    for name, value in {"hash": row_hash, "checksum": xxhash64(row_hash)}.items():
        terms |= {
            f"{name}_high": shiftright(value, 32),
            f"{name}_low": shiftright(shiftleft(value, 32), 32),
        }
    return terms


def _compute_bucket_stats(hashes: DataFrame) -> DataFrame:
    """Return, per `bucket`, the number of `rows`, whether the tables `differ` and the estimated `differences`.

    `copies` is the first table's row count minus the second's. If exactly one row differs, `only` is its hash.
    """
    signed_sums = [
        try_sum(col("sign") * term).alias(name)
        for name, term in _terms(col("hash")).items()
    ]
    high, low = (
        F.expr(f"{name} div nullif(copies, 0)") for name in ("hash_high", "hash_low")
    )
    candidate_hash = shiftleft(high, 32).bitwiseOR(low.bitwiseAND(0xFFFFFFFF))
    terms = _terms(col("guess"))
    # A sum that overflows becomes null, so the whole bucket falls back to the exact comparison.
    all_sums_zero = reduce(and_, [col(name).eqNullSafe(0) for name in terms])
    matches_candidate = reduce(
        and_,
        [col(name) == try_multiply("copies", term) for name, term in terms.items()],
    )
    # Each 32-bit half of a checksum has variance 2^64 / 12.
    estimated_diffs = (F.pow("checksum_high", 2) + F.pow("checksum_low", 2)) * (
        6 / 2**64
    )
    sums = (
        hashes.groupBy("bucket")
        .agg(count("*").alias("rows"), *signed_sums)
        .withColumn("guess", candidate_hash)
    )
    return sums.select(
        "bucket",
        "rows",
        "copies",
        (~all_sums_zero).alias("differ"),
        least(estimated_diffs, "rows").alias("differences"),
        when(matches_candidate, col("guess")).alias("only"),
    )


def _is_worth_sieving(bucket_stats: DataFrame) -> bool:
    prunable_rows = when(
        col("differ") & isnull("only"), col("rows") - col("differences")
    )
    totals = [
        zeroifnull(F.sum(column)) for column in ("rows", "differences", prunable_rows)
    ]
    num_rows, num_diffs, num_prunable = bucket_stats.agg(*totals).first()
    return num_diffs <= MAX_PREFILTER_KEYS and num_prunable >= max(
        MIN_ROWS_SPARED, MIN_PRUNED_FRACTION * num_rows
    )


def _union_signed_rows(
    left: DataFrame, right: DataFrame, clustered_by: str | None
) -> DataFrame:
    """Union both tables, appending each row's sign, hash and bucket as the last three columns."""
    sign, row_hash, bucket = (
        unique_column_name(left, name) for name in ("sign", "hash", "bucket")
    )
    region = (
        lit(0) if clustered_by is None else pmod(F.hash(clustered_by), lit(NUM_REGIONS))
    )
    num_buckets = BUCKETS if clustered_by is None else min(BUCKETS, BUCKETS_PER_REGION)
    return (
        left.withColumn(sign, lit(1))
        .unionByName(right.withColumn(sign, lit(-1)))
        .withColumn(row_hash, _row_hash(left.columns))
        .withColumn(
            bucket,
            (region * num_buckets + pmod(row_hash, lit(num_buckets))).cast("int"),
        )
    )


def _materialize_bucket_stats(signed_df: DataFrame) -> DataFrame:
    hashes = signed_df.select(*signed_df.columns[-3:]).toDF("sign", "hash", "bucket")
    return ScratchSpace(signed_df.sparkSession).store(_compute_bucket_stats(hashes))


def diff_row_counts(
    left: DataFrame,
    right: DataFrame,
    left_count_col: str,
    right_count_col: str,
    clustered_by: str | None = None,
    bucket_stats: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose occurrence counts differ between the tables, with both counts. Comparison is null-safe.

    If differences are concentrated in a few values of a column, such as recent dates, pass it as `clustered_by`.
    The buckets for other values then stay equal however many differences there are. Both tables are scanned two or
    three times. Pass precomputed `bucket_stats` to skip the first scan.
    """
    signed_df = _union_signed_rows(left, right, clustered_by)
    bucket_stats = (
        _materialize_bucket_stats(signed_df) if bucket_stats is None else bucket_stats
    )
    sign, row_hash, bucket = signed_df.columns[-3:]
    diff_bucket, diff_hash = (
        unique_column_name(left, name) for name in ("unequal_bucket", "only")
    )
    diff_buckets_df = broadcast(
        bucket_stats.filter("differ")
        .select("bucket", "only")
        .toDF(diff_bucket, diff_hash)
    )
    may_differ = (col(bucket) == col(diff_bucket)) & (
        isnull(diff_hash) | (col(diff_hash) == col(row_hash))
    )
    candidates = signed_df.join(diff_buckets_df, may_differ, "left_semi")
    if _is_worth_sieving(bucket_stats):
        hashes_df = (
            candidates.groupBy(row_hash)
            .agg(F.sum(sign).alias(sign))
            .filter(col(sign) != 0)
            .select(row_hash)
        )
        scratch = ScratchSpace(left.sparkSession)
        candidates, _ = Sieve(scratch.store(hashes_df), row_hash, scratch).split(
            candidates, row_hash
        )
    return (
        candidates.groupBy(*left.columns)
        .agg(
            count_if(col(sign) > 0).alias(left_count_col),
            count_if(col(sign) < 0).alias(right_count_col),
        )
        .filter(col(left_count_col) != col(right_count_col))
    )


def count_changes(
    before: DataFrame, after: DataFrame, clustered_by: str | None = None
) -> DataFrame:
    """Return one row with `rows_before`, `rows_after`, `rows_added` and `rows_removed`, counting duplicates."""
    delta = col("new_copies") - col("old_copies")
    bucket_stats = _materialize_bucket_stats(
        _union_signed_rows(before, after, clustered_by)
    )
    changes = diff_row_counts(
        before, after, "old_copies", "new_copies", clustered_by, bucket_stats
    )
    zero = lit(0)
    output_cols = ("rows_before", "rows_after", "rows_added", "rows_removed")
    # Derive both row counts from the bucket stats to avoid another scan.
    row_counts = bucket_stats.select(
        F.expr("(rows + copies) div 2"), F.expr("(rows - copies) div 2"), zero, zero
    )
    return (
        changes.select(zero, zero, greatest(delta, zero), greatest(-delta, zero))
        .toDF(*output_cols)
        .union(row_counts)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in output_cols])
    )
