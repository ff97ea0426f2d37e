"""A distributed Bloom filter stored as a table, so it can be built and probed without collecting it on one node.

All bits for a key fall in one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007). Building
the filter is therefore an aggregation by word, and a lookup is a join on the word index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyvault.operators.joins import unique_column_name
from tallyvault.sources.files import Location
from tallyvault.sources.scratch import ScratchSpace
from tallyvault.sources.tables import publishing

# 21 bits per key give a false positive rate of about 0.15%.
KEYS_PER_WORD = 3
BITS_SET_PER_KEY = 7
MIN_WORDS = 4_096
WORDS_PER_FILE = 1 << 24

# Size limits for a `Sieve`, which is broadcast. More keys per word would make the false positive rate too high.
MAX_SIEVE_WORDS = 1 << 20
MAX_KEYS_PER_WORD = 12
MAX_PREFILTER_KEYS = MAX_SIEVE_WORDS * MAX_KEYS_PER_WORD


def write_bloom_filter(target: Location, keys_df: DataFrame, key: str) -> DataFrame:
    """Write and return a Bloom filter of the values of `key`, using about 3 bytes per distinct value."""
    word_count = max(MIN_WORDS, keys_df.select(key).distinct().count() // KEYS_PER_WORD)
    filter_df = (
        keys_df.groupBy(_word_index(key, word_count).alias("word_no"))
        .agg(
            bit_or(_bit_mask(key)).alias("bits"),
            lit(word_count).cast("long").alias("word_count"),
        )
        .repartitionByRange(word_count // WORDS_PER_FILE + 1, "word_no")
        .sortWithinPartitions("word_no")
    )
    with publishing(target) as path:
        # Parquet v2 delta-encodes integers, so the sorted `word_no` column takes almost no space.
        filter_df.write.option("parquet.writer.version", "v2").parquet(path)
    return target.spark.read.schema(filter_df.schema).parquet(str(target))


def apply_bloom_filter(df: DataFrame, key: str, filter_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in the filter, plus a few false positives. Expects few rows per key."""
    first_row = filter_df.select("word_count").first()
    if first_row is None:
        return df.limit(0)
    word_matches = col("word_no") == _word_index(key, first_row.word_count)
    missing_bits = col("_bits").bitwiseAND(bitwise_not("bits"))
    probe_df = df.withColumn("_bits", _bit_mask(key))
    return probe_df.join(
        filter_df, word_matches & (missing_bits == 0), "left_semi"
    ).drop("_bits")


class Sieve:
    """A broadcast Bloom filter that splits rows into possible matches and definite non-matches without a shuffle.

    `keys_df` must be materialized and distinct. As a prefilter for a join with few keys, it keeps most rows out of
    the shuffle. If there are too many keys, no filter is built and every row is a possible match.
    """

    def __init__(self, keys_df: DataFrame, key: str, scratch: ScratchSpace):
        num_keys, self._words = keys_df.count(), None
        self._word_count = min(
            max(MIN_WORDS, num_keys // KEYS_PER_WORD), MAX_SIEVE_WORDS
        )
        if num_keys <= self._word_count * MAX_KEYS_PER_WORD:
            keys_by_word = keys_df.groupBy(
                _word_index(key, self._word_count).alias("word_no")
            )
            self._words = scratch.store(
                keys_by_word.agg(bit_or(_bit_mask(key)).alias("bits"))
            )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose `key` may be in the filter and the rows whose `key` definitely is not."""
        if self._words is None:
            return df, df.limit(0)
        word_no, bits, mask = (
            unique_column_name(df, name) for name in ("word_no", "bits", "wanted_bits")
        )
        probe_df = df.withColumns(
            {word_no: _word_index(key, self._word_count), mask: _bit_mask(key)}
        )
        joined = probe_df.join(
            broadcast(self._words.toDF(word_no, bits)), word_no, "left"
        )
        may_match = col(mask).bitwiseAND(bitwise_not(zeroifnull(bits))) == 0
        return joined.filter(may_match).drop(word_no, bits, mask), joined.filter(
            ~may_match
        ).drop(word_no, bits, mask)

    def split_and_store(
        self, df: DataFrame, key: str, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Like `split`, but materialize the possible matches for reuse, unless no filter was built."""
        candidates, non_matches = self.split(df, key)
        return (
            candidates if self._words is None else scratch.store(candidates)
        ), non_matches


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    # A shift uses only the low six bits of its distance, so each six-bit group of a second hash selects one bit.
    bit_offsets = [
        f"cast(shiftright(xxhash64(`{key}`, 1), {6 * i}) & 63 as int)"
        for i in range(BITS_SET_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
