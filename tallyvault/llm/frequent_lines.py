"""Remove lines that occur in many documents, using a sharded minimal perfect hash index of all distinct lines.

A line's *key* is the line with surrounding whitespace trimmed and A-Z lowercased. The 128-bit key hashes are counted,
with pre-aggregation in each task, and partitioned into size-bounded shards. Each shard's minimal perfect hash indexes
a fingerprint array and a count array, about seven bytes per distinct line. Neither lines nor full hashes are stored.

An index that fits in `MAX_BROADCAST_BYTES` is broadcast and probed map-side, so no text is shuffled. For a larger
index, the probes are prefiltered with a Bloom filter of the frequent lines' fingerprints and then shuffled to their
shards. To handle skew, a hot shard (e.g. one with a line found in a third of the corpus) is replicated and its probes
are salted across the replicas, using the `lane` column as the salt.

Texts are split on line feeds and never truncated. A null or empty text is one empty line, and lines with an empty key
are always kept. Each row counts as a document regardless of its id, so duplicate rows are counted separately and get
identical results. A line repeated within a row counts once. Other columns are ignored. Empty input gives empty output.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from tallyvault.llm.documents import ROW_KEY_DDL, select_keyed_texts, sanitize_text
from tallyvault.llm.perfect_hash import PerfectHashSet, build_levels
from tallyvault.llm.tasks import map_batches, map_chunks
from tallyvault.llm.words import sizes_to_offsets, to_utf8_bytes
from tallyvault.operators.bloom import Sieve
from tallyvault.operators.joins import broadcast_if_small
from tallyvault.operators.skew import salted_join
from tallyvault.schemas import build_schema
from tallyvault.session import get_shuffle_partitions
from tallyvault.sources.scratch import ScratchSpace

LINES_PER_SHARD = 1 << 18
PROBES_PER_PARTITION = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20

# One row per non-empty shard, out of `n_shards` in total. `n_probes` is the sum of the shard's counts.
INDEX_SCHEMA = build_schema(
    shard=IntegerType(),
    n_shards=IntegerType(),
    n_probes=LongType(),
    n_bytes=LongType(),
    level_words=ArrayType(IntegerType()),
    words=BinaryType(),
    fingerprints=BinaryType(),
    counts=BinaryType(),
)

_CLEANED_DDL = "doc_id long, text string, n_lines long, dropped_lines array<int>"


class LineBatch:
    """The flattened lines of `texts`. `keyed` indexes the lines whose key has at least `min_chars` code points."""

    def __init__(self, texts: pa.Array, min_chars: int = 1):
        lines_by_text = pc.split_pattern(texts, "\n")
        self.all = lines_by_text.flatten()
        self.bounds = sizes_to_offsets(lines_by_text.value_lengths().to_numpy())
        self._keys = pc.ascii_trim_whitespace(self.all)
        self.keyed = np.flatnonzero(
            pc.utf8_length(self._keys).to_numpy() >= max(min_chars, 1)
        )
        self.owners = np.searchsorted(self.bounds, self.keyed, "right") - 1

    def hashes(self) -> dict[str, np.ndarray]:
        """Return the `high` and `low` 64-bit halves of each key's hash."""
        keys = to_utf8_bytes(pc.ascii_lower(self._keys.take(self.keyed)))
        halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8")
        return {"high": halves[0::2], "low": halves[1::2]}

    def without(self, drop_indices: np.ndarray) -> dict:
        """Remove the lines at the sorted `drop_indices`. Return each text, its line count and dropped line numbers."""
        keep_mask = np.ones(len(self.all), bool)
        drop_offsets = np.searchsorted(drop_indices, self.bounds)
        keep_mask[drop_indices] = False
        retained_lines = pa.ListArray.from_arrays(
            self.bounds - drop_offsets, self.all.filter(keep_mask)
        )
        line_numbers = drop_indices - np.repeat(self.bounds[:-1], np.diff(drop_offsets))
        return {
            "text": pc.binary_join(retained_lines, pa.scalar("\n", self.all.type)),
            "n_lines": np.diff(self.bounds),
            "dropped_lines": pa.ListArray.from_arrays(drop_offsets, line_numbers),
        }


class IndexShards:
    """In-memory lookup over one or more shards of the line index."""

    def __init__(self, rows: list[dict]):
        self._n_shards = rows[0]["n_shards"]
        self._numbers = pa.array([row["shard"] for row in rows], pa.int64())
        words = np.frombuffer(b"".join(row["words"] for row in rows), "<u8")
        self._functions = PerfectHashSet([row["level_words"] for row in rows], words)
        fingerprints = [np.frombuffer(row["fingerprints"], "<u4") for row in rows]
        byte_widths = [
            len(row["counts"]) // len(shard_fps)
            for row, shard_fps in zip(rows, fingerprints)
        ]
        self._fingerprints = np.concatenate(fingerprints)
        self._counts = np.concatenate(
            [
                np.frombuffer(row["counts"], f"<u{n}")
                for row, n in zip(rows, byte_widths)
            ]
        )

    def counts(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the document frequency of each hash.

        Counts are exact for indexed hashes. Other hashes return 0, with a false-positive rate of 1 in 2^32.
        """
        shard_indices = (
            pc.index_in(high % self._n_shards, self._numbers).fill_null(-1).to_numpy()
        )
        candidates = np.flatnonzero(shard_indices >= 0)
        slots = self._functions.slots(
            shard_indices[candidates], _pack_keys(high, low)[candidates]
        )
        is_match = (slots >= 0) & (
            self._fingerprints[slots] == _fingerprints(low[candidates])
        )
        counts = np.zeros(len(high), np.int64)
        counts[candidates[is_match]] = self._counts[slots[is_match]]
        return counts

    def fingerprints_from(self, min_documents: int) -> np.ndarray:
        """Return the distinct fingerprints of lines that occur in at least `min_documents` documents."""
        return np.unique(self._fingerprints[self._counts >= min_documents])


def build_line_index(
    docs: DataFrame, lines_per_shard: int = LINES_PER_SHARD
) -> DataFrame:
    """Build an index (`INDEX_SCHEMA`) of all distinct line keys in `docs`.

    The index can be persisted and reused with any threshold and any set of documents.
    """
    spark = docs.sparkSession
    chunk_counts_df = map_chunks(
        docs.select(sanitize_text().alias("text")),
        _count_keys_in_chunk,
        "high long, low long, count long",
    )
    with ScratchSpace(spark) as scratch:
        counts_df = scratch.store(
            chunk_counts_df.groupBy("high", "low").agg(F.sum("count").alias("count"))
        )
        n_shards = max(
            ceil(counts_df.count() / lines_per_shard), get_shuffle_partitions(spark)
        )
        sharded_df = counts_df.withColumn("shard", _shard_id(n_shards)).repartitionById(
            get_shuffle_partitions(spark), "shard"
        )
        return ScratchSpace(spark).store(
            sharded_df.groupBy("shard").applyInArrow(
                _make_shard_builder(n_shards), INDEX_SCHEMA
            )
        )


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    index: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, cleaned `text`, original `n_lines`, and zero-based `dropped_lines`.

    A line is dropped if its key has at least `min_chars` code points and occurs in at least `min_documents` documents.
    All occurrences are dropped, including the first. Document frequencies come from `index`, which is built from `docs`
    by default.
    """
    index = build_line_index(docs) if index is None else index
    n_shards, n_bytes = index.agg(F.max("n_shards"), F.sum("n_bytes")).first()
    texts = select_keyed_texts(docs)
    if n_shards is not None and n_bytes <= max_broadcast_bytes:
        shards = docs.sparkSession.sparkContext.broadcast(
            IndexShards(index.toArrow().to_pylist())
        )
        drop_lines = partial(
            _drop_lines_in_chunk,
            shards=shards,
            min_documents=min_documents,
            min_chars=min_chars,
        )
        return map_chunks(
            texts.select("row_key.doc_id", "text"), drop_lines, _CLEANED_DDL
        )
    with ScratchSpace(docs.sparkSession) as scratch:
        dropped_lines_df = _probe_partitioned_index(
            texts, index, n_shards or 1, min_documents, min_chars, scratch
        )
        dropped_lines_df = ScratchSpace(docs.sparkSession).store(dropped_lines_df)
    joined_df = salted_join(texts, dropped_lines_df, "row_key", "left")
    return map_chunks(
        joined_df.select("row_key.doc_id", "text", "dropped_lines"), _cut, _CLEANED_DDL
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards)).cast("int")


def _pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.column_stack([high, low]).view(np.uint64)


def _fingerprints(low: np.ndarray) -> np.ndarray:
    return low.astype("<u4")


def _count_keys_in_chunk(piece: pa.RecordBatch) -> dict:
    lines = LineBatch(piece["text"])
    by_hash = pa.table({**lines.hashes(), "owner": lines.owners}).group_by(
        ["high", "low"], use_threads=False
    )
    doc_counts = by_hash.aggregate([("owner", "count_distinct")]).rename_columns(
        {"owner_count_distinct": "count"}
    )
    return {name: doc_counts[name].to_numpy() for name in doc_counts.schema.names}


def _make_shard_builder(n_shards: int):
    def build_shard(line_counts: pa.Table) -> pa.Table:
        high, low, counts = (
            line_counts[name].to_numpy() for name in ("high", "low", "count")
        )
        keys = _pack_keys(high, low)
        level_words, words = build_levels(keys)
        slot_order = np.argsort(
            PerfectHashSet([level_words], words).slots(np.zeros(len(keys), int), keys)
        )
        buffers = {
            "words": words.tobytes(),
            "fingerprints": _fingerprints(low[slot_order]).tobytes(),
            "counts": counts[slot_order]
            .astype(np.min_scalar_type(counts.max()).newbyteorder("<"))
            .tobytes(),
        }
        sizes = {
            "n_shards": n_shards,
            "n_probes": counts.sum(),
            "n_bytes": sum(map(len, buffers.values())),
        }
        row = {
            "shard": line_counts["shard"][0].as_py(),
            "level_words": level_words,
            **sizes,
            **buffers,
        }
        return pa.Table.from_pylist([row], to_arrow_schema(INDEX_SCHEMA))

    return build_shard


def _drop_lines_in_chunk(
    piece: pa.RecordBatch, shards: Broadcast, min_documents: int, min_chars: int
) -> dict:
    lines = LineBatch(piece["text"], min_chars)
    is_frequent = shards.value.counts(**lines.hashes()) >= min_documents
    return {"doc_id": piece["doc_id"], **lines.without(lines.keyed[is_frequent])}


def _prefilter_probes(
    probes: DataFrame, index: DataFrame, min_documents: int, scratch: ScratchSpace
) -> DataFrame:
    """Use a Bloom filter to keep only probes whose shard and fingerprint may match a frequent line."""

    def extract_frequent_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield {
                "mark": row["shard"] << 32
                | IndexShards([row]).fingerprints_from(min_documents).astype(np.int64)
            }

    bloom_filter = Sieve(
        scratch.store(map_batches(index, extract_frequent_keys, "mark long")),
        "mark",
        scratch,
    )
    filter_key = shiftleft(col("shard").cast("long"), 32).bitwiseOR(
        col("low").bitwiseAND(0xFFFFFFFF)
    )
    candidates_df, _ = bloom_filter.split(probes.withColumn("mark", filter_key), "mark")
    return candidates_df.drop("mark")


def _probe_partitioned_index(
    texts: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_documents: int,
    min_chars: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `dropped_lines` for each `row_key` that has at least one frequent line."""

    def build_probes(piece: pa.RecordBatch) -> dict:
        lines = LineBatch(piece["text"], min_chars)
        line_no = lines.keyed - lines.bounds[lines.owners]
        return {
            "row_key": piece["row_key"].take(lines.owners),
            "line_no": line_no,
            **lines.hashes(),
        }

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        line_refs = probes.select(["row_key", "line_no"])
        if not len(probes) or not len(shard):
            return line_refs.slice(0, 0)
        counts = IndexShards(shard.to_pylist()).counts(
            probes["high"].to_numpy(), probes["low"].to_numpy()
        )
        return line_refs.filter(counts >= min_documents)

    n_replicas = F.ceil(col("n_probes") / PROBES_PER_PARTITION).cast("int")
    hot_shards_df = broadcast_if_small(
        index.select("shard", n_replicas.alias("n_lanes")).where(col("n_lanes") > 1)
    )
    probes_df = map_chunks(
        texts, build_probes, f"row_key {ROW_KEY_DDL}, line_no int, high long, low long"
    )
    salted_probes_df = (
        _prefilter_probes(
            probes_df.withColumn("shard", _shard_id(n_shards)),
            index,
            min_documents,
            scratch,
        )
        .withColumn("lane", F.hash("row_key", spark_partition_id()))
        .join(hot_shards_df, "shard", "left")
        .withColumn("lane", zeroifnull(pmod("lane", "n_lanes")))
        .drop("n_lanes")
    )
    replicated_index_df = index.withColumn(
        "lane", explode(sequence(lit(0), n_replicas - 1))
    )
    return (
        salted_probes_df.groupBy("shard", "lane")
        .cogroup(replicated_index_df.groupBy("shard", "lane"))
        .applyInArrow(probe_shard, f"row_key {ROW_KEY_DDL}, line_no int")
        .groupBy("row_key")
        .agg(sort_array(collect_set("line_no")).alias("dropped_lines"))
    )


def _cut(piece: pa.RecordBatch) -> dict:
    lines = LineBatch(piece["text"])
    line_numbers = piece["dropped_lines"]
    drop_indices = line_numbers.flatten().to_numpy() + np.repeat(
        lines.bounds[:-1], line_numbers.value_lengths().fill_null(0)
    )
    return {"doc_id": piece["doc_id"], **lines.without(drop_indices)}
