"""Score documents with a byte-level context-tree language model and a unigram baseline, both trained on the corpus.

Both models grow with the corpus, so neither is broadcast or collected. Texts are packed into blocks of bounded size.
Each block emits its distinct byte n-grams and words with their counts. Spark aggregates the counts, builds the models
and joins them back to each block's keys, so a block is scored with only the model entries it needs. Pre-aggregation
limits even the most frequent word to one row per block. Blocks are assigned to scoring tasks round-robin, because hash
partitioning would give several to one task and leave others idle.

A text longer than the block size produces an oversized block and is scored in full. Other columns are ignored, and
empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pandas import Index
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count,
    lit,
    size,
    zeroifnull,
)

from tallyvault.functions.aggregates import sum_columns
from tallyvault.llm.context_tree import MAX_DEPTH, compute_log10_probabilities
from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.tasks import map_batches, iter_chunks
from tallyvault.llm.words import TokenizedTexts, to_utf8_bytes
from tallyvault.session import get_shuffle_partitions
from tallyvault.sources.scratch import ScratchSpace

BLOCK_BYTES = 32 << 20

# N-grams and words share one key column: n-gram keys are non-negative, and word hashes have the sign bit set.
_WORD_KEY_FLAG = np.uint64(1 << 63)

_SCORES_DDL = "doc_id long, held_out boolean, n_words long, n_known long, log_counts double, n_bytes long, score double"


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The context tree
    uses `depth` bytes of context and models the words joined by single spaces and terminated by a line feed.

    Returns for each row `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under the unigram model with add-0.5 smoothing), `score` (log10 probability under
    the context tree), `n_bytes` and `bits_per_byte`.

    A null or empty text contains only the end token. A null `held_out` is treated as false. Duplicate rows are all
    used for training and scored, and ids are passed through unchanged. Without training data, every byte costs eight
    bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    scratch = ScratchSpace(docs.sparkSession)
    input_df = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    page_schema = "task int, block long, doc_ids array<long>, held_out array<boolean>, packed binary"
    pages = _assign_block_ids(
        map_batches(input_df, partial(_pack, block_bytes=block_bytes), page_schema),
        scratch,
    )
    block_counts = scratch.store(
        map_batches(
            pages,
            partial(_count_block_keys, depth=depth),
            "block long, key long, count long",
        )
    )
    corpus_counts = scratch.store(
        block_counts.groupBy("key").agg(*sum_columns("count"))
    )

    word_counts = corpus_counts.where((col("key") < 0) & (col("count") > 0))
    ngram_counts = corpus_counts.where(col("key") >= 0).withColumnRenamed("key", "gram")
    model = (
        compute_log10_probabilities(ngram_counts, depth, scratch)
        .union(word_counts)
        .toDF("key", "value")
    )
    block_models = block_counts.drop("count").join(scratch.store(model), "key")
    scores = (
        _group_by_block(pages)
        .cogroup(_group_by_block(block_models))
        .applyInArrow(
            lambda block, block_model: _score_block(block, block_model, depth),
            _SCORES_DDL,
        )
    )

    total_words, distinct_words = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    (n_end_tokens,) = pages.agg(
        zeroifnull(F.sum(size(array_remove("held_out", True))))
    ).first()
    train_tokens = total_words + n_end_tokens
    distinct_tokens = distinct_words + (n_end_tokens > 0)
    n_tokens = col("n_words") + 1
    log_total = math.log10(train_tokens + 0.5 * (distinct_tokens + 1))
    return scores.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts") + math.log10(n_end_tokens + 0.5) - n_tokens * log_total
        ).alias("base_score"),
        "score",
        "n_bytes",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[dict]:
    """Normalise and compress each chunk of a partition into one row (a page), with task-local block ids from 0."""
    partition_id = TaskContext.get().partitionId()
    packed_bytes = 0
    for chunk in iter_chunks(batches):
        text = b"\n".join(
            b" ".join(raw.lower().split()) for raw in to_utf8_bytes(chunk["text"])
        )
        yield {
            "task": [partition_id],
            "block": [packed_bytes // block_bytes],
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "held_out": [chunk["held_out"].to_pylist()],
            "packed": [zstandard.compress(text, 1)],
        }
        packed_bytes += len(text) + 1


def _assign_block_ids(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Materialize the pages and convert task-local block ids to consecutive global ids."""
    stored_pages = scratch.store(pages)
    # One row per task.
    blocks_per_task = stored_pages.groupBy("task").agg(
        (F.max("block") + 1).alias("blocks")
    )
    block_offset = F.sum("blocks").over(Window.orderBy("task")) - col("blocks")
    offsets = broadcast(
        scratch.store(blocks_per_task.select("task", block_offset.alias("before")))
    )
    return (
        stored_pages.join(offsets, "task")
        .withColumn("block", col("before") + col("block"))
        .drop("task", "before")
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    with_partition_id = df.withColumn(
        "lane", (col("block") % num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "lane").groupBy(
        "lane", "block"
    )


def _extract_keys(
    page: dict, depth: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return a page's tokenized texts, the key of each word, and the n-gram ending at each byte."""
    texts = TokenizedTexts(
        pa.array(zstandard.decompress(page["packed"]).split(b"\n"), pa.large_binary())
    )
    ngram_mask = (1 << 8 * (depth + 1)) - 1
    ngrams = (
        np.ndarray(len(texts.raw), ">i8", bytes(7) + texts.raw, strides=(1,))
        & ngram_mask
    )
    # Pad the context before the start of each text with 0xFF, which never occurs in UTF-8.
    starts = texts.offsets[:-1]
    lengths = np.diff(texts.offsets)
    for pos in range(depth):
        ngrams[starts[lengths > pos] + pos] |= (
            ngram_mask >> 8 * (pos + 1) << 8 * (pos + 1)
        )
    return texts, (texts.hashes | _WORD_KEY_FLAG).view(np.int64), ngrams


def _count_block_keys(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[dict]:
    """Yield each block's distinct keys with their counts in its training texts (0 if only in held-out texts)."""
    pages = (
        page for chunk in iter_chunks(batches, "packed") for page in chunk.to_pylist()
    )
    for block, block_pages in groupby(pages, itemgetter("block")):
        partial_counts = []
        for page in block_pages:
            texts, word_keys, ngrams = _extract_keys(page, depth)
            for keys, bounds in ((word_keys, texts.bounds), (ngrams, texts.offsets)):
                is_held_out = np.repeat(page["held_out"], np.diff(bounds))
                held_out_keys, held_out_counts = np.unique(
                    keys[is_held_out], return_counts=True
                )
                partial_counts += [
                    np.unique(keys[~is_held_out], return_counts=True),
                    (held_out_keys, np.zeros_like(held_out_counts)),
                ]
            if sum(len(keys) for keys, _ in partial_counts) > 3 * len(
                partial_counts[0][0]
            ):
                partial_counts = [_merge_counts(partial_counts)]
        keys, counts = _merge_counts(partial_counts)
        yield {"block": np.full(len(keys), block), "key": keys, "count": counts}


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _score_block(pages: pa.Table, block_model: pa.Table, depth: int) -> pa.Table:
    """Score one block using `block_model`, which holds its n-gram log10 probabilities and word training counts."""
    keys, first_indices = np.unique(block_model["key"].to_numpy(), return_index=True)
    # Out-of-vocabulary words get index -1, which selects the appended count of 0.
    index = Index(keys)
    values = np.append(block_model["value"].to_numpy()[first_indices], 0.0)
    page_scores = []
    for page in pages.to_pylist():
        texts, word_keys, ngrams = _extract_keys(page, depth)
        counts = values[index.get_indexer(word_keys)]
        n_words = np.diff(texts.bounds)
        doc_indices = np.repeat(np.arange(len(n_words)), n_words)
        columns = {
            "doc_id": pa.array(page["doc_ids"], pa.int64()),
            "held_out": page["held_out"],
            "n_words": n_words,
            "n_known": np.bincount(doc_indices[counts > 0], minlength=len(n_words)),
            "log_counts": np.bincount(
                doc_indices, np.log10(counts + 0.5), len(n_words)
            ).astype(float),
            "n_bytes": np.diff(texts.offsets),
            "score": np.add.reduceat(
                values[index.get_indexer(ngrams)], texts.offsets[:-1]
            ),
        }
        page_scores.append(pa.table(columns))
    return pa.concat_tables(page_scores)
