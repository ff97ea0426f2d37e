"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

Each document is split into overlapping passages, and each passage queries an index of the benchmark items, whose terms
are word bigrams. An item's threshold is a lower bound on the score of any leak of that item, and every candidate that
reaches its threshold is verified. The result therefore matches a brute-force comparison of all items and documents.

The index is broadcast one size-bounded shard at a time, with one corpus scan per shard. A benchmark that fits in a
single shard needs no shuffle; otherwise, results from earlier scans are materialized and joined to the final scan.

Matching ignores case and punctuation. Null and empty texts are never contaminated. Null item ids are reported as null.
Items shorter than one n-gram never match, since the overlap could be coincidental. Duplicate items count once, and
ties between equally complete matches go to the highest item id. Duplicate rows get identical results. Texts are never
truncated, other columns may have any name, and an empty corpus or benchmark produces no leaks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from tallyvault.llm.documents import row_key, sanitize_text
from tallyvault.llm.item_index import ItemIndex, BenchmarkStatistics
from tallyvault.llm.tasks import apply_text_udf
from tallyvault.llm.words import TokenizedTexts, ngram_hashes, sizes_to_offsets
from tallyvault.operators.joins import union_by_name, unique_column_name
from tallyvault.operators.skew import salted_join
from tallyvault.sources.scratch import ScratchSpace

# Target number of item words per shard, which keeps each index under roughly 100 MB.
SHARD_WORDS = 1_000_000

_LEAKS_DDL = "array<struct<question_overlap: double, answer_overlap: double, longest_run: long, bm25: double, item_id: long>>"


@dataclass(frozen=True)
class OverlapCriteria:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    The overlap of a question or answer is the fraction of its words covered by shared n-grams of size `ngram`. An item
    has leaked if the document contains `run` consecutive words of it, `percent` of its question, or `percent` of an
    answer with at least `run` words. A shorter answer is not sufficient evidence on its own.

    `term_words` is the number of words per index term. It does not affect which leaks are found, but single-word terms
    retrieve far more false-positive candidates.
    """

    run: int = 13
    ngram: int = 4
    percent: int = 70
    term_words: int = 2

    def __post_init__(self):
        if not 1 <= self.term_words <= self.ngram < self.run:
            raise ValueError(
                "a run must be longer than an n-gram, and that at least as long as a term"
            )

    def measure(
        self, question: np.ndarray, answer: np.ndarray, doc_words: np.ndarray
    ) -> tuple | None:
        """Return (question overlap, answer overlap, longest shared run), or None if the item has not leaked."""
        item_ngrams = ngram_hashes(np.concatenate([question, answer]), self.ngram)
        doc_ngrams = ngram_hashes(doc_words, self.ngram)
        match_positions = np.flatnonzero(np.isin(doc_ngrams, item_ngrams))
        if not len(match_positions):
            return None
        longest_run = (
            _longest_common_run(item_ngrams, doc_ngrams, match_positions)
            + self.ngram
            - 1
        )
        q_overlap = self._share(question, doc_words)
        a_overlap = self._share(answer, doc_words)
        eligible = [
            q_overlap if len(question) >= self.ngram else 0,
            a_overlap if len(answer) >= self.run else 0,
        ]
        has_leaked = longest_run >= self.run or max(eligible) >= self.percent / 100
        return (q_overlap, a_overlap, longest_run) if has_leaked else None

    def least_score(self, parts: Sequence[np.ndarray], scores: np.ndarray) -> float:
        """Return a lower bound on the best shared n-gram's score in any leak, given the item's n-gram `scores`.

        The bound is infinite for an item that is too short to leak.
        """
        if self.percent <= 0:
            return scores.min()
        n_question, n_answer = map(len, parts)
        bounds = [math.inf]
        if n_question + n_answer >= self.run:
            bounds.append(
                sliding_window_view(scores, self.run - self.ngram + 1).max(axis=1).min()
            )
        if n_question >= self.ngram:
            bounds.append(self._covering_score(scores[: n_question - self.ngram + 1]))
        if n_answer >= self.run:
            bounds.append(self._covering_score(scores[n_question:]))
        return min(bounds)

    def _covering_score(self, scores: np.ndarray) -> float:
        """Return the lowest score such that n-grams at or below it cover `percent` of the question or answer."""
        padded = np.pad(scores, self.ngram - 1, constant_values=math.inf)
        word_scores = np.sort(sliding_window_view(padded, self.ngram).min(axis=1))
        coverage = np.arange(1, len(word_scores) + 1) / len(word_scores)
        return word_scores[coverage >= self.percent / 100].min(initial=math.inf)

    def _share(self, part: np.ndarray, doc_words: np.ndarray) -> float | None:
        if not len(part):
            return None
        ngram_size = min(self.ngram, len(part))
        is_shared = np.isin(
            ngram_hashes(part, ngram_size), ngram_hashes(doc_words, ngram_size)
        )
        return float(np.mean(np.convolve(is_shared, np.ones(ngram_size)) > 0))


def _longest_common_run(
    item: np.ndarray, doc_ngrams: np.ndarray, match_positions: np.ndarray
) -> int:
    """Return the length of the longest common subarray. Only `match_positions` in `doc_ngrams` can be part of it."""
    matches = doc_ngrams[match_positions]
    is_consecutive = np.diff(match_positions, prepend=-2) == 1
    run_lengths = np.zeros(len(matches), np.int64)
    longest = 0
    for ngram in item:
        run_lengths = (np.append(0, run_lengths[:-1]) * is_consecutive + 1) * (
            matches == ngram
        )
        longest = max(longest, int(run_lengths.max()))
    return longest


def build_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a completion task: the last sentence is the `answer`, the rest the `question`.

    A single-sentence text becomes the question, with an empty answer.
    """
    text = sanitize_text()
    prefix = regexp_extract(text, r"(?s)^(.*[.?!]\s+)\S", 1)
    question = when(prefix == "", text).otherwise(prefix)
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapCriteria = OverlapCriteria(),
    column: str = "leaks",
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add or replace `column` with an array of the `items` (`item_id`, `question`, `answer`) found in each row's text.

    Each element has `question_overlap` and `answer_overlap` (null if that part has no words), `longest_run` (in words,
    over shared n-grams), the `bm25` score of the best passage, and `item_id`. The most complete match comes first.
    """
    key_col = unique_column_name(docs, f"{column}_key")
    prior_col = unique_column_name(docs, f"{column}_earlier")
    scratch = ScratchSpace(docs.sparkSession)
    prior_dfs = []
    leaks = array().cast(_LEAKS_DDL)
    for shard, is_last in _broadcast_index_shards(items, overlap, shard_words):
        leaks = apply_text_udf(
            partial(_find_leaks, shard=shard, overlap=overlap),
            _LEAKS_DDL,
            sanitize_text(),
        )
        if not is_last:
            prior_dfs.append(
                scratch.store(
                    docs.select(
                        row_key().alias(key_col), explode(leaks).alias(prior_col)
                    )
                )
            )
            shard.destroy()
    result_df = docs.withColumns({key_col: row_key(), column: leaks})
    if prior_dfs:
        prior_df = (
            union_by_name(prior_dfs)
            .groupBy(key_col)
            .agg(collect_set(prior_col).alias(prior_col))
        )
        all_leaks = concat(column, coalesce(prior_col, array()))
        result_df = (
            salted_join(result_df, prior_df, key_col, "left")
            .withColumn(column, all_leaks)
            .drop(prior_col)
        )
    return result_df.drop(key_col).withColumn(column, sort_array(column, asc=False))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items`, and the metrics of its most complete match."""
    leaks_df = with_leaks(docs.select("doc_id", "text"), items, overlap)
    n_items = size("leaks").cast("long")
    best_match = get("leaks", 0)
    field_names = (
        "item_id",
        "bm25",
        "question_overlap",
        "answer_overlap",
        "longest_run",
    )
    metrics = [best_match[name].alias(name) for name in field_names]
    return leaks_df.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *metrics,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all input columns."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, items, overlap, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts, loose=True)
    return pa.ListArray.from_arrays(tokens.bounds, tokens.hashes.view(np.int64))


def _hash_terms(texts: pa.Array, term_words: int) -> list[np.ndarray]:
    return [
        ngram_hashes(words, term_words).view(np.int64)
        for words in TokenizedTexts(texts, loose=True).by_text()
    ]


def _broadcast_index_shards(
    items: DataFrame, overlap: OverlapCriteria, shard_words: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Partition the items and yield (broadcast index, is_last) per shard. All shards use benchmark-wide statistics."""
    spark = items.sparkSession
    hash_cols = [
        apply_text_udf(_hash_words, "array<long>", sanitize_text(name)).alias(name)
        for name in ("question", "answer")
    ]
    full_text = concat_ws(" ", sanitize_text("question"), sanitize_text("answer"))
    hash_cols.append(
        apply_text_udf(
            partial(_hash_terms, term_words=overlap.term_words),
            "array<long>",
            full_text,
        ).alias("terms")
    )
    terms_per_ngram = overlap.ngram - overlap.term_words + 1
    with ScratchSpace(spark) as scratch:
        hashed_df = scratch.store(
            items.select(col("item_id").cast("long"), *hash_cols).distinct()
        )
        hashed_df = hashed_df.filter(size("terms") >= terms_per_ngram)
        n_items, total_terms = hashed_df.agg(
            count("*"), zeroifnull(F.sum(size("terms")))
        ).first()
        n_shards = math.ceil(total_terms / shard_words)
        sharded_df = hashed_df.withColumn(
            "shard", pmod(xxhash64(*hashed_df.columns), lit(n_shards))
        )
        postings_df = sharded_df.select(
            "shard", explode(array_distinct("terms")).alias("term")
        )
        for shard_id in range(n_shards):
            in_shard = col("shard") == shard_id
            terms = postings_df.groupBy("term").agg(
                count("*").alias("items"), bool_or(in_shard).alias("is_here")
            )
            terms = terms.filter("is_here").toArrow().sort_by("term")
            statistics = BenchmarkStatistics(
                n_items,
                total_terms / n_items,
                terms["term"].to_numpy(),
                terms["items"].to_numpy(),
            )
            shard_items = sharded_df.filter(in_shard).toArrow()
            pairs = [
                (q.values.to_numpy(), a.values.to_numpy())
                for q, a in zip(shard_items["question"], shard_items["answer"])
            ]
            item_terms = [
                term_hashes.values.to_numpy() for term_hashes in shard_items["terms"]
            ]
            index = ItemIndex(
                item_terms,
                statistics,
                terms_per_ngram,
                partial(_get_item_threshold, pairs, overlap),
            )
            yield spark.sparkContext.broadcast(
                (index, shard_items["item_id"].to_pylist(), pairs)
            ), shard_id == n_shards - 1


def _get_item_threshold(
    pairs: list[tuple], overlap: OverlapCriteria, item: int, scores: np.ndarray
) -> float:
    return overlap.least_score(pairs[item], scores)


def _find_leaks(
    texts: pa.Array, shard: Broadcast, overlap: OverlapCriteria
) -> list[list[tuple]]:
    index, item_ids, pairs = shard.value
    tokens = TokenizedTexts(texts, loose=True)
    # Passages overlap by `run - 1` words, so every run is fully contained in at least one passage.
    stride = overlap.run - 1
    passage_counts = np.maximum(-(-(np.diff(tokens.bounds) - stride) // stride), 1)
    doc_indices = np.repeat(np.arange(len(texts)), passage_counts)
    starts = (
        tokens.bounds[doc_indices]
        + (np.arange(len(doc_indices)) - sizes_to_offsets(passage_counts)[doc_indices])
        * stride
    )
    positions = starts[:, None] + np.arange(2 * stride - overlap.term_words + 1)
    in_bounds = positions + overlap.term_words <= tokens.bounds[doc_indices + 1, None]
    term_ids = np.append(
        index.term_numbers(
            ngram_hashes(tokens.hashes, overlap.term_words).view(np.int64)
        ),
        -1,
    )
    passages, items, scores = index.search(term_ids[np.where(in_bounds, positions, -1)])

    best_scores = defaultdict(float)
    for doc_idx, item, score in zip(
        doc_indices[passages].tolist(), items.tolist(), scores.tolist()
    ):
        best_scores[doc_idx, item] = max(best_scores[doc_idx, item], score)
    leaks = [[] for _ in range(len(texts))]
    for (doc_idx, item), score in best_scores.items():
        question, answer = (part.view(np.uint64) for part in pairs[item])
        if metrics := overlap.measure(
            question,
            answer,
            tokens.hashes[tokens.bounds[doc_idx] : tokens.bounds[doc_idx + 1]],
        ):
            leaks[doc_idx].append((*metrics, score, item_ids[item]))
    return leaks
