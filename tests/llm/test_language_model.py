"""Test the distributed context tree against a sequential reference that uses exact rational arithmetic."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id
from tallyvault.llm.context_tree import compute_log10_probabilities
from tallyvault.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import settings


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def count_bit_contexts(text: str | None, depth: int) -> Counter:
    """Count occurrences of each (bit prefix, preceding bytes in reverse order, next bit) in the text."""
    stream = b"\xff" * depth + b" ".join(tokenize(text)[:-1]) + b"\n"
    ngram_counts = Counter(
        stream[end - depth : end + 1] for end in range(depth, len(stream))
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        context_counts.update(
            {(bits[:i], ngram[:-1][::-1], int(bits[i])): count for i in range(8)}
        )
    return context_counts


class ReferenceContextTree:
    """Sequential context tree weighting model that updates every node on the context path, one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated, self.below, self.weighted = (
            defaultdict(lambda: Fraction(1)) for _ in range(3)
        )

    def step(self, prefix: str, context: bytes, bit: int, learn: bool) -> Fraction:
        """Return the factor by which `bit` changes the root's weighted probability. Update the tree if `learn` is set."""
        factor = None
        for depth in reversed(range(self.depth + 1)):
            node = prefix, context[:depth]
            kt_estimate = self.estimated[node] * Fraction(
                2 * self.counts[node][bit] + 1, 2 * sum(self.counts[node]) + 2
            )
            child_product = kt_estimate if factor is None else self.below[node] * factor
            factor = (kt_estimate + child_product) / 2 / self.weighted[node]
            if learn:
                self.estimated[node], self.below[node], self.weighted[node] = (
                    kt_estimate,
                    child_product,
                    (kt_estimate + child_product) / 2,
                )
                self.counts[node][bit] += 1
        return factor


def test_scores_match_reference_context_tree_and_unigram_counts(spark, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id % 7, 12)) for doc_id in range(10)
    ]
    is_held_out = col("doc_id").isin(3, 9, 901, 903, 2**62)
    scored_rows = score_documents(
        make_documents_df(spark, rows), is_held_out, depth=3, block_bytes=1
    ).collect()

    train_texts = [
        text for doc_id, text in rows if doc_id not in (3, 9, 901, 903, 2**62)
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    tree = ReferenceContextTree(3)
    for text in train_texts:
        for bit_context in count_bit_contexts(text, 3).elements():
            tree.step(*bit_context, learn=True)

    def build_expected_row(doc_id, text) -> tuple:
        tokens, total = tokenize(text), counts.total()
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        context_counts = count_bit_contexts(text, 3).items()
        score = sum(
            count * math.log10(tree.step(*bit_context, learn=False))
            for bit_context, count in context_counts
        )
        return (
            doc_id or 0,
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            round(base_score, 6),
            score,
        )

    actual = [
        (
            r.doc_id or 0,
            r.n_tokens,
            r.n_known,
            r.train_tokens,
            round(r.base_score, 6),
            r.score,
        )
        for r in scored_rows
    ]
    assert sorted(actual) == [
        pytest.approx(row, rel=1e-8)
        for row in sorted(build_expected_row(*row) for row in rows)
    ]


def test_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark, scratch):
    ngrams_df = spark.range(3 * 256).selectExpr(
        "id AS gram", "if(id < 512 AND id % 37 = 0, id * id * 1000, 0) AS count"
    )
    totals_df = (
        compute_log10_probabilities(ngrams_df, 1, scratch)
        .groupBy(shiftright("gram", 8))
        .agg(F.sum(F.pow(10.0, "log10")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1.0] * 3)


def test_blocks_are_balanced_across_scoring_tasks(spark):
    docs_df = spark.range(0, 160, numPartitions=16).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        scored_df = score_documents(docs_df, lit(False), depth=1)
        assert [
            size
            for _, size in scored_df.groupBy(spark_partition_id()).count().collect()
        ] == [20] * 8


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "Some  text")]), lit(True), depth=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.n_bytes) == (3, 0, 0, 10)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, sample_rows):
    held_out = [
        (-1 - doc_id, text) for doc_id, text in sample_rows[:20] if len(text) > 200
    ]
    shuffled = [
        (doc_id - 1000, "".join(random.Random(0).sample(text, len(text))))
        for doc_id, text in held_out
    ]
    scored_df = score_documents(
        make_documents_df(spark, sample_rows[20:] + held_out + shuffled),
        col("doc_id") < 0,
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_df.collect()}
    assert all(
        bits_per_byte[doc_id] < 4 < bits_per_byte[doc_id - 1000]
        for doc_id, _ in held_out
    )
