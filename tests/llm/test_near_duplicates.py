"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyvault.llm import near_duplicates
from tallyvault.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyvault.llm.near_duplicates_sql import NEAR_DUPLICATE_GROUPS_SQL
from tallyvault.llm.sketch_cells import ComparisonCell, SimilarityConfig
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows


def brute_force_clusters(rows) -> list[tuple]:
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "other", f"new{seed}"])
    return " ".join(words)


def test_matches_brute_force_on_large_clusters_chains_boilerplate_and_exact_threshold(
    spark, as_if_large
):
    long_text = generate_text(1, 400).split()
    short_text = generate_text(2, 44).split()
    texts = [
        apply_random_edits(generate_text(0, 120), seed % 6, seed) for seed in range(150)
    ]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(1000 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    texts += [
        " ".join(short_text),
        " ".join(short_text[:34]),
        " ".join(short_text[11:]),
    ]
    texts += [
        "A b",
        "a  B",
        "a b c",
        "é f",
        "É f",
        "",
        generate_text(907, 25),
        *[generate_text(4, 9)] * 60,
    ]
    doc_ids = random.Random(0).sample(range(1000, 5000), len(texts))
    rows = EDGE_CASE_ROWS + list(zip(doc_ids, texts))
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), cell_nodes=8),
        brute_force_clusters(rows),
    )


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of full shingle sets passed to each `_compare` call."""
    counts = []
    original_compare = near_duplicates._compare

    def count_and_compare(residents_df, visitors_df, similarity):
        counts.append(residents_df.count() + visitors_df.count())
        return original_compare(residents_df, visitors_df, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", count_and_compare)
    return counts


@pytest.mark.parametrize("template_words", [120, 165])
def test_comparisons_scale_linearly_for_pages_sharing_a_template(
    spark, seats, template_words
):
    pages = [
        f"{generate_text(0, template_words)} {generate_text(seed, 200 - template_words)}"
        for seed in range(1, 2001)
    ]
    rows = list(enumerate(pages + [f"{page} updated" for page in pages[:3]]))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), cell_nodes=32
    )
    assert_same_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id"),
        [(2000, 0), (2001, 1), (2002, 2)],
    )
    assert sum(seats) < 5 * len(rows)


def test_comparisons_scale_linearly_with_cluster_size(spark, seats):
    rows = [(doc_id, f"{generate_text(0, 150)} copy{doc_id}") for doc_id in range(2000)]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), cell_nodes=32
    )
    assert groups_df.filter("component_id = 0").count() == len(rows)
    assert sum(seats) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(0, 80)
    expected = [(1, text), (4, None), (5, ""), (None, generate_text(1, 9))]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (1, text),
            (2, f"{text} more"),
            (None, text),
            (3, text.replace("a", "A")),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs_df), make_documents_df(spark, expected))


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_sketch_filter_has_no_false_negatives_at_threshold(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        union = rng.integers(-(2**63), 2**63, size * 8 // 7)
        cell = ComparisonCell(
            [1, 2],
            [np.sort(union[:size]), np.sort(union[-size:])],
            SimilarityConfig(),
            connected=False,
        )
        assert cell.resident_links() == [(1, 1), (2, 1)]
