"""Test retrieval against exhaustive BM25 scoring, and benchmark leak detection on synthetic documents."""

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline, to_json
from pyspark.sql.types import LongType, StringType

from tallyvault.llm import decontamination
from tallyvault.llm.decontamination import (
    OverlapCriteria,
    build_completion_items,
    drop_contaminated,
    flag_contaminated,
    with_leaks,
)
from tallyvault.llm.item_index import ItemIndex, BenchmarkStatistics
from tallyvault.schemas import build_schema
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, make_df, get_query_plan, rows_of

ITEMS_SCHEMA = build_schema(
    item_id=LongType(), question=StringType(), answer=StringType()
)
QUESTION = generate_text(1, 40)
ANSWER = generate_text(2, 3)


def test_wand_retrieval_matches_exhaustive_bm25_scoring():
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.3, rng.integers(4, 40)) % 300 for _ in range(400)]
    terms, frequencies = np.unique(
        np.concatenate([np.unique(item) for item in items]), return_counts=True
    )
    mean_length = np.mean([len(item) for item in items])
    index = ItemIndex(
        items, BenchmarkStatistics(len(items), mean_length, terms, frequencies), run=9
    )

    term_freqs = np.array([np.bincount(item, minlength=350) for item in items])
    doc_freqs = (term_freqs > 0).sum(axis=0)
    length_norms = 1.2 * (
        0.25 + 0.75 * term_freqs.sum(axis=1, keepdims=True) / mean_length
    )
    weights = (
        np.log(1 + (len(items) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * term_freqs
        * 2.2
        / (term_freqs + length_norms)
    )
    queries = rng.zipf(1.3, (500, 16)) % 350
    scores = np.array([weights[:, np.unique(query)].sum(axis=1) for query in queries])
    expected = {
        (query, item): scores[query, item]
        for query, item in np.argwhere(scores >= index.thresholds - 1e-9)
    }

    hits = index.search(index.term_numbers(queries.ravel()).reshape(queries.shape))
    assert len(hits[0]) == len(expected) > 100
    assert {(query, item): score for query, item, score in zip(*hits)} == pytest.approx(
        expected
    )


def test_flags_exact_edited_and_partial_matches_without_false_positives(spark):
    words = QUESTION.split()
    injected_texts = {
        1: f"{QUESTION}? {ANSWER}",
        2: f"“{', '.join(words).upper()}”",
        3: " ".join("changed" if i % 10 == 9 else word for i, word in enumerate(words)),
        4: " ".join(words[20:33]),
        5: " ".join(words[20:32]),
        6: " ".join(reversed(words)),
        7: ANSWER,
        8: generate_text(3, 6),
    }
    rows = [
        (doc_id, f"{generate_text(10 + doc_id, 50)} {text} {generate_text(20, 50)}")
        for doc_id, text in injected_texts.items()
    ]
    items = [
        (7, QUESTION, ANSWER),
        (7, QUESTION, ANSWER),
        (None, generate_text(3, 6), None),
        (9, None, None),
        (10, "the", ""),
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, items, ITEMS_SCHEMA),
    )
    columns = [
        "doc_id",
        "n_items",
        "item_id",
        "question_overlap",
        "answer_overlap",
        "longest_run",
    ]
    expected = [
        (1, 1, 7, 1.0, 1.0, 43),
        (2, 1, 7, 1.0, 0.0, 40),
        (3, 1, 7, 0.9, 0.0, 9),
        (4, 1, 7, 13 / 40, 0.0, 13),
    ]
    assert_same_rows(
        flagged_df.filter("contaminated").select(columns),
        [*expected, (8, 1, None, 1.0, None, 6)],
    )
    assert flagged_df.count() == len(rows + EDGE_CASE_ROWS)


def reference_leak_check(
    question: list[str], answer: list[str], text: list[str], overlap: OverlapCriteria
) -> tuple | None:
    def ngram_coverage(part: list[str]) -> float | None:
        size = min(overlap.ngram, len(part))
        padded_text = f" {' '.join(text)} "
        starts = [
            start
            for start in range(len(part) - size + 1)
            if f" {' '.join(part[start:][:size])} " in padded_text
        ]
        return (
            len({start + offset for start in starts for offset in range(size)})
            / len(part)
            if part
            else None
        )

    longest_run = (
        SequenceMatcher(None, question + answer, text, autojunk=False)
        .find_longest_match()
        .size
    )
    eligible_parts = [
        part
        for part, min_words in ((question, overlap.ngram), (answer, overlap.run))
        if len(part) >= min_words
    ]
    has_leaked = longest_run >= overlap.run or any(
        100 * ngram_coverage(part) >= overlap.percent - 1e-9 for part in eligible_parts
    )
    return (
        (ngram_coverage(question), ngram_coverage(answer), longest_run)
        if has_leaked
        else None
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapCriteria(),
        OverlapCriteria(run=8, ngram=3, percent=50),
        OverlapCriteria(term_words=1),
    ],
)
def test_detected_leaks_match_brute_force_check(spark, overlap):
    items = [
        (n, generate_text(n, n), generate_text(100 + n, n * 5 % 17))
        for n in range(1, 25)
    ]
    texts = []
    for words in (
        part.split() for _, *parts in items for part in (*parts, " ".join(parts))
    ):
        texts += [
            " ".join([*words[:n], "changed", *words[n + 1 :]])
            for n in range(0, len(words), 4)
        ]
        for step in (1, 4):
            texts.append(
                f" {generate_text(200, 70)} ".join(
                    " ".join(words[n : n + 4]) for n in range(0, len(words), step)
                )
            )
    expected = [
        (doc_id, *metrics, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if (
            metrics := reference_leak_check(
                question.split(), answer.split(), text.split(), overlap
            )
        )
    ]
    leaks_df = with_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, items, ITEMS_SCHEMA),
        overlap,
    )
    assert len(expected) > 100
    assert_same_rows(leaks_df.select("doc_id", inline("leaks")).drop("bm25"), expected)


def test_every_passage_queries_the_index(spark, monkeypatch):
    ((shard, _),) = decontamination._broadcast_index_shards(
        make_df(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA), OverlapCriteria(), 1_000
    )
    original_search = ItemIndex.search
    query_counts = []
    monkeypatch.setattr(
        ItemIndex,
        "search",
        lambda index, queries: query_counts.append(len(queries))
        or original_search(index, queries),
    )
    leaks = decontamination._find_leaks(
        pa.array([generate_text(5, 12 * 100), "", QUESTION]), shard, OverlapCriteria()
    )
    assert query_counts == [99 + 1 + 3] and list(map(len, leaks)) == [0, 0, 1]


def test_non_contiguous_ngrams_form_no_run_and_ties_resolve_to_max_item_id(spark):
    ngrams = [
        " ".join(QUESTION.split()[start : start + 4]) for start in reversed(range(10))
    ]
    docs_df = make_documents_df(
        spark, [(1, f" {generate_text(5, 50)} ".join(ngrams)), (2, QUESTION)]
    )
    flagged_df = flag_contaminated(
        docs_df,
        make_df(
            spark, [(item_id, QUESTION, ANSWER) for item_id in (8, 9, 7)], ITEMS_SCHEMA
        ),
    )
    assert_same_rows(
        flagged_df.select("doc_id", "n_items", "item_id"), [(1, 0, None), (2, 3, 9)]
    )


@pytest.mark.parametrize("shard_words", [200, 10_000])
def test_detects_run_at_any_offset_and_shard_size(spark, shard_words):
    items = [
        (item_id, generate_text(item_id, 25), generate_text(100 + item_id, 5))
        for item_id in range(18)
    ]
    runs = [
        (n, " ".join(f"{question} {answer}".split()[n : n + 13]))
        for n, question, answer in items
    ]
    rows = [
        (n, f"{generate_text(200, n)} {run} {generate_text(201, n % 3)}")
        for n, run in runs
    ]
    rows.append((0, f"{generate_text(202, 60_000)} {runs[0][1]}"))
    leaks_df = with_leaks(
        make_documents_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        shard_words=shard_words,
    )
    assert_same_rows(
        leaks_df.select("doc_id", explode("leaks.item_id")),
        [(doc_id, doc_id) for doc_id, _ in rows],
    )


def test_shards_are_loaded_sequentially_and_match_unsharded_result(spark, as_if_large):
    questions = [generate_text(seed, 20) for seed in range(9)]
    items_df = make_df(
        spark,
        [(item_id, question, None) for item_id, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(None, " ".join(questions))] * 40,
            *[(1, text) for text in questions],
        ],
    )
    unsharded_df = with_leaks(docs_df, items_df)
    sharded_df = with_leaks(docs_df, items_df, shard_words=60)
    assert (
        get_query_plan(sharded_df).count("run(")
        == get_query_plan(unsharded_df).count("run(")
        == 1
    )
    assert sharded_df.columns == [*docs_df.columns, "leaks"]
    assert_same_rows(
        *[df.withColumn("leaks", to_json("leaks")) for df in (sharded_df, unsharded_df)]
    )
    assert unsharded_df.filter(F.size("leaks") == len(questions)).count() == 40


def test_empty_benchmark_preserves_all_rows_and_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        drop_contaminated(docs_df, make_df(spark, [], ITEMS_SCHEMA)), docs_df
    )


def test_completion_items_use_last_sentence_as_answer(spark):
    benchmark_df = spark.sql(
        "VALUES (1, 'So. Why? Because.'), (2, 'Just this. '), (3, NULL) AS items(item_id, text)"
    )
    assert rows_of(build_completion_items(benchmark_df)) == [
        (1, "So. Why? ", "Because."),
        (2, "Just this. ", ""),
        (3, "", ""),
    ]
