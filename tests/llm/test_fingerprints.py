"""Test closed syncmer fingerprints against a reference implementation and verify their guarantees."""

import re

import pytest
import xxhash
from pyspark.sql.functions import array_except, col, concat_ws, expr, lit, size

from tallyvault.llm.fingerprints import (
    DOCUMENT_SYNCMERS,
    SyncmerConfig,
    align_documents,
    characters,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows_of


def spark_hash(symbols) -> int:
    seed = 42
    for symbol in symbols:
        encoded = (
            symbol.encode()
            if isinstance(symbol, str)
            else symbol.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(encoded, seed)
    return seed - (seed >> 63 << 64)


def closed_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    smer_hashes = [
        spark_hash(symbols[start : start + s]) for start in range(len(symbols) - s + 1)
    ]
    windows = {
        start: smer_hashes[start : start + k - s + 1]
        for start in range(len(symbols) - k + 1)
    }
    positions = [
        start
        for start, window in windows.items()
        if min(window) in (window[0], window[-1])
    ]
    return positions or [0] * bool(symbols)


@pytest.mark.parametrize(
    "syncmers, split",
    [
        (SyncmerConfig(), re.compile(r"\S+", re.ASCII).findall),
        (SyncmerConfig(12, 4, characters), list),
    ],
)
def test_anchors_match_closed_syncmer_definition(spark, syncmers, split):
    rows = EDGE_CASE_ROWS + [
        (n_words, generate_text(n_words, n_words)) for n_words in (*range(1, 16), 400)
    ]
    actual = (
        make_documents_df(spark, rows)
        .select("text", syncmers.anchors(col("text"))["position"])
        .collect()
    )
    assert len(actual) == len(rows)
    assert all(
        positions == closed_syncmer_positions(split(text or ""), syncmers.k, syncmers.s)
        for text, positions in actual
    )


def test_shared_passage_yields_shared_anchor_in_any_context(spark):
    passages = [generate_text(seed, 2 * 8 - 2 - 1) for seed in range(40)]
    text_with_context = concat_ws(
        " ", lit(generate_text(100, 17)), "text", lit(generate_text(101, 9))
    )
    fingerprints = [
        SyncmerConfig().fingerprint(text) for text in (col("text"), text_with_context)
    ]
    assert (
        make_documents_df(spark, list(enumerate(passages)))
        .filter(size(array_except(*fingerprints)) > 0)
        .isEmpty()
    )


def test_jaccard_similarity_reflects_full_text_overlap(spark):
    text = generate_text(0, 900)
    candidates = [
        text,
        " ".join(text.split()[:600] + generate_text(1, 300).split()),
        generate_text(2, 900),
        None,
    ]
    similarity = jaccard_similarity(
        SyncmerConfig().fingerprint(col("text")), SyncmerConfig().fingerprint(lit(text))
    )
    actual = dict(
        rows_of(
            make_documents_df(spark, list(enumerate(candidates))).select(
                "doc_id", similarity
            )
        )
    )
    assert actual == {0: 1.0, 1: pytest.approx(0.5, abs=0.1), 2: 0.0, 3: 0.0}


@pytest.mark.parametrize(
    "text",
    [
        generate_text(0, 5),
        generate_text(1, 11),
        generate_text(2, 300).replace(" ", ";"),
        "".join(map(chr, range(0x4E00, 0x5000))),
    ],
    ids=["no_kmer", "few_kmers", "minified", "ideographs"],
)
def test_texts_with_few_words_are_similar_to_edited_copies(spark, text):
    prefix_length = len(text) * 2 // 3
    unrelated_text = generate_text(3, 500)[: len(text)]
    rows = list(
        enumerate(
            [
                text,
                f" {text}\n",
                text[:prefix_length] + unrelated_text[prefix_length:].replace(" ", "_"),
                unrelated_text,
            ]
        )
    )
    fingerprints = {
        doc_id: set(hashes)
        for doc_id, hashes in fingerprint_documents(
            make_documents_df(spark, rows)
        ).collect()
    }
    padded, edited, unrelated = (
        len(fingerprints[0] & fingerprints[n]) / len(fingerprints[0] | fingerprints[n])
        for n in (1, 2, 3)
    )
    assert padded == 1 and 0.2 < edited < 0.8 and unrelated < 0.05


def test_short_text_shares_anchors_with_containing_document(spark):
    rows = [
        (0, generate_text(0, 13)),
        (1, f"{generate_text(1, 100)} {generate_text(0, 13)}"),
    ]
    short_hashes, long_hashes = (
        set(row.fingerprint)
        for row in fingerprint_documents(make_documents_df(spark, rows)).collect()
    )
    assert short_hashes & long_hashes


def reference_fingerprint(text: str | None) -> list[int]:
    symbols, has_nucleus = [], True
    for character in re.sub(r"(?a)\s", "", text or ""):
        is_vowel = character in "aeiouAEIOU"
        if not symbols or (has_nucleus and not is_vowel):
            symbols.append("")
        symbols[-1] += character
        has_nucleus = is_vowel or not (character.isascii() and character.isalpha())
    symbol_hashes = [spark_hash([symbol]) for symbol in symbols]
    kmers = [
        kmer
        for kmer in zip(*[symbol_hashes[offset:] for offset in range(4)])
        if min(kmer) in (kmer[0], kmer[-1])
    ]
    anchors = [spark_hash(kmer) for kmer in kmers] or [spark_hash(symbols)] * bool(
        symbols
    )
    return list(dict.fromkeys(anchor >> 32 for anchor in anchors))


def test_fingerprints_match_reference(spark, sample_rows):
    rows = sample_rows + EDGE_CASE_ROWS + [(1, "aei Oua x\U0001f600a\u2028b\x85")]
    actual = [
        (doc_id, tuple(hashes))
        for doc_id, hashes in fingerprint_documents(
            make_documents_df(spark, rows)
        ).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, tuple(reference_fingerprint(text))) for doc_id, text in rows]
    )


def test_appending_four_characters_keeps_similarity_high_at_any_length(spark):
    rows = [
        (length, generate_text(seed, 200)[: length + 4])
        for length in (150, 378, 382, 386, 1_000)
        for seed in range(20)
    ]
    fingerprints = [
        DOCUMENT_SYNCMERS.fingerprint(text)
        for text in (col("text"), expr("left(text, length(text) - 4)"))
    ]
    means_df = (
        make_documents_df(spark, rows)
        .select("doc_id", jaccard_similarity(*fingerprints).alias("alike"))
        .groupBy("doc_id")
        .avg("alike")
    )
    assert all(mean > 0.9 for _, mean in means_df.collect())


def test_null_and_empty_texts_have_the_same_empty_fingerprint(spark):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [(1, None), (None, "")])
    )
    similarity = jaccard_similarity(col("fingerprint"), col("fingerprint"))
    assert rows_of(fingerprints_df.select("fingerprint", similarity)) == [([], 1.0)] * 2


def test_alignment_finds_offset_of_shifted_passage(spark):
    passage = generate_text(0, 60)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 10)} {passage}"),
            (2, f"{generate_text(2, 35)} {passage} x"),
            (3, generate_text(3, 50)),
        ],
    )
    pairs_df = spark.sql(
        "VALUES (1L, 2L), (1L, 3L), (NULL, 2L) AS pairs(doc_id, other_id)"
    )
    (match,) = align_documents(docs_df, pairs_df).collect()
    assert (match.doc_id, match.other_id, match.shift) == (1, 2, 25)
    assert 10 <= match.start < 16 and 64 < match.end <= 70
