"""Test license detection: base phrases against a brute-force search, and templates on synthetic documents."""

import math
import re
from collections import Counter

import pytest

from tallyvault.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyvault.llm.licenses import scan_licenses, summarise_scan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_search(doc_id, text) -> tuple:
    words = split_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_occurrences_of_base_phrases(spark, sample_rows):
    texts = [
        "CC_BY",
        "cc cc by by cc-by",
        "all rights",
        "rights reserved all",
        "écc by",
        "all rights reserved",
    ]
    texts += [
        f"{generate_text(0, 20_000)} General\nPublic (License)",
        "All rights reserved. " * 500,
        "by cc",
        "--",
    ]
    rows = sample_rows + EDGE_CASE_ROWS + list(enumerate(texts, start=1000))
    summary_df = summarise_scan(scan_licenses(make_documents_df(spark, rows))).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        summary_df.drop("labels", "score"),
        [reference_search(*row) for row in set(rows)],
    )


def test_labels_and_scores_match_brute_force_template_search(spark, sample_rows):
    truncated_notices = [
        " ".join(template.notice.split()[n % 3 :])
        for n, template in enumerate(TEMPLATES)
    ]
    rows = sample_rows + [
        (1000 + n, f"{generate_text(n, 9)} {notice}")
        for n, notice in enumerate(truncated_notices)
    ]
    doc_freqs = Counter(word for _, text in rows for word in set(split_words(text)))

    def sum_idf(words: set[str]) -> float:
        return sum(
            math.log((len(rows) + 1) / (doc_freqs[word] + 0.5)) for word in words
        )

    def score_matches(words: list[str], template: LicenseTemplate):
        notice_words = split_words(template.notice)
        key_matches = re.finditer("{(.*?)}", template.notice)
        (offset, first_phrase), *other_phrases = [
            (len(split_words(key.string[: key.start()])), split_words(key[1]))
            for key in key_matches
        ]
        for start in (
            n - offset
            for n in range(len(words))
            if words[n : n + len(first_phrase)] == first_phrase
        ):
            search_windows = [
                (range(max(start + pos - 8, 0), start + pos + 9), phrase)
                for pos, phrase in other_phrases
            ]
            if all(
                any(words[n:][: len(phrase)] == phrase for n in window)
                for window, phrase in search_windows
            ):
                context_words = set(
                    words[max(start - 8, 0) : start + len(notice_words) + 8]
                )
                yield (
                    0.5
                    if template.is_base
                    else sum_idf(context_words & set(notice_words))
                    / sum_idf(set(notice_words))
                )

    actual = {
        row.doc_id: (row.labels, row.score)
        for row in summarise_scan(
            scan_licenses(make_documents_df(spark, rows))
        ).collect()
    }
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matches = [
            (template.label, score)
            for template in TEMPLATES
            for score in score_matches(words, template)
        ]
        max_score = max((score for _, score in matches), default=0)
        assert actual[doc_id] == (
            ",".join(sorted({label for label, _ in matches})),
            pytest.approx(max_score),
        )


def test_every_template_matches_its_own_notice_with_full_score(spark):
    rows = [
        (n, f"{generate_text(n, n % 12)} {template.notice} {generate_text(n, n % 5)}")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(make_documents_df(spark, rows)).collect():
        assert (TEMPLATES[row.doc_id].label, 1.0) in [
            (notice.label, notice.score) for notice in row.notices
        ]


def test_key_phrases_are_required_near_their_expected_offsets(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "",
        f"Apache License {generate_text(0, 30)} 2.0": "",
        "The Apache tribe needs no license 2.0": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "GNU Lesser General Public License version 2.1": "gpl,lgpl-2.1",
        "ein Haus mit Garten, license pending": "",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": "gpl-3.0",
        "CC BY-NC-SA 2.0": "cc-by,cc-by-nc-sa-2.0",
        "sent cc by mail": "cc-by",
    }
    results = (
        summarise_scan(scan_licenses(make_documents_df(spark, list(enumerate(cases)))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == list(cases.values())
    assert results[0].score == 1.0 > results[1].score > results[2].score == 0.0
    assert results[-1].score == 0.5


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("none", "no braces here")]
        )
