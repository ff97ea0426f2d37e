"""Test repeated text removal against a sequential, single-pass reference implementation."""

import random
import re
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from tallyvault.llm.repeated_text import RepeatThresholds, remove_repeated_text
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows_of


def reference_deduplicate(rows, delimiter: str) -> list[tuple]:
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        retained_units = []
        for unit in re.split(f"(?<={delimiter})", text):
            words = tuple(re.findall(r"\w+", unit.lower()))
            retained_units.append("" if words in seen else unit)
            seen.add(words)
        cleaned.append((doc_id, "".join(retained_units)))
    return cleaned


@pytest.mark.parametrize("unit, unit_end", [("line", "\n"), ("paragraph", "\n\n")])
def test_keeps_only_first_occurrence_of_each_unit(spark, as_if_large, unit, unit_end):
    rng = random.Random(0)

    def generate_unit() -> str:
        seed = rng.choice([0, rng.randrange(40), rng.randrange(10_000)])
        formatter = rng.choice(
            [str, str.upper, "  - {}!".format, lambda text: text.replace(" ", "\n", 1)]
        )
        return formatter(generate_text(seed, 2 + seed % 5))

    rows = [
        (n, unit_end.join(generate_unit() for _ in range(n % 9)))
        for n in rng.sample(range(500), 80)
    ]
    cleaned = remove_repeated_text(
        make_documents_df(spark, rows), [unit], min_words=1
    ).collect()
    assert_same_rows(
        [row[:2] for row in cleaned], reference_deduplicate(rows, unit_end)
    )
    for row in cleaned:
        removed_offsets = {
            offset for span in row.removed for offset in range(span.start, span.end)
        }
        assert (
            "".join(
                char
                for offset, char in enumerate(dict(rows)[row.doc_id])
                if offset not in removed_offsets
            )
            == row.text
        )


def test_removes_long_passages_at_any_position_and_keeps_short_phrases(spark):
    passage = " ".join(f"{generate_text(seed, 11)}." for seed in range(5))
    rows = [
        (1, f"See also.\n{passage}\n{generate_text(11, 30)}"),
        (
            2,
            f"😀 {generate_text(12, 30)}\n{passage}\n{generate_text(13, 4)}\nSee also.",
        ),
        (3, f"{generate_text(14, 8)}. {passage} {generate_text(15, 8)}"),
        (4, f"See also.\n{generate_text(16, 40)}\n{generate_text(17, 15)}"),
        (5, f"{generate_text(17, 15)}\n{generate_text(0, 11)}."),
    ]
    cleaned_by_id = {
        row.doc_id: row
        for row in remove_repeated_text(make_documents_df(spark, rows)).collect()
    }
    for doc_id, text in rows:
        start = text.find(passage)
        expected_spans = (
            [(start, start + len(passage) + 1, 1)] if doc_id in (2, 3) else []
        )
        expected_spans += (
            [(0, len(generate_text(17, 15)) + 1, 4)] if doc_id == 5 else []
        )
        assert list(map(tuple, cleaned_by_id[doc_id].removed)) == expected_spans
        assert (passage in cleaned_by_id[doc_id].text) == (doc_id == 1)


def test_removes_short_duplicate_lines_unless_below_thresholds(spark):
    notice = generate_text(0, 9)
    motto = generate_text(1, 3)
    lines = [notice, motto, "Read more", "Yes"] * 2 + ["Read more"] * 2 + ["Yes"]
    rows = [
        (n, f"{generate_text(10 + n, 30)}\n{line}\n{generate_text(30 + n, 5)}")
        for n, line in enumerate(lines)
    ]
    # Sentences within a line and duplicate rows do not add to a line's occurrence count.
    rows += [
        (n, f"{generate_text(60 + n, 8)}. {notice}. Yes. {generate_text(80 + n, 8)}")
        for n in (-1, 11)
    ] + [rows[7]]
    expected = [
        (n, text.replace(f"{lines[n]}\n", "") if n in (4, 5, 6, 8, 9) else text)
        for n, text in rows
    ]
    assert_same_rows(
        remove_repeated_text(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_removes_passage_whose_units_first_appear_in_different_documents(spark):
    rows, expected = [], []
    # Each case: (words per unit, unit count, delimiter, whether the first occurrence of the full passage is kept).
    cases = [
        (10, 6, "\n", False),
        (10, 6, ". ", False),
        (7, 4, ". ", True),
        (2, 10, "\n", True),
    ]
    for base_id, (words_per_unit, unit_count, delimiter, keep_first) in zip(
        range(0, 400, 100), cases
    ):
        units = [
            (base_id + n, generate_text(base_id + n, words_per_unit) + delimiter)
            for n in range(unit_count)
        ]
        passage = "".join(unit for _, unit in units)
        rows, expected = rows + units, expected + units
        for n, retained_text in (
            (base_id + 50, passage * keep_first),
            (base_id + 51, ""),
        ):
            prefix = generate_text(n, 8) + delimiter
            suffix = generate_text(n + 10, 8)
            rows.append((n, prefix + passage + suffix))
            expected.append((n, prefix + retained_text + suffix))
    assert_same_rows(
        remove_repeated_text(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_detects_sentence_boundaries_after_quotes_markup_and_ideographic_full_stops(
    spark,
):
    rows = [(0, "." * 70_000 + "x")]
    expected = [(0, "." * 70_000 + "x")]
    for doc_id, terminator in enumerate(
        ['." ', "?) ", "!** ", ".” ", ".» ", "。"], start=1
    ):
        passage = "".join(
            generate_text(10 * doc_id + seed, 11) + terminator for seed in range(5)
        )
        prefix = generate_text(100 + doc_id, 8) + terminator
        suffix = generate_text(200 + doc_id, 8)
        rows += [(doc_id, passage), (10 + doc_id, prefix + passage + suffix)]
        expected += [(doc_id, passage), (10 + doc_id, prefix + suffix)]
    assert_same_rows(
        remove_repeated_text(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_orders_by_rank_then_id_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(0, 25)) for doc_id in (None, 1, 2, 3)]
    )
    for rank, retained_id in ((None, 1), (expr("nullif(-doc_id, -3)"), 2)):
        assert rows_of(
            remove_repeated_text(docs_df, rank=rank)
            .filter("text <> ''")
            .select("doc_id")
        ) == [(retained_id,)]


def test_preserves_edge_case_rows(spark):
    cleaned_df = remove_repeated_text(
        make_documents_df(spark, EDGE_CASE_ROWS), min_words=1
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_distinguishes_signs_and_operators_and_preserves_adjacent_lines(spark):
    duplicate_line = f"{generate_text(0, 6)}\n"
    first = f"total = price + tax\nif x > y then stop\nThe balance is 100 EUR\nwhile a = b do\n{duplicate_line}"
    second = f"total = price - tax\nif x < y then stop\nThe balance is -100 EUR\nwhile a != b do\n{duplicate_line}"
    rows = [
        (1, first),
        (2, f"{second}}}\n<=> +++ ???\n"),
        (3, f"...\n{duplicate_line}?"),
    ]
    expected = [
        rows[0],
        *[(doc_id, text.replace(duplicate_line, "")) for doc_id, text in rows[1:]],
    ]
    assert_same_rows(
        remove_repeated_text(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_repeat_thresholds_are_configurable(spark):
    docs_df = make_documents_df(
        spark, [(n, f"{generate_text(n, 9)}\nYes") for n in range(2)]
    )
    for thresholds, n_modified in (
        (RepeatThresholds(), 0),
        (RepeatThresholds(line_words=1), 1),
        (RepeatThresholds(line_count=2), 1),
    ):
        assert (
            remove_repeated_text(docs_df, chance=thresholds)
            .filter("size(removed) > 0")
            .count()
            == n_modified
        )


def reference_text_units(text: str) -> tuple[list[re.Match], dict[range, bool]]:
    """Return the word matches and a mapping from each unit's word range to whether it is a whole line.

    Units are lines, sentences and 20-word windows extended to the next line or sentence boundary.
    """
    words = [
        word
        for word in re.finditer(r"(?am)^ *[-*] (?=[a-z])|(\S+)", text.lower())
        if word[1]
    ]
    line_boundaries, sentence_boundaries = {0, len(words)}, set()
    for position, (word, next_word) in enumerate(pairwise(words), start=1):
        line_boundaries |= (
            {position} if "\n" in text[word.end() : next_word.start()] else set()
        )
        sentence_boundaries |= (
            {position} if re.search(r"[.!?][^\w.!?]*$", word[1]) else set()
        )
    boundaries = sorted(line_boundaries | sentence_boundaries)
    units = dict.fromkeys([range(*pair) for pair in pairwise(boundaries)], False)
    for start in (start for start in boundaries if start + 20 <= len(words)):
        units[range(start, next(end for end in boundaries if end >= start + 20))] = (
            False
        )
    return words, units | dict.fromkeys(
        [range(*pair) for pair in pairwise(sorted(line_boundaries))], True
    )


def group_consecutive_positions(positions: set[int]) -> list[list[int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [[position for _, position in group] for _, group in groups]
