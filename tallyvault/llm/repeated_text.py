"""Corpus-wide text deduplication by hashing lines, sentences or paragraphs.

Each unit is normalised to its words and hashed. Case, whitespace, list bullets and trailing punctuation are ignored;
signs, operators and brackets are significant. Digests are grouped across the corpus, the first-ranked occurrence is
kept, and the others are removed from their documents. The first occurrence is found with map-side partial aggregation
and the join back is salted, so even a line in a third of the corpus does not skew one task. Runs of consecutive short
units are also hashed, to distinguish copied passages from coincidentally adjacent phrases, wherever each first occurred.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    isnull,
    struct,
    when,
)

from tallyvault.llm.documents import select_keyed_texts
from tallyvault.llm.tasks import map_chunks
from tallyvault.llm.words import (
    TokenizedTexts,
    byte_to_char_offsets,
    sizes_to_offsets,
    sequence_hashes,
)
from tallyvault.operators.skew import HotKeys, salted_join
from tallyvault.sources.scratch import ScratchSpace

_MARKS, _BULLETS, _LETTERS = (
    list(chars.encode()) for chars in (".,;:!?", "-*", string.ascii_lowercase)
)
_IDEOGRAPHIC_STOP = "。".encode()

# Allow closing quotes, brackets and markup between a sentence's final punctuation and the following whitespace.
_TRAILING_SPACE_PATTERN = rb"(?:[^\w\s.!?\x80-\xff]|\xc2.|\xe2\x80.)*+\s"

# Delimiter for each unit type. Sentence units detect passages pasted into the middle of a line.
UNIT_END_PATTERNS = {
    "paragraph": re.compile(rb"\n[ \t\r]*\n"),
    "line": re.compile(rb"\n"),
    "sentence": re.compile(
        rb"\n|%b|\.%b|!%b|\?%b"
        % (
            _IDEOGRAPHIC_STOP,
            _TRAILING_SPACE_PATTERN,
            _TRAILING_SPACE_PATTERN,
            _TRAILING_SPACE_PATTERN,
        )
    ),
}

_CLEANED_DDL = "doc_id long, text string, removed array<struct<start: long, end: long, kept_in: long>>"


@dataclass(frozen=True)
class RepeatThresholds:
    """Thresholds at which repeated text is no longer considered coincidental.

    A whole line or paragraph qualifies with at least `line_words` words or `line_count` occurrences. A span of
    duplicate units qualifies with at least `stretch_words` words, even if no other text has them in the same order.
    """

    line_words: int = 3
    line_count: int = 4
    stretch_words: int = 51


def remove_repeated_text(
    docs: DataFrame,
    units: Sequence[str] = ("line", "sentence"),
    min_words: int = 20,
    rank: Column | None = None,
    chance: RepeatThresholds = RepeatThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text` and `removed` spans.

    Each span has a `start` and an exclusive `end`, in code points of the original text, and `kept_in`, the document
    that retains most of it. Spans include trailing whitespace. Text is hashed once per unit type in `units`. Every
    later occurrence of a whole line or paragraph is removed, unless it is below both the length and the frequency
    threshold in `chance`.

    Those short, rare lines, and sentences within a line, can repeat and be adjacent by coincidence. They are removed
    only with their enclosing span of consecutive duplicate units: either when the span contains a previously seen
    sequence of units totalling at least `min_words` words, or when its length reaches both `min_words` and
    `chance.stretch_words`. Setting `min_words` to 1 removes every duplicate.

    Occurrences are ordered by `rank` (e.g. a crawl date), then `doc_id`, both with nulls last, then position, so
    duplicates within a document are also removed. Null and empty texts are returned as empty strings. Rows with the
    same id and text count as one document: they are not duplicates of each other and get the same result. Texts are
    hashed in full, regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    if not units or not set(units) <= set(UNIT_END_PATTERNS):
        raise ValueError(f"units must be some of {', '.join(UNIT_END_PATTERNS)}")
    scratch = ScratchSpace(docs.sparkSession)
    rank_cols = [] if rank is None else ["rank"]
    texts_df = select_keyed_texts(docs, *[rank.alias(name) for name in rank_cols])
    passthrough_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    unit_ddl = (
        f"{passthrough_ddl}, digest long, first_word int, n_words int, is_whole boolean"
    )
    hash_units = partial(_hash_units, units=units, min_words=min_words)
    occurrences_df = scratch.store(map_chunks(texts_df, hash_units, unit_ddl))

    sort_keys = [
        key
        for name in [*rank_cols, "row_key.doc_id"]
        for key in (isnull(name), col(name))
    ]
    occurrence_key = struct(*sort_keys, "row_key.text_hash", "first_word")
    # Most digests are unique. Counting first finds the duplicates without shuffling every unit's occurrence key.
    duplicate_digests_df = scratch.store(
        occurrences_df.groupBy("digest").count().filter(col("count") > 1).drop("count")
    )
    hot_digests = HotKeys(occurrences_df, "digest")
    candidates_df = scratch.store(
        hot_digests.join(occurrences_df, duplicate_digests_df, ["digest"], "left_semi")
    )
    is_whole = col("is_whole")
    is_short = col("n_words") < chance.line_words
    first_occurrences_df = candidates_df.groupBy("digest").agg(
        F.min(occurrence_key).alias("first"),
        F.min(when(is_whole, occurrence_key)).alias("first_whole"),
        (
            count_distinct(when(is_whole & is_short, occurrence_key))
            >= chance.line_count
        ).alias("is_frequent"),
    )
    is_boilerplate = (
        is_whole
        & (occurrence_key != col("first_whole"))
        & (~is_short | col("is_frequent"))
    )
    duplicates_df = scratch.store(
        hot_digests.join(candidates_df, first_occurrences_df, ["digest"])
        .filter(occurrence_key != col("first"))
        .withColumn("is_boilerplate", is_boilerplate)
        .groupBy("row_key")
        .agg(
            collect_set(
                struct("first_word", "n_words", "is_boilerplate", "first.doc_id")
            ).alias("repeats"),
            (bool_or("is_boilerplate") | (F.sum("n_words") >= min_words)).alias(
                "may_be_cut"
            ),
        )
        .filter("may_be_cut")
        .drop("may_be_cut")
    )
    remove_spans = partial(
        _cut, min_words=min_words, stretch_words=chance.stretch_words
    )
    return map_chunks(
        salted_join(texts_df, duplicates_df, "row_key", "left"),
        remove_spans,
        _CLEANED_DDL,
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and after ideographic full stops, dropping bullets and one trailing punctuation mark per word."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    raw = np.frombuffer(words.raw + b"  ", np.uint8)
    split_offsets = np.array(
        [
            match.end()
            for match in re.finditer(_IDEOGRAPHIC_STOP + rb"(?=\S)", words.raw)
        ],
        np.int64,
    )
    starts, ends = (
        np.insert(offsets, np.searchsorted(offsets, split_offsets), split_offsets)
        for offsets in (words.starts, words.ends)
    )
    line_starts = np.searchsorted(
        starts, np.append(0, np.flatnonzero(raw == ord("\n")))
    )
    line_starts = line_starts[line_starts < len(starts)]
    marker, space, letter = (raw[starts[line_starts] + offset] for offset in range(3))
    bullets = line_starts[
        np.isin(marker, _BULLETS)
        & (space == ord(" "))
        & (np.isin(letter, _LETTERS) | (letter > 127))
    ]
    ends -= np.isin(raw[ends - 1], _MARKS) & (ends - starts > 1)
    words.set_spans(np.delete(starts, bullets), np.delete(ends, bullets))
    return words


def _hash_units(piece: pa.RecordBatch, units: Sequence[str], min_words: int) -> dict:
    words = _tokenize_words(piece["text"])
    hashed_units, all_boundaries = [], words.bounds
    for unit in sorted(units, key=lambda unit: unit == "sentence"):
        ends = np.array(
            [match.end() for match in UNIT_END_PATTERNS[unit].finditer(words.raw)],
            np.int64,
        )
        boundaries = np.union1d(np.searchsorted(words.starts, ends), words.bounds)
        digests = sequence_hashes(words.hashes, boundaries[:-1]).view(np.int64)
        hashed_units.append(
            (
                boundaries[:-1],
                np.diff(boundaries),
                digests,
                np.full(len(digests), unit != "sentence"),
            )
        )
        all_boundaries = np.union1d(all_boundaries, boundaries)
    hashed_units.append(_hash_runs(words, all_boundaries, min_words))
    starts, sizes, digests, is_whole = map(np.concatenate, zip(*hashed_units))
    # A single-sentence line is deduplicated to one unit. It keeps `is_whole` because sentences are sorted last.
    _, unique_indices = np.unique(starts << 32 | sizes, return_index=True)
    row_ids = np.searchsorted(words.bounds, starts[unique_indices], "right") - 1
    return {
        **{
            name: piece[name].take(row_ids)
            for name in piece.schema.names
            if name != "text"
        },
        "digest": digests[unique_indices],
        "first_word": starts[unique_indices] - words.bounds[row_ids],
        "n_words": sizes[unique_indices],
        "is_whole": is_whole[unique_indices],
    }


def _hash_runs(
    words: TokenizedTexts, boundaries: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """For each unit under `min_words` words, hash the shortest run of units from there that reaches `min_words`.

    Runs stay within one text and are returned as additional units.
    """
    starts = boundaries[:-1][np.diff(boundaries) < min_words]
    starts = starts[
        starts + min_words
        <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    ]
    sizes = boundaries[np.searchsorted(boundaries, starts + min_words)] - starts
    offsets = sizes_to_offsets(sizes)
    word_indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    digests = sequence_hashes(words.hashes[word_indices], offsets[:-1]).view(np.int64)
    return starts, sizes, digests, np.zeros(len(starts), bool)


def _merge_adjacent_units(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping units, sorted by `starts`, into spans.

    Return the index of each span's first unit, each unit's span id, and the number of words each unit adds to its span.
    """
    ends = np.maximum.accumulate(starts + sizes)
    prev_ends = np.append(-1, ends)[:-1]
    is_span_start = starts > prev_ends
    return (
        np.flatnonzero(is_span_start),
        np.cumsum(is_span_start) - 1,
        ends - np.maximum(starts, prev_ends),
    )


def _find_removable_spans(
    duplicates: pa.Array, min_words: int, stretch_words: int
) -> dict[int, list[tuple]]:
    """Map each row to its removable spans, as (start word, end word, id of the document retaining most of the span)."""
    *columns, source_doc_ids = duplicates.flatten().flatten()
    first_words, sizes, is_boilerplate = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    source_codes = source_doc_ids.dictionary_encode(
        null_encoding="encode"
    ).indices.to_numpy()
    # Pack the row index into the high bits and the word position into the low bits to process all rows at once.
    starts = (
        np.repeat(
            np.arange(len(duplicates)) << 32, duplicates.value_lengths().fill_null(0)
        )
        + first_words
    )
    order = np.lexsort((-sizes, starts))
    first_units, span_ids, added_words = _merge_adjacent_units(
        starts[order], sizes[order]
    )
    is_long = np.add.reduceat(added_words, first_units) >= max(min_words, stretch_words)
    is_passage = is_long | (np.maximum.reduceat(sizes[order], first_units) >= min_words)

    order = order[is_passage[span_ids] | is_boilerplate[order]]
    first_units, span_ids, added_words = _merge_adjacent_units(
        starts[order], sizes[order]
    )
    _, span_source_ids = np.unique(
        span_ids << 32 | source_codes[order], return_inverse=True
    )
    dominant_units = order[
        np.lexsort(
            (-np.bincount(span_source_ids, added_words)[span_source_ids], span_ids)
        )[first_units]
    ]
    spans_by_row = defaultdict(list)
    for start, size, dominant_unit in zip(
        starts[order[first_units]].tolist(),
        np.add.reduceat(added_words, first_units).tolist(),
        dominant_units,
    ):
        row, first_word = divmod(start, 1 << 32)
        spans_by_row[row].append(
            (first_word, first_word + size, source_doc_ids[dominant_unit].as_py())
        )
    return spans_by_row


def _cut(piece: pa.RecordBatch, min_words: int, stretch_words: int) -> dict:
    texts = piece["text"].to_pylist()
    removed = [[] for _ in range(len(piece))]
    spans_by_row = _find_removable_spans(piece["repeats"], min_words, stretch_words)
    rows = np.fromiter(spans_by_row, np.int64)
    words = _tokenize_words(piece["text"].take(rows))
    word_starts, text_starts = (
        byte_to_char_offsets(words.raw, offsets)
        for offsets in (words.starts, words.offsets)
    )
    for i, row in enumerate(rows):
        text = texts[row]
        word_offsets = np.append(
            word_starts[words.bounds[i] : words.bounds[i + 1]] - text_starts[i],
            len(text),
        )
        removed[row] = [
            (
                _find_unit_start(text, word_offsets, start),
                _find_unit_start(text, word_offsets, end),
                source_doc_id,
            )
            for start, end, source_doc_id in spans_by_row[row]
        ]
        boundaries = [
            0,
            *[boundary for span in removed[row] for boundary in span[:2]],
            len(text),
        ]
        texts[row] = "".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
    return {
        "doc_id": piece["row_key"].field("doc_id"),
        "text": texts,
        "removed": removed,
    }


def _find_unit_start(text: str, word_offsets: np.ndarray, word_index: int) -> int:
    """Return the offset of the unit starting at `word_index`: after the preceding newline, or else the preceding space."""
    if word_index in (0, len(word_offsets) - 1):
        return len(text) if word_index else 0
    search_range = int(word_offsets[word_index - 1]), int(word_offsets[word_index])
    return (
        text.rfind("\n", *search_range) + 1
        or text.rfind(" ", *search_range) + 1
        or search_range[1]
    )
