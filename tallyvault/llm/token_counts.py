"""Per-field or per-section token counts that sum to the document's total token count.

Encoding sections separately would change the tokens at every boundary. Instead, each document is encoded once, each
token is mapped to the span of code points its bytes overlap, and those spans are interval-joined with the sections.
A document's tokens and sections are in the same row, so the join runs within the task and needs no shuffle.

Texts are never truncated. Other columns may have any name, and empty input produces an empty result.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.tasks import map_chunks
from tallyvault.llm.tokenization import Tokenizer
from tallyvault.llm.words import byte_to_char_offsets, sizes_to_offsets, to_utf8_bytes

# Splits plain text into its first sentence and then one section per line, each including its trailing whitespace.
DEFAULT_SECTION_PATTERN = re.compile(
    r"(?P<lead>\A[^\n]*?[.!?]\s+)|(?P<paragraph>[^\n]+\n*)"
)

ATTRIBUTION_RULES = ("most", "first", "last")

_SECTIONS_DDL = "array<struct<name: string, start: long, end: long>>"
_SECTIONS_ARROW_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_COUNTS_DDL = "doc_id long, section int, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return `doc_id`, the `fields` concatenated as `text`, and their spans as `sections`. Nulls count as empty."""
    values = [sanitize_text(field) for field in fields]
    sections = []
    start = lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("sections"),
    )


def attribute_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | re.Pattern = DEFAULT_SECTION_PATTERN,
    rule: str = "most",
) -> DataFrame:
    """Count the tokens in each section of each row.

    `sections` is either an array of (name, start, end) in code points, end exclusive, or a regex whose matches are the
    sections, named after the matching group. A token that crosses a boundary is assigned to one overlapping section
    according to `rule`: the one with `most` of its code points (the earlier on a tie), the `first` or the `last`.

    Returns `doc_id`, `section` (its array index), `name`, `start`, `end`, `n_tokens`, `n_crossing` (how many of those
    tokens were assigned by the rule) and `doc_tokens`. Tokens outside all sections are counted in an extra row with a
    null `section`. A document without sections, such as a null or empty text, has only that row.

    Sections are clipped to the text, and an overlap belongs to the section that starts first. A section with null or
    inverted bounds is empty. Rows are not deduplicated, and ids are passed through unchanged.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    pattern = sections if isinstance(sections, re.Pattern) else None
    section_cols = [] if pattern else [sections.cast(_SECTIONS_DDL).alias("sections")]
    input_df = docs.select("doc_id", sanitize_text().alias("text"), *section_cols)
    return map_chunks(
        input_df,
        partial(_attribute_chunk, shared=tokenizer.shared, pattern=pattern, rule=rule),
        _COUNTS_DDL,
    )


def _attribute_chunk(
    piece: pa.RecordBatch, shared: Broadcast, pattern: re.Pattern | None, rule: str
) -> dict:
    """Count tokens per section in one chunk. Offsets index the concatenated texts, so one join covers all rows."""
    texts = piece["text"]
    ids = shared.value.encode(texts)
    byte_offsets = sizes_to_offsets(
        np.diff(shared.value.offsets)[ids.flatten().to_numpy()]
    )
    raw = b"".join(to_utf8_bytes(texts))
    token_starts = byte_to_char_offsets(raw, byte_offsets[:-1] + 1) - 1
    token_ends = byte_to_char_offsets(raw, byte_offsets[1:])

    section_lists = _find_sections(texts, pattern) if pattern else piece["sections"]
    sections_per_doc = section_lists.value_lengths().fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(piece)), sections_per_doc)
    names, starts, ends = section_lists.flatten().flatten()
    doc_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    order, starts, ends = _clip_section_overlaps(starts, ends, doc_indices, doc_offsets)
    counts, crossing_counts = _allocate_tokens(
        token_starts, token_ends, starts, ends, rule
    )

    doc_tokens = ids.value_lengths().to_numpy()
    unassigned_counts = doc_tokens - np.bincount(
        doc_indices, counts, len(piece)
    ).astype(np.int64)
    remainder_docs = np.flatnonzero((unassigned_counts > 0) | (sections_per_doc == 0))
    row_indices = np.concatenate([doc_indices, remainder_docs])

    def pad_with_nulls(values) -> pa.Array:
        values = pa.array(values)
        return pa.concat_arrays([values, pa.nulls(len(remainder_docs), values.type)])

    return {
        "doc_id": piece["doc_id"].take(row_indices),
        "section": pad_with_nulls(
            order - sizes_to_offsets(sections_per_doc)[doc_indices]
        ),
        "name": pad_with_nulls(names.take(order)),
        "start": pad_with_nulls(starts - doc_offsets[doc_indices]),
        "end": pad_with_nulls(ends - doc_offsets[doc_indices]),
        "n_tokens": np.concatenate([counts, unassigned_counts[remainder_docs]]),
        "n_crossing": np.concatenate([crossing_counts, np.zeros_like(remainder_docs)]),
        "doc_tokens": doc_tokens[row_indices],
    }


def _find_sections(texts: pa.Array, pattern: re.Pattern) -> pa.Array:
    sections = [
        [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]
        for text in texts.to_pylist()
    ]
    return pa.array(sections, _SECTIONS_ARROW_TYPE)


def _clip_section_overlaps(
    starts: pa.Array, ends: pa.Array, doc_indices: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the section sort order, by document and start, and the clipped chunk-relative bounds in that order."""
    has_bounds = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        np.clip(
            pc.if_else(has_bounds, bounds, 0).to_numpy(),
            0,
            np.diff(doc_offsets)[doc_indices],
        )
        + doc_offsets[doc_indices]
        for bounds in (starts, ends)
    )
    order = np.lexsort((starts, doc_indices))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return order, np.maximum(starts[order], np.append(0, ends)[:-1]), ends


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted tokens with sorted, disjoint sections. Return total and boundary-crossing counts per section."""
    first_overlapping = np.searchsorted(token_ends, starts, "right")
    first_contained = np.searchsorted(token_starts, starts)
    end_contained = np.searchsorted(token_ends, ends, "right")
    end_overlapping = np.searchsorted(token_starts, ends)
    # At most one token can cross a given boundary. A token that spans a whole section is counted at the section's start.
    crossed_at_start = np.flatnonzero(
        (starts < ends) & (first_overlapping < first_contained)
    )
    crossed_at_end = np.flatnonzero(
        (starts < ends) & (end_overlapping > np.maximum(end_contained, first_contained))
    )
    sections = np.concatenate([crossed_at_start, crossed_at_end])
    tokens = np.concatenate(
        [first_overlapping[crossed_at_start], end_overlapping[crossed_at_end] - 1]
    )
    overlaps = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
        token_starts[tokens], starts[sections]
    )
    sort_key = {"most": -overlaps, "first": sections, "last": -sections}[rule]
    order = np.lexsort((sections, sort_key, tokens))
    assigned_sections = sections[order][np.unique(tokens[order], return_index=True)[1]]
    crossing_counts = np.bincount(assigned_sections, minlength=len(starts))
    return (
        np.maximum(end_contained - first_contained, 0) + crossing_counts,
        crossing_counts,
    )
