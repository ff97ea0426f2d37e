"""Detect licence notices with a positional index of their rarest words, using only built-in Spark functions.

1. Compute the inverse document frequency (IDF) of each template word over the corpus.
2. Index the highest-IDF words in each template's first key phrase, with their offsets in the template.
3. Each occurrence of an indexed word in a document votes for the template start position it implies. A position that
   gets a vote from every one of a template's postings is a candidate.
4. Verify that the candidate's context window contains every key phrase: the first at its exact offset, the others
   within a tolerance.

Only the votes are shuffled, and they are as rare as the indexed words. The broadcast tables have a few rows per
template. The rest of the corpus affects the scores of a document's notices, but not which notices are detected.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    forall,
    from_json,
    greatest,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallyvault.llm.documents import select_keyed_texts
from tallyvault.llm.license_templates import TEMPLATES, LicenseTemplate

# Every ASCII character other than a digit or lowercase letter is a word separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum postings per template, and maximum ratio of an indexed word's document frequency to that of the rarest one.
INDEXED_WORDS, TIMES_COMMONER = 3, 16

# Maximum distance, in words, between any key phrase after the first and its expected position.
POSITION_TOLERANCE = 8

# Fixed summary score for a base phrase, which on its own may be a false positive (e.g. "sent cc by mail").
BASE_SCORE = 0.5

_POSTING_DDL = "word: string, template: int, offset: int, extent: int, vote: int"
_TEMPLATE_DDL = """
    template: int, label: string, is_base: boolean, all_votes: int,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>,
    weights: array<struct<word: string, idf: double>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words` and the detected `notices`, sorted by position, for each document.

    Each notice has the zero-based word `position` of its first key phrase, its template's `label` and `is_base`, and a
    `score`: the IDF-weighted fraction of the template's words found in the context window. Notices may overlap, and
    tied templates are all reported. A null or empty text has no words and no notices. Rows with the same id and text
    are deduplicated into one result; ids may be null. Texts are searched in full regardless of length, other columns
    are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    tokenized_docs = select_keyed_texts(docs).select(
        "row_key", _words(col("text")).alias("words")
    )
    parsed_templates = [_parse_template(template.notice) for template in templates]
    idf_by_word = _compute_idf(
        tokenized_docs,
        sorted({word for words, _ in parsed_templates for word in words}),
    )
    postings, definitions = _build_template_index(
        spark, templates, parsed_templates, idf_by_word
    )

    # Always keep the first word's row so that documents without votes still appear in the output.
    votes = (
        tokenized_docs.select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(postings), "word", "left")
        .filter(col("template").isNotNull() | (zeroifnull("place") == 0))
        .withColumn("start", col("place") - col("offset"))
        .withColumn("skipped", greatest(col("start") - POSITION_TOLERANCE, lit(0)))
    )
    context_words = F.slice(
        "words",
        col("skipped") + 1,
        col("start") + col("extent") + POSITION_TOLERANCE - col("skipped"),
    )
    candidates = (
        votes.withColumns({"n_words": size("words"), "around": context_words})
        .groupBy("row_key", "n_words", "template", "start", "skipped")
        .agg(bit_or("vote").alias("votes"), first("around").alias("around"))
        .join(broadcast(definitions), "template", "left")
    )
    position = (col("start") + col("phrases")[0]["offset"]).cast("long")
    notice = struct(
        position.alias("position"),
        "label",
        "is_base",
        _weighted_coverage().alias("score"),
    )
    is_verified = (col("votes") == col("all_votes")) & forall("phrases", _has_phrase)
    return (
        candidates.groupBy("row_key", "n_words")
        .agg(sort_array(collect_list(when(is_verified, notice))).alias("notices"))
        .select("row_key.doc_id", col("n_words").cast("long"), "notices")
    )


def summarise_scan(scan_results: DataFrame) -> DataFrame:
    """Flatten scan results into the base phrases' count, position range and labels, all labels, and the top score."""
    notices = col("notices")
    base_notices = F.filter(notices, lambda notice: notice["is_base"])
    scores = transform(
        notices,
        lambda notice: when(notice["is_base"], BASE_SCORE).otherwise(notice["score"]),
    )

    def concat_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return scan_results.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["position"]).alias("first_word"),
        array_max(base_notices["position"]).alias("last_word"),
        concat_labels(base_notices["label"]).alias("base_labels"),
        concat_labels(notices["label"]).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
    )


def _words(text: Column) -> Column:
    return array_remove(
        split(
            translate(text, string.ascii_uppercase, string.ascii_lowercase),
            SEPARATOR_PATTERN,
        ),
        "",
    )


def _parse_template(notice: str) -> tuple[list[str], list[range]]:
    """Return a template's words and the index range of each key phrase."""
    words, phrases = [], []
    for i, segment in enumerate(re.split("[{}]", notice.encode().lower().decode())):
        start = len(words)
        words += filter(None, re.split(SEPARATOR_PATTERN, segment))
        if i % 2:
            phrases.append(range(start, len(words)))
    if not phrases or not all(phrases):
        raise ValueError(f"a template needs key phrases with words in them: {notice!r}")
    return words, phrases


def _compute_idf(tokenized_docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Return the IDF of each vocabulary word. An empty-string sentinel added to every document gives the total."""
    vocab_words = array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    doc_freqs = dict(
        tokenized_docs.select(explode(array_append(vocab_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    parsed_templates: list[tuple],
    idf_by_word: Mapping[str, float],
) -> tuple[DataFrame, DataFrame]:
    """Build the postings, each with its own `vote` bit, and the template definitions used to verify candidates."""
    postings, definitions = [], []
    for template_id, (template, (words, phrases)) in enumerate(
        zip(templates, parsed_templates)
    ):
        indexed_offsets = sorted(
            phrases[0], key=lambda offset: -idf_by_word[words[offset]]
        )[:INDEXED_WORDS]
        min_idf = idf_by_word[words[indexed_offsets[0]]] - math.log(TIMES_COMMONER)
        indexed_offsets = [
            offset
            for offset in indexed_offsets
            if idf_by_word[words[offset]] >= min_idf
        ]
        postings += [
            {
                "word": words[offset],
                "template": template_id,
                "offset": offset,
                "extent": len(words),
                "vote": 1 << bit,
            }
            for bit, offset in enumerate(indexed_offsets)
        ]
        key_phrases = [
            {
                "offset": span.start,
                "slack": POSITION_TOLERANCE if phrase_index else 0,
                "words": words[span.start : span.stop],
            }
            for phrase_index, span in enumerate(phrases)
        ]
        weights = [
            {"word": word, "idf": idf_by_word[word]} for word in sorted(set(words))
        ]
        match_criteria = {
            "all_votes": (1 << len(indexed_offsets)) - 1,
            "phrases": key_phrases,
            "weights": weights,
        }
        definitions.append(
            {
                "template": template_id,
                "label": template.label,
                "is_base": template.is_base,
                **match_criteria,
            }
        )
    return _literal_table(spark, postings, _POSTING_DDL), _literal_table(
        spark, definitions, _TEMPLATE_DDL
    )


def _literal_table(spark: SparkSession, records: list[dict], fields: str) -> DataFrame:
    """Embed a small table in the query plan as a literal, so reading it starts no Python workers on the executors."""
    rows = from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _has_phrase(phrase: Column) -> Column:
    expected_start = col("start") - col("skipped") + phrase["offset"]
    search_start = greatest(expected_start - phrase["slack"], lit(0))
    search_end = greatest(
        expected_start + size(phrase["words"]) + phrase["slack"], search_start
    )

    def concat_padded(words: Column) -> Column:
        return concat_ws(" ", lit(""), words, lit(""))

    return concat_padded(
        F.slice("around", search_start + 1, search_end - search_start)
    ).contains(concat_padded(phrase["words"]))


def _weighted_coverage() -> Column:
    def sum_idf(weights: Column) -> Column:
        return aggregate(weights["idf"], lit(0.0), lambda acc, idf: acc + idf)

    matched_weights = F.filter(
        "weights", lambda weight: array_contains("around", weight["word"])
    )
    return sum_idf(matched_weights) / sum_idf(col("weights"))
