"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), in built-in functions only.

A k-mer, a run of k symbols, is a closed syncmer if the least of its inner substrings of s symbols, by hash, is its
first or its last. That depends on the k-mer alone, so a passage gives the same anchors in whatever surrounds it, and
any shared passage of 2k - s - 1 symbols holds a shared anchor. Fingerprinting needs no shuffle.

A document's symbols are its syllables. They are fine enough for a few words or a script without spaces, and cost a
third as much as characters. The rule is the same for every text, however short or long.

A null or empty text has no anchors. One too short to have a syncmer is its own single anchor. If several inner
substrings tie for least, one at an edge is enough. Every row is treated on its own, whatever its id and other columns,
so repeated rows get equal results and an empty table gives none.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat_ws,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyvault.llm.documents import sanitize_text
from tallyvault.operators.skew import salted_join

# Latin consonants, then any one character, then Latin vowels.
SYLLABLE_PATTERN = r"(?s)[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]*.[aeiouAEIOU]*"


def words(text: Column) -> Column:
    return array_remove(split(text, r"\s+"), "")


def syllables(text: Column) -> Column:
    """White space plays no part. Outside the Latin alphabet, each character is a syllable."""
    return regexp_extract_all(
        regexp_replace(text, r"\s+", ""), lit(SYLLABLE_PATTERN), 0
    )


def characters(text: Column) -> Column:
    """Prose wants a long k-mer of these, such as k=20 and s=8."""
    return array_remove(split(text, ""), "")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once. Named in a lambda, it would be computed again for every element."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class SyncmerConfig:
    """The choice of anchors: k-mers of `k` symbols, judged by their substrings of `s` symbols."""

    k: int = 8
    s: int = 2
    symbols: Callable[[Column], Column] = words

    def __post_init__(self):
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be positive and less than k - 1")

    def anchors(self, text: Column) -> Column:
        """An array of the anchors' `position`, in symbols from 0, and 64-bit `hash`, in order of position."""

        def placed(position: Column, value: Column) -> Column:
            return struct(position.alias("position"), value.alias("hash"))

        return _bind_once(
            self.symbols(coalesce(text, lit(""))),
            lambda symbols: self._closed_or_whole(symbols, placed),
        )

    def fingerprint(self, text: Column) -> Column:
        """The distinct anchors in order of first appearance, each as 32 bits, which is ample between two texts."""

        def shortened(_: Column, value: Column) -> Column:
            return shiftright(value, 32).cast("int")

        symbols = self.symbols(coalesce(text, lit("")))
        return array_distinct(
            _bind_once(symbols, lambda own: self._closed_or_whole(own, shortened))
        )

    def _closed_or_whole(
        self, symbols: Column, make: Callable[[Column, Column], Column]
    ) -> Column:
        whole = F.filter(
            array(make(lit(0), xxhash64(symbols))), lambda _: size(symbols) > 0
        )
        return _bind_once(
            self._closed(symbols, make),
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(whole),
        )

    def _closed(
        self, symbols: Column, make: Callable[[Column, Column], Column]
    ) -> Column:
        last = self.k - self.s

        def of_substrings(inner: Column) -> Column:
            def if_closed(edge: Column, start: Column) -> Column:
                return when(
                    reduce(
                        operator.and_,
                        [edge <= inner[start + step] for step in range(1, last)],
                    ),
                    start,
                )

            def anchor(start: Column) -> Column:
                return make(
                    start,
                    xxhash64(
                        *[
                            inner[start + step]
                            for step in [*range(0, last, self.s), last]
                        ]
                    ),
                )

            count = size(inner) - last
            edges = zip_with(
                F.slice(inner, 1, count),
                F.slice(inner, last + 1, count),
                lambda a, b: least(a, b),
            )
            return transform(array_compact(transform(edges, if_closed)), anchor)

        inner = transform(
            sequence(lit(0), size(symbols) - self.s),
            lambda start: xxhash64(*[symbols[start + step] for step in range(self.s)]),
        )
        return when(size(symbols) >= self.k, _bind_once(inner, of_substrings))


DOCUMENT_SYNCMERS = SyncmerConfig(k=4, s=1, symbols=syllables)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two fingerprints. Two empty ones are alike."""

    def of_shared(shared: Column) -> Column:
        return coalesce(try_divide(shared, size(left) + size(right) - shared), lit(1.0))

    return _bind_once(size(array_intersect(left, right)), of_shared)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as its comma-separated values."""
    return concat_ws(",", fingerprint.cast("array<string>"))


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerConfig = DOCUMENT_SYNCMERS
) -> DataFrame:
    """`doc_id` and `fingerprint` of every row."""
    return docs.select(
        "doc_id", syncmers.fingerprint(sanitize_text()).alias("fingerprint")
    )


def align_documents(
    docs: DataFrame, pairs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Where the two documents of each of the `pairs` (`doc_id`, `other_id`) agree.

    Shared anchors at the same `shift`, the other's position minus this one's, make one row with their number
    `n_anchors` and the symbols from `start` to `end` that they span here. An anchor that a document repeats counts
    at its first position. Pairs with nothing in common or with a null id give no row.
    """
    anchors = (
        docs.select("doc_id", inline_outer(syncmers.anchors(sanitize_text())))
        .groupBy("doc_id", "hash")
        .agg(F.min("position").alias("position"))
    )
    wanted = pairs.select("doc_id", "other_id").distinct()
    own = salted_join(wanted, anchors, "doc_id")
    others = salted_join(
        wanted, anchors.toDF("other_id", "hash", "other_position"), "other_id"
    )
    return (
        own.join(others, ["doc_id", "other_id", "hash"])
        .groupBy(
            "doc_id",
            "other_id",
            (col("other_position") - col("position")).alias("shift"),
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("start"),
            (F.max("position") + syncmers.k).alias("end"),
        )
    )
