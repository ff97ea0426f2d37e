"""Backtracking byte-level BPE, which produces the same tokens as the merge rules without applying any merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes yields the same two tokens. The encoder takes the longest Aho-Corasick match at the current position,
tries shorter matches until one is compatible with the previous token, and backtracks if none is.
Dead-end positions are never revisited, so encoding takes linear time even for an arbitrarily long word.
"""

import json
import math
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from tallyvault.llm.words import sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache limits per Python worker: number of words, length of a cached word, and number of token pairs.
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64
PAIR_CACHE_SIZE = 500_000

_MAX_UNICODE_CHAR = chr(sys.maxunicode)


def _build_byte_decoder() -> dict[int, int]:
    """Map code points in tokenizer files to bytes. Printable Latin-1 bytes are unchanged; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, start=256))


@cache
def _get_unsupported_alphanumerics() -> str:
    """Return the letters and digits that `tokenizers` treats as symbols because its Unicode tables predate them."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    candidates = [
        char
        for char in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(char) == "Cn"
    ]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return "".join(
        char
        for char in candidates
        if len(pre_tokenizer.pre_tokenize_str(f"{char}#")) == 1
    )


class _BoundedCache(dict):
    """A memoization cache for `compute` that is cleared on a miss once it holds `max_size` entries."""

    def __init__(self, compute, max_size: int, should_cache):
        self._compute = compute
        self._limit = max_size
        self._is_worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._limit:
            self.clear()
        if self._is_worth_keeping(key):
            self[key] = value
        return value


class Vocabulary:
    """A byte-level BPE tokenizer defined by the bytes of each ID, `merges` in priority order, and `special` tokens.

    During pre-tokenization, characters in `as_symbols` are treated as neither letters nor digits.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special: Mapping[str, int],
        as_symbols: str,
    ):
        self.tokens = tokens
        self.merges = merges
        self.special = special
        self.as_symbols = as_symbols

    def __reduce__(self):
        """Exclude lookup tables and caches from pickling; each worker rebuilds them lazily."""
        return Vocabulary, (self.tokens, self.merges, self.special, self.as_symbols)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizer.json` file, defaulting to the 50k byte-level tokenizer in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("type") != "ByteLevel",
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *[
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ],
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        byte_decoder = _build_byte_decoder()
        special = {token["content"]: token["id"] for token in added_tokens}
        by_id = {
            ids[token]: token.translate(byte_decoder).encode("latin-1")
            for token in ids.keys() - special.keys()
        }
        by_id |= {token_id: content.encode() for content, token_id in special.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]
        return cls(
            tokens,
            [(ids[left], ids[right]) for left, right in pairs],
            special,
            _get_unsupported_alphanumerics(),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each token in the concatenated token bytes, followed by the total length."""
        return sizes_to_offsets([len(token) for token in self.tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special token strings map to their special token IDs."""
        encoded = [self._encoder.encode(text or "") for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(packed) for packed in encoded]) // ids.itemsize, ids
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text. Unknown IDs are skipped, and invalid UTF-8 becomes replacement characters."""
        ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        output_offsets = sizes_to_offsets(sizes)
        byte_indices = np.repeat(starts - output_offsets[:-1], sizes) + np.arange(
            output_offsets[-1]
        )
        return self._bytes[byte_indices].tobytes().decode(errors="replace")

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.tokens), np.uint8)

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(self)


class _Encoder:
    """Encodes text using a vocabulary's automaton and lookup tables. IDs are returned as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        # Maps each reachable token to the (rank, left token, right token) of the merge that produces it.
        self._origins = {ids[bytes([byte])]: (-1, None, None) for byte in range(256)}
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self._halves_meet(left, right)
            ):
                self._origins.setdefault(
                    ids[tokens[left] + tokens[right]], (rank, left, right)
                )

        self._sizes = [len(token) for token in tokens]
        self._next_shorter: list[int | None] = [None] * len(tokens)
        self._automaton = ahocorasick.Automaton()
        for token_id in self._origins:
            token = tokens[token_id]
            prefixes = (ids.get(token[:size]) for size in range(len(token) - 1, 0, -1))
            self._next_shorter[token_id] = next(
                (prefix for prefix in prefixes if prefix in self._origins), None
            )
            self._automaton.add_word(
                token.decode("latin-1"), (token_id, len(token) - 1)
            )
        self._automaton.make_automaton()

        self._verdicts = array("q", [-1]) * PAIR_CACHE_SIZE
        self._words = _BoundedCache(
            self._encode_word,
            WORD_CACHE_SIZE,
            lambda word: len(word) <= MAX_CACHED_WORD_LENGTH,
        )
        self._find_words = regex.compile(SPLIT_PATTERN).findall
        self._to_symbol = dict.fromkeys(map(ord, vocabulary.as_symbols), "#")
        self._may_have_such = re.compile(
            f"[{min(vocabulary.as_symbols, default=_MAX_UNICODE_CHAR)}-{_MAX_UNICODE_CHAR}]"
        ).search
        self._special = {
            content: array("i", [token_id]).tobytes()
            for content, token_id in vocabulary.special.items()
        }
        special_patterns = sorted(
            map(regex.escape, self._special), key=len, reverse=True
        )
        self._split_at_special = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

    def encode(self, text: str) -> bytes:
        return b"".join(
            (
                self._special[part]
                if index % 2
                else b"".join(map(self._words.__getitem__, self._split(part)))
            )
            for index, part in enumerate(self._split_at_special(text))
        )

    def _split(self, text: str) -> list[str]:
        if (
            not self._may_have_such(text)
            or (masked := text.translate(self._to_symbol)) == text
        ):
            return self._find_words(text, concurrent=False)
        boundaries = accumulate(map(len, self._find_words(masked)), initial=0)
        return [text[start:end] for start, end in pairwise(boundaries)]

    def _compatible(self, left: int, right: int) -> bool:
        """Check pair compatibility via a direct-mapped cache. Each 8-byte slot holds a pair ID and a result bit."""
        pair_id = left * len(self._sizes) + right
        entry = self._verdicts[pair_id % PAIR_CACHE_SIZE]
        if entry >> 1 != pair_id:
            entry = pair_id << 1 | (
                (left, right) not in self._ranks and self._halves_meet(left, right)
            )
            self._verdicts[pair_id % PAIR_CACHE_SIZE] = entry
        return entry & 1 == 1

    def _halves_meet(self, left: int, right: int) -> bool:
        """Return whether BPE on the concatenated bytes builds both tokens before any merge crosses their boundary.

        Undo the merges that produced the tokens, latest first. After each step, the pair spanning the boundary would
        have been merged instead if it has higher priority than the undone merge. Ties go to the leftmost pair.
        """
        while True:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
            if self._ranks.get((left, right), math.inf) < rank_limit:
                return False

    def _encode_word(self, word: str) -> bytes:
        raw = word.encode().decode("latin-1")
        sizes = self._sizes
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [None] * (len(raw) + 1)
        for end_index, (token, start_delta) in self._automaton.iter(raw):
            longest_match[end_index - start_delta] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(raw):
            if token is None:
                dead_ends.add(position)
                position -= sizes[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif position + sizes[token] not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position += sizes[token]
                token = longest_match[position]
            else:
                token = next_shorter[token]
        return array("i", tokens).tobytes()
