"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map word separators to a space.
_WHITESPACE_TRANSLATION = bytes(
    SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# UTF-8 prefix and byte length of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))

# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of `size` consecutive words. The result is empty if there are fewer than `size` words."""
    count = max(len(word_hashes) - size + 1, 0) if size else 0
    hashes = word_hashes[:count]
    for offset in range(1, size):
        hashes = hashes * _GOLDEN + word_hashes[offset : offset + count]
    return mix64(hashes)


def sequence_hashes(word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Split `word_hashes` at the indices `starts`, which must ascend from 0, and hash each resulting sequence."""
    positions = np.arange(len(word_hashes)) - np.repeat(
        starts, np.diff(starts, append=len(word_hashes))
    )
    return np.add.reduceat(
        mix64(word_hashes + positions.astype(np.uint64) * _GOLDEN), starts
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def byte_to_char_offsets(utf8_bytes: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Return the number of code points in `utf8_bytes` that start before each byte offset."""
    continuations = np.flatnonzero(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


class TokenizedTexts:
    """Word spans for a batch of `texts`, which are concatenated in `raw`, each terminated by a newline.

    Text i starts at byte `offsets[i]` and contains words `bounds[i]` to `bounds[i + 1]`. Word j is
    `raw[starts[j]:ends[j]]`. Words are split on ASCII whitespace and compared ignoring ASCII case. If `loose` is
    set, they are also split on punctuation, and non-ASCII case is ignored too.
    """

    def __init__(self, texts: pa.Array, loose: bool = False):
        encoded_texts = to_utf8_bytes(pc.utf8_lower(texts) if loose else texts)
        self.raw = b"\n".join([*encoded_texts, b""])
        self.offsets = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        normalized = bytearray(
            self.raw.translate(
                _PUNCTUATION_TRANSLATION if loose else _WHITESPACE_TRANSLATION
            )
            + b" " * 8
        )
        self._folded = np.frombuffer(normalized, np.uint8)
        if loose:
            self._blank_wide_punctuation()
        boundaries = np.flatnonzero(np.diff(self._folded != SPACE, prepend=False))
        self.set_spans(boundaries[0::2].copy(), boundaries[1::2].copy())

    def set_spans(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Set the word spans within `raw`. Must be called before `hashes` is first accessed, as it is cached."""
        self.starts, self.ends, self.bounds = (
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._folded[self.starts[index] : self.ends[index]]
            )
        return hashes

    def by_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.hashes, self.bounds[1:-1])

    def _blank_wide_punctuation(self) -> None:
        for prefix, size in _MULTIBYTE_PUNCTUATION:
            positions = np.flatnonzero(self._folded == prefix[0])
            for offset, byte in enumerate(prefix[1:], start=1):
                positions = positions[self._folded[positions + offset] == byte]
            self._folded[positions[:, None] + np.arange(size)] = SPACE
