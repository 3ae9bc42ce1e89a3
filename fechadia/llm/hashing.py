"""Vectorized 64-bit hashing of the words, lines and shingles in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(value in members for value in range(256))


BLANK = byte_class(b" \t\n\v\f\r")
LINE_BREAK = byte_class(b"\n")
NOT_ALPHANUMERIC = byte_class(
    bytes(value for value in range(128) if not chr(value).isalnum())
)
UTF8_START_BYTE = byte_class(bytes(value for value in range(256) if value >> 6 != 2))


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """A batch of newline-terminated texts in one UTF-8 buffer. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*encoded, b""])
        self.data = joined.lower() if lower_ascii else joined
        self.offsets = counts_to_offsets([len(text) + 1 for text in encoded])

    def marks(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count each text's bytes in the given byte class, excluding the terminating newline."""
        return (
            np.add.reduceat(self.marks(class_table), self.offsets[:-1])
            - class_table[ord("\n")]
        )

    def split(self, separators: bytes) -> Spans:
        """Return the byte spans between ``separators``, which must include the newline."""
        edges = np.flatnonzero(np.diff(self.marks(separators), prepend=True))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty byte range in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_extra_blocks)
        byte_offsets = 8 * (positions_within_groups(n_extra_blocks) + 1)
        block_lengths = np.minimum(lengths[span_ids] - byte_offsets, 8)
        blocks = (
            uint64_view[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        np.add.at(
            hashes, span_ids, mix64(blocks + byte_offsets.view(np.uint64) * _STEP)
        )
        return mix64(hashes + lengths.view(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group sizes."""
    return concat_ranges(np.zeros(len(counts), np.int64), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    if not len(values):
        return np.zeros(0, np.int64)
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.diff(boundaries, prepend=0, append=len(values))


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words at each position, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(width - 1, np.uint64)])
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes * _STEP + padded[shift : shift + len(word_hashes)]
    return mix64(hashes)


def hash_with_group_id(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Combine each hash with its group id, so equal hashes only match within a group."""
    return hashes + group_ids.view(np.uint64) * _STEP


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as signed hashes, with per-text offsets.

    Words are split on whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words; a text without words yields none.
    """
    batch = TextBatch(texts, lower_ascii=True)
    words = batch.split(BLANK)
    n_words = np.diff(words.bounds)
    # Zero padding between texts completes the single window of a short text.
    text_starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded[concat_ranges(text_starts, n_words)] = batch.hashes(words.starts, words.ends)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes(padded, width)[concat_ranges(text_starts, n_windows)].view(
        np.int64
    )

    offsets = counts_to_offsets(n_windows)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
