"""Per-section token counts, computed by tokenizing each full document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to what a model sees. Instead, each token's character span is matched against the section ranges.
"""

import base64
from collections.abc import Iterator
from enum import Enum
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import split_batches
from fechadia.llm.hashing import (
    UTF8_START_BYTE,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from fechadia.llm.text import select_document_columns, null_to_empty

# Pre-tokenization pattern for GPT-2 style byte-level BPE.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SECTIONS_TYPE = "array<struct<section: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section string, start long, end long, n_tokens long, n_crossing long,"
    " document_tokens long"
)


class BoundaryPolicy(Enum):
    """How to assign a token that crosses a section boundary."""

    FIRST = "with its first character"
    LAST = "with its last character"
    LARGEST = "with its longest part, and of equally long ones with the first"


def count_tokens_by_section(
    documents: DataFrame,
    sections: Column,
    ranks_file: str,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
    split_pattern: str = BYTE_LEVEL_SPLIT,
) -> DataFrame:
    """Count tokens per document and section using the byte-level BPE vocabulary in ``ranks_file``.

    ``sections`` is an array of (name, start, end) with zero-based, end-exclusive character offsets.
    Returns ``doc_id``, ``section``, ``start``, ``end``, ``n_tokens``, ``n_crossing`` (how many of
    those tokens cross a boundary and were assigned by ``policy``) and ``document_tokens``. Section
    counts sum to ``document_tokens`` when the sections cover the text without gaps or overlaps.

    Sections may overlap or leave gaps. Offsets are clipped to the text, and a null offset defaults
    to the start or end of the text. A document without sections is treated as one unnamed section.
    Null text is treated as empty, and duplicate rows are counted separately. Texts are never
    truncated, other columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    vocabulary = Path(ranks_file).read_bytes()

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _SpanEncoder(vocabulary, split_pattern)
        for chunk in split_batches(batches):
            yield _count_sections(chunk, encoder, policy)

    typed_sections = sections.cast(_SECTIONS_TYPE)
    sections_or_default = F.when(F.size(typed_sections) > 0, typed_sections).otherwise(
        F.array(F.lit(None)).cast(_SECTIONS_TYPE)
    )
    return select_document_columns(
        documents, sections_or_default.alias("sections")
    ).mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)


def article_sections(text: str = "text") -> Column:
    """Build sections ``opening`` (first sentence), ``lead`` (rest of first line) and ``body``."""
    full_text = null_to_empty(text)
    first_line = F.substring_index(full_text, "\n", 1)
    lead_end = F.least(F.length(first_line) + 1, F.length(full_text))
    first_sentence = F.regexp_extract(first_line, r"(?s)^.*?[.!?] ", 0)
    opening_end = F.when(first_sentence == "", lead_end).otherwise(
        F.length(first_sentence)
    )
    boundaries = [F.lit(0), opening_end, lead_end, F.length(full_text)]
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("section"), start.alias("start"), end.alias("end")
            )
            for name, start, end in zip(
                ("opening", "lead", "body"), boundaries, boundaries[1:]
            )
        ]
    )


class _SpanEncoder:
    """Derives token spans from token lengths, since byte-level tokens cover the text exactly."""

    def __init__(self, vocabulary: bytes, split_pattern: str) -> None:
        lines = map(bytes.split, vocabulary.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._split_pattern = split_pattern
        self._encoding = self._with_pattern(split_pattern)
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character offsets in the concatenated texts."""
        ids = np.concatenate([self._ids(text) for text in texts])
        byte_offsets = counts_to_offsets(self._token_bytes[ids])
        is_char_start = np.frombuffer(
            "".join(texts).encode().translate(UTF8_START_BYTE), bool
        )
        byte_to_char = np.cumsum(is_char_start) - 1
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex overflows its stack on a million consecutive whitespace characters.
            no_split_encoding = self._with_pattern("(?s).+")
            parts = regex.findall(self._split_pattern, text)
            return np.concatenate(
                [no_split_encoding.encode_ordinary(part) for part in parts]
            )

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _count_sections(
    batch: pa.RecordBatch, encoder: _SpanEncoder, policy: BoundaryPolicy
) -> pa.RecordBatch:
    texts = batch["text"].fill_null("").to_pylist()
    text_offsets = counts_to_offsets([len(text) for text in texts])
    doc_indices = batch["sections"].value_parent_indices().to_numpy()
    names, starts, ends = batch["sections"].flatten().flatten()
    lengths = np.diff(text_offsets)[doc_indices]
    base_offsets = text_offsets[doc_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, lengths)
    ends = np.clip(ends.fill_null(text_offsets[-1]).to_numpy(), starts, lengths)

    first_chars, last_chars = encoder.spans(texts)
    boundaries = np.unique(
        np.concatenate([text_offsets, starts + base_offsets, ends + base_offsets])
    )
    anchors, crossing_indices = _anchors(first_chars, last_chars, boundaries, policy)

    def count_per_section(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, ends + base_offsets) - np.searchsorted(
            positions, starts + base_offsets
        )

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section": names,
            "start": starts,
            "end": ends,
            "n_tokens": count_per_section(anchors),
            "n_crossing": count_per_section(anchors[crossing_indices]),
            "document_tokens": np.diff(np.searchsorted(first_chars, text_offsets))[
                doc_indices
            ],
        }
    )


def _anchors(
    first_chars: np.ndarray,
    last_chars: np.ndarray,
    boundaries: np.ndarray,
    policy: BoundaryPolicy,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's anchor and the indices of tokens that cross a boundary.

    The anchor is the character offset used to assign the token to a section.
    """
    first_interval = np.searchsorted(boundaries, first_chars, "right") - 1
    crossing_indices = np.flatnonzero(boundaries[first_interval + 1] <= last_chars)
    if policy is not BoundaryPolicy.LARGEST:
        return (
            first_chars if policy is BoundaryPolicy.FIRST else last_chars
        ), crossing_indices

    n_intervals = (
        np.searchsorted(boundaries, last_chars[crossing_indices], "right")
        - first_interval[crossing_indices]
    )
    intervals = concat_ranges(first_interval[crossing_indices], n_intervals)
    interval_offsets = counts_to_offsets(n_intervals)
    token_indices = crossing_indices[offsets_to_group_ids(interval_offsets)]
    overlap_starts = np.maximum(boundaries[intervals], first_chars[token_indices])
    overlap_lengths = (
        np.minimum(boundaries[intervals + 1], last_chars[token_indices] + 1)
        - overlap_starts
    )
    anchors = first_chars.copy()
    anchors[crossing_indices] = overlap_starts[
        np.lexsort((-overlap_lengths, token_indices))[interval_offsets[:-1]]
    ]
    return anchors, crossing_indices
