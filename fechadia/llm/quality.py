"""Quality filtering by outlier detection on text statistics, per language and source.

Two fixed rules reject obviously low-quality documents. The rest are scored against a robust
estimate of the statistics' joint distribution instead of per-statistic thresholds. The estimate
stays reliable even when 20% of a source is low quality.
"""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import MetricArrays, compute_text_metrics
from fechadia.llm.hashing import (
    BLANK,
    UTF8_START_BYTE,
    LINE_BREAK,
    Spans,
    TextBatch,
    byte_class,
    hash_with_group_id,
    offsets_to_group_ids,
    window_hashes,
)
from fechadia.llm.robust import chi_square_quantile, robust_distances
from fechadia.llm.text import select_document_columns
from fechadia.storage.workspace import materialize_as_parquet

_COUNTED_CHARACTERS = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(ascii_uppercase.encode()),
    "n_non_letters": byte_class((digits + punctuation).encode()),
}
_STATISTICS = [
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_dup_lines",
    "n_repeat_words",
    "n_different_words",
]
_WINDOW_WORDS = 5
# Word count at which sampling noise in the statistics equals the true variation between documents.
_NOISY_WORDS = 200


def text_statistics(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``doc_id``, ``extra_columns`` and full-text counts for each row (all 0 for null text).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a word 5-gram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in _STATISTICS)
    return compute_text_metrics(
        select_document_columns(documents, *extra_columns),
        _compute_batch_statistics,
        schema,
    )


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    false_positive_rate: float = 1e-9,
) -> DataFrame:
    """Return ``text_statistics`` for each row, plus ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words (as null or empty text
    does) or more than ``max_repeat_percent`` of its words are repeated. The rest are kept unless
    their squared distance exceeds the chi-square cutoff for ``false_positive_rate``. The cutoff
    assumes normality; real statistics have heavier tails, hence the low default.

    A null ``lang`` or ``source`` forms its own group. Duplicates count once when fitting, but every
    row is evaluated. Text is never truncated or penalized for being long. Other columns are
    ignored, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    features = _transformed_statistics()
    stats = materialize_as_parquet(
        text_statistics(documents, "lang", "source"), "statistics"
    ).withColumns(
        {
            "base_failed": (n_words < min_words) | is_repetitive,
            "point": F.array(*features),
            "weight": (n_words + 1) / (n_words + _NOISY_WORDS),
        }
    )
    passes_base_rules = ~F.col("base_failed")
    scored = robust_distances(
        stats, ["lang", "source"], len(features), fitted=passes_base_rules
    )
    is_inlier = F.col("distance") <= chi_square_quantile(
        1 - false_positive_rate, len(features)
    )
    return scored.withColumn("kept", passes_base_rules & is_inlier).drop(
        "point", "weight"
    )


def _transformed_statistics() -> list[Column]:
    """Return ratios transformed to be roughly normal, scaled so one unit is a negligible difference."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1))))

    return [
        (F.log1p("word_chars") - F.log1p("n_words")) / 0.02,
        F.log1p("n_different_words") / F.log(F.col("n_words") + 2) / 0.02,
        arcsine_sqrt_ratio("n_capitals", "word_chars") / 0.02,
        arcsine_sqrt_ratio("n_non_letters", "word_chars") / 0.02,
        arcsine_sqrt_ratio("n_symbols", "word_chars") / 0.01,
        arcsine_sqrt_ratio("n_repeat_words", "n_words") / 0.15,
    ]


def _compute_batch_statistics(texts: pa.Array) -> MetricArrays:
    batch = TextBatch(texts)
    words = batch.split(BLANK)
    group_ids = offsets_to_group_ids(words.bounds)
    hashes = batch.hashes(words.starts, words.ends)

    def count_per_text(selected_group_ids: np.ndarray) -> np.ndarray:
        return np.bincount(selected_group_ids, minlength=len(texts))

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": batch.count(UTF8_START_BYTE) - batch.count(BLANK),
        **{
            name: batch.count(char_class)
            for name, char_class in _COUNTED_CHARACTERS.items()
        },
        "n_dup_lines": count_per_text(_duplicate_line_group_ids(batch, words)),
        "n_repeat_words": count_per_text(
            group_ids[_repeated_window_mask(hashes, group_ids)]
        ),
        "n_different_words": count_per_text(
            group_ids[~_duplicate_mask(hashes, group_ids)]
        ),
    }


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Index(hash_with_group_id(hashes, group_ids)).duplicated()


def _duplicate_line_group_ids(batch: TextBatch, words: Spans) -> np.ndarray:
    starts, ends, bounds = batch.split(LINE_BREAK)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    group_ids = offsets_to_group_ids(bounds)[has_words]
    return group_ids[
        _duplicate_mask(batch.hashes(starts[has_words], ends[has_words]), group_ids)
    ]


def _repeated_window_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    end_group_ids = group_ids[_WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids)
    window_keys = hash_with_group_id(
        window_hashes(hashes, _WINDOW_WORDS)[starts], group_ids[starts]
    )
    repeated_starts = starts[pd.Index(window_keys).duplicated(keep=False)]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
