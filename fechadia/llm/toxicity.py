"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log-odds of occurring in a toxic versus a clean document, smoothed by a
Dirichlet prior (Monroe et al., "Fightin' Words", 2008). A single pass finds all maximal-scoring
segments, so an insult isn't diluted by a long text. An extreme value distribution fitted on clean
documents then corrects for the scores expected by chance in a text of that length.

Scores depend only on the text. Null or empty text has no passages and gets the lowest score. Every
row is scored, including duplicates and rows with a null id. Texts are never truncated, extra
columns are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import MetricArrays, split_batches, compute_text_metrics
from fechadia.llm.hashing import (
    NOT_ALPHANUMERIC,
    TextBatch,
    hash_with_group_id,
    offsets_to_group_ids,
)
from fechadia.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    fit_extreme_values,
    find_maximal_segments,
)
from fechadia.llm.text import select_document_columns
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import materialize_as_parquet

# Words are also matched by stem (a fixed-length prefix) to cover forms not seen in training.
_STEM_BYTES = 6
# Terms are hashed into 2^24 buckets, which bounds the model size without dropping any word.
_TERM_BITS = 24
# Pseudocount added to each term's document frequency, split in proportion to the label totals.
_PRIOR_DOCUMENTS = 4.0
# A term is toxic if its log-odds minus this many standard errors still exceed log(2).
_STANDARD_ERRORS = 1.5
_FOLDS = 5
_COUNT_BATCH_BYTES = 4 << 20


class Lexicon(NamedTuple):
    """Hash buckets and log-odds of the toxic terms, plus the pooled log-odds of all other terms."""

    terms: pd.Index
    log_odds: np.ndarray
    background: float

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal-scoring segments of each text."""
        terms, offsets = _hash_terms(texts)
        term_indices = self.terms.get_indexer(terms.ravel()).reshape(terms.shape)
        scores = np.append(self.log_odds, 0.0)[term_indices].max(axis=0)
        for word_scores in np.split(scores, offsets[1:-1]):
            hits = np.flatnonzero(word_scores)
            scored_hits = zip(hits.tolist(), word_scores[hits].tolist())
            yield len(word_scores), find_maximal_segments(scored_hits, self.background)


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 200_000
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching documents.

    Samples at most ``max_labelled`` labels by a hash of the id and uses their full texts. Texts are
    deduplicated, null labels are ignored, and conflicting labels resolve to toxic. Unless both
    classes are present, every text scores approximately the fraction of toxic examples.
    """
    examples = _build_training_examples(documents, labels, max_labelled)
    terms, counts, totals = _count_terms(examples)
    # Calibration needs held-out scores, so each fold is scored with a lexicon from the other folds.
    fold_lexicons = [
        _build_lexicon(
            terms, counts.sum(0) - counts[fold], totals.sum(0) - totals[fold]
        )
        for fold in range(_FOLDS)
    ]
    held_out = _score_out_of_fold(examples, fold_lexicons)
    max_score = F.coalesce(F.array_max("scores"), F.lit(0.0))
    null_dist = fit_extreme_values(
        *_collect_numpy_columns(
            held_out.where("toxic = 0").select(max_score, "n_words")
        )
    )

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["scores"].to_pylist(), batch["n_words"].to_pylist())
            evidence = np.array([null_dist.evidence(*row) for row in rows])
            yield pa.record_batch({"evidence": evidence, "toxic": batch["toxic"]})

    evidence, toxic = _collect_numpy_columns(
        held_out.mapInArrow(compute_evidence, "evidence double, toxic int")
    )
    lexicon = _build_lexicon(terms, counts.sum(0), totals.sum(0))
    return ToxicityModel(
        lexicon, null_dist, *_fit_logistic_regression(np.log1p(evidence), toxic)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the toxicity probability) and ``passages`` for each row.

    Includes all passages with a p-value of at most ``significance``. Each has ``first_word`` and
    ``last_word`` (zero-based indices of alphanumeric runs), ``log_odds`` and ``p_value``.
    """

    def score_batch(texts: pa.Array) -> MetricArrays:
        evidence, passages = [], []
        for n_words, segments in model.lexicon.passages(texts):
            scores = [segment.score for segment in segments]
            evidence.append(model.chance.evidence(scores, n_words))
            candidates = zip(segments, model.chance.p_values(scores, n_words).tolist())
            passages.append(
                [(*segment, p) for segment, p in candidates if p <= significance]
            )
        score = _sigmoid(model.intercept + model.slope * np.log1p(evidence))
        return {"score": score, "passages": passages}

    passage_type = (
        "struct<first_word: long, last_word: long, log_odds: double, p_value: double>"
    )
    return compute_text_metrics(
        select_document_columns(documents),
        score_batch,
        f"score double, passages array<{passage_type}>",
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets (row 0 for words, row 1 for stems) and the per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    batch = TextBatch(normalized)
    starts, ends, offsets = batch.split(NOT_ALPHANUMERIC)
    stems = ~batch.hashes(starts, np.minimum(ends, starts + _STEM_BYTES))
    return (
        np.stack([batch.hashes(starts, ends), stems]) >> np.uint64(64 - _TERM_BITS),
        offsets,
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return deduplicated labelled examples with columns ``text``, ``toxic`` and ``fold``."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    # Downsample by hash first so that the single-task limit receives only about max_labelled rows.
    in_sample = F.pmod(F.xxhash64("doc_id"), valid_labels.count() + 1) <= max_labelled
    sample = materialize_as_parquet(
        valid_labels.where(in_sample)
        .distinct()
        .orderBy(valid_labels.columns)
        .limit(max_labelled),
        "labels",
    )
    labelled = lookup_join(
        select_document_columns(documents), sample, "doc_id", "inner"
    )
    deduplicated = labelled.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    return materialize_as_parquet(
        deduplicated.withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS)), "examples"
    )


def _count_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate terms, counts by (fold, label, term) and all-term totals by (fold, label).

    A word and its stem are counted once per document containing the word, so that a single page of
    repeated spam cannot skew the model.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, piece_bytes=_COUNT_BATCH_BYTES):
            cells = 2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy()
            for cell in np.unique(cells):
                terms, offsets = _hash_terms(chunk["text"].filter(cells == cell))
                is_duplicate = pd.Index(
                    hash_with_group_id(terms[0], offsets_to_group_ids(offsets))
                ).duplicated()
                term, n = np.unique(
                    terms[:, ~is_duplicate].ravel().view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"term": term, "cell": np.full(len(n), cell), "n": n}
                )

    cell_cols = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    sums = [
        F.sum(F.when(F.col("cell") == i, F.col("n"))).alias(c)
        for i, c in enumerate(cell_cols)
    ]
    partial_counts = examples.mapInArrow(count_terms, "term long, cell long, n long")
    counts = materialize_as_parquet(
        partial_counts.groupBy("term").agg(*sums).fillna(0), "term-counts"
    )
    totals = np.array(
        [total or 0 for total in counts.groupBy().sum(*cell_cols).first()]
    )

    clean = sum(map(F.col, cell_cols[0::2]))
    toxic = sum(map(F.col, cell_cols[1::2]))
    expected = (clean + toxic) * float(totals[1::2].sum() / max(totals.sum(), 1))
    z_score = (toxic - expected) / F.sqrt(expected + 1)
    terms, *by_cell = _collect_numpy_columns(counts.where(z_score > 1))
    fold_counts = np.reshape(by_cell, (_FOLDS, 2, len(terms)))
    return terms.view(np.uint64), fold_counts, totals.reshape(_FOLDS, 2)


def _build_lexicon(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from ``counts`` and ``totals``, both indexed by label (clean, then toxic)."""
    totals = totals[:, None] + _PRIOR_DOCUMENTS
    smoothed = counts + _PRIOR_DOCUMENTS * totals / totals.sum()
    clean_rate, toxic_rate = smoothed / totals
    log_odds = np.log(toxic_rate / clean_rate)
    is_toxic = log_odds - _STANDARD_ERRORS * np.sqrt((1 / smoothed).sum(0)) > np.log(2)
    other_clean, other_toxic = 1 - (counts[:, is_toxic] / totals).sum(1)
    return Lexicon(
        pd.Index(terms[is_toxic]), log_odds[is_toxic], np.log(other_toxic / other_clean)
    )


def _score_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return each example's label, word count and segment scores, using its fold's lexicon."""
    schema = pa.schema(
        {"toxic": pa.int32(), "n_words": pa.int64(), "scores": pa.list_(pa.float64())}
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for fold in chunk["fold"].unique():
                rows = chunk.filter(pc.equal(chunk["fold"], fold))
                word_counts, segment_lists = zip(
                    *lexicons[fold.as_py()].passages(rows["text"])
                )
                scores = [
                    [segment.score for segment in segments]
                    for segments in segment_lists
                ]
                yield pa.record_batch(
                    [rows["toxic"], word_counts, scores], schema=schema
                )

    scored = examples.mapInArrow(
        score_batches, "toxic int, n_words long, scores array<double>"
    )
    return materialize_as_parquet(scored, "unseen-passages")


def _fit_logistic_regression(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. A weak prior bounds them on separable data."""
    design = np.stack([np.ones(len(x)), x])
    coef = np.zeros(2)
    prior = 0.1 * np.eye(2)
    for _ in range(30):
        p = _sigmoid(coef @ design)
        hessian = (design * p * (1 - p)) @ design.T + prior
        coef += np.linalg.solve(
            hessian, design @ (labels - p) - prior @ (coef - [-1.0, 0.0])
        )
    return float(coef[0]), max(float(coef[1]), 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]
