import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fechadia.llm.segments import fit_extreme_values, find_maximal_segments
from fechadia.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    frame,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic words used as placeholders for insults.
INSULTS = ["zorgful", "quaxwit", "vyxhead", "jövnik"]
VOCABULARY = words(300, 0)


def text(n_words, n_insults, seed):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=n_words)
    for position in rng.sample(range(n_words), n_insults):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    # Every fifth text is toxic, and a few non-toxic texts contain a single insult.
    texts = [text(150, 4 if n % 5 == 0 else n % 97 == 1, n) for n in range(1000)]
    labels = [(n, int(n % 5 == 0)) for n in range(1000)] + [
        (1, None),
        (None, 1),
        (5, 1),
        (5000, 1),
    ]
    corpus_df = with_clashing_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    return fit_toxicity(
        corpus_df, frame(spark, labels + [(1000, 0), (1001, 0)], LABEL_SCHEMA)
    )


def brute_force_segments(scores, offset=0):
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if not spans or max(scores) <= 0:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best_segment = (offset + i, offset + j - 1, sum(scores[i:j]))
    left_scores, right_scores = scores[:i], scores[j:]
    return [
        *brute_force_segments(left_scores, offset),
        best_segment,
        *brute_force_segments(right_scores, offset + j),
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == brute_force_segments(scores)


def test_fit_recovers_extreme_value_distribution():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 5000, 20_000)
    max_scores = np.maximum(
        (np.log(0.002 * lengths) + rng.gumbel(size=len(lengths))) / 0.7, 0
    )
    distribution = fit_extreme_values(max_scores, lengths)
    assert (distribution.decay, np.exp(distribution.log_rate)) == pytest.approx(
        (0.7, 0.002), rel=0.06
    )
    false_positives = [
        distribution.p_values([score], length)[0] <= 0.01
        for score, length in zip(max_scores, lengths)
    ]
    assert np.mean(false_positives) == pytest.approx(0.01, abs=0.004)


def test_classifies_held_out_texts(spark, model):
    scored = collect_by_id(
        score_toxicity(
            documents(spark, [text(200, n % 2 * 4, -n) for n in range(200)]), model
        )
    )
    assert all((scored[n].score >= 0.5) == (n % 2 == 1) for n in range(200))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    toxic_text = "ZORGFUL, “quaxwits” JÖVNIK vyxhead! zorgful quaxwit"
    clean_text = text(150_000, 0, 1)
    scored = collect_by_id(
        score_toxicity(
            documents(spark, [f"{toxic_text} {clean_text} {toxic_text}", clean_text]),
            model,
        )
    )
    spans = [(passage.first_word, passage.last_word) for passage in scored[0].passages]
    assert spans == [(0, 5), (150_006, 150_011)]
    assert scored[0].score > 0.9 and scored[1].score < 0.1 and scored[1].passages == []


def test_edge_case_rows_get_minimum_score(spark, model):
    corpus_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, *range(2, 8)])
    )
    scores = [row.score for row in score_toxicity(corpus_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) and 0 < min(scores) == max(scores) < 0.1
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([0] * 20, False), ([1] * 20, True)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, toxic):
    corpus_df = documents(spark, [text(30, n % 3, n) for n in range(20)])
    fitted_model = fit_toxicity(
        corpus_df, frame(spark, enumerate(labels), LABEL_SCHEMA)
    )
    (score,) = {row.score for row in score_toxicity(corpus_df, fitted_model).collect()}
    assert (score >= 0.5) == toxic
