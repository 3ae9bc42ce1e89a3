import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fechadia.llm.quality import evaluate_quality, text_statistics
from fechadia.llm.robust import chi_square_quantile, fit_mcd_estimates, robust_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    frame,
    generate_text,
    with_clashing_columns,
    words,
)


def compute_expected_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n \nA\na\r\na\r",
        "a b c d e x a b c d e",
        "a b c",
        "d e a b c",
    ]
    texts += [
        "#*$%&|<> é",
        "y" * 100_000 + " " + "y" * 99_999 + "z",
        generate_text(200_000, 0) + generate_text(50, 0),
    ]
    stats_df = text_statistics(documents(spark, texts).coalesce(1))
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert stats_df.select(*columns).collect() == [
        compute_expected_counts(text or "") for text in texts
    ]


def test_rejects_low_quality_texts_and_keeps_texts_typical_of_their_source(spark):
    def generate_table_text(seed):
        return " | ".join(words(100 + seed % 50, seed))

    # Synthetic texts, deliberately corrupted for this test.
    low_quality = [
        *map(generate_table_text, range(40)),
        generate_text(300, 1).upper(),
        generate_text(300, 2).replace(" ", "### "),
    ]
    low_quality += [
        " ".join(str(n * 7919) for n in range(200)),
        generate_text(40, 3) * 2,
        generate_text(9, 4),
        *EDGE_CASE_TEXTS,
    ]
    clean = (
        [generate_text(10 + n * n // 100, n) for n in range(300)]
        + [generate_text(100_000, 5)]
        + [generate_text(99, 6)] * 400
    )
    corpus_df = (
        documents(spark, low_quality + clean)
        .union(
            documents(
                spark,
                list(map(generate_table_text, range(100, 400))),
                range(1000, 1300),
                "de",
                "tables",
            )
        )
        .union(
            documents(
                spark,
                [generate_text(200, n) for n in range(1500)],
                range(2000, 3500),
                "fr",
            )
        )
        .union(
            documents(spark, [generate_text(80, 7)] * 3, [4000, 4000, None], None, None)
        )
        .union(documents(spark, [generate_table_text(1)], [-1], source="tiny"))
    )
    results = evaluate_quality(with_clashing_columns(corpus_df)).collect()
    assert len(results) == corpus_df.count()
    assert sorted(row.doc_id for row in results if not row.kept) == list(
        range(-1, len(low_quality))
    )


def test_base_rules_at_threshold_boundaries(spark):
    def generate_repetitive_text(n_filler_words):
        return " ".join(words(5, 0) + words(n_filler_words, 1) + words(5, 0))

    rows_by_id = collect_by_id(
        evaluate_quality(
            documents(
                spark,
                [
                    generate_text(9, 0),
                    generate_text(10, 0),
                    *map(generate_repetitive_text, (39, 40)),
                ],
            )
        )
    )
    assert [(rows_by_id[n].base_failed, rows_by_id[n].kept) for n in range(4)] == [
        (True, False),
        (False, True),
    ] * 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_with_no_valid_documents_to_fit(spark, texts):
    assert [
        row.kept for row in evaluate_quality(documents(spark, texts)).collect()
    ] == [False] * len(texts)


def test_mcd_estimates_match_exact_c_steps_and_tolerate_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    points = rng.multivariate_normal([50, -20], [[400, 380], [380, 400]], 5000)
    points[:1000] = rng.normal([80, -50], 3, (1000, 2))
    inliers = points[1000:]
    for _ in range(30):
        centered = points - inliers.mean(0)
        distances = ((centered @ np.linalg.inv(np.cov(inliers.T))) * centered).sum(1)
        inliers = points[np.argsort(distances)[:3750]]

    points_df = frame(
        spark,
        [("s", p, 1.0) for p in points],
        "stratum string, point array<double>, weight double",
    )
    (estimate,) = fit_mcd_estimates(points_df, 2, support=0.75).collect()
    assert estimate.center == pytest.approx(inliers.mean(0), abs=0.3)
    # Consistency correction: the central 75% of a bivariate normal has 0.538 of its variance.
    assert estimate.scatter == pytest.approx(
        np.cov(inliers.T).ravel() / 0.538, rel=0.03
    )
    distances_df = robust_distances(
        points_df.toDF("kind", "point", "weight"), ["kind"], 2, F.lit(True)
    )
    outliers = distances_df.orderBy(F.desc("distance")).limit(1000).collect()
    assert sorted(row.point for row in outliers) == sorted(points[:1000].tolist())


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.975, 6), (0.5, 2)]
    ]
    assert quantiles == pytest.approx([3.8415, 14.4494, 1.3863], abs=1e-4)
