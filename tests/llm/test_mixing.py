from collections import Counter

import pytest
from pyspark.sql import functions as F

from fechadia.llm.mixing import (
    mix_corpus,
    compute_sampling_rates,
    source_sizes,
    with_cyclic_weights,
)
from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    uses_python_udf,
    with_clashing_columns,
)

SOURCE_SCHEMA = "source string, source_size long, weight double"
RATE_SCHEMA = "source string, source_size long, target double, rate double"


def compute_targets(spark, sources, budget_ratio):
    rates_df = compute_sampling_rates(
        frame(spark, sources, SOURCE_SCHEMA), budget_ratio, max_rate=2
    )
    return {row.source: row.target for row in rates_df.collect()}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = [None, "b", "\U0001f600", "", "B", "\uffee", "a10", "a2"]
    weighted_df = with_cyclic_weights(
        frame(spark, zip(names), "source string"), (5, 2, 1)
    )
    sorted_names = ["", "B", "a10", "a2", "b", "\uffee", "\U0001f600", None]
    assert dict(weighted_df.collect()) == dict(
        zip(sorted_names, [5, 2, 1, 5, 2, 1, 5, 2])
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of the 1,500 budget, a's share of 833 is capped at 200, then b's new share of 650 at 400.
    sources = [("a", 100, 5.0), ("b", 200, 2.0), ("c", 300, 1.0), (None, 400, 1.0)]
    assert compute_targets(spark, sources, 1.5) == pytest.approx(
        {"a": 200, "b": 400, "c": 450, None: 450}
    )
    assert compute_targets(spark, sources, 9) == {
        "a": 200,
        "b": 400,
        "c": 600,
        None: 800,
    }


def test_sources_without_positive_size_or_weight_have_zero_target(spark):
    sources = [("a", 0, 5.0), ("b", 10, None), ("c", 10, -1.0), ("d", 80, 1.0)]
    assert compute_targets(spark, sources, 1.5) == {"a": 0, "b": 0, "c": 0, "d": 150}


def test_copy_count_is_floor_of_rate_plus_deterministic_bernoulli_draw(spark):
    source_col = F.lit(["hot", "hot", "thin", None, "unrated"])[
        (F.col("id") % 5).cast("int")
    ]
    corpus_df = spark.range(50_000).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    rates_df = frame(
        spark,
        [("hot", 0, 0.0, 1.25), ("thin", 0, 0.0, 0.1), (None, 0, 0.0, 2.0)],
        RATE_SCHEMA,
    )
    copy_counts = Counter(mix_corpus(corpus_df, rates_df).collect())
    histogram = Counter((row.source, n_copies) for row, n_copies in copy_counts.items())
    expected = {
        ("hot", 1): 15_000,
        ("hot", 2): 5_000,
        ("thin", 1): 1_000,
        (None, 2): 10_000,
    }
    assert histogram == pytest.approx(expected, abs=200)
    with session_setting(spark, BROADCAST_LIMIT, 0):
        assert (
            Counter(mix_corpus(corpus_df.repartition(3), rates_df).collect())
            == copy_counts
        )
    assert Counter(mix_corpus(corpus_df, rates_df, seed=1).collect()) != copy_counts


def test_handles_edge_case_texts_duplicate_rows_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000, "twice", "twice", "no id"]
    corpus_df = with_clashing_columns(
        documents(spark, texts, [*range(11), 10, None], source=None)
    )
    sizes_df = source_sizes(corpus_df)
    assert sizes_df.collect() == [
        (None, sum(len((text or "").encode().split()) for text in texts))
    ]
    mixed_df = mix_corpus(
        corpus_df,
        compute_sampling_rates(with_cyclic_weights(sizes_df, [1]), 3, max_rate=2),
    )
    assert mixed_df.columns == corpus_df.columns and not uses_python_udf(mixed_df)
    assert Counter(mixed_df.collect()) == Counter(corpus_df.collect() * 2)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_returns_no_rows(spark, texts):
    corpus_df = documents(spark, texts)
    rates_df = compute_sampling_rates(
        with_cyclic_weights(source_sizes(corpus_df), [1]), 1.5, max_rate=2
    )
    assert mix_corpus(corpus_df, rates_df).collect() == []
