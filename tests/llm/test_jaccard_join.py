import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fechadia.llm.hashing import shingle_sets
from fechadia.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from fechadia.llm.prefixes import prefix_signatures
from fechadia.llm.shared_shingles import count_shared_shingles
from fechadia.operators.skew import BROADCAST_LIMIT
from fechadia.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    with_clashing_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_clusters(texts, threshold_percent=75):
    sets, roots, degrees = (
        [shingles(text) for text in texts],
        list(range(len(texts))),
        Counter(),
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            degrees.update([i, j])
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return [(i, len(sets[i]), roots[i], degrees[i]) for i in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    """Build tight and loose near-duplicate clusters, exact duplicates, a chain and a shared passage."""
    clusters = [
        replace_random_words(words(size, size), i % edit_limit, i)
        for size, n_copies, edit_limit in [
            (9, 12, 2),
            (30, 30, 3),
            (90, 150, 5),
            (400, 40, 16),
        ]
        for i in range(n_copies)
    ]
    chain = [
        " ".join(words(400, "chain")[start : start + 60]) for start in range(0, 300, 7)
    ]
    overlapping = [
        " ".join(words(60, "passage") + words(n_unique, n_unique))
        for n_unique in range(1, 40)
    ]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    boundary = [" ".join(words(9, "edge")[:count]) for count in (7, 8)] + [
        " ".join(words(7, "below"))
    ]
    all_texts = [
        *clusters,
        *chain,
        *overlapping,
        *boundary,
        " ".join(words(9, "below")),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(all_texts)
    return all_texts


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, texts))
    )
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(texts)


def test_matches_brute_force_with_small_blocks_custom_class_limits_and_no_broadcast(
    spark, texts
):
    with session_setting(spark, BROADCAST_LIMIT, 0):
        clusters_df = cluster_near_duplicates(
            documents(spark, texts), 60, class_limits=(2, 9), block_load=4000
        )
        assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
            texts, 60
        )


def test_deduplication_keeps_min_id_per_cluster_and_preserves_columns(spark, texts):
    corpus_df = with_clashing_columns(documents(spark, texts))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    roots = {root for _, _, root, _ in brute_force_clusters(texts)}
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(roots)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    base_words = words(150_000, 1)
    half_replaced_words = base_words[:75_000] + words(75_000, 2)
    texts = [
        " ".join(base_words),
        replace_random_words(base_words, 900, 1),
        " ".join(half_replaced_words),
        "x y",
        "x y",
        "X  y",
        "x y",
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts, [-(2**63), 2**63 - 1, 3, 4, 4, 5, None])
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (-(2**63), 149_996, -(2**63), 1),
        (3, 149_996, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (2**63 - 1, 149_996, -(2**63), 1),
    ]


def test_large_clusters_do_not_skew_partitions_without_aqe(spark):
    group_size = 2000
    exact_text = " ".join(words(12, "exact"))
    shared_prefix = " ".join(words(24, "near"))
    texts = [exact_text] * group_size + [
        f"{shared_prefix} {n}" for n in range(group_size)
    ]
    texts += [" ".join(words(12, n)) for n in range(group_size)]
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        clusters_df = cluster_near_duplicates(documents(spark, texts))
        actual = clusters_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(0, group_size - 1)] * group_size + [
        (group_size, group_size - 1)
    ] * group_size
    expected += [(n, 0) for n in range(2 * group_size, 3 * group_size)]
    assert [(row.component_id, row.n_links) for row in sorted(actual)] == expected
    assert max(Counter(row.task for row in actual).values()) < group_size


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_shared_shingles_are_counted_across_tasks(spark, texts):
    sets = [shingles(text) for text in texts]
    doc_freq = Counter(shingle for doc_shingles in sets for shingle in doc_shingles)
    expected = {
        i: n
        for i, doc_shingles in enumerate(sets)
        if (n := sum(doc_freq[s] > 1 for s in doc_shingles))
    }
    assert (
        dict(count_shared_shingles(documents(spark, texts), 5, 10**8).collect())
        == expected
    )


def test_shingle_set_sizes_for_edge_case_texts():
    _, offsets = shingle_sets(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:], 5)
    assert np.diff(offsets).tolist() == [
        len(shingles(text)) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_similar_sets_share_a_signature_even_if_their_rarest_tokens_differ(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        union_size = int(rng.integers(1, 400))
        tokens = rng.integers(-(2**63), 2**63 - 1, union_size)
        frequencies = np.sort(
            rng.choice([2, 50, 5000], union_size, p=rng.dirichlet([0.5] * 3))
        )
        diff_size = union_size - -(-union_size * percent // 100)
        diff_indices = rng.permutation(int(rng.integers(diff_size, union_size + 1)))[
            :diff_size
        ]
        signatures = []
        for excluded in np.split(diff_indices, [int(rng.integers(0, diff_size + 1))]):
            indices = np.setdiff1d(np.arange(union_size), excluded)
            signatures.append(
                set(
                    prefix_signatures(
                        tokens[indices], frequencies[indices], len(indices), percent
                    )
                )
            )
        assert signatures[0] & signatures[1]


def test_single_shared_frequent_token_yields_no_shared_signature():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 1999)
    left = tokens[:1000]
    right = np.append(tokens[0], tokens[1000:])

    def count_shared(frequency):
        signatures = [
            prefix_signatures(token_set, np.full(1000, frequency), 1000, 75)
            for token_set in (left, right)
        ]
        assert len(signatures[0]) < 10 * 1000
        return len(np.intersect1d(*signatures))

    assert (count_shared(2) > 0, count_shared(50), count_shared(5000)) == (True, 0, 0)
