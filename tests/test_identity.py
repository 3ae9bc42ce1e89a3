"""Test identity resolution against a brute-force Python reference, using synthetic names."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fechadia.operators.components import (
    find_connected_components,
    compress_links_locally,
)
from fechadia.plans.register import customer_identity_clusters
from fechadia.schemas import LONG, record
from fechadia.session import session_setting
from fechadia.storage.datasets import create_literal_df
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, run_duckdb_query, write_tables


def normalise_name(name):
    decomposed = unicodedata.normalize("NFD", name.lower())
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return re.sub(r"\s+", " ", unaccented, flags=re.ASCII).strip(" ")


def within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def smallest_connected(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_identity_clusters(data_dir):
    customers = run_duckdb_query(data_dir, "FROM clientes WHERE cliente_id IS NOT NULL")
    by_birth_date = defaultdict(list)
    for customer_id, name, birth_date in customers:
        if birth_date and name and normalise_name(name):
            by_birth_date[birth_date].append((customer_id, normalise_name(name)))
    edges = [
        (left_id, right_id)
        for candidates in by_birth_date.values()
        for (left_id, left_name), (right_id, right_name) in combinations(candidates, 2)
        if within_one_edit(left_name, right_name)
    ]
    cluster_ids = smallest_connected({row[0] for row in customers}, edges)
    sizes = Counter(cluster_ids.values())
    totals = Counter()
    for customer_id, amount in run_duckdb_query(
        data_dir, "SELECT cliente_id, valor FROM vendas"
    ):
        totals[cluster_ids.get(customer_id)] += amount or 0
    return [
        (customer_id, root, sizes[root], totals[root])
        for customer_id, root in cluster_ids.items()
    ]


@pytest.fixture
def typing_slips_dir(tmp_path):
    """Generate names from a small alphabet so that every edit type occurs at every position."""
    rng = random.Random(0)
    tables = generate_edge_case_tables()
    long_name = "Maria da Conceição " * 20
    for customer_id in range(100, 700):
        name = "".join(rng.choices("abcÁ:1 \U0001f600", k=rng.randint(1, 6)))
        tables["clientes"].append((customer_id, name, f"19{rng.randint(80, 99)}-01-01"))
    name_variants = [
        long_name,
        "x" + long_name,
        long_name + "x",
        long_name.replace("d", "t", 2),
    ]
    tables["clientes"] += [
        (800 + n, name, "1900-01-01") for n, name in enumerate(name_variants)
    ]
    return write_tables(tmp_path, tables)


@pytest.mark.parametrize("tables", ["typing_slips_dir", "larger_dir"])
def test_identity_clusters_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_identity_clusters(data_dir)
    assert max(size for _, _, size, _ in expected) > 2
    assert_rows(customer_identity_clusters(spark, data_dir), expected)


@pytest.mark.parametrize(
    "batch_rows", [None, "50"], ids=["as given", "shortened in batches"]
)
def test_connected_components_handle_long_chains_and_large_stars(spark, batch_rows):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 900)],
        (-1, -1),
    ]
    edges_df = create_literal_df(spark, edges, record(one=LONG, other=LONG))
    if batch_rows:
        with session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
        ):
            roots_df = find_connected_components(
                compress_links_locally(
                    edges_df.withColumn("near", edges_df.one), "near"
                )
            )
    else:
        roots_df = find_connected_components(edges_df)
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 901)
    ]
    assert_rows(roots_df, expected)
