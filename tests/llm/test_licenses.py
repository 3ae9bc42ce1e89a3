import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fechadia.llm.license_rules import RULES, LicenseRule
from fechadia.llm.licenses import detect_licenses, summarize_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n * License, Version 2.0 (the 'License')": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    '<a href="https://creativecommons.org/licenses/by-sa/4.0/">': ["cc-by-sa-4"],
    "Creative Commons Attribution-NonCommercial-NoDerivs 2.5": ["cc-by-nc-nd-2.5"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa-4"],
    "Tous droits réservés. Mozilla Public License, v. 2.0": [
        "all-rights-reserved",
        "mpl-2",
    ],
    "This is not licensed under the GPL, and not in the public domain.": [],
    "It is not under the MIT license.": ["mit"],
    "Er kam mit einer Lizenz; submit license fees by acc by nc.": [],
}


def summary(spark, texts, ids=None):
    summary_df = summarize_licenses(
        detect_licenses(with_clashing_columns(documents(spark, texts, ids)))
    )
    assert not uses_python_udf(summary_df)
    return summary_df


def test_notices_get_the_most_specific_label(spark):
    rows_by_id = collect_by_id(
        summary(
            spark,
            [
                f"{generate_text(30, 0)}{notice} {generate_text(9, 1)}"
                for notice in NOTICES
            ],
        )
    )
    assert {notice: rows_by_id[n].labels for n, notice in enumerate(NOTICES)} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows_by_id.values())


def test_containment_and_priority_resolve_overlaps(spark):
    patterns = [
        ("a b c", 1),
        ("b", 3),
        ("c d", 2),
        ("e f", 1),
        ("e f", 1),
        ("f g", 1),
        ("h i", 3),
    ]
    patterns += [("i j", 2), ("k", 1), ("k", 2)]
    rules = [
        LicenseRule(pattern, pattern[0], pattern, priority, 1.0)
        for pattern, priority in patterns
    ]
    matches_df = detect_licenses(
        documents(spark, ["a b c d e f g h i j k"]), rules
    ).orderBy("rule")
    assert matches_df.select("start", "end", "suppressed").collect() == [
        (0, 2, True),
        (1, 1, True),
        (2, 3, False),
        (4, 5, False),
        (4, 5, True),
        (5, 6, False),
        (7, 8, False),
        (8, 9, True),
        (10, 10, True),
        (10, 10, False),
    ]


def test_counts_all_matches_in_long_text(spark):
    (row,) = summary(
        spark, ["é " + "CC-by_nc " * 20_000 + generate_text(100_000, 0) + "cc by nc"]
    ).collect()
    assert row[1:6] == (160_004, 20_001, 1, 160_001, ["cc-by-nc"])


def test_handles_edge_case_texts_duplicate_rows_and_empty_table(spark):
    rows_by_id = collect_by_id(summary(spark, EDGE_CASE_TEXTS))
    assert [rows_by_id[n].n_words for n in range(6)] == [0, 0, 0, 1, 1, 2]
    assert all(row[2:] == (0, None, None, [], [], 0.0) for row in rows_by_id.values())
    summary_df = summary(
        spark, ["cc by nc", "cc by nc", "wtfpl", "gplv3"], [1, 1, None, None]
    )
    assert sorted((row.labels, row.n_pinned) for row in summary_df.collect()) == [
        (["cc-by-nc"], 1),
        (["gpl-3"], 0),
        (["wtfpl"], 0),
    ]
    assert summary(spark, []).collect() == []


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 400
    for rule in RULES:

        @settings(
            max_examples=4,
            deadline=None,
            database=None,
            suppress_health_check=HealthCheck,
        )
        @given(st.from_regex(rule.pattern.replace("[^ ]", "x"), fullmatch=True))
        def assert_contains_keyword(match):
            assert rule.keyword in match.split(" ") and not re.search(
                "[A-Z#]|  ", match
            )

        assert_contains_keyword()
