import base64
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from fechadia.llm.encoding import tokenizer_path
from fechadia.llm.token_counts import (
    BYTE_LEVEL_SPLIT,
    BoundaryPolicy,
    article_sections,
    count_tokens_by_section,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    with_clashing_columns,
)

SECTIONED_DOC_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"


@pytest.fixture(scope="module")
def ranks_file():
    return tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def count_section_tokens(spark, ranks_file, rows, rule=BoundaryPolicy.LARGEST):
    return count_tokens_by_section(
        frame(spark, rows, SECTIONED_DOC_SCHEMA), F.col("parts"), ranks_file, rule
    )


@pytest.mark.parametrize("rule", BoundaryPolicy)
def test_assigns_tokens_to_sections_by_boundary_policy(
    spark, ranks_file, vocabulary, rule
):
    rng = random.Random(1)
    rows = []
    expected_tokens = Counter()
    expected_crossing = Counter()
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[2:], *[generate_text(40, n) for n in range(20)]]
    ):
        bounds = sorted(
            [0, len(text), *rng.choices(range(len(text)), k=len(text) // 4)]
        )
        sections = [
            (str(n), start, end)
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
        rows.append((doc_id, text, sections))
        section_by_char = [
            name for name, start, end in sections for _ in range(start, end)
        ]
        char_indices = iter(
            [i for i, character in enumerate(text) for _ in character.encode()]
        )
        for token in vocabulary.decode_tokens_bytes(vocabulary.encode_ordinary(text)):
            token_sections = [
                section_by_char[i] for i in sorted({next(char_indices) for _ in token})
            ]
            section_by_rule = {
                BoundaryPolicy.FIRST: token_sections[0],
                BoundaryPolicy.LAST: token_sections[-1],
            }
            section_key = doc_id, section_by_rule.get(
                rule, max(token_sections, key=token_sections.count)
            )
            expected_tokens[section_key] += 1
            expected_crossing[section_key] += len(set(token_sections)) > 1
    actual = count_section_tokens(spark, ranks_file, rows, rule).collect()
    assert (
        Counter({(row.doc_id, row.section): row.n_tokens for row in actual})
        == expected_tokens
    )
    assert (
        Counter({(row.doc_id, row.section): row.n_crossing for row in actual})
        == expected_crossing
    )


def test_sections_may_overlap_leave_gaps_or_be_missing(spark, ranks_file):
    sections = [
        ("all", None, 99),
        ("one", -5, 3),
        ("three", 8, None),
        ("reversed", 7, 4),
    ]
    rows = [
        (1, "one two three", sections),
        (2, "one two", None),
        (None, "one", []),
        (None, "one", []),
    ]
    actual = count_section_tokens(spark, ranks_file, rows).drop("n_crossing").collect()
    assert [tuple(row) for row in actual] == [
        (1, "all", 0, 13, 3, 3),
        (1, "one", 0, 3, 1, 3),
        (1, "three", 8, 13, 1, 3),
        (1, "reversed", 7, 7, 0, 3),
        (2, None, 0, 7, 2, 2),
        (None, None, 0, 3, 1, 1),
        (None, None, 0, 3, 1, 1),
    ]


def test_article_section_token_counts_sum_to_document_total(
    spark, ranks_file, vocabulary
):
    texts = [
        "Good day. How are you?\nFine.",
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 0),
    ]
    corpus_df = with_clashing_columns(documents(spark, texts))
    actual = count_tokens_by_section(
        corpus_df, article_sections(), ranks_file
    ).collect()
    assert [tuple(row)[1:6] for row in actual[:3]] == [
        ("opening", 0, 10, 3, 0),
        ("lead", 10, 23, 5, 1),
        ("body", 23, 28, 2, 0),
    ]
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in actual if row.doc_id == doc_id]
        expected_total = len(vocabulary.encode_ordinary(text or ""))
        assert (
            sum(row.n_tokens for row in doc_rows)
            == doc_rows[0].document_tokens
            == expected_total
        )


def test_handles_very_long_whitespace_run(spark, ranks_file):
    (row,) = count_section_tokens(
        spark, ranks_file, [(1, " " * 1_100_000 + "end", None)]
    ).collect()
    assert row.n_tokens == 1_100_000


def test_handles_empty_table_and_all_null_texts(spark, ranks_file):
    assert count_section_tokens(spark, ranks_file, []).collect() == []
    assert count_section_tokens(spark, ranks_file, [(1, None, None)]).collect() == [
        (1, None, 0, 0, 0, 0, 0)
    ]
