import re
from unittest import mock

import pytest

from fechadia.llm import decontamination
from fechadia.llm.decontamination import (
    find_contamination,
    decontaminate,
    sketch_length,
)
from fechadia.operators.skew import BROADCAST_LIMIT, lookup_join
from fechadia.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    frame,
    generate_text,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_leaks(texts, items):
    def extract_shingles(text, width):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    shingles_by_width = {
        width: [extract_shingles(text, width) for text in texts] for width in (3, 5)
    }
    leaks = []
    for item_id, item in enumerate(items):
        width = min(len(item.split()), 5)
        item_shingles = extract_shingles(item, width)
        overlaps = [
            len(item_shingles & doc_shingles)
            for doc_shingles in shingles_by_width[width]
        ]
        leaks += [
            (i, item_id, len(item_shingles), n)
            for i, n in enumerate(overlaps)
            if 4 * n >= 3 * len(item_shingles)
        ]
    return sorted(leaks)


@pytest.mark.parametrize("broadcast_limit", [1 << 26, 0])
def test_contamination_matches_brute_force_for_all_item_sizes(spark, broadcast_limit):
    items = [words(size, size) for size in (3, 5, 8, 12, 20, 44, 100, 304, 1500)]
    texts = list(EDGE_CASE_TEXTS)
    for item in items:
        min_length = 4 + -(-3 * (len(item) - 4) // 4)
        quotes = [
            " ".join(item[:length])
            for length in (min_length - 1, min_length, len(item))
        ]
        quotes += [
            ", ".join(item).upper(),
            *[replace_random_words(item, len(item) // n, n) for n in (15, 18, 25)],
        ]
        texts += [
            f"{generate_text(90, len(texts) + n)}“{quote}”{generate_text(9, n)}"
            for n, quote in enumerate(quotes)
        ]
    texts.append(generate_text(100_000, 0) + " ".join(items[3]))
    items = [" ".join(item) for item in items]
    corpus_df = with_clashing_columns(documents(spark, texts))
    with session_setting(spark, BROADCAST_LIMIT, broadcast_limit):
        leaks_df = find_contamination(
            corpus_df,
            with_clashing_columns(frame(spark, enumerate(items), ITEM_SCHEMA)),
        )
        assert sorted(
            map(tuple, leaks_df.drop("containment").collect())
        ) == brute_force_leaks(texts, items)


def test_shared_template_does_not_cause_join_explosion(spark):
    template = " ".join(words(30, "template"))
    items = [" ".join([template, *words(20, f"item {n}")]) for n in range(100)]
    items.append(f"{template} alone")
    texts = [
        f"{generate_text(20, n)}{template} {generate_text(20, -n - 1)}"
        for n in range(100)
    ]
    texts += [
        " ".join(items[7].split()[span])
        for span in (slice(38), slice(39), slice(11, None))
    ]
    join_row_counts = []

    def lookup_join_spy(*args):
        joined_df = lookup_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    with mock.patch.object(decontamination, "lookup_join", lookup_join_spy):
        leaks_df = find_contamination(
            documents(spark, texts), frame(spark, enumerate(items), ITEM_SCHEMA)
        )
    assert sorted(
        map(tuple, leaks_df.drop("containment").collect())
    ) == brute_force_leaks(texts, items)
    assert max(join_row_counts) < len(texts) * len(items)


def test_handles_edge_case_items_and_duplicate_rows(spark):
    question = "what is the capital of the invented land of tarn"
    items_df = frame(
        spark,
        [(1, question), (1, question), (None, question), (2, None), (3, "?!")],
        ITEM_SCHEMA,
    )
    corpus_df = with_clashing_columns(
        documents(spark, [question] * 3 + ["?!", None], [1, 1, None, 2, 3])
    )
    leaks = find_contamination(corpus_df, items_df).orderBy("item_id").collect()
    assert leaks == [(1, None, 6, 6, 1.0), (1, 1, 6, 6, 1.0)]
    decontaminated_df = decontaminate(corpus_df, items_df)
    assert decontaminated_df.columns == corpus_df.columns
    assert {row.doc_id for row in decontaminated_df.collect()} == {None, 2, 3}


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [generate_text(20, 0)]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), frame(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_sketch_length_grows_with_set_size_then_plateaus():
    lengths = [
        sketch_length(max_size, 75, 1e-9) for max_size in (1, 15, 63, 1023, 10**6)
    ]
    assert lengths == [3, 6, 18, 21, 21]
