"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.types import StructType

from fechadia.storage.datasets import create_literal_df

# Null, empty, blank and short texts, non-ASCII whitespace, and Unicode case-folding edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two\u00a0words joined",
    "Ünï ünï İstanbul \u212a ΟΔΟΣ J\u030c e\u0301 \u0301x",
    "nul\x00byte 😀😀 <|endoftext|> it's \x1c \x85 end\n",
    "a a a a a a a a a a a a",
]

# Column names the operators use internally; input columns may collide with any of them.
CLASHING_COLUMNS = (
    "row document source_key rate copies target source_size weight size count words digest shingles"
    " n_shingles component_id n_words kept point stratum distance score start ids sections plain"
    " host path rule verdict payload original item hash tie origin _found _row_salt"
).split()


def frame(spark, rows, schema):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def documents(spark, texts, ids=None, lang="en", source="web"):
    rows = [(i, text, lang, source) for i, text in zip(ids or range(len(texts)), texts)]
    return frame(spark, rows, "doc_id long, text string, lang string, source string")


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])


def words(count, seed):
    """Generate random words from a vocabulary large enough to avoid accidental shingle overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(n_words, seed):
    """Generate a text of ``n_words`` random words, split into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for word in words(n_words, seed):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 7, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts)


def replace_random_words(base_words, n_edits, seed):
    """Join ``base_words`` into a text, replacing ``n_edits`` of them with random placeholders."""
    rng = random.Random(seed)
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), min(n_edits, len(base_words))):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "InArrow", "InPandas"))
