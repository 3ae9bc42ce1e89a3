"""License detection using prioritized signature rules.

Text is normalized to lowercase words, so markup, punctuation and line breaks don't affect matching.
A single-pass keyword prefilter selects which rules to evaluate for each document. Overlapping
detections are then resolved by position and priority, without pairwise comparisons.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fechadia.llm.license_rules import RULES, LicenseRule
from fechadia.llm.text import ascii_lower, select_document_columns, null_to_empty

# All ASCII characters except digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_INDEX_TYPE = (
    "map<string, array<struct<rule: int, label: string, pattern: string, priority: int,"
    " confidence: double, pinned: boolean>>>"
)
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def detect_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return one row per rule match, or one row with null match fields if a document has none.

    ``start`` and ``end`` are inclusive, zero-based word offsets, and ``rule`` is the index into
    ``rules``. A detection is ``suppressed`` if it is nested in another, or overlaps a non-nested
    one of higher priority. Ties on identical spans go to the higher priority, then the earlier rule.

    Null text is treated as empty. Rows are deduplicated by id (including null) and normalized text.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    normalized_text = F.trim(
        F.regexp_replace(
            ascii_lower(null_to_empty("text")), _WORD_SEPARATOR_PATTERN, " "
        )
    )
    normalized = select_document_columns(documents).select(
        "doc_id", normalized_text.alias("plain")
    )
    tokenized = normalized.withColumn("words", F.split("plain", " "))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.size("words")).cast("long")
    detections = tokenized.select(
        "doc_id",
        F.xxhash64("plain").alias("text_hash"),
        n_words.alias("n_words"),
        F.flatten(F.transform(_matching_rules(rules), _find_match_spans)).alias(
            "places"
        ),
    ).select(*_DOCUMENT_KEYS, "n_words", F.inline_outer("places"))
    return _with_suppression(
        detections.distinct(), sorted({rule.priority for rule in rules})
    )


def summarize_licenses(detections: DataFrame) -> DataFrame:
    """Aggregate the output of ``detect_licenses`` to one row per document.

    ``labels`` lists the labels of all pinned or unsuppressed detections, and ``score`` is their
    highest confidence, or 0 if there are none. Pinned detections are also summarized separately.
    """
    pinned_start = F.when(F.col("pinned"), F.col("start"))
    is_reported = (F.col("pinned") | ~F.col("suppressed")) & F.col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("label"))))

    summary = detections.groupBy(*_DOCUMENT_KEYS, "n_words").agg(
        F.count(pinned_start).alias("n_pinned"),
        F.min(pinned_start).alias("first_pinned"),
        F.max(pinned_start).alias("last_pinned"),
        collect_labels(F.col("pinned")).alias("pinned_labels"),
        collect_labels(is_reported).alias("labels"),
        F.max(F.when(is_reported, F.col("confidence")).otherwise(0.0)).alias("score"),
    )
    return summary.drop("text_hash")


def _matching_rules(rules: Sequence[LicenseRule]) -> Column:
    rules_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
        rules_by_keyword[rule.keyword].append(
            rule._asdict() | {"rule": rule_id, "pattern": whole_word_pattern}
        )
    rule_index = F.from_json(F.lit(json.dumps(rules_by_keyword)), _RULE_INDEX_TYPE)
    keywords = F.array_intersect("words", F.map_keys(rule_index))
    candidate_rules = F.flatten(
        F.transform(keywords, lambda keyword: rule_index[keyword])
    )
    return F.filter(
        candidate_rules, lambda rule: F.regexp_like("plain", rule["pattern"])
    )


def _find_match_spans(rule: Column) -> Column:
    """Return the rule's match spans. Angle brackets are safe markers, as no word contains them."""
    marked_words = F.split(
        F.regexp_replace("plain", rule["pattern"], F.lit("<$0>")), " "
    )

    def find_marker_offsets(marker: str) -> Column:
        return F.array_compact(
            F.transform(marked_words, lambda word, i: F.when(word.contains(marker), i))
        )

    rule_fields = [
        rule[f].alias(f) for f in ("rule", "label", "priority", "confidence", "pinned")
    ]
    return F.zip_with(
        find_marker_offsets("<"),
        find_marker_offsets(">"),
        lambda start, end: F.struct(
            start.alias("start"), end.alias("end"), *rule_fields
        ),
    )


def _with_suppression(detections: DataFrame, priorities: list[int]) -> DataFrame:
    def preceding_rows_window(*order_by: Column | str) -> WindowSpec:
        window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    left_window = preceding_rows_window(
        "start", F.desc("end"), F.desc("priority"), "rule"
    )
    right_window = preceding_rows_window(F.desc("start"))
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    flagged = detections.withColumn(
        "inside", (F.max(end).over(left_window) >= end).eqNullSafe(True)
    )

    is_suppressed = F.col("inside")
    for level in priorities[:-1]:
        can_suppress = ~F.col("inside") & (priority > level)
        overlaps_left = F.max(F.when(can_suppress, end)).over(left_window) >= start
        overlaps_right = F.min(F.when(can_suppress, start)).over(right_window) <= end
        is_suppressed |= (priority == level) & (overlaps_left | overlaps_right)
    return flagged.withColumn("suppressed", is_suppressed.eqNullSafe(True)).drop(
        "inside"
    )
