"""Weighted source mixing by upsampling and downsampling documents.

Word counts are summed per source to derive each source's target size and sampling rate. Every
document is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional
part of the rate. Text is never grouped by source, so a dominant source does not become a hot key.

A null source is treated as a separate source, and null or blank text has size 0. Duplicate rows are
each counted and get the same number of copies, as do rows with a null id within a source. Empty
input returns no rows. Text is never truncated, and other columns pass through regardless of name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.text import null_safe_join_key, word_count
from fechadia.operators.ordered import add_global_running_sums
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import materialize_as_parquet


def source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (word count by default) per ``source`` as ``source_size``."""
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0))
    return materialize_as_parquet(
        documents.groupBy("source").agg(F.sum(size).alias("source_size")), "sources"
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    ranked = add_global_running_sums(
        sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)}
    )
    weight = F.lit([float(w) for w in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Compute each source's ``target`` size and ``rate`` from its ``source_size`` and ``weight``.

    A budget of ``budget_share`` times the corpus size is allocated by weight. Each target is capped
    at ``max_rate`` times its source's size, and the excess is redistributed to uncapped sources.
    A source with a null or non-positive weight, or a size of 0, gets a target and rate of 0.
    """
    source_limits = materialize_as_parquet(
        sources.select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(max_rate)).alias("limit"),
        ),
        "source-weights",
    )
    target = F.least(
        "limit", F.col("weight") * _size_per_weight(source_limits, budget_share)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return source_limits.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _size_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Compute the target size per unit of weight for uncapped sources, using water-filling."""
    unit_size, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("limit") <= F.col("weight") * unit_size
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(is_capped.cast("int") * F.col("limit")),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return unit_size
        unit_size = max(unit_size, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def sample_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each row as a ``document`` struct with ``copies`` and its source's size, target and rate.

    Sampling uses a hash of ``seed`` and the document id, so it is deterministic across reruns and
    recomputed tasks. Documents whose source is missing from ``rates`` get zero copies.
    """
    join_key = null_safe_join_key("source").alias("source_key")
    packed = documents.select(F.struct("*").alias("document"), join_key)
    with_rates = lookup_join(
        packed, rates.select(join_key, "source_size", "target", "rate"), "source_key"
    )
    rate = F.coalesce("rate", F.lit(0.0))
    uniform_sample = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "document.doc_id"), 11
    ) / float(1 << 53)
    copies = F.floor(rate) + (uniform_sample < rate - F.floor(rate)).cast("long")
    return with_rates.withColumn("copies", copies).drop("source_key")


def mix_corpus(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus, replicating each full row according to ``sample_copy_counts``."""
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    with_copy_counts = sample_copy_counts(documents, rates, seed)
    return with_copy_counts.select("document", F.explode(repeats)).select("document.*")
