"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical texts, keeping one representative of each.
2. Prune texts with too few shared shingles to match any other text (``shared_shingles``).
3. Sort the remaining texts' shingles by frequency and compute prefix signatures (``prefixes``).
4. Verify sets that share a signature by exact comparison (``verification``).

Each step is materialized in the workspace, so losing an executor only reruns part of one step.
Joins on potentially skewed keys (digest, shingle, signature or pivot) are salted, and their other
side is first aggregated to one row per key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import MetricArrays, to_list_array, compute_text_metrics
from fechadia.llm.hashing import shingle_sets
from fechadia.llm.prefixes import CLASS_LIMITS, prefix_signatures
from fechadia.llm.shared_shingles import count_shared_shingles
from fechadia.llm.text import drop_documents, select_document_columns, null_to_empty
from fechadia.llm.verification import BLOCK_LOAD, families, find_cross_family_links
from fechadia.operators.components import find_connected_components
from fechadia.operators.skew import lookup_join, many_to_one_join
from fechadia.storage.workspace import materialize_as_parquet

_SIGNATURE_BATCH_SIZE = 128
_SIGNATURE_SCHEMA = "doc_id long, typical double, signature long"


def cluster_near_duplicates(
    documents: DataFrame,
    percent: int = 75,
    width: int = 5,
    count_links: bool = True,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``%. ``component_id`` is the smallest id in the component. Shingles are
    compared by 64-bit hash. Disabling ``count_links`` omits ``n_links`` and compares far fewer
    near-duplicates. ``class_limits`` and ``block_load`` affect performance, never results.

    A text with fewer than ``width`` words is treated as one shingle. A null or blank text has no
    shingles or links. Rows with a null id are dropped; for duplicate ids, the row with the most
    shingles is used. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")

    def count_shingles(texts: pa.Array) -> MetricArrays:
        return {"n_shingles": np.diff(shingle_sets(texts, width)[1])}

    digest = F.unhex(F.sha2(null_to_empty("text"), 256))
    texts = (
        select_document_columns(documents)
        .dropna(subset="doc_id")
        .withColumn("digest", digest)
    )
    shingle_counts = compute_text_metrics(texts, count_shingles, "n_shingles long")
    deduped_by_id = shingle_counts.groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "digest")).alias("text")
    )
    sizes = materialize_as_parquet(deduped_by_id.select("doc_id", "text.*"), "sizes")
    by_text = sizes.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    representatives = materialize_as_parquet(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "originals",
    )

    sets = _sort_shingles_by_frequency(
        _find_candidate_sets(texts, representatives, percent, width), percent
    )
    # Jaccard distance is a metric: sets within half the allowed distance of one set are all linked.
    family_percent = (100 + percent) / 2 if count_links else percent
    pivots = materialize_as_parquet(
        _select_pivots(sets, percent, class_limits), "pivots"
    )
    family_members = materialize_as_parquet(
        families(sets, pivots, family_percent), "families"
    )
    cross_links = materialize_as_parquet(
        find_cross_family_links(sets, family_members, percent, block_load), "links"
    )

    roots = find_connected_components(
        family_members.select("doc_id", "family").union(
            cross_links.select("doc_id", "root")
        )
    )
    clusters = representatives.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    columns = [F.coalesce("root", "doc_id").alias("component_id")]
    if count_links:
        clusters = clusters.join(
            _count_links_to_other_texts(family_members, cross_links), "doc_id", "left"
        )
        columns.append(
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    clusters_by_digest = clusters.select("digest", *columns)
    return (
        many_to_one_join(sizes, clusters_by_digest, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .drop("digest")
        .fillna(0)
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Drop all but the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, percent, width, count_links=False)
    return drop_documents(
        documents,
        materialize_as_parquet(clusters.filter("component_id < doc_id"), "duplicates"),
    )


def _find_candidate_sets(
    texts: DataFrame, representatives: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the ``shingles`` of each representative whose prefix contains a shared shingle."""

    def compute_shingles(batch: pa.Array) -> MetricArrays:
        return {"shingles": to_list_array(*shingle_sets(batch, width))}

    n_shingles = (
        representatives.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0]
        or 0
    )
    shared_counts = representatives.join(
        count_shared_shingles(texts, width, n_shingles), "doc_id"
    )
    linkable = shared_counts.filter(
        100 * F.col("n_shared") >= percent * F.col("n_shingles")
    )
    candidates = materialize_as_parquet(linkable.drop("n_shared"), "linkable")
    candidate_texts = lookup_join(
        texts, candidates, ["doc_id", "digest"], "inner"
    ).drop("digest")
    return materialize_as_parquet(
        compute_text_metrics(
            candidate_texts.distinct(), compute_shingles, "shingles array<long>"
        ),
        "sets",
    )


def _sort_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Keep only each set's shared ``shingles``, sorted rarest first, and add ``frequencies``."""
    tokens = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequencies = materialize_as_parquet(
        tokens.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    ranked = (
        many_to_one_join(tokens, frequencies, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .join(sets.drop("shingles"), "doc_id")
        .filter(100 * F.size("ranked").cast("long") >= percent * F.col("n_shingles"))
    )
    columns = {
        "shingles": F.col("ranked.shingle"),
        "frequencies": F.col("ranked.count"),
    }
    return materialize_as_parquet(
        ranked.withColumns(columns).drop("ranked"), "ranked-sets"
    )


def _select_pivots(
    sets: DataFrame, percent: int, class_limits: tuple[int, ...]
) -> DataFrame:
    """Return the ``pivots`` and top-scoring pivot (``anchor``) of each set that shares a signature.

    A set's typicality score increases with the frequency of its shingles. Among near-duplicates,
    the one with the fewest edits scores highest; it is close to most of the others and shares most
    of their signatures.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                chunk = batch.slice(start, _SIGNATURE_BATCH_SIZE)
                list_columns = [
                    chunk[name].to_numpy(False) for name in ("shingles", "frequencies")
                ]
                rows = zip(*list_columns, chunk["n_shingles"].to_pylist())
                signatures = [
                    prefix_signatures(*row, percent, class_limits) for row in rows
                ]
                row_indices = np.repeat(
                    np.arange(len(chunk)),
                    [len(row_signatures) for row_signatures in signatures],
                )
                repeated_rows = chunk.select(["doc_id", "typical"]).take(row_indices)
                yield repeated_rows.append_column(
                    "signature", pa.array(np.concatenate(signatures))
                )

    log_sum = F.aggregate("frequencies", F.lit(0.0), lambda total, n: total + F.ln(n))
    # A tiny offset from the id hash breaks ties consistently across signatures.
    typicality = log_sum / F.col("n_shingles") + F.hash("doc_id") / 2.0**48
    signatures_df = sets.withColumn("typical", typicality).mapInArrow(
        compute_signatures, _SIGNATURE_SCHEMA
    )
    index = materialize_as_parquet(signatures_df, "signatures")
    signature_stats = index.groupBy("signature").agg(
        F.max_by("doc_id", "typical").alias("pivot"),
        F.max("typical").alias("typical"),
        F.count("*").alias("holders"),
    )
    shared_signatures = materialize_as_parquet(
        signature_stats.filter("holders > 1").drop("holders"), "shared-signatures"
    )
    doc_pivots = (
        many_to_one_join(index.drop("typical"), shared_signatures, "signature")
        .drop("signature")
        .distinct()
    )
    return doc_pivots.groupBy("doc_id").agg(
        F.collect_list("pivot").alias("pivots"),
        F.max_by("pivot", "typical").alias("anchor"),
    )


def _count_links_to_other_texts(
    family_members: DataFrame, cross_links: DataFrame
) -> DataFrame:
    """Return ``n_links`` per representative, summing within-family and cross-family links."""
    family_sizes = materialize_as_parquet(
        family_members.groupBy("family").agg(F.sum("copies").alias("total")),
        "family-sizes",
    )
    members_with_totals = many_to_one_join(
        family_members.select("doc_id", "family", "copies"), family_sizes, "family"
    )
    within_family_counts = members_with_totals.selectExpr(
        "doc_id", "total - copies AS n_links"
    )
    partial_counts = within_family_counts.unionByName(cross_links.drop("root"))
    return partial_counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
