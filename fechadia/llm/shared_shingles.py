"""Count how many of each document's shingles occur elsewhere in the corpus.

Most shingles are unique, and most documents share too few to be near duplicates. This pass finds
the remaining candidates by shuffling about six bytes per shingle, far less than a row per shingle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import to_list_array, split_batches
from fechadia.llm.hashing import offsets_to_group_ids, shingle_sets
from fechadia.session import get_shuffle_partitions

# Small enough relative to the 2^32 possible tags that only about 1 in 2,000 shingles collides.
_SHINGLES_PER_BUCKET = 1 << 21
_CHUNK_BYTES = 2 << 20
_POSTINGS_SCHEMA = (
    "bucket int, tags array<int>, holders array<long>, sharers array<long>"
)


def count_shared_shingles(
    documents: DataFrame, width: int, n_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``n_shared`` for documents with a nonzero shared shingle count.

    ``n_shingles`` is the total size of all shingle sets. Shingles are bucketed by hash and
    identified within a bucket by a 32-bit tag, so collisions may slightly overcount but never
    undercount. Each input chunk emits at most two postings per shingle, enough to prove it is
    shared, so even a shingle that occurs in every document causes no bucket skew.
    """
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(n_shingles / _SHINGLES_PER_BUCKET / n_partitions)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, piece_bytes=_CHUNK_BYTES):
            shingles, offsets = shingle_sets(chunk["text"], width)
            yield _build_postings(
                shingles,
                chunk["doc_id"].to_numpy()[offsets_to_group_ids(offsets)],
                n_buckets,
            )

    postings = documents.select("doc_id", "text").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    buckets = postings.repartitionById(n_partitions, "bucket").groupBy("bucket")
    shared_occurrences = buckets.applyInArrow(
        _find_docs_sharing_shingles, "doc_id long"
    )
    return shared_occurrences.groupBy("doc_id").agg(F.count("*").alias("n_shared"))


def _build_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one row of postings per non-empty bucket.

    Occurrences of a shingle after the second are already known to be shared, so their document
    IDs go in ``sharers`` and are spread across buckets.
    """
    duplicate_indices = np.flatnonzero(pd.Index(shingles).duplicated())
    is_known_shared = np.zeros(len(shingles), bool)
    is_known_shared[duplicate_indices] = pd.Index(
        shingles[duplicate_indices]
    ).duplicated()
    buckets = np.where(is_known_shared, doc_ids + shingles, shingles >> 32) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    posting_indices = order[~is_known_shared[order]]
    shared_indices = order[is_known_shared[order]]
    nonempty_buckets = pd.unique(buckets[order])

    def group_by_bucket(values: np.ndarray, indices: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values[indices],
            np.searchsorted(buckets[indices], np.append(nonempty_buckets, n_buckets)),
        )

    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "tags": group_by_bucket(shingles.astype(np.int32), posting_indices),
            "holders": group_by_bucket(doc_ids, posting_indices),
            "sharers": group_by_bucket(doc_ids, shared_indices),
        }
    )


def _find_docs_sharing_shingles(bucket: pa.Table) -> pa.Table:
    """Return one ``doc_id`` row per occurrence of a shared shingle in the bucket."""
    tags, doc_ids, known_shared_ids = (
        np.concatenate([chunk.flatten() for chunk in bucket[name].chunks])
        for name in ("tags", "holders", "sharers")
    )
    return pa.table(
        {
            "doc_id": np.append(
                known_shared_ids, doc_ids[pd.Index(tags).duplicated(keep=False)]
            )
        }
    )
