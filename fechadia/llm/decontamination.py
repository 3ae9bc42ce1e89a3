"""Finding benchmark items inside documents, by MinHash containment search and an exact check.

A short item hardly moves the Jaccard similarity with a long document, so signatures of equal
length can't find it. The sketches are therefore asymmetric, and tuned per partition of item sizes
as in Zhu et al., "LSH Ensemble" (VLDB 2016):

- An item's sketch is its k smallest shingle hashes. Each size partition gets the smallest k at
  which a document that contains the item shares several of them.
- A document's sketch is its hashes up to the largest one in those sketches, so it grows with the
  document. The share of an item's sketch found there estimates the containment.
- Shingles that many items share, such as a prompt template, come last in a sketch. Otherwise every
  document that quotes the template would be paired with every one of those items.

Only documents with enough shared hashes are read again, and each is compared shingle by shingle
with its own candidates alone.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.text import (
    drop_documents,
    select_document_columns,
    keep_documents,
    null_to_empty,
)
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import materialize_as_parquet

# Asking for several shared hashes keeps one stock phrase from making a document a candidate.
_SHARED_HASHES = 3
# A shingle in more items than this belongs to a template. That changes the work, not the result.
_TEMPLATE_ITEMS = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    percent: int = 75,
    width: int = 5,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """The pairs in which a document holds ``percent`` or more of an item's different shingles.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (the item's), ``n_found`` and ``containment``.
    Words are runs of letters and digits in lower case. No pair is false. One at the threshold is
    missed with a probability of ``miss_rate`` at most, and a whole item never is.

    An item of fewer than ``width`` words is looked for as a whole, and one without words matches
    nothing. Repeated items count once. Rows that share a ``doc_id`` are searched as one document;
    rows without one, and null or empty texts, match nothing. Texts of any length are searched
    whole, other columns are ignored, and an empty table on either side gives no rows.
    """
    texts = select_document_columns(documents).dropna()
    items = materialize_as_parquet(
        _shingle_benchmark_items(benchmark, width), "benchmark-items"
    )
    different = items.drop("item_id").dropDuplicates(["item"])
    wanted = different.withColumn("shingle", F.explode("shingles")).drop("shingles")
    sketches = materialize_as_parquet(
        _build_item_sketches(wanted, percent, miss_rate), "item-sketches"
    )
    ceilings = dict(sketches.groupBy("width").agg(F.max("hash")).collect()) or {
        width: 0
    }
    candidates = materialize_as_parquet(
        _find_candidate_pairs(texts, sketches, ceilings), "candidates"
    )

    suspect = _explode_shingles(keep_documents(texts, candidates), list(ceilings)).drop(
        "width"
    )
    held = lookup_join(suspect, wanted.select("shingle"), "shingle", "semi").distinct()
    verified = (
        lookup_join(candidates, wanted.drop("width"), "item", "inner")
        .join(held, ["doc_id", "shingle"], "semi")
        .groupBy("doc_id", "item", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .filter(100 * F.col("n_found") >= percent * F.col("n_shingles"))
    )
    named = lookup_join(
        materialize_as_parquet(verified, "leaks"),
        items.select("item", "item_id"),
        "item",
        "inner",
    )
    containment = (F.col("n_found") / F.col("n_shingles")).alias("containment")
    return named.select("doc_id", "item_id", "n_shingles", "n_found", containment)


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows, with all their columns, in which ``contamination`` finds no item."""
    return drop_documents(
        documents, find_contamination(documents, benchmark, **options)
    )


def sketch_length(largest: int, percent: int, miss_rate: float) -> int:
    """The number of smallest hashes to keep for items of up to ``largest`` shingles.

    For short items, a few more than a document may lack leave no room for a miss. For longer ones
    the sketch is a sample, and a binomial tail bounds the chance that too little of it is found.
    """
    may_lack = largest * (100 - percent) // 100
    share = percent / 100
    for length in count(_SHARED_HASHES):
        missed = sum(
            math.comb(length, hits) * share**hits * (1 - share) ** (length - hits)
            for hits in range(_SHARED_HASHES)
        )
        if length >= may_lack + _SHARED_HASHES or missed <= miss_rate:
            return length


def _build_item_sketches(
    shingles: DataFrame, percent: int, miss_rate: float
) -> DataFrame:
    """A row per item and hash of its sketch. Partition p has the sizes from 2^p up to 2^(p+1).

    A sketch that avoids a template is no fair sample of its item. It is therefore longer than what
    a document may lack, which leaves no room for a miss.
    """
    hashed = shingles.withColumn("hash", F.xxhash64("shingle")).drop("shingle")
    templates = hashed.groupBy("hash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "hash")
    items = (
        lookup_join(hashed, templates, "hash")
        .groupBy("item", "width", "n_shingles")
        .agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
        .withColumn("partition", F.length(F.bin("n_shingles")) - 1)
    )
    lengths = {
        p: sketch_length(2 ** (p + 1) - 1, percent, miss_rate) for p in range(31)
    }
    overlap = F.ceil(F.col("n_shingles") * percent / 100)
    needed = F.least(F.lit(_SHARED_HASHES), overlap)
    certain = F.when(
        F.array_max("ranked.count") > 0, F.col("n_shingles") - overlap + needed
    )
    length = F.coalesce(certain, _lookup_by_key(lengths, "partition")).cast("int")
    sketch = F.explode(F.slice("ranked.hash", 1, length))
    return items.select("item", "width", needed.alias("needed"), sketch.alias("hash"))


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, ceilings: dict[int, int]
) -> DataFrame:
    """Each ``doc_id`` and ``item`` whose sketches share the hashes ``needed``."""
    hashed = _explode_shingles(texts, list(ceilings)).withColumn(
        "hash", F.xxhash64("shingle")
    )
    sketched = hashed.filter(F.col("hash") <= _lookup_by_key(ceilings, "width")).select(
        "doc_id", "hash"
    )
    shared = lookup_join(sketched, sketches.drop("width"), "hash", "inner").distinct()
    counted = shared.groupBy("doc_id", "item", "needed").count()
    return counted.filter("count >= needed").select("doc_id", "item")


def _shingle_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Items with words. ``item`` stands for the words, so ids may be null or repeated."""
    worded = (
        benchmark.select("item_id", _words()).filter(F.size("words") > 0).distinct()
    )
    own_width = F.least(F.size("words"), F.lit(width))
    shingled = worded.select(
        "item_id",
        F.md5(F.concat_ws(" ", "words")).alias("item"),
        own_width.alias("width"),
        F.array_distinct(_shingles(own_width)).alias("shingles"),
    )
    return shingled.withColumn("n_shingles", F.size("shingles").cast("long"))


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Shifted copies of the words are zipped: unlike a lambda, that runs in generated code."""
    worded = texts.select("doc_id", _words())

    def of_width(width: int) -> DataFrame:
        n_shingles = F.greatest(F.size("words") - width + 1, F.lit(0))
        shifted = [F.slice("words", first + 1, n_shingles) for first in range(width)]
        windows = worded.select("doc_id", F.inline(F.arrays_zip(*shifted)))
        shingle = F.concat_ws(" ", *windows.columns[1:])
        return windows.select(
            "doc_id", F.lit(width).alias("width"), shingle.alias("shingle")
        )

    return reduce(DataFrame.unionByName, map(of_width, widths))


def _words() -> Column:
    # Naming a-z first spares most characters the lookup of their Unicode category.
    parts = F.split(F.lower(null_to_empty("text")), r"[^a-z\p{L}\p{M}\p{N}]+")
    return F.array_remove(parts, "").alias("words")


def _shingles(width: Column) -> Column:
    last = F.size("words") - width + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, width))
    )


def _lookup_by_key(values: dict[int, int], key: str) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col(key)
    ]
