"""Exact Jaccard verification of sets that share a signature, without materializing pairs as rows.

A signature's *pivot* is the most representative set that has it, so two sets that share a signature
also share a pivot. Near-duplicates share hundreds of signatures but only a few pivots.

1. Compare each set with a single pivot, its anchor. Sets that meet the similarity threshold form
   that pivot's *family*, whose members need no pairwise comparison. This resolves most
   near-duplicates in linear time.
2. Partition the remaining candidates for each pivot into blocks of bounded size, and compare each
   pair of blocks (a *tile*) by matrix multiplication within one task. Only link counts and a
   spanning forest are emitted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.batches import from_list_array
from fechadia.llm.hashing import offsets_to_group_ids
from fechadia.operators.skew import many_to_one_join
from fechadia.storage.workspace import materialize_as_parquet

BLOCK_LOAD = 1 << 18

# A set's load is its token count plus this overhead, which also bounds the sets per block.
_SET_LOAD = 256
_TOKENS_PER_PRODUCT = 2048


def families(
    sets_df: DataFrame, pivots_df: DataFrame, threshold_pct: float
) -> DataFrame:
    """Return each set's ``pivots`` along with its ``load``, ``copies`` and ``family``.

    ``family`` is the set's ``anchor`` if their Jaccard similarity is at least ``threshold_pct``
    percent, and the set's own ID otherwise.
    """
    anchors_df = sets_df.select(
        F.col("doc_id").alias("anchor"),
        F.col("n_shingles").alias("anchor_size"),
        F.col("shingles").alias("anchor_shingles"),
    )
    paired_df = many_to_one_join(pivots_df, anchors_df, "anchor").join(
        sets_df, "doc_id"
    )
    overlap = F.size(F.array_intersect("shingles", "anchor_shingles")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("n_shingles") + F.col("anchor_size"), threshold_pct
    )
    return paired_df.select(
        "doc_id",
        "pivots",
        "copies",
        (F.size("shingles") + _SET_LOAD).alias("load"),
        F.when(is_similar, F.col("anchor")).otherwise(F.col("doc_id")).alias("family"),
    )


def find_cross_family_links(
    sets_df: DataFrame,
    families_df: DataFrame,
    threshold_pct: int,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Find links between similar sets that belong to different families.

    Each row holds a ``doc_id``, a partial ``n_links`` count, and ``root``, an ID in the same
    connected component. A set's partial counts sum to its number of cross-family links, each
    weighted by the other set's ``copies``. The ``(doc_id, root)`` edges produce exactly the same
    connected components as those links.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold_pct)

    members_df = families_df.select(
        "doc_id", "family", "load", F.explode("pivots").alias("pivot")
    )
    block_counts_df = materialize_as_parquet(
        _block_counts(members_df, block_load), "blocks"
    )
    blocks_df = many_to_one_join(members_df, block_counts_df, "pivot")
    shingles_df = sets_df.select("doc_id", "n_shingles", "copies", "shingles")
    enriched_df = blocks_df.join(
        shingles_df.join(families_df.select("doc_id", "pivots"), "doc_id"), "doc_id"
    )

    in_main_family = F.col("family") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    main_block = F.col("loose_blocks") + F.pmod(doc_hash, "main_blocks")
    n_partners = F.col("loose_blocks") + F.when(in_main_family, 0).otherwise(
        F.col("main_blocks")
    )
    replicated_df = enriched_df.select(
        *shingles_df.columns,
        "family",
        "pivot",
        F.filter("pivots", lambda other: other < F.col("pivot")).alias(
            "earlier_pivots"
        ),
        F.when(in_main_family, main_block)
        .otherwise(F.pmod(doc_hash, "loose_blocks"))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = replicated_df.withColumns(tile_keys).groupBy("pivot", "low", "high")
    return tiles.applyInArrow(verify_tile, "doc_id long, n_links long, root long")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, sizes: Column | np.ndarray, threshold_pct: float
):
    """Return whether two sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    ``overlap`` is the size of their intersection and ``sizes`` is the sum of their sizes.
    """
    return (100 + threshold_pct) * overlap >= threshold_pct * sizes


def _block_counts(members_df: DataFrame, block_load: int) -> DataFrame:
    """Return the ``main`` family and the block counts for each pivot with multiple families.

    The main family has the largest load, and its blocks are never compared with each other.
    ``main_blocks`` is its block count, and ``loose_blocks`` is the count for all other families.
    """
    family_loads_df = members_df.groupBy("pivot", "family").agg(
        F.sum("load").alias("load")
    )
    block_counts_df = family_loads_df.groupBy("pivot").agg(
        F.max(F.struct("load", "family"))["family"].alias("main"),
        F.ceil(F.max("load") / block_load).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("loose_blocks"),
    )
    return block_counts_df.filter("loose_blocks > 0")


def _find_tile_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[key])) for key in ("low", "high")
    )

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left[name].to_numpy(), right[name].to_numpy()

    overlap = _intersection_sizes(left["shingles"], right["shingles"])
    adjacency = _meets_jaccard_threshold(
        overlap, np.add.outer(*get_column_pair("n_shingles")), threshold_pct
    )
    adjacency &= np.not_equal.outer(*get_column_pair("family"))
    # Deduplicate pairs across pivots by counting each only at its smallest shared pivot.
    adjacency &= (
        _intersection_sizes(left["earlier_pivots"], right["earlier_pivots"]) == 0
    )
    if tile["low"][0] == tile["high"][0]:
        adjacency &= np.less.outer(*get_column_pair("doc_id"))

    ids, (left_copies, right_copies) = np.concatenate(
        get_column_pair("doc_id")
    ), get_column_pair("copies")
    n_links = np.concatenate([adjacency @ right_copies, left_copies @ adjacency])
    links = pa.table(
        {"doc_id": ids, "n_links": n_links, "root": _min_component_ids(adjacency, ids)}
    )
    return links.filter(n_links > 0)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sides = [from_list_array(lists.combine_chunks()) for lists in (left, right)]
    vocabulary = pc.unique(
        pc.filter(sides[0][0], pc.is_in(sides[0][0], pa.array(sides[1][0])))
    )
    sparse_indices = [
        (
            offsets_to_group_ids(offsets),
            pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy(),
            len(offsets) - 1,
        )
        for tokens, offsets in sides
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _TOKENS_PER_PRODUCT):
        chunk_size = min(_TOKENS_PER_PRODUCT, len(vocabulary) - start)
        incidence_matrices = []
        for rows, columns, n_sets in sparse_indices:
            in_chunk = (start <= columns) & (columns < start + chunk_size)
            incidence_matrices.append(np.zeros((n_sets, chunk_size), np.float32))
            incidence_matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence_matrices[0] @ incidence_matrices[1].T).astype(np.int64)
    return overlap


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's connected component.

    ``ids`` holds the IDs for the rows of ``adjacency``, followed by those for its columns.
    """
    rows, columns = np.nonzero(adjacency)
    columns += len(adjacency)
    min_ids = ids.copy()
    while (min_ids[rows] != min_ids[columns]).any():
        np.minimum.at(min_ids, rows, min_ids[columns])
        np.minimum.at(min_ids, columns, min_ids[rows])
    return min_ids
