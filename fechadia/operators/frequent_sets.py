"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Candidates are generated by joining two frequent itemsets that differ only in their last product.
They are counted in the baskets containing their first (prefix) product, which are split into
partitions of bounded size. Each task loads a partition as a product-by-basket matrix and computes
partial counts by matrix multiplication; Spark then sums them.

MLlib's FP-growth has no maximum itemset size, so a few baskets covering much of the catalogue would
make it intractable.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.operators.baskets import daily_baskets, count_product_pairs
from fechadia.operators.skew import lookup_join
from fechadia.schemas import LONG, record
from fechadia.storage.workspace import checkpoint_to_workspace

# Approximate maximum number of matrix cells per basket partition, which bounds task memory.
CELLS_PER_PART = 4_000_000

_PREFIX_COLUMN = "produto_1"


def find_frequent_itemsets(
    sales: DataFrame,
    max_size: int,
    min_baskets: int,
    min_support: Fraction,
    cells_per_part: int = CELLS_PER_PART,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that meet ``min_baskets`` and ``min_support``.

    Items are listed in ascending order from ``produto_1``; unused columns are null. Infrequent
    products are pruned first, so the support threshold bounds basket size for any catalogue size.
    """
    purchases = sales.select("cliente_id", "data_venda", "produto_id").dropna()
    basket_count = purchases.select("cliente_id", "data_venda").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    frequent_products = (
        purchases.groupBy("produto_id").count().filter(F.col("count") >= min_count)
    )
    pruned = lookup_join(
        purchases,
        checkpoint_to_workspace(frequent_products.select("produto_id")),
        "produto_id",
        "semi",
    )
    basket_hash = F.xxhash64("cliente_id", "data_venda").alias("lot")
    multi_item_baskets = daily_baskets(pruned).filter(F.size("products") > 1)
    baskets = checkpoint_to_workspace(
        multi_item_baskets.select("products", basket_hash)
    )

    is_frequent = F.col("baskets") >= min_count
    item_columns = [f"produto_{size}" for size in range(1, max_size + 1)]
    pairs = checkpoint_to_workspace(
        count_product_pairs(baskets)
        .toDF(*item_columns[:2], "baskets")
        .filter(is_frequent)
    )
    prefixes = checkpoint_to_workspace(_get_prefix_products(pairs, cells_per_part))
    partitioned = checkpoint_to_workspace(
        _partition_baskets_by_prefix(baskets, prefixes)
    )
    all_itemsets = level_itemsets = pairs
    for size in range(3, max_size + 1):
        replicated = lookup_join(
            level_itemsets,
            prefixes.select(_PREFIX_COLUMN, "parts"),
            _PREFIX_COLUMN,
            "inner",
        ).select(
            *item_columns[: size - 1],
            F.explode(F.sequence(F.lit(1), "parts")).alias("part"),
        )
        level_itemsets = checkpoint_to_workspace(
            _count_candidates(partitioned, replicated, item_columns[:size]).filter(
                is_frequent
            )
        )
        all_itemsets = all_itemsets.unionByName(
            level_itemsets, allowMissingColumns=True
        )
    return all_itemsets.select(
        *item_columns, "baskets", (F.col("baskets") / basket_count).alias("support")
    )


def _get_prefix_products(pairs: DataFrame, cells_per_part: int) -> DataFrame:
    """Return products that can prefix a larger itemset, with ``partners`` and a partition count."""
    # A basket is relevant only if it contains two partners, so it counts towards at least two pairs.
    max_cells = F.sum("baskets") / 2 * F.count("*")
    prefixes = pairs.groupBy(_PREFIX_COLUMN).agg(
        F.collect_list("produto_2").alias("partners"),
        F.ceil(max_cells / cells_per_part).alias("parts"),
    )
    return prefixes.filter(F.size("partners") > 1)


def _partition_baskets_by_prefix(baskets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Hash-partition each prefix product's baskets, keeping only that product's ``partners``."""
    exploded = baskets.filter(F.size("products") > 2).withColumn(
        _PREFIX_COLUMN, F.explode("products")
    )
    projected = lookup_join(exploded, prefixes, _PREFIX_COLUMN, "inner").select(
        F.col(_PREFIX_COLUMN).cast(LONG).alias(_PREFIX_COLUMN),
        (F.pmod("lot", "parts") + 1).alias("part"),
        F.array_intersect("products", "partners").alias("products"),
    )
    return projected.filter(F.size("products") > 1)


def _count_candidates(
    baskets: DataFrame, frequent_itemsets: DataFrame, item_columns: list[str]
) -> DataFrame:
    """Count the baskets containing each candidate formed by joining two ``frequent_itemsets``."""
    output_columns = [*item_columns, "baskets"]

    def count_partition(
        key: tuple, basket_table: pa.Table, itemset_table: pa.Table
    ) -> pa.Table:
        product_lists = basket_table["products"].combine_chunks()
        product_ids = product_lists.flatten().to_numpy()
        itemsets = np.unique(
            np.column_stack([itemset_table[name] for name in item_columns[1:-1]]),
            axis=0,
        )
        catalogue = np.union1d(product_ids, itemsets)
        incidence = np.zeros((len(catalogue), len(product_lists)), bool)
        incidence[
            catalogue.searchsorted(product_ids), product_lists.value_parent_indices()
        ] = True

        batches = [np.empty((0, len(output_columns)), np.int64)]
        prefixes, offsets = np.unique(itemsets[:, :-1], axis=0, return_index=True)
        for prefix, suffixes in zip(prefixes, np.split(itemsets[:, -1], offsets[1:])):
            has_prefix = incidence[catalogue.searchsorted(prefix)].all(axis=0)
            matrix = incidence[catalogue.searchsorted(suffixes)][:, has_prefix].astype(
                float
            )
            cooccurrence = np.triu(matrix @ matrix.T, 1).astype(np.int64)
            i, j = cooccurrence.nonzero()
            prefix_items = np.tile([key[0].as_py(), *prefix], (len(i), 1))
            batches.append(
                np.column_stack(
                    [prefix_items, suffixes[i], suffixes[j], cooccurrence[i, j]]
                )
            )
        return pa.table(list(np.concatenate(batches).T), output_columns)

    cogrouped = baskets.groupBy(_PREFIX_COLUMN, "part").cogroup(
        frequent_itemsets.groupBy(_PREFIX_COLUMN, "part")
    )
    partial_counts = cogrouped.applyInArrow(
        count_partition, record(**dict.fromkeys(output_columns, LONG))
    )
    return partial_counts.groupBy(item_columns).agg(F.sum("baskets").alias("baskets"))
