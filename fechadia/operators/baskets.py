"""Market basket analysis. A basket is the set of products one customer bought on one day.

The walk-in account's daily basket contains much of the catalogue, so baskets are never exploded
into one row per pair. Instead, co-occurrences are counted per product over batches of baskets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fechadia.operators.ordered import get_top_k_per_group
from fechadia.operators.skew import lookup_join
from fechadia.session import get_shuffle_partitions
from fechadia.storage.workspace import checkpoint_to_workspace

# Number of basket entries a task processes at a time, to limit memory usage.
ENTRIES_PER_BATCH = 4_000_000
# Pairing is quadratic in basket size, so a task pairs only this many of a basket's products.
LEADING_PRODUCTS = 256


def daily_baskets(sales: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``products`` per customer and day; catalogue size limits each array."""
    entries = sales.select("cliente_id", "data_venda", "produto_id").dropna()
    products = F.sort_array(F.collect_set("produto_id")).alias("products")
    return entries.groupBy("cliente_id", "data_venda").agg(products)


def count_baskets_per_product(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``produto_id``."""
    entries = baskets.select(F.explode("products").alias("produto_id"))
    return entries.groupBy("produto_id").agg(F.count("*").alias("baskets"))


def split_large_baskets(baskets: DataFrame, leading: int) -> DataFrame:
    """Split large baskets into suffixes and repartition them across tasks to mitigate skew.

    In each returned ``products`` array, the first ``leading`` items are to be paired with all
    later items. Small baskets are neither split nor shuffled.
    """
    size = F.size("products")
    product_lists = baskets.filter(size > 1).select(
        F.col("products").cast("array<long>")
    )
    start = F.explode(F.sequence(F.lit(1), size, F.lit(leading))).alias("start")
    large_baskets = product_lists.filter(size > leading).select("products", start)
    suffixes = large_baskets.select(
        F.slice("products", "start", size).alias("products")
    )
    repartitioned = suffixes.repartition(get_shuffle_partitions(baskets.sparkSession))
    return product_lists.filter(size <= leading).union(repartitioned)


def count_product_pairs(
    baskets: DataFrame,
    entries_per_batch: int = ENTRIES_PER_BATCH,
    leading: int = LEADING_PRODUCTS,
) -> DataFrame:
    """Count the baskets (``together``) containing each co-occurring product pair, ``low`` < ``high``.

    For each product, a task counts the products that follow it in its baskets. Tasks emit only
    these partial counts, which Spark then sums.
    """
    columns = ["low", "high", "together"]

    def count_batch_pairs(product_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        product_ids, entries, basket_counts = np.unique(
            product_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        sizes = product_lists.value_lengths().to_numpy()
        # Count each entry's successors within its basket, then group entry positions by product.
        successor_counts = (
            np.repeat(np.cumsum(sizes), sizes) - np.arange(len(entries)) - 1
        )
        successor_counts[np.repeat(sizes, sizes) - successor_counts > leading] = 0
        positions_by_product = np.split(
            np.argsort(entries, kind="stable"), np.cumsum(basket_counts)[:-1]
        )
        for product_id, positions in zip(product_ids, positions_by_product):
            # Concatenate the ranges of entries that follow each occurrence of this product.
            lengths = successor_counts[positions]
            offsets = np.repeat(positions + 1 + lengths - np.cumsum(lengths), lengths)
            successors = entries[offsets + np.arange(len(offsets))]
            high_indices, counts = np.unique(successors, return_counts=True)
            if len(high_indices):
                low_ids = np.full(len(high_indices), product_id)
                yield pa.record_batch(
                    [low_ids, product_ids[high_indices], counts], columns
                )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, entry_count = [], 0
        for batch in batches:
            buffer.append(batch["products"])
            entry_count += len(buffer[-1].flatten())
            if entry_count >= entries_per_batch:
                yield from count_batch_pairs(pa.concat_arrays(buffer))
                buffer, entry_count = [], 0
        if buffer:
            yield from count_batch_pairs(pa.concat_arrays(buffer))

    product_lists = split_large_baskets(baskets, leading)
    partial_counts = product_lists.mapInArrow(
        count_partition_pairs, "low long, high long, together long"
    )
    return partial_counts.groupBy("low", "high").agg(
        F.sum("together").alias("together")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``count_product_pairs`` row in both directions, as ``produto_id`` and ``other_id``."""
    directions = F.array(F.array("low", "high"), F.array("high", "low"))
    return pairs.withColumn("view", F.explode(directions)).select(
        F.col("view")[0].alias("produto_id"),
        F.col("view")[1].alias("other_id"),
        "together",
    )


def get_top_related_products(sales: DataFrame, k: int, min_together: int) -> DataFrame:
    """Return each product's top ``k`` co-occurring products, with confidence and lift.

    Products in fewer than ``min_together`` baskets cannot reach that minimum support in any pair,
    so they are pruned before pairing.
    """
    baskets = pruned_baskets = checkpoint_to_workspace(
        daily_baskets(sales).select("products")
    )
    basket_counts = checkpoint_to_workspace(count_baskets_per_product(baskets))
    infrequent = basket_counts.filter(F.col("baskets") < min_together).select(
        "produto_id"
    )
    if not infrequent.isEmpty():
        pruned_baskets = checkpoint_to_workspace(
            daily_baskets(lookup_join(sales, infrequent, "produto_id", "anti"))
        )
    pairs = symmetrize_pairs(
        count_product_pairs(pruned_baskets).filter(F.col("together") >= min_together)
    )
    top_pairs = get_top_k_per_group(
        pairs, "produto_id", [F.desc("together"), "other_id"], k
    )
    confidence = F.col("together") / F.col("baskets")
    lift = confidence / (F.col("other_baskets") / baskets.count())
    return (
        top_pairs.join(basket_counts, "produto_id")
        .join(basket_counts.toDF("other_id", "other_baskets"), "other_id")
        .select(
            "produto_id",
            "place",
            "other_id",
            "together",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )
