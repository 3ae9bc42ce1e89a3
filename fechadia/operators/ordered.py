"""Skew-resistant running sums, ranks and quantiles that never process a whole group in one task.

A window partitioned by key sorts all of that key's rows in a single task. These operators split the
sort order into blocks instead: windows run within each block, and only one summary row per block is
sorted across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fechadia.functions.money import integer_divide
from fechadia.operators.skew import lookup_join
from fechadia.storage.workspace import checkpoint_to_workspace

# A 64-bit position is split into levels of 16, 24 and the remaining 24 bits. Positions are unique,
# so no window partition exceeds 2^24 rows, regardless of their distribution.
LEVEL_BITS = (16, 24)

_VALUE_BLOCK_BITS = 16

StepFunction = Callable[[Column, Column], Column]


def get_top_k_per_group(
    df: DataFrame, key: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``key``, with their row number in ``place``.

    Spark keeps only ``k`` rows per key in each task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    sums: Mapping[str, Column],
    wanted_blocks: Column | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a running sum ``<name>`` and total ``<name>_overall`` per ``keys`` for each of ``sums``.

    ``block`` must be non-decreasing in ``order``. The block, keys and summed values must be non-null.
    ``wanted_blocks`` is a predicate on the keys, ``<name>_before``, ``<name>_after`` (the running
    sum at the start and end of a block) and ``<name>_overall``. Rows in non-matching blocks still
    contribute to the sums, but are filtered out before the shuffle that sorts the rows. If
    ``distinct`` is set, rows are deduplicated first.
    """

    def prepare_rows(input_df: DataFrame) -> DataFrame:
        return (input_df.distinct() if distinct else input_df).withColumn(
            "_block", block
        )

    block_key = [*keys, "_block"]
    block_sums = _compute_block_sums(prepare_rows(df), keys, sums)
    if wanted_blocks is not None:
        block_sums = checkpoint_to_workspace(block_sums.filter(wanted_blocks))
        with_block_id = df.withColumn("_block", block)
        df = lookup_join(
            with_block_id, block_sums.select(block_key), block_key, "semi"
        ).drop("_block")

    block_window = Window.partitionBy(block_key).orderBy(*order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        n: F.col(f"{n}_before") + F.sum(v).over(running_window) for n, v in sums.items()
    }
    boundary_columns = [
        f"{name}_{suffix}" for name in sums for suffix in ("before", "after")
    ]
    return (
        prepare_rows(df)
        .join(block_sums, block_key)
        .withColumns(running_sums)
        .drop("_block", *boundary_columns)
    )


def _compute_block_sums(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Return one row per block with each running sum before and after it, and the group total."""
    block_totals = df.groupBy(*keys, "_block").agg(
        *[F.sum(v).alias(n) for n, v in sums.items()]
    )
    running_window = Window.partitionBy(*keys).orderBy("_block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_columns = {}
    for name in sums:
        sum_columns[f"{name}_after"] = F.sum(name).over(running_window)
        sum_columns[f"{name}_before"] = sum_columns[f"{name}_after"] - F.col(name)
        sum_columns[f"{name}_overall"] = F.sum(name).over(full_window)
    return block_totals.withColumns(sum_columns).drop(*sums)


def add_global_running_sums(
    df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Apply ``add_running_sums`` across all rows. ``order`` must have no ties.

    Spark's range partitions serve as blocks. Their boundaries come from sampling, so they are
    checkpointed to prevent a recomputed task from seeing different boundaries.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    return add_running_sums(
        checkpoint_to_workspace(partitioned), [], order, F.col("_range"), sums
    ).drop("_range")


def ceil_share(count: Column, share: Fraction) -> Column:
    """Return ``ceil(share * count)`` using integer arithmetic."""
    return integer_divide(
        count * share.numerator + share.denominator - 1, share.denominator
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles of the integer column ``value`` per ``keys``, one column each.

    Quantile q is the value at rank ceil(q * n) among the n values in ascending order. Duplicate
    values are pre-aggregated before the shuffle, so only distinct values are sorted.
    """
    target_ranks = {
        name: ceil_share(F.col("rank_overall"), q) for name, q in quantiles.items()
    }
    ranked = add_running_sums(
        df.groupBy(*keys, value).count(),
        keys=keys,
        order=[value],
        block=F.shiftright(value, _VALUE_BLOCK_BITS),
        sums={"rank": F.col("count")},
    )
    return ranked.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col("rank") >= rank, F.col(value))).alias(name)
            for name, rank in target_ranks.items()
        ]
    )


def accumulate_steps(
    df: DataFrame,
    key: str,
    position: str,
    value: Column,
    step: StepFunction,
    name: str,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``step(previous value, value)`` per ``key``.

    ``position`` must be a 64-bit integer that is unique within ``key``, and both must be non-null.
    The previous value is null for each key's first row. Positions that span fewer than 64 bits need
    fewer ``level_bits``.
    """
    accumulated = _accumulate_runs(
        df, key, _Run(position, value, value, F.lit(0)), step, level_bits
    )
    return accumulated.select(*df.columns, F.col("_sum").alias(name))


def level_block_id(position: str, level_bits: Sequence[int]) -> Column:
    """Return the block ID of ``position`` at the lowest level in ``level_bits``.

    The top level has a single block. Making the ID non-nullable stops the optimizer from adding a
    different null filter to each branch that reads the blocks, which would prevent shuffle reuse.
    """
    return (
        F.coalesce(F.shiftright(position, level_bits[0]), F.lit(0))
        if level_bits
        else F.lit(0)
    )


class _Run(NamedTuple):
    """A run of consecutive rows: its position, first and last values, and sum of internal steps."""

    place: str
    first: Column
    last: Column
    inner_steps: Column


def _accumulate_runs(
    runs: DataFrame, key: str, run: _Run, step: StepFunction, level_bits: Sequence[int]
) -> DataFrame:
    """Add ``_sum``, the running sum at the start of each run.

    Recurses by treating each block of runs as a single run at the next level.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(run.place)
    boundary_step = step(F.lag(run.last).over(block_window), run.first)
    if level_bits:
        # The step into a block's first run is computed one level up, where its predecessor is known.
        boundary_step = F.when(
            F.row_number().over(block_window) > 1, boundary_step
        ).otherwise(0)
    runs = runs.withColumn("_block", level_block_id(run.place, level_bits))
    runs = runs.withColumn("_added", boundary_step + run.inner_steps)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = runs.withColumn(
        "_sum", F.sum("_added").over(running_window) - run.inner_steps
    )
    if not level_bits:
        return local_sums

    blocks = runs.groupBy(key, F.col("_block").alias("_place")).agg(
        F.min_by(run.first, run.place).alias("_first"),
        F.max_by(run.last, run.place).alias("_last"),
        F.sum("_added").alias("_steps"),
    )
    block_run = _Run("_place", F.col("_first"), F.col("_last"), F.col("_steps"))
    block_offsets = _accumulate_runs(
        blocks, key, block_run, step, level_bits[1:]
    ).select(key, F.col("_place").alias("_block"), F.col("_sum").alias("_start"))
    return local_sums.join(block_offsets, [key, "_block"]).withColumn(
        "_sum", F.col("_start") + F.col("_sum")
    )
