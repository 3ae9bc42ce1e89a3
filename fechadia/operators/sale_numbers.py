"""Unwrapping and gap detection for senders' five-digit sale counters, which wrap from 99999 to 0."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fechadia.operators.ordered import LEVEL_BITS, accumulate_steps, level_block_id
from fechadia.storage.workspace import checkpoint_to_workspace

COUNTER_DIGITS = 5
COUNTER_PERIOD = 10**COUNTER_DIGITS

# Fewer than 64 bits, so that adding one to a bitmap word never overflows.
_WORD_BITS = 60


def unwrap_sale_numbers(lines: DataFrame) -> DataFrame:
    """Keep lines that start with a sale number, adding ``venda_id`` and the unwrapped ``long_id``.

    Within a sender's lines, a jump of more than half the counter period is a wraparound: forward if
    the number decreases, backward if it increases (e.g. a late line from before the wraparound).
    """

    def get_wrap_direction(previous: Column, current: Column) -> Column:
        delta = current - previous
        half_period = COUNTER_PERIOD // 2
        return (
            F.when(delta < -half_period, 1).when(delta > half_period, -1).otherwise(0)
        )

    counter = F.substring("texto", 1, COUNTER_DIGITS)
    numbered_lines = lines.filter(
        counter.rlike(f"^[0-9]{{{COUNTER_DIGITS}}}")
    ).withColumn("venda_id", counter.try_cast("int"))
    with_cycle = accumulate_steps(
        numbered_lines,
        "origem_id",
        "linha_id",
        F.col("venda_id"),
        get_wrap_direction,
        "cycle",
    )
    long_id = F.col("cycle") * COUNTER_PERIOD + F.col("venda_id")
    return with_cycle.withColumn("long_id", long_id).drop("cycle")


def find_sequence_gaps(rows: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the maximal ranges of integers missing between each ``key``'s sequence numbers.

    Gaps are found hierarchically, first within blocks of numbers and then between the blocks'
    ranges, so no single task sorts all of a key's numbers.
    """
    ranges = checkpoint_to_workspace(
        _find_contiguous_ranges(rows, key, sequence_col)
    ).withColumn("place", F.col("low"))
    block_window = Window.partitionBy(key, "block").orderBy("low")
    gaps = []
    for level in range(len(LEVEL_BITS) + 1):
        ranges = ranges.withColumn("block", level_block_id("place", LEVEL_BITS[level:]))
        start = F.col("high") + 1
        end = F.lead("low").over(block_window) - 1
        gaps.append(ranges.select(key, start.alias("gap_start"), end.alias("gap_end")))
        ranges = ranges.groupBy(key, F.col("block").alias("place")).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    gap_size = F.col("gap_end") - F.col("gap_start") + 1
    return (
        reduce(DataFrame.union, gaps)
        .withColumn("missing", gap_size)
        .filter(gap_size > 0)
    )


def _find_contiguous_ranges(rows: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return disjoint ranges from ``low`` to ``high`` that cover exactly each key's numbers.

    Numbers are packed into bitmap words for the shuffle, making a dense sequence 60 times smaller.
    """
    value = F.col(sequence_col).cast("long")
    bits = F.col("bits")
    bit_index = F.col("place")
    offset = F.pmod(value, F.lit(_WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    bitmaps = rows.groupBy(key, (value - offset).alias("base")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    run_starts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    shifted_bits = F.call_function("shiftright", bits, bit_index)
    run_length = F.bit_count(shifted_bits.bitwiseAND(F.bitwise_not(shifted_bits + 1)))
    low = F.col("base") + bit_index
    return (
        bitmaps.withColumn("place", F.explode(F.lit(list(range(_WORD_BITS)))))
        .filter(F.getbit(run_starts, bit_index) == 1)
        .select(key, low.alias("low"), (low + (run_length - 1)).alias("high"))
    )
