"""Skew-tolerant joins for data with hot keys, such as the walk-in account."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from fechadia.session import get_shuffle_partitions
from fechadia.storage.workspace import checkpoint_to_workspace

# Session config key for the maximum size, in bytes, of a broadcast lookup.
BROADCAST_LIMIT = "spark.fechadia.broadcastLimit"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_WORD_BYTES = 8
_VARIABLE_TYPES = (StringType, BinaryType, ArrayType)
_HOT_SHARE = 0.001
_HOT_SAMPLE = 0.01
_SALTS_PER_PARTITION = 4
_TRACKED_KEYS = 10_000
_SKETCH_MERGERS = 256
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "left",
    even_rows: bool = False,
    sized_like: DataFrame | None = None,
    few_matches: bool = False,
) -> DataFrame:
    """Join a large DataFrame, whose ``key`` may be skewed or null, to a ``lookup`` of unknown size.

    The lookup is measured first. If it fits the session's ``BROADCAST_LIMIT``, it is broadcast and
    ``rows`` is not shuffled; otherwise the join is salted. ``how`` is 'left', 'inner', 'semi' or
    'anti'. Measuring evaluates the lookup, so checkpoint an expensive one, or pass a cheaper
    DataFrame as ``sized_like`` to give an upper bound on its size.

    Set ``even_rows`` if ``rows`` has no hot keys, to skip the pass that detects them. Set
    ``few_matches`` if most rows have no match: a Bloom filter then keeps them out of the shuffle,
    at the cost of an extra scan of ``rows``.
    """
    keys = [key] if isinstance(key, str) else key
    lookup = lookup.dropna(subset=keys)
    limit = int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    if (
        limit > 0
        and measure_hash_table_bytes(lookup if sized_like is None else sized_like)
        <= limit
    ):
        return rows.join(F.broadcast(lookup), keys, how)
    # The Bloom filter needs matching key types: equal values of different types hash differently.
    if (
        limit > 0
        and few_matches
        and rows.select(keys).dtypes == lookup.select(keys).dtypes
    ):
        candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys, limit)
        joined = salted_join(candidates, lookup, keys, how, even_rows)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return salted_join(rows, lookup, keys, how, even_rows)


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: list[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match ``lookup`` and those that definitely do not.

    Each lookup key sets a few bits in one word of a broadcast Bloom filter, capped at ``limit``
    bytes. A saturated filter yields more false positives, but never false negatives.
    """
    max_words = limit // (_ROW_OVERHEAD_BYTES + 2 * _WORD_BYTES)
    num_words = max(min(lookup.count() // _KEYS_PER_WORD, max_words), 1)
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    # Each bit position takes six bits of the hash; the remaining bits select the word.
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", one, position) for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))

    bloom_filter = checkpoint_to_workspace(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    even_rows: bool = False,
    even_lookup: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each side's hot keys in proportion to their frequency.

    Matching rows on the other side are replicated once per salt. Hot keys are detected by sampling,
    which affects partitioning but never the result. Adaptive query execution handles any remaining
    skew. ``even_rows`` and ``even_lookup`` skip sampling for a side known to have no hot keys.
    """
    lookup = lookup.dropna(subset=keys)
    row_salt_counts = None if even_rows else _get_hot_key_salt_counts(rows, keys)
    if how in ("semi", "anti"):
        lookup = lookup.select(keys).distinct()
        lookup_salt_counts = None
    else:
        lookup_salt_counts = (
            None if even_lookup else _get_hot_key_salt_counts(lookup, keys)
        )

    salt_cols = []
    if row_salt_counts is not None:
        salt_cols.append("_row_salt")
        rows, lookup = _salt_and_replicate(rows, lookup, row_salt_counts, salt_cols[-1])
    if lookup_salt_counts is not None:
        salt_cols.append("_lookup_salt")
        lookup, rows = _salt_and_replicate(
            lookup, rows, lookup_salt_counts, salt_cols[-1]
        )
    joined = rows.join(
        lookup.withColumn("_found", F.lit(True)), [*keys, *salt_cols], how
    )
    if lookup_salt_counts is not None:
        # A hot lookup key always has a match, so drop the replicas whose salt matched nothing.
        joined = joined.filter(lookup_salt_counts.isNull() | F.col("_found"))
    return joined.drop(*salt_cols, "_found")


def many_to_one_join(
    rows: DataFrame, unique_lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` against a lookup that grows with the data but is unique on ``key``."""
    return salted_join(rows, unique_lookup, [key], how, even_lookup=True)


def _get_hot_key_salt_counts(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return the salt count for each row's key (null unless hot), or None if no key is hot."""
    serialized_key = _serialize_key(rows.select(keys).schema)
    sample = (
        rows.select(keys)
        .sample(_HOT_SAMPLE, seed=0)
        .select(serialized_key.alias("key"))
    )
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salt_counts = {
        hot_key.key_value: math.ceil(
            total_salts * hot_key.approx_rows / hot_key.column_rows
        )
        for hot_key in find_heavy_hitters(
            sample, ["key"], max(_HOT_SHARE, 1 / total_salts)
        ).collect()
        if hot_key.approx_rows > 1
    }
    if not salt_counts:
        return None
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(
        serialized_key.isin(list(salt_counts)), salt_count_map[serialized_key]
    )


def _serialize_key(keys: StructType) -> Column:
    """Serialize key columns of any type to a collision-free string, empty if any is null."""
    key_strings = [
        (
            F.hex(key.name)
            if isinstance(key.dataType, BinaryType)
            else F.col(key.name).cast("string")
        )
        for key in keys
    ]
    parts = [F.concat(F.length(text), F.lit(":"), text) for text in key_strings]
    return F.coalesce(F.concat(*parts), F.lit(""))


def _salt_and_replicate(
    skewed_side: DataFrame, other_side: DataFrame, salt_counts: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = F.coalesce(salt_counts, F.lit(1))
    return (
        skewed_side.withColumn(name, row_salt(skewed_side, num_salts)),
        other_side.withColumn(name, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def row_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a hash-based salt in ``[0, num_salts)`` for each row.

    Unlike a random salt, it is stable across task retries. The hash includes the input partition
    id, so even large numbers of identical rows are spread across salts.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)


def measure_hash_table_bytes(rows: DataFrame) -> int:
    """Estimate the bytes ``rows`` takes in a hash table. Arrays and structs must hold no strings."""

    def get_variable_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return F.array_size(field.name).cast("long") * _WORD_BYTES
        return F.octet_length(field.name)

    variable_fields = [
        f for f in rows.schema if isinstance(f.dataType, _VARIABLE_TYPES)
    ]
    row_count, *sizes = rows.agg(
        F.count("*"), *[F.sum(get_variable_bytes(f)) for f in variable_fields]
    ).first()
    struct_words = sum(
        1 + len(f.dataType) for f in rows.schema if isinstance(f.dataType, StructType)
    )
    fixed_row_bytes = _ROW_OVERHEAD_BYTES + _WORD_BYTES * (
        len(rows.columns) + struct_words
    )
    return row_count * fixed_row_bytes + sum(size or 0 for size in sizes)


def find_heavy_hitters(rows: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Find values making up about ``share`` or more of each integer or string column, in one pass.

    Tasks keep a fixed-size frequent-items sketch, which overestimates by at most 0.022% of the
    column's rows. Sketches are merged in two stages so that no single task receives all of them.
    """
    if share < 10 / _TRACKED_KEYS:
        raise ValueError(
            f"the sketch can't tell shares below {10 / _TRACKED_KEYS} from noise"
        )
    values = rows.unpivot([], columns, "key_column", "value").dropna()
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGERS
    partial_sketches = values.groupBy("key_column", merge_bucket).agg(
        F.expr(f"approx_top_k_accumulate(value, {_TRACKED_KEYS})").alias("sketch"),
        F.count("*").alias("column_rows"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS})").alias("sketch"),
        F.sum("column_rows").alias("column_rows"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_TRACKED_KEYS})"))
    frequent_items = merged_sketches.select(
        "key_column", estimates.alias("key_value", "approx_rows"), "column_rows"
    )
    return frequent_items.filter(F.col("approx_rows") >= share * F.col("column_rows"))
