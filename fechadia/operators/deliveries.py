"""Data quality and redelivery checks for incoming sales files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.functions.figures import (
    PRODUCT_METRICS,
    finalize_metrics,
    partial_sales_aggs,
)
from fechadia.functions.layout import SALES_LAYOUT, FixedWidthLayout
from fechadia.functions.money import from_cents, sale_cents, sales_total_or_zero
from fechadia.operators.ordered import accumulate_steps, add_running_sums
from fechadia.operators.skew import lookup_join
from fechadia.operators.summaries import BALANCE_KEYS
from fechadia.schemas import TOTAL
from fechadia.storage.workspace import checkpoint_to_workspace

_REJECT_REASONS = ("length", "digits", "date")

# Lines are compared by summing 24-bit words of their SHA-256, so no file can overflow the sums.
_CHECKSUM_WORD_COLUMNS = [f"word_{index}" for index in range(6)]
_HEX_DIGITS_PER_WORD = 6
_LINE_BLOCK_BITS = 16


def score_file_quality(
    lines: DataFrame, max_bad_percent: int, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Return each file's reject counts by reason, quarantine flag (``held``) and released total."""
    line = F.col("texto")
    validated = lines.select(
        "arquivo", layout.fault(line).alias("fault"), *layout.read(line)
    )
    file_stats = validated.groupBy("arquivo").agg(
        F.count("*").alias("line_count"),
        *[
            F.count_if(F.col("fault") == reason).alias(f"bad_{reason}")
            for reason in _REJECT_REASONS
        ],
        (F.count("fault") * 100 > F.count("*") * max_bad_percent).alias("held"),
        sales_total_or_zero(F.isnull("fault")).alias("released_total"),
    )
    released_total = F.when(F.col("held"), 0).otherwise(F.col("released_total"))
    return file_stats.withColumn("released_total", released_total.cast(TOTAL))


def count_defects_per_sender(
    lines: DataFrame, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Return the invalid line count and first line ID per sender, ``field`` and ``defect``.

    A line is counted once for each invalid field.
    """
    line = F.col("texto")
    invalid_lines = lines.filter(~layout.is_valid(line))
    defects = invalid_lines.select(
        "*", F.explode(layout.defects(line)).alias("field", "defect")
    )
    return (
        defects.dropna(subset=["defect"])
        .groupBy("origem_id", "field", "defect")
        .agg(F.count("*").alias("line_count"), F.min("linha_id").alias("first_line"))
    )


def compute_deduplicated_balance(
    lines: DataFrame, layout: FixedWidthLayout = SALES_LAYOUT
) -> DataFrame:
    """Compute the product balance from valid lines, deduplicated per sender.

    This handles both duplicate lines and fully or partially resent files. ``repeated_lines`` and
    ``overstated`` are the lines and amount that the duplicates would otherwise add to the balance.
    """
    line = F.col("texto")
    duplicate_count = F.col("count") - 1
    distinct_lines = (
        lines.filter(layout.is_valid(line)).groupBy("origem_id", line).count()
    )
    sales = distinct_lines.select("count", *layout.read_valid(line))
    aggregated = sales.groupBy(BALANCE_KEYS).agg(
        *partial_sales_aggs(),
        F.sum(duplicate_count).alias("repeated_lines"),
        from_cents(F.sum(duplicate_count * sale_cents())).alias("overstated"),
    )
    return aggregated.select(
        *BALANCE_KEYS,
        *finalize_metrics(PRODUCT_METRICS),
        "repeated_lines",
        "overstated",
    )


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as an earlier file (``original``).

    Ordering lines requires a shuffle, so an order-independent checksum first filters out files with
    no possible match. The remaining candidates are compared by a digest of their numbered lines.
    """
    line_hash = F.xxhash64("texto")
    checksum = F.xxhash64(
        F.count("*"), F.sum(line_hash.bitwiseAND(0xFFFFF)), F.bit_xor(line_hash)
    )
    file_stats = checkpoint_to_workspace(
        lines.groupBy("arquivo").agg(
            F.count("*").alias("line_count"),
            checksum.alias("checksum"),
            F.min("recebido_em").alias("arrived"),
            F.min("linha_id").alias("first_line"),
        )
    )
    duplicate_checksums = (
        file_stats.groupBy("checksum").count().filter(F.col("count") > 1)
    )
    candidates = checkpoint_to_workspace(
        file_stats.join(duplicate_checksums, "checksum", "semi")
    )
    digest = F.array(*map(F.sum, _CHECKSUM_WORD_COLUMNS)).alias("digest")
    digests = _hash_lines(lines, candidates).groupBy("arquivo").agg(digest)
    files_with_digest = checkpoint_to_workspace(candidates.join(digests, "arquivo"))
    originals = files_with_digest.groupBy("digest").agg(
        F.min_by("arquivo", F.struct("arrived", "first_line")).alias("original")
    )
    return (
        files_with_digest.join(originals, "digest")
        .filter(F.col("arquivo") != F.col("original"))
        .select("arquivo", "original", "line_count")
    )


def find_truncated_files(lines: DataFrame) -> DataFrame:
    """Find files that are a prefix of a longer file, e.g. after an interrupted transfer.

    Truncation may occur mid-line, as long as the first line is complete. ``completed_by`` is the
    longer file with the most lines, with ties going to the last by name. Only files that share
    their first line with a file of a different size are compared. A running digest of all preceding
    lines serves as the join key, which avoids pairwise file comparisons.
    """
    first_line_hash = F.min_by(F.xxhash64("texto"), "linha_id").alias("opening")
    size = F.sum(F.octet_length("texto") + 1).alias("size")
    file_stats = checkpoint_to_workspace(
        lines.groupBy("arquivo").agg(size, first_line_hash)
    )
    first_line_groups = file_stats.groupBy("opening").agg(
        (F.min("size") < F.max("size")).alias("uneven")
    )
    candidates = checkpoint_to_workspace(
        file_stats.join(first_line_groups.filter("uneven"), "opening", "semi")
    )
    running_sums = add_running_sums(
        checkpoint_to_workspace(_hash_lines(lines, candidates)),
        keys=["arquivo"],
        order=["line_no"],
        block=F.shiftright("line_no", _LINE_BLOCK_BITS),
        sums={"lines": F.lit(1)}
        | {f"sum_{word}": F.col(word) for word in _CHECKSUM_WORD_COLUMNS},
    )
    prefix_digest = F.array(
        "lines",
        *[F.col(f"sum_{word}") - F.col(word) for word in _CHECKSUM_WORD_COLUMNS],
    )
    keyed_lines = running_sums.select(
        "arquivo", "lines", "lines_overall", "texto", prefix_digest.alias("digest")
    )
    is_last = F.col("lines") == F.col("lines_overall")
    last_lines = checkpoint_to_workspace(keyed_lines.filter(is_last))

    truncation_points = last_lines.select(
        "digest", F.length("texto").alias("cut")
    ).distinct()
    extra_chars = F.length("texto") - F.col("cut")
    has_more_content = ((extra_chars == 0) & ~is_last) | (
        (extra_chars > 0) & (F.col("lines") > 1)
    )
    longest_matches = (
        keyed_lines.join(truncation_points, "digest")
        .filter(has_more_content)
        .groupBy("digest", F.left("texto", "cut").alias("texto"))
        .agg(
            F.max_by("arquivo", F.struct("lines_overall", "arquivo")).alias(
                "completed_by"
            ),
            F.max("lines_overall").alias("completed_lines"),
        )
    )
    return last_lines.join(longest_matches, ["digest", "texto"]).select(
        "arquivo", F.col("lines").alias("line_count"), "completed_by", "completed_lines"
    )


def _hash_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Number the lines of ``files`` and hash ``line_no`` and text into ``_CHECKSUM_WORD_COLUMNS``."""

    def extract_word(index: int) -> Column:
        hex_digits = F.substring(
            "sha", index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD
        )
        return (
            F.conv(hex_digits, 16, 10).cast("long").alias(_CHECKSUM_WORD_COLUMNS[index])
        )

    file_lines = lookup_join(lines, files.select("arquivo"), "arquivo", "semi")
    numbered = accumulate_steps(
        file_lines.select("arquivo", "linha_id", "texto"),
        key="arquivo",
        position="linha_id",
        value=F.col("linha_id"),
        step=lambda previous, current: F.lit(1),
        name="line_no",
    )
    hashed = numbered.withColumn(
        "sha", F.sha2(F.concat_ws(":", "line_no", "texto"), 256)
    )
    return hashed.select(
        "arquivo",
        "line_no",
        "texto",
        *map(extract_word, range(len(_CHECKSUM_WORD_COLUMNS))),
    )
