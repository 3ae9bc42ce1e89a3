"""Web archives stored as seekable Zstandard bundles of WARC records, indexed by record id.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. The
index maps each record id to its bundle, frame and offset within that frame, so fetching a record
decompresses only one frame. Data not listed in the index is not part of the archive.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fechadia.llm.batches import split_batches
from fechadia.llm.files import (
    task_attempt_filename,
    create_file,
    open_file,
    require_new_directory,
)
from fechadia.llm.seekable import SeekableReader, SeekableWriter
from fechadia.llm.text import null_to_empty
from fechadia.llm.warc_records import (
    RESPONSE,
    build_warcinfo_record,
    build_page_record,
    parse_pages,
)
from fechadia.operators.skew import lookup_join
from fechadia.session import get_shuffle_partitions
from fechadia.storage.filesystem import Location
from fechadia.storage.workspace import materialize_as_parquet

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original": pa.string(),
        "payload": pa.binary(),
    }
)
_INDEX_BATCH_ROWS = 10_000


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 256 << 20,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to the new directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) is the response
    and the rest are revisits of it. Duplicate rows produce duplicate records with the same record
    id. A null or empty URL is written as ``about:blank``; spaces and other characters invalid in a
    URI are percent-encoded. Pages are never split across frames, extra columns are ignored, and
    empty input produces an empty archive.
    """
    output_dir = require_new_directory(pages.sparkSession, path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for chunk in split_batches(batches, "payload")
            for page in chunk.to_pylist()
        )
        for first_page in page_iter:
            file_name = task_attempt_filename("warc.zst")
            entries = []
            with create_file(f"{output_dir}/bundles", file_name) as sink:
                writer = SeekableWriter(sink, frame_bytes)
                writer.append(build_warcinfo_record(file_name, date))
                for page in chain([first_page], page_iter):
                    if len(entries) == _INDEX_BATCH_ROWS:
                        yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)
                        entries = []
                    record = build_page_record(page, date)
                    position = writer.append(record)
                    entries.append(
                        (
                            page["record_id"],
                            page["page_id"],
                            file_name,
                            *position,
                            len(record),
                        )
                    )
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

    captures = _with_originals(_build_captures(pages), min_revisit_bytes)
    captures.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{output_dir}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset``, ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those in ``record_ids``, skipping frames with no match.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``original`` (the record id that a
    revisit refers to) and ``payload``, which is empty for a revisit.
    """
    bundles_dir = f"{Location(spark, path).absolute()}/bundles"

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(bundles_dir, file_name) as source:
                reader = SeekableReader(source)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    data = reader.frame(frame)
                    records = (
                        data[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(parse_pages(b"".join(records))), _RECORD_SCHEMA
                    )

    index = read_index(spark, path)
    if record_ids is not None:
        index = lookup_join(index, record_ids.select("record_id"), "record_id", "semi")
    positions = index.select("bundle", "frame", "offset", "length")
    by_frame = positions.repartition(get_shuffle_partitions(spark), "bundle", "frame")
    ordered = by_frame.sortWithinPartitions("bundle", "frame", "offset")
    return ordered.mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy each response's ``columns`` to its revisits, with its ``page_id`` as ``refers_to``."""
    referenced_ids = records.select("original").dropna().distinct()
    responses = records.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *[F.col(name).alias(f"original_{name}") for name in columns],
    )
    revisited = responses.join(referenced_ids, "original", "semi").dropDuplicates(
        ["original"]
    )
    joined = lookup_join(
        records, materialize_as_parquet(revisited, "revisited"), "original"
    )
    resolved_cols = {name: F.coalesce(f"original_{name}", name) for name in columns}
    return joined.withColumns(resolved_cols).select(*records.columns, "refers_to")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page with its payload, digest and a record id derived only from the page."""
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    # Format as a UUIDv8, where all bits except the version and variant are application-defined.
    urn = F.regexp_replace(
        page_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-a$4-$5"
    )
    return captures.withColumn("record_id", urn)


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the response's record id, to revisits. Groups digests, not payloads."""
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    duplicates = (
        captures.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.min(sort_key)["record_id"].alias("original"),
            F.count("*").alias("captures"),
        )
        .where("captures > 1")
    )
    joined = lookup_join(
        captures,
        materialize_as_parquet(duplicates.drop("captures"), "payloads"),
        "digest",
    )
    return joined.withColumn("original", F.nullif("original", "record_id"))
