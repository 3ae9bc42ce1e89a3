"""Tokenized training corpus stored as Arrow shards of fixed-length sequences plus a manifest.

A store is a directory containing ``shards/*.arrow`` (see ``token_shards``) and the Parquet table
``manifest``, which lists the shards in order. Files not in the manifest are not part of the store.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fechadia.llm.batches import (
    CHUNK_BYTES,
    coalesce_batches,
    split_batches,
    limit_arrow_batch_size,
)
from fechadia.llm.encoding import TextEncoder, WordEncoder
from fechadia.llm.files import (
    task_attempt_filename,
    create_file,
    open_file,
    require_new_directory,
)
from fechadia.llm.text import select_document_columns, null_to_empty
from fechadia.llm.token_shards import Shard, ShardWriter
from fechadia.operators.ordered import add_running_sums
from fechadia.storage.filesystem import Location
from fechadia.storage.workspace import materialize_as_parquet

_SHARD_SCHEMA = pa.schema(
    {"shard": pa.int32(), "file": pa.string(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)
_ENCODE_BATCH_BYTES = 4 << 20
_ROW_BYTES = 16
_SHARD_BLOCK_BITS = 12


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = 2048,
    by_word: bool = False,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize each text, append ``eos_id``, and write in id order to the new directory ``path``.

    A single shuffle range-partitions the documents by id, with about ``shard_bytes`` of text per
    partition. Encoding and writing are streamed. ``by_word`` selects the faster ``WordEncoder``.

    Null or empty text produces only ``eos_id``. Every row is written, including duplicates. Ties on
    id are broken by a hash of the text, and null ids sort first. Long texts span multiple
    sequences, extra columns are ignored, and empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    output_dir = require_new_directory(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if by_word else TextEncoder
    max_token_id = max(
        eos_id, *encoder_cls(tokenizer_json).tokenizer.get_vocab().values()
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = coalesce_batches(split_batches(batches), _ENCODE_BATCH_BYTES)
        if (chunk := next(chunks, None)) is None:
            return
        encoder = encoder_cls(tokenizer_json)
        file_name = task_attempt_filename("arrow")
        with create_file(f"{output_dir}/shards", file_name) as sink:
            writer = ShardWriter(
                sink, sequence_length, np.min_scalar_type(max_token_id)
            )
            while chunk is not None:
                token_ids, offsets = encoder.encode(chunk["text"])
                starts = offsets[:-1] + np.arange(len(chunk))
                writer.append(
                    chunk["doc_id"], starts, np.insert(token_ids, offsets[1:], eos_id)
                )
                chunk = next(chunks, None)
            writer.finish()
        shard_id = TaskContext.get().partitionId()
        yield pa.record_batch(
            [[shard_id], [file_name], [writer.n_tokens]], schema=_SHARD_SCHEMA
        )

    partitioned = _partition_by_id_range(
        select_document_columns(documents), shard_bytes
    )
    with limit_arrow_batch_size(spark):
        shards = materialize_as_parquet(
            partitioned.mapInArrow(write_shard, from_arrow_schema(_SHARD_SCHEMA)),
            "shards",
        )
    _build_manifest(shards, sequence_length).write.parquet(f"{output_dir}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``shard`` with its ``file``, sizes, ``first_token`` and ``first_sequence``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token ids,
    including the EOS token, as little-endian unsigned 32-bit integers.
    """
    shards_dir = f"{Location(spark, path).absolute()}/shards"

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(shards_dir, entry["file"]) as source:
                for doc_id, start, ids in Shard(source).documents():
                    rows.append(
                        (
                            doc_id,
                            entry["first_token"] + start,
                            ids.astype("<u4").tobytes(),
                        )
                    )
                    buffered_bytes += ids.nbytes + _ROW_BYTES
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=_DOCUMENT_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_DOCUMENT_SCHEMA)

    manifest = read_manifest(spark, path)
    by_shard = manifest.repartitionById(max(1, manifest.count()), "shard")
    documents = by_shard.mapInArrow(read_shards, from_arrow_schema(_DOCUMENT_SCHEMA))
    n_tokens = F.shiftright(F.octet_length("ids"), 2).cast("long")
    return documents.select("doc_id", "start", n_tokens.alias("n_tokens"), "ids")


def _partition_by_id_range(texts: DataFrame, shard_bytes: int) -> DataFrame:
    total_bytes = (
        texts.agg(F.sum(F.octet_length(null_to_empty("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(total_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    keyed = texts.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    # Including the source partition id lets many identical rows be split across partitions.
    partitioned = keyed.repartitionByRange(n_partitions, "doc_id", "tie", "origin")
    return partitioned.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")


def _build_manifest(shards: DataFrame, sequence_length: int) -> DataFrame:
    shard_stats = shards.withColumn(
        "n_sequences", F.ceil(F.col("n_tokens") / sequence_length)
    )
    sizes = {"first_token": F.col("n_tokens"), "first_sequence": F.col("n_sequences")}
    cumulative = add_running_sums(
        shard_stats, [], ["shard"], F.shiftright("shard", _SHARD_BLOCK_BITS), sizes
    )
    return cumulative.select(
        *shard_stats.columns, *[(F.col(c) - size).alias(c) for c, size in sizes.items()]
    )
