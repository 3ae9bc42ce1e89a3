"""Reader and writer for token shards: Arrow IPC files of fixed-length token sequences.

Each row is one sequence, and every batch except the last has the same number of rows. A sequence
can therefore be located by integer division and read zero-copy from a memory-mapped file.

| Column | Description |
|---|---|
| ``input_ids`` | documents packed end to end; only the file's last sequence is padded, with 0 |
| ``attention_mask`` | false on padding |
| ``doc_ids``, ``doc_starts`` | IDs and offsets of the documents that start in the sequence |
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fechadia.llm.batches import to_list_array, from_list_array
from fechadia.llm.hashing import offsets_to_group_ids

BATCH_SEQUENCES = 256


class ShardWriter:
    """Packs documents into sequences of ``length`` token IDs and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype) -> None:
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._ids = np.zeros(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, starts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, where ``starts`` holds each document's offset in ``token_ids``."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self.n_tokens += len(token_ids)
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write(BATCH_SEQUENCES)

    def finish(self) -> None:
        if len(self._ids):
            self._write(-(-len(self._ids) // self._length))
        self._writer.close()

    def _write(self, n_sequences: int) -> None:
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        padding = (0, size - len(token_ids))
        offsets = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        )
        n_docs = offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(token_ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), self._length
            ),
            to_list_array(self._doc_ids[:n_docs], offsets),
            to_list_array(
                (self._starts[:n_docs] % self._length).astype(np.int32), offsets
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[n_docs:]
        self._starts = self._starts[n_docs:] - size


class Shard:
    """Provides random access to a shard's sequences for training data loaders."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * BATCH_SEQUENCES
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask, zero-copy for a memory-mapped file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch = self._reader.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's ID, token offset within the shard, and token IDs."""
        doc_id, doc_start, chunks = None, None, []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            unpadded_length = batch["attention_mask"].flatten().true_count
            starts, offsets = from_list_array(batch["doc_starts"])
            starts = starts + offsets_to_group_ids(offsets) * self.length
            continuation, *new_doc_chunks = np.split(
                batch["input_ids"].flatten().to_numpy()[:unpadded_length], starts
            )
            chunks.append(continuation)
            shard_offsets = (
                starts + batch_index * BATCH_SEQUENCES * self.length
            ).tolist()
            for next_id, next_start, token_ids in zip(
                batch["doc_ids"].flatten().to_pylist(), shard_offsets, new_doc_chunks
            ):
                if doc_start is not None:
                    yield doc_id, doc_start, np.concatenate(chunks)
                doc_id = next_id
                doc_start = next_start
                chunks = [token_ids]
        yield doc_id, doc_start, np.concatenate(chunks)
