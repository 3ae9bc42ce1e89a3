"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a skippable frame, so any Zstandard reader can still read the file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int) -> None:
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        self.n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end with a plain Zstandard seek table")
        table_bytes = self.n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, source.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._source.read_at(end - start, start))
