"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file sequentially.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the seek table's skippable frame and its footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

# Struct formats for the seek table's header, entries (compressed and decompressed size) and footer.
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. Records never span frames."""

    def __init__(self, frame_bytes: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._content = bytearray()
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._content += frame
        self._open_frame.clear()

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table, and return the file contents."""
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._content += (
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._content


class SeekableReader:
    """Provides random access to the frames of a file written by `SeekableWriter`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        footer_offset = max(0, file.size() - footer_bytes)
        footer = file.read_at(footer_bytes, footer_offset).ljust(footer_bytes)
        self.frame_count, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "the file does not end in a seek table of the expected kind"
            )
        table_bytes = self.frame_count * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
