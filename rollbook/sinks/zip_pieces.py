"""Build a ZIP file from independently compressed chunks, so many tasks can produce one workbook.

Deflate streams that end in a sync flush can be concatenated (RFC 1951), so the final task only
copies bytes. The standard `zipfile` module does not accept precompressed data.
"""

import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import BinaryIO, NamedTuple

_UINT32_MAX = 0xFFFFFFFF
_ZIP64_FROM = _UINT32_MAX
_ZIP64_VERSION = 45
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_DOS_EPOCH_DATE = 0x21


class CompressedChunk(NamedTuple):
    """Compressed bytes, with the size and CRC-32 of the uncompressed data."""

    packed: bytes
    size: int
    crc: int

    @property
    def packed_size(self) -> int:
        """The compressed size in bytes."""
        return len(self.packed)


class ChunkMetadata(NamedTuple):
    """A chunk's sizes and CRC-32, enough to write the ZIP header before its bytes are read."""

    packed_size: int
    size: int
    crc: int


def compress(content: bytes) -> CompressedChunk:
    """Compress `content` into one chunk of an archive member."""
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    packed = compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return CompressedChunk(packed, len(content), zlib.crc32(content))


def write_zip(
    stream: BinaryIO,
    members: Mapping[str, Sequence[CompressedChunk | ChunkMetadata]],
    packed: Iterable[bytes] = (),
) -> None:
    """Write a ZIP archive, using ZIP64 fields for sizes and offsets of 4 GiB or more.

    `packed` supplies the compressed bytes for each `ChunkMetadata` in order and is consumed lazily.
    """
    central_dir, packed = b"", iter(packed)
    for name, chunks in members.items():
        local_header, dir_entry = _headers(name.encode(), chunks, stream.tell())
        central_dir += dir_entry
        stream.write(local_header)
        for chunk in chunks:
            stream.write(
                chunk.packed if isinstance(chunk, CompressedChunk) else next(packed)
            )
        stream.write(_FINAL_DEFLATE_BLOCK)
    entry_count = len(members)
    dir_offset = stream.tell()
    stream.write(central_dir)
    if dir_offset >= _ZIP64_FROM:
        versions = (_ZIP64_VERSION, _ZIP64_VERSION)
        zip64_record = struct.pack(
            "<Q2H2I4Q",
            44,
            *versions,
            0,
            0,
            entry_count,
            entry_count,
            len(central_dir),
            dir_offset
        )
        zip64_locator = struct.pack("<IQI", 0, stream.tell(), 1)
        stream.write(b"PK\x06\x06" + zip64_record + b"PK\x06\x07" + zip64_locator)
        dir_offset = _UINT32_MAX
    end_record = struct.pack(
        "<4H2IH", 0, 0, entry_count, entry_count, len(central_dir), dir_offset, 0
    )
    stream.write(b"PK\x05\x06" + end_record)


def _headers(
    name: bytes, chunks: Sequence[CompressedChunk | ChunkMetadata], offset: int
) -> tuple[bytes, bytes]:
    """Build the local file header and central directory entry for a member at `offset`."""
    size = sum(chunk.size for chunk in chunks)
    compressed_size = sum(chunk.packed_size for chunk in chunks) + len(
        _FINAL_DEFLATE_BLOCK
    )
    version, local_extra, central_extra = 20, b"", b""
    if max(size, compressed_size, offset) >= _ZIP64_FROM:
        local_extra = struct.pack("<2H2Q", 1, 16, size, compressed_size)
        central_extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
        version = _ZIP64_VERSION
        size = _UINT32_MAX
        compressed_size = _UINT32_MAX
        offset = _UINT32_MAX
    common_fields = struct.pack("<5H", version, 0, zlib.DEFLATED, 0, _DOS_EPOCH_DATE)
    common_fields += struct.pack(
        "<3IH", reduce(_combine_crc, chunks, 0), compressed_size, size, len(name)
    )
    central_fields = struct.pack("<4H2I", len(central_extra), 0, 0, 0, 0, offset)
    return (
        b"PK\x03\x04"
        + common_fields
        + struct.pack("<H", len(local_extra))
        + name
        + local_extra,
        b"PK\x01\x02"
        + common_fields[:2]
        + common_fields
        + central_fields
        + name
        + central_extra,
    )


def _combine_crc(crc: int, piece: CompressedChunk | ChunkMetadata) -> int:
    """Combine the running CRC-32 with the next chunk's.

    CRC-32 is linear, so advance `crc` over `piece.size` zero bytes, then XOR in the chunk's CRC.
    """
    return zlib.crc32(bytes(piece.size), crc ^ _UINT32_MAX) ^ _UINT32_MAX ^ piece.crc
