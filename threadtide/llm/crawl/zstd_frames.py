"""Zstandard framing for WARC files: a dictionary in a leading skippable frame, then one frame per record."""

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import zstandard

# Magic numbers and field widths of the Zstandard format (RFC 8878), and WARC's reserved dictionary frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
MAGIC_BYTES = LENGTH_BYTES = CHECKSUM_BYTES = 4
BLOCK_HEADER_BYTES = 3
RLE_BLOCK_TYPE = 1

# Frames with a larger declared or decompressed size are reported as errors to avoid exhausting task memory.
MAX_FRAME_BYTES = 2**30
# A chunk of this size decompresses to at most 32 MB.
DECOMPRESS_CHUNK_BYTES = 2**10


class ArchiveError(ValueError):
    """Raised when an archive, frame or record is invalid."""


def _read_exact(stream: BinaryIO, count: int) -> bytes:
    data = stream.read(count)
    if len(data) < count:
        raise ArchiveError("the file ends inside a frame")
    return data


def _decode_little_endian(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_compressed_frame(stream: BinaryIO, magic: bytes) -> bytes:
    """Read one frame, using the block headers to find its end so that corrupt content can be skipped."""
    header = magic + _read_exact(stream, 1)
    try:
        header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
        has_checksum = zstandard.get_frame_parameters(header).has_checksum
    except zstandard.ZstdError as error:
        raise ArchiveError(f"bad frame header: {error}") from error
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exact(stream, BLOCK_HEADER_BYTES))
        block_header = _decode_little_endian(parts[-1])
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        parts.append(
            _read_exact(stream, 1 if block_type == RLE_BLOCK_TYPE else block_size)
        )
    return b"".join([*parts, _read_exact(stream, CHECKSUM_BYTES * has_checksum)])


def _read_skippable_frame(stream: BinaryIO, magic: bytes) -> bytes:
    length_field = _read_exact(stream, LENGTH_BYTES)
    if _decode_little_endian(length_field) > MAX_FRAME_BYTES:
        raise ArchiveError("the frame is too large")
    return (
        magic + length_field + _read_exact(stream, _decode_little_endian(length_field))
    )


def _decompress_in_chunks(
    decompressor: zstandard.ZstdDecompressor, frame: bytes
) -> bytes:
    """Decompress a frame with no declared size. Memory use scales with the content, not the size limit."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    for start in range(0, len(frame), DECOMPRESS_CHUNK_BYTES):
        content += decoder.decompress(frame[start : start + DECOMPRESS_CHUNK_BYTES])
        if len(content) > MAX_FRAME_BYTES:
            raise ArchiveError("the frame is too large")
    if not decoder.eof:
        raise ArchiveError("the frame is cut off")
    return bytes(content)


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        content_size = zstandard.frame_content_size(frame)
        if content_size > MAX_FRAME_BYTES:
            raise ArchiveError("the frame is too large")
        return (
            _decompress_in_chunks(decompressor, frame)
            if content_size < 0
            else decompressor.decompress(frame)
        )
    except zstandard.ZstdError as error:
        raise ArchiveError(f"bad frame: {error}") from error


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress_frame(zstandard.ZstdDecompressor(), dictionary)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise ArchiveError(f"bad dictionary: {error}") from error


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes | ArchiveError]]:
    """Yield each record frame's offset with either its decompressed content or an `ArchiveError`.

    Reading continues past corrupt content, but stops once frame boundaries can no longer be determined.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(MAGIC_BYTES):
            if magic == zstandard.FRAME_HEADER:
                frame = _read_compressed_frame(stream, magic)
                try:
                    yield offset, _decompress_frame(decompressor, frame)
                except ArchiveError as error:
                    yield offset, error
            elif _decode_little_endian(magic) in SKIPPABLE_MAGICS:
                frame = _read_skippable_frame(stream, magic)
                if (
                    offset == 0
                    and _decode_little_endian(magic) == DICTIONARY_FRAME_MAGIC
                ):
                    decompressor = _create_decompressor(
                        frame[MAGIC_BYTES + LENGTH_BYTES :]
                    )
            else:
                raise ArchiveError("no Zstandard frame starts here")
            offset += len(frame)
    except ArchiveError as error:
        yield offset, error


def write_frames(
    stream: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write the dictionary, if non-empty, followed by one frame per record, and return the record count."""
    if dictionary:
        stream.write(DICTIONARY_FRAME_MAGIC.to_bytes(MAGIC_BYTES, "little"))
        stream.write(len(dictionary).to_bytes(LENGTH_BYTES, "little") + dictionary)
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=compression_dict, write_checksum=True
    )
    count = 0
    for record in records:
        stream.write(compressor.compress(record))
        count += 1
    return count
