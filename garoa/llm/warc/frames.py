"""Split a stream into Zstandard frames (RFC 8878) without decompressing them."""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic number of the skippable frame reserved for a web archive's compression dictionary.
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_CHECKSUM_FLAG = 0x04
_RLE_BLOCK_TYPE = 1


class Frame(NamedTuple):
    """A frame and its file position. ``data`` is the whole frame, or its content if skippable."""

    offset: int
    length: int
    magic: int
    data: bytes


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading skippable frame for an archive compressed with ``dictionary``."""
    content = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content


def _read_exactly(stream: BinaryIO, num_bytes: int) -> bytes:
    data = stream.read(num_bytes)
    if len(data) < num_bytes:
        raise ValueError("archive ends inside a frame")
    return data


def _read_rest_of_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read to the end of a frame using the sizes in its block headers."""
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read_exactly(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else block_size
        )
        if len(frame) > max_bytes:
            raise ValueError(f"frame of over {max_bytes} bytes")
    return bytes(
        frame + _read_exactly(stream, 4) if frame[4] & _CHECKSUM_FLAG else frame
    )


def split_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Yield frames in order. Raises ``ValueError`` or ``ZstdError`` on truncated or invalid input."""
    offset = 0
    while magic_bytes := stream.read(4):
        magic = int.from_bytes(magic_bytes, "little")
        if magic == zstandard.MAGIC_NUMBER:
            data = _read_rest_of_frame(stream, magic_bytes, max_bytes)
            length = len(data)
        elif magic in _SKIPPABLE_MAGICS:
            length = 8 + int.from_bytes(_read_exactly(stream, 4), "little")
            if length > max_bytes:
                raise ValueError(f"frame of over {max_bytes} bytes")
            data = _read_exactly(stream, length - 8)
        else:
            raise ValueError("not a Zstandard frame")
        yield Frame(offset, length, magic, data)
        offset += length


def decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress a frame incrementally, so a forged content size cannot force an allocation."""
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ValueError(f"record of over {max_bytes} bytes")
    return bytes(content)
