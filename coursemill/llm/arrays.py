"""NumPy helpers for ragged arrays, and compact serialization of integer arrays for shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

PACKED_SEGMENT_TYPE = "struct<width byte, bytes binary>"

# The smallest values that require 2, 3, ..., 8 bytes.
_BYTE_WIDTH_THRESHOLDS = np.array([1 << 8 * width for width in range(1, 8)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def join_bytes(values: pa.Array, separator: bytes = b" ") -> bytes:
    """Join UTF-8 strings or binary values with a separator."""
    list_array = pa.LargeListArray.from_arrays(
        [0, len(values)], values.cast(pa.large_binary())
    )
    return pc.binary_join(list_array, pa.scalar(separator, pa.large_binary()))[
        0
    ].as_py()


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_signed(values: np.ndarray) -> bytes:
    """Zigzag-encode signed integers and compress them with `pack`."""
    return pack(2 * np.abs(values.astype(np.int64)) - (values < 0))


def unpack_signed(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_signed` into signed integers."""
    zigzag = unpack(packed).view(np.int64)
    return (zigzag >> 1) ^ -(zigzag & 1)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each non-empty segment of non-negative integers into a `PACKED_SEGMENT_TYPE` struct.

    Each segment uses the byte width of its largest value. Unlike `pack`, the per-segment overhead
    is negligible, so segments can be as short as one value.
    """
    values = values.astype("<u8")
    lengths = np.diff(offsets)
    widths = 1 + _BYTE_WIDTH_THRESHOLDS.searchsorted(
        np.maximum.reduceat(values, offsets[:-1]), "right"
    )
    low_bytes = values.view(np.uint8)[_low_byte_mask(widths, lengths)]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(widths * lengths).astype(np.int32)),
        pa.py_buffer(low_bytes),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return pa.StructArray.from_arrays(
        [widths.astype(np.int8), packed], ["width", "bytes"]
    )


def unpack_segments(segments: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode any rows produced by `pack_segments` into uint64 values and segment offsets."""
    widths, packed = segments.combine_chunks().flatten()
    lengths = pc.binary_length(packed).to_numpy() // widths.to_numpy()
    values = np.zeros(8 * lengths.sum(), np.uint8)
    values[_low_byte_mask(widths.to_numpy(), lengths)] = np.frombuffer(
        join_bytes(packed, b""), np.uint8
    )
    return values.view("<u8"), lengths_to_offsets(lengths)


def _low_byte_mask(widths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(8) < widths[:, None], lengths, axis=0).ravel()
