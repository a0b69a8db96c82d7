"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block's minimum is subtracted from its values, which are then bit-packed at the width required
by a chosen percentile. Values that need more bits are patched from an exception list. All fields
are little-endian. Block layout:

    minimum u32, width u8, number of exceptions u8, patch width u8
    the low `width` bits of each of the 128 values
    the position of each exception, u8
    the high `patch width` bits of each exception, with the section padded to a byte boundary
"""

import math

import numpy as np

from tallymill.llm.arrays import bit_length, lengths_to_offsets

BLOCK_VALUES = 128
PERCENTILE = 90.0

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_width", "u1")]
)
_VALUE = np.dtype("<u4")
_VALUE_BITS = 32


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return encoded blocks and their byte sizes, padding the final block with the last value."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = np.concatenate([values, padding]).astype(_VALUE).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1]

    header = np.zeros(len(blocks), _HEADER)
    header["minimum"], header["width"] = minimum, bit_length(cutoff - minimum)
    header["patch_width"] = bit_length(sorted_blocks[:, -1] - minimum) - header["width"]
    blocks -= minimum[:, None]
    overflow = blocks >> header["width"][:, None]
    block_idx, value_idx = np.nonzero(overflow)
    header["patches"] = np.bincount(block_idx, minlength=len(blocks))

    patch_mask = _first(header["patches"])
    positions = np.zeros(patch_mask.shape, np.uint8)
    patches = np.zeros(patch_mask.shape, _VALUE)
    positions[patch_mask], patches[patch_mask] = (
        value_idx,
        overflow[block_idx, value_idx],
    )
    sections = [
        header.view(np.uint8).reshape(-1, _HEADER.itemsize),
        _packed(blocks, header["width"]),
        positions,
        _packed(patches, header["patch_width"]),
    ]
    sizes = _section_sizes(header)
    section_masks = [
        _first(size, section.shape[1]) for size, section in zip(sizes, sections)
    ]
    return np.hstack(sections)[np.hstack(section_masks)].tobytes(), sum(sizes)


def decode_blocks(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all blocks in `data`, given the starting byte offset of each."""
    data = np.frombuffer(data, np.uint8)
    header = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    section_masks = [_first(size) for size in _section_sizes(header)]
    bounds = lengths_to_offsets([mask.shape[1] for mask in section_masks])
    padded_blocks = np.zeros((len(block_offsets), bounds[-1]), np.uint8)
    padded_blocks[np.hstack(section_masks)] = data
    _, low_bits, positions, patch_bits = np.hsplit(padded_blocks, bounds[1:-1])

    values = _unpack_bits(low_bits, header["width"], BLOCK_VALUES)
    patches = _unpack_bits(patch_bits, header["patch_width"], positions.shape[1])
    block_idx, patch_idx = np.nonzero(_first(header["patches"]))
    values[block_idx, positions[block_idx, patch_idx]] |= (
        patches[block_idx, patch_idx] << header["width"][block_idx]
    )
    return (values + header["minimum"][:, None]).ravel()


def _section_sizes(header: np.ndarray) -> list[np.ndarray]:
    width, n_patches, patch_width = (
        header[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    header_sizes = np.full_like(width, _HEADER.itemsize)
    return [
        header_sizes,
        BLOCK_VALUES * width // 8,
        n_patches,
        (n_patches * patch_width + 7) // 8,
    ]


def _first(counts: np.ndarray, n_columns: int | None = None) -> np.ndarray:
    """Return a boolean mask selecting the first `counts[i]` columns of each row `i`."""
    n_columns = counts.max(initial=0) if n_columns is None else n_columns
    return np.arange(n_columns, dtype=np.int16) < counts.astype(np.int16)[:, None]


def _packed(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Bit-pack each row `i` into bytes, keeping the low `widths[i]` bits of each value."""
    count = values.shape[1]
    packed = np.zeros(
        (len(values), -(-count * int(widths.max(initial=0)) // 8)), np.uint8
    )
    for width in np.unique(widths[widths > 0]).tolist():
        row_mask = widths == width
        bits = np.unpackbits(values[row_mask].view(np.uint8), bitorder="little")
        low_bits = bits.reshape(-1, count, _VALUE_BITS)[:, :, :width].reshape(
            -1, count * width
        )
        packed_rows = np.packbits(low_bits, axis=1, bitorder="little")
        packed[row_mask, : packed_rows.shape[1]] = packed_rows
    return packed


def _unpack_bits(packed: np.ndarray, widths: np.ndarray, count: int) -> np.ndarray:
    """Unpack `count` values per row from the output of `_packed`, treating missing bits as 0."""
    values = np.zeros((len(packed), count), _VALUE)
    for width in np.unique(widths[widths > 0]).tolist():
        row_mask = widths == width
        low_bits = np.unpackbits(
            packed[row_mask], axis=1, count=count * width, bitorder="little"
        )
        bits = np.zeros((len(low_bits) * count, _VALUE_BITS), np.uint8)
        bits[:, :width] = low_bits.reshape(-1, width)
        values[row_mask] = (
            np.packbits(bits, bitorder="little").view(_VALUE).reshape(-1, count)
        )
    return values
