"""CRC-32 of many byte spans at once, from tables of each byte's contribution by its distance from the span's end.

A CRC is linear: the checksum of a span is the XOR of what each of its bytes adds, which depends only on the
byte and on how many bytes follow it, and of a constant for the span's length. Spans longer than the tables
are cut into blocks from their end, whose checksums are then joined pair by pair.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
#: Blocks looked up at once, so that one long text does not decide how much memory is in use.
SLICE = 1 << 14
_POLYNOMIAL = 0xEDB88320


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


def _apply(shift: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Checksums after as many more zero bytes as ``shift`` stands for, a table of 4 x 256 values."""
    return shift[0][values & 255] ^ shift[1][(values >> 8) & 255] ^ shift[2][(values >> 16) & 255] ^ shift[3][values >> 24]


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Contributions [distance from the end, byte], and shifts by 1, 2, 4, ... zero bytes."""
    last = _byte_table()
    single = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    shifts = [last[single & 255] ^ (single >> 8)]
    while len(shifts) < 48:
        shifts.append(_apply(shifts[-1], shifts[-1]))
    rows = [last]
    while len(rows) < BLOCK:
        rows.append(_apply(shifts[0], rows[-1]))
    return np.array(rows), shifts


_CONTRIBUTIONS, _SHIFTS = _tables()


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The checksum of as many zero bytes as each length says."""
    state = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        state = np.where((lengths >> bit) & 1, _apply(_SHIFTS[bit], state), state)
    return ~state


_CONSTANTS = _length_constants(np.arange(1024))


def _steps(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run in a row of runs of the given sizes, and each member's distance from its run's end."""
    ends = np.cumsum(sizes)
    later = np.repeat(ends - 1, sizes)
    later -= np.arange(ends[-1])
    return ends - sizes, later


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span; ``data`` holds bytes and no span is empty."""
    lengths = ends - starts
    if not len(lengths):
        return np.empty(0, np.uint32)
    counts = -(-lengths // BLOCK)
    _, later = _steps(counts)
    block_ends = np.repeat(ends, counts) - later * BLOCK
    sizes = np.minimum(block_ends - np.repeat(starts, counts), BLOCK)
    checksums = np.empty(len(sizes), np.uint32)
    for first in range(0, len(sizes), SLICE):
        chosen = slice(first, first + SLICE)
        begins, distance = _steps(sizes[chosen])
        places = np.repeat(block_ends[chosen] - 1, sizes[chosen])
        places -= distance
        distance <<= 8
        distance |= data.take(places)
        checksums[chosen] = np.bitwise_xor.reduceat(_CONTRIBUTIONS.take(distance), begins)
    level = BLOCK.bit_length() - 1
    while len(checksums) > len(lengths):
        _, later = _steps(counts)
        checksums = np.where(later & 1, _apply(_SHIFTS[level], checksums), checksums)
        pairs = later // 2
        new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (later[:-1] == 0)))
        checksums = np.bitwise_xor.reduceat(checksums, new)
        counts, level = -(-counts // 2), level + 1
    long = lengths >= len(_CONSTANTS)
    constants = _CONSTANTS[np.where(long, 0, lengths)]
    constants[long] = _length_constants(lengths[long])
    return checksums ^ constants
