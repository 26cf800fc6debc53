"""CRC-32 of many spans of one byte buffer at once.

A CRC is linear over XOR: each byte adds a value that depends only on the byte
and its distance from the end of the span, and the length adds a constant.
The values of all distances in a block come from one table, so the checksums
of all spans are one table lookup and one ``bitwise_xor.reduceat``.  Spans
longer than a block are cut into blocks from their end, and each block's value
is moved on by the bytes that follow it.
"""

from __future__ import annotations

import functools

import numpy as np

BLOCK = 64        # bytes whose distances the table covers
SLICE = 1 << 14   # blocks looked up at a time, so that work arrays stay in cache
POLYNOMIAL = 0xEDB88320


@functools.cache
def _by_distance() -> np.ndarray:
    """Value of a byte (second index) that ``distance`` (first index) bytes follow, as one flat table."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(POLYNOMIAL), first >> 1)
    rows = [first]
    for _ in range(BLOCK - 1):
        rows.append(first[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    return np.concatenate(rows)


@functools.cache
def _zeros(power: int) -> np.ndarray:
    """What 2 ** ``power`` zero bytes make of each of a register's four bytes."""
    if power == 0:
        one = _by_distance()[:256]
        low = np.arange(256, dtype=np.uint32)
        return np.stack([one, low, low << 8, low << 16])
    half = _zeros(power - 1)
    return _apply(half, half)


def _apply(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (table[0][values & 0xFF] ^ table[1][(values >> 8) & 0xFF] ^ table[2][(values >> 16) & 0xFF] ^ table[3][values >> 24])


def _advance(values: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Registers after ``zeros`` more zero bytes each."""
    for power in range(int(zeros.max(initial=0)).bit_length()):
        values = np.where((zeros >> power) & 1, _apply(_zeros(power), values), values)
    return values


@functools.cache
def _of_length() -> np.ndarray:
    """The constant of each length up to a block."""
    return _length_constant(np.arange(BLOCK + 1))


def _length_constant(lengths: np.ndarray) -> np.ndarray:
    return ~_advance(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)


def _block_values(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR of the byte values of blocks of 1 to ``BLOCK`` bytes."""
    table, out = _by_distance(), np.empty(len(ends), np.uint32)
    for k in range(0, len(ends), SLICE):
        size = lengths[k:k + SLICE]
        after = np.cumsum(size)
        # Of every byte: how many bytes of its block follow it, and its place in ``data``.
        distance = np.repeat(after - 1, size) - np.arange(after[-1])
        place = np.repeat(ends[k:k + SLICE] - 1, size) - distance
        out[k:k + SLICE] = np.bitwise_xor.reduceat(table[(distance << 8) + data[place]], after - size)
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every ``data[start:end]``; no span may be empty."""
    lengths = ends - starts
    if lengths.max(initial=0) <= BLOCK:
        return _block_values(data, ends, lengths) ^ _of_length()[lengths]
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    follow = (np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum())) * BLOCK
    block_ends = np.repeat(ends, blocks) - follow
    values = _block_values(data, block_ends, np.minimum(block_ends - np.repeat(starts, blocks), BLOCK))
    return np.bitwise_xor.reduceat(_advance(values, follow), first) ^ _length_constant(lengths)
