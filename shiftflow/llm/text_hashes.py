"""Vectorised 64-bit fingerprints of words, word shingles and byte windows.

All functions work on UTF-8 bytes with numpy, give the same values in every
process, and need memory in proportion to the text they are given.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = b" \t\n\r\x0b\x0c"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd numbers."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(_BASE)) | np.uint64(1)


_BYTE_VALUES = constants(256, 1)
_WORD_BYTE_VALUES = _BYTE_VALUES.copy()
_WORD_BYTE_VALUES[list(_WHITE)] = 0
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_WHITE)] = False
_SHINGLE_FACTORS = constants(SHINGLE_WORDS + 1, 2)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def _pieces(data: bytes) -> list[bytes]:
    """Cut long data before white space, so that no word is split."""
    if len(data) <= _PIECE_BYTES:
        return [data]
    pieces, start = [], 0
    while start < len(data):
        end = start + _PIECE_BYTES
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        pieces.append(data[start:end])
        start = end
    return pieces


def word_hashes(data: bytes) -> np.ndarray:
    """One fingerprint per word; words are parted by ASCII white space, A-Z count as a-z."""
    found = []
    for piece in _pieces(data.lower()):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.take(_IS_WORD, codes)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = np.flatnonzero(begins)
        if len(starts):
            powers, inverses = _power_tables(len(codes))
            values = np.take(_WORD_BYTE_VALUES, codes)
            values *= powers[:len(codes)]
            sums = np.add.reduceat(values, starts)
            found.append(mix(sums * inverses[starts]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_beginnings(data: bytes, lengths: tuple[int, ...]) -> np.ndarray:
    """Fingerprints of each word's first bytes, a column per length, and last of the whole word.

    Words are parted as in :func:`word_hashes`. Whole words have odd numbers and beginnings even
    ones; a beginning is 0 where the word is not longer than it.
    """
    found = [np.zeros((0, len(lengths) + 1), np.uint64)]
    for piece in _pieces(data.lower()):
        codes = np.frombuffer(piece, np.uint8)
        edges = np.flatnonzero(np.diff(np.take(_IS_WORD, codes), prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = prefix_sums(codes)
        columns = [np.where(starts + k < ends, window_hashes(sums, starts, np.minimum(starts + k, ends)),
                            np.uint64(0)) & ~np.uint64(1) for k in lengths]
        found.append(np.column_stack((*columns, window_hashes(sums, starts, ends) | np.uint64(1))))
    return np.concatenate(found)


def shingle_set(data: bytes) -> np.ndarray:
    """Sorted fingerprints of the text's distinct five-word shingles.

    A text of fewer words counts as one shingle; one without words has none.
    """
    words = word_hashes(data)
    return word_windows(words, min(SHINGLE_WORDS, len(words)))


def word_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted fingerprints of the distinct runs of ``width`` words (five at most)."""
    count = len(words) - width + 1
    if not len(words) or count < 1:
        return np.zeros(0, np.uint64)
    sums = words[:count] * _SHINGLE_FACTORS[0]
    for k in range(1, width):
        sums += words[k:k + count] * _SHINGLE_FACTORS[k]
    found = mix(sums + _SHINGLE_FACTORS[width])
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running hash sums from which :func:`window_hashes` cuts windows of any length."""
    powers, _ = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(np.take(_BYTE_VALUES, codes) * powers[:len(codes)], out=sums[1:])
    return sums


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte windows ``[start, end)``; equal bytes give equal values."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every window of ``width`` bytes, in order."""
    count = max(0, len(sums) - width)
    _, inverses = _power_tables(len(sums))
    return (sums[width:] - sums[:count]) * inverses[:count]
