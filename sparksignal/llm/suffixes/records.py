"""Fixed-width records stored as rows of a byte matrix. Integers are big-endian, so rows sort lexicographically."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def pack_matrices(matrices: Iterable[np.ndarray]) -> list[bytes]:
    """Serialize each byte matrix as a shape header followed by its zstd-compressed data."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        len(matrix).to_bytes(4)
        + matrix.shape[1].to_bytes(4)
        + compress(matrix.ravel().data)
        for matrix in matrices
    ]


def unpack_matrices(payloads: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize matrices written by :func:`pack_matrices`."""
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_matrix(packed: bytes) -> np.ndarray:
        shape = int.from_bytes(packed[:4]), int.from_bytes(packed[4:8])
        return np.ndarray(shape, np.uint8, decompress(memoryview(packed)[8:]))

    return list(map(decode_matrix, payloads))


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize and compress a single byte matrix."""
    return pack_matrices([matrix])[0]


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Deserialize a matrix written by :func:`pack_matrix`."""
    return unpack_matrices([packed])[0]


def encode_integers(values: np.ndarray, width: int) -> np.ndarray:
    """Encode non-negative integers as big-endian records of ``width`` bytes."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


def extract_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a record of ``length`` consecutive rows for each start position, zero-padded past the last row."""
    count, width = symbols.shape
    padded = np.append(symbols, np.zeros((length + 3) * width, np.uint8))
    windows = np.ndarray(count + 3, f"V{length * width}", padded, strides=(width,))
    return windows[starts].view(np.uint8).reshape(-1, length * width)


def concat_fields(fields: list[np.ndarray]) -> np.ndarray:
    """Concatenate fields like ``hstack``, but copy each as a single value, which is much faster for narrow fields."""
    records = np.empty(
        (len(fields[0]), sum(field.shape[1] for field in fields)), np.uint8
    )
    offset = 0
    for field in fields:
        if width := field.shape[1]:
            records[:, offset : offset + width].view(f"V{width}")[:, 0] = field.view(
                f"V{width}"
            )[:, 0]
            offset += width
    return records


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``.

    Each key and its index must fit in 64 bits together. Sorting these packed values is faster than ``argsort``.
    """
    index_bits = np.uint64(len(keys).bit_length())
    packed = keys.astype(np.uint64, copy=False) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (np.uint64(1) << index_bits) - np.uint64(1)
    return packed.view(np.int64)


def sort_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and, for each sorted position, the first position that holds an equal record.

    The first pass sorts by the leading bits in which the records differ. Only records that tie need a radix sort.
    """
    key_bits = 64 - len(records).bit_length()
    prefixes = _leading_uint64(records)
    prefixes -= prefixes.min(initial=np.iinfo(np.uint64).max)
    prefixes >>= np.uint64(max(0, int(prefixes.max(initial=0)).bit_length() - key_bits))
    order = stable_argsort(prefixes)
    run_starts = np.arange(len(records))
    same_prefix = np.pad(np.diff(prefixes[order]) == 0, 1)
    tied_idx = np.flatnonzero(same_prefix[1:] | same_prefix[:-1])

    digits = _to_radix_digits(records.take(order[tied_idx], axis=0), key_bits // 8)
    tie_order = stable_argsort(digits[-1])
    for digit in reversed(digits[:-1]):
        tie_order = tie_order[stable_argsort(digit[tie_order])]
    order[tied_idx], run_starts[tied_idx] = (
        order[tied_idx[tie_order]],
        tied_idx[_find_run_starts(digits, tie_order)],
    )
    return order, run_starts


def search_sorted_bounds(bounds: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Count the sorted bounds smaller than each record. Roughly presorting the records makes the search much faster."""
    bound_prefixes = _leading_uint64(bounds)
    prefixes = _leading_uint64(records)
    counts = np.empty(len(records), np.int64)
    order = stable_argsort(prefixes >> np.uint64(len(records).bit_length()))
    counts[order] = np.searchsorted(bound_prefixes, prefixes[order])
    tied_idx = np.flatnonzero(bound_prefixes.take(counts, mode="clip") == prefixes)
    counts[tied_idx] = np.searchsorted(
        _as_strings(bounds), _as_strings(records[tied_idx])
    )
    return counts


def find_first_occurrences(records: np.ndarray) -> np.ndarray:
    """Return the index of each record's first occurrence.

    A hash collision can cause a missed duplicate, but never a false match.
    """
    digits = _to_radix_digits(records, 8)
    order = stable_argsort(hash_words(digits) >> np.uint64(len(records).bit_length()))
    first_occurrences = np.empty(len(records), np.int64)
    first_occurrences[order] = order[_find_run_starts(digits, order)]
    return first_occurrences


def hash_words(words: list[np.ndarray]) -> np.ndarray:
    """Combine columns of unsigned 64-bit words into one 64-bit hash per row."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes ^= hashes >> np.uint64(29)
        hashes += word
        hashes *= _GOLDEN_RATIO
    return hashes


def _as_strings(records: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(records).view(f"S{records.shape[1]}")[:, 0]


def _leading_uint64(records: np.ndarray) -> np.ndarray:
    """Return the first eight bytes of each record as a uint64."""
    return (
        records[:, :8].view(">u8")[:, 0].astype(np.uint64)
        if records.shape[1] >= 8
        else _to_radix_digits(records, 8)[0]
    )


def _to_radix_digits(records: np.ndarray, digit_bytes: int) -> list[np.ndarray]:
    """Split records into radix digits of at most ``digit_bytes`` bytes, most significant first."""
    count, width = records.shape
    padded = np.append(records, np.zeros(width + 8, np.uint8))
    return [
        np.ndarray(count, ">u8", padded, offset, (width,))
        >> np.uint64(64 - 8 * min(digit_bytes, width - offset))
        for offset in range(0, width, digit_bytes)
    ]


def _find_run_starts(digits: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Return, for each position in ``order``, the start of its run of equal records."""
    is_run_start = np.zeros(len(order), bool)
    for digit in digits:
        ordered = digit[order]
        is_run_start[1:] |= ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.arange(len(order)) * is_run_start)
