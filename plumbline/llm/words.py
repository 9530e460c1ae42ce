"""Word counting and 64-bit word hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"

_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words after ASCII lowercasing, and the word count of each text."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    is_space = (data == 0x20) | (data - 0x09 < 5)
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2].copy()
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return _hash_spans(data, starts, boundaries[1::2] - starts), n_words


def value_hashes(values: pa.Array) -> np.ndarray:
    """Hash each value as a whole. Values must be non-empty."""
    data, offsets = utf8_bytes(values)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the offsets that delimit its values."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated sequence hashes after appending one 64-bit value to each sequence."""
    return mix64(hashes.view(np.uint64) * _GOLDEN_RATIO ^ values.view(np.uint64))


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash short spans in vectorized 8-byte steps, and the few long spans individually."""
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = extend_hashes(sizes, windows[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        chunks = (
            windows[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = extend_hashes(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes
