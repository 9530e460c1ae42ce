"""Group a text's sliding windows into runs so that identical windows always get the same key.

A *window* is a fixed-length substring starting at any byte offset. Its *core* is its minimum-hash
substring, or minimizer (winnowing; Schleimer et al., 2003), and its *anchor* is the offset where
the core starts. A *run* is a sequence of consecutive windows that share an anchor, and its
*context* is the byte range they cover. Each run has these fields:

* `start` and `n_windows`: the offset of the first window and the number of windows;
* `lead`: the offset of the anchor relative to `start`;
* `core` and `digest`: 64-bit hashes of the core and of the context (seeded with `lead`);
* `echo`: the number of additional windows in consecutive repeats of the run, as in periodic text.
"""

from collections.abc import Iterator

import numpy as np
import xxhash

RUN_COLUMNS = ("start", "n_windows", "lead", "core", "digest", "echo")

_WINDOWS_PER_CHUNK = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)


def core_length(window_size: int) -> int:
    """Return the largest power of two not exceeding `window_size / 3`, with a minimum of 1."""
    return 1 << max(0, (window_size // 3).bit_length() - 1)


def n_anchor_positions(window_size: int) -> int:
    return window_size - core_length(window_size) + 1


def find_runs(text: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield matrices of runs, one row per `RUN_COLUMNS` field, covering each window exactly once."""
    for offset in range(0, len(text) - window_size + 1, _WINDOWS_PER_CHUNK):
        anchors = offset + _find_anchors(
            text[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1], window_size
        )
        change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.concatenate([[0], change_points, [len(anchors)]])
        anchors = anchors[boundaries[:-1]]
        boundaries = boundaries + offset
        starts, ends = boundaries[:-1], boundaries[1:]
        anchor_offsets = anchors - starts
        core_hashes = _hashes(
            text,
            anchors,
            anchors + core_length(window_size),
            np.zeros_like(anchor_offsets),
        )
        digests = _hashes(text, starts, ends + window_size - 1, anchor_offsets)
        is_new = np.concatenate([[True], digests[1:] != digests[:-1], [True]])
        runs = np.array(
            [starts, ends - starts, anchor_offsets, core_hashes, digests, -ends]
        )[:, is_new[:-1]]
        runs[-1] += boundaries[is_new][1:]
        yield runs


def split_run_by_band(
    text: bytes,
    start: int,
    n_windows: int,
    anchor_offset: int,
    window_size: int,
    band_size: int,
) -> np.ndarray:
    """Split a run into bands by the distance from each window's start to the anchor.

    Windows in the same band share all but `band_size - 1` bytes, and the shared bytes become the
    new, longer core. With a `band_size` of 1, the core is the entire window.
    """
    anchor = start + anchor_offset
    min_distances = (
        np.arange(
            (anchor_offset - n_windows + 1) // band_size, anchor_offset // band_size + 1
        )
        * band_size
    )
    band_starts = anchor - min_distances - band_size + 1
    starts = np.maximum(start, band_starts)
    ends = np.minimum(start + n_windows, band_starts + band_size)
    core_hashes = _hashes(
        text, anchor - min_distances, band_starts + window_size, min_distances
    )
    digests = _hashes(text, starts, ends + window_size - 1, anchor - starts)
    return np.array(
        [
            starts,
            ends - starts,
            anchor - starts,
            core_hashes,
            digests,
            np.zeros_like(starts),
        ]
    )


def _find_anchors(text: bytes, window_size: int) -> np.ndarray:
    """Return each window's anchor. Hashes and sliding minima are computed by doubling the span."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint32)
    span = 1
    while span < core_length(window_size):
        hashes = hashes[:-span] * _MULTIPLIER + hashes[span:]
        hashes ^= hashes >> 15
        span *= 2
    minima = (hashes * _MULTIPLIER).astype(np.int64) << 32 | np.arange(len(hashes))
    span = 1
    while step := min(span, n_anchor_positions(window_size) - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima & 0xFFFFFFFF


def _hashes(
    text: bytes, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist(), seeds.tolist())
    hashes = [
        xxhash.xxh3_64_intdigest(text[start:end], seed) for start, end, seed in spans
    ]
    return np.array(hashes, np.uint64).view(np.int64)
