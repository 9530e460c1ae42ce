"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from plumbline.llm.batches import Results, map_texts
from plumbline.llm.documents import select_document_texts
from plumbline.llm.words import utf8_bytes, value_hashes

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 340_000
_MAX_CACHED_BYTES = 64
_WORDS_PER_CALL = 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into chunks of at most `max_length` tokens.

    A document's first chunk holds the remainder; all later chunks are full. `tokenizer_file` is a
    `tokenizers` library file on the driver. Special token strings are encoded as ordinary text.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, `ids_crc32` (checksum of the ids as little-endian 32-bit integers), and `ids` (packed
    at `id_bytes` bytes each). A null or empty text yields one chunk containing only `eos_id`. A
    data mix repeats documents intentionally, so rows that share a `doc_id` are split independently.
    """
    # Workers reuse a broadcast across tasks, so the encoder cached in it is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Results:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        ids, doc_lengths = broadcast.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, np.cumsum(doc_lengths), eos_id)
        doc_lengths = doc_lengths + 1
        n_chunks = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
        remaining_chunks = (
            np.cumsum(n_chunks)[doc_indices] - 1 - np.arange(len(doc_indices))
        )
        ends = doc_lengths[doc_indices] - remaining_chunks * max_length
        lengths = np.minimum(ends, max_length)
        offsets = np.append(0, np.cumsum(lengths))
        if int(ids.max()) >> 8 * id_bytes:
            raise ValueError(f"the id {ids.max()} does not fit {id_bytes} bytes")
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": (n_chunks[doc_indices] - 1 - remaining_chunks).astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
            "ids": _to_binary_array(
                ids.astype(f"<u{id_bytes}", copy=False), offsets * id_bytes
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    return map_texts(
        select_document_texts(docs, keep_repeats=True), tokenize_batch, schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of frequent words when it is safe to do so.

    A plain byte-level BPE pre-tokenizes its input with a fixed regex before applying merges.
    Splitting a text where that regex always splits therefore leaves the token ids unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_into_words = _is_plain_byte_level(json.loads(definition))
        self._cache = WordCache(_CACHED_WORDS)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._splits_into_words:
            encoded = [self._ids([text]) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array(list(map(len, encoded)))
        data, offsets = utf8_bytes(texts)
        splits = _find_safe_split_points(data, offsets)
        words = _to_binary_array(data, splits).dictionary_encode()
        encoded = self._cache.look_up(words.dictionary, self._encode_words)
        ids, ends = utf8_bytes(encoded.take(words.indices))
        return (
            ids.view(ID_TYPE),
            np.diff(ends[np.searchsorted(splits, offsets)]) // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            words[i : i + _WORDS_PER_CALL].cast(pa.large_string()) for i in batch_starts
        )
        ids = np.concatenate([self._ids(batch.to_pylist()) for batch in batches])
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), utf8_bytes(words)[1], "right"
        )
        return _to_binary_array(ids, ends * ID_TYPE.itemsize)

    def _ids(self, parts: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class WordCache:
    """Cache for the first `capacity` short words, backed by arrays instead of per-entry objects.

    Entries are located by hash and verified by comparing the word's bytes.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._words = self._values = pa.array([], pa.large_binary())
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the values of distinct `words`, passing all cache misses to one `compute` call."""
        hashes = value_hashes(words)
        hits, entries = self._find(words, hashes)
        misses = np.delete(np.arange(len(words)), hits)
        values = [self._values.take(entries)]
        if len(misses):
            new_words = words.take(misses)
            values.append(compute(new_words))
            self._add(new_words, hashes[misses], values[-1])
        return pa.concat_arrays(values).take(np.argsort(np.append(hits, misses)))

    def _find(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the cache hits in `words` and their cache entry indices."""
        indices = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[indices])
        in_bounds = positions < len(self._hashes)
        indices = indices[in_bounds]
        entries = self._entries[positions[in_bounds]]
        is_hit = np.asarray(pc.equal(self._words.take(entries), words.take(indices)))
        return indices[is_hit], entries[is_hit]

    def _add(self, words: pa.Array, hashes: np.ndarray, values: pa.Array) -> None:
        is_short = pc.binary_length(words).to_numpy() <= _MAX_CACHED_BYTES
        to_add = np.flatnonzero(is_short)[: self._capacity - len(self._words)]
        if not len(to_add):
            return
        to_add = to_add[np.argsort(hashes[to_add])]
        slots = np.searchsorted(self._hashes, hashes[to_add])
        self._hashes = np.insert(self._hashes, slots, hashes[to_add])
        self._entries = np.insert(
            self._entries, slots, len(self._words) + np.arange(len(to_add))
        )
        self._words = pa.concat_arrays([self._words, words.take(to_add)])
        self._values = pa.concat_arrays([self._values, values.take(to_add)])


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, ends of ASCII words, and spaces followed by a visible character."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data - 0x21 < 0x5E
    is_space = data == 0x20
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[1:-1] |= is_visible[:-1] & is_space[1:]
    is_split[:-2] |= is_space[:-1] & is_visible[1:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array with values delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
