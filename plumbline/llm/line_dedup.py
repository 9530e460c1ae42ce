"""Deduplicate lines across documents using an index that supports upserts and deletes.

A line's *key* is its 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. When a key
occurs in several documents, it is kept only in its *owner*, the one with the smallest `doc_id`.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.batches import Results, iter_group_slices, map_groups, map_texts
from plumbline.llm.cuckoo import CuckooFilter
from plumbline.llm.documents import (
    left_join_by_doc_id,
    select_document_texts,
    semi_join,
    anti_join,
)
from plumbline.llm.words import utf8_bytes
from plumbline.operators.batch_scoring import (
    Scorer,
    score_in_tiles,
    score_with_broadcast,
)
from plumbline.runtime.files import SharedPath
from plumbline.runtime.limits import can_broadcast, get_shuffle_partitions
from plumbline.runtime.scratch import materialize

_IS_REPEATED = "n_documents > 1"
_TABLES = ("references", "counts", "filters")
_FILTER_SCHEMA = "shard int, slots binary"
_RESULT_SCHEMA = "doc_id bigint, n_lines bigint, text string, dropped array<struct<no: int, line: string>>"


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from line keys to documents, for lines of at least `min_length` code points.

    `references` has one row per `key` and `doc_id`. `counts` has each key's `n_documents` and
    `owner`. `filters` has one cuckoo filter of repeated keys per shard, so that other lines can
    skip the table lookup. Line length is measured after trimming.

    The index is immutable. `insert` and `delete` return a new index that stores only the delta;
    `save` writes the full index.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = 10, n_shards: int = 0
    ) -> "LineIndex":
        """Build an index over `docs`, using four shards per shuffle partition by default."""
        n_shards = n_shards or 4 * get_shuffle_partitions(docs.sparkSession)
        references = _build_references(docs, n_shards, min_length)
        counts = materialize(_count_references(references))
        return cls(
            references,
            counts,
            materialize(_build_filters(counts)),
            n_shards,
            min_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        settings = json.loads(SharedPath(spark, f"{folder}/settings.json").read_text())
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES), **settings
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write completes."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = json.dumps(
            {"n_shards": self.n_shards, "min_length": self.min_length}
        )
        SharedPath(self.counts.sparkSession, f"{folder}/settings.json").create_text(
            settings
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with `docs` upserted by `doc_id`."""
        return self._exchange(
            docs, _build_references(docs, self.n_shards, self.min_length)
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index without the given documents. Unknown ids are ignored."""
        return self._exchange(doc_ids, self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop every line of `docs` whose key repeats in the index and has another owner.

        Text is split on line feeds, so null or empty text counts as one empty line. An owner keeps
        every occurrence of a line it owns. Returns `doc_id`, `n_lines`, the remaining `text`, and
        the `dropped` lines with their numbers, which `restore_lines` uses to rebuild the input.
        """
        texts = select_document_texts(docs)
        lines = _extract_line_keys(texts, self.n_shards, self.min_length)
        if can_broadcast(self.filters):
            candidates = score_with_broadcast(
                lines, self.filters, _make_filter_scorer, lines.schema
            )
        else:
            lines, join_keys = materialize(lines), ["shard"]
            candidates = score_in_tiles(
                lines,
                self.filters,
                _make_filter_scorer,
                lines.schema,
                ["doc_id"],
                join_keys,
                on=join_keys,
            )
        # Adaptive query execution handles join skew from keys that occur in many documents.
        lines_to_drop = (
            candidates.join(
                self.counts.filter(_IS_REPEATED).select("key", "owner"), "key"
            )
            .filter("doc_id != owner")
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list("line_numbers")).alias("line_numbers"))
        )
        return map_texts(
            left_join_by_doc_id(texts, materialize(lines_to_drop)),
            _drop_lines,
            _RESULT_SCHEMA,
        )

    def _exchange(self, doc_ids: DataFrame, new_refs: DataFrame) -> "LineIndex":
        """Replace the references of `doc_ids`, recount affected keys and update the filters."""
        doc_ids = materialize(doc_ids.select("doc_id"))
        references = anti_join(self.references, doc_ids).union(new_refs)
        affected_keys = materialize(
            semi_join(self.references, doc_ids).union(new_refs).select("key").distinct()
        )
        new_counts = materialize(
            _count_references(semi_join(references, affected_keys, "key"))
        )
        counts = anti_join(self.counts, affected_keys, "key").union(new_counts)
        before, after = (
            df.filter(_IS_REPEATED).select("shard", "key", F.lit(sign).alias("change"))
            for df, sign in (
                (semi_join(self.counts, affected_keys, "key"), -1),
                (new_counts, 1),
            )
        )
        changes = (
            before.union(after)
            .groupBy("shard", "key")
            .agg(F.sum("change").alias("change"))
        )
        rows = changes.filter("change != 0").unionByName(
            self.filters, allowMissingColumns=True
        )
        updated = materialize(
            map_groups(rows, "shard", _update_filters, _FILTER_SCHEMA)
        )
        rebuilt = _build_filters(
            semi_join(counts, updated.filter("slots IS NULL"), "shard")
        )
        filters = updated.filter("slots IS NOT NULL").union(materialize(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Return each `doc_id` with its original `text` from before `LineIndex.deduplicate`."""

    def restore_text(doc: dict) -> str:
        dropped = {entry["no"]: entry["line"] for entry in doc["dropped"]}
        retained = iter(doc["text"].split("\n"))
        lines = (
            dropped[i] if i in dropped else next(retained)
            for i in range(doc["n_lines"])
        )
        return "\n".join(lines)

    def restore_block(block: pa.RecordBatch) -> Results:
        yield {
            "doc_id": block["doc_id"],
            "text": list(map(restore_text, block.to_pylist())),
        }

    return map_texts(deduplicated, restore_block, "doc_id bigint, text string")


def _extract_line_keys(texts: DataFrame, n_shards: int, min_length: int) -> DataFrame:
    """Return one row per document and `key`, with its `shard` and matching `line_numbers`."""

    def hash_lines(block: pa.RecordBatch) -> Results:
        lines = pc.split_pattern(block["text"], "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
        doc_indices = lines.value_parent_indices().to_numpy()[eligible]
        encoded = (
            normalized.take(eligible)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        columns = {
            "doc_id": block["doc_id"].take(doc_indices),
            "key": pa.array(map(xxhash.xxh3_128_digest, encoded), pa.binary()),
            "no": (eligible - lines.offsets.to_numpy()[doc_indices]).astype(np.int32),
        }
        groups = pa.table(columns).group_by(["doc_id", "key"], use_threads=False)
        for batch in groups.aggregate([("no", "list")]).to_batches():
            shards = (_split_keys(batch["key"])[0] % n_shards).astype(np.int32)
            yield dict(
                zip(("doc_id", "key", "line_numbers"), batch.columns), shard=shards
            )

    schema = "shard int, key binary, doc_id bigint, line_numbers array<int>"
    return map_texts(texts, hash_lines, schema)


def _build_references(docs: DataFrame, n_shards: int, min_length: int) -> DataFrame:
    return materialize(
        _extract_line_keys(select_document_texts(docs), n_shards, min_length).drop(
            "line_numbers"
        )
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("shard", "key").agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("owner")
    )


def _build_filters(counts: DataFrame) -> DataFrame:
    def build_shard_filters(block: pa.RecordBatch) -> Results:
        shards = block["shard"].to_numpy()
        hashes = _split_keys(block["key"])[1]
        for rows in iter_group_slices(shards):
            yield {
                "shard": shards[rows][:1],
                "slots": [bytes(CuckooFilter.of(hashes[rows]))],
            }

    repeated_keys = counts.filter(_IS_REPEATED).select("shard", "key")
    return map_groups(repeated_keys, "shard", build_shard_filters, _FILTER_SCHEMA)


def _update_filters(block: pa.RecordBatch) -> Results:
    """Apply each shard's changes to its filter. Emit null if the filter is missing or too small."""
    for rows in iter_group_slices(block["shard"].to_numpy()):
        shard, slots = block[rows], None
        for serialized in shard["slots"].drop_null().to_pylist():
            removed, added = (
                shard["key"].filter(pc.equal(shard["change"], sign)) for sign in (-1, 1)
            )
            shard_filter = CuckooFilter(serialized)
            shard_filter.delete(_split_keys(removed)[1])
            slots = (
                bytes(shard_filter)
                if shard_filter.insert(_split_keys(added)[1])
                else None
            )
        yield {"shard": shard["shard"][:1], "slots": [slots]}


def _make_filter_scorer(filters: pa.Table) -> Scorer:
    """Return a scorer that keeps the lines whose key matches their shard's filter."""
    filters_by_shard = {
        row["shard"]: CuckooFilter(row["slots"]) for row in filters.to_pylist()
    }

    def probe(lines: pa.RecordBatch) -> dict[str, pa.Array]:
        lines = lines.sort_by("shard")
        shards = lines["shard"].to_numpy()
        hashes = _split_keys(lines["key"])[1]
        is_candidate = np.zeros(len(lines), bool)
        for rows in iter_group_slices(shards):
            if shard_filter := filters_by_shard.get(shards[rows.start]):
                is_candidate[rows] = shard_filter.contains(hashes[rows])
        return dict(zip(lines.column_names, lines.filter(is_candidate).columns))

    return probe


def _drop_lines(block: pa.RecordBatch) -> Results:
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    n_lines = [text.count(b"\n") + 1 for text in texts]
    dropped = [[] for _ in texts]
    for row, line_numbers in enumerate(block["line_numbers"].to_pylist()):
        if line_numbers:
            lines, to_drop = texts[row].split(b"\n"), set(line_numbers)
            dropped[row] = [(i, lines[i]) for i in sorted(line_numbers)]
            texts[row] = b"\n".join(
                line for i, line in enumerate(lines) if i not in to_drop
            )
    yield {
        "doc_id": block["doc_id"],
        "n_lines": n_lines,
        "text": texts,
        "dropped": dropped,
    }


def _split_keys(keys: pa.Array) -> np.ndarray:
    """Split 128-bit keys into halves: the first selects the shard, the second is the filter key."""
    return utf8_bytes(keys)[0].view("<u8").reshape(-1, 2).T
