"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Signatures that share a multi-index key form a bucket. Every pair within the index's radius
   shares at least one bucket.
3. Each document's *hub* is the best-connected member of its largest bucket. Documents in large
   buckets are compared with their hub first, which resolves large clusters in linear time.
4. Within each bucket, signatures of documents that are not yet connected are compared tile by tile.
5. Candidates are verified on their full shingle sets, and the edges form connected components.

Pairs exist only inside tasks. A tile outputs only candidate groups or a spanning forest. Hot keys
are pre-aggregated before each shuffle, and adaptive query execution splits their skewed joins.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm import minhash
from plumbline.llm.batches import (
    Batches,
    Results,
    iter_group_slices,
    coalesce_parts,
    lean_steps,
    map_groups,
    map_partitions,
    map_texts,
)
from plumbline.llm.components import connected_components
from plumbline.llm.documents import select_document_texts
from plumbline.llm.words import mix64, utf8_bytes
from plumbline.operators.batch_scoring import iter_row_blocks, to_lists
from plumbline.operators.joins import among, lookup_join
from plumbline.runtime.scratch import materialize, materialize_and_clean_up

# Standard deviations above the mean signature distance at the similarity threshold. The index finds
# all pairs within the first limit; any pair it finds within the second limit is verified.
_RADIUS_DEVIATIONS = 3.5
_CONFIRM_DEVIATIONS = 5.0

_SLOT_SHINGLES = 1 << 19
_CANDIDATE_BATCH_SIZE = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Two documents are linked if the Jaccard similarity of their word shingle sets (A-Z lowercased)
    is at least `similarity`. There are no false positives, and a pair exactly at the threshold is
    missed about once in a million times. Full sets are compared in blocks of about `block_rows`
    documents, and signatures in blocks four times as large.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept`. A text
    shorter than a shingle counts as one shingle. A text without words has none and is never linked.
    """
    texts = select_document_texts(docs)
    threshold = Fraction(similarity).limit_denominator()

    def verify(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(
            texts, materialize(candidates), shingle_words, threshold
        )

    def cluster_documents() -> DataFrame:
        sketches = _compute_sketches(texts, shingle_words)
        unique_sketches = sketches.where("doc_id = first_id AND n_shingles > 0")
        index = minhash.MultiIndex(
            minhash.distance_limit(similarity, _RADIUS_DEVIATIONS)
        )
        members = _find_bucket_members(unique_sketches, index)
        nodes = _assign_hubs_and_slots(members, unique_sketches, block_rows)
        hub_components = connected_components(
            verify(_find_hub_candidates(nodes, block_rows))
        )
        nodes = materialize(_with_component_id(nodes, hub_components, "doc_id"))
        tiles = _split_buckets_into_tiles(members.join(nodes, "doc_id"), 4 * block_rows)
        candidates = _find_tile_candidates(
            tiles, minhash.distance_limit(similarity, _CONFIRM_DEVIATIONS)
        )
        components = connected_components(verify(candidates).union(hub_components))
        is_canonical = (F.col("doc_id") == F.col("component_id")).alias("kept")
        labelled = _with_component_id(sketches, components, "first_id")
        return labelled.select("doc_id", "n_shingles", "component_id", is_canonical)

    with lean_steps(docs.sparkSession):
        return materialize_and_clean_up(cluster_documents)


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's `n_shingles`, `signature` and the `first_id` with the same set."""

    def sketch_block(block: pa.RecordBatch) -> Results:
        sets = list(minhash.shingle_sets(block["text"], shingle_words))
        yield {
            "doc_id": block["doc_id"],
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "signature": [minhash.signature(shingles).tobytes() for shingles in sets],
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    sketches = materialize(map_texts(texts, sketch_block, schema))
    duplicates = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    first_id = F.coalesce("first_id", "doc_id").alias("first_id")
    joined = lookup_join(sketches, materialize(duplicates), ["digest"], "left")
    return joined.select("doc_id", "n_shingles", "signature", first_id)


def _find_bucket_members(sketches: DataFrame, index: minhash.MultiIndex) -> DataFrame:
    """Return `key`, `size` and `doc_id` for shared buckets, deduplicated by member set."""

    def generate_keys(batches: Batches) -> Results:
        for batch in batches:
            for keys in index.keys(_signature_matrix(batch)):
                yield {"key": keys, "doc_id": batch["doc_id"].to_numpy()}

    def count_keys(batches: Batches) -> Results:
        """Pre-aggregate per batch. Most keys are unique, so a per-task hash table would not help."""
        for entries in generate_keys(batches):
            order = np.argsort(entries["key"])
            keys, sizes = np.unique(entries["key"][order], return_counts=True)
            hashes = mix64(entries["doc_id"][order])
            fingerprints = np.bitwise_xor.reduceat(hashes, np.cumsum(sizes) - sizes)
            yield {"key": keys, "size": sizes, "members": fingerprints.view(np.int64)}

    signatures = sketches.select("doc_id", "signature")
    buckets = materialize(
        map_partitions(
            signatures, count_keys, "key bigint, size bigint, members bigint"
        )
        .repartition("key")
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.bit_xor("members").alias("members"))
        .where("size > 1")
        .groupBy("members", "size")
        .agg(F.min("key").alias("key"))
        .drop("members")
    )
    keys = map_partitions(signatures, generate_keys, "key bigint, doc_id bigint")
    return materialize(among(keys, buckets, "key").join(buckets, "key"))


def _assign_hubs_and_slots(
    members: DataFrame, sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each bucket member a `hub` and a `slot`, a bounded partition of the hub's documents.

    Similar documents tend to share a slot, so each shingle set is shuffled to few slot pairs.
    """
    doc_stats = materialize(
        members.groupBy("doc_id").agg(
            F.sum("size").alias("reach"),
            F.max("size").alias("largest_size"),
            F.max_by("key", "size").alias("largest"),
        )
    )
    hubs = (
        members.join(doc_stats.select("doc_id", "reach"), "doc_id")
        .groupBy(F.col("key").alias("largest"))
        .agg(F.max_by("doc_id", "reach").alias("hub"))
    )
    nodes = materialize(
        doc_stats.join(materialize(hubs), "largest").join(sketches, "doc_id")
    )
    load = F.greatest(F.count("*") / block_rows, F.sum("n_shingles") / _SLOT_SHINGLES)
    slot_counts = materialize(
        nodes.groupBy("hub").agg(F.ceil(load).alias("n")).where("n > 1")
    )
    slot = F.xxhash64("hub", _block_id(F.coalesce("n", F.lit(1))))
    return lookup_join(nodes, slot_counts, ["hub"], "left").select(
        "doc_id", "signature", "largest_size", "hub", slot.alias("slot")
    )


def _find_hub_candidates(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Group documents in large buckets with their hub, one candidate group (`meeting`) per slot."""
    large_bucket_nodes = nodes.where(F.col("largest_size") > block_rows)
    candidate_id = F.explode(F.array("doc_id", "hub")).alias("doc_id")
    return large_bucket_nodes.select(
        F.col("slot").alias("meeting"), candidate_id
    ).distinct()


def _split_buckets_into_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split buckets so that any two members in different components share a `tile`.

    Blocks of a bucket's largest component are paired only with the remaining blocks, not each other.
    """
    buckets = materialize(
        members.groupBy("key", "size", "component_id")
        .count()
        .where("count < size")
        .groupBy("key")
        .agg(
            F.max_by("component_id", "count").alias("major"),
            F.max("count").alias("major_size"),
        )
    )
    n_minor = F.ceil((F.col("size") - F.col("major_size")) / block_rows)
    n_major = F.ceil(F.col("major_size") / block_rows)
    is_major = F.col("component_id") == F.col("major")
    block_id = F.when(is_major, n_minor + _block_id(n_major)).otherwise(
        _block_id(n_minor)
    )
    n_other_blocks = F.when(is_major, n_minor).otherwise(n_minor + n_major)
    tile_id = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return (
        members.join(buckets, "key")
        .withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1)))
        .where("own != other")
        .select(tile_id.alias("tile"), "doc_id", "component_id", "slot", "signature")
    )


def _find_tile_candidates(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Find unconnected documents with close signatures and group them by slot pair (`meeting`)."""

    def iter_candidates(
        block: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tile_ids, doc_ids, components, slots = (
            column.to_numpy() for column in block.columns[:4]
        )
        signatures = _signature_matrix(block)
        for rows in iter_group_slices(tile_ids):
            indices, other_slots = _find_candidate_slots(
                signatures[rows], components[rows], slots[rows], max_distance
            )
            yield slots[rows][indices] + other_slots, doc_ids[rows][indices]

    def compare_signatures(block: pa.RecordBatch) -> Results:
        for batch in coalesce_parts(iter_candidates(block), _CANDIDATE_BATCH_SIZE):
            entries = (
                pd.DataFrame(np.transpose(batch))
                .drop_duplicates()
                .sort_values(0)
                .to_numpy()
            )
            group_ids, inverse = np.unique(entries[:, 0], return_inverse=True)
            yield {
                "meeting": group_ids,
                "doc_ids": to_lists(inverse, entries[:, 1], len(group_ids)),
            }

    partial_groups = map_groups(
        tiles, "tile", compare_signatures, "meeting bigint, doc_ids array<bigint>"
    )
    candidate_ids = F.array_distinct(F.flatten(F.collect_set("doc_ids"))).alias(
        "doc_ids"
    )
    groups = partial_groups.groupBy("meeting").agg(candidate_ids)
    return groups.select("meeting", F.explode("doc_ids").alias("doc_id"))


def _find_candidate_slots(
    signatures: np.ndarray, components: np.ndarray, slots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row index with every slot that contains a close row from another component."""
    component_ids, sizes = np.unique(components, return_counts=True)
    minor_rows = np.flatnonzero(components != component_ids[sizes.argmax()])
    slot_codes, unique_slots = pd.factorize(slots)
    has_match = np.zeros((len(slots), len(unique_slots)), bool)
    for block in iter_row_blocks(len(minor_rows), signatures.size):
        rows = minor_rows[block]
        is_close = (
            minhash.pairwise_hamming_distances(signatures[rows], signatures)
            <= max_distance
        )
        left, right = np.nonzero(is_close & (components[rows, None] != components))
        has_match[rows[left], slot_codes[right]] = has_match[
            right, slot_codes[rows[left]]
        ] = True
    row_indices, slot_indices = np.nonzero(has_match)
    return row_indices, unique_slots[slot_indices]


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Check exact Jaccard similarity per group and link documents to the smallest connected id."""

    def build_sets(block: pa.RecordBatch) -> Results:
        sets = minhash.shingle_sets(block["text"], shingle_words)
        yield {
            "doc_id": block["doc_id"],
            "shingles": [shingles.tobytes() for shingles in sets],
        }

    def compare_sets(block: pa.RecordBatch) -> Results:
        doc_ids = block["doc_id"].to_numpy()
        data, offsets = utf8_bytes(block["shingles"])
        sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        roots = doc_ids.copy()
        for rows in iter_group_slices(block["meeting"].to_numpy()):
            intersection = minhash.intersection_sizes(sets[rows])
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            is_linked = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            roots[rows] = _min_connected_ids(is_linked, doc_ids[rows])
        yield {"doc_id": doc_ids[roots != doc_ids], "other_id": roots[roots != doc_ids]}

    sets = map_texts(
        among(texts, candidates, "doc_id"), build_sets, "doc_id bigint, shingles binary"
    )
    candidate_sets = candidates.join(sets, "doc_id")
    return map_groups(
        candidate_sets, "meeting", compare_sets, "doc_id bigint, other_id bigint"
    )


def _min_connected_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's connected component, given an adjacency matrix."""
    while ((min_ids := np.where(adjacency, ids, ids.max()).min(axis=1)) < ids).any():
        ids = min_ids
    return ids


def _with_component_id(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    joined = df.join(components.withColumnRenamed("doc_id", id_col), id_col, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", id_col))


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return utf8_bytes(batch["signature"])[0].reshape(-1, minhash.N_SYMBOLS)
