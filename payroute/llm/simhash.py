"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to find candidates.

A fingerprint is split into three segments, treated as cyclic. If two fingerprints differ in ``k`` bits, then
by the pigeonhole principle some segment has at most ``k / 3`` of them and, with the next one, at most
``2k / 3``. Each fingerprint is therefore indexed under three keys, one per pair of adjacent segments,
and probes every key reachable within these error bounds. Candidates are verified, and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, struct

from payroute.llm.components import connected_components
from payroute.llm.golay import LENGTH, GolayDecoder, bit_patterns
from payroute.llm.text import utf8
from payroute.runtime import staged

HASH_SEED = 42
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4
SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits) and ``component_id`` for every row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated first, so exact duplicates add no pairs.
    Buckets larger than ``max_bucket_size`` are searched by bit flips instead, with the same result.

    Texts are never truncated, and a tied bit is 0. Null and blank texts have fingerprint 0 and are linked like
    any other. Duplicate rows are preserved. A row with a null id gets its fingerprint's component, if there is
    one, but adds no edges. Other columns are ignored, and empty input returns no rows.
    """
    _validate_params(shingle_size, max_distance)
    fingerprints = staged(docs.select("doc_id", _fingerprint_column(shingle_size)))
    nodes = staged(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .where("node IS NOT NULL")
    )
    roots = connected_components(
        find_similar_pairs(nodes, max_distance, max_bucket_size)
    )
    clustered = fingerprints.join(
        nodes.join(roots, "node", "left"), "fingerprint", "left"
    )
    return clustered.select(
        "doc_id", "fingerprint", coalesce("root", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each cluster of near-duplicates.

    Clusters depend only on the text, so dissimilar texts with a shared or null id are all kept. Null ids sort
    last, and ties are broken by a hash of the text and then of the row.
    """
    _validate_params(shingle_size, max_distance)
    identity = expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash) AS identity"
    )
    fingerprints = staged(docs.select(identity, _fingerprint_column(shingle_size)))
    min_identity = F.min("identity").alias("identity")
    nodes = staged(
        fingerprints.groupBy("fingerprint", expr("fingerprint AS node")).agg(
            min_identity
        )
    )
    clustered = nodes.join(
        connected_components(find_similar_pairs(nodes, max_distance, max_bucket_size)),
        "node",
        "left",
    )
    canonical = clustered.groupBy(coalesce("root", "node")).agg(min_identity)

    # Rows with a unique id only need an anti join against the ids to drop, a small set when duplicates are few.
    # The rare rows with a shared or null id are selected by the composite identity key.
    id_counts = fingerprints.groupBy("identity.doc_id").count()
    by_id = id_counts.join(
        canonical, expr("doc_id <=> identity.doc_id"), "left"
    ).select("doc_id", "count", "identity")
    excluded_ids = staged(
        by_id.where("identity IS NULL OR count > 1 OR doc_id IS NULL").drop("count")
    )
    unique_id_docs = (
        docs.where("doc_id IS NOT NULL")
        .join(excluded_ids.select("doc_id"), "doc_id", "left_anti")
        .select(docs["*"])
    )
    fallback_keys = excluded_ids.where("identity IS NOT NULL").select("identity")
    if fallback_keys.isEmpty():
        return unique_id_docs
    fallback_rows = docs.select(identity, struct("*").alias("row")).join(
        fallback_keys, "identity", "left_semi"
    )
    row_number_expr = "row_number() OVER (PARTITION BY identity ORDER BY xxhash64(string(row))) AS place"
    return unique_id_docs.union(
        fallback_rows.selectExpr("row", row_number_expr)
        .where("place = 1")
        .select("row.*")
    )


def _validate_params(shingle_size: int, max_distance: int) -> None:
    if shingle_size < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and max_distance between 0 and {MAX_DISTANCE}"
        )


def _fingerprint_column(shingle_size: int) -> Column:
    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return fingerprint_udf(utf8()).alias("fingerprint")


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes.

    A text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def find_similar_pairs(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return all ``node`` pairs whose distinct ``fingerprint`` values are within ``max_distance``. Pairs may repeat."""

    def join_and_verify(probes: DataFrame, indexed: DataFrame) -> DataFrame:
        candidates = indexed.selectExpr(
            "key", "node AS other", "fingerprint AS other_fingerprint"
        )
        is_match = expr(
            f"other < node AND bit_count(fingerprint ^ other_fingerprint) <= {max_distance}"
        )
        return probes.join(candidates, "key").where(is_match).select("node", "other")

    indexed, probes = (
        _build_bucket_keys(nodes, max_distance, probing) for probing in (False, True)
    )
    hot_keys = staged(
        indexed.groupBy("key")
        .count()
        .where(col("count") > max_bucket_size)
        .select("key")
    )
    if hot_keys.isEmpty():
        return join_and_verify(probes, indexed)
    small_bucket_pairs = join_and_verify(
        probes.join(hot_keys, "key", "left_anti"),
        indexed.join(hot_keys, "key", "left_anti"),
    )
    # Meet in the middle for hot keys: each side flips half of the differing bits. Few fingerprints can share such a key.
    hot_probes = _explode_bit_flips(
        probes.join(hot_keys, "key", "left_semi"), max_distance // 2
    )
    hot_indexed = _explode_bit_flips(
        indexed.join(hot_keys, "key", "left_semi"), max_distance - max_distance // 2
    )
    return small_bucket_pairs.union(join_and_verify(hot_probes, hot_indexed))


def _build_bucket_keys(nodes: DataFrame, max_distance: int, probing: bool) -> DataFrame:
    """Generate each fingerprint's index keys, or its probe keys if ``probing`` is set.

    A segment that may contain errors is reduced to codeword indices. One that must match exactly keeps all its bits.
    """
    tolerances = (max_distance // 3, 2 * max_distance // 3)
    decoders = [
        GolayDecoder(tolerance if probing else 0) if tolerance else None
        for tolerance in tolerances
    ]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for first_segment in range(len(SEGMENTS)):
                row_indices = np.arange(len(fingerprints))
                keys = np.full(len(fingerprints), first_segment)
                for step, decoder in enumerate(decoders):
                    bit_offset, width = SEGMENTS[(first_segment + step) % len(SEGMENTS)]
                    key_parts = (
                        fingerprints[row_indices] >> bit_offset & (1 << width) - 1
                    )
                    if decoder:
                        positions, key_parts = decoder.indices(key_parts)
                        row_indices = row_indices[positions]
                        keys = keys[positions]
                    keys = keys << LENGTH | key_parts
                yield batch.take(row_indices).append_column("key", pa.array(keys))

    typed_nodes = nodes.selectExpr("bigint(node) AS node", "fingerprint")
    return typed_nodes.mapInArrow(
        add_keys, "node bigint, fingerprint bigint, key bigint"
    )


def _explode_bit_flips(nodes: DataFrame, n_bits: int) -> DataFrame:
    """Deduplicate the fingerprints and emit every value within Hamming distance ``n_bits`` of each as ``key``."""
    masks = ", ".join(
        f"{mask}L"
        for mask in np.array(bit_patterns(64, n_bits), np.uint64).view(np.int64)
    )
    exploded = (
        nodes.select("node", "fingerprint")
        .distinct()
        .withColumn("flip", explode(expr(f"array({masks})")))
    )
    return exploded.selectExpr("node", "fingerprint", "fingerprint ^ flip AS key")
