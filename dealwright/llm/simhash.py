"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012): two
fingerprints within a given Hamming distance are within half that distance in at least one of their halves. Only
distinct fingerprints are searched, so any number of exact duplicates costs one row.
"""

from functools import reduce
from itertools import batched, combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import document_key
from dealwright.llm.tasks import Batches, map_batches, utf8
from dealwright.operators.components import connected_components
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more fingerprints than this skip pairwise comparison; see ``_find_skewed_bucket_edges``.
CROWDED_BUCKET = 64

_SEED = 42
_N_SEGMENTS = 2
_SEGMENT_BITS = 64 // _N_SEGMENTS
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)`` row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    id in the connected component. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows and ids are preserved. Null ids are never chosen, so a group with only null ids has a null ``component_id``.
    Long texts are hashed in full, in linear time and memory. Empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return _with_canonical_keys(fingerprints, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    members = _with_canonical_keys(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    key_counts = members.groupBy("key", F.expr("key = leader AS leads")).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    repeated_canonical_keys = materialize(duplicate_keys.filter("leads"))

    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduped = keyed.join(duplicate_keys, "key", "left_anti")
    if not repeated_canonical_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed.join(repeated_canonical_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, other)`` edges within ``max_distance`` bits, given materialized distinct fingerprints.

    Every pair within that distance is connected, either directly or, near a skewed bucket, via a third fingerprint.
    """
    index = fingerprints.select(
        F.col("fingerprint").alias("other"), F.explode(_bucket_keys()).alias("bucket")
    )
    probes = _generate_probes(fingerprints, max_distance)
    skewed_buckets = materialize(
        index.groupBy("bucket")
        .count()
        .filter(F.col("count") > CROWDED_BUCKET)
        .select("bucket")
    )

    is_canonical_pair = ~F.col("is_own") | (F.col("other") < F.col("fingerprint"))
    is_within_distance = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    )
    edges = probes.join(
        index.join(skewed_buckets, "bucket", "left_anti"), "bucket"
    ).filter(is_canonical_pair & is_within_distance)
    skewed_fingerprints = (
        probes.join(skewed_buckets, "bucket", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return edges.select("fingerprint", "other").unionByName(
        _find_skewed_bucket_edges(skewed_fingerprints, max_distance)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches):
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield {"key": batch["key"], "fingerprint": fingerprints}

    texts = repartition_small_input(
        docs.select(document_key().alias("key"), utf8("text"))
    )
    key_type = texts.schema["key"].dataType.simpleString()
    return materialize(
        map_batches(texts, fingerprint_batches, f"key {key_type}, fingerprint long")
    )


def _with_canonical_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column holding the canonical (smallest) key of each row's group."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    assignments = distinct.join(components, "fingerprint", "left")
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = assignments.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup = skew_safe_join(
        assignments, canonical_keys, ["component"], "inner", spread_by=["fingerprint"]
    )
    return skew_safe_join(
        fingerprints,
        lookup.select("fingerprint", "leader"),
        ["fingerprint"],
        "inner",
        spread_by=["key"],
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> Column:
    """Return an array of all masks that flip at most ``radius`` of the lowest ``n_bits`` bits."""
    masks = (
        sum(1 << bit for bit in flips)
        for size in range(radius + 1)
        for flips in combinations(range(n_bits), size)
    )
    return F.lit(np.fromiter(masks, np.uint64).view(np.int64))


def _bucket_key(segment: int) -> Column:
    value = F.shiftrightunsigned("fingerprint", segment * _SEGMENT_BITS).bitwiseAND(
        2**_SEGMENT_BITS - 1
    )
    return value.bitwiseOR(segment << _SEGMENT_BITS)


def _bucket_keys() -> Column:
    return F.array(*map(_bucket_key, range(_N_SEGMENTS)))


def _generate_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets to probe for each fingerprint.

    The segment radii are the smallest for which a pair that exceeds all of them must exceed ``max_distance``. Each
    pair is probed only from the higher bucket, which halves the number of probes.
    """
    segment_probes = []
    for segment in range(min(_N_SEGMENTS, max_distance + 1)):
        mask = F.explode(
            _hamming_ball_masks(_SEGMENT_BITS, (max_distance - segment) // _N_SEGMENTS)
        )
        segment_probes.append(
            fingerprints.select(
                "fingerprint", _bucket_key(segment).alias("own"), mask.alias("flips")
            )
        )
    probes = reduce(DataFrame.unionByName, segment_probes).filter("own ^ flips <= own")
    return probes.selectExpr(
        "fingerprint", "own ^ flips AS bucket", "flips = 0 AS is_own"
    )


def _find_skewed_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints that probe skewed buckets without comparing them pairwise.

    Two fingerprints are within ``max_distance`` if and only if their Hamming balls of half that radius intersect.
    All fingerprints whose balls contain a point are connected to one representative, which yields the same
    components with a fixed number of rows per fingerprint.
    """

    def explode_hamming_balls(radius: int) -> DataFrame:
        with_masks = fingerprints.select(
            "fingerprint", F.explode(_hamming_ball_masks(64, radius)).alias("flips")
        )
        return with_masks.selectExpr("fingerprint", "fingerprint ^ flips AS point")

    representatives = (
        explode_hamming_balls(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        explode_hamming_balls((max_distance + 1) // 2)
        .join(representatives, "point")
        .filter("fingerprint != other")
        .drop("point")
    )
