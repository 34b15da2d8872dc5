"""Near-duplicate document detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints within Hamming distance k share an edge, and each connected component is a duplicate group. When the 64
bits are split into k // 2 + 1 segments, two such fingerprints differ by at most one bit in some segment, so they share
one of its single-wildcard variants (Zhang, Qin, Wang, Sun and Lu, "HmSearch", 2013). The search is exact. It runs on
distinct fingerprints and segment values, so exact duplicates add no cost and at most two values share a variant.
"""

from functools import partial
from itertools import combinations, islice, pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    split,
    when,
)

from tastegrid.llm.documents import filter_documents, document_key, map_texts
from tastegrid.plans.components import find_connected_components
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join, with_group_min_max
from tastegrid.plans.sizing import SizeSetting
from tastegrid.session import make_temp_column_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum number of fingerprints that can share a segment value and still be compared pairwise.
HOT_BUCKET_THRESHOLD = SizeSetting("spark.tastegrid.crowdFingerprints", 32)

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the XXH64 shingle hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are weighted by frequency. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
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
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while digests := [
        xxhash.xxh64_digest(shingle, _HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Texts are not truncated. Null and empty texts have fingerprint 0 and are matched like any other. A row with a
    null id is grouped but does not supply the group's id. Tied fingerprint bits are 0. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    groups = _group_by_fingerprint_distance(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", col("lowest.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id, breaking ties by text hash."""
    by_document = _group_by_fingerprint_distance(
        docs, shingle_words, max_distance
    ).groupBy("document")
    doc_stats = by_document.agg(
        F.count("*").alias("n_rows"), bool_or(expr("document = lowest")).alias("stays")
    )
    duplicates = checkpoint(doc_stats.filter("n_rows > 1 OR NOT stays"))
    unique_docs = filter_documents(docs, duplicates, keep=False)
    repeated_canonical_keys = duplicates.filter("stays")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    key_col = make_temp_column_name(docs, "document")
    repeated_docs = filter_documents(
        docs, repeated_canonical_keys, keep=True
    ).withColumn(key_col, document_key())
    return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) that transitively connect distinct fingerprints within ``max_distance`` bits."""
    n_segments = max_distance // 2 + 1
    bounds = pairwise(_BITS * i // n_segments for i in range(n_segments + 1))
    masks = _bit_masks([range(start, end) for start, end in bounds])
    segments = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    segments = segments.withColumn("value", expr("fingerprint & mask"))

    is_hot = F.count("*") > HOT_BUCKET_THRESHOLD.of(fingerprints)
    buckets = segments.groupBy("mask", "value").agg(
        is_hot.alias("crowded"), (F.count("*") > 1).alias("shared")
    )
    neighbours = _find_neighbouring_segments(checkpoint(buckets))
    candidates = checkpoint(
        salted_join(segments, neighbours, ["mask", "value"], "fingerprint")
    )
    hot_fingerprints = candidates.filter("crowded").select("fingerprint").distinct()
    return _verify_candidate_pairs(candidates, max_distance).union(
        _link_hot_buckets(hot_fingerprints, max_distance)
    )


def _group_by_fingerprint_distance(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= 4:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 4 bits"
        )
    fingerprint_col = map_texts(
        partial(map, partial(fingerprint, shingle_words=shingle_words)),
        "text",
        "bigint",
    )
    fingerprints = checkpoint(
        docs.select(document_key(), fingerprint_col.alias("fingerprint"))
    )
    edges = find_hamming_edges(
        checkpoint(fingerprints.select("fingerprint").distinct()), max_distance
    )
    labels = find_connected_components(edges, "one", "other").toDF(
        "fingerprint", "label"
    )
    labelled = salted_join(fingerprints, labels, ["fingerprint"], "document", "left")
    labelled = checkpoint(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    return with_group_min_max(labelled, "label", "document")


def _find_neighbouring_segments(buckets: DataFrame) -> DataFrame:
    """List the ``partners`` within one bit of each segment value, including itself if several fingerprints share it.

    If either value in a pair is a hot bucket, the pair is omitted and both values are flagged as ``crowded``.
    """
    first_bit = "bit_count(~(mask | (~mask + 1)))"
    n_bits = "bit_count(mask)"
    wildcards = buckets.selectExpr(
        "*", f"explode(sequence({first_bit}, {first_bit} + {n_bits} - 1)) AS wildcard"
    )
    variants = wildcards.withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    join_keys = ["mask", "wildcard", "variant"]
    zeros = variants.filter("value = variant").select(
        *join_keys, col("crowded").alias("zero_crowded")
    )
    ones = variants.filter("value != variant").select(
        *join_keys, col("crowded").alias("one_crowded")
    )
    flipped_value = "variant | shiftleft(1L, wildcard)"
    neighbours = zeros.join(ones, join_keys).selectExpr(
        "mask",
        f"stack(2, variant, {flipped_value}, {flipped_value}, variant) AS (value, partner)",
        "zero_crowded OR one_crowded AS crowded",
    )
    pairs = neighbours.union(
        buckets.filter("shared").select("mask", "value", "value", "crowded")
    )
    partners = collect_list(when(~col("crowded"), col("partner"))).alias("partners")
    return pairs.groupBy("mask", "value").agg(
        partners, bool_or("crowded").alias("crowded")
    )


def _verify_candidate_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints pairwise between each small bucket and its partners, filtering by Hamming distance."""
    endpoints = candidates.select(
        "fingerprint", "mask", "value", explode("partners").alias("partner")
    )
    lower = endpoints.filter("value <= partner").toDF("one", "mask", "low", "high")
    higher = endpoints.filter("value >= partner").toDF("other", "mask", "high", "low")
    pairs = lower.join(higher, ["mask", "low", "high"]).filter(
        "low < high OR one < other"
    )
    return pairs.filter(expr("bit_count(one ^ other)") <= max_distance).select(
        "one", "other"
    )


def _link_hot_buckets(hot_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints without an all-pairs join: two match exactly when their half-radius Hamming balls overlap.

    Each fingerprint is expanded to its nearby bit patterns and joined to the smallest fingerprint per pattern. The
    cost is linear in the input size, and the number of rows per pattern has a bound set by the number of bits.
    """

    def expand_hamming_ball(radius: int, alias: str) -> DataFrame:
        flip_masks = _bit_masks(
            [
                bits
                for count in range(radius + 1)
                for bits in combinations(range(_BITS), count)
            ]
        )
        exploded = hot_fingerprints.select(
            "fingerprint", explode(flip_masks).alias("flip")
        )
        return exploded.selectExpr(
            "fingerprint ^ flip AS pattern", f"fingerprint AS {alias}"
        )

    representatives = (
        expand_hamming_ball(max_distance // 2, "other")
        .groupBy("pattern")
        .agg(F.min("other").alias("other"))
    )
    probes = expand_hamming_ball(max_distance - max_distance // 2, "one")
    return (
        probes.join(representatives, "pattern")
        .filter("one != other")
        .select("one", "other")
    )


def _bit_masks(bit_sets: list) -> Column:
    """Build a constant array column with one bigint mask per set of bit positions."""
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    return split(lit(" ".join(map(str, masks))), " ").cast("array<bigint>")
