"""Tests that SimHash fingerprints and near-duplicate groups match brute-force reference implementations."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tastegrid.llm.simhash import (
    HOT_BUCKET_THRESHOLD,
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    near_duplicate_groups,
)
from tastegrid.session import scoped_settings, create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
    reference_components,
    tokenize_whitespace,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = tokenize_whitespace((text or "").encode().lower().decode())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


@settings(deadline=None)
@given(st.text("aAéÉ \t\n\x0b\x1c\x85\xa0", max_size=60))
@example("same words again " * 25_000)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "crowd"),
    [(0, 32), (1, 32), (2, 1000), (2, 1), (2, 6), (3, 6), (4, 6)],
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, max_distance, crowd):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), 14)]
        fingerprints |= {
            to_signed_int64(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7))}
                )
            )
            for _ in range(60)
        }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with scoped_settings(spark, {HOT_BUCKET_THRESHOLD.setting: str(crowd)}):
        edges = find_hamming_edges(fingerprints_df, max_distance).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_groups_match_brute_force_and_dedup_keeps_one_per_group(spark, tiny_tasks):
    texts = (
        [replace_words(make_random_text(n % 5, 900), n, 2 * n) for n in range(150)]
        + [make_random_text(9, 30)] * 400
        + [None, "", "a b"]
    )
    fingerprints = [fingerprint((text or "").encode()) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    component_ids = reference_components(range(len(texts)), edges)
    docs = make_documents(spark, texts)
    assert collect_sorted_rows(near_duplicate_groups(docs)) == [
        (n, fingerprints[n], component_ids[n]) for n in range(len(texts))
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (n, texts[n]) for n in sorted(set(component_ids.values()))
    ]


def test_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_rows(near_duplicate_groups(docs).drop("fingerprint")) == [
        (None, None),
        (None, 2),
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (6, 1),
        (7, 7),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        str(row.doc_id) for row in assert_extra_columns_preserved(deduplicated_df)
    ) == ["1", "1", "2", "5", "7", "None"]
    assert not drop_near_duplicates(make_documents(spark, [])).collect()
