"""Tests that duplicate paragraphs and passages are removed while first occurrences and other text are preserved."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import shingles
from tastegrid.llm.banding import SETS_PER_TILE, find_similar_edges, tune_bands
from tastegrid.llm.substring_dedup import (
    DedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tastegrid.session import scoped_settings, create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    replace_words,
    make_edge_case_documents,
    make_random_text,
    reference_components,
)
from tests.traffic import measured


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def find_single_bucket_links(spark, sets):
    """Return similarity edges with all sets in one LSH bucket and a tile size of 16. Node 500 has the most copies."""
    node_rows = [(node, 9 if node == 500 else 1, [7]) for node in sets]
    nodes_df = create_local_df(
        spark, node_rows, "node long, copies long, buckets array<long>"
    )
    shingles_df = create_local_df(
        spark,
        [(node, sorted(hashes)) for node, hashes in sets.items()],
        "node long, shingles array<long>",
    )
    with scoped_settings(spark, {SETS_PER_TILE.setting: "16"}):
        return find_similar_edges(
            nodes_df, lambda candidates_df: shingles_df.join(candidates_df, "node"), 0.8
        ).collect()


def assert_similar_sets_connected(sets, edges):
    expected = [
        pair
        for pair in combinations(sets, 2)
        if jaccard_similarity(*map(sets.get, pair)) >= 0.8
    ]
    assert reference_components(sets, edges) == reference_components(sets, expected)


def make_overlapping_sets(n_sets):
    """Build sets with 40 shared and 1 to 15 unique shingles, then add a near-duplicate of every tenth set."""
    sets = {
        node: {*range(-40, 0), *range(100 * node, 100 * node + 1 + node % 15)}
        for node in range(n_sets)
    }
    return sets | {
        -node: sets[node] | {100 * node + 99} for node in range(9, n_sets, 10)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_bands_meet_target_recall_within_hash_budget(threshold):
    bands = tune_bands(threshold, 0.99, 64)
    assert bands.count * bands.rows <= 64 and bands.collision_chance(threshold) >= 0.99


def test_minhash_approximates_jaccard_similarity():
    original = make_random_text(0, 5000)
    edited = replace_words(original, *range(0, 5000, 45))
    signatures = [
        shingles.min_hashes(
            shingles.shingle_hashes(text.encode(), 5), shingles.permutations(1000)
        )
        for text in (original, edited)
    ]
    assert np.equal(*signatures).mean() == pytest.approx(
        jaccard_similarity(shingle_set(original), shingle_set(edited)), abs=0.04
    )


@given(st.integers(0, 10**6), st.integers(0, 60), st.integers(0, 60))
def test_anchor_selection_is_independent_of_context(seed, prefix_len, suffix_len):
    hashes = np.random.default_rng(seed).integers(
        2**64, size=prefix_len + 45 + suffix_len, dtype=np.uint64
    )
    (window_anchor,), anchors = shingles.select_anchors(
        hashes[prefix_len : prefix_len + 45], 45, 15
    ), shingles.select_anchors(hashes, 45, 15)
    assert (
        prefix_len + window_anchor in anchors and np.diff(anchors).max(initial=0) <= 15
    )


def test_similar_sets_are_connected_in_hot_bucket_with_outlier_representative(spark):
    rng = random.Random(0)
    sets = {
        node: set(range(start, start + 20))
        for node, start in enumerate(rng.sample(range(250), 120))
    }
    sets[500] = {-1}
    assert_similar_sets_connected(sets, find_single_bucket_links(spark, sets))


@pytest.mark.parametrize("n_slot_values", [30, 300])
def test_similar_sets_are_connected_near_the_threshold(spark, n_slot_values):
    rng = random.Random(n_slot_values)
    sets = {
        node: {
            *rng.sample(range(-24, 0), rng.randint(19, 24)),
            *rng.sample(range(n_slot_values), rng.randint(2, 5)),
        }
        for node in range(200)
    }
    assert_similar_sets_connected(sets, find_single_bucket_links(spark, sets))


def test_shuffle_volume_scales_linearly_for_sets_sharing_a_passage(spark):
    small_input = make_overlapping_sets(450)
    large_input = make_overlapping_sets(4500)
    with measured(spark) as small_metrics:
        assert_similar_sets_connected(
            small_input, find_single_bucket_links(spark, small_input)
        )
    with measured(spark) as large_metrics:
        find_single_bucket_links(spark, large_input)
    assert large_metrics.shuffled_rows < 11 * small_metrics.shuffled_rows


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(1)
    paragraphs = [
        replace_words(
            make_random_text(n % 12, 120), *rng.sample(range(120), rng.randint(0, 3))
        )
        for n in range(150)
    ]
    texts = [
        f"{make_random_text(1000 + n, 20)}\n{text}\n{make_random_text(2000 + n, 60)}"
        for n, text in enumerate(paragraphs)
    ]
    docs = make_documents(spark, texts)
    spans = (
        find_duplicate_spans(docs, DedupConfig(recall=0.999999, max_hashes=128))
        .filter("kind = 'paragraph'")
        .collect()
    )

    sets = [shingle_set(text) for text in paragraphs]
    edges = [
        (i, j)
        for i, j in combinations(range(150), 2)
        if jaccard_similarity(sets[i], sets[j]) >= 0.8
    ]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (n, component_ids[n], component_ids[n] < n) for n in sorted(component_ids)
    ]
    assert sorted((row.doc_id, row.kept_in, row.removed) for row in spans) == expected


def test_near_duplicate_paragraph_is_fully_removed(spark):
    paragraph = make_random_text(0, 100)
    texts = [
        f"Über\n{paragraph}",
        f"héad\n{replace_words(paragraph, 50).upper()}\ntail",
        replace_words(paragraph, *range(0, 100, 9)),
    ]
    rows = (
        remove_duplicate_spans(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [texts[0], "héad\ntail", texts[2]]
    assert [(row.has_repeats, row.kept_in) for row in rows] == [
        (True, []),
        (True, [0]),
        (False, []),
    ]
    assert [row.removed_bytes for row in rows] == [
        0,
        len(texts[1].encode()) - len("héad\ntail".encode()),
        0,
    ]


def test_near_duplicate_document_of_short_paragraphs_is_fully_removed(spark):
    # The synthetic edits ensure the copy shares no 50-word sequence with the original.
    paragraphs = [make_random_text(n_words, n_words) for n_words in (20, 27, 35, 49)]
    texts = [
        "\n".join(paragraphs),
        "\n".join(replace_words(paragraph, -1) for paragraph in paragraphs),
    ]
    rows = (
        remove_duplicate_spans(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.has_repeats, row.kept_in) for row in rows] == [
        (texts[0], True, []),
        ("", True, [0]),
    ]


def test_texts_below_passage_length_drop_duplicate_paragraphs_and_keep_short_lines(
    spark,
):
    paragraph = make_random_text(0, 20)
    other_paragraph = make_random_text(1, 24)
    short_line = make_random_text(2, 19)
    texts = [
        paragraph,
        paragraph,
        f"{short_line}\n{paragraph}",
        f"{paragraph} more\n{short_line}",
        f"{other_paragraph}\n{other_paragraph}",
    ]
    rows = (
        remove_duplicate_spans(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        paragraph,
        "",
        short_line,
        short_line,
        other_paragraph,
    ]
    assert [row.kept_in for row in rows] == [[], [0], [0], [0], [4]]


def test_paragraphs_and_passages_have_separate_minimum_lengths(spark):
    docs = make_documents(spark, [make_random_text(0, 5), make_random_text(1, 50)] * 2)

    def find_removed_spans(n_words):
        spans = (
            find_duplicate_spans(docs, DedupConfig(min_paragraph_words=n_words))
            .filter("removed")
            .collect()
        )
        return {(row.doc_id, row.kind) for row in spans}

    assert find_removed_spans(5) == {(2, "paragraph"), (3, "paragraph"), (3, "passage")}
    assert find_removed_spans(80) == {(3, "passage")}
    with pytest.raises(ValueError, match="min_paragraph_words"):
        DedupConfig(min_paragraph_words=4)


def test_duplicate_passages_are_removed_at_any_offset_unless_too_short(spark):
    passage = make_random_text(0, 50)
    short_passage = make_random_text(1, 49)
    texts = [
        f"{make_random_text(100 + n, 60 + n)} {passage.replace(' ', chr(10), n % 3)} {make_random_text(200 + n, 70)}"
        for n in range(40)
    ]
    texts += [
        f"{make_random_text(300 + n, 60 + n)} {short_passage} {make_random_text(400 + n, 70)}"
        for n in range(40)
    ]
    rows = (
        remove_duplicate_spans(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed_bytes > 0 for row in rows] == [False] + [True] * 39 + [
        False
    ] * 40
    expected = [
        f"{make_random_text(100 + n, 60 + n)} {make_random_text(200 + n, 70)}".split()
        for n in range(1, 40)
    ]
    assert [row.text.split() for row in rows[1:40]] == expected


def find_duplicate_word_positions(texts, n_words):
    """Return, for each text, the word positions covered by an n-gram that occurs earlier in the corpus."""
    seen, positions = set(), []
    for words in map(str.split, texts):
        positions.append(set())
        for start in range(len(words) - n_words + 1):
            if (ngram := tuple(words[start : start + n_words])) in seen:
                positions[-1].update(range(start, start + n_words))
            seen.add(ngram)
    return positions


@pytest.mark.parametrize(
    "repeats", [DedupConfig(), DedupConfig(min_words=23, shingle_words=3)]
)
def test_removed_word_positions_match_brute_force(spark, repeats):
    rng = random.Random(2)
    source = make_random_text(0, 500).split()

    def make_fragment():
        start = rng.randrange(450)
        length = rng.choice([1, 5, 22, 23, 35, 49, 50, 51, 64, 65, 130])
        choices = (
            source[start : start + length],
            make_random_text(rng.random(), length).split(),
            source[: 1 + start % 4] * length,
        )
        return rng.choices(choices, [5, 3, 1])[0]

    texts = [
        " ".join(word for _ in range(rng.randint(1, 6)) for word in make_fragment())
        for _ in range(300)
    ]
    texts += rng.sample(texts, 30)
    removed = [set() for _ in texts]
    for row in (
        find_duplicate_spans(make_documents(spark, texts), repeats)
        .filter("removed AND kind != 'paragraph'")
        .collect()
    ):
        text = texts[row.doc_id]
        removed[row.doc_id].update(
            range(text.count(" ", 0, row.start), text.count(" ", 0, row.end) + 1)
        )
    assert removed == find_duplicate_word_positions(texts, repeats.min_words)


def test_every_word_swap_produces_a_distinct_passage_hash():
    words = [f"word{n}" for n in range(50)]
    hashes = set()
    for i, j in combinations(range(50), 2):
        text = " ".join(
            words[{i: j, j: i}.get(position, position)] for position in range(50)
        )
        hashes.update(
            shingles.run_hashes(
                shingles.shingle_hashes(text.encode(), 5), 5, np.array([0]), 50
            )
        )
    assert len(hashes) == 50 * 49 // 2


def test_consecutive_repeats_within_a_document_merge_into_one_span(spark):
    prefix = make_random_text(0, 60)
    passage = make_random_text(1, 50)
    suffix = make_random_text(2, 60)
    docs = make_documents(spark, [f"{prefix} {f'{passage} ' * 200}{suffix}"])
    assert [
        (row.kind, row.kept_in, row.removed)
        for row in find_duplicate_spans(docs).collect()
    ] == [("echo", 0, True)]
    text = remove_duplicate_spans(docs).first().text
    assert (
        text.startswith(f"{prefix} {passage}")
        and text.endswith(suffix)
        and text.count(passage) == 1
    )


def test_edge_cases_and_empty_input(spark):
    rows = assert_extra_columns_preserved(
        remove_duplicate_spans(make_edge_case_documents(spark))
    )
    assert len(rows) == 11 and [
        (row.doc_id, row.text) for row in rows if row.removed_bytes
    ] == [(6, "")]
    assert sum(row.text is None for row in rows) == 2
    assert not remove_duplicate_spans(make_documents(spark, [])).collect()
