"""Tests for exact benchmark n-gram matching and the removal of contaminated spans or documents."""

import random

import pytest

from tastegrid.llm.decontamination import (
    BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tastegrid.session import scoped_settings, create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    make_edge_case_documents,
    tokenize_normalised,
    make_random_text,
)

QUESTION = "one two three four five six seven eight nine ten eleven"


def items(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def reference_contamination(text, benchmark, width):
    words = tokenize_normalised(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = tokenize_normalised(item)
        for window in (
            item[offset : offset + width]
            for offset in range(max(len(item) - width + 1, 1))
            if item
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_matches_brute_force_with_single_or_multiple_scans(spark, broadcast_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    benchmark = [(n, make_text(rng.randint(2, 12))) for n in range(15)] + [
        (20, None),
        (21, "?!"),
        (None, make_text(4)),
    ]
    texts = [make_text(rng.randint(0, 300)) for _ in range(40)] + [None]
    with scoped_settings(spark, {BROADCAST_BYTES.setting: str(broadcast_bytes)}):
        result = find_contamination(
            make_documents(spark, texts), items(spark, benchmark * 2), window_words=4
        )
    assert collect_sorted_rows(result) == [
        (n, *reference_contamination(text, benchmark, 4))
        for n, text in enumerate(texts)
    ]
    assert_native_plan(result)


def test_nine_word_overlap_with_longer_item_is_not_contamination(spark):
    docs = make_documents(
        spark, [f"Well: {QUESTION.upper()}! The end.", QUESTION.rsplit(" ", 2)[0], None]
    )
    benchmark = items(spark, [(1, QUESTION)])
    assert [
        row.doc_id
        for row in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()
    ] == [1, 2]
    assert collect_sorted_rows(remove_contaminated_spans(docs, benchmark)) == [
        (0, "Well: The end."),
        *collect_sorted_rows(docs)[1:],
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    leaked_text = " ".join(make_random_text(4, 60_000).split()[-12:])
    benchmark = items(spark, [(1, leaked_text), (2, make_random_text(3, 60))])
    actual = [
        (row.doc_id, row.n_words, len(row.hit_words))
        for row in find_contamination(docs, benchmark).collect()
    ]
    assert len(actual) == 10 and {
        (5, 60_000, 12),
        (None, 60, 60),
        (None, 0, 0),
        (1, 80, 0),
        (1, 70, 0),
    } < set(actual)

    filtered_docs = drop_contaminated(docs, benchmark)
    redacted_docs = remove_contaminated_spans(docs, benchmark)
    assert filtered_docs.columns == redacted_docs.columns == docs.columns
    assert len(assert_extra_columns_preserved(filtered_docs)) == 9
    assert sorted(
        len(tokenize_normalised(row.text))
        for row in assert_extra_columns_preserved(redacted_docs)
    )[-5:] == [70, 80, 80, 80, 59_988]


def test_handles_empty_tables(spark):
    assert not find_contamination(
        make_documents(spark, []), items(spark, [(1, QUESTION)])
    ).collect()
    assert collect_sorted_rows(
        find_contamination(make_documents(spark, [QUESTION]), items(spark, []))
    ) == [(0, 11, [], [])]
