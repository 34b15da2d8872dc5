"""Tests for license scanning. The filtered join must match the same blocks as a brute-force comparison."""

import random
from itertools import pairwise

import pytest

from tastegrid.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    make_edge_case_documents,
    tokenize_normalised,
    make_random_text,
)


def reference_license_matches(text, templates, threshold):
    bigrams = list(pairwise(tokenize_normalised(text)))
    stride = int(
        1.5
        * max(len(tokenize_normalised(template_text)) for _, template_text in templates)
    )
    template_bigrams = [
        (label, set(pairwise(tokenize_normalised(template_text))))
        for label, template_text in templates
    ]
    scored = (
        (
            start,
            label,
            len(template & set(bigrams[start : start + 2 * stride])) / len(template),
        )
        for start in range(0, len(bigrams), stride)
        for label, template in template_bigrams
    )
    return sorted({match for match in scored if match[2] >= threshold})


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(rng.choices("abcdefgh", range(8, 0, -1), k=n_words))

    templates = [
        (f"license {n % 20}", make_text(rng.randint(2, 14))) for n in range(25)
    ]
    texts = [make_text(rng.randint(0, 200)) for _ in range(40)]
    result = scan_licenses(make_documents(spark, texts), templates, threshold=threshold)
    actual = [
        list(map(tuple, row.matches)) for row in result.orderBy("doc_id").collect()
    ]
    assert any(actual) and actual == [
        reference_license_matches(text, templates, threshold) for text in texts
    ]
    assert_native_plan(result)


def test_classifies_license_notices(spark):
    modified_mit_notice = (
        "# Permission is hereby granted, free of charge, to any human obtaining a copy\n# of this software and "
        'associated documentation files (the "Software"), to deal\n# in the Software without restriction'
    )
    expected = {
        modified_mit_notice: ["mit"],
        "Licensed under CC BY-NC 4.0. ALL RIGHTS RESERVED": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "under the GNU General Public License, version 3.": ["gpl-3"],
        "Released under the Fancy License; rights are reserved for all": [],
    }
    texts = [
        f"{make_random_text(n, 37 * n)} {notice} {make_random_text(9, 500)}"
        for n, notice in enumerate(expected)
    ]
    rows = scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(expected.values())
    assert 0.85 < rows[0].score < 1 and [row.score for row in rows[1:]] == [1, 1, 0]


def test_reports_every_phrase_occurrence(spark):
    docs = make_documents(spark, ["La la, LA-la land", "la la"])
    rows = (
        scan_licenses(docs, [], phrases=[("song", "la la la"), ("film", "la la land")])
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.quotes)) for row in rows] == [
        [(0, "song"), (1, "song"), (2, "film")],
        [],
    ]
    assert (rows[0].labels, rows[0].score) == (["film", "song"], 1)


def test_handles_edge_case_rows_and_empty_table(spark):
    last_words = " ".join(make_random_text(4, 60_000).split()[-3:])
    rows = scan_licenses(
        make_edge_case_documents(spark),
        phrases=[("end", last_words), ("start", make_random_text(1, 2))],
    ).collect()
    assert sorted(row.n_words for row in rows) == [
        0,
        0,
        0,
        0,
        1,
        60,
        70,
        80,
        80,
        60_000,
    ]
    assert sorted(
        (row.doc_id, quote.start) for row in rows for quote in row.quotes
    ) == [(1, 0), (5, 59_997), (6, 0)]
    assert not scan_licenses(make_documents(spark, [])).collect()
