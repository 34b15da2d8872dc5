"""Tests for hostname word segmentation and URL classification using rules and naive Bayes."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm.segmentation import UnigramModel, count_words, segment_names
from tastegrid.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    RuleIndex,
    fit_url_model,
    classify_urls,
    label_by_host_words,
    parse_urls,
    visible_text,
)
from tastegrid.session import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
)

# All hostnames in these tests are synthetic.
SHADY = "casino pills bets bonus cheap jackpot".split()
PLAIN = "garden school library river news recipes".split()
NEUTRAL_WORDS = "best online my daily example com".split()


def make_vocabulary(spark):
    return create_local_df(
        spark,
        [(word, 10) for word in SHADY + PLAIN + NEUTRAL_WORDS],
        "word string, count bigint",
    )


def parse_url_rows(spark, rows):
    return parse_urls(
        create_local_df(spark, rows, "url string, blocked boolean"),
        make_vocabulary(spark),
    ).checkpoint()


def enumerate_segmentations(name):
    return [
        [name[:end], *rest]
        for end in range(1, len(name) + 1)
        for rest in enumerate_segmentations(name[end:])
    ] or [[]]


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(1, 50)),
    st.text("abc", max_size=8),
)
def test_viterbi_finds_most_likely_segmentation(counts, name):
    model = UnigramModel(counts, 200)
    words = model.split(name)
    assert "".join(words) == name
    assert sum(map(model.cost, words)) == pytest.approx(
        min(sum(map(model.cost, split)) for split in enumerate_segmentations(name))
    )


def test_vocabulary_is_built_from_visible_text(spark):
    html = [
        "<p class='x'>Cross ROADS</p><script>crossr('</p>')</script>",
        None,
        "cheap <b>roads</b> éclair <",
    ]
    counts = count_words(
        make_documents(spark, html).select(visible_text("text").alias("text")),
        ["ads", "pills", "roads"],
    )
    assert collect_sorted_rows(counts) == [
        ("ads", 1),
        ("cheap", 1),
        ("cross", 1),
        ("pills", 1),
        ("roads", 2),
    ]
    names = create_local_df(
        spark, [("crossroads",), ("cheappills4zq.ads",), ("",)] * 2, "name string"
    )
    assert [
        words for _, words in collect_sorted_rows(segment_names(names, counts))
    ] == [
        [],
        ["cheap", "pills", "zq", "ads"],
        ["cross", "roads"],
    ]


@pytest.mark.parametrize(
    ("host", "path", "expected"),
    [
        ("example.com", "/en/1", "example.com/en/"),
        ("a.b.www.example.com", "/en/", "www.example.com/en/"),
        ("notexample.com", "/en/1", "com/"),
        ("example.com", "/EN/", "com/"),
        ("example.com", "", "None"),
        ("example.com:80", "/en/", "None"),
    ],
)
def test_longest_matching_rule_takes_precedence(host, path, expected):
    rule_index = RuleIndex(
        [
            Rule(ALLOW, "com"),
            Rule(BLOCK, "example.com", "/en/"),
            Rule(ALLOW, "www.example.com", "/en/"),
        ]
    )
    assert str(rule_index.match(host, path)) == expected


def test_block_rule_takes_precedence_on_tie():
    assert (
        RuleIndex([Rule(ALLOW, "com"), Rule(BLOCK, "com"), Rule(ALLOW, "com")])
        .match("com", "/")
        .verdict
        == BLOCK
    )


def test_score_follows_bayes_rule(spark):
    rows = [
        ("x://casino/", True),
        ("x://garden/", False),
        ("x://garden.casino/", False),
        ("x://casino/new", None),
    ]
    pages = parse_url_rows(spark, rows)
    odds = 1 / 2 * (0.95 * 1 + 0.05 * 2 / 4) / (0.95 * 1 / 3 + 0.05 * 2 / 4)
    predictions = classify_urls(pages.filter("blocked IS NULL"), fit_url_model(pages))
    assert predictions.first().score == pytest.approx(odds / (1 + odds))


def test_unseen_compound_hostnames_are_classified_by_segmented_words(spark):
    rng = random.Random(0)
    topics = [SHADY, PLAIN, PLAIN, PLAIN, PLAIN] * 80
    labels_by_name = {
        "".join([rng.choice(NEUTRAL_WORDS[:4]), *rng.sample(topic, 2)]): topic is SHADY
        for topic in topics
    }
    rows = [
        (f"https://{name}.example.com/{rng.choice(NEUTRAL_WORDS)}", blocked)
        for name, blocked in labels_by_name.items()
    ]
    predictions = classify_urls(
        parse_url_rows(spark, rows[::2]),
        fit_url_model(parse_url_rows(spark, rows[1::2])),
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in predictions)


def test_weak_labels_generalise_to_words_cooccurring_with_abuse_words(spark):
    urls = ["x://casinobonus.com/"] * 5 + [f"x://my{word}.com/" for word in PLAIN] * 3
    labels = label_by_host_words(parse_url_rows(spark, [(url, None) for url in urls]))
    assert labels.filter("blocked").count() == 5
    predictions = classify_urls(
        parse_url_rows(spark, [("x://bestbonus.com", None)]), fit_url_model(labels)
    )
    assert predictions.first().verdict == BLOCK


def test_urls_are_parsed_into_host_and_path(spark):
    expected = {
        "HTTP://User@ÉX.Com:8/A/b?u=x://y/#z": ("user@Éx.com:8", "/A/b"),
        "x://host?/path": ("host", ""),
        "://\n/a\nb#c": ("\n", "/a\nb"),
        "example.com/path": ("", ""),
        None: ("", ""),
    }
    pages = parse_url_rows(spark, [(url, None) for url in expected])
    untrained_model = fit_url_model(pages)
    rows = classify_urls(pages, untrained_model).collect()
    assert {row.url: (row.host, row.path) for row in rows} == expected
    assert untrained_model.prior == -math.inf and {
        (row.score, row.rule, row.verdict) for row in rows
    } == {(0, None, ALLOW)}


def test_edge_cases_and_empty_input(spark):
    pages = make_edge_case_documents(spark).selectExpr(
        "*", "'x://' || left(text, 20000) || '.com/' AS url"
    )
    parsed_df = parse_urls(pages, make_vocabulary(spark)).checkpoint()
    model = fit_url_model(label_by_host_words(parsed_df))
    rows = assert_extra_columns_preserved(
        classify_urls(parsed_df, model, [Rule(BLOCK, "com")]), replaced=["score"]
    )
    assert sorted(row.verdict for row in rows) == [ALLOW] * 2 + [BLOCK] * 9
    assert not classify_urls(
        parse_urls(pages.limit(0), count_words(pages.limit(0))), model
    ).collect()
