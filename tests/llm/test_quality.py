"""Tests for quality metrics, rejection rules, and cascade ordering and short-circuiting."""

import random
from collections import Counter

from pyspark.sql.functions import col, length, md5, raise_error, repeat, sha2, when

from tastegrid.llm import quality
from tastegrid.llm.cascade import order_rules, plan_cascade, run_cascade
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    make_edge_case_documents,
    make_random_text,
    tokenize_whitespace,
)

COUNT_FUNCTIONS = (
    quality.n_words,
    quality.word_chars,
    quality.n_symbols,
    quality.n_dup_lines,
    quality.n_repeat_words,
)


def reference_quality_counts(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    chars = ["a", "a", "A", "😀", "#", " ", " ", " ", "\n", "\r", "\xa0"]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 200))) for _ in range(300)] + [
        None,
        "a a a",
        "a a a a",
    ]
    metrics_df = run_cascade(make_documents(spark, texts), [], COUNT_FUNCTIONS).drop(
        "text", "rejected_by", "kept"
    )
    assert collect_sorted_rows(metrics_df) == [
        (n, *reference_quality_counts(text)) for n, text in enumerate(texts)
    ]
    assert_native_plan(metrics_df)


def test_low_quality_text_is_rejected_by_the_expected_rule(spark):
    # The low-quality samples are synthetic.
    clean_text = make_random_text(0, 100)
    expected = {
        clean_text: None,
        make_random_text(0, 49): "too_short",
        f"{clean_text} {clean_text}": "repeated_words",
        clean_text + "\nmenu" * 4: "repeated_lines",
        clean_text.replace(" ", "overlylong "): "odd_word_length",
        clean_text.replace(" ", "# "): "many_symbols",
        clean_text.upper(): "shouting",
        clean_text.replace(" ", "123 "): "many_digits",
    }
    rows = (
        quality.apply_quality_rules(make_documents(spark, expected))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (rule, rule is None) for rule in expected.values()
    ]


def test_cascade_skips_later_metrics_for_rejected_rows(spark):
    def count_words_or_raise(get_metric):
        return when(length("text") < 20, raise_error("reached")).otherwise(
            get_metric(quality.n_words)
        )

    def too_long(get_metric):
        return get_metric(count_words_or_raise) > 70

    docs = make_documents(
        spark, ["short", make_random_text(0, 60), make_random_text(0, 80)]
    ).repartition(2)
    result = run_cascade(docs, [quality.too_short, too_long])
    assert collect_sorted_rows(result.select("doc_id", "rejected_by")) == [
        (0, "too_short"),
        (1, None),
        (2, "too_long"),
    ]
    assert result.filter("kept").count() == 1


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = (
        [frozenset("ab")] * 6
        + [frozenset("c")] * 2
        + [frozenset("d")] * 9
        + [frozenset()] * 20
    )
    assert order_rules({"a": 2, "b": 1, "c": 1, "d": 9, "e": 0.5}, rejections) == list(
        "bcdea"
    )


def test_planner_puts_cheaper_rule_first_when_selectivity_is_equal(spark):
    def slow(_):
        return (
            sha2(repeat("text", 2000), 512).isNotNull()
            & (md5(repeat("text", 2000)) != "")
            & quick(_)
        )

    def quick(_):
        return col("doc_id") % 2 == 0

    docs = make_documents(
        spark, [make_random_text(n, 100) for n in range(200)]
    ).repartition(2)
    plan = plan_cascade(docs, [slow, quick])
    assert [(estimate.rule, estimate.rejects) for estimate in plan] == [
        (quick, 0.5),
        (slow, 0.5),
    ]


def test_edge_cases_and_empty_input(spark):
    rows = assert_extra_columns_preserved(
        quality.apply_quality_rules(
            make_edge_case_documents(spark), report=COUNT_FUNCTIONS
        )
    )
    assert all(
        tuple(row[metric.__name__] for metric in COUNT_FUNCTIONS)
        == reference_quality_counts(row.text)
        for row in rows
    )
    assert len(rows) == 11 and all(row.kept == (row.n_words >= 50) for row in rows)
    assert not quality.apply_quality_rules(make_documents(spark, [])).collect()
