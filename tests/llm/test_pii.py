"""Tests for PII detection: tagger numerics, generalisation to unseen spans, and parity with reference regexes.

All names, addresses and numbers in these tests are synthetic.
"""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tastegrid.llm import tagger
from tastegrid.llm.pii import (
    SPANS_TYPE,
    TrainingConfig,
    detect_pii,
    fit_span_model,
    label_by_patterns,
    label_with_variants,
    redact_pii,
)
from tastegrid.llm.pii_patterns import pattern_spans
from tastegrid.llm.pii_variants import with_variants
from tastegrid.llm.tagging import Span, SpanModel, decode_spans, merge_window_tags
from tastegrid.session import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    make_random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "card":
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            12 <= len(digits) <= 19
            and sum(value // 10 + value % 10 for value in doubled) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def labelled_text(seed):
    rng, text, spans = random.Random(seed), "", []
    generators = {
        "name": lambda: f"Dr {make_random_text(rng.random(), 2).title()}",
        "email": lambda: f"{make_random_text(rng.random(), 1)}@{make_random_text(rng.random(), 1)}.example",
        "phone": lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
    }
    for kind in rng.choices(list(generators), k=3):
        text += f"{make_random_text(rng.random(), rng.randint(1, 40))} {rng.randint(1, 2030)} {make_random_text(rng.random(), 2)} "
        spans.append(Span(kind, len(text), len(text := text + generators[kind]())))
        text += " "
    return text + make_random_text(seed, 5), spans


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text, [span._asdict() for span in spans])
        for text, spans in map(labelled_text, range(300))
    ]
    invalid_spans = [
        None,
        {"kind": None, "start": 0, "end": 1},
        {"kind": "x", "start": 2, "end": 99},
    ]
    rows += [(None, None), ("short", invalid_spans)]
    return fit_span_model(
        create_local_df(spark, rows, f"text string, spans {SPANS_TYPE}"),
        TrainingConfig(steps=250),
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"a1 .-+@_(é",
                "255",
                "256.",
                "1.2.",
                "4111 1111 ",
                "1111",
                "0000",
                "b@c.d",
            ]
        )
    )
)
@example(
    ["a@b.c_d@e.f 0001.2.3.4.5.6.7.8 +1 4111 1111 1111 1111 x 4111-1111-1111-1111"]
)
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    expected = [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span.start)


def test_patterns_handle_very_long_tokens():
    assert not pattern_spans("@ " + "a" * 500_000 + " +" + "7" * 500_000 + ".1.1.1")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger.Weights(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in tagger.initial_weights(2, 3, rng)
        )
    )
    codes = rng.integers(3, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 3], [4, 4, 0, 0, 1, 1]]).T
    for param, gradient in zip(
        weights, tagger.loss_and_gradient(weights, codes, tags)[1], strict=True
    ):
        direction = rng.normal(0, 1e-6, param.shape)
        param += direction
        loss_plus = tagger.loss_and_gradient(weights, codes, tags)[0]
        param -= 2 * direction
        loss_minus = tagger.loss_and_gradient(weights, codes, tags)[0]
        param += direction
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, direction), rel=1e-5
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 8))
    transitions = rng.normal(size=(3, 3))
    for emissions, decoded in zip(
        scores.transpose(2, 0, 1),
        tagger.viterbi_decode(scores, transitions).T,
        strict=True,
    ):
        paths = product(range(3), repeat=5)
        totals = {
            path: emissions[range(5), path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        }
        assert tuple(decoded) == max(totals, key=totals.get)


@pytest.mark.parametrize("seed", range(8))
def test_prefilter_skips_only_windows_without_spans(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 5, 5000))
    transitions = tagger.constrain_transitions(rng.normal(size=(5, 5)))
    scores[:, 0] += rng.uniform(0, 10, 5000)
    skipped = ~tagger.may_have_span(scores, transitions)
    assert (
        skipped.any()
        and not tagger.viterbi_decode(scores, transitions)[:, skipped].any()
    )


def test_overlapping_windows_merge_where_tags_agree():
    windows = np.array([[0, 0, 0, 1, 2, 2, 2, 0], [0, 0, 0, 0, 0, 3, 4, 3]], np.uint8)
    assert decode_spans(merge_window_tags(windows, overlap=4)) == [
        (0, 3, 7),
        (1, 9, 11),
        (1, 11, 12),
    ]


def test_exact_match_precision_and_recall_on_held_out_spans(model):
    texts, expected = zip(*map(labelled_text, range(1000, 1200)), strict=True)
    predictions = [spans for _, spans in model.find(texts)]
    n_correct = sum(
        len(set(predicted) & set(labels))
        for predicted, labels in zip(predictions, expected, strict=True)
    )
    assert n_correct >= 0.97 * max(sum(map(len, predictions)), sum(map(len, expected)))


def test_span_crossing_window_boundary_is_detected_once(model):
    filler = make_random_text(0, 200)
    name = "Dr Bcdfg Hkmnprs"
    texts = [f"{filler[-length:]} {name} {filler}" for length in range(420, 520)]
    assert [
        [text[span.start : span.end] for span in spans]
        for text, spans in model.find(texts)
    ] == [[name]] * 100


def test_model_detects_spans_missed_by_patterns(spark, model):
    text = f"{make_random_text(0, 80_000)} ask Dr Bcdfg Hkmnprs at bcd@fghk.example from 10.0.0.1 today"
    docs = make_documents(spark, [text, None])
    row = detect_pii(docs, model).orderBy("doc_id").first()
    assert [span.kind for span in row.pattern_spans] == ["email", "ip"]
    assert [text[span.start : span.end] for span in row.spans] == [
        "Dr Bcdfg Hkmnprs",
        "bcd@fghk.example",
        "10.0.0.1",
    ]
    redacted = f"{make_random_text(0, 80_000)} ask [NAME] at [EMAIL] from [IP] today"
    assert collect_sorted_rows(redact_pii(docs, model)) == [(0, redacted), (1, None)]


@given(
    st.lists(
        st.sampled_from(
            [
                "é ",
                "x",
                " ",
                "b@c.d",
                "10.0.0.1",
                "+1 (555) 555-0100",
                "4111 1111 1111 1111",
            ]
        )
    )
)
def test_augmentation_preserves_text_outside_spans(fragments):
    def get_text_outside_spans(text, spans):
        boundaries = [0, *(offset for span in spans for offset in span[1:]), len(text)]
        return [
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]

    text, disjoint_spans = "".join(fragments), []
    for span in pattern_spans(text):
        if not disjoint_spans or span.start >= disjoint_spans[-1].end:
            disjoint_spans.append(span)
    augmented, spans = with_variants(text)
    assert get_text_outside_spans(augmented, spans) == get_text_outside_spans(
        text, disjoint_spans
    )
    assert [span.kind for span in spans] == [span.kind for span in disjoint_spans]


def test_model_trained_on_variants_detects_formats_missed_by_patterns(spark):
    train_docs = make_documents(
        spark, [None, *(labelled_text(seed)[0] for seed in range(400))]
    )
    model = fit_span_model(label_with_variants(train_docs))
    unseen = [
        "bcd [at] fghk [dot] example",
        "mnpr(at)stuv.example",
        "(415) 555-0134",
        "212-555-0188",
        "1984",
    ]
    assert not pattern_spans(" or ".join(unseen))
    docs = make_documents(
        spark,
        [
            f"{make_random_text(1, 9)} {value} {make_random_text(2, 9)}"
            for value in unseen
        ],
    )
    expected = [
        f"{make_random_text(1, 9)} {value} {make_random_text(2, 9)}"
        for value in ("[EMAIL]", "[EMAIL]", "[PHONE]", "[PHONE]", "1984")
    ]
    assert collect_sorted_rows(redact_pii(docs, model)) == list(enumerate(expected))


def test_offsets_count_code_points_and_overlaps_are_redacted_once(spark):
    docs = make_documents(spark, ["😀é 10.0.0.1@b.example!"])
    assert list(map(tuple, detect_pii(docs, SpanModel()).first().spans)) == [
        ("email", 3, 21),
        ("ip", 3, 11),
    ]
    assert redact_pii(docs, SpanModel()).first().text == "😀é [EMAIL]!"


def test_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark)
    assert (
        fit_span_model(label_by_patterns(docs))
        == fit_span_model(label_by_patterns(docs.limit(0)))
        == SpanModel()
    )
    assert (
        label_with_variants(docs).count() == 11
        and not label_with_variants(docs.limit(0)).collect()
    )
    rows = assert_extra_columns_preserved(detect_pii(docs, model), replaced=["spans"])
    assert len(rows) == 11 and not any(row.spans for row in rows)
    assert not detect_pii(make_documents(spark, []), model).collect()
