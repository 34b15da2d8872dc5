"""Detect and redact PII with strict regex patterns and a character-level LSTM-CRF.

The patterns are precise but brittle: they miss adjacent numbers and anything without a fixed format. The
tagger is trained on labelled spans and adds the spans that the patterns miss. The model is small enough to be
serialized with each task, so documents are tagged without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    transform,
    when,
    xxhash64,
)

from tastegrid.llm import tagger
from tastegrid.llm.documents import map_texts, text_or_empty, with_struct_fields
from tastegrid.llm.pii_patterns import fails_validation, pattern_spans
from tastegrid.llm.pii_variants import with_variants
from tastegrid.llm.tagging import Span, SpanModel, encode_padded
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.tasks import apply_to_batches

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_EXAMPLE_CHARS = 96
_EXAMPLE_SCHEMA = f"stratum string, draw bigint, text string, spans {SPANS_TYPE}"
# Windows are sampled around spans, around hard negatives (unlabelled digits and symbols), and at random positions.
_STRATA = ("span", "lookalike", "anywhere")
_LOOKALIKE_PATTERN = re.compile(r"[0-9@+_/=]\S*")


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger training settings. Up to ``max_windows`` windows per stratum come from about ``max_documents`` texts."""

    max_documents: int = 30_000
    max_windows: int = 2000
    hidden: int = 12
    steps: int = 500
    seed: int = 0


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with its regex-matched ``spans``, as weak labels when no reviewed labels exist."""

    def label_texts(texts: Iterator[bytes]) -> Iterator[list[Span]]:
        return map(pattern_spans, _decode_texts(texts))

    return docs.select(
        "text", map_texts(label_texts, "text", SPANS_TYPE).alias("spans")
    )


def label_with_variants(docs: DataFrame) -> DataFrame:
    """Label texts like :func:`label_by_patterns`, but obfuscate about half of the spans so the patterns miss them.

    A tagger trained on these also detects "ann [at] mail [dot] example", "10[.]0[.]0[.]1" and phone numbers without
    a country code. Null texts become empty, duplicate rows get the same result, and empty input produces no rows.
    """

    def label_texts(texts: Iterator[bytes]) -> Iterator[tuple[str, list[Span]]]:
        return map(with_variants, _decode_texts(texts))

    return with_struct_fields(
        docs.select("text"),
        map_texts(label_texts, "text", f"struct<text: string, spans: {SPANS_TYPE}>"),
    )


def fit_span_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SpanModel:
    """Train the tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    Texts and windows are sampled by hash, so training is deterministic and duplicate texts count once. Null, empty
    and out-of-bounds spans are skipped. Returns an untrained model if there are no spans.
    """
    fraction = config.max_documents / max(labelled_df.count(), 1)
    sampled_df = labelled_df.filter(
        xxhash64(lit(config.seed), "text") / 2.0**64 + 0.5 <= fraction
    )
    texts = sampled_df.select(
        text_or_empty().cast("binary").alias("text"),
        coalesce("spans", array()).alias("spans"),
    )
    windows = checkpoint(
        apply_to_batches(
            texts, _extract_training_windows, _EXAMPLE_SCHEMA, 1000
        ).dropDuplicates(["stratum", "draw"])
    )
    strata = (
        windows.filter(col("stratum") == name).orderBy("draw").limit(config.max_windows)
        for name in _STRATA
    )
    positives, *negatives = (stratum.toArrow().to_pylist() for stratum in strata)
    if not positives:
        return SpanModel()

    # Oversample scarce positives until they make up about half of the examples.
    examples = positives * max(sum(map(len, negatives)) // len(positives), 1) + sum(
        negatives, []
    )
    spans = [Span(**span) for example in examples for span in example["spans"]]
    kinds = tuple(sorted({span.kind for span in spans}))
    char_codes = np.array(
        [encode_padded(example["text"], _EXAMPLE_CHARS) for example in examples]
    ).T
    tags = np.array([_spans_to_tags(example["spans"], kinds) for example in examples]).T
    weights = tagger.train(
        char_codes, tags, len(kinds), config.hidden, config.steps, config.seed
    )
    # Bound the span lengths: on out-of-distribution text, the network may tag a tiny fragment or a whole page.
    lengths_by_kind = (
        [span.end - span.start for span in spans if span.kind == kind] for kind in kinds
    )
    return SpanModel(
        kinds,
        tuple(
            range(2 * min(lengths) // 3, 3 * max(lengths))
            for lengths in lengths_by_kind
        ),
        weights,
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (those matches plus predictions that do not overlap them).

    Predicted spans that match their pattern but fail its validation are dropped. Both arrays are sorted by start,
    with pattern ties in the order email, ip, card, phone. Texts are tagged in full, in bounded batches of windows.
    Null or empty texts have no spans. Duplicate rows get the same result, other columns are preserved unless they
    share a name with an output column, and empty input produces empty output.
    """

    def find_spans(texts: Iterator[bytes]) -> Iterator[tuple]:
        return (
            (regex_spans, spans)
            for _, regex_spans, spans in _detect_spans(texts, model)
        )

    return with_struct_fields(
        docs,
        map_texts(
            find_spans,
            "text",
            f"struct<pattern_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}>",
        ),
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each :func:`detect_pii` span in ``text`` with its kind, e.g. "[EMAIL]". Nulls are preserved."""
    redacted = map_texts(partial(_redact, model=model), "text", "string")
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of "kind:start:end" entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _decode_texts(texts: Iterator[bytes]) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts)


def _detect_spans(
    texts: Iterator[bytes], model: SpanModel
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    for text, predicted_spans in model.find(_decode_texts(texts)):
        regex_spans = pattern_spans(text)
        is_covered = _coverage_mask(regex_spans, len(text))
        candidates = (
            span
            for span in predicted_spans
            if not is_covered[span.start : span.end].any()
        )
        accepted_spans = [
            span
            for span in candidates
            if not fails_validation(span.kind, text[span.start : span.end])
        ]
        yield text, regex_spans, sorted(
            regex_spans + accepted_spans, key=lambda span: span.start
        )


def _redact(texts: Iterator[bytes], model: SpanModel) -> Iterator[str]:
    for text, _, spans in _detect_spans(texts, model):
        parts, position = [], 0
        for span in spans:
            if span.start >= position:
                parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = max(position, span.end)
        yield "".join([*parts, text[position:]])


def _coverage_mask(spans: Sequence[Span], length: int) -> np.ndarray:
    is_covered = np.zeros(length, bool)
    for span in spans:
        is_covered[span.start : span.end] = True
    return is_covered


def _extract_training_windows(batch: pa.RecordBatch) -> pa.Table:
    """Extract training windows from labelled texts, with their overlapping spans in window-relative offsets."""
    examples = []
    for text_bytes, labels in zip(
        batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
    ):
        text, rng = text_bytes.decode(errors="replace"), np.random.default_rng(
            xxhash.xxh3_64_intdigest(text_bytes)
        )
        spans = [
            Span(*map(label.get, Span._fields))
            for label in labels
            if label and None not in label.values()
        ]
        spans = [span for span in spans if 0 <= span.start < span.end <= len(text)]
        starts, ends = np.array([span[1:] for span in spans], int).reshape(-1, 2).T
        is_labelled = _coverage_mask(spans, len(text))
        hard_negatives = [
            match.start()
            for match in _LOOKALIKE_PATTERN.finditer(text)
            if not is_labelled[match.start()]
        ]
        anchors_by_stratum = (
            (starts + ends) // 2,
            rng.permutation(hard_negatives)[:2],
            rng.integers(len(text) + 1, size=1),
        )
        for stratum, anchors in zip(_STRATA, anchors_by_stratum, strict=True):
            for anchor in anchors:
                offset = max(
                    int(
                        anchor
                        - rng.integers(_EXAMPLE_CHARS // 8, 7 * _EXAMPLE_CHARS // 8)
                    ),
                    0,
                )
                window = text[offset : offset + _EXAMPLE_CHARS]
                overlapping = (
                    spans[i]
                    for i in np.flatnonzero(
                        (ends > offset) & (starts < offset + _EXAMPLE_CHARS)
                    )
                )
                window_spans = [
                    (kind, start - offset, end - offset)
                    for kind, start, end in overlapping
                ]
                examples.append(
                    (
                        stratum,
                        xxhash.xxh3_64_intdigest(window) >> 1,
                        window,
                        window_spans,
                    )
                )
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    fields = {
        "stratum": pa.string(),
        "draw": pa.int64(),
        "text": pa.string(),
        "spans": pa.list_(span_type),
    }
    return pa.Table.from_struct_array(pa.array(examples, pa.struct(fields)))


def _spans_to_tags(spans: Sequence[dict], kinds: Sequence[str]) -> np.ndarray:
    tags = np.zeros(_EXAMPLE_CHARS, np.uint8)
    for span in spans:
        begin_tag = 2 * kinds.index(span["kind"]) + 1
        tags[max(span["start"], 0) : span["end"]] = begin_tag + 1
        if span["start"] >= 0:
            tags[span["start"]] = begin_tag
    # Keep the BIO sequence valid: a span that resumes after an overlap must restart with a begin tag.
    boundaries = np.flatnonzero(np.diff((tags.astype(int) + 1) // 2) != 0) + 1
    tags[boundaries] -= (tags[boundaries] > 0) & (tags[boundaries] % 2 == 0)
    return tags
