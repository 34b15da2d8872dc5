"""Deduplicate paragraphs and passages across a corpus, keeping the first occurrence of each.

A *paragraph* is a line. Paragraphs are sketched with MinHash and joined by LSH band. Candidate pairs are verified
by the exact Jaccard similarity of their word shingles, and one paragraph is kept per connected component.

Paragraph-level LSH misses a *passage* that is embedded in a longer paragraph or spans several. To find these, each
n-gram of ``min_words`` words also selects a shorter segment within it using its minimizer. Identical n-grams select
the same segment, and the adjacent n-grams that select a segment form its *context*. When both segment and context
match, the whole context is a duplicate. Text is reread and compared n-gram by n-gram only where contexts differ, at
passage boundaries. Equality is based on 64-bit hashes of the words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from tastegrid.llm import shingles
from tastegrid.llm.banding import find_similar_edges, tune_bands
from tastegrid.llm.documents import (
    filter_documents,
    document_key,
    map_rows,
    map_texts,
    with_struct_fields,
    join_findings,
)
from tastegrid.plans.components import find_connected_components
from tastegrid.plans.lineage import checkpoint, shuffle_cleanup_scope
from tastegrid.plans.salting import salted_join, with_group_min_max
from tastegrid.plans.tasks import apply_to_batches, freeze_worker_gc
from tastegrid.session import make_temp_column_name, union_all

_SPAN_FIELDS = "start: array<int>, end: array<int>"
_RUNS_TYPE = f"struct<{_SPAN_FIELDS}, node: array<bigint>>"
_SKETCH_TYPE = f"""struct<
    paragraphs: struct<{_SPAN_FIELDS}, node: array<bigint>, buckets: array<array<bigint>>>,
    stretches: struct<{_SPAN_FIELDS}, node: array<bigint>, context: array<bigint>>,
    echoes: struct<{_SPAN_FIELDS}>
>"""


@dataclass(frozen=True)
class DedupConfig:
    """Thresholds for detecting duplicate paragraphs and passages.

    Paragraphs of at least ``min_paragraph_words`` words are duplicates if their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``threshold``. A pair exactly at the threshold is detected with
    probability ``recall``, using at most ``max_hashes`` MinHash values. Shorter lines, such as headings and
    boilerplate, recur in unrelated texts, so they are deduplicated only as part of a passage.

    A passage is a duplicate if it has at least ``min_words`` words and appears verbatim elsewhere. Such passages are
    always detected in full, and shorter ones are never reported.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    min_paragraph_words: int = 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.spacing > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and min_words must hold four shingles"
            )
        if self.min_paragraph_words < self.shingle_words:
            raise ValueError("min_paragraph_words must hold a shingle")

    @property
    def spacing(self) -> int:
        """Maximum distance, in words, between the segments sampled from a passage."""
        return (
            (self.min_words - self.shingle_words + 1)
            // (3 * self.shingle_words)
            * self.shingle_words
        )


def find_duplicate_spans(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return a row per duplicate occurrence: ``doc_id``, ``kind``, ``start``, ``end``, ``kept_in`` and ``removed``.

    ``kind`` is "paragraph", "passage", or "echo" (a passage that appears earlier in the same text). Offsets are in
    UTF-8 bytes, and spans may overlap. The occurrence with the smallest id and offset is kept, and ``kept_in`` is its
    document id. Null ids sort last, and an "echo" references its own document. Texts are not truncated. Duplicate
    rows count as one document, and null, empty and short texts produce no spans.
    """
    with shuffle_cleanup_scope(docs.sparkSession):
        occurrences = _find_occurrences(docs, repeats).distinct()
    return occurrences.select(
        "document.doc_id", "kind", "start", "end", "kept_in", "removed"
    )


def remove_duplicate_spans(
    docs: DataFrame, repeats: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return all rows, stripping from ``text`` the spans that :func:`find_duplicate_spans` marks as removed.

    Adds ``has_repeats`` (also true for the document with the first occurrence), ``removed_bytes``, and ``kept_in``
    (ids of the documents that retain the removed text). A text may become empty, and nulls are preserved. Duplicate
    rows get the same result, other columns pass through unless an output column has the same name, and empty input
    produces empty output.
    """
    agg_inputs = {"spans": struct("start", "end"), "kept_in": F.col("kept_in")}
    agg_exprs = [
        sort_array(collect_set(when(F.col("removed"), col))).alias(name)
        for name, col in agg_inputs.items()
    ]
    with shuffle_cleanup_scope(docs.sparkSession):
        removals = checkpoint(
            _find_occurrences(docs, repeats).groupBy("document").agg(*agg_exprs)
        )

    temp_col = make_temp_column_name(docs, "found")
    findings = F.col(temp_col)
    text = F.col("text").cast("string")
    deduped = arrow_udf(_remove_spans_batch, "binary")(
        when(size(findings.spans) > 0, text.cast("binary")), findings.spans
    )
    result = struct(
        coalesce(deduped.cast("string"), text).alias("text"),
        findings.isNotNull().alias("has_repeats"),
        coalesce(octet_length(text) - octet_length(deduped), lit(0))
        .cast("bigint")
        .alias("removed_bytes"),
        coalesce(findings.kept_in, array()).alias("kept_in"),
    )
    return with_struct_fields(join_findings(docs, removals, temp_col), result).drop(
        temp_col
    )


def _find_occurrences(docs: DataFrame, repeats: DedupConfig) -> DataFrame:
    sketch = map_texts(partial(_sketch_texts, repeats=repeats), "text", _SKETCH_TYPE)
    sketches = checkpoint(docs.select(document_key(), sketch.alias("sketch")))

    passages = _find_duplicate_passages(docs, _spans(sketches, "stretches"), repeats)
    paragraphs = _spans(sketches, "paragraphs")
    paragraphs = salted_join(
        paragraphs.drop("buckets"),
        _find_canonical_paragraphs(docs, paragraphs, repeats),
        ["node"],
        "place",
    )

    def to_occurrences(
        df: DataFrame,
        kind: str,
        kept_in: str = "lowest",
        removed: str = "place != lowest",
    ) -> DataFrame:
        result_exprs = f"{kept_in}.document.doc_id AS kept_in", f"{removed} AS removed"
        return df.selectExpr("place.*", f"'{kind}' AS kind", *result_exprs)

    self_repeats = to_occurrences(
        _spans(sketches, "echoes"), "echo", kept_in="place", removed="true"
    )
    return union_all(
        [
            to_occurrences(paragraphs, "paragraph"),
            to_occurrences(passages, "passage"),
            self_repeats,
        ]
    )


def _spans(sketches: DataFrame, kind: str) -> DataFrame:
    """Explode sketches to one row per span, with its sortable location (``place``) and content hash (``node``)."""
    span_arrays = sketches.select("document", f"sketch.{kind}.*")
    spans = span_arrays.select("document", inline(arrays_zip(*span_arrays.columns[1:])))
    return spans.withColumn("place", struct("document", "start", "end")).drop(
        "document", "start", "end"
    )


def _filter_cross_document_spans(spans: DataFrame, key: str) -> DataFrame:
    """Keep spans whose key occurs in multiple documents, adding the key's first location as ``lowest``."""
    return (
        with_group_min_max(spans, key, "place")
        .filter("lowest.document != highest.document")
        .drop("highest")
    )


def _with_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per ``document`` that has spans, with its binary ``text`` and its list of ``spans``."""
    span_list = collect_list(struct("node", "place.start", "place.end")).alias("spans")
    spans_by_doc = checkpoint(spans.groupBy("place.document").agg(span_list))
    texts = filter_documents(docs, spans_by_doc, keep=True).select(
        document_key(), F.col("text").cast("string").cast("binary")
    )
    return texts.dropDuplicates(["document"]).join(spans_by_doc, "document")


def _find_duplicate_passages(
    docs: DataFrame, segments: DataFrame, repeats: DedupConfig
) -> DataFrame:
    """Return each location (``place``) of a cross-document context or n-gram, with its first location (``lowest``)."""
    shared_segments = checkpoint(
        _filter_cross_document_spans(segments, "node").drop("lowest")
    )
    first_occurrences = checkpoint(
        shared_segments.groupBy("context", "node").agg(F.min("place").alias("place"))
    )

    ngrams_col = map_rows(
        partial(_distinct_ngrams, repeats=repeats), _RUNS_TYPE, "text", "spans"
    )
    sketch = struct(ngrams_col.alias("runs")).alias("sketch")
    ngrams = _spans(
        checkpoint(
            _with_texts(
                docs, _filter_cross_document_spans(first_occurrences, "node")
            ).select("document", sketch)
        ),
        "runs",
    )
    return union_all(
        [
            _filter_cross_document_spans(shared_segments, "context"),
            _filter_cross_document_spans(ngrams, "node"),
        ]
    ).select("place", "lowest")


def _find_canonical_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, repeats: DedupConfig
) -> DataFrame:
    """Map each paragraph ``node`` with exact or near duplicates to the first location (``lowest``) in its component."""
    agg_exprs = (
        "min(place) AS lowest",
        "max(place) AS highest",
        "count(*) AS copies",
        "first(buckets) AS buckets",
    )
    nodes = checkpoint(paragraphs.groupBy("node").agg(*map(expr, agg_exprs)))

    def fetch_shingles(candidate_nodes: DataFrame) -> DataFrame:
        texts = _with_texts(
            docs,
            nodes.join(candidate_nodes, "node", "semi").selectExpr(
                "node", "lowest AS place"
            ),
        )
        batch_fn = partial(_shingle_sets, width=repeats.shingle_words)
        return apply_to_batches(
            texts, batch_fn, "node bigint, shingles array<bigint>", batch_rows=100
        )

    labels = find_connected_components(
        find_similar_edges(nodes, fetch_shingles, repeats.threshold), "one", "other"
    ).toDF("node", "label")
    labelled = nodes.join(labels, "node", "left").filter(
        "label IS NOT NULL OR lowest != highest"
    )
    duplicates = checkpoint(
        labelled.selectExpr("node", "coalesce(label, node) AS label", "lowest AS place")
    )
    return with_group_min_max(duplicates, "label", "place").select("node", "lowest")


def _sketch_texts(
    texts: Iterator[bytes], repeats: DedupConfig
) -> Iterator[tuple | None]:
    bands = tune_bands(repeats.threshold, repeats.recall, repeats.max_hashes)
    multipliers = shingles.permutations(bands.count * bands.rows)
    width = repeats.shingle_words
    for text in texts:
        starts, ends = shingles.word_bounds(text)
        if len(starts) < min(repeats.min_paragraph_words, repeats.min_words):
            yield None
            continue
        hashes = shingles.shingle_hashes(text, width)

        line_bounds = np.searchsorted(
            starts, np.flatnonzero(np.frombuffer(b"\n" + text + b"\n", np.uint8) == 10)
        )
        has_min_words = np.diff(line_bounds) >= repeats.min_paragraph_words
        start_indices, end_indices = (
            line_bounds[:-1][has_min_words],
            line_bounds[1:][has_min_words],
        )
        paragraph_shingles = [
            hashes[start : end - width + 1]
            for start, end in zip(start_indices, end_indices, strict=True)
        ]
        signatures = np.array(
            [
                shingles.min_hashes(paragraph, multipliers)
                for paragraph in paragraph_shingles
            ],
            np.uint64,
        )
        buckets = shingles.combine_hashes(
            signatures.reshape(-1, bands.rows, bands.count).swapaxes(0, 1)
        )
        nodes = np.array(
            [
                xxhash.xxh3_64_intdigest(paragraph.tobytes())
                for paragraph in paragraph_shingles
            ],
            np.uint64,
        )
        paragraphs = (
            starts[start_indices],
            ends[end_indices - 1],
            nodes.view(np.int64),
            list(buckets.view(np.int64)),
        )
        yield paragraphs, *_find_segments_and_self_repeats(
            hashes, starts, ends[repeats.min_words - 1 :], repeats
        )


def _find_segments_and_self_repeats(
    hashes: np.ndarray, starts: np.ndarray, ngram_ends: np.ndarray, repeats: DedupConfig
) -> tuple:
    """Return a text's first occurrence of each (segment, context) pair and the spans that repeat its earlier n-grams."""
    width = repeats.shingle_words
    spacing = repeats.spacing
    n_ngrams = len(ngram_ends)
    hash_ngrams = partial(shingles.run_hashes, hashes, width, n_words=repeats.min_words)
    anchors = shingles.select_anchors(
        hashes[: n_ngrams - 1 + 3 * spacing], 3 * spacing, spacing
    )
    nodes = hash_ngrams(anchors, n_words=2 * spacing + width)
    first_ngrams = np.maximum(anchors - spacing + 1, 0)
    last_ngrams = np.minimum(anchors, n_ngrams - 1)
    context_parts = np.array(
        [
            nodes,
            hash_ngrams(first_ngrams),
            hash_ngrams(last_ngrams),
            (last_ngrams - first_ngrams).view(np.uint64),
        ]
    )
    contexts, unique_indices = np.unique(
        (shingles.permutations(4).ravel() @ context_parts).view(np.int64),
        return_index=True,
    )
    segments = (
        starts[first_ngrams[unique_indices]],
        ngram_ends[last_ngrams[unique_indices]],
        nodes[unique_indices].view(np.int64),
        contexts,
    )
    if len(set(nodes.tolist())) == len(nodes):
        return segments, ([], [])

    duplicate_indices = np.delete(
        np.arange(n_ngrams),
        np.unique(hash_ngrams(np.arange(n_ngrams)), return_index=True)[1],
    )
    is_boundary = (
        np.diff(duplicate_indices, prepend=-np.inf, append=np.inf) > repeats.min_words
    )
    return segments, (
        starts[duplicate_indices[is_boundary[:-1]]],
        ngram_ends[duplicate_indices[is_boundary[1:]]],
    )


def _distinct_ngrams(
    text: bytes, spans: list[dict], repeats: DedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the first occurrence of each ``min_words``-word n-gram contained in one of the spans."""
    width = repeats.shingle_words
    n_words = repeats.min_words
    ngrams_by_span = []
    for start, end in sorted({(span["start"], span["end"]) for span in spans}):
        starts, ends = shingles.word_bounds(text[start:end])
        start_indices = np.arange(len(starts) - n_words + 1)
        nodes = shingles.run_hashes(
            shingles.shingle_hashes(text[start:end], width),
            width,
            start_indices,
            n_words,
        )
        ngrams_by_span.append(
            (
                start + starts[start_indices],
                start + ends[n_words - 1 :],
                nodes.view(np.int64),
            )
        )
    starts, ends, nodes = map(np.concatenate, zip(*ngrams_by_span, strict=True))
    nodes, unique_indices = np.unique(nodes, return_index=True)
    return starts[unique_indices], ends[unique_indices], nodes


def _shingle_sets(batch: pa.RecordBatch, width: int) -> pa.Table:
    nodes, shingle_sets = [], []
    for text, spans in zip(
        batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
    ):
        for span in spans:
            nodes.append(span["node"])
            shingle_sets.append(
                np.unique(
                    shingles.shingle_hashes(
                        text[span["start"] : span["end"]], width
                    ).view(np.int64)
                )
            )
    return pa.table(
        {
            "node": pa.array(nodes, pa.int64()),
            "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
        }
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    freeze_worker_gc()
    pairs = zip(texts, spans, strict=True)
    return pa.array(
        [
            _remove_spans(text.as_py(), text_spans.as_py()) if text.is_valid else None
            for text, text_spans in pairs
        ],
        pa.binary(),
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove spans sorted by start. Join the remaining text with a newline where one was removed, otherwise a space."""
    gaps, position = [], 0
    for span in spans:
        gaps.append((position, span["start"]))
        position = max(position, span["end"])
    pieces, last_end = [], None
    for start, end in [*gaps, (position, len(text))]:
        if piece := text[start:end].strip():
            start = text.index(piece[:1], start)
            if last_end is not None:
                pieces.append(b"\n" if text.find(b"\n", last_end, start) >= 0 else b" ")
            pieces.append(piece)
            last_end = start + len(piece)
    return b"".join(pieces)
