"""Tests for the predefined corpus queries, run against the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tastegrid.llm import queries, queries_sql
from tastegrid.llm.pii_patterns import pattern_spans
from tastegrid.llm.simhash import fingerprint
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import tokenize_normalised, tokenize_whitespace


@pytest.fixture(scope="module")
def texts(larger_sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def run(spark, larger_sample_dir, texts):
    def collect_rows_by_id(query):
        rows = query(spark, larger_sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return {row.doc_id: row for row in rows}

    return collect_rows_by_id


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["contamination", "quality"],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, statement):
    expected = run_sql(larger_sample_dir, statement, ["documents", "benchmark"])
    assert_same_rows(query(spark, larger_sample_dir), expected)


def test_shard_sizes_are_balanced(run, texts):
    shard_sizes = Counter()
    for doc_id, row in run(queries.packed_shards).items():
        encoded = texts[doc_id].encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_dedup_leaves_no_duplicate_fifty_word_passages(run, texts):
    def find_duplicate_groups(texts_by_id, ngram_size):
        doc_ids_by_hash = {}
        for doc_id, text in texts_by_id.items():
            words = text.encode().lower().split()
            for start in range(len(words) - ngram_size + 1):
                doc_ids_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), []
                ).append(doc_id)
        return [ids for ids in doc_ids_by_hash.values() if len(ids) > 1]

    rows = run(queries.deduplicated_paragraphs)
    assert find_duplicate_groups(texts, 50) and not find_duplicate_groups(
        {doc_id: row.text for doc_id, row in rows.items()}, 50
    )
    candidate_ids = {
        doc_id for ids in find_duplicate_groups(texts, 20) for doc_id in ids
    }
    assert all(
        rows[doc_id].text == texts[doc_id] for doc_id in texts.keys() - candidate_ids
    )


def test_source_mix_preserves_corpus_size(run, texts):
    rows = run(queries.source_mix).values()
    assert all(
        row.size == len(tokenize_whitespace(texts[row.doc_id]))
        and row.taken <= 3 * row.size
        for row in rows
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )


def test_license_phrases_are_counted(run, texts):
    for doc_id, row in run(queries.license_labels).items():
        words = tokenize_normalised(texts[doc_id])
        phrases = [(label, phrase.split()) for label, phrase in queries.LICENSE_PHRASES]
        matches = [
            (n, label)
            for n in range(len(words))
            for label, tokens in phrases
            if words[n : n + len(tokens)] == tokens
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_pages_without_matching_rule_are_classified_by_host_words(
    spark, larger_sample_dir
):
    rows = queries.url_verdicts(spark, larger_sample_dir).collect()
    verdicts = {str(rule): rule.verdict for rule in queries.URL_RULES}
    n_pages = pq.read_metadata(f"{larger_sample_dir}/pages.parquet").num_rows
    assert len({row.page_id for row in rows}) == len(rows) == n_pages
    assert all(
        row.verdict == verdicts.get(row.rule, "block" if row.score > 0.5 else "allow")
        for row in rows
    )
    assert all(
        (row.score > 0.5)
        == bool(queries.urls.ABUSE_WORDS & set(row.host_words.split()))
        for row in rows
    )


def test_toxicity_model_beats_all_negative_baseline_on_held_out_labels(
    run, larger_sample_dir
):
    rows = run(queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    outcomes = [
        (label["toxic"], rows[label["doc_id"]].predicted)
        for label in labels
        if rows[label["doc_id"]].held_out
    ]
    assert sum(toxic != predicted for toxic, predicted in outcomes) <= 0.6 * sum(
        toxic for toxic, _ in outcomes
    )


def test_fingerprints_are_hex_encoded(run, texts):
    for doc_id, row in run(queries.simhash_groups).items():
        assert (
            row.fingerprint == f"{fingerprint(texts[doc_id].encode()) % 2**64:016x}"
            and row.component_id <= doc_id
        )


def test_pii_query_preserves_pattern_spans_and_adds_few_extra(run, texts):
    n_pattern_spans = n_added = 0
    for doc_id, row in run(queries.personal_data_spans).items():
        spans = pattern_spans(texts[doc_id])
        serialised = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(serialised).encode()).hexdigest()
        assert set(serialised) <= set(row.spans.split(","))
        n_pattern_spans = n_pattern_spans + len(spans)
        n_added = n_added + row.spans.count(":") // 2 - len(spans)
    assert n_added <= 0.1 * n_pattern_spans
