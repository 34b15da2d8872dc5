"""Predefined corpus queries, each applying one operator with default parameters to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, format_string, sha2

from tastegrid.llm import quality, urls
from tastegrid.llm.decontamination import find_contamination
from tastegrid.llm.documents import text_or_empty
from tastegrid.llm.lexicon import Lexicon
from tastegrid.llm.licenses import scan_licenses
from tastegrid.llm.mixing import Mixture, plan_mix, cyclic_source_weights
from tastegrid.llm.pii import (
    format_spans,
    detect_pii,
    fit_span_model,
    label_with_variants,
)
from tastegrid.llm.pii_patterns import PII_PATTERNS
from tastegrid.llm.segmentation import count_words
from tastegrid.llm.sharding import assign_shards, stored_bytes
from tastegrid.llm.simhash import near_duplicate_groups
from tastegrid.llm.substring_dedup import remove_duplicate_spans
from tastegrid.llm.toxicity import fit_lexicon, score_toxicity
from tastegrid.plans.lineage import checkpoint

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_default_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit the toxicity lexicon on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def default_mixture(docs: DataFrame) -> Mixture:
    """Return a corpus-sized mixture with source weights cycling through 5, 2 and 1, capped at three epochs."""
    return Mixture(cyclic_source_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and compute a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of similar byte size, keeping identical texts in the same shard."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        "text",
    )
    sharded_df = assign_shards(docs, n_shards=N_SHARDS)
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the default mixture, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, default_mixture(docs))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses using three exact phrases (the baseline) and template similarity."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(quotes)) AS n_base",
        "bigint(array_min(quotes.start)) AS first_word",
        "bigint(array_max(quotes.start)) AS last_word",
        "array_join(sort_array(array_distinct(quotes.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, using a vocabulary from page text and labels from abuse keywords."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(
        pages.select(urls.visible_text("html").alias("text")), named=urls.ABUSE_WORDS
    )
    parsed_df = checkpoint(
        urls.parse_urls(
            pages.select("page_id", "url"), word_counts, spread_by="page_id"
        )
    )
    classified_df = urls.classify_urls(
        parsed_df, urls.fit_url_model(urls.label_by_host_words(parsed_df)), URL_RULES
    )
    host_words = array_join("host_words", " ").alias("host_words")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", host_words
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the default lexicon and flag documents in the holdout set."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_default_lexicon(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(toxic) AS predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linked by Hamming distance <= 2."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, baseline result (too short or repetitive) and ``kept`` flag."""
    count_measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    report = [*count_measures, quality.too_short, quality.repeated_words]
    quality_df = quality.apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=report
    )
    count_cols = [measure.__name__ for measure in count_measures]
    return quality_df.selectExpr(
        "doc_id", *count_cols, "too_short OR repeated_words AS base_failed", "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of regex-matched PII (the baseline), plus all spans including the tagger's."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = detect_pii(docs, fit_span_model(label_with_variants(docs)))
    counts = [
        expr(f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in PII_PATTERNS
    ]
    digest = sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )
