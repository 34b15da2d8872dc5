"""Detect and remove benchmark contamination in training documents, using only DataFrame functions.

A *window* is an n-gram of ``window_words`` normalised words from a benchmark item; a shorter item is one window
and an item without words has none. The windows are broadcast as a hash table, every position in every document is
looked up in it, and each hit is verified word by word. Only the hits are shuffled, never the corpus.

The benchmark has the columns ``item_id`` and ``text``. An item with a null id is matched but not listed.
Duplicate items count once. An empty benchmark leaves all documents clean.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tastegrid.llm.documents import (
    SEPARATORS,
    filter_documents,
    normalised_words,
    join_findings,
    explode_words,
)
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.sizing import SizeSetting
from tastegrid.session import make_temp_column_name, union_all

WINDOW_WORDS = 10
# Size limit in bytes for one broadcast of windows. A larger benchmark is sharded, with one corpus scan per shard.
BROADCAST_BYTES = SizeSetting("spark.tastegrid.benchmarkBytes", 256 << 20)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``hit_words`` and the matching ``item_ids``.

    ``hit_words`` holds the sorted, zero-based positions of the words covered by any matching window. Texts are
    scanned in full; a null or empty text has no words. Duplicate rows are reported once, other columns are ignored,
    and empty input gives empty output. Items that share a window are all listed, and a null ``doc_id`` is preserved.
    """
    return _compute_contamination(docs, benchmark, window_words).select(
        "document.doc_id", "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Other rows, including duplicates, are unchanged."""
    return filter_documents(
        docs,
        _compute_contamination(docs, benchmark, window_words).filter("is_hit"),
        keep=False,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows. Clean texts are unchanged."""
    hits_col = make_temp_column_name(docs, "found")
    segments_col = make_temp_column_name(docs, "pieces")
    hits = (
        _compute_contamination(docs, benchmark, window_words)
        .filter("is_hit")
        .select("document", "hit_words")
    )
    segments = when(
        isnotnull(hits_col),
        regexp_extract_all("text", lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0),
    )
    joined = join_findings(docs, hits, hits_col).withColumn(
        segments_col, explode(array(segments))
    )

    clean_positions = array_except(
        sequence(lit(0), size(segments_col) - 1), col(hits_col)["hit_words"]
    )
    clean_text = array_join(
        transform(clean_positions, lambda pos: get(segments_col, pos)), ""
    )
    prefix = regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    return joined.withColumn("text", coalesce(concat(prefix, clean_text), "text")).drop(
        hits_col, segments_col
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    shards = _split_for_broadcast(
        checkpoint(_build_benchmark_windows(benchmark, window_words))
    )
    # Checkpoint every scan but the last, so that only one broadcast shard is in use at a time.
    hits = union_all(
        [
            *(checkpoint(_scan_for_matches(docs, shard)) for shard in shards[:-1]),
            _scan_for_matches(docs, shards[-1]),
        ]
    )
    hit_positions = transform(
        collect_set("hit"), lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    return hits.groupBy("document").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        bool_or(isnotnull("hit")).alias("is_hit"),
        sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    items = benchmark.select("item_id", normalised_words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = explode(
        sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    )
    by_window = items.withColumn("start", starts).groupBy(
        F.slice("words", "start", window_words).alias("window")
    )
    return by_window.agg(collect_set("item_id").alias("item_ids"))


def _split_for_broadcast(windows: DataFrame) -> list[DataFrame]:
    """Hash-partition the windows into shards small enough to broadcast, based on their estimated size."""
    sizes = [
        octet_length(col(name).cast("string")) + 16 * size(name) + 48
        for name in ("window", "item_ids")
    ]
    n_bytes = windows.agg(F.sum(sizes[0] + sizes[1])).first()[0] or 1
    n_shards = math.ceil(n_bytes / BROADCAST_BYTES.of(windows))
    return [
        windows.filter(pmod(xxhash64("window"), n_shards) == shard)
        for shard in range(n_shards)
    ]


def _scan_for_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per verified ``hit``, and one for the start of each text so clean documents are reported too."""
    is_first = col("start") == 0
    # At each position, hash only n-grams with the length of a window that starts with that word.
    first_words = windows.select(
        get("window", 0).alias("word"), size("window").alias("length")
    ).distinct()
    candidates = (
        explode_words(docs)
        .join(broadcast(first_words), "word", "left")
        .filter(isnotnull("length") | is_first)
    )
    ngrams = candidates.withColumn("run", F.slice("words", col("start") + 1, "length"))
    joined = ngrams.join(
        broadcast(windows), xxhash64("run") == xxhash64("window"), "left"
    )

    is_hit = col("run") == col("window")
    return joined.filter(is_hit | is_first).select(
        "document",
        size("words").alias("n_words"),
        when(is_hit, struct("start", "length")).alias("hit"),
        when(is_hit, col("item_ids")).alias("item_ids"),
    )
