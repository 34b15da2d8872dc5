"""Score documents for toxicity with a weighted lexicon, and fit such a lexicon on labelled documents.

The lexicon is bounded in size and shipped in the task closure, so scoring needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log2,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.llm import shingles
from tastegrid.llm.documents import map_texts, text_or_empty, with_struct_fields
from tastegrid.llm.lexicon import MatchResult, TextNormaliser, Lexicon, LexiconMatcher
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.tasks import apply_to_batches

# Common English insults by severity, and an allowlist of phrases in which they are harmless.
_STRONG_TERMS = "asshole bastard bitch cretin dumbass fuck* idiot* imbecile* moron* scumbag* shithead"
_MILD_TERMS = "dumb jerk loser losers scum stupid"
_ALLOWED_PHRASES = (
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
)
STARTER_LEXICON = Lexicon(
    dict.fromkeys(_STRONG_TERMS.split(), 1.0) | dict.fromkeys(_MILD_TERMS.split(), 0.5),
    _ALLOWED_PHRASES,
)

MAX_EXAMPLES = 200_000
MAX_TERMS = 50_000
# A term is only selected if at least this fraction of the examples containing it are toxic.
_MIN_PRECISION = 0.5
# Expected number of neutral words selected by chance. An isolated match stays below the threshold.
_EXPECTED_FALSE_POSITIVES = 10
_N_MINHASHES = 4
_LEVELS_PER_OCTAVE = 8


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add the matched ``terms``, a ``score`` from 0 to 1, and a ``toxic`` flag for scores of at least 0.5.

    The score depends only on the text, which is never truncated. Null or empty text scores 0. Duplicate rows get the
    same result, other columns pass through unless an output column has the same name, and empty input gives empty output.
    """
    match_result = _match_lexicon(lexicon)
    score = _toxicity_score(match_result, lexicon)
    result = struct(
        match_result.terms.alias("terms"),
        score.alias("score"),
        (score >= 0.5).alias("toxic"),
    )
    return with_struct_fields(docs, result)


def drop_toxic(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.filter(_toxicity_score(_match_lexicon(lexicon), lexicon) < 0.5)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``base_lexicon`` with up to ``max_terms`` terms that predict toxicity, and tune its threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Up to ``max_examples`` labels are sampled by a hash of the id.
    Labels with a null are skipped, and an id with conflicting labels counts as toxic. Among near-duplicate texts, only
    the smallest id is kept, with all of its rows. If either class has no examples, the result is ``base_lexicon``.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    lexicon = replace(
        base_lexicon,
        weights={
            **base_lexicon.weights,
            **_select_discriminative_terms(examples, max_terms),
        },
    )
    return replace(lexicon, threshold=_best_threshold(examples, lexicon))


def _match_lexicon(lexicon: Lexicon) -> Column:
    def scan_texts(texts: Iterator[bytes]) -> Iterator[MatchResult]:
        matcher = LexiconMatcher(lexicon)
        return (matcher.scan(text.decode(errors="replace")) for text in texts)

    return map_texts(
        scan_texts, "text", "struct<density: double, terms: array<string>>"
    )


def _toxicity_score(match_result: Column, lexicon: Lexicon) -> Column:
    return 1 - lexicon.threshold / (match_result.density + lexicon.threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, whose words would otherwise all look predictive of the class."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = checkpoint(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    minhashes = posexplode(
        map_texts(_minhash_signatures, "text", "array<bigint>")
    ).alias("number", "mark")
    doc_buckets = texts.join(broadcast(sample), "doc_id").select(
        "doc_id", "toxic", minhashes
    )
    bucket_min_ids = doc_buckets.groupBy("toxic", "number", "mark").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated = (
        bucket_min_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(col("count") >= _N_MINHASHES)
    )
    return texts.join(broadcast(checkpoint(deduplicated)), "doc_id").select(
        "text", "toxic"
    )


def _minhash_signatures(texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """Yield a short MinHash signature per text. Near-duplicates almost certainly match in at least one position."""
    multipliers = shingles.permutations(_N_MINHASHES)
    for text in texts:
        hashes = shingles.shingle_hashes(text, 5)
        hashes = (
            hashes
            if len(hashes)
            else np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
        )
        yield shingles.min_hashes(hashes, multipliers).view(np.int64)


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the terms significantly associated with toxic texts, weighted by their smoothed precision."""
    encoded = examples.withColumn("text", col("text").cast("binary"))
    partial_counts = apply_to_batches(
        encoded, _count_terms, "term string, n bigint, n_toxic bigint", 2000
    )
    counts = checkpoint(
        partial_counts.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
        )
    )
    n_terms, base_rate = counts.agg(
        count("*"), try_divide(F.sum("n_toxic"), F.sum("n"))
    ).first()
    if base_rate in (None, 0, 1):
        return {}

    # By the Chernoff bound, a neutral term reaches this precision with probability at most exp(-significance).
    precision = col("n_toxic") / col("n")
    clean_kl_term = when(
        precision < 1, (1 - precision) * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    significance = col("n") * (precision * log(precision / base_rate) + clean_kl_term)
    is_significant = (precision > base_rate) & (
        significance >= math.log(n_terms / _EXPECTED_FALSE_POSITIVES)
    )
    candidates = counts.filter((precision >= _MIN_PRECISION) & is_significant)
    top_terms = candidates.orderBy(significance.desc(), "term").limit(max_terms)
    return dict(top_terms.select("term", col("n_toxic") / (col("n") + 1)).collect())


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Compute each term's document frequency in a batch, both overall and among toxic texts."""
    normaliser = TextNormaliser()
    total_counts = Counter()
    toxic_counts = Counter()
    for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
        terms = set(normaliser.words(text.as_py().decode(errors="replace")))
        total_counts.update(terms)
        toxic_counts.update(terms if is_toxic else ())
    columns = {
        "term": list(total_counts),
        "n": list(total_counts.values()),
        "n_toxic": [toxic_counts.get(term, 0) for term in total_counts],
    }
    return pa.table(
        columns,
        pa.schema({"term": pa.string(), "n": pa.int64(), "n_toxic": pa.int64()}),
    )


def _best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that misclassifies the fewest examples, midway between the adjacent buckets."""
    bucket = floor(log2(_match_lexicon(lexicon).density) * _LEVELS_PER_OCTAVE)
    bucketed = examples.select(
        coalesce(F.pow(2, bucket / _LEVELS_PER_OCTAVE), lit(0.0)).alias("density"),
        "toxic",
    )
    counts = (
        bucketed.groupBy("density")
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .collect()
    )
    densities, toxic_counts, clean_counts = (
        np.array(sorted(counts), float).reshape(-1, 3).T
    )
    if len(densities) < 2 or not toxic_counts.any() or not clean_counts.any():
        return lexicon.threshold
    last_clean_idx = np.argmin((np.cumsum(toxic_counts) - np.cumsum(clean_counts))[:-1])
    return (
        float(
            densities[last_clean_idx] * 2 ** (1 / _LEVELS_PER_OCTAVE)
            + densities[last_clean_idx + 1]
        )
        / 2
    )
