"""Classify web pages by URL: explicit rules first, then naive Bayes on host and path tokens.

:func:`parse_urls` segments each distinct host once. The other functions take its output.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    xxhash64,
)

from tastegrid.llm.documents import lower_ascii, map_rows, with_struct_fields
from tastegrid.llm.segmentation import segment_names
from tastegrid.plans.salting import salted_join
from tastegrid.session import make_temp_column_name

ALLOW, BLOCK = "allow", "block"
# Host keywords that indicate gambling, adult, pharmacy, piracy, advertising and spam sites.
ABUSE_WORDS = frozenset(
    "ads adserver adult bets betting casino cialis escort jackpot keygen malware payday phishing pills poker porn "
    "roulette slots spam viagra warez xxx".split()
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Number of feature hashing buckets. Hashing bounds the model size without dropping any token.
_N_FEATURES = 1 << 18
# Interpolation weight of the pooled token distribution when smoothing each class's distribution.
_SMOOTHING = 0.05


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class RuleIndex:
    """Rules indexed by host, so lookup time scales with the number of host labels rather than the number of rules."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._by_host = defaultdict(list)
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
            self._by_host[rule.host.encode().lower().decode()].append(rule)
        self._depth = max((host.count(".") + 1 for host in self._by_host), default=0)

    def match(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, if any. Ties go to the longer host, then to a block rule."""
        labels = host.rsplit(".", self._depth)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in self._by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict == BLOCK),
            default=None,
        )


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes: the log odds of a block are ``prior`` plus the ``weights`` of the features."""

    prior: float
    weights: np.ndarray

    def block_chance(self, features: list[int]) -> float:
        return 0.5 + 0.5 * math.tanh((self.prior + self.weights[features].sum()) / 2)


def visible_text(html: Column | str) -> Column:
    """Strip tags, scripts and styles from HTML. Approximate, but good enough for word counts."""
    return regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>", " ")


def parse_urls(
    pages: DataFrame, word_counts: DataFrame, spread_by: str = "url"
) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``host_words``, the host's most likely segmentation under ``word_counts``.

    The host runs from the first "://" to "/", "?" or "#", with ASCII letters lowercased, and the path follows up
    to "?" or "#". Both are empty if the URL is null or has no "://". Long URLs are not truncated. Duplicate rows get the
    same result, other columns pass through unless an output column has the same name, and empty input gives empty output.
    The join is salted on the ``spread_by`` column to spread the pages of a hot host across tasks.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    words_col = make_temp_column_name(pages, "words")
    segmented = segment_names(
        parsed.select(col("host").alias("name")), word_counts
    ).toDF("host", words_col)
    joined = salted_join(parsed, segmented, ["host"], spread_by)
    return joined.withColumn("host_words", col(words_col)).drop(words_col)


def label_by_host_words(
    parsed: DataFrame, words: Iterable[str] = ABUSE_WORDS
) -> DataFrame:
    """Add a weak label ``blocked``, true if the host contains any of ``words``. Use when there are no reviewed labels."""
    return parsed.withColumn(
        "blocked", arrays_overlap("host_words", lit(sorted(words)))
    )


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit naive Bayes on parsed URLs labelled with ``blocked``. Duplicates are counted and null labels are skipped.

    Unseen tokens have zero weight. If either class has no examples, the model blocks nothing.
    """
    # Append a sentinel feature to count the URLs in each class.
    features = explode(array_append(_hashed_features(), _N_FEATURES)).alias("feature")
    tokens = labelled.filter("blocked IS NOT NULL").select(
        col("blocked").cast("int"), features
    )
    classes, feature_ids, totals = (
        column.to_numpy()
        for column in tokens.groupBy("blocked", "feature").count().toArrow()
    )
    counts = np.zeros((2, _N_FEATURES + 1))
    counts[classes, feature_ids] = totals
    counts, n_examples, weights = (
        counts[:, :-1],
        counts[:, -1],
        np.zeros(_N_FEATURES, np.float32),
    )
    if not counts.any(axis=1).all():
        return UrlModel(-math.inf, weights)

    # Smooth by interpolation: additive smoothing would make every rare token evidence for the minority class.
    seen = counts.any(axis=0)
    class_probs = counts[:, seen] / counts.sum(axis=1, keepdims=True)
    pooled_probs = counts[:, seen].sum(axis=0) / counts.sum()
    allowed_log_probs, blocked_log_probs = np.log(
        (1 - _SMOOTHING) * class_probs + _SMOOTHING * pooled_probs
    )
    weights[seen] = blocked_log_probs - allowed_log_probs
    return UrlModel(math.log(n_examples[1] / n_examples[0]), weights)


def classify_urls(
    parsed: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the model's ``score``, the matching ``rule`` and the ``verdict`` to parsed URLs.

    A matching rule takes precedence; otherwise the URL is blocked if its score exceeds ``threshold``. A null or
    malformed URL has no tokens and scores the prior. Rows and columns are handled as in :func:`parse_urls`.
    """
    rule_index = RuleIndex(rules)

    def classify_url(host: str, path: str, features: list[int]) -> tuple:
        rule = rule_index.match(host, path)
        score = model.block_chance(features)
        return (
            score,
            rule and str(rule),
            rule.verdict if rule else BLOCK if score > threshold else ALLOW,
        )

    result_type = "struct<score: double, rule: string, verdict: string>"
    return with_struct_fields(
        parsed, map_rows(classify_url, result_type, "host", "path", _hashed_features())
    )


def _hashed_features() -> Column:
    """Hash each host word and each run of letters in the path to a feature index."""
    path_words = regexp_extract_all(lower("path"), lit(r"\p{L}+"), 0)
    tokens = concat(
        "host_words", transform(path_words, lambda word: concat(lit("/"), word))
    )
    return transform(
        tokens, lambda token: pmod(xxhash64(token), _N_FEATURES).cast("int")
    )
