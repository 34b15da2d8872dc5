"""Segment concatenated names such as "cheappills" into words using Viterbi search over a unigram model.

The model is an arbitrarily large table of word counts. Each name is joined to the words that are substrings of
it, so no task needs the whole vocabulary.
"""

import math
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tastegrid.llm.documents import map_rows
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.salting import salted_join
from tastegrid.session import create_local_df

MAX_WORD_LETTERS = 24
_LETTERS = re.compile(r"[^\W\d_]+")
# Minimum relative frequency assigned to caller-supplied seed words.
_SEED_WORD_FREQUENCY = 1e-5


class UnigramModel:
    """Unigram language model. Out-of-vocabulary words get a count of one and a tenfold penalty per letter."""

    def __init__(self, counts: Mapping[str, float], total: float) -> None:
        self._log_total = math.log(max(total, 2))
        self._costs = {
            word: self._log_total - math.log(count) for word, count in counts.items()
        }

    def cost(self, word: str) -> float:
        """Return the word's negative log probability."""
        vocab_cost = self._costs.get(word)
        return (
            self._log_total + len(word) * math.log(10)
            if vocab_cost is None
            else vocab_cost
        )

    def split(self, text: str) -> list[str]:
        """Return the most likely segmentation of ``text``. Ties are broken by preferring a longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            starts = range(max(end - MAX_WORD_LETTERS, 0), end)
            best.append(
                min(
                    (best[start][0] + self.cost(text[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(text)
        while end:
            words.append(text[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def count_words(texts: DataFrame, named: Collection[str] = ()) -> DataFrame:
    """Return the ``count`` of each lowercased ASCII ``word`` in the ``text`` column, ignoring null and empty texts.

    Seed words in ``named`` get a minimum frequency, even if they do not occur in the texts.
    """
    pattern = lit(rf"(?<!\p{{L}})[A-Za-z]{{1,{MAX_WORD_LETTERS}}}+(?!\p{{L}})")
    words = texts.select(explode(regexp_extract_all("text", pattern, 0)).alias("word"))
    word_counts = checkpoint(words.groupBy(lower("word").alias("word")).count())
    min_seed_count = math.ceil(
        (word_counts.agg(F.sum("count")).first()[0] or 1) * _SEED_WORD_FREQUENCY
    )
    seed_counts = create_local_df(
        texts.sparkSession,
        [(word, min_seed_count) for word in set(named)],
        "word string, count bigint",
    )
    is_seed = col("word").isin(sorted(named))
    return word_counts.filter(~is_seed).union(
        word_counts.filter(is_seed).union(seed_counts).groupBy("word").max("count")
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct non-null ``name`` into ``words``. Non-letters act as delimiters and are dropped."""
    total = word_counts.agg(F.sum("count")).first()[0] or 0

    def segment(name: str, vocab: list[dict]) -> list[str]:
        model = UnigramModel({entry["word"]: entry["count"] for entry in vocab}, total)
        return [word for token in _LETTERS.findall(name) for word in model.split(token)]

    names = checkpoint(names.select("name").distinct()).withColumn(
        "key", xxhash64("name")
    )
    substrings = checkpoint(
        names.select(
            "key", explode(map_rows(_substrings, "array<string>", "name")).alias("word")
        )
    )
    matches_by_name = salted_join(substrings, word_counts, ["word"], "key").groupBy(
        "key"
    )
    vocab_by_name = matches_by_name.agg(
        collect_list(struct("word", "count")).alias("known")
    )
    words = map_rows(
        segment, "array<string>", "name", coalesce("known", array())
    ).alias("words")
    return names.join(vocab_by_name, "key", "left").select("name", words)


def _substrings(name: str) -> list[str]:
    windows = {
        token[start : start + MAX_WORD_LETTERS]
        for token in _LETTERS.findall(name)
        for start in range(len(token))
    }
    return sorted({window[: i + 1] for window in windows for i in range(len(window))})
