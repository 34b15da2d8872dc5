"""Detect license notices with an exact set-similarity join, using only DataFrame functions.

A *token* is a bigram of normalised words. Texts are split into *blocks* with 50% overlap, so that a notice falls
entirely within one block regardless of line wrapping. A block matches a template if it contains at least a given
fraction of the template's tokens. Tokens are ordered by corpus frequency, rarest first, and the
prefix, length and positional filters of Xiao, Wang, Lin and Yu ("Efficient similarity joins for near duplicate
detection", 2008) prune the candidate pairs without false negatives.

Only the templates are broadcast, and only corpus tokens that occur in a template are shuffled.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from tastegrid.llm.documents import SEPARATORS, explode_words
from tastegrid.llm.license_texts import TEMPLATES
from tastegrid.plans.lineage import checkpoint, with_pinned_columns
from tastegrid.session import create_local_df, union_all

LabelledTexts = Sequence[tuple[str, str]]
Token = tuple[str, str]

THRESHOLD = 0.85
# Limit on the total words in templates and phrases, which bounds everything that is broadcast or collected.
MAX_TEMPLATE_WORDS = 2_000_000
# A notice up to this multiple of the longest template's length still fits in one block.
_STRETCH = 1.5


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``matches``, ``quotes``, ``labels`` and ``score``.

    Templates and phrases are (label, text) pairs whose text has at least two words. ``matches`` lists the ``start``
    position of each block that meets the threshold, with the template's ``label`` and its ``containment``. ``quotes``
    lists the ``start`` and ``label`` of each exact phrase match. ``labels`` holds the sorted, distinct labels of
    both; ``score`` is the highest containment, 1 for an exact phrase match and 0 if nothing matches.

    Texts are scanned in full; a null or empty text has no words. All tied matches are listed. Duplicate rows are
    reported once, even with a null ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    templates, phrases = (
        [(label, _tokenise(text)) for label, text in texts]
        for texts in (templates, phrases)
    )
    word_lists = [words for _, words in [*templates, *phrases]]
    if not 0 < sum(map(len, word_lists)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give at least one template, and at most {MAX_TEMPLATE_WORDS} words of them in one scan"
        )
    vocabulary = sorted({token for words in word_lists for token in pairwise(words)})
    token_ids = {token: token_id for token_id, token in enumerate(vocabulary)}

    blocks = checkpoint(
        _blocks(
            docs, token_ids, phrases, stride=int(_STRETCH * max(map(len, word_lists)))
        )
    )
    frequencies = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    by_rarity = sorted(
        vocabulary, key=lambda token: frequencies.get(token_ids[token], 0)
    )
    ranks = {token: rank for rank, token in enumerate(by_rarity)}
    encoded_templates = [
        (label, sorted({ranks[token] for token in pairwise(words)}))
        for label, words in templates
    ]
    matches = _containment_join(
        blocks, [ranks[token] for token in vocabulary], encoded_templates, threshold
    )

    block_summaries = blocks.filter("start = 0 OR size(quotes) > 0").select(
        "document", "n_words", "quotes"
    )
    findings = (
        union_all([block_summaries, matches])
        .groupBy("document")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            sort_array(collect_set("match")).alias("matches"),
            sort_array(array_distinct(flatten(collect_list("quotes")))).alias("quotes"),
        )
    )
    return findings.selectExpr(
        "document.doc_id",
        "n_words",
        "matches",
        "quotes",
        "sort_array(array_union(matches.label, quotes.label)) AS labels",
        "CASE WHEN size(quotes) > 0 THEN 1D ELSE coalesce(array_max(matches.containment), 0D) END AS score",
    )


def _tokenise(text: str) -> list[str]:
    words = re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())
    if len(words) < 2:
        raise ValueError(f"a template or phrase needs at least two words: {text!r}")
    return words


def _blocks(
    docs: DataFrame, token_ids: dict[Token, int], phrases: list, stride: int
) -> DataFrame:
    """Collect in-vocabulary ``tokens`` and ``quotes`` per block, omitting empty blocks except each text's first."""
    spark = docs.sparkSession
    vocab_df = create_local_df(
        spark,
        [(*token, n) for token, n in token_ids.items()],
        "word string, next string, token int",
    )
    phrase_rows = [
        (token_ids[words[0], words[1]], label, words) for label, words in phrases
    ]
    phrases_df = create_local_df(
        spark, phrase_rows, "token int, label string, phrase array<string>"
    )

    bigrams = explode_words(docs).withColumn("next", get("words", col("start") + 1))
    tokens = bigrams.join(broadcast(vocab_df), ["word", "next"], "left").filter(
        "token IS NOT NULL OR start = 0"
    )
    occurrences = tokens.join(broadcast(phrases_df), "token", "left").selectExpr(
        "document",
        "token",
        "size(words) AS n_words",
        "CASE WHEN slice(words, start + 1, array_size(phrase)) = phrase THEN struct(start, label) END AS quote",
        f"start - start % {stride} AS half",
    )
    starts = explode(
        sequence(greatest(col("half") - stride, lit(0)), "half", lit(stride))
    )
    by_block = occurrences.withColumn("start", starts).groupBy(
        "document", "n_words", "start"
    )
    return by_block.agg(
        collect_set("token").alias("tokens"), collect_set("quote").alias("quotes")
    )


def _containment_join(
    blocks: DataFrame, ranks: list[int], templates: list, threshold: float
) -> DataFrame:
    """Return a ``match`` per block-template pair that meets the threshold. ``ranks`` maps token ids to rarity ranks."""
    prefixes = []
    for label, tokens in templates:
        min_overlap = next(
            count
            for count in range(1, len(tokens) + 1)
            if count / len(tokens) >= threshold
        )
        prefixes += [
            (token, label, tokens, min_overlap)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    index = create_local_df(
        blocks.sparkSession,
        prefixes,
        "token int, label string, template array<int>, needed int",
    )
    min_tokens = min((min_overlap for *_, min_overlap in prefixes), default=1)

    rank_lookup = split(lit(" ".join(map(str, ranks))), " ").cast("array<int>")
    sorted_ranks = sort_array(
        transform("tokens", lambda token: get(rank_lookup, token))
    )
    eligible = blocks.filter(size("tokens") >= min_tokens).select(
        "document", "start", sorted_ranks.alias("tokens")
    )
    prefix = posexplode(F.slice("tokens", 1, size("tokens") - min_tokens + 1)).alias(
        "position", "token"
    )
    candidates = (
        with_pinned_columns(eligible, "tokens")
        .select("*", prefix)
        .join(broadcast(index), "token")
    )

    # Positional filter: enough tokens must remain to reach the required overlap. At position 0 it is the length filter.
    feasible = candidates.filter("size(tokens) - position >= needed")
    # Verify each pair only at its rarest shared token to avoid duplicate matches.
    verified = feasible.withColumn(
        "common", array_intersect("tokens", "template")
    ).filter("get(common, 0) = token AND size(common) >= needed")
    match = (
        "struct(start, label, size(common) / size(template) AS containment) AS match"
    )
    return verified.selectExpr("document", match)
