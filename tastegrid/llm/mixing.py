"""Mix sources to target weights using weighted sampling without replacement and only DataFrame functions.

A source whose target exceeds its word count is first repeated for as many full epochs as fit. For the remaining
partial epoch, each document gets an exponential sampling key divided by its quality weight (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006). Documents are selected in key order until their
cumulative word count is as close to the target as possible. This yields one cutoff key per source, so the
mixture can be applied without shuffling the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.llm.documents import whitespace_tokens
from tastegrid.llm.running import with_prefix_sum
from tastegrid.plans.lineage import checkpoint
from tastegrid.plans.ordering import add_row_numbers
from tastegrid.plans.salting import salted_join
from tastegrid.plans.sizing import BROADCAST_ROWS, get_shuffle_partitions
from tastegrid.session import make_temp_column_name

_QUALITY_RANGE = (1e-9, 1e9)


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target source mixture.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source. Duplicate entries
    are summed, and sources without a positive weight are not sampled. The total budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs; any excess is redistributed to the others.

    ``quality`` is the per-document sampling weight and defaults to lexical diversity. Null, NaN and non-positive
    values get the lowest priority. Sampling keys are deterministic given ``seed``, ID, text and quality.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share must not be negative, and at least one epoch must be allowed"
            )


def cyclic_source_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return sources.select(
        "source",
        get(weights, (col("place") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def plan_mix(docs: DataFrame, config: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies`` for each row.

    Null or empty texts have size 0 and no copies. Texts are never truncated, so a source may miss its target by
    half a document. Rows with equal keys, including duplicates, are selected together. Rows with a null ``doc_id``
    are sampled normally, extra columns are ignored, and empty input produces empty output.
    """
    sampling_df = checkpoint(
        _with_sampling_info(docs, config, "draw").select("doc_id", "draw.*")
    )
    plan_df = _with_quota(
        sampling_df, "origin", _compute_quotas(sampling_df, config), "quota"
    )
    copies = _copy_count(struct("size", "key"), col("quota")).alias("copies")
    return plan_df.select(
        "doc_id", "origin.source", "size", "quota.source_size", "quota.target", copies
    )


def mix_sources(docs: DataFrame, config: Mixture) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from :func:`plan_mix`."""
    sampling_col, source_key, quota_col, copy_col = (
        make_temp_column_name(docs, prefix)
        for prefix in ("draw", "origin", "quota", "copy")
    )
    keyed_df = _with_sampling_info(docs, config, sampling_col)
    quotas = _compute_quotas(checkpoint(keyed_df.select(f"{sampling_col}.*")), config)
    plan_df = _with_quota(
        keyed_df.withColumn(source_key, struct("source")), source_key, quotas, quota_col
    )
    copies = explode(
        array_repeat(lit(True), _copy_count(col(sampling_col), col(quota_col)))
    )
    return plan_df.withColumn(copy_col, copies).drop(
        sampling_col, source_key, quota_col, copy_col
    )


def lexical_diversity(words: Column) -> Column:
    """Score words from 0 (one word repeated) to 1 (all unique), using a power of Herdan's length-neutral ratio."""
    return F.pow(try_divide(log1p(size(array_distinct(words))), log1p(size(words))), 4)


def _with_sampling_info(docs: DataFrame, config: Mixture, output_col: str) -> DataFrame:
    """Add a struct of ``size``, ``key`` and ``origin``, which wraps the source in a struct for null-safe joins."""
    words_col = make_temp_column_name(docs, "words")
    quality = (
        lexical_diversity(col(words_col))
        if config.quality is None
        else config.quality.cast("double")
    )
    min_weight, max_weight = map(lit, _QUALITY_RANGE)
    weight = least(greatest(nanvl(quality, min_weight), min_weight), max_weight)
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    sampling_info = struct(
        struct("source").alias("origin"),
        size(words_col).cast("bigint").alias("size"),
        (-log(uniform) / weight).alias("key"),
    )
    return (
        docs.withColumn(words_col, whitespace_tokens())
        .withColumn(output_col, explode(array(sampling_info)))
        .drop(words_col)
    )


def _compute_quotas(sampling_df: DataFrame, config: Mixture) -> DataFrame:
    """Compute the size, target, full ``epochs`` and partial-epoch cutoff (``last_key``) for each ``origin``."""
    targets = _allocate_targets(sampling_df, config).withColumn(
        "epochs", floor(try_divide("target", "source_size"))
    )
    remainders = targets.selectExpr("origin", "target - epochs * source_size AS rest")

    key_sizes = checkpoint(
        sampling_df.filter("size > 0")
        .groupBy("origin", "key")
        .agg(F.sum("size").alias("size"))
    )
    # The density of log(key) is below 1 regardless of the weights, so no bucket is too large for a partition.
    bucket = floor(log("key") * get_shuffle_partitions(sampling_df))
    budget_df = _with_quota(key_sizes, "origin", remainders, "budget", spread_by="key")
    cumulative_df = with_prefix_sum(
        budget_df, "origin", ["key"], bucket, col("size"), "before"
    )
    cutoffs = (
        cumulative_df.filter("before + size / 2 < budget.rest")
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )
    return targets.join(cutoffs, "origin", "left")


def _allocate_targets(sampling_df: DataFrame, config: Mixture) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit of weight until uncapped sources fill the budget."""
    sizes = sampling_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    valid_weights = config.weights.filter(
        (col("weight") > 0) & (col("weight") < float("inf"))
    )
    weights = valid_weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(sizes.join(weights, "origin", "left").fillna({"weight": 0.0}))

    max_words = col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > max_words
        remaining_budget = F.sum(
            col("source_size") * config.share - when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * level, max_words).alias("target"),
            )
        level = next_level


def _with_quota(
    df: DataFrame,
    join_key: str,
    quotas: DataFrame,
    output_col: str,
    spread_by: str = "doc_id",
) -> DataFrame:
    """Add each row's source quota as a struct, using a broadcast join or, with too many sources, a salted join."""
    quota_struct = struct(*quotas.drop("origin").columns).alias(output_col)
    lookup_df = checkpoint(quotas.select(col("origin").alias(join_key), quota_struct))
    if lookup_df.count() <= BROADCAST_ROWS.of(df):
        return df.join(broadcast(lookup_df), join_key, "left")
    return salted_join(df, lookup_df, [join_key], spread_by, "left")


def _copy_count(sampling_info: Column, quota: Column) -> Column:
    in_partial_epoch = coalesce(sampling_info["key"] <= quota["last_key"], lit(False))
    return (
        when(sampling_info["size"] > 0, quota["epochs"] + in_partial_epoch.cast("int"))
        .otherwise(0)
        .cast("int")
    )
