"""Expressions over vectors held in ``array<double>`` columns. Vector columns are passed by name."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    size,
    substring,
    transform,
)

# Zero, written as a higher-order function call to disable whole-stage codegen for the enclosing projection.
# Spark then generates many short methods instead of a single fused one, which for a long sum is too large
# for the JVM to JIT-compile and runs about ten times slower.
_NO_CODEGEN_ZERO = "aggregate(array(0d), 0d, (total, term) -> total)"


def all_finite(vector: str) -> Column:
    """Whether no component is null, NaN or infinite. False for a null or empty vector."""
    no_null_or_nan = ~array_contains(vector, math.nan)
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(no_null_or_nan & is_bounded, lit(False))


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that the vector has exactly ``rank`` components, all finite."""
    return (size(vector) == rank) & all_finite(vector)


def is_zero(vector: str) -> Column:
    """Check that every component is zero. Assumes a valid vector."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vectors of length ``rank``, or null if either is null."""
    products = (
        f"get(`{left}`, {factor}) * get(`{right}`, {factor})" for factor in range(rank)
    )
    return expr(" + ".join([_NO_CODEGEN_ZERO, *products]))


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of the vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def vector_sum(vector: str, rank: int, weight: str | None = None) -> Column:
    """Sum vectors element-wise with map-side aggregation, optionally scaling each by its ``weight`` column."""
    scale = f"`{weight}` * " if weight else ""
    sums = ", ".join(f"sum({scale}get(`{vector}`, {factor}))" for factor in range(rank))
    return expr(f"array({sums})")


def seeded_component(
    seed: Column, key: Column, factor: Column, bounds: tuple[float, float]
) -> Column:
    """Return a deterministic uniform sample from ``[low, high)``, derived from the MD5 of ``<seed>:<id>:<factor>``.

    Unlike an RNG stream, it does not depend on other ids, row order or partitioning.
    """
    low, high = bounds
    digest = md5(concat_ws(":", *(part.cast("string") for part in (seed, key, factor))))
    return (
        low
        + (high - low) * conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32
    )


def seeded_vector(
    seed: int, key: Column, rank: int, bounds: tuple[float, float]
) -> Column:
    """Build an id's vector from its seeded components for factors 0 to ``rank - 1``."""
    zeros = array_repeat(lit(0), rank)
    return transform(
        zeros, lambda _, factor: seeded_component(lit(seed), key, factor, bounds)
    )
