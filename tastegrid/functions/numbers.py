"""Column expressions for numeric scalars."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    explode,
    get,
    length,
    lit,
    pmod,
    rpad,
    sequence,
    split,
    sqrt,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def power_of_two_floor(count: Column | str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(count)) - 1)


def power_of_ten_floor(count: Column) -> Column:
    """Round a positive integer down to the nearest power of ten."""
    return rpad(lit("1"), length(count.cast("string")), lit("0")).cast("bigint")


def lookup_constant(integers: Iterable[int], index: Column | str) -> Column:
    """Return the element of a constant list at the zero-based ``index``."""
    return get(split(lit(" ".join(map(str, integers))), " ").cast("array<int>"), index)


def hash_bucket(value: Column | str, n_buckets: Column | int) -> Column:
    """Hash a value to a bucket in ``[0, n_buckets)``. Deterministic, so results are stable across task retries."""
    return pmod(xxhash64(value), lit(n_buckets)).cast("int")


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0), count - 1))


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values into their root mean square, or null if there are none."""
    return sqrt(avg(F.pow(value, 2)))
