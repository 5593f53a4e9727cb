"""Numeric column expressions that are safe under ANSI mode and deterministic across runs."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    rint,
    sort_array,
    sqrt,
    substring,
    transform,
    try_divide,
)

SCORE_RESOLUTION = 1e-9


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for NaN (which Spark sorts above infinity), infinities and null."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def safe_divide(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Divide two columns, returning ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def round_score(score: Column) -> Column:
    """Round a score to nine decimals for stable ranking, since summation order only affects later digits.

    Avoids ``F.round``, which would allocate a decimal object for every row.
    """
    return rint(score * 1e9) / 1e9


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values into their root mean square, or null if there are none."""
    return sqrt(avg(value * value))


def dot(left: str, right: str, size: int) -> Column:
    """Compute the double-precision dot product of two fixed-size array columns, unrolled so that codegen applies."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))


def l2_norm(values: Column) -> Column:
    """Compute the L2 norm of a numeric array. Squares are summed in ascending order, so element order has no effect."""
    squares = sort_array(transform(values, lambda value: value.cast("double") * value))
    return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))


def hash_bucket(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a deterministic bucket from 0 to 99, reproducible in any system with MD5."""
    digest = md5(concat_ws("|", lit(str(seed)), *(key.cast("string") for key in keys)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
