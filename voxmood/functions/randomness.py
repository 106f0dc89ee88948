"""Deterministic pseudo-random numbers derived by hashing a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so task retries,
reruns and stream restarts all produce the same values.
"""

import math
from functools import reduce
from operator import xor

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    concat_ws,
    conv,
    cos,
    lit,
    log,
    md5,
    shiftright,
    sqrt,
    substring,
)

DRAW_BITS = 60

# Sobol dimensions 2 to 8 from Joe and Kuo (2008): the primitive polynomial's coefficients
# (excluding the leading one) and the initial direction numbers.
_SOBOL_DIMENSIONS = (
    ((1,), (1,)),
    ((1, 1), (1, 3)),
    ((0, 1, 1), (1, 3, 1)),
    ((1, 0, 1), (1, 1, 1)),
    ((0, 0, 1, 1), (1, 1, 3, 3)),
    ((1, 0, 0, 1), (1, 3, 5, 13)),
    ((0, 0, 1, 0, 1), (1, 1, 5, 5, 17)),
)


def draw(salt: str, seed: int, *key: Column) -> Column:
    """Hash ``key`` to a uniform integer in [0, 2^60). Different salts give independent values."""
    hash_input = concat_ws(
        ":", lit(f"{salt}:{seed}"), *(key_col.cast("string") for key_col in key)
    )
    return conv(substring(md5(hash_input), 1, DRAW_BITS // 4), 16, 10).cast("bigint")


def draw_to_block(hash_value: Column, bits: int) -> Column:
    """Map a hash from ``draw`` to one of ``2^bits`` equal-width buckets, preserving order."""
    return shiftright(hash_value, DRAW_BITS - bits)


def _to_unit_interval(hash_value: Column) -> Column:
    return (shiftright(hash_value, DRAW_BITS - 52) + 0.5) / float(1 << 52)


def uniform(salt: str, seed: int, *key: Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return _to_unit_interval(draw(salt, seed, *key))


def standard_normal(salt: str, seed: int, *key: Column) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{salt}/radius", seed, *key)))
    return radius * cos(2 * math.pi * uniform(f"{salt}/angle", seed, *key))


def _direction_numbers(dimension: int, count: int) -> list[int]:
    if dimension == 0:
        return [1] * count
    if dimension > len(_SOBOL_DIMENSIONS):
        raise ValueError(
            f"Sobol sampling covers at most {len(_SOBOL_DIMENSIONS) + 1} parameters"
        )
    coefficients, initial_numbers = _SOBOL_DIMENSIONS[dimension - 1]
    numbers = list(initial_numbers)
    while len(numbers) < count:
        terms = (
            coefficient * numbers[-lag] << lag
            for lag, coefficient in enumerate(coefficients, 1)
        )
        numbers.append(reduce(xor, terms, numbers[-len(coefficients)]))
    return numbers[:count]


def sobol(dimension: int, index: Column, count: int, shift: Column) -> Column:
    """Return one coordinate of Sobol point ``index`` of ``count``, with a random digital ``shift``."""
    point = shift
    for bit, direction_number in enumerate(
        _direction_numbers(dimension, count.bit_length())
    ):
        point = point.bitwiseXOR(
            bit_get(index, lit(bit)) * (direction_number << DRAW_BITS - 1 - bit)
        )
    return _to_unit_interval(point)
