"""Evenly spread draws: Sobol points from row numbers, and normal quantiles as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col

#: Bits of a coordinate, and of the row numbers that have points of their own.
BITS = 31
#: Joe and Kuo's primitive polynomials (degree and inner coefficients) and first direction numbers of dimensions 2 to 9.
DIMENSIONS = [
    (1, 0, [1]), (2, 1, [1, 3]), (3, 1, [1, 3, 1]), (3, 2, [1, 1, 1]), (4, 1, [1, 1, 3, 3]),
    (4, 4, [1, 3, 5, 13]), (5, 2, [1, 1, 5, 5, 17]), (5, 4, [1, 1, 5, 5, 5]),
]
#: Wichura's coefficients (1988) for quantiles of the normal distribution: middle, tails and far tails, from the constant on.
MIDDLE = (
    [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3],
    [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3, 2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3],
)
TAIL = (
    [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4],
    [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1, 1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9],
)
FAR_TAIL = (
    [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7],
    [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2, 7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15],
)


def directions(dimension: int) -> list[int]:
    """What each bit of a row number adds to the coordinate of ``dimension``, from 0, as BITS bits."""
    if not dimension:
        return [1 << (BITS - 1 - k) for k in range(BITS)]
    degree, inner, first = DIMENSIONS[dimension - 1]
    m = list(first)
    for k in range(degree, BITS):
        taps = [m[k - j] << j for j in range(1, degree) if inner >> (degree - 1 - j) & 1]
        m.append(reduce(int.__xor__, taps, m[k - degree] ^ m[k - degree] << degree))
    return [v << (BITS - 1 - k) for k, v in enumerate(m)]


def sobol(row: str | Column, dimension: int) -> Column:
    """Coordinate ``dimension`` (0 to 8), in [0, 1), of Sobol point number ``row`` (0 to 2 ** 31 - 1).

    It follows from the number alone: the first 2 ** k points have one in each 2 ** -k of every coordinate.
    """
    row = as_col(row).cast("long")
    parts = [F.when(row.bitwiseAND(F.lit(1 << k).cast("long")) != 0, F.lit(v).cast("long")).otherwise(F.lit(0).cast("long")) for k, v in enumerate(directions(dimension))]
    return reduce(Column.bitwiseXOR, parts) / float(1 << BITS)


def _ratio(x: Column, coefficients: tuple[list[float], list[float]]) -> Column:
    over, under = (reduce(lambda sofar, c: sofar * x + c, reversed(side[:-1]), F.lit(side[-1])) for side in coefficients)
    return over / under


def normal_quantile(p: str | Column) -> Column:
    """The standard normal distribution's quantile at ``p``, null outside (0, 1)."""
    p = as_col(p)
    off = p - 0.5
    deep = F.sqrt(-F.ln(F.least(p, 1 - p)))
    tail = F.signum(off) * F.when(deep <= 5, _ratio(deep - 1.6, TAIL)).otherwise(_ratio(deep - 5, FAR_TAIL))
    return F.when((p > 0) & (p < 1), F.when(F.abs(off) <= 0.425, off * _ratio(0.180625 - off * off, MIDDLE)).otherwise(tail))
