"""Sums of doubles without rounding, equal to the last bit however the rows are split.

Adding doubles rounds each time, so a total depends on the order of the rows.  But a double is a whole number
times a power of two.  Tasks add up the whole numbers as decimals, one sum for each group and power; such sums
are the same in any order.  That leaves a few numbers a group, which the last step folds into one and rounds once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value between 2^e and 2^(e+1) times 2^(SHIFT - e) is whole and fits 64 bits, also if e is one off.
SHIFT = 54


def scaled(value: Column, power: Column) -> Column:
    """``value`` times two to the ``power``, in two steps, since the factor alone can leave the range of doubles."""
    half = F.floor(power / 2)
    return value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)


def folded(sums, not_numbers: int, ups: int, downs: int) -> float:
    """The double nearest to all ``sums`` (total, power) together; ties go to the even one."""
    if not_numbers or ups and downs:
        return math.nan
    if ups or downs:
        return math.inf if ups else -math.inf
    exact = sum((int(part["total"]) * Fraction(2) ** (part["power"] - SHIFT) for part in sums or ()), Fraction(0))
    try:
        return float(exact)
    except OverflowError:
        return math.inf if exact > 0 else -math.inf


def exact_sums(df: DataFrame, value: str, factor: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows and exactly summed ``value`` (double) times ``factor`` (32-bit integer) of each group.

    The sum is rounded once, to the nearest double.  Rows with a null in either count as rows but add
    nothing.  An infinity times 0 is not a number.  Without ``keys`` there is one row, even for an empty table.
    """
    x, n = F.col(value).cast("double"), F.col(factor).cast("int")
    finite = ~F.isnan(x) & (F.abs(x) < float("inf"))
    # log2 of 0 is null.
    power = F.when(finite, F.coalesce(F.floor(F.log2(F.abs(x))), F.lit(0))).cast("int")
    whole = F.when(finite, scaled(x, SHIFT - power)).cast("bigint").cast("decimal(18,0)") * n.cast("decimal(10,0)")
    sign = F.when(~finite & ~F.isnan(x), F.signum(x) * F.signum(n))
    parts = df.groupBy(*keys, power.alias("power")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(whole).alias("total"), F.count_if((F.isnan(x) & n.isNotNull()) | (sign == 0)).alias("not_numbers"),
        F.count_if(sign > 0).alias("ups"), F.count_if(sign < 0).alias("downs"))
    sums = F.collect_list(F.when(F.col("total").isNotNull() & F.col("power").isNotNull(), F.struct("total", "power")))
    groups = parts.groupBy(*keys).agg(sums.alias("sums"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "not_numbers", "ups", "downs")])
    fold = F.udf(folded, "double", useArrow=True)
    return groups.select(*keys, "rows", fold("sums", "not_numbers", "ups", "downs").alias("total"))
