"""Publishing, checksums, shared results, exact sums and newest-wins streams, on made-up rows."""

import math
import random
import threading
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from silt.operators.cache import kept, write_reports
from silt.operators.exact import exact_sums
from silt.plans import  retail


def test_shared_result_is_computed_once_and_released(spark):
    counter = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        counter.add(1)
        return value

    rows = spark.range(100).select(counted("id").alias("id"))
    reports = write_reports(rows, {"even": lambda df: df.where("id % 2 = 0"), "total": lambda df: df.agg(F.sum("id").alias("total"))})
    assert reports["even"].count() == 50 and reports["total"].first().total == 4950
    assert counter.value == 100 and not rows.is_cached
    with pytest.raises(ZeroDivisionError), kept(rows):
        assert rows.is_cached
        1 / 0
    assert not rows.is_cached and spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def expected_sum(rows):
    products = [value if value != value or abs(value) == math.inf else None for value, _ in rows]
    special = [value * factor for value, (_, factor) in zip(products, rows) if value is not None]
    if special:
        return sum(special)
    exact = sum((Fraction(value) * factor for value, factor in rows), Fraction(0))
    try:
        return float(exact)
    except OverflowError:
        return math.inf if exact > 0 else -math.inf


def test_exact_sums_equal_fractions(spark):
    pick, inf = random.Random(9), math.inf
    groups = {
        "prices": [(round(pick.uniform(0, 99), 2), pick.randrange(-50, 99)) for _ in range(3000)],
        "cancel": [(1e300, 7), (1.0, 1), (1e300, -7), (5e-324, 3)], "tiny": [(5e-324, 1), (2.0**-1022, -2), (3e-310, 5)],
        "powers": [(2.0**k, pick.choice([-1, 1])) for k in range(-1074, 1024)], "zero": [(-0.0, 1), (0.1, 3), (0.1, -3)],
        "beyond": [(1.7e308, 2**31 - 1)], "below": [(1.7e308, -5)], "back": [(1.7e308, 5), (1.7e308, -4)],
        "nan": [(math.nan, 1), (1.0, 1)], "infinite": [(inf, 2), (1.0, 1)], "both": [(inf, 1), (inf, -1)], "none": [(inf, 0)]}
    rows = [(name, *row) for name, members in groups.items() for row in members]
    pick.shuffle(rows)
    for parts in (1, 7):
        table = spark.createDataFrame(rows, "name string, value double, factor int").repartition(parts)
        found = {row.name: (row.rows, row.total) for row in exact_sums(table, "value", "factor", ["name"]).collect()}
        for name, members in groups.items():
            assert found[name][0] == len(members) and repr(found[name][1]) == repr(expected_sum(members)), name
    assert tuple(exact_sums(table.limit(0), "value", "factor").first()) == (0, 0.0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exact_revenue(spark, request, which):
    base = request.getfixturevalue(which)
    lines = [(row.Country, row.UnitPrice, row.Quantity) for row in spark.read.parquet(f"{base}/retail_lines.parquet").collect()]
    found = {row.Country: (row.lines, row.revenue) for row in retail.retail_exact_revenue(spark, base).collect()}
    for country in {line[0] for line in lines} | {None}:
        members = [line[1:] for line in lines if country in (None, line[0])]
        assert found[country] == (len(members), expected_sum(members))
