from pyspark.sql import functions as F

from silt.functions import times
from silt.operators.dedup import keep_one_per_key
from silt.operators.lookup import lookup_join


def test_lookup_join_keeps_rows_and_misses(spark):
    events = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "a ")],
                                   "id int, country string")
    # Two rows for key A: the enrichment must still give one row per event.
    lookup = spark.createDataFrame([("A", "AAA"), ("A", "AAB"), ("B", "BBB")],
                                   "name string, code string")
    for bound in (0, 100):
        out = {r.id: r.code for r in
               lookup_join(events, lookup, "country", "name", ["code"],
                           max_broadcast_rows=bound).collect()}
        assert out == {1: "AAA", 2: "BBB", 3: None, 4: None}


def test_keep_one_per_key_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), (1, "z")], "k int, v string")
    out = keep_one_per_key(df, ["k"], count_as="n").collect()
    assert sorted((r.k is None, r.n) for r in out) == [(False, 1), (True, 2)]


def test_exact_epoch_conversions(spark):
    df = spark.createDataFrame([(1772409608945, 1772409608169799635)], "ms bigint, ns bigint")
    row = df.select(times.millis_to_second_timestamp(F.col("ms")).alias("a"),
                    times.nanos_to_timestamp(F.col("ns")).alias("b"),
                    F.unix_micros(times.nanos_to_timestamp(F.col("ns"))).alias("c")).first()
    assert row.c == 1772409608169799
    assert row.a.second == 8 and row.a.microsecond == 0


def test_strict_pattern_rejects_other_forms(spark):
    df = spark.createDataFrame([("2026-03-02T01:02:03",), ("2026/03/02 01:02:03",),
                                ("02-03-2026 01:02",), ("2026-03-02T01:02:03.123",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(times.parse_timestamp_strict(F.col("t"))).collect()]
    assert got[0] is not None and got[1:] == [None, None, None, None]
