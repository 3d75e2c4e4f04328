import pytest
from oracle import assert_same, duck

from silt.plans import activity as A

CASES = [
    (A.activity_silver, A.ACTIVITY_SILVER_SQL),
    (A.hourly_activity, A.HOURLY_ACTIVITY_SQL),
    (A.activity_flatten, A.ACTIVITY_FLATTEN_SQL),
    (A.activity_epoch_times, A.ACTIVITY_EPOCH_TIMES_SQL),
    (A.activity_null_nan_counts, A.ACTIVITY_NULL_NAN_COUNTS_SQL),
    (A.activity_dedup_redelivered, A.ACTIVITY_DEDUP_REDELIVERED_SQL),
    (A.user_activity_counts, A.USER_ACTIVITY_COUNTS_SQL),
    (A.daily_activity_kinds, A.DAILY_ACTIVITY_KINDS_SQL),
    (A.country_lookup_misses, A.COUNTRY_LOOKUP_MISSES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_gold_counts_sum_to_events(spark, small_dir):
    gold = A.hourly_activity(spark, small_dir)
    total = gold.agg({"count": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{small_dir}/activity_events.parquet").count()


def test_country_json_round_trips(spark, small_dir):
    from pyspark.sql import functions as F
    out = A.country_codes_json(spark, small_dir)
    schema = "EnglishShortName string, alpha2Code string, alpha3Code string, numericCode int"
    back = out.select(F.from_json("body", schema).alias("r")).select("r.*")
    codes = spark.read.parquet(f"{small_dir}/country_codes.parquet")
    assert back.exceptAll(codes).count() == 0 and codes.exceptAll(back).count() == 0


def test_message_decode_nulls_bad_bodies(spark):
    from silt.streaming import messages as M
    # Made-up message bodies: one good object, a truncated one, text, empty, an array.
    bodies = [b'{"id": "7", "Device": "d", "x": 1.5}', b'{"id": "8", "Dev', b"hello", b"",
              b'[{"id": "9"}]']
    env = spark.createDataFrame([("0", i, None, bytearray(b)) for i, b in enumerate(bodies)],
                                "partition string, sequenceNumber bigint, enqueuedTime timestamp, "
                                "body binary")
    out = {r.sequenceNumber: r for r in M.decode_messages(env).collect()}
    assert out[0].id == "7" and out[0].x == 1.5
    assert all(out[i].id is None and out[i].Device is None for i in range(1, 5))
    status = {r.sequenceNumber: r.status for r in M.classify_messages(env).collect()}
    assert status == {0: "ok", 1: "corrupt", 2: "corrupt", 3: "corrupt", 4: "corrupt"}


@pytest.mark.parametrize("fn,sql", [(A.activity_conformed, A.ACTIVITY_CONFORMED_SQL),
                                    (A.activity_key_sample, A.ACTIVITY_KEY_SAMPLE_SQL)],
                         ids=["activity_conformed", "activity_key_sample"])
def test_added_activity_queries(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


def test_conform_rejects_missing_columns(spark):
    from silt.functions.schemas import EVENT_SCHEMA
    from silt.sources.schema import conform
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        conform(df, EVENT_SCHEMA)


def test_flatten_columns_names_nested_fields():
    from silt.functions.schemas import EVENT_SCHEMA, flatten_columns
    cols = dict(flatten_columns(EVENT_SCHEMA))
    assert cols["geolocation.city"] == "geolocation_city" and cols["id"] == "id"


def test_late_arrivals_match_sql(spark, odd_dir, small_dir):
    for base in (odd_dir, small_dir):
        assert_same(A.activity_late_arrivals(spark, base), duck(base),
                    A.ACTIVITY_LATE_ARRIVALS_SQL)
