import datetime as dt

import pytest

from silt.operators import history as H
from silt.session import fresh_dir

UTC = dt.timezone.utc
SCHEMA = "k int, j string, v string"


def _t(h):
    return dt.datetime(2026, 1, 1, h, tzinfo=UTC)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_replay_of_loads(spark):
    path = fresh_dir(spark, "hist-test")
    v0 = spark.createDataFrame([(1, "a", "x"), (1, "a", "x2"), (None, "a", "n"), (2, "b", "y")],
                               SCHEMA)
    H.record_overwrite(spark, path, v0, 0, _t(0))
    m1 = spark.createDataFrame([(1, "a", "new"), (3, "c", "ins")], SCHEMA)
    H.record_merge(spark, path, m1, ["k", "j"], 1, _t(1))
    m2 = spark.createDataFrame([(3, "c", "again"), (None, "a", "n2")], SCHEMA)
    H.record_merge(spark, path, m2, ["k", "j"], 2, _t(2))
    schema = v0.schema
    assert _rows(H.as_of(spark, path, 0, ["k", "j"], schema)) == _rows(v0)
    want1 = spark.createDataFrame([(1, "a", "new"), (1, "a", "new"), (None, "a", "n"),
                                   (2, "b", "y"), (3, "c", "ins")], SCHEMA)
    assert _rows(H.as_of(spark, path, 1, ["k", "j"], schema)) == _rows(want1)
    want2 = spark.createDataFrame([(1, "a", "new"), (1, "a", "new"), (None, "a", "n"),
                                   (None, "a", "n2"), (2, "b", "y"), (3, "c", "again")], SCHEMA)
    assert _rows(H.as_of(spark, path, 2, ["k", "j"], schema)) == _rows(want2)
    summary = {r.version: (r.operation, r.rows) for r in H.summary(spark, path, schema).collect()}
    assert summary == {0: ("overwrite", 4), 1: ("merge", 3), 2: ("merge", 2)}


def test_reused_version_and_empty_overwrite_fail(spark):
    path = fresh_dir(spark, "hist-test")
    df = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    H.record_overwrite(spark, path, df, 0, _t(0))
    with pytest.raises(H.HistoryError):
        H.record_overwrite(spark, path, df, 0, _t(1))
    with pytest.raises(H.HistoryError):
        H.record_overwrite(spark, path, df.limit(0), 1, _t(1))


def test_retention_guard_and_replay(spark):
    path = fresh_dir(spark, "hist-test")
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    H.record_overwrite(spark, path, df, 0, _t(0))
    H.record_merge(spark, path, spark.createDataFrame([(1, "a", "z")], SCHEMA), ["k", "j"], 1, _t(1))
    with pytest.raises(H.HistoryError):
        H.retain(spark, path, fresh_dir(spark, "kept"), 1, ["k", "j"], df.schema, _t(3))
    kept = fresh_dir(spark, "kept")
    H.retain(spark, path, kept, 1, ["k", "j"], df.schema, _t(3), override=True)
    assert _rows(H.as_of(spark, kept, 1, ["k", "j"], df.schema)) == \
        _rows(H.as_of(spark, path, 1, ["k", "j"], df.schema))
    assert [v for v, _ in H.list_versions(spark, kept)] == [1]
    assert [v for v, _ in H.list_versions(spark, path)] == [0, 1]
