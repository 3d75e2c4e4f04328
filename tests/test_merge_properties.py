"""Merge checked against a brute-force Python merge on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silt.operators.merge import merge

SCHEMA = "k int, j string, v int"
keys = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None]))


def brute_force(target, source, null_safe):
    def same(a, b):
        if null_safe:
            return a == b
        return None not in a and None not in b and a == b

    out = []
    for row in target:
        match = [s for s in source if same(row[:2], s[:2])]
        out.append(match[0] if match else row)
    for s in source:
        if not any(same(s[:2], t[:2]) for t in target):
            out.append(s)
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=st.lists(st.tuples(keys, st.integers(0, 9)), max_size=6),
       source_keys=st.lists(keys, max_size=4, unique=True),
       null_safe=st.booleans(), bound=st.sampled_from([0, 100]))
def test_merge_equals_brute_force(spark, target, source_keys, null_safe, bound):
    t_rows = [(k[0], k[1], v) for k, v in target]
    s_rows = [(k[0], k[1], 100 + i) for i, k in enumerate(source_keys)]
    t_df = spark.createDataFrame(t_rows, SCHEMA)
    s_df = spark.createDataFrame(s_rows, SCHEMA)
    got = sorted((tuple(r) for r in merge(t_df, s_df, ["k", "j"], null_safe=null_safe,
                                          max_broadcast_rows=bound).collect()), key=repr)
    assert got == brute_force(t_rows, s_rows, null_safe)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.lists(st.tuples(keys, st.integers(0, 9)), min_size=1, max_size=5),
       batches=st.lists(st.lists(keys, max_size=3, unique=True), min_size=1, max_size=3))
def test_as_of_equals_replay_of_loads(spark, base, batches):
    import datetime as dt

    from silt.operators import history as H
    from silt.session import fresh_dir
    path = fresh_dir(spark, "hist-prop")
    clock = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    state = [(k[0], k[1], v) for k, v in base]
    schema = spark.createDataFrame(state, SCHEMA).schema
    H.record_overwrite(spark, path, spark.createDataFrame(state, schema), 0, clock)
    states = [sorted(state, key=repr)]
    for n, batch in enumerate(batches, start=1):
        rows = [(k[0], k[1], 10 * n + i) for i, k in enumerate(batch)]
        H.record_merge(spark, path, spark.createDataFrame(rows, schema), ["k", "j"], n, clock)
        state = brute_force(state, rows, null_safe=False)
        states.append(state)
    for n, want in enumerate(states):
        got = sorted((tuple(r) for r in H.as_of(spark, path, n, ["k", "j"], schema).collect()),
                     key=repr)
        assert got == want
