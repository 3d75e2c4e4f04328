import datetime as dt
import glob
import json
import os

from silt.session import local_path
from silt.streaming import messages as M

HOUR = 3600
T0 = 1_772_409_600  # 2026-03-02T00:00:00Z


def _land(path, batches):
    """Write each batch of (time, action) pairs as its own JSON-lines file, in order."""
    os.makedirs(local_path(path), exist_ok=True)
    for i, rows in enumerate(batches):
        name = os.path.join(local_path(path), f"batch-{i:03d}.json")
        with open(name, "w") as f:
            for t, a in rows:
                f.write(json.dumps({"time": t, "action": a}) + "\n")
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))


def test_sequence_start_is_exclusive_or_inclusive(spark):
    rows = [("0", n, dt.datetime(2026, 3, 2), bytearray(f'{{"id": "{n}"}}'.encode()))
            for n in (98, 99, 100, 101)]
    env = spark.createDataFrame(rows, "partition string, sequenceNumber bigint, "
                                      "enqueuedTime timestamp, body binary")
    after = M.message_ids(M.from_sequence(env, 99))
    from_99 = M.message_ids(M.from_sequence(env, 99, inclusive=True))
    assert sorted(r.id for r in after.collect()) == ["100", "101"]
    extra = from_99.exceptAll(after).collect()
    assert [r.sequenceNumber for r in extra] == [99]


def test_only_whole_objects_of_the_right_types_are_good(spark):
    from silt.functions.schemas import EVENT_SCHEMA
    from silt.streaming.landing import checked_lines
    # Made-up lines.
    good = ['{"id":1}', '{}', ' {"x":NaN,"y":-Infinity,"z":2} ', '{"gt":null,"geolocation":{"city":"a:NaN,"}}', '{"other":[1],"id":7}', '{"x":"NaN"}']
    bad = ['', ' ', 'null', '5', '"a"', '{"id":1', '{"id":1} x', '{"id":1}{"id":2}', '[{"id":1}]', '{"x":"high"}', '{"id":"5"}', '{"id":1.5}',
           '{"gt":5}', '{"gt":{"a":1}}', '{"geolocation":"here"}', '{"geolocation":{"city":3}}', "{'id':1}", 'lost 7']
    lines = spark.createDataFrame([(line, "f") for line in good + bad], "value string, file string")
    rows = checked_lines(lines, EVENT_SCHEMA).collect()
    assert sorted(row.line for row in rows if row.target == "quarantine") == sorted(bad)
    assert sum(row.target == "bronze" and row.line is None for row in rows) == len(good)
    assert {row.id for row in rows if row.target == "bronze"} == {1, 7, None}
