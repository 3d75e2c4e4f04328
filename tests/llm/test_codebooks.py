"""Vector codes against k-means that compares everything, on made-up vectors."""

import hashlib

import numpy as np
from silt.llm import codebooks


def plain(vectors, parts, rounds):
    """Codes, errors and digest when every part is compared with every entry."""
    ends = [len(vectors[0]) * part // parts for part in range(parts + 1)]
    codes, errors, values = [], 0, []
    for start, end in zip(ends[:-1], ends[1:]):
        points = np.array([vector[start:end] for vector in vectors], object)
        entries = points[:codebooks.ENTRIES].copy()
        for last in [False] * rounds + [True]:
            apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2).astype(object)
            own = np.array([min(range(len(entries)), key=lambda entry: (row[entry], entry)) for row in apart])
            for entry in set(own.tolist()) if not last else ():
                members = points[own == entry]
                entries[entry] = [int(total) // len(members) for total in members.sum(axis=0)]
        codes.append(own)
        errors = errors + apart[np.arange(len(own)), own]
        values += [str(value) for entry in entries for value in entry]
    return [bytes(row) for row in np.array(codes, np.uint8).T], errors.tolist(), hashlib.sha256(",".join(values).encode()).hexdigest()


def check(spark, vectors, parts=4, rounds=2):
    rows = [(k, "x", vector) for k, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, label string, vector array<long>").repartition(5)
    found, books = codebooks.compressed(table, parts, rounds)
    codes, errors, digest = plain(vectors, parts, rounds)
    assert [(row.vec_id, bytes(row.code), row.error) for row in found.orderBy("vec_id").collect()] == list(zip(range(len(vectors)), codes, errors))
    assert books.digest() == digest


def test_codes_equal_full_comparison(spark):
    draw = np.random.default_rng(2)
    middles = draw.integers(-200, 200, size=(9, 12))
    check(spark, [[int(x) for x in middles[k % 9] + draw.integers(-9, 10, 12)] for k in range(700)])
    # many equal vectors and ties
    check(spark, [[int(x) for x in draw.integers(-1, 2, 12)] for _ in range(500)])
    check(spark, [[7, -7, 0, 3]] * 90, rounds=1)
    check(spark, [[k, -k] for k in range(5)], parts=2)
    # numbers whose squares need more than 64 bits
    check(spark, [[int(x) * 2**28 for x in draw.integers(-2, 3, 4)] for _ in range(100)], parts=4)


def test_rows_that_take_no_part(spark):
    rows = [(k, None if k % 2 else k % 3, [k, 2 * k]) for k in range(80)] + [(90, 1, None), (91, 1, [1, 2, 3]), (None, 1, [5, 5]), (4, 1, [4, 8])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").selectExpr("*", "1 AS code", "2 AS error")
    found, _ = codebooks.compressed(table, 2)
    assert sorted((row.vec_id for row in found.collect()), key=str) == sorted([*range(80), 4, None], key=str)
    found, books = codebooks.compressed(table.limit(0), 2)
    assert found.count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()


def test_errors_by_label(spark, small_dir):
    found = codebooks.embedding_codes(spark, small_dir).collect()
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").orderBy("vec_id").collect()
    codes, errors, digest = plain([[int(np.floor(x * 256)) for x in row.embedding] for row in table], 16, 2)
    labels = {}
    for row, error in zip(table, errors):
        labels[row.label] = labels.get(row.label, 0) + error
    expected = {(row.vec_id, code.hex(), error, labels[row.label], digest) for row, code, error in zip(table, codes, errors)}
    assert set(map(tuple, found)) == expected
