import glob
import os

import pytest
from oracle import assert_same, duck

from silt.plans import storage as ST
from silt.session import local_path

CASES = [
    (ST.page_counts_orc_roundtrip, ST.PAGE_COUNTS_SQL),
    (ST.page_counts_repartitioned_write, ST.PAGE_COUNTS_SQL),
    (ST.page_counts_managed_table, ST.PAGE_COUNTS_SQL),
    (ST.retail_external_table, ST.RETAIL_ROWS_BY_COUNTRY_SQL),
    (ST.country_codes_global_view, ST.COUNTRY_CODES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_storage_jobs(spark, request, fn, sql, which):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), duck(base), sql)


def test_exactly_eight_files(spark, small_dir):
    out = ST.page_counts_repartitioned_write(spark, small_dir)
    folder = out.inputFiles()[0].rsplit("/", 1)[0]
    files = glob.glob(os.path.join(local_path(folder), "part-*.parquet"))
    assert len(files) == 8 and all(os.path.getsize(f) > 0 for f in files)


def test_external_table_drop_keeps_files(spark, small_dir):
    ST.retail_external_table(spark, small_dir, table="retail_drop_check")
    location = spark.sql("DESCRIBE TABLE EXTENDED silt_lake.retail_drop_check") \
        .where("col_name = 'Location'").first()["data_type"]
    spark.sql("DROP TABLE silt_lake.retail_drop_check")
    assert glob.glob(os.path.join(local_path(location), "Country=*"))


def test_schema_enforcement_rules(spark):
    from silt.session import fresh_dir
    from silt.sources.files import write_parquet
    from silt.sources.schema import append_if_conforms
    path = fresh_dir(spark, "enforce")
    write_parquet(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    ok, _ = append_if_conforms(spark, path, spark.createDataFrame([("b", 2)], "v string, k int"), ["k"])
    bad, why = append_if_conforms(spark, path, spark.createDataFrame([(None, "c")], "k int, v string"),
                                  ["k"])
    assert ok and not bad and "null" in why
    assert spark.read.parquet(path).count() == 2
