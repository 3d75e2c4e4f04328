import glob
import os

from pyspark.sql import functions as F
from silt.llm.tables import saved, saved_alone
from silt.llm.templates import drop_recurring_lines
from silt.session import local_path, shared_root


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*")}


def saved_tables(spark):
    return set(os.listdir(local_path(shared_root(spark))))


def test_saved_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffle_files(spark) - before
    assert table.count() == 7


def test_tables_saved_on_the_way_are_deleted(spark):
    before = saved_tables(spark)

    def build():
        inner = saved_alone(lambda: saved(spark.range(5), "innermost").where("id > 1"), "inner")
        return inner.where("id > 2")

    assert sorted(row.id for row in saved_alone(build, "outer").collect()) == [3, 4]
    assert [name.rsplit("-", 1)[0] for name in saved_tables(spark) - before] == ["outer"]
