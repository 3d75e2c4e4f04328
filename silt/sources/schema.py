"""Schema checks for appends: enforce a table's schema, or evolve it by adding columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silt.sources.files import write_parquet


def schema_problems(batch: StructType, target: StructType) -> list[str]:
    """Differences that make a batch unfit to append: missing, extra or retyped columns."""
    want = {f.name: f.dataType.simpleString() for f in target.fields}
    got = {f.name: f.dataType.simpleString() for f in batch.fields}
    problems = [f"missing column {n}" for n in want if n not in got]
    problems += [f"unexpected column {n}" for n in got if n not in want]
    problems += [f"column {n} is {got[n]}, expected {want[n]}"
                 for n in want if n in got and got[n] != want[n]]
    return problems


def null_problems(batch: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns holding nulls, counted in one pass over the batch."""
    present = [c for c in required if c in batch.columns]
    if not present:
        return []
    counts = batch.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).first()
    return [f"{counts[c]} nulls in required column {c}" for c in present if counts[c]]


def append_if_conforms(spark: SparkSession, table_path: str, batch: DataFrame,
                       required: Sequence[str]) -> tuple[bool, str | None]:
    """Append ``batch`` to the Parquet table only when its schema matches exactly.

    The batch must have the table's column names (any order) with the same
    types, and no null in ``required`` columns; otherwise nothing is written.
    Returns (accepted, reason).
    """
    target = spark.read.parquet(table_path).schema
    problems = schema_problems(batch.schema, target)
    if not problems:
        problems = null_problems(batch, required)
    if problems:
        return False, "; ".join(problems)
    write_parquet(batch.select(*target.fieldNames()), table_path, mode="append")
    return True, None


def append_evolving(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Append a batch that may add columns; read the table with the merged schema.

    Rows written before a column existed read it as null.  Columns present in
    both must keep their type.
    """
    target = spark.read.parquet(table_path).schema
    clash = [f.name for f in batch.schema.fields if f.name in target.fieldNames()
             and target[f.name].dataType.simpleString() != f.dataType.simpleString()]
    if clash:
        raise ValueError(f"columns change type: {clash}")
    write_parquet(batch, table_path, mode="append")
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to a declared schema by column name, with the schema's order and types.

    ``DataFrame.to`` would fill a missing column with nulls, so missing columns
    are rejected first; extra columns are dropped and types are cast.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*schema.fieldNames()).to(schema)
