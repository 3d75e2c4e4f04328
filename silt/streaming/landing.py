"""Landed JSON lines checked one by one: good ones become typed rows, the others are put aside with their text.

Spark's JSON reader turns a broken line into a row of nulls and takes a number for a text.  Here a line
is good only if it is exactly one JSON object whose declared fields hold values of their types; a missing
field or a JSON null is null.  NaN and Infinity are numbers, bare or, as Spark writes them, in quotes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from silt.streaming.messages import JSON_OPTIONS, is_one_object

GOOD, BAD = "bronze", "quarantine"
# A bare NaN or Infinity as a member's value or an array's element.
BARE_NUMBER = r"([:,\[][ \t]*)-?(?:NaN|Infinity)(?=[ \t]*[,}\]])"
CORRUPT = "_corrupt"


def text_paths(schema: StructType, path: str = "$") -> list[str]:
    """JSON path of every declared text."""
    found = []
    for field in schema.fields:
        own = f"{path}['{field.name}']"
        if isinstance(field.dataType, StructType):
            found += text_paths(field.dataType, own)
        elif isinstance(field.dataType, StringType):
            found.append(own)
    return found


def texts_are_texts(line: Column, schema: StructType) -> Column:
    """True if every declared text holds a JSON string; the reader checks the other types, but writes anything as text."""
    parsed = F.try_parse_json(line)
    kinds = [F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) for path in text_paths(schema)]
    return reduce(lambda a, b: a & b, [F.coalesce(kind.isin("STRING", "VOID"), F.lit(True)) for kind in kinds], F.lit(True))


def checked_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Sort lines (``value``) into ``target`` bronze, with the fields of ``schema``, and quarantine, with the text.

    Other columns of ``lines`` are kept.
    """
    plain = F.regexp_replace("value", BARE_NUMBER, "$1 0")
    options = JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT}
    row = F.from_json("value", StructType([*schema.fields]).add(CORRUPT, StringType()), options)
    others = [c for c in lines.columns if c != "value"]
    good = F.coalesce(is_one_object(plain) & texts_are_texts(plain, schema) & F.col("_row").isNotNull() & F.col(f"_row.{CORRUPT}").isNull(), F.lit(False))
    checked = lines.withColumn("_row", row).withColumn("_good", good)
    return checked.select(
        F.when(F.col("_good"), GOOD).otherwise(BAD).alias("target"),
        *[F.when(F.col("_good"), F.col(f"_row.{name}")).alias(name) for name in schema.fieldNames()],
        F.when(~F.col("_good"), F.col("value")).alias("line"), *others)


def checked_file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Landed JSON-lines files as a stream of checked lines, each with the name of its ``file``."""
    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(landing)
             .select("value", F.col("_metadata.file_name").alias("file")))
    return checked_lines(lines, schema)
