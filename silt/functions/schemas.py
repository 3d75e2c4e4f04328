"""Declared schemas of the data lake's inputs, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def fields(*pairs) -> StructType:
    """A schema from (name, type) pairs; every field nullable."""
    return StructType([StructField(name, typ, True) for name, typ in pairs])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

# Activity events as delivered in JSON-lines files.
EVENT_SCHEMA = fields(
    ("Arrival_Time", L), ("Creation_Time", L), ("Device", S), ("Index", L), ("Model", S),
    ("User", S), ("geolocation", fields(("city", S), ("country", S))), ("gt", S), ("id", L),
    ("x", D), ("y", D), ("z", D))

# Decoded and enriched activity events (the silver table).
SILVER_SCHEMA = fields(
    ("country", S), ("Arrival_Time", T), ("Creation_Time", T), ("Device", S), ("Index", L),
    ("Model", S), ("User", S), ("gt", S), ("x", D), ("y", D), ("z", D), ("city", S),
    ("countryCode3", S))

# The JSON body of an activity broker message.
BODY_SCHEMA = fields(
    ("Arrival_Time", L), ("Creation_Time", L), ("Device", S), ("Index", L), ("Model", S),
    ("User", S),
    ("geolocation", fields(("city", S), ("country", S), ("PostalCode", S), ("StateProvince", S))),
    ("gt", S), ("id", S), ("x", D), ("y", D), ("z", D))

# A broker message envelope.
ENVELOPE_SCHEMA = fields(
    ("sequenceNumber", L), ("partition", S), ("offset", S), ("enqueuedTime", T),
    ("body", BinaryType()))


def flatten_columns(schema: StructType, prefix: str = "", sep: str = "_") -> list[tuple[str, str]]:
    """(source path, output name) for every leaf field, nested structs lifted to the top.

    Top-level fields keep their names; nested ones are named parent_child.
    """
    out = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        name = path.replace(".", sep)
        if isinstance(f.dataType, StructType):
            out += flatten_columns(f.dataType, path, sep)
        else:
            out.append((path, name))
    return out
