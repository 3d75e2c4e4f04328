"""Secret scan: known forms, and strings that compression finds nothing familiar in.

Known forms are credential assignments, cloud access keys and long hexadecimal strings.  Other
candidates are long unbroken strings near a word such as "key" or "bearer".  Each is compressed with
zstandard behind the text around it and a dictionary of common code and identifiers.  What it adds
in bytes is its novelty: names and paths add little, random strings add all their entropy, which
depends on their alphabet and length.
"""

from __future__ import annotations

import functools
import random
import re
import string
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import texts
from silt.sources.tables import read_table

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"passw|secret|token|key|auth|bearer|credential|private|signature|session", re.I | re.A)
CONTEXT = 64
# Added bytes for each character: about 1 for short random strings, 0.2 to 0.85 for names, paths and words.
MIN_NOVELTY = 0.9
# In long strings compression finds out which characters occur.  They must add this share of what random ones add.
RANDOM_SHARE = 0.95
ALPHABETS = tuple(map(frozenset, (string.digits, string.digits + "abcdef", string.digits + "ABCDEF")))
CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# From this length on, the share no longer depends on it.
LONGEST = 4096
DICTIONARY_BYTES = 8192
CODE = b"""
import from return function class public private static void string int long boolean const var let def self this
if (response.status === 200) { return response.data; } else { throw new Error("failed"); } for (let i = 0; i < length; i++)
application configuration environment production development database connection username password secret token api_key
client_id client_secret access_token refresh_token private_key public_key authorization_header content-type application/json
created_at updated_at user_id session_id request_id customer_number transaction_identifier get_value set_value to_string
https://www.example.com/index.html /usr/local/lib/python/site-packages /home/user/projects/src/main/java/com/example/service
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 ---------------- ================ ________________
"""


@functools.cache
def code_dictionary() -> bytes:
    """A zstandard dictionary trained on text and names put together from the words of ``CODE``."""
    pick = random.Random(7)
    words = re.findall(rb"[A-Za-z0-9_./:-]{3,}", CODE)
    lines = [b" ".join(pick.sample(words, 12)) for _ in range(400)]
    names = [pick.choice([b"_", b"-", b"/", b""]).join(pick.sample(words, 3)) for _ in range(2000)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, lines + names, level=19).as_bytes()


def known_forms(text: str) -> Iterator[tuple[str, int, int]]:
    """Assignments, access keys and hexadecimal strings: kind, start and end in code points."""
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


class Novelty:
    """Marginal compressed bytes of a string behind its context and a dictionary."""

    def __init__(self, dictionary: bytes):
        primed = zstandard.ZstdCompressionDict(dictionary)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False)
        self.random: dict[tuple[str, int], float] = {}

    def __call__(self, context: str, candidate: str) -> float:
        before = context.encode("utf-8", "replace")
        size = len(self.compressor.compress(before + candidate.encode())) - len(self.compressor.compress(before))
        return size / len(candidate)

    def least(self, candidate: str) -> float:
        """What a candidate must add for each character, by its own alphabet and length."""
        used = frozenset(candidate)
        alphabet = next((known for known in ALPHABETS if used <= known), None) or used.union(
            *[letters for letters in CLASSES if not used.isdisjoint(letters)])
        key = "".join(sorted(alphabet)), min(len(candidate), LONGEST)
        if key not in self.random:
            self.random[key] = self("", "".join(random.Random(7).choices(key[0], k=key[1])))
        return min(MIN_NOVELTY, RANDOM_SHARE * self.random[key])


def novel_strings(text: str, novelty: Novelty) -> Iterator[tuple[str, int, int]]:
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
        if SENSITIVE.search(before) and novelty(f"{before}{after}", match[0]) >= novelty.least(match[0]):
            yield "novel", start, end


def secret_spans(text: Column, dictionary: bytes | None = None) -> Column:
    """Array of (kind, start, end) of every secret in a text, by start and then kind.

    Positions count code points, and the end is exclusive.  A null or empty text has none.  Spans of
    different kinds can overlap; strings that a known form covers aren't reported again as novel.
    ``dictionary`` is a zstandard dictionary of what is familiar, by default common code.
    """
    dictionary = dictionary or code_dictionary()

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(column: pd.Series) -> pd.Series:
        novelty = Novelty(dictionary)

        def spans(text: str | None) -> list[dict]:
            found = list(known_forms(text or ""))
            found += [span for span in novel_strings(text or "", novelty)
                      if not any(start < span[2] and span[1] < end for _, start, end in found)]
            found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
            return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]

        return pd.Series([spans(text) for text in column], dtype=object)

    return scan(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known form, all spans, and a checksum of the known ones."""
    docs = texts(read_table(spark, folder, "documents"), "doc_id", secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span.kind == kind)).cast("long")

    known = F.filter("found", lambda span: span.kind != "novel")
    return docs.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                       F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
