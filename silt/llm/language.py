"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, in order.  A text
gets the language whose profile its own order differs from least: the out-of-place distance adds
up, over the text's most frequent n-grams, how many places each stands apart in the two lists.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.tables import texts as small_batches
from silt.sources.tables import read_table

UNDETERMINED = "und"
PROFILE_SIZE = 400
LETTER_BITS = 10


class Profiles(NamedTuple):
    languages: list[str]
    #: Sorted n-grams of all profiles, and the place of each in every language's profile.
    grams: np.ndarray
    places: np.ndarray
    size: int


@functools.cache
def letter_codes() -> np.ndarray:
    """A small number for each letter by code point; 0 for all that isn't a letter."""
    codes = np.arange(0x30000, dtype=np.int64)
    letters = np.fromiter((chr(code).isalpha() for code in codes), bool, len(codes))
    return np.where(letters, 1 + codes % ((1 << LETTER_BITS) - 1), 0)


def ngrams(text: str) -> np.ndarray:
    """Codes of the 1- to 3-grams of letters in lower case; a word's edges count as a blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = letter_codes()[np.minimum(points, 0x2FFFF)]
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    pairs = (codes[:-1] << LETTER_BITS) | codes[1:]
    triples = (pairs[:-1] << LETTER_BITS) | codes[2:]
    return np.concatenate((codes[codes > 0], pairs + (1 << 3 * LETTER_BITS),
                           triples[codes[1:-1] > 0] + (2 << 3 * LETTER_BITS)))


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else grams
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code."""
    found, counts = counted(grams)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``lang`` from all rows of ``text`` that have one.

    The n-grams are counted in tasks, so what comes to the driver is ``size`` rows a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                total: dict[int, int] = {}
                for text in texts:
                    grams, counts = counted(ngrams(text))
                    for gram, n in zip(grams.tolist(), counts.tolist()):
                        total[gram] = total.get(gram, 0) + n
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(total), "gram": list(total), "n": list(total.values())})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (small_batches(labelled, "lang", "text").dropna()
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place").toPandas())
    languages = sorted(rows["lang"].unique())
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    places = np.full((len(grams), len(languages)), size)
    places[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["lang"])] = rows["place"]
    return Profiles(languages, grams, places, size)


def closest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The closest language, and how much closer it is than chance among all: 0 to 1."""
    own = ranked(ngrams(text or ""), profiles.size)
    if not len(own) or not profiles.languages:
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    apart = np.where(known[:, None], np.abs(profiles.places[at] - np.arange(len(own))[:, None]), profiles.size)
    near = 1 - apart.sum(axis=0) / (profiles.size * len(own))
    best = int(np.argmax(near))
    return profiles.languages[best], float(near[best] / near.sum()) if near[best] > 0 else 0.0


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text; ``und`` and 0 when it has no letter or is null."""
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([closest(value, profiles) for value in texts], columns=["lang_pred", "score"])

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled documents.

    The held-out quarter is chosen by a checksum of doc_id and takes no part in the profiles.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
