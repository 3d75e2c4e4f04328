"""Best-fit packing of documents into fixed-length training sequences.

The packing is planned over the histogram of piece lengths instead of over the pieces: equal
lengths are interchangeable, so best-fit decreasing places a whole count at a time.  A plan line
says that ranks [first_rank, last_rank) among the pieces of one length fill a run of sequences at
one offset.  Every piece then finds its place by its rank among the pieces of its length.

Size of the plan: a length opens at most two runs and splits at most two, and each time a run is
filled its free space at least halves, so there are at most 4 * capacity * log2(capacity) lines
however many documents there are.  That is what makes the broadcast of the plan safe.
"""

from __future__ import annotations

import json
import math
import os
import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.tables import texts
from silt.session import fresh_dir
from silt.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"

# Words remembered with their ids by each Python worker.
MAX_CACHED_WORDS = 600_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(rest)}


def ids_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Little-endian 32-bit token ids of each word, remembered once encoded.

    For tokenizers that put text into composed lower case, split it by a pattern that drops white
    space, and merge letters that stand for bytes within each part.  The tokenizer's own model
    encodes the parts.  Calling it part by part saves what a call of the whole tokenizer costs,
    which is most of the time for text whose words are rarely new.
    """

    def __init__(self, tokenizer):
        super().__init__()
        split = json.loads(tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        special = [regex.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special) or r"(?!)").search
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if self.special(word):
            found = ids_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            # letter by letter: lower case here doesn't depend on the place in the word
            text = word.lower() if word.isascii() else "".join(
                [letter.lower() for letter in unicodedata.normalize("NFC", word)])
            parts = self.parts(text)
            if parts == [word]:
                plain = word.isascii() and word.isprintable()
                letters = word if plain else word.encode().decode("latin-1").translate(self.letters)
                found = ids_bytes([token.id for token in self.model.tokenize(letters)])
            else:
                found = b"".join([self[part] for part in parts])
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document (``doc_id``, ``text``)."""
    with open(tokenizer_file, encoding="utf-8") as source:
        model = docs.sparkSession.sparkContext.broadcast(source.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_str(model.value))
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5,
                    [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs, F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def plan_best_fit(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts of lengths; lines as in ``PLAN``."""
    lines: list[tuple[int, ...]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # free space -> runs of sequences (first, how many)
    spaces: list[int] = []
    opened = 0

    def keep(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in runs:
                runs[space] = []
                insort(spaces, space)
            runs[space].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = runs[space].pop()
                if not runs[space]:
                    del runs[space], spaces[at]
            else:
                space, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            fit = space // length
            full = min(count, left // fit)
            for sequences, each in ((full, fit), (min(1, count - full), left - full * fit)):
                if sequences and each and left:
                    placed = sequences * each
                    lines.append((length, rank, rank + placed, first, each, capacity - space))
                    keep(space - each * length, first, sequences)
                    rank, left, first, count = rank + placed, left - placed, first + sequences, count - sequences
            keep(space, first, count)
    return lines


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is a document
    of one token, its end mark.  Rows that repeat are packed as often as they come, and an empty
    table gives an empty result.  Returns per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset; the pieces of a sequence follow each other from offset 0 without gaps.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "pieces")
    tokenized_pieces(docs, tokenizer_file, capacity).write.parquet(folder)
    pieces = spark.read.schema(PIECES).parquet(folder)
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, capacity), PLAN)

    # Ranks within a length: one length may hold a third of all pieces, so each length is dealt
    # into salted groups that are ranked apart and shifted by the sizes of the groups before them.
    salts = math.isqrt(max(histogram.values(), default=0)) + 1
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (pieces.groupBy("length", "salt").agg(F.count("*").alias("size"))
              .select("length", "salt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift")))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("place", F.row_number().over(order)).join(shifts, ["length", "salt"])
              .withColumn("rank", F.col("shift") + F.col("place") - 1))
    step = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table with the 49k-word tokenizer."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
