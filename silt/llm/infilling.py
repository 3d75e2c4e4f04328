"""Fill-in-the-middle examples from texts stored as independently compressed frames.

A text is cut into frames of bounded size, each a zstandard frame of its own that carries how many
units and characters the text has up to its end.  A unit is a run of ASCII letters or any other
single character.  To move the middle of a text to its end, only the frames that hold a cut are
opened; all others go into the new order as they are.  Digests stream over the frames in order, so
that a very long text is never held whole in its uncompressed form once it is stored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import saved, texts
from silt.llm.words import slices, text_bytes
from silt.sources.tables import read_table

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of a hundred texts, so many are rearranged, and of a hundred of those, so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
STORED = "doc_id long, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"
FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def begins_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def begins_unit(data: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each byte of UTF-8 text."""
    letter = IS_LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    return begins_character(data) & ~inside


def framed(docs: DataFrame) -> DataFrame:
    """Each text as frames with its units and characters up to the end of each frame.

    Takes ``doc_id`` and ``text``; other columns are ignored.  An empty or null text has no frames.
    ``marked`` tells that the text itself holds a marker.
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            for part in slices(batch, 2):
                data, offsets = text_bytes(part.column(2))
                starts = begins_unit(data)
                first = offsets[:-1][offsets[:-1] < len(data)]
                starts[first] |= begins_character(data[first])
                units, chars = (np.concatenate(([0], np.cumsum(x))) for x in (starts, begins_character(data)))
                rows = []
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    frames, at = [], start
                    while at < end:
                        to = min(at + FRAME_BYTES, end)
                        while to < end and data[to] & 0xC0 == 0x80:
                            to += 1
                        frames.append({"units": units[to] - units[start], "chars": chars[to] - chars[start],
                                       "data": compressor.compress(data[at:to])})
                        at = to
                    rows.append(frames)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, FRAMES)], ["doc_id", "marked", "frames"])

    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX.decode())) | F.contains(text, F.lit(SUFFIX.decode())) | F.contains(text, F.lit(MIDDLE.decode()))
    return texts(docs, F.col("doc_id").cast("long"), marked.alias("marked"), text.alias("text")).mapInArrow(store, STORED)


class Frames:
    """The frames of one text, cut at units."""

    def __init__(self, frames: list[dict], compressor: zstandard.ZstdCompressor, decompressor: zstandard.ZstdDecompressor):
        self.data = [frame["data"] for frame in frames]
        self.units = [0, *(frame["units"] for frame in frames)]
        self.chars = [0, *(frame["chars"] for frame in frames)]
        self.compressor, self.decompressor = compressor, decompressor

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in it and character of the text where unit number ``unit`` begins; the end for the count of units."""
        if unit == self.units[-1]:
            return len(self.data), 0, self.chars[-1]
        frame = bisect_right(self.units, unit) - 1
        data = np.frombuffer(self.decompressor.decompress(self.data[frame]), np.uint8)
        starts = np.flatnonzero(begins_unit(data))
        # A run of letters that goes on from the frame before isn't counted again.
        starts = starts[len(starts) - (self.units[frame + 1] - self.units[frame]):]
        byte = int(starts[unit - self.units[frame]])
        return frame, byte, self.chars[frame] + int(np.count_nonzero(begins_character(data[:byte])))

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text between two places; only frames that hold a cut are opened."""
        found = []
        for frame in range(start[0], min(end[0] + 1, len(self.data))):
            first, last = start[1] if frame == start[0] else 0, end[1] if frame == end[0] else None
            if first == 0 and last is None:
                found.append(self.data[frame])
            elif last is None or first < last:
                found.append(self.compressor.compress(self.decompressor.decompress(self.data[frame])[first:last]))
        return found


def infilled(stored: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange stored texts so that a model learns to fill in their middle.

    Takes the table that ``framed`` makes.  The hash of ``seed`` and doc_id chooses two cuts and the
    form: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text as
    it was.  Empty texts and texts that hold a marker are always plain.  Rows without doc_id are all
    drawn alike, and rows that share one get the same draws.  Returns doc_id, n (units of the text),
    form, prefix_chars and middle_chars (null if plain) and ``output``, the frames of the new text,
    which in this order are also one valid zstandard stream.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    kind = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
            ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
        prefix_mark, suffix_mark, middle_mark = ([tools[0].compress(mark)] for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            rows = []
            for doc_id, marked, frames, draw in zip(*(column.to_pylist() for column in batch.columns)):
                text = Frames(frames, *tools)
                count = text.units[-1]
                if not count or marked or draw[2] % 100 >= REARRANGED:
                    rows.append((doc_id, count, "plain", None, None, text.data))
                    continue
                low, high = (text.place(unit) for unit in sorted((draw[0] % (count + 1), draw[1] % (count + 1))))
                prefix, middle, suffix = text.between((0, 0, 0), low), text.between(low, high), text.between(high, text.place(count))
                if draw[3] % 100 < SUFFIX_FIRST:
                    form, output = "spm", suffix_mark + suffix + prefix_mark + prefix + middle_mark + middle
                else:
                    form, output = "psm", prefix_mark + prefix + suffix_mark + suffix + middle_mark + middle
                rows.append((doc_id, count, form, low[2], high[2] - low[2], output))
            columns = zip(*rows) if rows else [[]] * len(kind)
            yield pa.RecordBatch.from_arrays([pa.array(column, type_) for column, (_, type_) in zip(columns, kind)], [name for name, _ in kind])

    return texts(stored, "doc_id", "marked", "frames", draws.alias("draws")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def restored(output: list[bytes], form: str, decompressor: zstandard.ZstdDecompressor) -> Iterable[bytes]:
    """The frames of the text that was rearranged, in its own order.

    Markers are frames of their own, and no text that was rearranged holds one.
    """
    if form == "plain":
        return output
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        mark = decompressor.decompress(frame) if zstandard.frame_content_size(frame) == len(PREFIX) else b""
        if mark in (PREFIX, SUFFIX, MIDDLE):
            part = parts[mark] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def with_digests(examples: DataFrame) -> DataFrame:
    """Add the SHA-256 of each output and of the text rebuilt from it, streaming over their frames."""
    def digest(frames: Iterable[bytes], decompressor: zstandard.ZstdDecompressor) -> str:
        state = hashlib.sha256()
        for frame in frames:
            state.update(decompressor.decompress(frame))
        return state.hexdigest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            outputs, forms = batch.column("output").to_pylist(), batch.column("form").to_pylist()
            found = [digest(output, decompressor) for output in outputs]
            again = [digest(restored(output, form, decompressor), decompressor) for output, form in zip(outputs, forms)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(again, pa.string())],
                                             [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return examples.mapInArrow(scan, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                     "output_sha256 string, restored_sha256 string")


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle forms of the whole documents table, with digests of each output and of the text rebuilt from it."""
    return with_digests(infilled(saved(framed(read_table(spark, folder, "documents")), "frames")))
