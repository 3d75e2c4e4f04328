"""Removal of long passages that the corpus already holds, with suffix automata of texts that may match.

A passage counts as a copy if ``WINDOW`` consecutive words of it also start earlier, in a document with
a smaller id or further up in the same one.  The steps:

1. Each window of words has an anchor, the lowest hash of the runs of ``ANCHOR_WORDS`` words in it.
   Neighbouring windows mostly share theirs, at one place, and form one run.  Equal windows have equal anchors, so only
   runs whose anchor recurs can hold copies; for most text the work ends here.
2. The different texts of these runs, each with its first place, are the reference.  It is cut into
   shards by anchor, so that whatever could be equal is in one shard.  Anchors that recur very often,
   as those at the edges of a common notice, are split further into single windows.
3. The texts of each anchor are streamed through a suffix automaton in order of place.  It knows all
   sequences of words in the texts before, which tells for every window whether this is its first place.
   What is new in a text then joins the automaton.
4. All windows of the runs but the first ones are copies, and the words they cover go.

The reference grows with the corpus, so an automaton lives only in the task with the texts of its
shard and is never sent to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import saved, texts
from silt.llm.words import Hasher, Words, find_words, shingle_hashes, slices
from silt.operators.lookup import maybe_broadcast
from silt.sources.tables import read_table

WINDOW, ANCHOR_WORDS = 20, 8
# Texts in one shard on average, and uses from which an anchor is split.
SHARD_TEXTS, OFTEN = 1000, 500
HALF = np.uint64(32)
KEY = ["doc", "twin"]


class SuffixAutomaton:
    """All sequences of words of a text, each with the place where it first ended."""

    def __init__(self):
        self.steps: list[dict] = [{}]
        self.links, self.lengths, self.first_ends = [-1], [0], [-1]
        self.last = 0

    def state(self, length: int, first_end: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.first_ends.append(first_end)
        self.links.append(link)
        return len(self.steps) - 1

    def append(self, word: str | int) -> None:
        """Lengthen the text by one word."""
        steps, links, lengths = self.steps, self.links, self.lengths
        at, length = self.last, lengths[self.last] + 1
        new = self.last = self.state(length, length - 1, {}, 0)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = links[at]
        if at < 0:
            return
        after = steps[at][word]
        if lengths[after] > lengths[at] + 1:
            # The longer sequences that led here part from the shorter ones, which now also end here.
            split = self.state(lengths[at] + 1, self.first_ends[after], dict(steps[after]), links[after])
            while at >= 0 and steps[at].get(word) == after:
                steps[at][word] = split
                at = links[at]
            links[after] = split
            after = split
        links[new] = after

    def matches(self, words: list[str], longest: int) -> Iterator[tuple[int, int]]:
        """For each word, how many words up to it the text also has in a row, and where these first end.

        Counts stop at ``longest``.
        """
        steps, links, lengths = self.steps, self.links, self.lengths
        at = count = 0
        for word in words:
            while at and word not in steps[at]:
                at = links[at]
                count = lengths[at]
            if word in steps[at]:
                at, count = steps[at][word], count + 1
            if count >= longest:
                count = longest
                while lengths[links[at]] >= longest:
                    at = links[at]
            yield count, self.first_ends[at]


def least_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` consecutive values."""
    width = 1
    while 2 * width <= count:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (count - width)], values[count - width:]) if count > width else values


def anchored_runs(docs: DataFrame) -> DataFrame:
    """Runs of neighbouring windows with one anchor: the place of the first, and how many."""
    names = ["anchor", *KEY, "start", "windows"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in slices(batch, 2):
                words = find_words(part.column(2))
                if len(words.starts) < WINDOW:
                    continue
                hashes = shingle_hashes(hasher(words), ANCHOR_WORDS)
                # By the upper half of the hash, and the first of equal ones.
                placed = (hashes >> HALF << HALF) | np.arange(len(hashes), dtype=np.uint64)
                anchors = (least_of(placed, WINDOW - ANCHOR_WORDS + 1) & np.uint64(2**32 - 1)).astype(np.int64)
                windows = np.flatnonzero(words.rows[:len(anchors)] == words.rows[WINDOW - 1:])
                if not len(windows):
                    continue
                anchors, rows = anchors[windows], words.rows[windows]
                first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
                rows = rows[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[anchors[first]].view(np.int64)), part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                     pa.array((windows[first] - words.bounds[rows]).astype(np.int32)),
                     pa.array(np.diff(np.append(first, len(windows))).astype(np.int32))], names)

    return texts(docs, *KEY, "text").mapInArrow(scan, "anchor long, doc long, twin long, start int, windows int")


def joined(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept`` words, each with a space after it, and where each begins; one more entry than words."""
    bounds = np.concatenate(([0], np.cumsum(words.ends[kept] - words.starts[kept] + 1)))
    # Every word with the byte after it, which becomes a space.
    source = np.arange(bounds[-1]) + np.repeat(words.starts[kept] - bounds[:-1], np.diff(bounds))
    data = np.append(words.data, np.uint8(32))[source]
    data[bounds[1:] - 1] = 32
    return data, bounds


def span_arrays(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """All spans of a slice: row, number of the first word in the slice, windows, and the spans themselves."""
    rows, flat = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    return rows, words.bounds[rows] + flat.field("start").to_numpy(), flat.field("windows").to_numpy(), flat


def run_texts(docs: DataFrame) -> DataFrame:
    """The words of the ``runs`` of each document; a run of a frequent anchor is given window by window."""
    names = ["anchor", *KEY, "start", "words"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 1_000_000):
                words = find_words(part.column(2))
                data, bounds = joined(words, np.arange(len(words.starts)))
                rows, starts, windows, runs = span_arrays(part.column(3), words)
                often = runs.field("anchor").is_null().to_numpy(zero_copy_only=False)
                pieces = np.where(often, windows, 1)
                run = np.repeat(np.arange(len(rows)), pieces)
                rows, firsts = rows[run], starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lasts = firsts + np.where(often, 1, windows)[run] + WINDOW - 1
                data = data.tobytes()
                found = [data[a:b] for a, b in zip(bounds[firsts].tolist(), (bounds[lasts] - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [runs.field("anchor").take(pa.array(run)), part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                     pa.array((firsts - words.bounds[rows]).astype(np.int32)), pa.array(found, pa.string())], names)

    return texts(docs, *KEY, "text", "runs").mapInArrow(scan, "anchor long, doc long, twin long, start int, words string")


def first_windows(shard: pa.Table) -> pa.Table:
    """Of the texts of a shard, the windows that no earlier place has, as spans of neighbouring ones.

    Only texts of one ``anchor`` can share windows, and no text has a window twice: its windows all hold
    the same anchor, each at another distance.
    """
    rows, found = sorted(zip(*(shard.column(name).to_pylist() for name in ("anchor", *KEY, "start", "words")))), []
    for _, same in groupby(rows, lambda row: row[0]):
        automaton, new = SuffixAutomaton(), []
        for _, doc, twin, start, text in same:
            for part in new:
                for word in part:
                    automaton.append(word)
                # A number is no word, so nothing matches across the end of a part.
                automaton.append(len(automaton.steps))
            words, new, at = text.split(" "), [], 0
            copied = [count == WINDOW for count, _ in automaton.matches(words, WINDOW)][WINDOW - 1:]
            for copy, windows in groupby(copied):
                end = at + len(list(windows))
                if not copy:
                    found.append((doc, twin, start + at, end - at))
                    new.append(words[at:end + WINDOW - 1])
                at = end
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    columns = zip(*found) if found else [[]] * len(kinds)
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=[*KEY, "start", "windows"])


def kept_words(docs: DataFrame) -> DataFrame:
    """Each text without the words that copied windows cover: those in ``runs`` but not in ``firsts``."""
    names = ["doc_id", "n_words", "n_removed", "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = find_words(part.column(1))
                covered = []
                for spans in (part.column(2), part.column(3)):
                    _, starts, windows, _ = span_arrays(spans, words)
                    size = len(words.starts) + 1
                    covered.append(np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + windows, minlength=size)) > 0)
                copies = np.cumsum(covered[0] & ~covered[1])
                copies[WINDOW:] -= copies[:-WINDOW].copy()
                gone = copies[:-1] > 0
                kept = np.flatnonzero(~gone)
                data, ends = joined(words, kept)
                bounds = ends[np.searchsorted(kept, words.bounds)]
                left = pa.StringArray.from_buffers(part.num_rows, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
                removed = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(words.bounds)), pa.array(np.diff(removed)),
                                                  pc.ascii_rtrim(left, characters=" ")], names)

    return texts(docs, "doc_id", "text", "runs", "firsts").mapInArrow(scan, "doc_id long, n_words long, n_removed long, text string")


def spans_by_document(spans: DataFrame, name: str, *more: str) -> DataFrame:
    """All spans of each document in one row; a document's own length bounds them."""
    return spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "windows", *more)).alias(name))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word in a run of ``WINDOW`` or more words that also starts earlier in the corpus.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Windows are judged on the texts as given.
    Returns for every row its doc_id, n_words, n_removed and ``text``, the words that stay, joined by
    single spaces; null and empty texts have none.  Rows without doc_id come after all others.  Rows that
    share a doc_id are ordered by a hash of their text; rows that are equal in both count as one document,
    so that neither is a copy of the other.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    doc = F.coalesce("doc_id", F.lit(2**63 - 1))
    shared = docs.groupBy(doc.alias("doc")).count().where("count > 1").head(1)
    docs = docs.select("doc_id", "text", doc.alias("doc"), (F.xxhash64("text") if shared else F.lit(0).cast("long")).alias("twin"))

    runs = saved(anchored_runs(docs), "runs")
    recurring = saved(runs.groupBy("anchor").count().where("count > 1"), "recurring")
    runs = (runs.join(maybe_broadcast(recurring), "anchor")
            .select(*KEY, "start", "windows", F.when(F.col("count") <= OFTEN, F.col("anchor")).alias("anchor")))
    runs = saved(spans_by_document(runs, "runs", "anchor"), "runs")

    pieces = run_texts(docs.join(runs.hint("merge"), KEY))
    reference = saved(pieces.groupBy("anchor", "words").agg(F.min(F.struct(*KEY, "start")).alias("first")), "reference")
    shards = reference.count() // SHARD_TEXTS + 1
    # Single windows of frequent anchors are all different.
    anchor = F.coalesce("anchor", F.xxhash64("words"))
    firsts = (reference.select(F.pmod(F.xxhash64(anchor), F.lit(shards)).alias("shard"), anchor.alias("anchor"), "first.*", "words")
              .groupBy("shard").applyInArrow(first_windows, "doc long, twin long, start int, windows int"))
    spans = saved(runs.join(spans_by_document(firsts, "firsts"), KEY, "left"), "spans")
    return kept_words(docs.join(spans.hint("merge"), KEY, "left"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept and removed in every document of the whole documents table, with a digest of the kept text."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
