"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into passages, weighted by TF-IDF over the words of the benchmark.  A randomised
singular value decomposition of all passages, computed where the texts are, gives a space of few
dimensions in which passages with related words lie close.  Passages close to a benchmark item are
candidates.  A candidate is a leak when the item's words recur in order: nearly all of them, or most
of them together with the rare words that carry the item's answer, which survive a paraphrase.
An item of a few words must recur word for word.

Every leak repeats some of an item's rarest words close together.  How many follows from what makes a
leak, so other passages need no place in the space, and none is lost by leaving them out.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import texts as small_batches
from silt.llm.words import IS_MARK, Hasher, distinct, find_words, slices
from silt.sources.tables import read_table

# Passages start every so many words.  They are as long as the items they are compared with.
STEP_WORDS = 8
# Passages of so many steps for the decomposition.
SKETCH_STEPS = 4
DIMENSIONS, SKETCH = 48, 64
# Items of fewer words must recur whole, without other words between.
SHORT_WORDS = 8
# Items count whose words would meet by chance in less than one of 2 ** 25 places.  Five words always do; fewer must be rare.
SURE_BITS = 25
# So much of an item's words, rarest first, is looked for before passages are compared.
RARE = 0.4
# Shares of an item's words that recur in order: enough alone, or enough with the answer's words.
COPIED, PARAPHRASED, ANSWERED = 0.75, 0.55, 0.6
# The space keeps few dimensions, so a cosine in it can be this much of the one between the words themselves.
BLUR = 0.75
SLICE_BYTES = 1_000_000
# Tasks hold so much of the benchmark's text at once.
BENCHMARK_BYTES = 2_000_000


class Benchmark(NamedTuple):
    ids: list[int]
    #: Each item's words, as places in ``vocabulary``.
    words: list[np.ndarray]
    vocabulary: np.ndarray


class RareWords(NamedTuple):
    #: Items in which each word of the vocabulary is rare: those from one of ``starts`` to the next.
    items: np.ndarray
    starts: np.ndarray
    #: How many rare words of each item recur in any leak of it, and within how many steps.
    needed: np.ndarray
    reach: np.ndarray


class Space(NamedTuple):
    benchmark: Benchmark
    #: Place of every vocabulary word, as columns.
    terms: np.ndarray
    #: For each length of passage in steps: its items' numbers, directions and least cosines.
    items: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: Rare words of every item, as places in ``vocabulary``.
    answers: list[np.ndarray]
    rare: RareWords
    #: Places of every item's words in it.
    places: list[dict[int, int]]


def load_benchmark(items: DataFrame) -> Benchmark:
    """All items (``item_id``, ``text``) that have a word."""
    rows = items.select("item_id", F.lower("text").alias("text")).dropna().distinct().orderBy("item_id", "text").toArrow()
    texts = rows.column("text").combine_chunks()
    words = find_words(texts, IS_MARK) if len(rows) else None
    hashes = Hasher()(words) if words else np.zeros(0, np.uint64)
    vocabulary = np.unique(hashes)
    parts = [(item, np.searchsorted(vocabulary, hashes[start:end])) for item, start, end in zip(
        rows.column("item_id").to_pylist(), words.bounds[:-1], words.bounds[1:]) if end > start] if words else []
    return Benchmark([item for item, _ in parts], [part for _, part in parts], vocabulary)


def known_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places in the vocabulary; -1 for words that it doesn't have."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def sums(table: np.ndarray, columns: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sums of the chosen ``columns`` of a table by group: one column for each of ``count`` groups."""
    return np.array([np.bincount(groups, row[columns], count) for row in table])


def steps(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step that each word belongs to, and where each row's steps begin (one more than rows)."""
    each = -(-np.diff(bounds) // STEP_WORDS)
    starts = np.concatenate(([0], np.cumsum(each)))
    return starts[rows] + (np.arange(len(rows)) - bounds[rows]) // STEP_WORDS, starts


def latent_space(docs: DataFrame, benchmark: Benchmark, seed: int = 5) -> Space:
    """Decompose the TF-IDF matrix of all passages of ``text`` in one pass.

    Every task multiplies its passages' term matrix, and then its transpose, by one random matrix.
    The sum over tasks has a row for each benchmark word, and with the random matrix it gives the
    leading singular vectors (Nystroem's method).  Only such sums reach the driver.
    """
    count = len(benchmark.vocabulary)
    test = np.random.default_rng(seed).normal(size=(SKETCH, count))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        total, seen, passages = np.zeros((SKETCH, count)), np.zeros(count), 0
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                words = find_words(part.column(0), IS_MARK)
                term = known_words(hasher(words), benchmark.vocabulary)
                place, starts = steps(words.bounds, words.rows)
                place, term = place[term >= 0] // SKETCH_STEPS, term[term >= 0]
                count_here = starts[-1] // SKETCH_STEPS + 1
                passages += count_here
                total += sums(sums(test, term, place, count_here), place, term, count)
                seen += np.bincount(distinct(place * count + term) % count, minlength=count)
        yield pa.RecordBatch.from_pydict({
            "term": np.arange(count + 1), "seen": np.append(seen, passages), "row": [*total.T.tolist(), [0.0] * SKETCH]})

    sketched = (small_batches(docs, F.lower("text").alias("text")).mapInArrow(sketch, "term long, seen double, row array<double>").groupBy("term")
                .agg(F.sum("seen"), *[F.sum(F.col("row")[k]) for k in range(SKETCH)]).orderBy("term").toPandas().to_numpy())
    seen, product = sketched[:-1, 1], sketched[:-1, 2:]
    weight = np.log((1 + sketched[-1, 1]) / (1 + seen)) + 0.1
    # The weights stand on both sides of the product; on the inner side the random matrix takes them in.
    product = product * weight[:, None] + 1e-6 * test.T / weight[:, None]
    inner = test / weight @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > 1e-9 * values.max(initial=1e-300)
    left, size, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    # Divided by its singular value, every direction counts alike, not most those of language and common words.
    terms = np.ascontiguousarray((weight[:, None] * left / size)[:, :DIMENSIONS].T)
    bits = np.log2(sketched[-1, 1] * SKETCH_STEPS * STEP_WORDS / np.maximum(seen, 1))
    sure = [number for number, words in enumerate(benchmark.words) if bits[words].sum() >= SURE_BITS]
    benchmark = Benchmark([benchmark.ids[number] for number in sure], [benchmark.words[number] for number in sure], benchmark.vocabulary)
    lengths = np.array([passage_steps(len(words)) for words in benchmark.words], int)
    items = {}
    for length in np.unique(lengths).tolist():
        numbers = np.flatnonzero(lengths == length)
        places = np.array([terms[:, benchmark.words[number]].sum(1) for number in numbers])
        least = np.array([least_cosine(len(benchmark.words[number]), length) for number in numbers], np.float32)
        items[length] = numbers, unit(places), least
    ranked = [np.unique(words)[np.argsort(-weight[np.unique(words)], kind="stable")] for words in benchmark.words]
    answers = [words[:answer_words(len(item))] for words, item in zip(ranked, benchmark.words)]
    return Space(benchmark, terms, items, answers, rare_words(benchmark, ranked, lengths), [word_places(words) for words in benchmark.words])


def answer_words(words: int) -> int:
    return max(3, words // 4)


def rare_words(benchmark: Benchmark, ranked: list[np.ndarray], lengths: np.ndarray) -> RareWords:
    """Choose rare words of every item from its words in ``ranked`` order, and count those that no leak lacks.

    A copy lacks so few of the item's words that some rare ones remain; a paraphrase has most of the answer.
    """
    chosen, needed = [], []
    for item, words in zip(benchmark.words, ranked):
        count, answer = len(item), min(answer_words(len(item)), len(words))
        times = np.cumsum(np.count_nonzero(item == words[:, None], axis=1))
        taken = max(answer, int(np.searchsorted(times, RARE * count)) + 1)
        held = int(times[min(taken, len(words)) - 1])
        copied = held - int((1 - COPIED) * count)
        paraphrased = max(math.ceil(ANSWERED * answer), held - int((1 - PARAPHRASED) * count))
        chosen.append(words[:taken])
        needed.append(held if count < SHORT_WORDS else max(min(copied, paraphrased), 1))
    words = np.concatenate([np.zeros(0, int), *chosen])
    order = np.argsort(words, kind="stable")
    return RareWords(np.repeat(np.arange(len(chosen)), np.array([len(part) for part in chosen], int))[order],
                     np.searchsorted(words[order], np.arange(len(benchmark.vocabulary) + 1)), np.array(needed), lengths + 1)


def passage_steps(words: int) -> int:
    """Steps of the passages for items of so many words: 2, 3, 4, 6, 8, 12, 16 and so on."""
    needed = -(-words // STEP_WORDS) + 1
    power = 1 << (needed - 1).bit_length()
    return 3 * power // 4 if needed <= 3 * power // 4 else power


def least_cosine(words: int, length: int) -> float:
    """Cosine of an item and a passage of ``length`` steps that holds just enough of its words among others."""
    return BLUR * PARAPHRASED * (words / (length * STEP_WORDS)) ** 0.5


def unit(places: np.ndarray) -> np.ndarray:
    return places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)


def word_places(item: np.ndarray) -> dict[int, int]:
    """The places of every word in an item, as bits of one number."""
    places: dict[int, int] = {}
    for place, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << place
    return places


def common_in_order(length: int, hits: list[int]) -> int:
    """Length of the longest common subsequence of an item and a text.

    ``hits`` has the item's places of each word of the text, without words that the item lacks.
    """
    row = full = (1 << length) - 1
    for places in hits:
        hit = row & places
        row = (row + hit | row - hit) & full
    return length - row.bit_count()


def follows(text: np.ndarray, item: np.ndarray) -> bool:
    """Whether all words of an item follow one another in a text."""
    return len(text) >= len(item) and bool((np.lib.stride_tricks.sliding_window_view(text, len(item)) == item).all(1).any())


def recurring_share(near: np.ndarray, item: int, space: Space) -> float:
    """The share of an item's words that recur in order; 0 when that doesn't make a leak."""
    places, length = space.places[item], len(space.benchmark.words[item])
    if length < SHORT_WORDS:
        return float(follows(near, space.benchmark.words[item]))
    hits = [places[word] for word in near.tolist() if word in places]
    # no more words can recur in order than recur at all
    if functools.reduce(operator.or_, hits, 0).bit_count() / length < PARAPHRASED:
        return 0.0
    share = common_in_order(length, hits) / length
    if share >= COPIED or share >= PARAPHRASED and np.isin(space.answers[item], near).mean() >= ANSWERED:
        return share
    return 0.0


def passages_with_rare_words(term: np.ndarray, place: np.ndarray, count: int, space: Space) -> dict[int, np.ndarray]:
    """For each length of passage, the first steps of those with as many rare words of an item as a leak has."""
    rare = space.rare
    times = rare.starts[term + 1] - rare.starts[term]
    hit = np.flatnonzero(times)
    times = times[hit]
    inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item = rare.items[np.repeat(rare.starts[term[hit]], times) + inside]
    # Items are far enough apart in this order that no run of words can reach from one to the next.
    apart = count + int(rare.reach.max()) + 1
    order = np.sort(item * apart + np.repeat(place[hit], times))
    item, first = np.divmod(order, apart)
    last = np.arange(len(order)) + rare.needed[item] - 1
    span = np.append(order, np.iinfo(np.int64).max)[np.minimum(last, len(order))] - order
    near = np.flatnonzero(span <= rare.reach[item])
    item, first, last = item[near], first[near], first[near] + span[near]
    passages = {}
    for length in space.items:
        own = rare.reach[item] == length + 1
        marks = np.zeros(count + 2, np.int64)
        np.add.at(marks, np.maximum(last[own] - length, 0), 1)
        np.add.at(marks, np.minimum(first[own] + 1, count - 1) + 1, -1)
        passages[length] = np.flatnonzero(np.cumsum(marks[:count]) > 0)
    return passages


def text_leaks(texts: pa.Array, space: Space, hasher: Hasher) -> Iterator[tuple[int, int, float]]:
    """Row, item and share (in the first passage that shows it) of every leak in a slice of texts."""
    words = find_words(texts, IS_MARK)
    term = known_words(hasher(words), space.benchmark.vocabulary)
    place, starts = steps(words.bounds, words.rows)
    known = np.flatnonzero(term >= 0)
    row_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    found = set()

    # Few passages have enough of an item's rare words, and only their words are placed.
    wanted, marks = {}, np.zeros(starts[-1] + 1, np.int64)
    for length, chosen in passages_with_rare_words(term[known], place[known], starts[-1], space).items():
        end = np.minimum(chosen + length, starts[row_of[chosen] + 1])
        wanted[length] = chosen, end
        np.add.at(marks, chosen, 1)
        np.add.at(marks, end, -1)
    known = known[np.cumsum(marks)[place[known]] > 0]
    before = np.zeros((len(space.terms), starts[-1] + 1))
    np.cumsum(sums(space.terms, term[known], place[known], starts[-1]), axis=1, out=before[:, 1:])

    for length, (chosen, end) in wanted.items():
        items, directions, least = space.items[length]
        close, which = np.nonzero(unit((before[:, end] - before[:, chosen]).T) @ directions.T >= least)
        for step, item in zip(chosen[close].tolist(), items[which].tolist()):
            row = int(row_of[step])
            if (row, item) not in found:
                at = words.bounds[row] + (step - starts[row]) * STEP_WORDS
                near = term[max(words.bounds[row], at - STEP_WORDS):min(words.bounds[row + 1], at + (length + 1) * STEP_WORDS)]
                if share := recurring_share(near, item, space):
                    found.add((row, item))
                    yield row, item, share


def leaks(text: Column, space: Space) -> Column:
    """Array of (item_id, share) of the benchmark items that leaked into a text; empty for null or empty texts."""
    @F.arrow_udf("array<struct<item_id: bigint, share: double>>")
    def search(texts: pa.Array) -> pa.Array:
        hasher, found, at = Hasher(), [[] for _ in range(len(texts))], 0
        if space.benchmark.ids:
            for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), 0, SLICE_BYTES):
                for row, item, share in text_leaks(part.column(0), space, hasher):
                    found[at + row].append({"item_id": space.benchmark.ids[item], "share": share})
                at += part.num_rows
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))

    return search(F.lower(text))


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """``docs`` with a column ``name`` of the items that leaked into each ``text``.

    All rows stay.  A benchmark (``item_id``, ``text``) of over ``BENCHMARK_BYTES`` is searched for in
    parts of about that size.  Without items, or without documents, nothing leaks.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    loaded = [load_benchmark(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)) for part in range(parts)]
    found = [leaks(F.col("text"), latent_space(docs, items)) for items in loaded if items.ids]
    return docs.withColumn(name, F.concat(*found) if found else F.array().cast("array<struct<item_id: bigint, share: double>>"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id and the share of its words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.share")
