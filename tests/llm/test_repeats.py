"""Removal of repeated passages against a plain search for every window, on made-up texts."""

import random
import re
from collections import Counter

import pyarrow as pa

from silt.llm import repeats

LETTERS = [a + b for a in "bklmt" for b in "aeiou"]


def prose(pick, count):
    return " ".join("".join(pick.choices(LETTERS, k=3)) for _ in range(count))


def expected(rows):
    """Rows in order of place; equal rows are one document."""
    texts = {(doc_id is None, doc_id or 0, text or "") for doc_id, text in rows}
    split = {key: re.findall(r"[^ \t-\r]+", key[2]) for key in texts}
    first = {}
    for key in sorted(texts, key=lambda key: key[:2]):
        for start in range(len(split[key]) - 19):
            first.setdefault(tuple(split[key][start:start + 20]), (key, start))
    found = []
    for doc_id, text in rows:
        key = (doc_id is None, doc_id or 0, text or "")
        words, gone = split[key], set()
        for start in range(len(words) - 19):
            if first[tuple(words[start:start + 20])] != (key, start):
                gone.update(range(start, start + 20))
        found.append((doc_id, len(words), len(gone), " ".join(word for place, word in enumerate(words) if place not in gone)))
    return found


def check(documents, rows):
    table = documents(rows).withColumnsRenamed({"source": "n_words", "lang": "a.b"}).repartition(4)
    assert Counter(map(tuple, repeats.without_repeats(table).collect())) == Counter(expected(rows))


def test_repeats_equal_plain_search(documents):
    pick = random.Random(5)
    shared = [prose(pick, count) for count in (19, 20, 21, 60, 300)]
    rows = []
    for k in range(80):
        parts = [prose(pick, pick.choice([0, 3, 30, 90]))]
        for _ in range(pick.choice([0, 1, 2, 3])):
            words = pick.choice(shared).split()
            start = pick.randrange(len(words))
            if pick.random() < 0.5:
                words = words[start:start + 45]
            if pick.random() < 0.2:
                words[len(words) // 2] = "Other"
            parts += [" ".join(words), prose(pick, pick.choice([0, 1, 40]))]
        rows.append((1000 - k, pick.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(2000 + k, rows[0][1]) for k in range(5)] + [(1, None), (2, ""), (3, " \n "), (4, "a " * 700), (5, "a " * 300 + "b"), (6, "é " * 30),
                                                          (7, prose(pick, 3) + " " + prose(pick, 40)), (None, shared[3]), (8, shared[4].upper())]
    check(documents, rows)


def test_frequent_anchors_are_split(documents, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 3)
    monkeypatch.setattr(repeats, "SHARD_TEXTS", 5)
    pick = random.Random(6)
    notice = prose(pick, 25)
    check(documents, [(k, f"{prose(pick, 30)} {notice} {prose(pick, 30)}") for k in range(40)])


def test_repeated_ids_and_no_documents(documents):
    pick = random.Random(7)
    text = prose(pick, 50)
    rows = [(1, text), (1, text), (2, f"x {text}"), (3, prose(pick, 40))]
    check(documents, rows)
    other = repeats.without_repeats(documents([(1, text), (1, f"{text} end")])).collect()
    assert sorted(row.n_removed for row in other) in ([0, 50], [0, 51])
    assert repeats.without_repeats(documents([])).count() == 0


def test_automata_hold_only_new_words_that_later_texts_can_share(monkeypatch):
    pick, added = random.Random(9), []
    append = repeats.SuffixAutomaton.append
    monkeypatch.setattr(repeats.SuffixAutomaton, "append", lambda self, word: (added.append(word), append(self, word))[1])
    first, other = prose(pick, 30), prose(pick, 32)
    longer = f"{first} {prose(pick, 2)}"
    rows = [(7, 1, 0, 0, first), (7, 2, 0, 5, longer), (7, 3, 0, 0, f"{longer} end"), (8, 1, 0, 40, other)]
    shard = pa.table([pa.array(column) for column in zip(*rows)], names=["anchor", "doc", "twin", "start", "words"])
    found = repeats.first_windows(shard).to_pylist()
    assert [tuple(row.values()) for row in found] == [(1, 0, 0, 11), (2, 0, 16, 2), (3, 0, 13, 1), (1, 0, 40, 13)]
    assert [word for word in added if isinstance(word, str)] == first.split() + longer.split()[11:]


def test_automaton_knows_first_ends():
    pick = random.Random(8)
    text = [pick.choice("ab") for _ in range(300)]
    automaton = repeats.SuffixAutomaton()
    for word in text:
        automaton.append(word)
    query = [pick.choice("abc") for _ in range(400)]
    for end, (count, first_end) in enumerate(automaton.matches(query, 6)):
        joined = "".join(text)
        longest = max(n for n in range(7) if n <= end + 1 and "".join(query[end + 1 - n:end + 1]) in joined)
        assert count == longest
        if count:
            assert first_end == joined.index("".join(query[end + 1 - count:end + 1])) + count - 1
