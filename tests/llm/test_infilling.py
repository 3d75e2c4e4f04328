"""Fill-in-the-middle examples against a plain string version, on made-up texts."""

import hashlib
import re

import zstandard
from silt.llm import infilling

TEXTS = [None, "", "a", "ab cd", "é", "one <M> two", "x" * 150_000, "word, " * 40_000, "日本語 mixed with words\n" * 9000,
         "Ab1 " * 3, " \t ", "😀 smile😀"] + [f"Plain words {k}, and some more é of them." for k in range(60)]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h4 % 100 < 20 else "psm", len(prefix), len(middle), output


def test_rearranged_texts_equal_plain_strings(documents):
    rows = [*enumerate(TEXTS), *((100 + k, text) for k, text in enumerate(TEXTS[6:9] * 4)), (None, "no id"), (3, "ab cd")]
    stored = infilling.framed(documents(rows))
    examples = infilling.infilled(stored)
    wanted = sorted(((doc_id, *expected(doc_id, text)) for doc_id, text in rows), key=str)
    opened = zstandard.ZstdDecompressor()
    found = [(*row[:5], b"".join(map(opened.decompress, row.output)).decode()) for row in examples.collect()]
    assert sorted(found, key=str) == wanted
    assert {"psm", "spm", "plain"} == {row[2] for row in found}
    texts = {(doc_id, hashlib.sha256((text or "").encode()).hexdigest()) for doc_id, text in rows}
    digests = infilling.with_digests(examples).collect()
    assert {(row.doc_id, row.restored_sha256) for row in digests} == texts
    assert {row.output_sha256 for row in digests} == {hashlib.sha256(row[-1].encode()).hexdigest() for row in wanted}


def test_only_frames_with_a_cut_are_opened(documents):
    frames = infilling.framed(documents([(1, "word, " * 100_000)])).first().frames
    assert len(frames) > 5 and frames[-1].units == 300_000 and frames[-1].chars == 600_000

    class Counting:
        opened = 0

        def decompress(self, data):
            Counting.opened += 1
            return zstandard.ZstdDecompressor().decompress(data)

    text = infilling.Frames([frame.asDict() for frame in frames], zstandard.ZstdCompressor(), Counting())
    whole = text.between(text.place(0), text.place(300_000))
    assert whole == text.data and Counting.opened <= 1


def test_no_documents(documents):
    assert infilling.with_digests(infilling.infilled(infilling.framed(documents([])))).count() == 0
