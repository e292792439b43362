"""Spelling variants against a comparison of every word with every other."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def counted(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({i: i + 32 for i in range(65, 91)})
            place = zlib.crc32(f"{doc_id}:{run}".encode()) if doc_id is not None else 1
            if place % 31 == 0:
                run = run[: place % len(run)] + run[place % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def grouped(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        top = min(near, key=lambda w: (-counts[w], w), default=None)
        form = top if near and counts[top] >= 10 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {(w, form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.fixture(scope="module")
def rows():
    """Invented words with all kinds of slips, repeated letters, chains of forms and very long runs of letters."""
    draw = np.random.default_rng(11)
    words = ["".join(draw.choice(list("abé"), n)) for n in draw.integers(6, 10, 150)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "receive", "recieve", "receives", "eceives", "Ünlücke", "ünlücke"]
    long = "".join(draw.choice(list("acgt"), 900))
    words += [long, long[:-1], long[1:], long[:450] + long[451:], long[:450] + "é" + long[451:], "ACGT" * 300]
    chain = ["letterst"] * 2 + ["letters"] * 30 + ["lettera"] * 400
    texts = [" ".join(draw.choice(words, 300)) for _ in range(8)] + [" ".join(chain), "x" * 7 + "1" + "x" * 7, "", None, "?"]
    out = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[0], (None, texts[1], None, None)]


def test_variants_equal_a_comparison_of_all_words(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    found = spelling.variants(spelling.word_counts(documents)).collect()
    expected = grouped(counted(rows))
    assert sum(r[1] is not None for r in expected) >= 3 and any(r[1] != r[2] for r in expected if r[1])
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_words(spark):
    documents = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert spelling.variants(spelling.word_counts(documents)).isEmpty()
