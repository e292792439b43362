"""Ranked search against scores computed word by word for every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(WORD, text or "")]


def plain(rows, items, top=20):
    bags = [(r[0], Counter(words(r[1]))) for r in rows]
    bags = [(i, bag) for i, bag in bags if bag]
    count, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(w for _, bag in bags for w in bag)
    out = []
    for item, text in set(items):
        scored = []
        for doc_id, bag in bags:
            m = 100 - 25 + 25 * sum(bag.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id, score))
        out += [(item, k, doc_id, score) for k, (*_, doc_id, score) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Invented texts with over 20 copies, other orders of the same words, and empty, null and repeated rows."""
    draw = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x-ray"]
    texts = [" ".join(draw.choice(vocabulary, n)) for n in draw.integers(1, 80, 120)]
    texts += [texts[3]] * 30 + [" ".join(sorted(texts[5].split())).upper(), "other words only"] + ["w1 w2"] * 25
    texts += [None, "", "--", " ".join(draw.choice(vocabulary, 50_000))]
    ids = draw.permutation(len(texts)).tolist()
    out = [(i, t, "clash") for i, t in zip(ids, texts, strict=True)]
    return [*out, out[4], out[125], (None, texts[3], None), (None, "w1 w2", None)]


@pytest.mark.parametrize("block_bytes", [search.BLOCK_BYTES, 100])
def test_ranking_equals_scores_of_all_documents(spark, rows, block_bytes):
    items = [(1, rows[3][1]), (2, "w1 W1 w2 nowhere"), (3, rows[7][1]), (3, rows[7][1]), (4, ""), (5, None), (6, "nowhere"),
             (None, "x ray été ÉTÉ"), (7, " ".join(f"w{i}" for i in range(60)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    found = search.ranked(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(rows, items)


def test_nothing_to_rank(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search.ranked(none, items).isEmpty()
    assert search.ranked(items.select(items.item_id.alias("doc_id"), "text"), items.limit(0)).isEmpty()
