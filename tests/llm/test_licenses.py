"""License notices against a plain comparison of every block with every template."""

import re

import numpy as np
import pytest

from tessera.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, (text or "").translate({i: i + 32 for i in range(65, 91)}))


def plain(text):
    own = words(text)
    places = {(i, label) for label, phrase in licenses.PHRASES for i in range(len(own))
              if own[i: i + len(words(phrase))] == words(phrase)}
    base, found, score = {label for _, label in places}, set(), 1.0 if places else 0.0
    for label, notice in licenses.NOTICES:
        template = words(notice)
        step = 1 << (len(template) - 1).bit_length()
        for start in range(0, max(len(own), 1), step):
            share = len(set(template) & set(own[start: start + 2 * step])) / len(set(template))
            if share >= licenses.THRESHOLD - 1e-9:
                found.add(label)
                score = max(score, share)
    at = [i for i, _ in places]
    return (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | found)), round(score, 9))


@pytest.fixture(scope="module")
def rows():
    """Invented texts around real notices: whole, broken over lines, with missing, changed and scattered words."""
    draw = np.random.default_rng(4)
    filler = ["the", "of", "software", "license", "under", "été", "word", "free", "mit", "any", "use"]
    texts = [None, "", "...", "MIT\nLicense", "mit license mit-license", "General public; LICENSE general public licenses"]
    for _, notice in licenses.NOTICES:
        own = notice.split()
        around = [list(draw.choice(filler, n)) for n in draw.integers(0, 60, 4)]
        texts.append(" ".join(around[0] + own + around[1]))
        texts.append("\n# ".join(x for i, x in enumerate(own) if i % 6 != 2))
        texts.append(" ".join(around[2] + [x if i % 3 else "other" for i, x in enumerate(own)] + around[3]))
        texts.append(" ".join(x + " " + " ".join(draw.choice(filler, 3)) for x in own))
    texts.append(" ".join(draw.choice(filler, 60_000)) + " Released under the MIT License")
    out = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    return [*out, out[8], (None, texts[10], None, None)]


def test_notices_equal_a_comparison_of_all_blocks(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, labels string, n_words long").repartition(3)
    found = [(*r[:7], round(r[7], 9)) for r in licenses.license_notices(documents).collect()]
    expected = [(r[0], *plain(r[1])) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert len({r[6] for r in found}) > 8


def test_no_documents(spark):
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
