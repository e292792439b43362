"""The corpus operators against plain versions, on small tables made up for these tests."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tessera.llm import (decontamination, exact_dedup, language, mixing, quality, repeats, sharding, similarity,
                         toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BLANK, WORD = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages, odd letters, empty, blank, null and repeated rows."""
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Straße", "ÉTÉ", "İx"]
    texts = [" ".join(draw.choice(vocabulary, n)) for n in (1, 3, 4, 9, 40, 90, 150, 200, 300, 2500)]
    words = texts[7].split()
    texts += [texts[6], texts[6], texts[6].upper(), " ".join(words[:100] + ["new"] + words[101:]),
              texts[4] + "\n" + " ".join(words[20:130]), " ".join(words[20:130]) + " end", "é" * 500, "é" * 450,
              "", "", " \t", None, None, "!!! 123"]
    out = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "c"][i % 4], 0) for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[6], None, "a", 0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_with_colliding_digests(spark, rows, documents, scratch):
    documents.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):
        arriving = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/documents.parquet")
        state = exact_dedup.update_state(arriving, f"{scratch}/{id(digest)}", digest)
        found = exact_dedup.resolve(spark.read.parquet(f"{scratch}/documents.parquet"), state, digest)
        copies = Counter(r[1] or "" for r in rows)
        keep = {t: max((r[0] for r in rows if (r[1] or "") == t and r[0] is not None), default=None) for t in copies}
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == Counter(
            (r[0], keep[r[1] or ""], copies[r[1] or ""]) for r in rows)


def test_mix_meets_every_budget(documents, rows, empty):
    found = mixing.mix(documents).toPandas()
    assert found["size"].sum() == sum(len(re.findall(BLANK, r[1] or "")) for r in rows)
    assert (found.taken <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by.taken - by.target) < 1).all() and (by.target <= 2 * by.source_size).all()
    assert by.target.sum() == pytest.approx(1.5 * found["size"].sum())
    assert mixing.mix(empty).count() == 0 and mixing.mixed_documents(documents).columns == documents.columns


def test_shards_are_even_and_gapless(documents, rows, empty):
    found = sharding.shuffle_into_shards(documents, 4).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert np.ptp(sizes["count"]) <= 1 and (sizes["max"] + 1 == sizes["nunique"]).all()
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_copies_are_placed_on_their_own(spark):
    once = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    numbered = once.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    for twice, copy in ((once.union(once), None), (numbered, "copy")):
        found = sharding.shuffle_into_shards(twice, 4, copy=copy)
        assert found.columns == ["doc_id", "text", "shard", "slot"] and found.count() == 600
        together = found.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n = 1").count()
        assert 40 < together < 110  # a quarter of the pairs is expected to share a shard


def test_counts_of_blocks_follow_the_hypergeometric_law():
    first = [sharding.communication_matrix(np.array([3, 3]), 2, seed)[0, 0] for seed in range(4000)]
    assert np.bincount(first) / 4000 == pytest.approx([0.05, 0.45, 0.45, 0.05], abs=0.03)


def test_stages_keep_columns_whose_names_they_use(documents):
    """Columns are made up to clash with names inside the stages."""
    clashing = ["score", "lang_pred", "_text", "_lettered", "_row", "group", "node", "n_shingles", "key", "_found", "n_hit",
                "_key", "_copy", "_times", "size", "taken", "shard", "slot", "_block", "_place", "_part", "count", "copy"]
    wide = documents.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in clashing])
    items = documents.where("doc_id = 7").select(F.col("doc_id").alias("item_id"), "text")
    for stage in (language.texts_in_known_languages, similarity.without_near_copies, mixing.mixed_documents,
                  lambda rows: decontamination.clean_documents(rows, items),
                  lambda rows: sharding.shuffle_into_shards(rows, 3)):
        found, plain = stage(wide), stage(documents)
        assert found.columns[: len(wide.columns)] == wide.columns
        assert found.where("score <> concat('score', doc_id) or copy <> concat('copy', doc_id)").count() == 0
        assert found.count() == plain.count()
    assert found.columns[-2:] == ["_shard", "_slot"]


def test_small_blocks_of_a_large_corpus_reach_all_shards():
    sent = sharding.communication_matrix(np.array([1] * 4000 + [4 * 10**9]), 40, seed=1)
    assert (sent.sum(axis=1)[:4000] == 1).all() and np.ptp(sent.sum(axis=0)) <= 1
    assert (abs(sent[:4000].sum(axis=0) - 100) < 50).all()


def test_benchmark_text_in_greek_capitals(spark):
    item = "Δ.Σ. " * 5
    documents = spark.createDataFrame([(1, f"before {item} after"), (2, "Δ.Σ. alone")], "doc_id long, text string")
    found = decontamination.overlaps(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.n_hit, r["items"]) for r in found.collect()] == [(10, ["1"])]


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_overlap(spark, documents, rows, short):
    items = [(1, rows[7][1]), (2, " ".join(rows[7][1].split()[50:65])), (3, None), (4, "ÉTÉ  nowhere " * 8)]
    items += [(5, "W1"), (6, rows[2][1]), (6, rows[2][1])] if short else []
    windows = {}
    for item, text in items:
        words = re.findall(WORD, lowered(text))
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[i: i + width]), set()).add(str(item))
    expected = {}
    for doc, text, *_ in rows:
        words, hit, names = re.findall(WORD, lowered(text)), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if found := windows.get(tuple(words[i: i + width])):
                    hit |= set(range(i, i + width))
                    names |= found
        if hit:
            expected[doc, text] = (len(hit), sorted(names))
    found = decontamination.overlaps(documents, spark.createDataFrame(items, "item_id long, text string"))
    keyed = documents.select("doc_id", "text", decontamination.row_key().alias("key")).distinct().join(found, "key")
    assert {(r.doc_id, r.text): (r.n_hit, r["items"]) for r in keyed.collect()} == expected


def test_similar_groups(documents, rows, empty):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(BLANK, lowered(text))
        sets.append({tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None)
             for g in group}
    found = similarity.similar_groups(documents, ["doc_id"], width=4, percent=85).collect()
    assert Counter(map(tuple, found)) == Counter(
        (r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
    assert similarity.similar_groups(empty, ["doc_id"]).count() == 0


def test_near_copies_go_whatever_the_ids(spark, rows):
    texts = [rows[i][1] for i in (5, 6, 7, 8)]
    made = [(i, t, None, None, 0) for i in (None, 1) for t in [*texts, texts[0], texts[1].upper(), "", "", None]]
    found = similarity.without_near_copies(spark.createDataFrame(made, SCHEMA)).collect()
    assert Counter(lowered(r.text) for r in found) == Counter({**dict.fromkeys(map(lowered, texts), 1), "": 6})


@pytest.mark.parametrize("most", [1500, 1])
def test_repeated_bytes(spark, documents, rows, scratch, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", most)
    documents.write.parquet(f"{scratch}/documents.parquet")
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i: i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (doc, *_), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i: i + 400]] > 1:
                gone[i: i + 400] = True
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        expected[doc, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.repeated_text(spark, scratch).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == expected


def test_an_index_holds_the_chosen_surroundings_only(documents, monkeypatch):
    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("key", "start", "start")], ["key", "start", "end"])

    monkeypatch.setattr(repeats, "_index", places)
    keyed = documents.select("text", F.xxhash64("doc_id", "text").alias("key"))
    few = repeats.repeated_spans(keyed).where("start = end").collect()
    monkeypatch.setattr(repeats, "folded_set", lambda keys: np.full(1 << 18, ~np.uint64(0)))  # as if full
    assert few and sorted(repeats.repeated_spans(keyed).where("start = end").collect()) == sorted(few)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""),
             (5, "http://e", "line\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://f", "x" * 100_000), (2, None, "<p>é</p>")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a folder")
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", 0))
    expected = Counter()
    for page, _, html in pages:
        data, keep = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[page, "response" if keep == page else "revisit", None if keep == page else keep, len(data), digest] += 1
    assert Counter(map(tuple, warc.read_records(index).collect())) == expected
    elsewhere = index.withColumn("file", F.concat(F.lit("store:"), "file"))
    found = warc.read_records(elsewhere, lambda name: fs.FileSystem.from_uri(name.removeprefix("store:")))
    assert Counter(map(tuple, found.collect())) == expected


def test_archives_of_no_pages_and_in_s3(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(none, f"{scratch}/w")).count() == 0
    system, path = warc.file_system("s3a://bucket/archive=1/part?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/archive=1/part")


def _labelled(spark, good, bad, n=240):
    """Made-up texts of two kinds, with alternating labels 0 and 1."""
    draw = np.random.default_rng(5)
    texts = [(i, " ".join(draw.choice(bad if i % 2 else good, 40))) for i in range(n)]
    return (spark.createDataFrame([*texts, (n, None), (n + 1, "")], "doc_id long, text string"),
            spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, label int"))


def test_classifiers_on_held_out_texts(spark):
    plain = [f"word{i}" for i in range(50)]
    for module, other in ((quality, [f"W{i}$$$" for i in range(50)]), (toxicity, [*plain, "nasty", "vile", "nasty"])):
        documents, labels = _labelled(spark, plain, other)
        model = module.train(documents, labels.where("doc_id < 160"), "label")
        scores = {r.doc_id: r.score for r in module.assess(documents, model).collect()}
        assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
        assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(160, 240)]) > 0.85


def test_classifiers_without_labels(spark):
    documents, labels = _labelled(spark, ["some"], ["words"], n=4)
    for module, score in ((quality, 0.5), (toxicity, 0.0)):
        model = module.train(documents, labels.where("label is null"), "label")
        assert [r.score for r in module.assess(documents, model).collect()] == pytest.approx([score] * 6, abs=1e-9)


def test_toxicity_settings_are_those_that_predict_best(spark):
    """Made-up examples: feature 1 marks the toxic ones; a bound on the weights that nothing passes learns no feature."""
    examples = [np.array([i % 2, 10 + i], dtype=np.uint32) for i in range(200)]
    choices = [{"l1": 1e6}, {"l1": 3.0}]
    assert toxicity.choose_settings(spark, examples, np.arange(200) % 2.0, choices) == choices[1]


def test_languages_on_held_out_texts(spark):
    words = {"en": "the and of with that this from have", "de": "der und nicht mit auf eine sich werden",
             "fr": "les des une dans pour avec est sur", "es": "los del una para con por las como"}
    draw = np.random.default_rng(7)
    texts = [(i, " ".join(draw.choice(words[k].split(), 12)), k) for i in range(60) for k in words]
    texts += [(99, None, None), (99, "123 !", None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = language.identify(documents, language.train(documents.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)


def test_languages_without_examples(spark, empty):
    unnamed = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify(unnamed, language.train(unnamed)).collect()} == {"und"}
    assert language.texts_in_known_languages(empty).count() == 0
