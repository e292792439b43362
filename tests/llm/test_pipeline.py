"""The whole corpus pipeline on a small table made up for this test."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the and of with that this from have", "de": "der und nicht mit auf eine sich werden"}


def test_pipeline_keeps_the_right_documents(spark, scratch):
    """Near copies, benchmark text, texts without letters, nulls, repeated rows, and columns with clashing names."""
    draw = np.random.default_rng(9)

    def text(lang, n=60):
        return " ".join(f"{w}{draw.choice(list('aeiou'))}" if draw.random() < 0.3 else w
                        for w in draw.choice(WORDS[lang].split(), n))

    rows = [(i, text(lang), lang, ["a", "b", None][i % 3]) for i in range(60) for lang in [("en", "de")[i % 2]]]
    item = text("en", 30)
    gone = [(100, rows[0][1], "en", "a"), (101, rows[1][1] + " neu", "de", "b"), (102, f"{text('en')} {item}", "en", "a"),
            (103, "123 !", None, "a"), (104, None, "en", None), (105, "", None, "b"), rows[2]]
    documents = spark.createDataFrame([*rows, *gone], "doc_id long, text string, lang string, source string")
    documents = documents.withColumns({c: F.col("doc_id") for c in ("score", "_row", "shard", "mix_copy")})
    documents.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*documents.columns, "_shard", "slot"]
    found = found.toPandas()
    assert set(found.doc_id) <= {r[0] for r in rows} and len(set(found.doc_id)) > 50
    assert len(found) > 80 and found.groupby("doc_id").size().max() == 2
    assert (found.mix_copy == found.doc_id).all() and (found.score == found.doc_id).all()
    assert np.ptp(found.groupby("_shard").size()) <= 1
    assert not found.duplicated(["_shard", "slot"]).any()
