"""Finding license notices in documents by an exact set-similarity join of text blocks with templates.

A notice counts as present where a block of text holds at least ``THRESHOLD`` of
the different words of a template.  Blocks overlap: for templates of up to s
words (s a power of two), a block is 2s words long and starts at every s-th word,
so any run of s words lies whole in some block.

All words are put in one order, rarest first, by the number of documents that
hold them.  Words of no template can't add to an overlap and are left out.  To
reach its threshold a template must share one of its first few words with one of
the block's first few; the join looks at those alone, drops pairs whose sizes or
positions can't reach the threshold any more, and intersects the rest.

Besides, places where the words of a known phrase stand in a row are counted.

Null and empty texts have no words, no places and the score 0.  Repeated rows get
equal results.  A text may be of any length: it is read whole, in one piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import row_key
from tessera.llm.lexicon import hashed_words, places_in, text_of_word, words_of
from tessera.llm.scoring import append
from tessera.llm.tables import stored, table
from tessera.llm.text import slices

THRESHOLD = 0.8

#: Phrases that name a license, by label.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Usual notices of public licenses, by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many of all documents hold each word of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for _, data, offsets in slices(batches):
            hashes, words = hashed_words(data, offsets)
            places = places_in(vocabulary, hashes)
            at = np.flatnonzero(places >= 0)
            held = np.unique(text_of_word(words, at) * len(vocabulary) + places[at])
            total += np.bincount(held % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    out = np.zeros(len(vocabulary), dtype=np.int64)
    for word, n in rows:
        out[word] = n
    return out


def _blocks(places: np.ndarray, words: np.ndarray, step: int, least: int, opening: np.ndarray) -> list[tuple[int, list[int]]]:
    """Text and ordered template words of the blocks with at least ``least`` of them, one that opens a template included."""
    size = len(opening)
    at = np.flatnonzero(places >= 0)
    text = text_of_word(words, at)
    hopeful = np.zeros(len(words), dtype=bool)
    hopeful[text[opening[places[at]]]] = True
    at, text = at[hopeful[text]], text[hopeful[text]]
    block = (at - words[text]) // step
    most = int(block.max(initial=0)) + 1
    code = (text * most + block) * size + places[at]
    held = np.unique(np.concatenate([code, code[block > 0] - size]))  # each word lies in two blocks
    first = np.flatnonzero(np.diff(held // size, prepend=-1))
    counts = np.diff(np.append(first, len(held)))
    good = (counts >= least) & (np.logical_or.reduceat(opening[held % size], first) if len(first) else counts > 0)
    return [(int(held[a] // size // most), (held[a: a + n] % size).tolist())
            for a, n in zip(first[good].tolist(), counts[good].tolist(), strict=True)]


def license_notices(documents: DataFrame, templates: Sequence[tuple[str, str]] = NOTICES,
                    phrases: Sequence[tuple[str, str]] = PHRASES, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: its words, the places of ``phrases`` and their labels, and the labels of ``templates`` found too.

    ``score`` is the largest share of a template's words in one block, 1 where a phrase stands.
    """
    spark = documents.sparkSession
    texts = words_of([text for _, text in templates])
    vocabulary = np.unique(np.concatenate(texts))
    counts = _document_counts(documents, vocabulary)
    order = np.lexsort((vocabulary, counts))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))

    index, opening, least = [], np.zeros(len(order), dtype=bool), {}
    for k, (label, _) in enumerate(templates):
        own = np.sort(rank[places_in(vocabulary, np.unique(texts[k]))]).tolist()
        step = 1 << (len(texts[k]) - 1).bit_length()
        needed = math.ceil(threshold * len(own) - 1e-9)
        least[step] = min(least.get(step, needed), needed)
        for i, word in enumerate(own[: len(own) - needed + 1]):
            index.append((step, word, i, k, label, needed, own))
            opening[word] = True
    named = [(label, words_of([text])[0]) for label, text in phrases]

    def scan(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, words = hashed_words(data, offsets)
        n = len(offsets) - 1
        starts, labels = [np.zeros(0, dtype=np.int64)], [set() for _ in range(n)]
        for label, phrase in named:
            at = np.flatnonzero(hashes == phrase[0])
            at = at[at + len(phrase) <= words[text_of_word(words, at) + 1]]
            for j, word in enumerate(phrase):
                at = at[hashes[at + j] == word]
            starts.append(at)
            for k in np.unique(text_of_word(words, at)).tolist():
                labels[k].add(label)
        at = np.sort(np.concatenate(starts))
        text = text_of_word(words, at)
        places = np.bincount(text, minlength=n)
        first = np.full(n, np.iinfo(np.int64).max)
        last = np.full(n, -1)
        np.minimum.at(first, text, at - words[text])
        np.maximum.at(last, text, at - words[text])
        known = places_in(vocabulary, hashes)
        known = np.where(known >= 0, rank[known], -1)
        blocks = [[] for _ in range(n)]
        for step, fewest in least.items():
            for k, held in _blocks(known, words, step, fewest, opening):
                blocks[k].append({"step": step, "words": held})
        none = places == 0
        return [pa.array(np.diff(words)), pa.array(places), pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                pa.array(blocks, pa.list_(pa.struct([("step", pa.int32()), ("words", pa.list_(pa.int32()))])))]

    read = stored(append(documents.withColumn("_key", row_key()), ["doc_id", "_key"], F.col("text"), """
        n_words long, n_base long, first_word long, last_word long, base array<string>,
        blocks array<struct<step: int, words: array<int>>>""", scan), "license_blocks")
    entries = spark.createDataFrame(index, """
        step int, word int, place int, template int, label string, needed int, own array<int>""")
    blocks = read.select("_key", F.posexplode("blocks").alias("block", "held")).select("_key", "block", "held.*")
    left = F.least(F.size("words") - F.col("at"), F.size("own") - F.col("place"))
    share = F.size(F.array_intersect("words", "own"))
    found = (blocks.select("_key", "step", "words", F.posexplode("words").alias("at", "word"))
             .join(F.broadcast(entries), ["step", "word"])  # a few entries for each template given
             .where((F.size("words") >= F.col("needed")) & (left + F.least("at", "place") >= F.col("needed")))
             .select("_key", "label", "needed", share.alias("shared"), F.size("own").alias("size"))
             .where("shared >= needed")
             .groupBy("_key").agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.col("size")).alias("share")))
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return read.join(found, "_key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The license phrases and notices in every document."""
    return license_notices(table(spark, base, "documents"))
