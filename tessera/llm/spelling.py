"""Grouping spelling variants of words: a search for words one edit apart through tries kept as a table.

Words that differ in one letter share everything before it and everything after
it, and one of the two is at least half of the word.  So every word is filed
forwards and backwards, in a trie of the words that share its first half, and
each search starts where few words are left.

The tries are one table of edges between forks, the places where words part or
end.  The search joins it, level by level, with a frontier of (word, position,
node, edits): a state follows the edge that spells its next letters, and a state
without an edit may also spend its one edit on an edge that starts otherwise.
States that end with a word of the trie, one edit spent, give a pair of neighbours.
Every edge carries a mask of how the words beyond it end, so that states with no
word to reach are dropped at once.  Nodes are named by 64-bit hashes; a last
comparison of the words takes out what equal hashes would let in.

Null and empty texts have no words.  In documents without an id no letter is
dropped.  Repeated rows count as often as they occur.  A word may be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import LOWER, UPPER
from tessera.llm.tables import stored, table

LEAST_LETTERS = 7
LEAST_COUNT = 2
SLIP_EVERY = 31
DOMINANCE = 10


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                slip_every: int = SLIP_EVERY) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, A-Z lower-cased.

    One in ``slip_every`` pairs of document and word, chosen by a hash, has lost one letter.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_letters},}}"), F.lit(0))
    spelled = (documents.select(F.col("doc_id").cast("string").alias("id"), F.explode(runs).alias("run"))
               .select("id", F.translate("run", UPPER, LOWER).alias("run"))
               .select("run", F.crc32(F.concat("id", F.lit(":"), "run")).alias("place")))
    lost = (F.col("place") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    word = F.when(F.col("place") % slip_every == 0, slipped).otherwise(F.col("run"))
    return (spelled.select(word.alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _ending(text: Column, length: Column) -> Column:
    """One bit of 63 for the last two letters and the length of a word."""
    bit = F.crc32(F.concat(F.right(text, F.lit(2)), length.cast("string"))) % 63
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))


def _filed(words: DataFrame) -> DataFrame:
    """Every word as ``text`` in both directions (``back``), under each first ``half`` its neighbours may start with."""
    texts = words.select("n", F.inline(F.array(
        F.struct(F.col("word").alias("text"), F.lit(False).alias("back")),
        F.struct(F.reverse("word").alias("text"), F.lit(True).alias("back")))))
    halves = F.sequence(F.expr("(length(text) - 1) div 2"), F.expr("(length(text) + 1) div 2"))
    return texts.select("*", F.explode(halves).alias("half")).withColumn(
        "root", F.xxhash64("back", "half", F.substring("text", F.lit(1), F.col("half").cast("int"))))


def _forks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of the tries of words sorted by root and text; memory holds the path to one word."""
    path, edges = [], []  # the forks above the word: letters before the fork, endings beyond it

    def file(word: tuple, shared: int, last: bool) -> None:
        """Add the edges that end with ``word``; the next one shares ``shared`` letters, or none (``last``)."""
        root, half, text, n, endings = word
        if not path:
            if last:
                return  # alone under its root
            path.append([half, 0])
        end, leaf = len(text), True
        while True:
            if path[-1][0] < shared:
                path.append([shared, 0])
            edges.append((root, text, n, path[-1][0], end, leaf, endings))
            path[-1][1] |= endings
            if path[-1][0] <= shared:
                break
            end, endings = path.pop()
            leaf = False
        if last:
            path.clear()

    def batch_of_edges() -> pa.RecordBatch:
        columns = [pa.array(column) for column in zip(*edges, strict=True)]
        edges.clear()
        return pa.RecordBatch.from_arrays(columns, ["root", "text", "n", "start", "end", "leaf", "endings"])

    before = None
    for batch in batches:
        for word in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if before is not None:
                shared, one, two = before[1], before[2], word[2]
                last = word[0] != before[0] or one[:shared] != two[:shared]
                while not last and shared < min(len(one), len(two)) and one[shared] == two[shared]:
                    shared += 1
                file(before, shared, last)
            before = word
        if edges:
            yield batch_of_edges()
    if before is not None:
        file(before, before[1], True)
    if edges:
        yield batch_of_edges()


def _edges(filed: DataFrame) -> DataFrame:
    """The tries: from ``node``, the letters of ``label`` lead to the fork ``child``, or to the end of the word ``leaf``."""
    rows = (filed.select("root", "half", "text", "n", _ending(F.col("text"), F.length("text")).alias("endings"))
            .repartition("root").sortWithinPartitions("root", "text")
            .mapInArrow(_forks, "root long, text string, n long, start long, end long, leaf boolean, endings long"))

    def node(depth: str) -> Column:
        return F.xxhash64("root", F.substring("text", F.lit(1), F.col(depth).cast("int")))

    return rows.select(
        node("start").alias("node"),
        F.substring("text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")).alias("label"),
        F.when(~F.col("leaf"), node("end")).alias("child"), F.col("end").alias("depth"), "endings",
        F.when(F.col("leaf"), F.col("text")).alias("leaf"), F.when(F.col("leaf"), F.col("n")).alias("leaf_n"))


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further on; those at the end of a word have a ``leaf``."""
    spent = F.col("edits") == 1
    own = F.substring("text", F.col("position") + 1, F.lit(1)) == F.substring("label", 1, 1)

    def skips(*pairs: tuple[int, int]) -> Column:
        return F.array(*[F.struct(F.lit(a).alias("of_word"), F.lit(b).alias("of_label")) for a, b in pairs])

    # The edit leaves out a letter of the word, of the label, or one of each.
    moves = frontier.join(edges, "node").where(own | ~spent).select(
        "*", F.inline(F.when(own, skips((0, 0))).otherwise(skips((1, 0), (0, 1), (1, 1)))))
    start = F.col("position") + F.col("of_word")
    left = F.length("label") - F.col("of_label")
    follows = F.substring("text", start + 1, left) == F.substring("label", F.col("of_label") + 1, left)
    reached = moves.where((left >= 0) & (start + left <= F.length("text")) & follows).select(
        "text", "back", (start + left).alias("position"), F.col("child").alias("node"),
        F.greatest("edits", "of_word", "of_label").alias("edits"), "depth", "endings", "leaf", "leaf_n")
    rest = F.length("text") - F.col("position")
    hopeful = (F.col("edits") == 0) | (rest < 2) | (
        F.col("endings").bitwiseAND(_ending(F.col("text"), F.col("depth") + rest)) != 0)
    return reached.where(F.when(F.col("leaf").isNull(), hopeful).otherwise((F.col("edits") == 1) & (rest == 0))).drop(
        "depth", "endings")


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for any two of ``words`` (word, n) that are one edit apart; pairs may repeat."""
    filed = _filed(words)
    edges = stored(_edges(filed), "trie_edges")
    frontier = filed.where("half = length(text) div 2").select(
        "text", "back", F.col("half").cast("int").alias("position"),
        F.xxhash64("root", F.substring("text", F.lit(1), F.col("half").cast("int"))).alias("node"), F.lit(0).alias("edits"))
    found = []
    while not found or not frontier.isEmpty():
        states = stored(_advance(frontier, edges), "trie_frontier")
        found.append(states.where("leaf is not null"))
        frontier = states.where("leaf is null").drop("leaf", "leaf_n")

    def forwards(column: str) -> Column:
        return F.when(F.col("back"), F.reverse(column)).otherwise(F.col(column))

    return (reduce(DataFrame.union, found).where(F.levenshtein("text", "leaf", 1) == 1)
            .select(forwards("text").alias("word"), forwards("leaf").alias("near"), F.col("leaf_n").alias("near_n")))


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and the last word of its chain of forms, for chains of up to ``longest`` links."""
    roots = forms.select("word", F.col("form").alias("root"))
    reach = 1
    while reach < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reach *= 2
    return roots


def variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each of ``words`` (word, n) with the far more frequent neighbour it is a variant of, if any.

    ``form`` is the neighbour of largest count (ties: the first in code-point order) when it occurs at least
    ``dominance`` times as often; ``root`` is where following forms ends.
    """
    words = stored(words, "words")
    near = neighbours(words).groupBy("word").agg(
        F.size(F.collect_set("near")).cast("long").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top"))
    strong = -F.col("top.n") >= F.col("n") * dominance
    linked = stored(words.join(near, "word", "left").select(
        "word", F.when(strong, F.col("top.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, -F.col("top.n")).alias("form_n")), "word_forms")
    # Counts grow by ``dominance`` with each link, so the largest count bounds the length of a chain.
    most, longest = words.agg(F.max("n")).first()[0] or 0, 0
    while most >= dominance:
        most, longest = most // dominance, longest + 1
    roots = _roots(linked.where("form is not null"), longest)
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every frequent long word of the documents with its number of neighbours, its usual form and its root."""
    return variants(word_counts(table(spark, base, "documents")))
