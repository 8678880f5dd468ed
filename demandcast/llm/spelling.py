"""Spelling variants: words that differ by one letter, and the common form of each.

Near words are found with tries of the words' letters, kept as a distributed
table of edges. States of a word, the letters read of it, a trie node and the
edits made so far go down the tries level by level: each level is one join
with the edges. A state may leave its word's own path once, by a replaced or
an inserted letter. States that reach the end of both words after one edit
are neighbours.

Two words with one edit between them share at least half their letters at the
start or at the end. So every word walks two tries, of the words as they are
and of the words reversed, and starts in each at the node of its first half.
There is a trie for each word length, so a walk meets only words that are as
long as its own word or one letter longer. Both keep the tries narrow where
the walks branch.

Null words take no part, and repeated rows count as occurrences. An empty
table gives an empty result. Columns other than ``word`` are ignored.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.work import saved

LETTERS = "[A-Za-zÀ-ÿ]"
#: Longer words, which are rare, are compared whole with the words that share their half.
LONGEST = 40


def letter_runs(text: Column, least: int = 1) -> Column:
    """The maximal runs of at least ``least`` Latin letters in a text."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _node(size: Column, depth: Column) -> Column:
    """Id of the trie node that the first ``depth`` letters lead to, among words of ``size`` letters."""
    return F.xxhash64("side", size, F.substring("text", F.lit(1), depth))


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word as it is (side 0) and reversed (side 1)."""
    ways = F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text")
    return words.select("n", ways).withColumn("size", F.length("text"))


def _half(size: Column) -> Column:
    """Letters that lead to the first level of a trie for words of ``size`` letters."""
    return F.floor((size - F.col("side")) / 2).cast("int")


def _edges(words: DataFrame) -> DataFrame:
    """The tries below the first half of the words: ``node``, ``letter``, ``child`` and the words ``below`` the child."""
    size = F.col("size")
    steps = words.select("*", _half(size).alias("half"), F.explode(F.sequence(_half(size), size - 1)).alias("depth"))
    depth = F.col("depth")
    edges = steps.select(
        (depth - F.col("half")).alias("level"),
        _node(size, depth).alias("node"),
        F.substring("text", depth + 1, F.lit(1)).alias("letter"),
        _node(size, depth + 1).alias("child"),
    )
    return edges.groupBy("level", "node", "letter", "child").agg(F.count("*").alias("below"))


def _starts(words: DataFrame) -> DataFrame:
    """The first states of each word: in the trie of its own length and in that of words one letter ``longer``."""
    longer = words.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
    size = F.col("size") + F.col("longer")
    return longer.select(
        "text", "side", "n", "longer", _half(size).alias("position"), _node(size, _half(size)).alias("node"), F.lit(0).alias("edits")
    )


def _next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one level further down.

    A letter that differs from the word's own is an edit: it is inserted if
    the word looked for is longer, and else it replaces the word's letter.
    Replacements go to larger letters only, as each pair is also found from
    its other word. A state without an edit stops where its own word is the
    only one left.
    """
    own = F.substring("text", F.col("position") + 1, F.lit(1))
    same, longer = F.col("letter") == own, F.col("longer") == 1
    goes_on = F.when(same, (F.col("edits") == 1) | longer | (F.col("below") > 1)).otherwise(
        (F.col("edits") == 0) & (longer | (F.col("letter") > own))
    )
    return (
        states.join(edges, "node")
        .where(goes_on)
        .select(
            "text",
            "side",
            "n",
            "longer",
            F.when(same | ~longer, F.col("position") + 1).otherwise(F.col("position")).alias("position"),
            F.col("child").alias("node"),
            F.when(same, F.col("edits")).otherwise(1).alias("edits"),
        )
    )


def _word() -> Column:
    return F.when(F.col("side") == 1, F.reverse("text")).otherwise(F.col("text"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct values of ``word``, and ``n``. The result has
    ``word``, ``n``, ``near`` and ``near_n``.
    """
    both = _both_ways(words)
    short = both.where(F.col("size") <= LONGEST)
    edges = saved(_edges(short).sortWithinPartitions("level"))
    last = edges.agg(F.max("level")).first()[0]
    at_end = (F.col("edits") == 1) & (F.col("position") == F.length("text"))
    states, ended = _starts(short), []
    for level in range(0 if last is None else last + 1):
        states = saved(_next_states(states, edges.where(F.col("level") == level).drop("level")))
        ended.append(states.where(at_end))
        states = states.where(~at_end)

    long = _starts(both.where(F.col("size") >= LONGEST))
    ends = short.select(_node(F.col("size"), F.col("size")).alias("node"), _word().alias("near"), F.col("n").alias("near_n"))
    halves = long.where("longer = 0").select("node", _word().alias("near"), F.col("n").alias("near_n"))
    found = [table.select("node", _word().alias("word"), "n") for table in (*ended, long)]
    pairs = found[-1].join(halves, "node")
    if ended:
        pairs = pairs.unionByName(reduce(DataFrame.unionByName, found[:-1]).join(ends, "node"))
    # Nodes are hashes, so the pairs are compared once more.
    pairs = saved(pairs.where(F.levenshtein("word", "near", 1) == 1).drop("node").distinct())
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    Each round doubles the steps taken. Forms are many times as frequent as
    their words, so there are few steps.
    """
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if moved.where("further IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")


def group_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """The usual form of every word that is long and frequent enough.

    ``occurrences`` has a row with ``word`` for each occurrence. A word's
    ``form`` is its most frequent near word (of equal ones, the first in code
    point order), if that occurs at least ``times`` as often; ``root`` is
    where the forms lead in the end, or the word itself. ``n``, ``n_near``
    and ``form_n`` count occurrences, near words and the form's occurrences.
    """
    long = occurrences.where(F.length("word") >= least_length)
    words = saved(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    near = saved(
        near.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n"))
    )
    roots = _last_forms(near.where("form IS NOT NULL"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
