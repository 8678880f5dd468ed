"""Mixing sources to target weights with Pareto order sampling.

Sizes are words. Every source gets a target number of words by its weight,
and no source gets more than ``most`` times its own size: what it can't use is
shared again among the others by weight. Within a source, longer documents
are preferred. Each document has an expected number of copies, at most
``most``, chosen so that the expected words of the source meet its target.

The whole part of that number is taken for certain. The fraction is the
chance *p* of one copy more. A document's rank is its random odds
``u / (1 - u)`` divided by its inclusion odds ``p / (1 - p)``, where *u* comes
from a hash of its key, and the lowest ranks are taken until the source's
target is met as closely as whole documents allow.

A null text has size 0, and such documents are taken 0 words. A null source
is a source of its own, last in order. Rows with an equal key have an equal
rank and are taken or left together. Reruns give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.work import saved

#: The cut among a source's ranks is found digit by digit: 4 digits of 12 bits each.
DIGIT_BITS, DIGITS = 12, 4
RANK_BITS = DIGIT_BITS * DIGITS


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_to_caps(parts: DataFrame, group: Sequence[str], total: str, weight: str, cap: str, name: str) -> DataFrame:
    """Share ``total`` by ``weight`` among the rows of each group, none above its ``cap``.

    Rows reach their caps in the order of cap for weight. A row is full if an
    even share of what the rows before it leave is at least its cap. The rest
    is shared by weight among the rows that aren't full.
    """
    own = sorted(set(parts.columns) - set(group))
    order = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), *own)
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full, everyone = F.col("_full"), Window.partitionBy(*group)
    left = F.col(total) - F.coalesce(F.sum(F.when(full, F.col(cap))).over(everyone), F.lit(0.0))
    level = left / F.sum(F.when(~full, F.col(weight))).over(everyone)
    return (
        parts.withColumn("_full", F.col(cap) / F.col(weight) * later <= F.col(total) - before)
        .withColumn(name, F.when(full, F.col(cap)).otherwise(level * F.col(weight)))
        .drop("_full")
    )


def source_targets(cells: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words and target of each source; the weights go round the sources in code-point order, null last."""
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    sources = (
        cells.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
    )
    return fill_to_caps(sources, [], "_total", "_weight", "_cap", "target").select("source", "source_size", "target")


def _expected_copies(cells: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Expected copies of a document by source and length class; a class weighs one more than the one below."""
    parts = (
        cells.where("size > 0")
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_weight", F.col("size") * (F.col("length_class") + 8.0))
        .withColumn("_cap", F.col("size") * F.lit(float(most)))
    )
    filled = fill_to_caps(parts, ["source"], "target", "_weight", "_cap", "_words")
    return filled.select("source", "length_class", (F.col("_words") / F.col("size")).alias("expected"))


def _rank(key: str, seed: int) -> Column:
    """Random odds over inclusion odds, mapped in order to whole numbers of ``RANK_BITS`` bits."""
    random = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.col("expected") - F.floor("expected")
    odds = random / (1 - random) * (1 - chance) / chance
    return F.when(chance > 0, F.floor(odds / (1 + odds) * F.lit(float((1 << RANK_BITS) - 1))))


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """By source: the rank at which the wanted words are passed, and the words of lower ranks and of that one.

    Every step adds up words by the next digit of the rank, among the rows
    that share the digits found so far. No source is sorted or gathered.
    """
    cut = wanted.select(F.col("source").alias("_source"), "wanted", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("below"))
    for digit in range(1, DIGITS + 1):
        rest = RANK_BITS - DIGIT_BITS * digit
        sums = (
            ranked.join(cut, F.col("source").eqNullSafe(F.col("_source")))
            .where(F.shiftright("rank", rest + DIGIT_BITS) == F.col("cut"))
            .groupBy("_source", "wanted", "below", F.shiftright("rank", rest).alias("cut"))
            .agg(F.sum("size").alias("words"))
        )
        lower = F.sum("words").over(Window.partitionBy("_source").orderBy("cut")) - F.col("words") + F.col("below")
        cut = saved(
            sums.withColumn("below", lower)
            .where((F.col("below") <= F.col("wanted")) & (F.col("wanted") < F.col("below") + F.col("words")))
            .select("_source", "wanted", "cut", "below", "words")
        )
    return cut


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    key: str = "doc_id",
    seed: int = 11,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted).

    ``docs`` has ``key``, ``source`` and ``text``; columns of ``docs`` with the
    names of new ones are replaced. ``share`` is the size of the mix for the
    size of all documents. Only sizes and ranks are written or shuffled, and
    texts stay where they are read.
    """
    length_class = F.floor(F.log2(F.col("size") + 1)).cast("int")
    sizes = saved(docs.select(key, "source", word_count(F.col("text")).alias("size"))).withColumn("length_class", length_class)
    cells = saved(sizes.groupBy("source", "length_class").agg(F.sum("size").alias("size")))
    targets = saved(source_targets(cells, weights, share, most))
    expected = saved(_expected_copies(cells, targets, most))

    def planned(rows: DataFrame) -> DataFrame:
        cell = expected.select(F.col("source").alias("_source"), F.col("length_class").alias("_class"), "expected")
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("length_class") == F.col("_class"))
        return rows.join(cell, same, "left").drop("_source", "_class").withColumn("rank", _rank(key, seed))

    ranked = saved(planned(sizes))
    certain = ranked.groupBy("source").agg(F.sum(F.floor("expected") * F.col("size")).alias("certain"))
    wanted = targets.join(certain.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    wanted = saved(wanted.select("source", (F.col("target") - F.coalesce("certain", F.lit(0))).alias("wanted")))
    cuts = _cuts(ranked.where("rank IS NOT NULL AND size > 0").select("source", "rank", "size"), wanted)

    # A source without a cut needs all the copies that its fractions offer.
    nearer = F.col("_below") + F.col("_words") - F.col("_wanted") <= F.col("_wanted") - F.col("_below")
    one_more = F.col("_cut").isNull() | (F.col("rank") < F.col("_cut")) | ((F.col("rank") == F.col("_cut")) & nearer)
    by_source = targets.withColumnRenamed("source", "_source").join(
        cuts.select(F.col("_source").alias("_cut_source"), *[F.col(c).alias(f"_{c}") for c in ("cut", "below", "words", "wanted")]),
        F.col("_source").eqNullSafe(F.col("_cut_source")),
        "left",
    )
    by_source = saved(by_source.drop("_cut_source"))
    new = ["size", "source_size", "target", "copies", "taken"]
    own = [c for c in docs.columns if c not in new]
    rows = docs.select(*own).withColumn("size", word_count(F.col("text"))).withColumn("length_class", length_class)
    copies = F.floor("expected") + F.when(F.col("rank").isNotNull() & one_more, 1).otherwise(0)
    return (
        planned(rows)
        .join(by_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*own, *new)
    )
