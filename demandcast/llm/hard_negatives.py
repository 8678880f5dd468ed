"""Hard negatives for training embeddings: rows of another label that score almost as high as a true match.

A search asks, for each anchor, for the rows with the largest inner product
among those of its own or of other labels. Anchors are clustered by
direction. No row can score higher with any member of a cluster than its
length and its angle to the cluster's centre, less the cluster's radius,
allow. So the rows are sorted by that bound once for each cluster, and every
member walks down the shared list until the bound of what is left is below
all that it still needs. Its result is then certain.

Groups of anchors and slices of rows have a bounded size or number. Every
group meets every slice in a task of its own, and the best rows of each slice
are ranked again by Spark.

Components are rounded down to whole multiples of ``1 / levels``, so scores
are integers and ties are exact; the smaller id comes first. Rows with a null
id or label, a null vector, or a null or non-finite component take no part.
Shorter vectors are filled up with zeros. Of rows that share an id, the one
with the smallest label and vector counts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.work import saved

#: Searches that meet a slice of the rows in one task, and how many of them share a list on average.
GROUP = 1 << 15
CLUSTER = 128
#: Rows in a slice, if there are enough slices for that to matter, and most slices.
SLICE = 1 << 12
MOST_SLICES = 256
#: Rows of a list that are scored at once.
STEP = 512
_KEYS = ["anchor_id", "positive_id"]
_FOUND = "anchor_id bigint, positive_id bigint, found_id bigint, score bigint"


def _clusters(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Centres of directions, and the rows nearest to each."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)[:, None]
    centres = unit[:: max(1, CLUSTER)]
    for _ in range(5):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        lengths = np.linalg.norm(sums, axis=1)[:, None]
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-12), centres)
    nearest = (unit @ centres.T).argmax(1)
    return centres, [np.flatnonzero(nearest == c) for c in range(len(centres))]


def _angles(vectors: np.ndarray, centre: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-12), -1, 1))


class Searches:
    """Searches for the ``k`` best rows, each with its vector, label and range of scores."""

    def __init__(self, asked: pd.DataFrame, k: int, same_label: bool) -> None:
        self.k, self.same_label = k, same_label
        self.ids, self.labels = asked["anchor_id"].to_numpy(), asked["label"].to_numpy()
        self.vectors = np.stack(asked["vector"].to_numpy())
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        #: Least score that a search still needs; it rises with what is found.
        self.need, self.most = asked["low"].to_numpy(dtype=float), asked["high"].to_numpy(dtype=float)
        self.centres, self.members = _clusters(self.vectors)
        self.best = np.zeros((3, 0), np.int64)  # search, score, row id

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every search walk its cluster's list of these rows."""
        lengths = np.linalg.norm(vectors, axis=1)
        for centre, members in zip(self.centres, self.members, strict=True):
            if not len(members):
                continue
            radius = _angles(self.vectors[members], centre, self.lengths[members]).max()
            bounds = lengths * np.cos(np.maximum(_angles(vectors, centre, lengths) - radius - 1e-6, 0))
            order = np.argsort(-bounds)
            for i in range(0, len(order), STEP):
                rows = order[i : i + STEP]
                members = members[self.lengths[members] * bounds[rows[0]] + 1e-3 >= self.need[members]]
                if not len(members):
                    break
                for part in np.array_split(members, len(members) // (4 * STEP) + 1):
                    self._score(part, ids[rows], labels[rows], vectors[rows])

    def _score(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[members] @ vectors.T
        fits = (labels == self.labels[members, None]) == self.same_label
        fits &= (scores >= self.need[members, None]) & (scores <= self.most[members, None]) & (ids != self.ids[members, None])
        search, row = np.nonzero(fits)
        if not len(search):
            return
        found = np.stack([members[search], scores[search, row].astype(np.int64), ids[row]])
        found = np.concatenate([self.best, found], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.flatnonzero(np.diff(found[0], prepend=-1))
        place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
        self.best = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.need[last[0]] = last[1]


def _search_slices(k: int, same_label: bool):
    """Best rows of each slice for each group of searches; the searches of a group come before its rows."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for rows in batches:
            yield from rows.groupby(["group", "slice", "is_row"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, parts in groupby(pieces(batches), key=lambda part: part[0][:2]):
            asked, searches = [], None
            for (*_, is_row), rows in parts:
                if not is_row:
                    asked.append(rows)
                    continue
                if not asked:
                    continue
                searches = searches or Searches(pd.concat(asked, ignore_index=True), k, same_label)
                searches.walk(rows["anchor_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            if searches:
                names = pd.concat(asked, ignore_index=True)[_KEYS].to_numpy()[searches.best[0]]
                yield pd.DataFrame({"anchor_id": names[:, 0], "positive_id": names[:, 1], "found_id": searches.best[2], "score": searches.best[1]})

    return search


def best_rows(asked: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` rows with the highest scores for every search, and their ``rank`` from 1.

    ``asked`` has ``anchor_id``, ``positive_id``, ``label``, ``vector`` and
    the range of scores, ``low`` to ``high``; ``rows`` has ``id``, ``label``
    and ``vector``. A row isn't found for itself.
    """
    groups = asked.count() // GROUP + 1
    slices = min(MOST_SLICES, rows.count() // SLICE + 1)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    columns = [*_KEYS, "label", "vector", "low", "high"]
    left = asked.select(*columns, F.pmod(F.xxhash64(*_KEYS), F.lit(groups)).cast("int").alias("group"), every(slices).alias("slice"))
    own_slice = F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")
    ids, no_range = [F.col("id").alias(k) for k in _KEYS], [F.lit(0.0).alias(k) for k in ("low", "high")]
    right = rows.select(*ids, "label", "vector", *no_range, every(groups).alias("group"), own_slice.alias("slice"))
    both = left.withColumn("is_row", F.lit(0)).unionByName(right.withColumn("is_row", F.lit(1)))
    met = both.repartition(groups * slices, "group", "slice").sortWithinPartitions("group", "slice", "is_row")
    found = met.mapInPandas(_search_slices(k, same_label), _FOUND)
    order = Window.partitionBy(*_KEYS).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(table: DataFrame, levels: int) -> DataFrame:
    """``id``, ``label`` and whole-numbered ``vector`` of the rows that take part."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = F.transform("vector", lambda x: F.floor(levels * x.cast("double")).cast("double"))
    return saved(rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")))


def hard_negatives(
    table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, levels: int = 256
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the best ``positives`` of every anchor.

    ``table`` has ``id``, ``label`` and ``vector``; ``anchors`` says which
    rows are anchors. An anchor's positives are the rows of its label with
    the highest scores. The negatives of a positive are the highest-scoring
    rows of other labels whose scores are at least ``low`` and at most
    ``high`` per cent of the positive's.
    """
    rows = _usable(table, levels)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    anchor = rows.where(anchors).select(F.col("id").alias("anchor_id"), "label", "vector")
    any_score = [F.lit(float(f"{sign}inf")).alias(name) for sign, name in (("-", "low"), ("", "high"))]
    found = best_rows(anchor.select("*", F.col("anchor_id").alias("positive_id"), *any_score), rows, positives, True)
    positive = saved(found.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    score = F.col("positive_score")
    in_range = positive.select("*", F.ceil(score * low / 100).cast("double").alias("low"), F.floor(score * high / 100).cast("double").alias("high"))
    asked = in_range.where("low <= high").join(anchor, "anchor_id")
    found = best_rows(asked, rows, negatives, False).join(positive, _KEYS)
    return found.select(*_KEYS, "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
