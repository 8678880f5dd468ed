"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's 64-bit fingerprint is the majority, bit by bit, of the hashes of
its word shingles, repeats included. Two fingerprints are linked if few bits
differ. Sorted fingerprints are a binary trie: a node is a range of rows that
share their first bits. The self-join walks pairs of nodes downwards together,
adds up the bits in which they differ, and drops a pair as soon as there are
too many.

To share the work out, the bits are cut into blocks, two more than may differ.
Fingerprints within the distance agree in at least two blocks, so every
choice of two blocks makes small tries of the fingerprints that agree there.

A null text counts as empty. Texts without words get fingerprint zero and are
linked like any other. Equal texts share a fingerprint, and the join sees each
fingerprint once, however many copies there are. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.work import saved

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once, and pairs of trie nodes followed at once.
SPAN = 1 << 16
#: A trie with more fingerprints is dealt out to several tasks.
TRIE_ROWS = 20_000


def shingle_fingerprint(text: bytes | None, length: int) -> int:
    """Fingerprint of a UTF-8 text, by the majority of its shingle hashes, as a signed number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(length, len(words)) - 1 :]
    votes, view = np.zeros(BITS, np.int64), memoryview(joined)
    for i in range(0, len(last), SPAN):
        spans = zip(starts[i : i + SPAN].tolist(), last[i : i + SPAN].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(view[a:b], HASH_SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last)).view(">i8")[0])


def fingerprint(text: Column, length: int = 4) -> Column:
    """Fingerprint of each text over shingles of ``length`` words."""

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_fingerprint(t, length) for t in texts], index=texts.index, dtype="int64")

    return fingerprints(text.cast("binary"))


def _bits_before(values: np.ndarray, bit: int) -> np.ndarray:
    """For every row, how many rows before it have this bit set."""
    ones = (values >> np.uint64(bit)) & np.uint64(1)
    return np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])


def _join_into(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of all that they are linked with."""
    while True:
        least = np.minimum(labels[a], labels[b])
        if (labels[a] == least).all() and (labels[b] == least).all():
            return
        np.minimum.at(labels, labels[a], least)
        np.minimum.at(labels, labels[b], least)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def trie_self_join(values: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """For every row, the first row that links of at most ``most`` differing bits lead to within its group.

    ``values`` are distinct unsigned fingerprints in ascending order within
    each group; ``groups`` has the bounds of the groups.
    """
    labels = np.arange(len(values))
    # Bounds of the two nodes, and how many bits they differ in so far.
    roots = np.stack([groups[:-1], groups[1:], groups[:-1], groups[1:], np.zeros(len(groups) - 1, np.int64)])
    waiting = [(BITS - 1, roots[:, roots[1] - roots[0] > 1])]
    ranks: dict[int, np.ndarray] = {}
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > SPAN:
            waiting += [(bit, pairs[:, SPAN:]), (bit, pairs[:, :SPAN])]
            continue
        if bit < 0:
            _join_into(labels, pairs[0], pairs[2])
            continue
        # Nodes whose rows are all linked with each other already have nothing to add.
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])]) if bit % 8 == 0 else None
        if changes is not None:
            whole = (changes[pairs[1] - 1] == changes[pairs[0]]) & (changes[pairs[3] - 1] == changes[pairs[2]])
            pairs = pairs[:, ~(whole & (labels[pairs[0]] == labels[pairs[2]]))]
        if bit not in ranks:
            ranks[bit] = _bits_before(values, bit)
        before = ranks[bit]
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = a_end - (before[a_end] - before[a]), b_end - (before[b_end] - before[b])
        same = a == b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
            ],
            axis=1,
        )
        alone = (below[0] == below[2]) & (below[1] - below[0] < 2)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= most) & ~alone
        if keep.any():
            waiting.append((bit - 1, below[:, keep]))
    return labels


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _agreements(most: int) -> Column:
    """For every choice of two blocks, its number and the bits of the fingerprint in them."""
    edges = [round(i * BITS / (most + 2)) for i in range(most + 3)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    choices = enumerate(combinations(masks, 2))
    bits = [(i, F.col("fingerprint").bitwiseAND(F.lit(_signed(x | y)))) for i, (x, y) in choices]
    return F.array(*[F.struct(F.lit(i).cast("long").alias("choice"), agreed.alias("agreed")) for i, agreed in bits])


def _dealt(keyed: DataFrame) -> DataFrame:
    """``keyed`` with a ``part`` for each task that a trie is shared out to.

    Rows of a large trie fall into pieces, and there is a part for every two
    pieces, so that any two rows still meet.
    """
    trie = ["choice", "agreed"]
    large = saved(keyed.groupBy(*trie).count().where(F.col("count") > TRIE_ROWS))
    pieces = F.coalesce(F.ceil(F.col("count") / TRIE_ROWS), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1), lambda i: F.least(own, i) * F.col("pieces") + F.greatest(own, i))
    return keyed.join(large, trie, "left").withColumn("pieces", pieces).select(*keyed.columns, F.explode(parts).alias("part"))


def _links_in_tries(most: int):
    """Links of every trie in a partition sorted by trie and fingerprint."""
    names = ["choice", "agreed", "part"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for rows in chain(batches, [None]):
            held = held if rows is None else pd.concat([held, rows], ignore_index=True) if len(held) else rows
            if not len(held):
                continue
            keys = held[names].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
            done = len(held) if rows is None else starts[-1]  # the last trie may go on in the next batch
            if done:
                # Rows are in signed order, which is the unsigned order of the values with the first bit flipped.
                values = held["fingerprint"].to_numpy()[:done].view(np.uint64) ^ np.uint64(1 << (BITS - 1))
                first = trie_self_join(values, np.append(starts[starts < done], done), most)
                linked = np.flatnonzero(first != np.arange(done))
                node = held["node"].to_numpy()
                yield pd.DataFrame({"a": node[linked], "b": node[first[linked]]})
            held = held.iloc[done:].reset_index(drop=True)

    return links


def near_duplicates(docs: DataFrame, key: str = "doc_id", length: int = 4, most: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``length`` is the words in a shingle and ``most`` the number of bits in
    which linked fingerprints may differ. ``component_id`` is the smallest key
    that can be reached over links.
    """
    prints = saved(docs.select(F.col(key).cast("long").alias("key"), fingerprint(F.col("text"), length).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("node")))
    keyed = distinct.select("fingerprint", "node", F.explode(_agreements(most)).alias("trie")).select("fingerprint", "node", "trie.*")
    tries = ["choice", "agreed", "part"]
    sorted_tries = _dealt(keyed).repartition(*tries).sortWithinPartitions(*tries, "fingerprint")
    links = sorted_tries.mapInPandas(_links_in_tries(most), "a bigint, b bigint")
    classes = distinct.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(classes, "fingerprint").select(F.col("key").alias(key), hexadecimal.alias("fingerprint"), "component_id")
