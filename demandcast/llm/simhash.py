"""Document fingerprints that stay close when texts are alike (SimHash).

The terms of a text are its pairs of neighbouring words. Every term's hash
votes on each bit of the fingerprint: for it with the term's weight where the
hash has a 1, and against it where it has a 0. The weight grows with the
logarithm of how often the term occurs. Equal texts have equal fingerprints,
and the share of equal bits estimates how alike two texts are.

A null text counts as empty. Texts without words have fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
DIGITS = BITS // 4
#: Terms that vote at once, so that memory does not follow the length of a text.
SPAN = 1 << 16


def _mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    hashes = (hashes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(29)


def text_fingerprint(text: bytes | None) -> str:
    """Fingerprint of a UTF-8 text as hexadecimal digits."""
    words = (text or b"").split()
    terms = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if len(terms) > 1:
        terms = terms[:-1] * np.uint64(0x9E3779B97F4A7C15) + terms[1:]
    terms.sort()
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])[: len(terms)])
    weights = 1 + np.log(np.diff(starts, append=len(terms)), dtype=np.float32)
    votes = np.zeros(BITS)
    for i in range(0, len(starts), SPAN):
        part = terms[starts[i : i + SPAN]]
        hashes = np.stack([_mixed(part, seed) for seed in range(1, BITS // 64 + 1)], axis=1)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1).astype(np.float32)
        votes += weights[i : i + SPAN] @ bits
    return np.packbits(2 * votes > weights.sum(dtype=np.float64)).tobytes().hex()


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text."""

    @F.pandas_udf("string")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t) for t in texts], index=texts.index, dtype=object)

    return fingerprints(text.cast("binary"))


def _blocks(prints: Column, n: int) -> list[Column]:
    """The fingerprint cut into ``n`` numbers of at most 60 bits."""
    edges = [round(i * DIGITS / n) for i in range(n + 1)]
    return [F.conv(F.substring(prints, a + 1, b - a), 16, 10).cast("long") for a, b in zip(edges, edges[1:], strict=False)]


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    pairs = zip(_blocks(a, 4), _blocks(b, 4), strict=True)
    first, *rest = [F.bit_count(x.bitwiseXOR(y)) for x, y in pairs]
    return sum(rest, first).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - distance(a, b) / BITS


def _halves(prints: Column) -> list[Column]:
    """The fingerprint as two signed 64-bit numbers."""
    quarters = [F.conv(F.substring(prints, i * DIGITS // 4 + 1, DIGITS // 4), 16, 10).cast("long") for i in range(4)]
    return [F.shiftleft(a, 32).bitwiseOR(b) for a, b in zip(quarters[::2], quarters[1::2], strict=True)]


def _masks(blocks: int) -> list[tuple[int, int]]:
    """For every block, the bits that it has in both halves, as signed numbers."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    whole = [(1 << BITS - a) - (1 << BITS - b) for a, b in zip(edges, edges[1:], strict=False)]
    return [tuple(int.from_bytes(m.to_bytes(16, "big")[i : i + 8], "big", signed=True) for i in (0, 8)) for m in whole]


def within_radius(searched: DataFrame, prints: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """Pairs of a ``searched`` fingerprint and one of ``prints`` that differ in at most ``radius`` bits.

    Both tables have distinct values of ``fingerprint``. If at most ``radius``
    of the ``blocks`` differ, the others are equal, so there is a table for
    every choice of the blocks that are left, keyed by their bits. More blocks
    make more tables with longer keys. A pair is returned once, from the first
    table in which its keys agree.

    With one word replaced, nine of ten texts of 200 words or more stay within
    6 bits.
    """
    if not radius < blocks <= DIGITS:
        raise ValueError("there must be more blocks than differing bits")
    masks, choices = _masks(blocks), list(combinations(range(blocks), blocks - radius))
    kept = [tuple(sum(masks[b][half] for b in choice) for half in (0, 1)) for choice in choices]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        high, low = _halves(F.col("fingerprint"))
        cut = rows.select(high.alias(f"{name}_high"), low.alias(f"{name}_low"))
        parts = [[F.col(f"{name}_{half}").bitwiseAND(F.lit(m)) for half, m in zip(("high", "low"), k, strict=True)] for k in kept]
        keys = F.array(*[F.xxhash64(F.lit(i), *part) for i, part in enumerate(parts)])
        return cut.select("*", F.posexplode(keys).alias("table", "key"))

    # Spark sizes a table before its rows are repeated for every choice, so it would send one that is too large to all tasks.
    a, b = tables(searched, "a").hint("merge").alias("a"), tables(prints, "b").alias("b")
    high, low = F.col("a_high").bitwiseXOR(F.col("b_high")), F.col("a_low").bitwiseXOR(F.col("b_low"))
    near = F.bit_count(high) + F.bit_count(low) <= radius
    agree = [(high.bitwiseAND(F.lit(h)) == 0) & (low.bitwiseAND(F.lit(m)) == 0) for h, m in kept]
    first = F.coalesce(*[F.when(same, i) for i, same in enumerate(agree)])
    found = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.table") == F.col("b.table")) & near & (first == F.col("a.table")))
    digits = [F.lower(F.concat(*[F.lpad(F.hex(f"{name}_{half}"), 16, "0") for half in ("high", "low")])) for name in "ab"]
    return found.select(digits[0].alias("searched"), digits[1].alias("fingerprint"))
