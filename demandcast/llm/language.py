"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its frequent 4-grams. The filters share
their hash positions and lie side by side: slot *i* holds one bit for each
language. A lookup takes the slots of an n-gram and combines them with AND,
which gives all the languages that contain it at once. The bits are counted
for each language over the whole text, and the count expected from false
positives is taken off. The language with the most left wins.

A null text, an empty one and one without a letter are ``und`` with score 0.
Ties go to the language with more training rows. Repeated rows are treated
alike. Rows whose text or language is null are not learned from, and without
any learned language every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
GRAM = 4
SLOTS = 1 << 20
HASHES = 3
#: N-grams worked on at once, so that memory does not follow the length of a text.
SPAN = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and a space otherwise."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the 4-grams of letters and word breaks, in spans; none without a letter."""
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes) - GRAM + 1, SPAN):
        part = _letters()[codes[start : start + SPAN + GRAM - 1]].astype(np.uint64)
        n = len(part) - GRAM + 1
        hashed, seen = np.zeros(n, np.uint64), np.zeros(n, bool)
        for i in range(GRAM):
            hashed = hashed * np.uint64(0x110001) + part[i : i + n]
            seen |= part[i : i + n] != 32
        hashed = hashed[seen]
        if len(hashed):
            hashed ^= hashed >> np.uint64(29)
            hashed *= np.uint64(0xBF58476D1CE4E5B9)
            yield hashed ^ hashed >> np.uint64(32)


def _slots(hashed: np.ndarray) -> list[np.ndarray]:
    """The positions of each n-gram: separate groups of bits of its hash."""
    return [(hashed >> np.uint64(20 * i)) & np.uint64(SLOTS - 1) for i in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, most frequent first, and their masks: rows of one mask for each slot, a row for every 64 languages."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def build(cls, languages: list[str], known: dict[str, np.ndarray]) -> LanguageFilters:
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if np.iinfo(t).bits >= len(languages)), np.uint64)
        masks = np.zeros((-(-len(languages) // 64), SLOTS), kind)
        for i, language in enumerate(languages):
            for slots in _slots(known.get(language, np.zeros(0, np.uint64))):
                masks[i // 64, slots] |= kind(1 << i % 64)
        return cls(tuple(languages), masks)

    def _bits(self, masks: list[np.ndarray]) -> Iterator[np.ndarray]:
        """For each language in turn, its bit in these masks; not zero where it is set."""
        kind = self.masks.dtype.type
        return (masks[i // 64] & kind(1 << i % 64) for i in range(len(self.languages)))

    def false_positives(self) -> np.ndarray:
        return np.array([np.count_nonzero(bit) / SLOTS for bit in self._bits(list(self.masks))]) ** HASHES

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it accounts for."""
        hits, total = np.zeros(len(self.languages)), 0
        for hashed in grams(text or ""):
            first, *rest = _slots(hashed)
            found = []
            for masks in self.masks:
                both = masks[first]
                for slots in rest:
                    both = both & masks[slots]
                found.append(both)
            total += len(hashed)
            hits += [np.count_nonzero(bit) for bit in self._bits(found)]
        if not total or not len(hits):
            return UNDETERMINED, 0.0
        hits = (hits - total * chance) / (1 - chance)
        best = int(hits.argmax())
        return self.languages[best], float(np.clip(hits[best] / total, 0, 1))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for language, texts in rows.groupby("lang")["text"]:
            spans = [h for t in texts for h in grams(t)]
            found, n = np.unique(np.concatenate(spans or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"lang": language, "gram": found.view(np.int64), "n": n})


def fit(docs: DataFrame, key: str = "doc_id", rows_per_language: int = 3000, least_share: float = 2e-5) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang`` of ``docs``.

    About ``rows_per_language`` rows of each language are used, drawn by a
    hash of ``key``. An n-gram belongs to a language if it makes up at least
    ``least_share`` of its n-grams, so at most ``1 / least_share`` of them
    reach the driver for each language. There may be any number of languages.
    """
    docs = docs.select(key, "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return LanguageFilters.build([], {})
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], rows_per_language / r["count"])])
    drawn = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("lang", "text")
    counts = drawn.mapInPandas(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg((F.sum("n") * least_share).alias("least"))
    frequent = counts.join(F.broadcast(totals), "lang").where("n >= least").select("lang", "gram").toPandas()
    counts.unpersist()
    known = {lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in frequent.groupby("lang")["gram"]}
    return LanguageFilters.build([r["lang"] for r in sizes], known)


def identify(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text."""

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chance = filters.false_positives()
        for texts in batches:
            yield pd.DataFrame([filters.predict(t, chance) for t in texts], columns=["lang_pred", "score"], index=texts.index)

    # Not repeated by the optimizer where a filter and a projection both use the result.
    return identified.asNondeterministic()(text)
