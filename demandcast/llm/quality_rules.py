"""Quality rules run as a short-circuit cascade.

Each rule looks at one property of a text. Rules are tried on a bounded
sample first, which gives each one's cost and the share of documents that it
rejects. They are then run in the order of rejections per second, and a
document leaves the cascade at the first rule that it fails. The order
changes the time taken, never the verdict.

A null text has no words. Texts without words fail the word count. Repeated
rows get the same verdict, and an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_KEEP_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_SPACES = b" \t\n\v\f\r"
_TAILS = bytes(range(0x80, 0xC0))  # bytes that continue a code point in UTF-8


class Measures:
    """Counts of one UTF-8 text, each computed when a rule first asks for it."""

    def __init__(self, text: bytes | None) -> None:
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, _SPACES + _TAILS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text.translate(None, _KEEP_SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(1 for line in self.text.split(b"\n") if line.strip(_SPACES))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip(_SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by 3-word windows that occur twice or more in the text."""
        if self.n_words < 4:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, self.n_words)
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, windows, n = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        repeated = n[windows] > 1
        covered = np.zeros(self.n_words, bool)
        for shift in range(3):
            covered[shift : shift + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def n_capital_words(self) -> int:
        return sum(len(w) > 2 and w.isupper() for w in self.words)


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Callable[[Measures], bool]


#: The two rules that every corpus gets: enough words, and mostly new wording.
BASE_RULES = (
    Rule("enough_words", lambda m: m.n_words >= 50),
    Rule("new_wording", lambda m: 100 * m.n_repeat_words <= 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", lambda m: 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("few_symbols", lambda m: 10 * m.n_symbols <= m.n_words),
    Rule("new_lines", lambda m: 2 * m.n_dup_lines <= m.n_lines),
    Rule("few_capitals", lambda m: 10 * m.n_capital_words <= 3 * m.n_words),
)


def plan(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> list[Rule]:
    """Order the rules by what they do on about ``sample_rows`` rows of ``docs``."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    names = [r.name for r in rules]

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(not rule.passes(Measures(t)) for t in rows["text"])
                yield pd.DataFrame({"rule": [rule.name], "rejected": rejected, "s": time.perf_counter() - began})

    tried = (
        docs.select(F.col("text").cast("binary").alias("text"))
        .sample(share, seed=1)
        .mapInPandas(trial, "rule string, rejected bigint, s double")
        .groupBy("rule")
        .agg((F.sum("rejected") / (F.sum("s") + F.lit(1e-9))).alias("gain"))
        .collect()
    )
    gain = {r["rule"]: r["gain"] for r in tried}
    return [rules[names.index(n)] for n in sorted(names, key=lambda n: -gain.get(n, 0.0))]


def cascade(text: Column, rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """Struct of the named ``measures`` of each text and ``failed``, the first rule that it fails (null: none)."""
    columns = [*measures, "failed"]

    @F.pandas_udf(", ".join([*(f"{m} bigint" for m in measures), "failed string"]))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for m in map(Measures, texts):
                failed = next((r.name for r in rules if not r.passes(m)), None)
                rows.append((*(getattr(m, name) for name in measures), failed))
            yield pd.DataFrame(rows, columns=columns, index=texts.index)

    # Not repeated by the optimizer where a filter and a projection both use the result.
    return run.asNondeterministic()(text.cast("binary"))
