"""Token ids of a corpus, packed by frequency and stored in the order of the documents.

Ids are written in blocks. Each block numbers its ids by frequency, the most
frequent first, and packs the numbers into 1 to 4 bytes each. Their lengths
stand apart, in control bytes of four 2-bit codes, so a reader finds all the
places at once with a table lookup. A file is a Parquet table with a row for
each block, which holds the block's number table, control bytes and data.

A null text has no ids but the end id. Every row is stored, repeated ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm.work import saved

BLOCK_IDS = 1 << 21
#: Runs of characters between white space whose ids a task keeps.
KEPT_WORDS = 1_000_000
_MARKS = punctuation.encode()
_BLOCK = "part int, block int, before bigint, n_ids bigint, keys binary, sizes binary, ranked binary, control binary, data binary"
#: The four lengths, less one, that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of unsigned 32-bit numbers."""
    numbers = np.concatenate([numbers, np.zeros(-len(numbers) % 4, numbers.dtype)]).astype(np.uint32)
    codes = np.zeros(len(numbers), np.uint8)
    for limit in (8, 16, 24):
        codes += numbers >= 1 << limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    places = np.cumsum(codes + np.int64(1)) - codes - 1
    data = np.zeros(len(numbers) + int(codes.sum(dtype=np.int64)), np.uint8)
    data[places] = numbers & 255
    for more in range(1, int(codes.max(initial=0)) + 1):
        longer = codes >= more
        data[places[longer] + more] = numbers[longer] >> 8 * more & 255
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` numbers that were packed."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    places, found = np.cumsum(lengths) - lengths, np.frombuffer(data, np.uint8)
    numbers = found[places].astype(np.uint32)
    for more in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > more)
        numbers[longer] |= found[places[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return numbers


class _Words(dict):
    """Ids of runs of characters between white space, made with the tokenizers library when first looked up.

    New runs go through the library's normalizer, pre-tokenizer and model in
    turn, which takes less time than the whole tokenizer does for each.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.normalizer, self.splitter, self.model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)).encode() or rb"(?!)", re.I)
        self.bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        if self._pieces("x y\nx") != ["x", "y", "x"]:
            raise ValueError("the tokenizer must split texts at white space")
        #: Whether ASCII letters become small and are parted from marks after them, as the short way takes for granted.
        self.plain = self._pieces(ascii_letters) == [ascii_letters.lower()] and all(
            self._pieces(f"X{mark}") == ["x", *self._pieces(mark)] for mark in punctuation
        )

    def _pieces(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        if self.added.search(word):
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        elif self.plain and letters.isalpha():  # of bytes, only ASCII letters are
            ids = b"".join([self.bytes[t.id] for t in self.model.tokenize(letters.lower().decode())])
            if len(letters) < len(word):
                ids += self[word[len(letters) :]]
        else:
            ids = b"".join([self.bytes[t.id] for piece in self._pieces(word.decode()) for t in self.model.tokenize(piece)])
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text, as little-endian unsigned 32-bit numbers."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(2)
def _words(definition: str) -> _Words:
    return _Words(definition)


def _block(keys: list[int], texts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(texts), "<u4")
    n = np.bincount(ids)
    ranked = np.argsort(-n, kind="stable")[: np.count_nonzero(n)]
    number = np.zeros(len(n), np.uint32)
    number[ranked] = np.arange(len(ranked))
    control, data = pack(number[ids])
    sizes = np.array([len(t) // 4 for t in texts], "<u4")
    return {
        "n_ids": len(ids), "keys": np.array(keys, "<i8").tobytes(), "sizes": sizes.tobytes(),
        "ranked": ranked.astype("<u4").tobytes(), "control": control, "data": data,
    }


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Encode ``text`` of ``docs`` and write the ids to ``path``, in ascending order of ``key``.

    ``tokenizer`` is the text of a tokenizers library file. ``end_id`` is
    appended to every document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = _words(shared.value), TaskContext.get().partitionId()
        keys, texts, held, before, number = [], [], 0, 0, 0
        for rows in batches:
            for k, ids in zip(rows["key"], map(words.encode, rows["text"]), strict=True):
                keys.append(k)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield pd.DataFrame([{"part": part, "block": number, "before": before} | _block(keys, texts)])
                    keys, texts, held, before, number = [], [], 0, before + held, number + 1
        if keys:
            yield pd.DataFrame([{"part": part, "block": number, "before": before} | _block(keys, texts)])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("binary").alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(blocks, _BLOCK).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for block in rows.itertuples(index=False):
            numbers = unpack(block.control, block.data, block.n_ids)
            ids = np.frombuffer(block.ranked, "<u4")[numbers].tobytes()
            sizes = np.frombuffer(block.sizes, "<u4").astype(np.int64)
            ends = np.cumsum(sizes)
            yield pd.DataFrame(
                {
                    "key": np.frombuffer(block.keys, "<i8"),
                    "part": block.part,
                    "start": block.before + ends - sizes,
                    "n_tokens": sizes,
                    "ids": [ids[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)],
                }
            )


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of token files: ``key``, ``start`` (ids of all before), ``n_tokens`` and ``ids`` (little-endian, 4 bytes each)."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row for each task that wrote
    firsts = saved(sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first")))
    found = blocks.mapInPandas(_documents, "key bigint, part int, start bigint, n_tokens bigint, ids binary")
    return found.join(firsts, "part").select(
        F.col("key").alias(key), (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids"
    )
