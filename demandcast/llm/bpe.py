"""Byte-pair encoding by backtracking over the longest tokens, and decoding.

The encoder takes a tokenizer definition (JSON) with a BPE model that marks
word ends. An Aho-Corasick automaton finds the vocabulary's tokens in a word.
From the start of the word, the longest token is taken that is compatible
with the token before it, and the search steps back if a place can't be left.
Two tokens are compatible if merging their joined text in the order of the
merge list gives just these two. Every place is left or given up once, so the
time is linear in the word's length, and the result is that of the merges.

Words repeat, so the ids of recent ones are kept. The decoder looks up tokens
in one string of all token texts by an offset table.

A null text counts as empty and has no ids. Long texts are encoded whole, and
repeated rows alike.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a task keeps, and pairs of tokens whose compatibility it keeps.
KEPT_WORDS = 400_000
KEPT_PAIRS = 250_000
#: Added to the code of a word's last character, so that it differs from the same one inside a word.
WORD_END = 1 << 16


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class Encoder:
    """Ids of texts, as little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str) -> None:
        told = json.loads(definition)
        model, suffix = told["model"], told["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix:
            raise ValueError("a BPE model that marks word ends is needed")
        self.normalizer = Tokenizer.from_str(definition).normalizer
        vocab = model["vocab"]
        split = next(x for x in told["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.specials = regex.compile("|".join(f"({regex.escape(x)})" for x in self.special) or r"(?!)")
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(byte_letters())})

        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = {a + b: i for i, (a, b) in enumerate(merges)}
        # Own numbers, in the order in which the tokens come about: single characters, then merges.
        names = [*(t for t in vocab if t not in made), *(a + b for a, b in merges)]
        number = {t: i for i, t in enumerate(names)}
        self.ids = np.array([vocab[t] for t in names], "<u4")
        self.singles = len(names) - len(merges)
        self.parts = [None] * self.singles + [(number[a], number[b]) for a, b in merges]
        if len(made) < len(merges) or any(p and max(p) >= i for i, p in enumerate(self.parts)):
            raise ValueError("each token must come from one merge of earlier tokens")
        self.merged = {p: i for i, p in enumerate(self.parts) if p}
        self.found = ahocorasick.Automaton()
        for token, i in number.items():
            inner = token.removesuffix(suffix)
            if inner != token:
                inner = inner[:-1] + chr(ord(inner[-1]) + WORD_END)
            self.found.add_word(inner, (len(inner), i))
        self.found.make_automaton()
        self.fit: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.known: dict[bytes, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave these neighbours as they are.

        Takes the merges back, the latest first, and looks whether the tokens
        then at the border would have been merged before they were used up.
        """
        never = len(self.parts)
        x, y, x_used, y_used = left, right, never, never
        while True:
            across = self.merged.get((x, y), never)
            # Of equal merges the one further left comes first.
            if across < x_used and across <= y_used and across < never:
                return False
            if x < self.singles and y < self.singles:
                return True
            if x > y:
                x, x_used = self.parts[x][1], x
            else:
                y, y_used = self.parts[y][0], y

    def word(self, word: str) -> list[int]:
        """Own numbers of the tokens of one word, given as byte letters."""
        size = len(word)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (length, token) in self.found.iter(word[:-1] + chr(ord(word[-1]) + WORD_END)):
            starting[last + 1 - length].append((last + 1, token))
        open_, tokens, places, last, place = [True] * (size + 1), [], [], -1, 0
        fit = self.fit
        while place < size:
            choices = starting[place]  # the longest is the last
            while choices:
                end, token = choices.pop()
                if not open_[end]:
                    continue
                fits = last < 0 or fit.get(pair := last << 32 | token)
                if fits is None:
                    if len(fit) >= KEPT_PAIRS:
                        fit.clear()
                    fits = fit[pair] = self.compatible(last, token)
                if fits:
                    tokens.append(token)
                    places.append(place)
                    last, place = token, end
                    break
            else:  # no token leads on from here
                open_[place] = False
                tokens.pop()
                place, last = places.pop(), tokens[-1] if tokens else -1
        return tokens

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        # ASCII needs no other normalisation than small letters.
        text = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        ids = []
        for word in self.pattern.findall(text):
            known = self.words.get(word)
            if known is None:
                shown = word
                if not (word.isascii() and word.isprintable()):
                    shown = word.encode("utf-8").decode("latin-1").translate(self.letters)
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                known = self.words[word] = self.ids[self.word(shown)].tobytes()
            ids.append(known)
        return b"".join(ids)

    def _chunk(self, chunk: bytes) -> bytes:
        """Ids of a run of characters other than ASCII white space."""
        text = chunk.decode("utf-8")
        if not self.specials.search(text):
            return self._plain(text)
        out, done = [], 0
        for match in self.specials.finditer(text):
            out += [self._plain(text[done : match.start()]), self.special[match[0]].to_bytes(4, "little")]
            done = match.end()
        return b"".join([*out, self._plain(text[done:])])

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text."""
        chunks, known = (text or b"").split(), self.known
        new = set(chunks).difference(known)
        if len(known) + len(new) > KEPT_WORDS:
            known.clear()
            new = set(chunks)
        for chunk in new:
            known[chunk] = self._chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))


class Decoder:
    """Texts of ids: their tokens, separated by spaces."""

    def __init__(self, definition: str) -> None:
        told = json.loads(definition)
        if told["decoder"]:
            raise ValueError("only tokenizers that join tokens by spaces are supported")
        tokens = {i: t for t, i in told["model"]["vocab"].items()} | {x["id"]: x["content"] for x in told["added_tokens"]}
        texts = [tokens.get(i, "").encode() + b" " for i in range(max(tokens) + 1)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of ids given as little-endian unsigned 32-bit numbers."""
        numbers = np.frombuffer(ids, "<u4")
        starts, lengths = self.offsets[numbers], self.offsets[numbers + 1] - self.offsets[numbers]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.text[places].tobytes()[:-1]


@lru_cache(2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(2)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def definition(path: str) -> str:
    """A tokenizer file's text. The driver reads it, so tasks need no path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Ids of each text, as little-endian unsigned 32-bit numbers; ``tokenizer`` is a definition."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) for t in texts], index=texts.index, dtype=object)

    return encoded(text.cast("binary"))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``, passed on a few rows at a time, so that a task holds few ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for rows in batches:
            for start in range(0, len(rows), 256):
                part = rows.iloc[start : start + 256]
                yield part[kept].assign(ids=[encoder.encode(t) for t in part["text"]])

    rows = docs.select(*kept, F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(encoded, rows.drop("text").withColumn("ids", F.lit(b"")).schema)


def decode(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """UTF-8 text, as bytes, of each row's ids."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(shared.value)
        for rows in batches:
            yield pd.Series([decoder.decode(r) for r in rows], index=rows.index, dtype=object)

    return decoded(ids)


def round_trip(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Struct of each text's ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, the digest of what its ids decode to.

    Ids and decoded texts stay in the task that makes them.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(shared.value), _decoder(shared.value)
        for texts in batches:
            rows = []
            for ids in map(encoder.encode, texts):
                decoded = decoder.decode(ids)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=texts.index)

    return digests(text.cast("binary"))
