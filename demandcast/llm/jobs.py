"""Corpus jobs: each takes a session and the folder that holds the corpus tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import (
    bpe,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    url_rules,
)
from demandcast.llm.work import saved
from demandcast.session import work_dir


#: Verdicts on the hosts and paths that are known.
LISTED_URLS = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = documents(spark, folder)
    held_out = _fold("doc_id", 4) == 2
    filters = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = documents(spark, folder)
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    checked = docs.select("doc_id", quality_rules.cascade(F.col("text"), quality_rules.plan(docs), measures).alias("found"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return checked.select("doc_id", "found.*").select(
        "doc_id", *measures, base.alias("base_failed"), F.col("failed").isNull().alias("kept"), F.col("failed").alias("failed_rule")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix half as large again as the corpus, its sources weighted 3, 1 and 2 in turn."""
    mixed = mixing.mix(documents(spark, folder).select("doc_id", "source", "text"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two of three folds."""
    docs = documents(spark, folder)
    held_out = _fold("doc_id", 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality_classifier.fit(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over 4-word shingles are linked by 4 or fewer differing bits."""
    return near_duplicates.near_duplicates(documents(spark, folder), length=4, most=4)


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and edited versions, their likeness, and the near matches of a search.

    ``texts`` has ``doc_id``, ``next_id`` (another document to compare with),
    ``text`` and ``edited_text``. For documents whose id is divisible by 100,
    ``n_near`` is the number of all documents within 6 bits, themselves
    included, and ``first_near`` the smallest id of these.
    """
    prints = saved(
        texts.select(
            "doc_id",
            "next_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
            simhash.fingerprint(F.col("text")).alias("fingerprint"),
            simhash.fingerprint(F.col("edited_text")).alias("edited_fingerprint"),
        )
    )
    distinct = saved(prints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    searched = prints.where("doc_id % 100 = 0").select("fingerprint").distinct()
    near = simhash.within_radius(searched, distinct.select("fingerprint")).join(distinct, "fingerprint")
    near = near.groupBy(F.col("searched").alias("fingerprint")).agg(F.sum("n").alias("n_near"), F.min("first").alias("first_near"))
    following = prints.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        prints.join(following, "next_id", "left")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            simhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            simhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
            *[F.when(F.col("doc_id") % 100 == 0, F.col(c)).alias(c) for c in ("n_near", "first_near")],
        )
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the token files written for them."""
    path = f"{work_dir(spark)}/corpus/tokens-{uuid4().hex}"
    token_files.write(documents(spark, folder), path, bpe.definition(tokenizer or tokenizer_path()), end_id=2)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text that they decode to."""
    definition = bpe.definition(tokenizer or tokenizer_path())
    digests = bpe.round_trip(spark, F.col("text"), definition)
    return documents(spark, folder).select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licences whose text or notice stands in a document."""
    return licenses.scan(documents(spark, folder))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL: by the listed rule that fits it, or by rules mined from such pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.filter_urls(pages, LISTED_URLS).select("page_id", "host", "path", "rule", "verdict")
