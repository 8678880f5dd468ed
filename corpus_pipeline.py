"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read back as the next stage's ``docs``. All but the last return
the columns of the documents table. ``sf_dir`` is the folder of that table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bpe, language, mixing, near_duplicates, quality_rules
from demandcast.llm.jobs import documents, tokenizer_path
from demandcast.llm.work import saved

#: Least share of a text's n-grams that its language must account for.
LEAST_KNOWN = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents in no known language go."""
    found = docs.withColumn("_found", language.identify(F.col("text"), language.fit(docs)))
    kept = found.where((F.col("_found.lang_pred") != language.UNDETERMINED) & (F.col("_found.score") >= LEAST_KNOWN))
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    checked = docs.withColumn("_checked", quality_rules.cascade(F.col("text"), quality_rules.plan(docs)))
    return checked.where("_checked.failed IS NULL").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"), length=4, most=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are brought to their weights: a document has as many rows as the mix takes copies."""
    mixed = mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.where("copies > 0").select(*docs.columns, copies.alias("_copy")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers."""
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.definition(tokenizer_path()))
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mix", repeat_to_weights),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents in ``sf_dir`` after all stages."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
