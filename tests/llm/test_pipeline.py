"""The stages of the corpus pipeline, one by one and together. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from demandcast.llm.jobs import tokenizer_path

WORDS = {
    "en": "the river stone walks slowly under bright morning sky while seven birds sing through old quiet trees near their house".split(),
    "de": "der fluss stein geht langsam unter hellem himmel während sieben vögel singen durch alte stille bäume neben ihrem haus".split(),
}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, lang="en", n=120):
    rng = random.Random(seed)
    words = [rng.choice(WORDS[lang]) + str(rng.choice(["", "", "s", "er", "en"])) for _ in range(n)]
    return " ".join(w.capitalize() + ("." if i % 9 == 8 else "") if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


def corpus(spark):
    rows = [(i, prose(i, lang), lang, f"src{i % 3}", None) for i, lang in enumerate(["en", "de"] * 60)]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r[1] for r in rows}


def test_texts_in_no_known_language_go(spark):
    docs, texts = corpus(spark)
    odd = [(900, None, "en", None, None), (901, "", None, "a", None), (902, "0123 456", None, "a", None), (903, "漢字仮名交文" * 30, None, "a", None)]
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(odd, SCHEMA)), "").collect()
    assert {r["doc_id"] for r in kept} == set(texts) and len(kept) == len(texts)
    assert all(r["lang"] == ("en", "de")[r["doc_id"] % 2] and r["text"] == texts[r["doc_id"]] for r in kept)


def test_texts_that_fail_a_rule_go(spark):
    docs, texts = corpus(spark)
    poor = [(900, None, "en", "a", None), (901, "too short", "en", "a", None), (902, "same three words " * 80, "en", "a", None)]
    kept = corpus_pipeline.keep_good_texts(spark, docs.unionByName(spark.createDataFrame(poor, SCHEMA)), "").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(texts)


def test_one_of_each_group_of_duplicates_stays(spark):
    docs, texts = corpus(spark)
    copies = docs.where("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 500)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.unionByName(copies).unionByName(copies), "").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(texts)


def test_a_document_has_a_row_for_each_copy_that_the_mix_takes(spark):
    docs, texts = corpus(spark)
    mixed = corpus_pipeline.repeat_to_weights(spark, docs, "").collect()
    copies = Counter(r["doc_id"] for r in mixed)
    taken = Counter(f"src{i % 3}" for i in copies.elements())
    assert max(copies.values()) <= 2 and all(r["text"] == texts[r["doc_id"]] for r in mixed)
    assert taken["src0"] > taken["src2"] > taken["src1"] > 0 and abs(sum(taken.values()) - 180) < 12


def test_the_whole_pipeline_returns_the_ids_of_kept_texts(spark, tmp_path):
    docs, texts = corpus(spark)
    docs.unionByName(spark.createDataFrame([(900, "too short", "en", "a", None)], SCHEMA)).write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(tokenizer_path())
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} <= set(texts) and len(rows) > 100
    for r in rows[:40]:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
