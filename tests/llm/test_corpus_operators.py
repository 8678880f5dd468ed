"""Corpus operators against brute force, exact round trips and the tokenizers library.

All texts are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm import (
    bpe,
    components,
    jobs,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    warc,
)
from demandcast.llm.jobs import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, fingerprint string, key string"
WORDS = "the of and river stone walks slowly under a bright morning sky while seven birds sing to old trees".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def odd_texts():
    base = prose(1, 200)
    return [None, "", " \n\t", "x", base, base, base.replace("river", "lake", 1), prose(2, 60), "é中 Σ " * 40, prose(3, 60_000), "\x1c\xa0 <|endoftext|>#"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns that the operators make themselves."""
    sources = [None, "a", "b"]
    rows = [(i, t, "en" if i % 2 else None, sources[i % 3], None, "x", "y", "z") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.definition(tokenizer_path())


def test_bpe_gives_the_ids_and_texts_of_the_library(tokenizer):
    library, encoder, decoder = Tokenizer.from_str(tokenizer), bpe.Encoder(tokenizer), bpe.Decoder(tokenizer)
    rng = random.Random(5)
    letters = "aaabcdethinro'sdmvlSTRE  \n0123<|>#.,éßİΣς中"
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        found = encoder.encode(text.encode())
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert decoder.decode(found).decode() == library.decode(ids, skip_special_tokens=False)


def test_bpe_columns_keep_null_and_empty_texts(spark, docs, nothing, tokenizer):
    ids = bpe.encode(spark, F.col("text"), tokenizer)
    rows = docs.select("doc_id", ids.alias("ids")).withColumn("back", bpe.decode(spark, F.col("ids"), tokenizer)).collect()
    assert len(rows) == 12 and all(r["ids"] == b"" == r["back"] for r in rows if r["doc_id"] < 3)
    whole = bpe.encode_documents(docs.select("doc_id", "source", "text"), tokenizer)
    assert sorted((r["doc_id"], r["ids"]) for r in whole.collect()) == sorted((r["doc_id"], r["ids"]) for r in rows)
    assert nothing.select(bpe.round_trip(spark, F.col("text"), tokenizer)).count() == 0


@pytest.mark.parametrize("bits", [1, 8, 9, 17, 32])
def test_packed_numbers_come_back(bits):
    numbers = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    control, data = token_files.pack(numbers)
    assert (token_files.unpack(control, data, len(numbers)) == numbers).all()
    assert len(token_files.unpack(*token_files.pack(numbers[:0]), 0)) == 0


def test_token_files_hold_all_ids_in_order(spark, docs, nothing, tokenizer, tmp_path):
    library, start = Tokenizer.from_str(tokenizer), 0
    token_files.write(docs.dropDuplicates(["doc_id"]), str(tmp_path / "ids"), tokenizer, end_id=2)
    rows = token_files.read(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts(), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    token_files.write(nothing, str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0


def test_permuted_tables_find_all_fingerprints_in_the_radius(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(128) for _ in range(10)]
    values = {c ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 7))) for c in centres for _ in range(20)}
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    for radius, blocks in ((3, 4), (3, 6), (6, 8)):
        found = simhash.within_radius(prints, prints, radius, blocks).collect()
        wanted = {(f"{a:032x}", f"{b:032x}") for a in values for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted



def test_search_never_sends_a_whole_table_to_every_task(spark):
    prints = spark.range(50).select(F.sha2(F.col("id").cast("string"), 256).substr(1, simhash.DIGITS).alias("fingerprint"))
    plan = simhash.within_radius(prints.limit(5), prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

def test_equal_texts_have_equal_fingerprints_and_close_ones_are_alike(docs):
    rows = {r[0]: r[1] for r in docs.select("doc_id", simhash.fingerprint(F.col("text"))).collect()}

    def bits(a, b):
        return (int(rows[a], 16) ^ int(rows[b], 16)).bit_count()

    assert rows[0] == rows[1] == rows[2] == "0" * 32
    assert bits(4, 5) == 0 < bits(4, 6) < 25 < bits(4, 8)


def test_the_search_finds_nine_of_ten_edited_texts(spark):
    rng, texts = random.Random(6), []
    for i in range(200):
        words = prose(100 + i, 400 + i).split()
        changed = [*words]
        changed[rng.randrange(len(words))] = "replaced"
        texts += [(100 * i + 100, i, " ".join(words), "x"), (100 * i + 101, i, " ".join(changed), None)]
    table = spark.createDataFrame(texts, "doc_id bigint, next_id bigint, text string, edited_text string")
    rows = {r["doc_id"]: r for r in jobs.compared_fingerprints(table).collect()}
    assert len(rows) == 400
    assert sum(rows[i]["n_near"] == 2 and rows[i]["first_near"] == i for i in range(100, 20_100, 100)) >= 180
    assert jobs.compared_fingerprints(table.limit(0)).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TRIE_ROWS", 3)  # so that large tries are shared out here too
    texts = {i: t for i, t in enumerate(odd_texts())}
    long = prose(9, 600).split()
    for i in range(60):
        words = list(long)
        words[(i * 37) % 600] = f"changed{i % 30}"
        texts[100 + i] = " ".join(words)
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([x for x in texts.items() if x[0] >= 100], "doc_id bigint, text string"))
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    groups = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            groups[a] = min(groups[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == table.count()
    assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", groups[i]) for i in texts}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 299), (299, 300)]
    rows = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert rows == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {299: 299, 300: 299}


def test_languages_of_unseen_texts(spark, docs, nothing):
    french = "le la rivière une pierre marche lentement sous un ciel clair pendant que sept oiseaux chantent".split()
    rows = [(i, prose(i, 50) if i % 2 else " ".join(random.Random(i).choices(french, k=50)), "en" if i % 2 else "fr") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = language.fit(table.where("doc_id < 100"))
    found = table.where("doc_id >= 100").select("lang", language.identify(F.col("text"), filters).alias("f")).select("lang", "f.*")
    assert found.where("lang = lang_pred AND score BETWEEN 0.3 AND 1").count() == 100
    unknown = docs.where("doc_id < 3").select(language.identify(F.col("text"), filters).alias("f")).collect()
    assert {tuple(r["f"]) for r in unknown} == {("und", 0.0)}
    assert docs.select(language.identify(F.col("text"), language.fit(nothing)).alias("f")).where("f.lang_pred = 'und'").count() == 12


def test_any_number_of_languages(spark):
    """Made-up languages, each with its own 30 words: more than one mask holds, and a plain count agrees."""
    def word(rng):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    words = {f"l{i:03d}": [word(random.Random(f"{i} {j}")) for j in range(30)] for i in range(150)}
    rows = [(1000 * n + i, " ".join(random.Random(i).choices(words[name], k=60)), name) for i, name in enumerate(words) for n in range(4)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    filters = language.fit(table.where("doc_id < 3000"))
    assert len(filters.languages) == 150 and filters.masks.shape[0] == 3
    known = {name: {int(h) for i, t, n in rows if n == name and i < 3000 for part in language.grams(t) for h in part} for name in words}
    for r in table.where("doc_id >= 3000").select("text", "lang", language.identify(F.col("text"), filters).alias("f")).collect():
        found = [int(h) for part in language.grams(r["text"]) for h in part]
        counts = {name: sum(h in own for h in found) for name, own in known.items()}
        assert r["f"]["lang_pred"] == r["lang"] == max(counts, key=counts.get)
        assert abs(r["f"]["score"] - counts[r["lang"]] / len(found)) < 0.01


def test_rule_measures():
    m = quality_rules.Measures("a b c\na b c\n \nÜx a b c # |\na b c".encode())
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines) == (15, 16, 2, 4, 2)
    assert m.n_repeat_words == 12
    assert quality_rules.Measures(None).n_repeat_words == 0


def test_verdicts_do_not_depend_on_the_order_of_rules(docs, nothing):
    def verdicts(rules):
        checked = docs.select("doc_id", quality_rules.cascade(F.col("text"), rules).alias("c"))
        return {(r["doc_id"], r["c"]["failed"] is None) for r in checked.collect()}

    planned = quality_rules.plan(docs)
    assert sorted(r.name for r in planned) == sorted(r.name for r in quality_rules.RULES)
    assert verdicts(planned) == verdicts(quality_rules.RULES) == verdicts(quality_rules.RULES[::-1])
    assert (4, True) in verdicts(planned) and (0, False) in verdicts(planned)
    assert len(quality_rules.plan(nothing)) == len(quality_rules.RULES)


def test_mix_meets_targets_with_whole_copies(spark, docs, nothing):
    rows = [(i, prose(i, 20 + i % 90), ["a", "a", "a", "a", "b", None][i % 6]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(table, weights=(3, 1, 2), share=1.5).toPandas()
    found["source"] = found["source"].fillna("none")
    sizes = found.groupby("source")["size"].sum().astype(float)
    weights, wanted, left = {"a": 3, "b": 1, "none": 2}, {}, 1.5 * sizes.sum()
    while weights:  # those above twice their size stop there, and the others share again
        shares = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in shares if shares[s] > 2 * sizes[s]]
        wanted |= {s: 2 * sizes[s] for s in full} if full else shares
        left -= sum(2 * sizes[s] for s in full)
        weights = {s: w for s, w in weights.items() if full and s not in full}
    assert wanted["none"] == 2 * sizes["none"] and wanted["b"] < 2 * sizes["b"]
    for source, target in wanted.items():
        part = found[found["source"] == source]
        assert part["target"].iloc[0] == pytest.approx(target)
        assert part["taken"].sum() == pytest.approx(target, abs=110)
    assert set(found["copies"]) <= {0, 1, 2} and (found["taken"] == found["copies"] * found["size"]).all()
    again = mixing.mix(table.repartition(7), weights=(3, 1, 2), share=1.5).toPandas()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    odd = mixing.mix(docs, weights=(3, 1, 2), share=1.5)
    assert odd.count() == 12 and odd.where("size = 0 AND taken > 0").count() == 0
    assert mixing.mix(nothing, weights=(1,)).count() == 0


def test_quality_scores_of_unseen_texts(spark, docs, nothing):
    def shouted(i):
        return " ".join(w.upper() + "!!" for w in prose(i, 60).split())

    rows = [(i, prose(i, 60) if i % 4 else shouted(i), i % 4 > 0) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    model = quality_classifier.fit(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "good"))
    scores = table.where("doc_id >= 200").withColumn("score", quality_classifier.score(F.col("text"), model))
    assert scores.where("good = (score >= 0.5)").count() == 200
    assert docs.where(quality_classifier.score(F.col("text"), model).between(0, 1)).count() == 12
    one_label = quality_classifier.fit(table.select("doc_id", "text"), table.where("good").select("doc_id", "good"))
    assert docs.where(quality_classifier.score(F.col("text"), one_label) >= 0.5).count() == 12
    assert quality_classifier.fit(nothing, table.select("doc_id", "good")).cut == 0


def test_licences_match_whole_texts_and_notices(spark, docs, nothing):
    full = "Copyright (c) 2020 Someone\n\n" + licenses.TEMPLATES["MIT"][0].replace("software", "SOFTWARE")
    texts = [prose(1, 80) + "\nLicensed under the Apache License, Version 2.0\n", full, "Read me.\n\n" + full + "\n\n" + prose(2, 90), prose(3, 150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(table).collect()}
    assert found == {(0, "Apache-2.0"), (1, "MIT"), (2, "MIT")}
    assert licenses.scan(docs).count() == licenses.scan(nothing).count() == 0


def test_licences_in_their_usual_layout_inside_documents(spark):
    mit = licenses.TEMPLATES["MIT"][0].replace("conditions: The", "conditions:\n\nThe").replace("Software.\nTHE", "Software.\n\nTHE")
    gpl = licenses.TEMPLATES["GPL-3.0"][0].replace("This program is distributed", "\n\nThis program is distributed").replace("You should", "\n\nYou should")
    assert mit.count("\n\n") == gpl.count("\n\n") == 2
    texts = [f"{prose(i, 90)}\n\n{text}\n\n{prose(i + 5, 90)}\n{prose(i + 9, 30)}" for i, text in enumerate((mit, gpl))]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["license"], r["dice"]) for r in found} == {(0, "MIT", 1.0), (1, "GPL-3.0", 1.0)}


def test_licence_search_finds_the_best_of_all_runs_of_lines(spark):
    def pairs(lines):
        words = " ".join(lines).split()
        return set(zip(words, words[1:], strict=False))

    rng, template = random.Random(4), "a b c d e f g a b h i j"
    known, texts = pairs([template]), []
    for _ in range(300):
        words = [w if rng.random() < 0.95 else rng.choice("abxyz") for w in (template + " " + template[: rng.randint(0, 20)]).split()]
        texts.append("".join(w + rng.choice(" \n  ") for w in rng.choices("xyzab", k=4) + words + rng.choices("xyzab", k=4)))
    wanted = {}
    for i, text in enumerate(texts):
        lines = [x for x in text.split("\n") if x.strip()]
        runs = [pairs(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
        best = max(2 * len(r & known) / (len(r) + len(known)) for r in runs)
        wanted |= {i: pytest.approx(best)} if best >= 0.8 else {}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["dice"] for r in licenses.scan(table, templates={"T": (template,)}).collect()}
    assert 50 < len(wanted) < 300 and found == wanted


def test_every_template_is_found_as_its_own_licence(spark):
    rows = [(f"{name} {i}", f"{prose(i, 30)}\n\n{text}\n\n{prose(i + 1, 30)}") for name, texts in licenses.TEMPLATES.items() for i, text in enumerate(texts)]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {(i, i.split()[0]) for i, _ in rows}
    assert {"BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense", "LicenseRef-All-Rights-Reserved"} <= set(licenses.TEMPLATES)


def test_a_notice_repeated_in_a_line_is_found(spark):
    table = spark.createDataFrame([(1, "Licensed under the MIT License. " * 2)], "doc_id int, text string")
    found = licenses.scan(table).collect()
    assert [(r["license"], round(r["dice"], 2)) for r in found] == [("MIT", 0.89)]


def test_derived_records_refer_to_their_response(spark):
    page = "<title>A &amp; b</title><script>x='</p>'</script><p>One<br>two <b>th</b>ree<a href='/x?a=1&amp;b'>l</a>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Long: a\r\n b\r\n\r\n{page}"
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\nWARC-Target-URI: http://e.example/\r\n"
    record = f"{head}Content-Length: {len(http)}\r\n\r\n{http}\r\n\r\n".encode()
    rows = [("a", record), ("b", None), ("c", b""), ("d", b"WARC/1.1\r\nWARC-Type: request\r\n\r\n"), ("e", os.urandom(50))]
    found = {r["record_type"]: r for r in warc.derivatives(spark.createDataFrame(rows, "id string, response binary"), "id").collect()}
    assert set(found) == {"metadata", "conversion"} and {r["id"] for r in found.values()} == {"a"}
    assert all(r["refers_to"] == "<urn:uuid:1>" and r["payload_digest"] == "sha1:ABC" for r in found.values())
    assert found["conversion"]["content"] == "A & b\nOne\ntwo threel"
    for line in ("http-header-x-long: a b", "title: A & b", "outlink: /x?a=1&b", "source-payload-digest: sha1:ABC"):
        assert line in found["metadata"]["content"].split("\r\n")
    block = bytes(found["conversion"]["record"]).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in block[0] and block[2] == b"A & b\nOne\ntwo threel\r\n\r\n"


def test_folds_follow_the_checksum_of_the_id(spark):
    from demandcast.llm.jobs import _fold

    assert [r[0] for r in spark.range(20).select(_fold("id", 4)).collect()] == [zlib.crc32(str(i).encode()) % 4 for i in range(20)]
