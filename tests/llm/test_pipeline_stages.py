"""Long texts, clashing columns, other scripts and planted secrets; then the whole pipeline.

The texts, credentials included, are invented for these tests.
"""

from __future__ import annotations

import random
import re
import time

import corpus_pipeline
from barforge.llm import quality_rules, repeated_windows, secret_scan

BASE = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
CHINESE = "傍晚我们沿着河边走了很久谈到旧桥很快就要关闭而新桥还没有建成所以进城必须穿过森林" * 2
THAI = "ตอนเย็นเราเดินเลียบแม่น้ำเป็นเวลานานและคุยกันเรื่องสะพานเก่าที่กำลังจะปิดในไม่ช้า"


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["password", "TOKEN", "api_key", "=", ": ", '"', " ", "AKIA", "ABCDEFGH1234", "AKIAAKIA", "0123abcd" * 4, "é", "x"]
    texts = dict(enumerate("".join(rng.choices(parts, k=40)) for _ in range(300)))
    found = secret_scan.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for r in found.withColumn("written", secret_scan.written("strong")).collect():
        spans = []
        for rank, (kind, (regex, group, at_least)) in enumerate(BASE.items()):
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(regex, texts[r.doc_id])
                      if len(m[group]) >= at_least]
        assert r.written == ",".join(s[2] for s in sorted(spans))


def test_planted_pairs_are_found_and_names_are_not(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secrets = ["".join(rng.choices(letters, k=32)) for _ in range(200)]
    names = ["src/Main/Java/Util2/ReaderFactoryImpl", "AbcdefghijklmnopqrstuvwxYz;B1", "getUserAccountById2ForTenant"]
    rows = [(k, f"client_id = app{k}, then {word} follows") for k, word in enumerate(secrets + names)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {r.doc_id for r in found if any(s["rank"] == secret_scan.RANKS["candidate"] for s in r.spans)}
    assert not linked & set(range(len(secrets), len(rows))) and len(linked) >= 0.97 * len(secrets)


def test_long_texts_without_blanks_take_seconds(spark):
    long = ["语" * 1_000_000, "aB3" * 300_000, "a" * 1_000_000, "token=" * 150_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    began = time.monotonic()
    assert len(secret_scan.mask_secrets(docs).collect()) == 4
    assert time.monotonic() - began < 60


def test_clashing_columns_stay(spark):
    passage = " ".join(f"word{k}" for k in range(50))
    rows = [(k, f"{passage} end{k} password = abcdefgh12", k, "mine") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _removed int, _found string")
    cut = repeated_windows.cut_repeats(docs).select(*docs.columns)
    masked = secret_scan.mask_secrets(cut).collect()
    assert sorted((r.doc_id, r.text, r["_removed"], r["_found"]) for r in masked) == [
        (k, f"end{k} [secret]", k, "mine") for k in range(3)]


def test_texts_without_blanks_are_kept(spark):
    rows = [(0, CHINESE), (1, THAI), (2, "语"), (3, "a b")]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    words = [*["the", "of", "and"] * 100, *("".join(rng.choices("abcdefghij", k=6)) for _ in range(3000))]
    clean = [" ".join(rng.choices(words, k=rng.randint(60, 200))) + " the end of it" for _ in range(40)]
    texts = [*clean, clean[0], clean[1].replace(" the ", " a ", 1), "### $$$ %%%", None, "", CHINESE]
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(40), 45}
    assert len(corpus_pipeline.STAGES) == 5
