"""Piece encoding, fill-in-middle texts and the dataset manifest against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from barforge.llm import fill_in_middle, merkle_manifest, piece_encoding

FIELDS = "doc_id long, text string, ids string, place string, tree int"


def made_up_texts() -> list[str | None]:
    """Random lines with runs of blanks, several scripts, marks, empty texts and one very long text without blanks."""
    rng = random.Random(3)
    parts = ["the", "ing", " ", "  ", "\n", "\r\n", "\t", "é", "é", "语言", "日本", "😀", "▁", ".", ");", "_x", "²", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(150)]
    return [*texts, texts[0], texts[0], None, "", "\n", " ", "a<P>b\nc", "no line end", "x\n" * 9000, "语" * 200_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "clash", None, 1) for k, t in texts.items()], FIELDS).repartition(3)


def test_pieces_are_those_of_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    library = SentencePieceProcessor(model_file=path)
    for r in piece_encoding.decode(piece_encoding.encode(docs, path), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.text) == (ids, library.decode(ids))


def test_any_ids_decode_as_in_the_library():
    model = piece_encoding.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))
    rng = random.Random(5)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([4, 260, 32_000])) for _ in range(rng.randint(0, 9))]
        assert model.decode(ids) == model.library.decode(ids)


@pytest.mark.parametrize("rule", [fill_in_middle.Rule(), fill_in_middle.Rule(seed=1, percent=60, suffix_first=10)])
def test_fill_in_middle(docs, texts, rule):
    done = fill_in_middle.rearrange(docs, rule)
    forms = set()
    for r in done.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect():
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"{rule.seed}:{r.doc_id}".encode()).hexdigest()
        a, b, c, d = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        first, second = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
        if not text or re.search("<[PSM]>", text) or c % 100 >= rule.percent:
            want = ("plain", None, None, text)
        elif d % 100 < rule.suffix_first:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.restored) == (len(lines), text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over some leaves and every leaf's siblings, from the bottom up."""
    siblings, groups, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for leaf in groups[at]:
                    siblings[leaf] += [nodes[k] for k in run if k != at]
        groups = [list(itertools.chain(*(groups[k] for k in run))) for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout, depth", [(2, 2), (2, 10), (3, 1), (5, 2)])
def test_manifest(spark, monkeypatch, fanout, depth):
    monkeypatch.setattr(merkle_manifest, "FANOUT", fanout)
    monkeypatch.setattr(merkle_manifest, "SPAN", fanout ** depth)
    rng = random.Random(9)
    langs = [None, "", "en", "en", "en", "fr", "é", *(f"l{k}" for k in range(9))]
    rows = [(k, rng.choice(langs), rng.choice([None, "a", "text"])) for k in range(230)]
    rows += [(500, "once", "x"), (None, "en", "null id"), (7, "en", "repeated id"), (7, "en", "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(4)
    leaf = merkle_manifest.leaf_hash("doc_id", "lang", "text")
    changed = merkle_manifest.leaf_hash("doc_id", "lang", F.concat("text", F.lit("!")))
    found = F.when((F.col("doc_id") % 5 == 0) & F.col("text").isNotNull(), changed).otherwise(leaf)
    got = merkle_manifest.check(docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row)), row))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: plain_tree([x[2] for x in sorted(trees[lang], key=lambda x: x[:3])], fanout) for lang in order}
    root, upper = plain_tree([built[lang][0] for lang in order], fanout)
    want = []
    for lang, above in zip(order, upper):
        for (_, _, digest, row), own in zip(sorted(trees[lang], key=lambda x: x[:3]), built[lang][1]):
            intact = row[0] is None or row[0] % 5 or row[2] is None
            want.append((row[0], digest, built[lang][0], root, sha(*own, *above), bool(intact)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got), key=key) \
        == sorted(want, key=key)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    assert piece_encoding.decode(piece_encoding.encode(none, path), path).collect() == []
    assert fill_in_middle.rearrange(none).collect() == []
    leaves = none.select("doc_id", F.col("ids").alias("lang"), F.lit("a").alias("leaf"), F.lit("a").alias("found"))
    assert merkle_manifest.check(leaves).collect() == []
