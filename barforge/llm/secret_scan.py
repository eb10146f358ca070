"""Secret scans with multipart credential linking, in DataFrame functions only.

Strong secrets are reported wherever they stand.  A weak candidate, such as a
random-looking word, is reported only together with what completes it: parts of
a text are interval-joined within a scope, and a candidate counts when an
account or key identifier stands in its scope.  Endpoints in the scope of such
a pair are reported with it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import run_folder
from barforge.llm.columns import free_name, let, read_documents

SCOPE = 200             # code points between the starts of parts that belong together
MASK = "[secret]"
RANDOM_SHARE = 0.35     # of a random-looking word outside runs of small letters, at least


class Pattern(NamedTuple):
    """``regex`` finds a kind of span; its ``group`` must have ``at_least`` characters and pass the ``test``."""

    kind: str
    regex: str
    group: int = 0
    at_least: int = 0
    test: Callable[[Column], Column] = lambda value: F.lit(True)


def looks_random(word: Column) -> Column:
    """Whether a word has small letters, capitals and digits, mixed as in a random one.

    Names and paths written with inner capitals are made of runs of small
    letters; of a random word, most is left without those.
    """
    rest = F.length(F.regexp_replace(word, "[A-Z]?[a-z]{2,}", ""))
    return (word.rlike("[0-9]") & word.rlike("[A-Z]") & word.rlike("[a-z]") & (rest >= RANDOM_SHARE * F.length(word)))


STRONG = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2, 8),
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
)
IDENTIFIER, ENDPOINT, CANDIDATE = PARTS = (
    Pattern("identifier", r"""(?i:(?:client|user|account|login|key)_?(?:id|name)|username)["']?\x20*[:=]\x20*["']?"""
                          r"""[A-Za-z0-9_.@-]{3,}"""),
    Pattern("endpoint", r"""(?i:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+"""),
    Pattern("candidate", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", test=looks_random),
)
RANKS = {p.kind: rank for rank, p in enumerate((*STRONG, *PARTS))}
SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"


def spans(text: Column, pattern: Pattern) -> Column:
    """Leftmost, non-overlapping matches as ``(start, rank, end)`` in code points, end exclusive.

    The text between matches gives their places, since matches come without.
    """
    none = F.array().cast(SPANS)
    found = F.arrays_zip(
        F.split(text, pattern.regex, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)).alias("value"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(RANKS[pattern.kind]).alias("rank"), end.alias("end"))
        wanted = (F.length(x["value"]) >= max(pattern.at_least, 1)) & pattern.test(x["value"])
        more = F.when(wanted, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(seen["spans"], more).cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern.regex),
                  F.aggregate(found, start, step, lambda seen: seen["spans"])).otherwise(none)


def scan(docs: DataFrame) -> DataFrame:
    """Strong spans and parts of every row of ``docs``; ``text_hash`` tells rows with equal ids apart."""
    text = F.coalesce("text", F.lit(""))
    strong = F.sort_array(F.concat(*(spans(text, p) for p in STRONG)))
    # Parts matter only beside a candidate.
    parts = F.when(text.rlike(CANDIDATE.regex), F.concat(*(spans(text, p) for p in PARTS)))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), strong.alias("strong"),
                       F.coalesce(parts, F.array().cast(SPANS)).alias("parts"))


def link_parts(scans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, text_hash, linked``: candidates with the parts that complete them.

    The interval join pairs cells of ``scope`` code points, which hold a
    bounded number of parts whatever the length of a text.
    """
    key = ["doc_id", "text_hash"]
    strong_ids = F.transform(F.filter("strong", lambda s: s["rank"] == RANKS["access"]), lambda s: F.struct(
        s["start"].alias("start"), F.lit(RANKS["identifier"]).alias("rank"), s["end"].alias("end")))
    parts = (scans.where(F.size("parts") > 0).dropDuplicates(key)
             .select(*key, F.explode(F.concat("parts", strong_ids)).alias("part")))
    cell = F.floor(F.col("part.start") / scope)
    candidate = F.col("part.rank") == RANKS["candidate"]
    left = parts.where(candidate).select(*key, F.col("part").alias("candidate"),
                                         F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    right = parts.where(~candidate).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"),
                                           "part", cell.alias("cell"))
    near = left.join(right, left["doc_id"].eqNullSafe(right["id"]) & (left["text_hash"] == right["hash"])
                     & (left["cell"] == right["cell"])
                     & (F.abs(F.col("part.start") - F.col("candidate.start")) <= scope))
    groups = near.groupBy(*key, "candidate").agg(
        F.collect_set("part").alias("partners"),
        F.max(F.col("part.rank") == RANKS["identifier"]).alias("complete"))
    return (groups.where("complete").groupBy(*key)
            .agg(F.flatten(F.collect_list(F.concat("partners", F.array("candidate")))).alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, strong, spans`` of every row: strong spans, and all spans in order.

    A span is ``(start, rank, end)``, ``rank`` its kind's place in ``RANKS``.
    Null and empty texts have none.  Rows with equal id and text get equal
    spans, nulls among the ids included; other columns are not read.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    scan(docs).write.mode("overwrite").parquet(folder)
    scans = docs.sparkSession.read.parquet(folder)
    links = link_parts(scans).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "linked")
    both = scans.join(links, scans["doc_id"].eqNullSafe(links["id"]) & (scans["text_hash"] == links["hash"]), "left")
    every = F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))
    # An access key stays what it is when it also identifies.
    own = F.filter(every, lambda s: (s["rank"] != RANKS["identifier"])
                   | ~F.exists("strong", lambda b: (b["start"] == s["start"]) & (b["end"] == s["end"])))
    return both.select("doc_id", "text_hash", "strong", F.sort_array(F.array_distinct(own)).alias("spans"))


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, RANKS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``MASK``; other columns stay."""
    name = free_name(docs, "_found")
    found = (find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.struct("doc_id", "text_hash", "spans").alias(name)))

    def cut(text: Column, spans: Column) -> Column:
        def step(seen: Column, s: Column) -> Column:
            apart = s["start"] >= seen["at"]
            piece = F.substring(text, (seen["at"] + 1).cast("int"), (s["start"] - seen["at"]).cast("int"))
            return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                            F.when(apart, F.concat(seen["out"], F.array(piece))).otherwise(seen["out"]).alias("out"))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(spans, start, step, lambda seen: F.array_join(
            F.concat(seen["out"], F.array(F.substring(text, (seen["at"] + 1).cast("int"), F.length(text)))), MASK))

    text = docs["text"]
    same = docs["doc_id"].eqNullSafe(F.col(f"{name}.doc_id")) & (
        F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(f"{name}.text_hash"))
    masked = F.when(F.col(name).isNull(), text).otherwise(
        let(F.col(f"{name}.spans"), lambda s: cut(text, s)))
    return docs.join(found, same, "left").select(
        *(masked.alias("text") if c == "text" else docs[c] for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every stored document: counts by kind, a digest of strong spans, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["rank"] == RANKS[kind])).cast("long")
    return found.select(
        "doc_id", *(count(p.kind).alias(f"n_{p.kind}") for p in STRONG),
        F.sha2(written(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
