"""Quality rules: a threshold table compiled into one projection.

Every measure of a text (lengths, symbols, stop words, repeated lines and
windows) is a built-in column expression, and every row of the threshold table
becomes one comparison on them, so a whole corpus is judged in a single scan
without shuffles or user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.columns import let, read_documents, split_words

REPEAT_WINDOW = 8       # words
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for as with was on are be by at this or an "
    "le la les de des du et un une en que qui est dans pour par sur au "
    "der die das und ist von zu den mit sich nicht ein eine auf "
    "el los las del y se por con una no su para es al lo"
).split()

# Frequent function words of other languages in Latin letters.
MORE_STOP_WORDS = (
    "il di che è non per della sono gli nel não uma os em com para mais como dos da do "
    "het van niet zijn voor met dat och att det som är av för inte till på og af ikke til "
    "ja ei että oli hän mutta kun see ka nie na się że jest je v ve že sa su "
    "és hogy nem egy az și nu în să este cu pe bir bu için ile çok və üçün "
    "yang dan dengan untuk ini tidak và của là có không được cho một ang ng sa mga "
    "ya wa kwa katika ir un kad yra dhe të në është për i els amb agus að eta"
).split()


# Letters and marks of scripts that are written without blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


class Threshold(NamedTuple):
    """A document fails a rule when its measure lies outside [at_least, at_most]; a null measure passes."""

    rule: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


THRESHOLDS = (
    Threshold("word_length", "mean_word_chars", 2.0, 15.0),
    Threshold("symbols", "symbols_per_word", at_most=0.1),
    Threshold("stop_words", "stop_word_share", at_least=0.02),
    Threshold("capitals", "capital_share", at_most=0.5),
    Threshold("repeated_lines", "repeated_line_share", at_most=0.5),
)


def window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of ``REPEAT_WINDOW`` words, by doubling one-word windows."""
    def doubled(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: F.zip_with(
            h, F.slice(h, width + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < REPEAT_WINDOW:
        hashes, width = doubled(hashes, width), 2 * width
    return F.slice(hashes, 1, F.size(words) - REPEAT_WINDOW + 1)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of words that the text holds at least twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))),
            lambda x: x["at"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
            lambda seen, at: F.struct((seen.n + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("n"),
                                      at.alias("last")),
            lambda seen: seen.n)

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(let(
        window_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """A struct of everything the rules look at; all zero for a text without words.

    ``stop_word_share`` is null for texts mostly in other letters than Latin,
    whose stop words are not listed.
    """
    def of(text: Column, words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS + MORE_STOP_WORDS))).cast("long")
            .alias("n_stop_words"),
            F.length(F.regexp_replace(text, r"[\x00-\u024F\p{IsLatin}\p{IsCommon}]+", "")).alias("n_other_letters"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"))

    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(text, lambda t: let(split_words(t), lambda w: let(lines, lambda x: of(t, w, x))))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return let(counted, lambda m: F.struct(
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words")),
        share(m.n_capitals, m.word_chars).alias("capital_share"),
        share(m.word_chars, m.n_words).alias("mean_word_chars"),
        share(m.n_symbols, m.n_words).alias("symbols_per_word"),
        F.when(2 * m.n_other_letters <= m.word_chars, share(m.n_stop_words, m.n_words)).alias("stop_word_share"),
        share(m.n_dup_lines, m.n_lines).alias("repeated_line_share")))


def verdict(m: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """``base_failed``, the names of the ``failed_rules`` and ``kept`` for a struct of measures."""
    base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    failed = F.array_compact(F.array(*(
        F.when((m[t.measure] < t.at_least if t.at_least is not None else F.lit(False))
               | (m[t.measure] > t.at_most if t.at_most is not None else F.lit(False)), t.rule)
        for t in thresholds)))
    return F.struct(base_failed.alias("base_failed"), failed.alias("failed_rules"),
                    (~base_failed & (F.size(failed) == 0)).alias("kept"))


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, measures and verdict.

    A null, empty or blank text has no words and fails.  Repeated rows are
    judged one by one; other columns are not returned, so none can clash.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    judged = measured.select("doc_id", "m", verdict(F.col("m"), thresholds).alias("v"))
    return judged.select("doc_id", "m.*", "v.*")


def spaced(text: Column) -> Column:
    """The text with a blank after every three letters of scripts that are written without blanks."""
    return F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED}{{1,3}})", "$1 ")).otherwise(text)


def keep_good(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged.

    Texts in scripts without blanks, such as Chinese or Thai, count three letters as a word.
    """
    return docs.where(let(measures(spaced(docs["text"])), lambda m: verdict(m, thresholds)).kept)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return judge(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
