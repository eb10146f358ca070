"""Fill-in-middle training texts: cut at unit borders and put the middle last.

A text is a run of lines.  Two drawn line numbers part it into prefix, middle
and suffix, and the parts are joined with marks in an order that shows a model
both sides before the middle.

To find a cut, fixed blocks of the text's bytes are counted into a Fenwick tree:
the lines that end in each and the code points that start in it.  A descent by
halving steps finds the block that holds a border, and only that block is
searched for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import ship_by_value
from barforge.llm.columns import let, read_documents

BLOCK = 4096            # bytes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"

CUTS = "n long, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class Rule:
    """Of all texts, ``percent`` are rearranged, and ``suffix_first`` percent of those begin with the suffix."""
    seed: int = 7
    percent: int = 100
    suffix_first: int = 50


class LineTree:
    """Fenwick tree over the blocks of a text: ``[lines that end, code points that start]`` of each node's blocks."""

    def __init__(self, text: bytes):
        self.text = text
        self.starts_point = (np.frombuffer(text, np.int8) if text else np.empty(0, np.int8)) >= -64
        self.nodes = [[0, 0]]
        for at in range(0, len(text), BLOCK):
            self.nodes.append([text.count(b"\n", at, at + BLOCK),
                               int(np.count_nonzero(self.starts_point[at:at + BLOCK]))])
        if text and not text.endswith(b"\n"):
            self.nodes[-1][0] += 1      # a last line needs no line end
        self.lines = sum(lines for lines, _ in self.nodes)
        for at in range(1, len(self.nodes)):
            above = at + (at & -at)
            if above < len(self.nodes):
                self.nodes[above] = [a + b for a, b in zip(self.nodes[above], self.nodes[at])]

    def code_points_before(self, line: int) -> int:
        """Code points of the first ``line`` lines."""
        block = points = 0
        step = 1 << len(self.nodes).bit_length()
        while step := step >> 1:
            if block + step < len(self.nodes) and self.nodes[block + step][0] < line:
                block += step
                line, points = line - self.nodes[block][0], points + self.nodes[block][1]
        at = start = block * BLOCK
        for _ in range(line):
            at = self.text.find(b"\n", at) + 1 or len(self.text)
        return points + int(np.count_nonzero(self.starts_point[start:at]))


def cut(text: bytes, draws: list[int]) -> tuple[int, int, int]:
    """Lines of a text, and the code points of its prefix and its middle for two drawn numbers."""
    tree = LineTree(text)
    first, second = (tree.code_points_before(line) for line in sorted(draw % (tree.lines + 1) for draw in draws))
    return tree.lines, first, second - first


def rearrange(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    ``n`` counts the lines.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``: the text as it is, when it is empty or
    null, has one of the marks in it, or is not drawn.  Numbers are drawn from
    the hash of ``doc_id``, so rows that share an id are cut at the same draws;
    a null id draws as an empty one.  Further columns are left out.
    """
    ship_by_value()

    @F.pandas_udf(CUTS)
    def cuts(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = [cut(t.encode(), [a, b]) for t, a, b in zip(text, first, second)]
        return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])

    digest = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), digest.alias("_digest"))
    form = (F.when((F.col("_text") == "") | F.col("_text").rlike(MARK) | (draws[2] % 100 >= rule.percent), "plain")
            .when(draws[3] % 100 < rule.suffix_first, "spm").otherwise("psm"))
    found = drawn.select("doc_id", "_text", form.alias("form"), cuts("_text", draws[0], draws[1]).alias("_cut"))
    start, size = F.col("_cut.prefix_chars").cast("int"), F.col("_cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("_text", F.lit(1), start))
    suffix = F.concat(F.lit(SUFFIX), F.substring("_text", start + size + 1, F.length("_text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("_text", start + 1, size))
    moved = F.col("form") != "plain"
    return found.select(
        "doc_id", "_cut.n", "form", F.when(moved, F.col("_cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("_text")).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` turned into ``output``."""
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    joined = let(F.split(output, MARK), lambda parts: F.array_join(F.transform(order, lambda k: parts[k]), ""))
    return F.when(form == "plain", output).otherwise(joined)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every stored document's training text and of the text restored from it."""
    done = rearrange(read_documents(spark, tables_dir))
    digests = let(F.struct("output", "form"), lambda x: F.struct(
        F.sha2(x["output"].cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(x["output"], x["form"]).cast("binary"), 256).alias("restored_sha256")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digests.alias("_digests")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "_digests.output_sha256", "_digests.restored_sha256")
