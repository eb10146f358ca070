"""Column helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII white-space characters: blank and these.
OTHER_WHITE_SPACE = "\t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text in order; none for null.

    Plain replacements and a one-character split are several times faster than
    splitting at a regular expression.
    """
    text = F.coalesce(text, F.lit(""))
    for space in OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``docs`` has that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and texts of the stored ``documents`` table."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
