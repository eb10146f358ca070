"""JSON helpers.

Messages are parsed once with ``from_json`` and flattened through a generator
(``inline``), so that later null checks read the parsed columns instead of
re-running the parser for every predicate the optimizer pushes down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numbers must be JSON numbers: the quoted text "NaN" is a string, not a number.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}


def as_text(col: Column | str) -> Column:
    """Binary message bytes decoded as UTF-8 text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and one well-formed JSON object, with nothing after it.

    Parsers stop at the end of the first value.  Inside an array, text after
    it either breaks the array or adds an element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    # The length function lets single quotes pass as quotes; only text that has any is parsed for them.
    broken = F.from_json(text, "broken string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"})
    quoted = F.when(text.contains("'"), broken["broken"].isNull()).otherwise(True)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & F.is_valid_utf8(text) & alone & quoted, F.lit(False))


def parse_flat(df: DataFrame, text: Column, schema: T.StructType, keep: list[str],
               options: dict | None = None, rename: T.StructType | None = None,
               quoted: str = "symbol", checked: bool = False) -> DataFrame:
    """Parse ``text`` against ``schema`` and return ``keep`` + the parsed fields.

    A field that is missing or of another JSON type is null; a value that is
    null, not JSON or not an object gives all-null fields, and no row is lost.
    ``rename`` re-labels the fields by position (for keys that differ only by
    case).  ``quoted`` is the key of the field ``symbol``, which must be JSON
    text: the parser would turn a number into text.  ``checked`` says that all
    rows are known to be JSON objects.
    """
    # The text is checked in a projection of its own, which is compiled; generators holding the parser are not.
    df = df.select(*keep, (text if checked else F.when(is_json_object(text), text)).alias("_json"))
    text = F.col("_json")
    parsed = F.from_json(text, schema, options or {})
    is_text = F.coalesce(text.rlike(f'"{quoted}"\\s*:\\s*"'), F.lit(False)).alias("_is_text")
    if rename is not None:
        parsed = parsed.cast(rename)
        schema = rename
    # A null struct would make inline emit no row: replace it by all-null fields.
    null_row = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    parsed = F.coalesce(parsed, null_row)
    flat = df.select(*keep, is_text, F.inline(F.array(parsed)))
    return flat.withColumn("symbol", F.when(F.col("_is_text"), F.col("symbol"))).drop("_is_text")
