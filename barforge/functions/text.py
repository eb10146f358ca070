"""Text formatting with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1: splits a double into two 26-bit halves.
_SPLIT = 134217729.0


def two_decimals(x: Column) -> Column:
    """A double as text with exactly two decimals, like C's ``%.2f``.

    The exact binary value is rounded half to even: 0.125 (exact in binary)
    gives "0.12", while 2.675, whose binary value lies just below, gives
    "2.67".  ``x * 100`` is computed as a rounded product plus its exact error
    (Dekker's product with a Veltkamp split), so a product that lands exactly
    on a half is resolved by the sign of the error.  The minus sign is kept
    ("-0.00" for small negatives).  From 1e15 on the whole part is split off,
    which is exact; from 2^63 on only the shortest digits that tell the double
    from others are given, then zeros.  Null and non-finite values give null.
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p)
    tie = (p - fl) == F.lit(0.5)
    cents = (F.when(tie & (err > 0), fl + 1)
              .when(tie & (err < 0), fl)
              .otherwise(F.rint(p))).cast("long")
    mag = F.abs(cents)
    body = F.concat((mag / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((mag % 100).cast("string"), 2, "0"))
    text = F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)
    size = F.abs(x)
    whole = F.floor(size)
    large = F.concat(F.when(x < 0, "-").otherwise(""), whole.cast("string"), F.lit("."),
                     F.lpad(F.rint((size - whole) * 100).cast("long").cast("string"), 2, "0"))
    return (F.when(size < F.lit(1e15), text).when(size < F.lit(2.0**63), large)
             .when(size < F.lit(float("inf")), F.format_string("%.2f", x)))
