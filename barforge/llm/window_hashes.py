"""Hashes of words and of windows of words, for tasks that look for repeated text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barforge.config import ship_by_value

MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit hash of two, order included."""
    x = a * MIX + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; ``bytes.split`` parts at ASCII white space only."""
    from xxhash import xxh3_64_intdigest
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` elements, by doubling; the last step may overlap."""
    if len(hashes) < width:
        return hashes[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = mix(hashes[:len(hashes) - step], hashes[step:])
        done += step
    return hashes


def map_rows(df: DataFrame, schema: str | StructType,
             rows: Callable[[pa.RecordBatch], list], at_once: int = 500) -> DataFrame:
    """``rows(batch)`` gives the columns of ``schema`` for a few rows of ``df`` at a time."""
    from pyspark.sql.pandas.types import to_arrow_schema
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                columns = rows(batch.slice(start, at_once))
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)
