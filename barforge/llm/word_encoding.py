"""BPE encoding and decoding through a table of distinct words.

Text repeats its words far more often than it invents new ones, and the
tokenizer never joins text across white space.  So texts are split into words,
every distinct word is encoded once by each Python worker, and the ids are joined back
by the words' positions.  Decoding joins ids to their pieces in the same way.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import ship_by_value
from barforge.llm.columns import read_documents

TOKENIZER = "word_bpe_49k.json"
END_ID = 1          # closes every document in packed sequences and token files

# Distinct words a Python worker keeps encoded; beyond it the table starts
# afresh, which costs time but never changes an id.
MAX_WORDS = 700_000

PUNCTUATION = "!#$%&*+,-./:;<=>?@\\^_`|~()[]{}\""

# Byte-level tokenizers write each UTF-8 byte as one printable character: as
# itself where Latin-1 prints it, else as the next character from U+0100 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = [*range(256)]
for _n, _byte in enumerate(sorted({*range(256)} - PRINTED)):
    BYTE_CHARS[_byte] = 256 + _n


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def latin(text: str) -> bool:
    """Whether a text is letters of the Latin blocks below U+0250 only, and not empty."""
    return text.isalpha() and max(text) < "\u0250"


class WordTable(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit integers.

    For byte-level BPE tokenizers with word ends, which lower-case text and drop white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word.

        Punctuation after a Latin letter is always a part of its own, and a
        word of Latin letters needs no further splitting or normalising.
        """
        text = word.decode()
        stem = text.rstrip(PUNCTUATION)
        if len(stem) < len(text) and latin(stem[-1:]) and "<|" not in text:
            found = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            plain = text.lower()
            if latin(plain):
                ids = [t.id for t in self.model.tokenize(plain.encode().decode("latin-1").translate(BYTE_CHARS))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = array("I", ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text is an empty one.

        ``bytes.split`` parts at ASCII white space only, where the tokenizer
        always parts too; any other white space stays inside a word for the
        tokenizer to deal with.
        """
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def word_table(path: str) -> WordTable:
    """This Python worker's table for a tokenizer file.

    Workers outlive tasks, but code that is sent with a task gets new globals
    each time; so the tables are kept in a module entry of the interpreter.
    """
    tables = sys.modules.setdefault("barforge_word_tables", ModuleType("barforge_word_tables")).__dict__
    if path not in tables:
        tables[path] = WordTable(path)
    return tables[path]


class PieceTable:
    """The pieces of all ids, joined by blanks as the tokenizer's own ``decode`` does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode(docs: DataFrame, tokenizer: str, kind: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit or another NumPy ``kind``) of every row.

    ``tokenizer`` is the path of a tokenizer file.  Null and empty texts have
    no ids; rows with a null or repeated ``doc_id`` are encoded like any other.
    A worker holds one word table and a few hundred texts at a time.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        for batch in slices(batches):
            ids = [table.encode(t) for t in batch.column("text").to_pylist()]
            if kind != "<u4":
                ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of :func:`encode` with the ``text`` their ids stand for."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(tokenizer)
        for batch in slices(batches):
            texts = [table.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    tokenizer = tokenizer_path()
    decoded = decode(encode(read_documents(spark, tables_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
