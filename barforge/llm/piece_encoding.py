"""SentencePiece encoding and decoding of BPE models through prefix tables.

Every prefix of a word ends in exactly one token of the prefix's own encoding.
An automaton lists the pieces that end at each character; the one that is
compatible with the last token of the text before it is that token.  With the
last token of every prefix stored, the ids are read off backwards from the end.
The table grows by a bounded number of steps a character, so words of any
length take time in proportion to it.

Where no piece of the vocabulary runs across the borders of words, words are
encoded apart, and each task keeps the ids of the words it has seen.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.config import ship_by_value
from barforge.llm.columns import read_documents
from barforge.llm.word_encoding import slices

MODEL = "piece_bpe_32k.model"
BLANK = "▁"            # stands for a blank inside pieces

# Bounds of what a task remembers; beyond them it forgets, which costs time only.
MAX_WORDS = 500_000
MAX_WORD_CHARS = 100
MAX_PAIRS = 1_000_000

NEVER = float("inf")

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"

# Ways to cut texts into words, each with a border that no piece may run across:
# after Latin letters and before blanks, before blanks only, not at all.
WORDS = [(re.compile(word), re.compile(border)) for word, border in (
    (f"{BLANK}*[^{LATIN}{BLANK}]*[{LATIN}]*", f"[{LATIN}][^{LATIN}]|[^{BLANK}]{BLANK}"),
    (f"{BLANK}*[^{BLANK}]*", f"[^{BLANK}]{BLANK}"),
    (r"(?s:.+)", r"(?!)"))]

ENCODED = "doc_id long, ids array<int>"


class State(dict):
    """A state of the automaton, which maps the next character to the next state.

    It stands for the longest ending of the text so far that starts a piece
    and knows the pieces that end there with their lengths, longest first.
    """

    def __init__(self, model: PieceModel, text: str):
        self.model, self.text = model, text
        endings = (text[k:] for k in range(len(text)))
        self.pieces = [(piece, len(piece)) for piece in endings if piece in model.ids]

    def __missing__(self, char: str) -> State:
        text = self.text + char
        while text not in self.model.starts:
            text = text[1:]
        state = self.model.state(text)
        if text:
            self[char] = state
        return state


class PieceModel:
    """Pieces of a SentencePiece BPE model with byte fallback, and the merges that make them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = model = SentencePieceProcessor(model_file=path)
        self.ids, self.turn, self.surfaces = {}, {}, []
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        self.controls = {i for i in range(model.vocab_size()) if model.is_control(i)}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surfaces.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.turn[piece] = -model.get_score(i)      # pieces with lower turns are merged first
                self.surfaces.append(piece.replace(BLANK, " ").encode())
        self.end_id = model.eos_id()
        self.adds_blank = model.normalize("a") != "a"
        self.word = next(word for word, border in WORDS if not any(border.search(piece) for piece in self.ids))
        self.starts = {piece[:n] for piece in self.ids for n in range(len(piece) + 1)}
        self.state = lru_cache(None)(lambda text: State(self, text))
        self.edges = lru_cache(None)(self.edges)            # bounded by the vocabulary and single characters
        self.compatible = lru_cache(MAX_PAIRS)(self.compatible)
        self.seen: dict[str, bytes] = {}

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the left and at the right edge of a piece while it is merged from its characters.

        Each with the turn of the merge that replaces it.
        """
        parts = list(piece)
        left, right = [], []
        while len(parts) > 1:
            turn, k = min((self.turn.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if k == 0:
                left.append((parts[0], turn))
            if k == len(parts) - 2:
                right.append((parts[-1], turn))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [*left, (piece, NEVER)], [*right, (piece, NEVER)]

    def compatible(self, first: str, second: str) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border ever has its turn.

        Of merges with the same turn, the leftmost comes first.
        """
        rights, lefts = iter(self.edges(first)[1]), iter(self.edges(second)[0])
        (a, a_ends), (b, b_ends) = next(rights), next(lefts)
        while True:
            turn = self.turn.get(a + b, NEVER)
            if turn < a_ends and turn <= b_ends and turn < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                a, a_ends = next(rights)
            else:
                b, b_ends = next(lefts)

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as little-endian 32-bit integers."""
        last, state, compatible = [""], self.state(""), self.compatible
        for end, char in enumerate(word, 1):
            state = state[char]
            for piece, size in state.pieces:
                if end == size or compatible(last[end - size], piece):
                    last.append(piece)
                    break
            else:
                last.append(char)       # outside the vocabulary
        ids, end = [], len(word)
        while end > 0:
            piece = last[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text with an end id."""
        seen, ids = self.seen, []
        for word in self.word.findall(self.library.normalize(text or "")):
            found = seen.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(word) <= MAX_WORD_CHARS:
                    if len(seen) >= MAX_WORDS:
                        seen.clear()
                    seen[word] = found
            ids.append(found)
        return b"".join(ids) + np.int32(self.end_id).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the blank that encoding puts before it."""
        first = next((self.library.id_to_piece(i) for i in ids if self.surfaces[i]), "")
        runs = (b"".join(map(self.surfaces.__getitem__, run)) for _, run in groupby(ids, self.controls.__contains__))
        text = "".join(run.decode(errors="barforge.each_byte") for run in runs)
        return text[self.adds_blank and first.startswith(BLANK):]


def each_byte(error: UnicodeError) -> tuple[str, int]:
    """Decoding goes on one byte after a faulty one."""
    return "�", error.start + 1


def load(path: str) -> PieceModel:
    """This Python worker's model of a file.

    Workers outlive tasks, but code that is sent with a task gets new globals
    each time; so models are kept in a module entry of the interpreter.
    """
    codecs.register_error("barforge.each_byte", each_byte)
    models = sys.modules.setdefault("barforge_piece_models", ModuleType("barforge_piece_models")).__dict__
    if path not in models:
        models[path] = PieceModel(path)
    return models[path]


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (with an end id) of every row, as the ``sentencepiece`` library encodes its ``text``.

    ``model`` is the path of a BPE model with byte fallback.  Null and empty
    texts have the end id alone; rows with a null or repeated ``doc_id`` are
    encoded like any other, and further columns are left out.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in slices(batches):
            ids = [pieces.encode(text) for text in batch.column("text").to_pylist()]
            starts = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="int32")
            values = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(starts, values)],
                                             ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Rows of :func:`encode` with the ``text`` their ids stand for; null ids give an empty text."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in slices(batches):
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"{ENCODED}, text string")


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode(encode(read_documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
