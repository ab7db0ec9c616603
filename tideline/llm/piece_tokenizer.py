"""Encoding and decoding text with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reports, for each position of a word,
every piece that ends there. One pass keeps the best score up to each position,
so the segmentation with the highest total score comes out. Characters without a
piece are spelled in bytes, and decoding gives back exactly the text encoded.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import ship_package

SPACE = "▁"
# A lone surrogate never occurs in a text; it stands for a literal SPACE character.
LITERAL_SPACE = "\ud800"
# Scores below this mark pieces that are never to be chosen.
UNUSABLE = -1e8
# Distinct words kept per Python worker (about 60 MB), and documents encoded before handing on.
CACHED_WORDS, BATCH_DOCS = 300_000, 500


class PieceTokenizer(dict):
    """Piece ids (little-endian 32-bit) of words, each worked out once.

    ``model`` is the content of a SentencePiece model file with byte pieces whose
    other pieces hold no space after their first character. Models built by
    merging pairs give ranks for scores; a rank then counts as the logarithm of the
    frequency that Zipf's law gives it, so that one long piece can beat two short ones.
    """

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = pieces.get_piece_size()
        usable = {i: pieces.get_score(i) for i in range(n) if pieces.get_score(i) > UNUSABLE and not (
            pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))}
        if all(score == int(score) for score in usable.values()):
            usable = {i: -math.log(2.7 - score) for i, score in usable.items()}
        self.automaton = ahocorasick.Automaton()
        for i, score in usable.items():
            piece = pieces.id_to_piece(i)
            if SPACE in piece[1:]:
                raise ValueError(f"piece {piece!r} spans words")
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        self.spelled = min(usable.values()) - 10
        self.byte_ids = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.content = [pieces.id_to_piece(i).replace(SPACE, " ").encode() if i in usable else b"" for i in range(n)]
        for b, i in enumerate(self.byte_ids):
            self.content[i] = bytes([b])

    def best_pieces(self, word: str) -> list[int]:
        """The segmentation of ``word`` with the highest total score."""
        best, last = [0.0], [(0, -1)]  # for each position: score, and length and id of the last piece

        def reach(position: int) -> None:
            while len(best) <= position:
                best.append(best[-1] + self.spelled)
                last.append((1, -1))

        for end, (length, score, i) in self.automaton.iter(word):
            reach(end + 1)
            if best[end + 1 - length] + score > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - length] + score, (length, i)
        reach(len(word))
        ids, at = [], len(word)
        while at:
            length, i = last[at]
            at -= length
            if i >= 0:
                ids.append(i)
            else:
                char = SPACE if word[at] == LITERAL_SPACE else " " if word[at] == SPACE else word[at]
                ids.extend(self.byte_ids[b] for b in reversed(char.encode()))
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        self[word] = np.array(self.best_pieces(word), "<i4").tobytes()
        return self[word]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``; a space is put before it, as the pieces of first words have one."""
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", " " + SPACE).replace("\n", " \n ")
        return np.frombuffer(b"".join(map(self.__getitem__, marked.split(" "))), "<i4")

    def decode(self, ids) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.content.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def _per_batch(spark, model_path: str, method: str, returns: str):
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def convert(values: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(model.value)

        def one(value):
            if len(tokenizer) > CACHED_WORDS:
                tokenizer.clear()
            return getattr(tokenizer, method)(value)

        return values.map(one, na_action="ignore")

    return F.pandas_udf(convert, returns)


def encode_text(docs: DataFrame, text: Column, model_path: str) -> Column:
    """Piece ids of ``text`` in ``docs``: an array of integers; empty for empty and null texts.

    ``model_path`` names the model file on the driver's machine."""
    return _per_batch(docs.sparkSession, model_path, "encode", "array<int>")(F.coalesce(text, F.lit("")))


def decode_ids(docs: DataFrame, ids: Column, model_path: str) -> Column:
    """The text of an array of piece ids; null for null."""
    return _per_batch(docs.sparkSession, model_path, "decode", "string")(ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, piece ``ids`` and whether decoding them gives the text again (``restored``) for every document.

    For whole tables: each text is encoded once, and workers hold few documents at a
    time. A null text counts as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("restored", T.BooleanType())])

    def convert(batches):
        tokenizer = _tokenizer(model.value)
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            if len(tokenizer) > CACHED_WORDS:
                tokenizer.clear()
            texts = [text.as_py() or "" for text in batch.column(1)]
            ids = [tokenizer.encode(text) for text in texts]
            restored = [tokenizer.decode(i) == text for i, text in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())],
                names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(convert, schema)
