"""Packing tokenized documents into training sequences of a fixed length.

Harmonic packing: lengths fall into classes by how many pieces of that length fit
into one sequence (1, 2, 3, 4, 6, 8, 12, ...), and every sequence of a class takes
exactly that many. Workers fill sequences from their own share of a class
without asking each other. Documents are cut so that their pieces nearly fill
their classes, which keeps both padding and cuts few.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tideline.llm.common import written
from tideline.session import ship_package

CAPACITY = 4096
# Padding tokens that one more cut must save to be worth it.
CUT_PRICE = 12
# Pieces of a class, and sequences they fill, that one worker packs by itself (64 MB of ids).
SHARE_ROWS, SHARE_SEQUENCES = 100_000, 4_096
# Distinct words kept per Python worker (about 60 MB), and documents tokenized before handing on.
CACHED_WORDS, BATCH_DOCS = 300_000, 500


class WordIds(dict):
    """Token ids (little-endian 32-bit) of words, each worked out once.

    For tokenizers that drop white space and ignore case, so that a text's ids are
    those of its words in a row. ``spec`` is the tokenizer's JSON."""

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        # Byte-level models spell bytes as characters: printable ones as themselves, the rest from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.spelling = {b: 256 + i for i, b in enumerate(rest)}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, word: bytes) -> bytes:
        # Most new words are plain: lower-case ASCII letters, which byte-level models spell as themselves.
        if word.isalpha() and word.islower():
            ids = self.merged(word.decode())
        elif word[-1:] in (b".", b",") and word[:-1].decode().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                # Lower-case letters only: normalizing and splitting would change nothing.
                ids = self.merged(word.decode("latin-1").translate(self.spelling))
            else:
                ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def merged(self, spelled: str) -> bytes:
        """Ids of one word in the model's own spelling."""
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(spelled)])

    def of_text(self, text: str) -> bytes:
        return next(self.of_texts([text]))

    def of_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text. A word that comes again in the same call is looked up only once."""
        data = [text.encode() for text in texts]
        # Special tokens are told by case.
        data = [(text if b"<|" in text else text.lower()).replace(b"\n", b" ") for text in data]
        words = pc.split_pattern(pa.array(data, pa.large_binary()), pattern=" ")
        told = words.values.dictionary_encode()
        ids = [self[word] for word in told.dictionary.to_numpy(zero_copy_only=False)]
        placed = pa.array(ids, pa.large_binary()).take(told.indices)
        _, offsets, joined = placed.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist()
        joined = memoryview(joined or b"")
        for start, end in zip(ends, ends[1:]):
            yield bytes(joined[start:end])


@lru_cache(1)
def _word_ids(spec: str) -> WordIds:
    return WordIds(spec)


@lru_cache
def class_sizes(capacity: int) -> list[int]:
    """How many pieces a sequence takes, for each class: 1, 2, 3 and their doubles."""
    return sorted({c << i for c in (1, 3) for i in range(capacity.bit_length()) if c << i <= capacity})


@lru_cache
def cut_lengths(capacity: int, price: int = CUT_PRICE) -> np.ndarray:
    """For each length up to ``capacity`` the first piece to cut off so that padding
    plus ``price`` per piece is least over the whole length."""
    length = np.arange(1, capacity + 1)
    classes = np.array(class_sizes(capacity))
    fit = classes[np.searchsorted(classes, capacity // length, "right") - 1]
    cost = (capacity - fit * length) / fit + price
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for n in length:
        total = cost[:n] + best[n - 1::-1]
        first[n] = total.argmin() + 1
        best[n] = total[first[n] - 1]
    return first


def cut_up(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document with ``tokens`` ids."""
    at, first = 0, cut_lengths(capacity)
    while at < tokens:
        size = int(first[min(tokens - at, capacity)]) if tokens - at < capacity else capacity
        yield at, size
        at += size


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None,
                 end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``capacity`` ids.

    Returns ``id_col``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit integers) and ``doc_tokens``. ``end_id`` closes
    every document; a null text counts as empty. ``tokenizer_path`` names a
    ``tokenizers`` JSON file on the driver's machine, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names; it must be a word
    tokenizer (see :class:`WordIds`).
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = _word_ids(spec.value)
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            if len(words) > CACHED_WORDS:
                words.clear()
            row, starts, lengths, ids, totals = [], [], [], [], []
            for i, data in enumerate(words.of_texts(text.as_py() or "" for text in batch.column(1))):
                data += end
                total = len(data) // 4
                for start, length in cut_up(total, capacity):
                    row.append(i)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(data[4 * start:4 * (start + length)])
                    totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Place ``pieces`` (column ``length``, 1 to ``capacity``) into sequences.

    Adds ``sequence_id`` and ``offset`` (tokens before the piece in its sequence).
    ``order`` names columns that tell pieces apart; they decide a piece's share and
    place. Each share of each class leaves at most one sequence short of pieces.
    """
    fit = F.greatest(*[F.when(F.col("length") * n <= capacity, n) for n in class_sizes(capacity)])
    pieces = written(pieces.withColumn("_fit", fit.cast("bigint")), "pieces")
    share = F.least(F.lit(share_rows), F.col("_fit") * SHARE_SEQUENCES)
    shares = pieces.groupBy("_fit").agg(F.count(F.lit(1)).alias("_n")).select(
        "_fit", F.ceil(F.col("_n") / share).alias("_shares"))
    # One row for each class, a few dozen at most.
    dealt = pieces.join(F.broadcast(shares), "_fit").withColumn("_share", F.pmod(F.xxhash64(*order), "_shares"))
    place = F.row_number().over(Window.partitionBy("_fit", "_share").orderBy(*order)) - 1
    filled = dealt.withColumn("_place", place).withColumn("_sequence", F.floor(F.col("_place") / F.col("_fit")))
    before = Window.partitionBy("_fit", "_share", "_sequence").orderBy("_place").rowsBetween(
        Window.unboundedPreceding, -1)
    return filled.withColumns({
        "offset": F.coalesce(F.sum("length").over(before), F.lit(0)),
        "sequence_id": F.expr("shiftleft(_fit, 44) + shiftleft(_share, 20) + _sequence"),
    }).drop("_fit", "_shares", "_share", "_place", "_sequence")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``sequence_id``, ``ids`` (binary) and ``tokens``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part.ids))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("tokens"))
