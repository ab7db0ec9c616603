"""Telling good documents from poor ones by simple statistics of their text.

A Gaussian kernel over the statistics finds poor texts that stand out in any direction.
Random Fourier features turn it into a linear model: each task adds up the products of its
own rows, the sums of all tasks give the ridge weights, and only these sums, whose size
does not depend on the data, reach the driver. An isotonic curve then makes scores into
probabilities. It is fitted to scores of rows that the scoring weights had not seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import written
from tideline.session import ship_package

FEATURES, WIDTH, RIDGE, FOLDS = 512, 3.0, 1.0, 5
# Labelled rows that one task adds up, and rows of a sum that travel together.
SUMMED_ROWS, BLOCK = 200_000, 64
# Statistics further than this many standard deviations from the mean count as this far.
FARTHEST = 4.0
# Scores are counted in steps of this size before the curve is fitted.
STEP = 1 / 512

UPPER, LETTER, DIGIT = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = DIGIT[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
LEAD = np.arange(256) // 64 != 2  # bytes that begin a character
STATISTICS = [
    "words", "word length", "short words", "distinct words", "most frequent word", "repeated neighbours",
    "repeated pairs", "capitals", "digits", "symbols", "exclamation marks", "sentence ends", "commas",
    "words without letters", "line length", "repeated lines", "beyond ASCII", "compression",
]


def statistics(text: str) -> list[float]:
    """The numbers named in ``STATISTICS`` for a whole text. An empty text has only zeros."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, bytes_of = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, letters = bytes_of[LEAD].sum(), max(bytes_of[LETTER & LEAD].sum(), 1)
    lower = data.lower().split()
    often = Counter(lower)
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = bytes_of[33:127].sum() - bytes_of[DIGIT].sum() - bytes_of[65:91].sum() - bytes_of[97:123].sum()
    return [
        np.log1p(n), np.log1p(letters / n), sum(len(w) <= 3 for w in words) / n,
        np.log1p(len(often)) / np.log1p(n), max(often.values()) / n,
        sum(map(bytes.__eq__, lower, lower[1:])) / n, 1 - len(set(zip(lower, lower[1:]))) / max(n - 1, 1),
        bytes_of[UPPER].sum() / letters, bytes_of[DIGIT].sum() / size,
        np.log1p(symbols / n), np.log1p(bytes_of[ord("!")] / n), np.log1p(bytes_of[[46, 33, 63]].sum() / n),
        np.log1p(bytes_of[44] / n), sum(w.isascii() and not any(map(LETTER.__getitem__, w)) for w in often) / len(often),
        np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
        bytes_of[192:].sum() / letters, np.log(len(zlib.compress(data, 1)) / len(data)),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` (replaced if present) in place of the text, which is read whole.
    Null texts count as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.withColumn("statistics", measured(F.coalesce(text_col, F.lit("")))).drop(text_col)


@dataclass(frozen=True)
class QualityModel:
    """``curve`` is the isotonic curve: scores and the share of good documents there."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        random = np.random.default_rng(0)
        directions = random.normal(size=(rows.shape[1], FEATURES)) / WIDTH
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        near = np.clip((rows - self.mean) / self.scale, -FARTHEST, FARTHEST)
        return np.c_[np.cos(near @ directions + shift) * np.sqrt(2 / FEATURES), np.ones(len(rows))]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, *self.curve)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """Per fold, the sum of products of all features and the label with each other.

    ``labelled`` has ``fold``, ``statistics`` and ``label``. Tasks add up their own rows
    first; sums travel in blocks of ``BLOCK`` rows."""
    size = FEATURES + 2

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            fold, label = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
            rows = np.c_[model.features(_rows(batch.column("statistics"))), label] if len(fold) else np.zeros((0, size))
            for f in range(FOLDS):
                sums[f] += rows[fold == f].T @ rows[fold == f]
        blocks = [(f * size + at, sums[f, at:at + BLOCK].tobytes()) for f in range(FOLDS) for at in range(0, size, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["at", "sums"])

    def add_sums(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_buffer()) for s in parts["sums"])
        return pa.table({"at": parts["at"][:1], "sums": [total.tobytes()]})

    total = np.zeros((FOLDS * size, size))
    for at, sums in labelled.mapInArrow(add_rows, "at bigint, sums binary").groupBy("at").applyInArrow(
            add_sums, "at bigint, sums binary").toLocalIterator():
        block = np.frombuffer(sums).reshape(-1, size)
        total[at:at + len(block)] = block
    return total.reshape(FOLDS, size, size)


def ridge(sums: np.ndarray) -> np.ndarray:
    products = sums[:-1, :-1] + RIDGE * np.diag(np.r_[np.ones(FEATURES), 0])
    return np.linalg.lstsq(products, sums[:-1, -1], rcond=None)[0]


def isotonic(scores: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares of good rows: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for score, n, hits in sorted(zip(scores.tolist(), rows.tolist(), good.tolist())):
        pools.append([score * n, n, hits])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    held = np.array(pools)
    return held[:, 0] / held[:, 1], held[:, 2] / held[:, 1]


def fit(labelled: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """A model from rows with ``statistics`` and a label, 1 for good documents and 0 for poor ones.

    All rows are used; rows without a label are left out. The curve is fitted to scores that
    the weights of the other folds give, folds being dealt by the id. Without any labelled row every document
    gets 0.5."""
    labelled = written(labelled.where(F.col(label_col).isNotNull()).select(
        F.pmod(F.xxhash64(id_col), F.lit(FOLDS)).cast("int").alias("fold"), "statistics",
        F.col(label_col).cast("double").alias("label")), "labelled-statistics")
    spread = labelled.agg(F.count(F.lit(1)), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                               for i in range(len(STATISTICS)))).first()
    if not spread[0]:
        nothing = np.zeros(len(STATISTICS))
        return QualityModel(nothing, nothing + 1, np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    mean, scale = np.array(spread[1:], float).reshape(2, -1)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1), np.zeros(0), (np.zeros(0), np.zeros(0)))
    sums = normal_equations(labelled.coalesce(max(1, spread[0] // SUMMED_ROWS)), model)
    others = np.array([ridge(sums.sum(axis=0) - part) for part in sums])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.einsum("ij,ij->i", model.features(_rows(batch.column("statistics"))),
                                   others[batch.column("fold").to_numpy()])
                step = np.round(np.clip(scores, -1, 2) / STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    steps = labelled.mapInArrow(unseen, "step bigint, label double").groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).toPandas()
    curve = isotonic(steps["step"].to_numpy() * STEP, steps["n"].to_numpy(), steps["good"].to_numpy())
    return QualityModel(model.mean, model.scale, ridge(sums.sum(axis=0)), curve)


def score_statistics(measured: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``measured`` with ``score``, the probability of being good, and ``predicted`` (1 from ``least``
    on), replaced if present. Rows without statistics count as empty texts."""
    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    empty = F.array(*[F.lit(0.0)] * len(STATISTICS))
    return measured.withColumn("score", probability(F.coalesce("statistics", empty))).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
