"""The quality model on held-out texts, and its parts against direct computations."""

import random

import numpy as np
from pyspark.sql import functions as F

from tideline.llm import quality
from tideline.llm.queries import good_documents


def made_up_texts(n, seed):
    """Sentences of random words; every fourth text is a list, shouted or one word over and over."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice(["ba", "ko", "ti", "ré", "nu", "sha"]) for _ in range(pick.randrange(1, 5)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(pick.randrange(20, 150))]
        if i % 4:
            text = " ".join(w + pick.choice(["", "", "", "", ",", ".\n"]) for w in words)
        else:
            text = pick.choice([" | ".join(words), " ".join(words).upper(), " ".join(words[:3] * 20)])
        rows.append((i, text, int(i % 4 > 0)))
    return rows


def test_quality_of_held_out_texts(spark):
    df = spark.createDataFrame(made_up_texts(800, 1), "doc_id bigint, text string, quality int").repartition(3)
    measured = quality.with_statistics(df)
    assert measured.columns == ["doc_id", "quality", "statistics"]
    scored = quality.score_statistics(measured, quality.fit(measured.where("doc_id < 500"))).where("doc_id >= 500")
    rows = scored.collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x" * 300_000), (4, "\x00"), (None, "a b")],
                                "doc_id bigint, text string")
    model = quality.fit(measured)
    assert quality.score_statistics(quality.with_statistics(odd), model).where("score between 0 and 1").count() == 6
    assert quality.score_statistics(quality.with_statistics(odd.where("false")), model).count() == 0
    unknown = quality.score_statistics(measured, quality.fit(measured.where("false")))
    assert unknown.select("score").distinct().collect() == [(0.5,)]
    only_good = quality.score_statistics(measured, quality.fit(measured.where("quality = 1")))
    assert only_good.where("score < 0.99").count() == 0


def test_summed_equations_give_the_weights_of_all_rows_at_once(spark):
    rows = np.random.default_rng(2).normal(size=(500, len(quality.STATISTICS)))
    label = (rows[:, 0] ** 2 > 1).astype(float)
    model = quality.QualityModel(np.zeros(rows.shape[1]), np.ones(rows.shape[1]), None, None)
    df = spark.createDataFrame([(i % 5, r, y) for i, (r, y) in enumerate(zip(rows.tolist(), label.tolist()))],
                               "fold int, statistics array<double>, label double").repartition(7)
    features = np.c_[model.features(rows), label]
    sums = quality.normal_equations(df, model)
    assert np.allclose(sums.sum(axis=0), features.T @ features)
    assert np.allclose(sums[3], features[3::5].T @ features[3::5])


def test_isotonic_curve_is_the_closest_rising_one():
    random_rates = np.random.default_rng(4)
    n, x = random_rates.integers(1, 9, 40), np.arange(40) / 40
    good = random_rates.binomial(n, x)
    at, curve = quality.isotonic(x, n, good)
    assert (np.diff(curve) > 0).all() and (np.diff(at) > 0).all()
    # Min-max formula for the isotonic fit at each point.
    mean = lambda a, b: good[a:b].sum() / n[a:b].sum()
    fitted = [max(min(mean(a, b) for b in range(i + 1, 41)) for a in range(i + 1)) for i in range(40)]
    assert np.allclose(np.unique(np.round(fitted, 9)), np.round(curve, 9))


def test_held_out_documents_of_the_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = good_documents(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    judged = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count(F.lit(1))).first()
    assert judged[0] > 0.97 and judged[1] > 500
