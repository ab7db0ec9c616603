"""Phrase mining against exact counts of every phrase, and words against regular expressions."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tideline.llm import phrases
from tideline.llm.words import byte_kinds, slices, split_words

DOCS = "doc_id bigint, text string, lang string"


def brute_phrases(rows, threshold=10):
    """Every phrase counted in a dictionary; exact integers throughout."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        good = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        for p, a in good.items():
            if any(q[i:i + 2] == p and 100 * b >= 50 * a for q, b in good.items() if len(q) == 3 > len(p) for i in (0, 1)):
                continue
            score, _, l, r = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                 for k in range(1, len(p)))
            found.append((lang, " ".join(p), a, l, r, total[lang], score))
    return found


def made_up_rows():
    """Random texts over few words, with borders, odd white space and letters outside ASCII."""
    pick = random.Random(8)
    words = ["Aa", "bb", "cé", "d", "É", "ff g", "数据", "h-h", "\x00i"]
    rows = []
    for i in range(300):
        text = "".join(pick.choices(words, [9, 5, 5, 3, 3, 1, 1, 1, 1])[0] + pick.choices(
            [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\v"], [40, 2, 2, 3, 2, 2, 1, 1])[0] for _ in range(pick.randrange(30)))
        rows.append((i, text, pick.choice(["en", "en", "en", "fr", None, "und"])))
    return [*rows, (None, None, "en"), (5, "", None), (7, " \t", "fr"), (8, "x y " * 50_000, "de"), rows[0], rows[0]]


def test_collocations_equal_exact_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).withColumn("a", F.lit(1)).repartition(4)
    found = phrases.collocations(docs)
    want = brute_phrases(rows)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)
    best = [tuple(r) for r in phrases.best_phrases(found, 5).orderBy("lang", "rank").collect()]
    ranked = sorted(want, key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    assert best == [(*row, i + 1) for lang in ("de", "en", "fr", "und") for i, row in
                    enumerate([r for r in ranked if r[0] == lang][:5])]
    assert phrases.collocations(docs.where("false")).count() == 0


def test_a_summary_loses_no_frequent_key():
    random_keys = np.random.default_rng(3)
    keys = random_keys.zipf(1.3, 60_000).astype(np.uint64) % np.uint64(20_000)
    threshold, truth = 50, Counter(keys.tolist())
    summary = phrases.MisraGries(len(keys) // threshold + 1)
    for part in np.split(keys, 60):
        summary.add(*np.unique(part, return_counts=True))
    held, counts = summary.merge()
    assert len(held) <= summary.capacity and 0 < summary.error < threshold
    assert {k for k, n in truth.items() if n >= threshold} <= set(held.tolist())
    assert all(n <= truth[k] <= n + summary.error for k, n in zip(held.tolist(), counts.tolist()))


def test_phrases_of_a_large_batch_are_held_in_parts():
    pick = np.random.default_rng(5)
    texts = [" ".join(map(str, pick.integers(0, 50_000, 400))) for _ in range(4_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * len(texts))], ["text", "lang"])
    found = 0
    tracemalloc.start()
    try:
        for words, _, lang_of in phrases._slices_with_languages([batch], "text", "lang"):
            found += sum(len(keys) for _, keys in phrases.phrase_keys(words, lang_of.astype(np.uint64), 3))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts) * (400 + 399 + 398)
    assert peak < 10 * batch.nbytes


def test_words_equal_a_regular_expression():
    texts = ["", None, "Ab,c", "d", " e", "f ", "É数 x,,y", "  ", "Z"]
    batch = pa.RecordBatch.from_arrays([pa.array(["left out", *texts])], ["text"]).slice(1)
    for part in (batch, *slices(batch, "text", 3)):
        words = split_words(part.column("text"), byte_kinds(b" ", b","))
        got = [(int(t), words.vocabulary[i].decode()) for t, i in zip(words.text, words.ids)]
        lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
        assert got == [(i, lower(w)) for i, text in enumerate(part.column("text").to_pylist())
                       for w in re.findall("[^ ,]+", text or "")]
    assert sum(p.num_rows for p in slices(batch, "text", 3)) == len(texts)
