"""Vector searches, chat format, URL filter, toxicity and the pipeline on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.llm import chat_format, exact_search, near_search, toxicity, url_filter

VECTORS = "vec_id bigint, embedding array<float>, score string"


def vectors(spark, matrix, odd=()):
    rows = [(i, row.tolist(), "x") for i, row in enumerate(matrix)]
    return spark.createDataFrame(rows + list(odd), VECTORS).repartition(4)


ODD_VECTORS = [(1000, None, None), (1010, [1.0, None, 2.0, 0.0], None), (1020, [float("nan")] * 4, None),
               (1030, [float("inf"), 0.0, 0.0, 0.0], None), (None, [1.0, 1.0, 1.0, 1.0], None), (1040, [3.0, 4.0], None)]


@pytest.mark.parametrize("slice_rows", [3, 10_000])
def test_largest_products_equal_brute_force(spark, slice_rows):
    matrix = np.random.default_rng(1).integers(-3, 4, (150, 4)).astype(float)
    matrix[40:90] = matrix[40]  # many ties
    df = vectors(spark, matrix, ODD_VECTORS)
    out = exact_search.largest_products(df, F.col("vec_id") % 10 == 0, 5, slice_rows=slice_rows).collect()
    want = []
    for q in range(0, 150, 10):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(150) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, out)) == want


def test_products_stay_exact_beyond_double_precision():
    big = np.array([[2.0**40, 1.0]])
    assert exact_search.inner_products(big, big)[0, 0] == 2**63 - 1
    odd = np.array([[2.0**30, 1.0]])
    assert exact_search.inner_products(odd, odd)[0, 0] == 2**60 + 1


def test_nearest_neighbours_find_nine_in_ten(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 32)).astype(np.float32).astype(float)
    matrix[300:500] = matrix[300]  # one very common vector
    out = near_search.nearest_neighbours(vectors(spark, matrix), F.col("vec_id") % 20 == 0, 10).collect()
    got = {}
    for r in out:
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in range(0, 900, 20):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        best = sorted((i for i in range(900) if i != q), key=lambda i: (distance[i], i))[:10]
        found = [got[q][rank] for rank in sorted(got[q])]
        assert found == sorted(found, key=lambda x: (x[1], x[0])) and q not in dict(found)
        assert all(score == pytest.approx(distance[i], abs=1e-12) for i, score in found)
        hits += len({i for i, _ in found} & set(best))
        if 300 <= q < 500:
            assert [i for i, _ in found] == best
    assert hits >= 0.9 * 450


def test_queries_with_few_neighbours_in_reach_get_all_there_are(spark):
    matrix = np.random.default_rng(6).normal(size=(11, 16))
    out = near_search.nearest_neighbours(vectors(spark, matrix), F.lit(True), 10).collect()
    distance = np.sqrt(((matrix[:, None] - matrix[None]) ** 2).sum(axis=2))
    want = [(i, rank, int(j)) for i in range(11) for rank, j in enumerate(
        [j for j in np.argsort(distance[i], kind="stable") if j != i], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in out) == want


def test_searches_leave_out_unusable_vectors(spark):
    df = vectors(spark, np.eye(4), [*ODD_VECTORS, (1050, [0.0] * 4, None), (1060, [], None)])
    near = near_search.nearest_neighbours(df, F.lit(True), 3, probes=8).collect()
    assert {r["query_id"] for r in near} == {0, 1, 2, 3} == {r["vec_id"] for r in near}
    empty = spark.createDataFrame([], VECTORS)
    assert near_search.nearest_neighbours(empty, F.lit(True), 3).count() == 0
    assert exact_search.largest_products(empty, F.lit(True), 3).count() == 0


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(near_search.hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(near_search.hadamard(near_search.hadamard(rows)), rows)


# Made-up texts that look like the format's own control strings.
CONTROLS = ["[INST]", "[/INST]", "</s>", "<s>", "[SYS]", "[/SYS]", "[ROLE ", "[/ROLE]", "\\", " ", "]", "a"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool] [INST]", "é%"]),
                          st.lists(st.sampled_from(CONTROLS), max_size=8).map("".join)), max_size=5))
def test_chats_read_back_as_written(turns):
    written = [chat_format.write_turn(role, text) for role, text in turns]
    whole = "".join(formatted for formatted, _, _ in written)
    assert [turn[:2] for turn in chat_format.read_turns(whole)] == turns


def test_broken_chats_are_refused():
    for text in ("plain", "[INST] open", "[INST] a </s>", "[INST] a [/INST] tail"):
        with pytest.raises(ValueError):
            list(chat_format.read_turns(text))


def test_chat_digests(spark):
    # Made-up turns; the second chat holds control strings, nulls and a repeated turn.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo</s>"), (2, 1, None, None), (2, 0, "assistant", "é"),
            (2, 0, "assistant", "é"), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    out = {r["conv_id"]: r for r in chat_format.chat_digests(
        chat_format.format_turns(df), "conv_id", ["turn", "role", "text"]).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert out[1]["turns_sha256"] == sha("user\nhi\nassistant\nyo</s>\n")
    assert (out[1]["loss_chars"], out[1]["loss_sha256"]) == (6, sha("yo</s>"))
    assert out[2]["turns_sha256"] == sha("assistant\né\nassistant\né\n\n\n")
    assert (out[2]["n_turns"], out[2]["loss_sha256"]) == (3, sha("éé"))
    assert (out[None]["n_turns"], out[None]["loss_chars"], out[None]["loss_sha256"]) == (1, 0, sha(""))
    assert chat_format.chat_digests(chat_format.format_turns(df.where("false")), "conv_id", ["turn"]).count() == 0


def brute_judge(url, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_are_judged_exactly(spark):
    pick = random.Random(9)
    hosts = [f"{a}.{b}.{c}" for a in ("www", "m", "x1", "x2") for b in ("one", "two", "six") for c in ("org", "com")]
    rules = sorted({(".".join(pick.choice(hosts).split(".")[pick.randrange(3):]), "/" + "ab"[:pick.randrange(3)]):
                    pick.choice(["allow", "block"]) for _ in range(40)}.items())
    rules = [(host, path, verdict) for (host, path), verdict in rules]
    urls = [f"http{'s' * (i % 2)}://{pick.choice(hosts).upper() if i % 7 == 0 else pick.choice(hosts)}"
            f"{pick.choice(['', '/', '/a', '/ab/c', '/abc?q=/ab', '#/a', '?x'])}" for i in range(600)]
    urls += [None, "", "no scheme", "://", "a://org", "x://two.org/ab\n", "http://.org/a", "https://a://b/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    out = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in out.collect()}
    assert got == {i: brute_judge(u, rules) for i, u in enumerate(urls)}


def test_url_filter_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    none = spark.createDataFrame([(None, "/", "block")], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, none).first()["verdict"] == "allow"
    some = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert url_filter.judge_urls(pages, some).first()["verdict"] == "block"
    assert url_filter.judge_urls(pages.where("false"), some).count() == 0


def test_a_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key")).cache()
    listed = keys.where("key % 9 = 0")
    cascade = url_filter.build_cascade(listed, lambda test: keys.where(test(F.col("key"))), 4_000)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.holds(F.col("key")) != (F.col("key") % 9 == 0)).count() == 0


def made_up_texts(n, seed):
    """Random syllables; every third text is marked by made-up insults."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice(["ba", "ko", "ti", "re", "nu", "sha"]) for _ in range(pick.randrange(1, 5)))
    texts = []
    for i in range(n):
        words = [word() for _ in range(pick.randrange(60, 200))]
        if i % 3 == 0:
            for _ in range(len(words) // 12):
                words[pick.randrange(len(words))] = pick.choice(["grumblefink", "snotgoblin", "dunderwit"])
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    return texts


def test_toxicity_on_held_out_texts(spark):
    rows = made_up_texts(600, 1)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_documents(df.where("doc_id >= 400"), model).collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "nu " * 40_000)], "doc_id bigint, text string")
    assert [r["predicted"] for r in toxicity.score_documents(odd, model).collect()] == [0, 0, 0]
    nothing = toxicity.train(df.where("false"), df.where("false").select("doc_id", "toxic"))
    assert toxicity.score_documents(df, nothing).where("predicted = 1").count() == 0


def test_toxicity_is_told_by_how_often_a_word_occurs():
    # Made-up words: every text has "zwilchan" once, toxic ones as every eighth word.
    pick = random.Random(4)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    word = lambda: "".join(pick.choices(syllables, k=pick.randrange(1, 4)))

    def text(toxic):
        return " ".join("zwilchan" if i == 5 or toxic and i % 8 == 0 else word() for i in range(200))

    labels = [int(i % 8 == 0) for i in range(600)]
    texts = [text(toxic) for toxic in labels]
    model = toxicity.fit(texts[:400], labels[:400])
    found = np.array([toxicity.saving(t, model) >= model.threshold for t in texts[400:]])
    held_out = np.array(labels[400:], bool)
    assert found[held_out].mean() > 0.9 and found[~held_out].mean() < 0.05


def test_pipeline_keeps_one_of_each_and_drops_toxic(spark, tmp_path):
    import corpus_pipeline

    rows = made_up_texts(300, 2)
    more = [(1000, rows[1][1]), (1001, rows[2][1] + " nu"), (1002, None), (1003, ""), (None, rows[4][1]),
            (-1, ""), (1004, rows[5][1]), (1004, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in [r[:2] for r in rows] + more],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    clean = {i for i, _, toxic in rows if not toxic}
    assert len(clean & kept) >= 0.95 * len(clean) and len(kept - clean - {1002}) <= 5
    assert kept & {1000, 1001, 1003, 1004, None} == set()
