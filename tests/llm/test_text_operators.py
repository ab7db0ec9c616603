"""Line dedup, near-duplicates, sharding, packing and tokenizing on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import line_dedup, packing, piece_tokenizer, queries, sharding, simhash

DOCS = "doc_id bigint, text string, score double"


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.collect()}


def brute_line_dedup(docs):
    """One walk over all windows in order of id and line."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        covered = set()
        for at in range(max(len(full) - 2, min(len(full), 1))):
            window = tuple(lines[i].strip(" \t\r") for i in full[at:at + 3])
            if window in seen:
                covered |= set(range(full[at], full[at:at + 3][-1] + 1))
            seen.add(window)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in covered)
    return out


def test_line_dedup_equals_a_walk_over_all_windows(spark):
    pick = random.Random(3)
    docs = {i: "\n".join(pick.choice(["a", "b", "c", " b", "", "long line"]) for _ in range(pick.randrange(12)))
            for i in range(120)}
    df = spark.createDataFrame([(i, t, 0.5) for i, t in docs.items()], DOCS).repartition(5)
    out = line_dedup.drop_repeated_lines(df)
    assert by_id(out, "text") == brute_line_dedup(docs)
    assert out.columns == ["doc_id", "text", "score", "lines_removed"]


def test_repeated_sentences_within_lines_and_short_texts_go(spark):
    rows = [(1, "One. Two! Three? Four.", None), (2, "Own. One. Two! Three?\nEnd.", None), (3, "short text", None),
            (4, "short text", None), (5, "One. Two! Three? Rest.", None), (6, "New. One. Two! Three?", None)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert by_id(out, "text") == {1: "One. Two! Three? Four.", 2: "Own.\nEnd.", 3: "short text", 4: "", 5: "Rest.",
                                  6: "New."}


def test_line_dedup_odd_rows(spark):
    rows = [(1, "x\ny\nz\nkept", 1.0), (1, "x\ny\nz\nkept", 1.0), (2, None, None), (None, "p\nq\nr", None),
            (3, "x\ny\nz", 1.0), (4, "", 1.0), (5, "p\nq\nr\nend", 1.0)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).select("doc_id", "text").collect()
    assert sorted(map(tuple, out), key=repr) == sorted([
        (1, "x\ny\nz\nkept"), (1, "x\ny\nz\nkept"), (2, None), (None, ""), (3, ""), (4, ""), (5, "p\nq\nr\nend")], key=repr)
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def brute_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("leaf_rows", [8, 10_000])
def test_near_links_connect_what_brute_force_connects(spark, leaf_rows):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:12]:  # chains of steps of up to four bits
        for _ in range(pick.randrange(12)):
            for _ in range(pick.randrange(1, 5)):
                start ^= 1 << pick.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), 4, leaf_rows)
    roots = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    want = brute_groups(prints, 4)
    got = [roots.get(p, p) for p in signed]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def leaf_links(stored, visitors, radius=4):
    frame = lambda name, prints: pd.DataFrame({name: np.array(prints, np.uint64).view(np.int64)})
    return simhash._links(radius)(None, frame("print", stored), frame("visitor", visitors)).to_numpy().tolist()


def test_a_leaf_compares_few_of_its_fingerprints(monkeypatch):
    prints = np.random.default_rng(4).integers(0, 2**64, 8192, np.uint64)
    prints[1:400:2] = prints[:400:2] ^ np.uint64(2**63 + 2**40 + 2**20 + 1)
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(np, "bitwise_count", lambda x: compared.append(x.size) or count(x))
    links = leaf_links(prints, prints)
    signed = prints.view(np.int64).reshape(-1, 2)[:200]
    assert sorted(links) == sorted([int(max(pair)), int(min(pair))] for pair in signed)
    assert sum(compared) < len(prints)**2 / 4


@pytest.mark.parametrize("radius", [0, 1, 4, 64])
def test_many_near_copies_in_a_leaf_get_one_link_each(radius):
    prints = [0, *(1 << i for i in range(64)), *(3 << i for i in range(0, 63, 7)), 2**64 - 1]
    links = leaf_links(prints, prints * 5, radius)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    near = signed if radius == 64 else signed[:-1] if radius else []
    assert sorted(links) == sorted([p, min(near)] for p in near if p != min(near))
    assert leaf_links([], prints, radius) == leaf_links(prints, [], radius) == []


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 301)) and roots[901] == 900


def test_near_duplicates_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(400))
    rows = [(7, words, 0.1), (3, words.upper(), 0.1), (9, words + " more", 0.1), (5, None, None), (6, " \n", None),
            (None, words, None), (8, "two words", 0.1)]
    out = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    groups = {r["doc_id"]: r["component_id"] for r in out}
    assert len(out) == 7
    assert groups == {7: 3, 3: 3, 9: 3, None: 3, 5: 5, 6: 5, 8: 8}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(i, "t" * (i % 50), None) for i in range(1001)] + [(0, "", None)] * 2 + [(None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    size = F.octet_length("text")
    out = sharding.shuffle_into_shards(df, 7, size, seed=1, bucket_bytes=2000).collect()
    assert sorted(map(repr, (r[:3] for r in out))) == sorted(map(repr, rows))
    slots = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = [r["doc_id"] for r in sorted(out, key=lambda r: (r["slot"], r["shard"]))]
    assert ids != sorted(ids, key=lambda i: -1 if i is None else i)
    assert sharding.shuffle_into_shards(spark.createDataFrame([], DOCS), 7, size).count() == 0


def test_equal_rows_spread_over_buckets(spark):
    rows = [(i, f"text {i}", None) for i in range(600)] + [(None, "one text", None)] * 300
    out = sharding.shuffle_into_shards(spark.createDataFrame(rows, DOCS).repartition(6), 3, F.lit(10), bucket_bytes=900)
    position = out.where("doc_id is null").select((F.col("slot") * 3 + F.col("shard")).alias("at"))
    # In one bucket, they would lie side by side.
    thirds = [r["count"] for r in position.groupBy(F.floor(F.col("at") / 300)).count().collect()]
    assert len(thirds) == 3 and min(thirds) > 50
    assert sorted(map(repr, (r[:3] for r in out.collect()))) == sorted(map(repr, rows))
    assert out.select("shard", "slot").distinct().count() == 900


def test_written_shards_hold_their_rows_in_slot_order(spark, tmp_path):
    sharded = sharding.shuffle_into_shards(spark.range(100), 3, F.lit(8), bucket_bytes=100)
    sharding.write_shards(sharded, f"{tmp_path}/out")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(tuple, back.select("id", "shard", "slot").collect())) == sorted(map(tuple, sharded.collect()))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ODD_TEXTS = ["", "Don't stop, it's 42!", "a<|endoftext|>b <|ENDOFTEXT|>", "Éa é ΣΑΣ ǅemal x y\tz", "数据 🙂,, .a .,",
             "x" * 5000, "straße\r\nİ\x1cq \x85"]


def test_word_ids_equal_the_tokenizers_own(tokenizer):
    words = packing.WordIds(tokenizer.to_str())
    check = lambda text: np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(
        text, add_special_tokens=False).ids
    assert all(map(check, ODD_TEXTS))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
    def any_text(text):
        assert check(text)

    any_text()


def test_a_repeated_word_is_looked_up_once(tokenizer):
    looked_up = []

    class Counted(packing.WordIds):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    texts = ["one word and one more", "More of one word"] * 20
    ids = list(Counted(tokenizer.to_str()).of_texts(texts))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(looked_up) == [b"and", b"more", b"of", b"one", b"word"]


def test_packing_places_every_token_once(spark, tokenizer):
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(90, None, None), (91, "long text " * 9000, None)]
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOCS), capacity=256)
    packed = packing.pack(pieces, ["doc_id", "start"], capacity=256, share_rows=50)
    got = packed.toPandas()
    for doc_id, text, _ in rows:
        mine = got[got.doc_id == doc_id].sort_values("start")
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(mine.ids), "<u4").tolist() == want
        assert mine.doc_tokens.tolist() == [len(want)] * len(mine)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256
    whole = packing.sequences(packed).toPandas()
    assert whole.tokens.sum() == got.length.sum() and (whole.ids.map(len) == 4 * whole.tokens).all()
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], DOCS)), ["doc_id", "start"]).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 64, 4096])
def test_cuts_cover_a_document_and_pad_little(capacity):
    for tokens in (1, 5, capacity - 1, capacity, 3 * capacity + capacity // 3):
        cuts = list(packing.cut_up(max(tokens, 0), capacity))
        assert [start for start, _ in cuts] == [0, *np.cumsum([n for _, n in cuts])][:len(cuts)]
        assert sum(n for _, n in cuts) == max(tokens, 0) and all(1 <= n <= capacity for _, n in cuts)


def test_documents_are_packed_with_their_ids(spark, documents_folder, monkeypatch):
    given_columns, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda df, *rest: given_columns.extend(df.columns) or pack(df, *rest))
    assert queries.packed_documents(spark, documents_folder).count() == 50
    assert "ids" in given_columns


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return piece_tokenizer.PieceTokenizer(file.read())


def test_decoding_gives_back_any_text(pieces):
    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
    def any_text(text):
        assert pieces.decode(pieces.encode(text)) == text

    for text in [*ODD_TEXTS, " ", "  two  ", "▁literal ▁", "\n\n x\n"]:
        assert pieces.decode(pieces.encode(text)) == text
    any_text()


def test_no_segmentation_scores_higher(pieces):
    scores = {piece: (score, i) for piece, (_, score, i) in pieces.automaton.items()}

    def total(word):  # best over all ways to cut the word, from its end
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max([best[-1] + pieces.spelled] + [
                best[start] + scores[word[start:end]][0] for start in range(end) if word[start:end] in scores]))
        return best[-1]

    score_of = {i: score for score, i in scores.values()}
    for word in ["▁the", "▁internationalization", "▁Donaudampfschiff", "▁éouvi", "▁xqzzzk"]:
        assert sum(score_of[i] for i in pieces.best_pieces(word)) == pytest.approx(total(word))


def test_encoding_columns_keep_nulls_defined(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    df = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "", None)], DOCS)
    ids = df.withColumn("ids", piece_tokenizer.encode_text(df, F.col("text"), model))
    back = ids.withColumn("back", piece_tokenizer.decode_ids(df, F.col("ids"), model))
    assert by_id(back, "back") == {1: "some text", 2: "", 3: ""}


def test_whole_documents_equal_the_encoding_column(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    df = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "", None), (4, "ab " * 3000, None),
                                (None, "no id", None)], DOCS)
    rows = piece_tokenizer.encode_documents(df, model)
    column = df.withColumn("ids", piece_tokenizer.encode_text(df, F.col("text"), model))
    assert by_id(rows, "ids") == by_id(column, "ids")
    assert by_id(rows, "ids")[2] == []
    assert by_id(rows, "restored") == dict.fromkeys([1, 2, 3, 4, None], True)


@pytest.fixture
def documents_folder(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 7), "xx") for i in range(50)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_shards_receive_whole_documents(spark, documents_folder, monkeypatch):
    given_columns, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards",
                        lambda docs, *rest: given_columns.extend(docs.columns) or shuffle(docs, *rest))
    out = queries.sharded_documents(spark, documents_folder)
    assert given_columns == ["doc_id", "text", "lang"]
    assert by_id(out, "text_crc32") == {i: zlib.crc32((f"text {i} " * (i % 7)).encode()) for i in range(50)}
