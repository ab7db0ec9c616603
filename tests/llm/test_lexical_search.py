"""Lexical search against scores worked out for every pair of document and search text."""

import math
import random
import re
from collections import Counter

import pytest

from tideline.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text))
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("leaf", [3, 64])
def test_ranking_equals_scores_of_every_pair(spark, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    pick = random.Random(leaf)
    vocabulary = [a + b for a in "abcdé数" for b in "xyz1"]
    text = lambda n: "".join(pick.choices(vocabulary, range(1, 25))[0].title() + pick.choice([" ", ", ", "\n", "-"])
                             for _ in range(n))
    docs = [(i, text(pick.randrange(40))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(150)]  # equal documents tie
    docs += [(None, docs[7][1]), (7, docs[7][1]), (2000, None), (2001, ""), (2002, "ax " * 30_000), (2003, "?!")]
    items = [(i, text(pick.randrange(1, 12))) for i in range(30)] + [(50, None), (51, ""), (52, "unknownword"),
                                                                    (53, docs[5][1])]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    searched = spark.createDataFrame(items, "item_id int, text string")
    got = lexical_search.best_documents(df, searched, 20).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_ranking(docs, items, 20)
    if leaf == 3:
        assert lexical_search.best_documents(df.where("false"), searched).count() == 0
        assert lexical_search.best_documents(df, searched.where("false")).count() == 0


def test_weak_branches_are_skipped(monkeypatch):
    """A search text looks into few leaves once its best documents are known."""
    import numpy as np

    looked = []
    real = lexical_search.DocumentTree.scores
    monkeypatch.setattr(lexical_search.DocumentTree, "scores",
                        lambda self, node, *rest: looked.append(node.end - node.first) or real(self, node, *rest))
    n = 4096  # document i holds words i // 64 and 64 + i % 64
    terms = np.array([[i // 64, 64 + i % 64] for i in range(n)]).ravel()
    tree = lexical_search.DocumentTree(np.arange(n), terms, np.ones(2 * n, int), np.arange(0, 2 * n + 1, 2),
                                       np.full(n, 100), np.arange(128))
    wanted = np.zeros((128, 1))
    wanted[[3, 64 + 5], 0] = 1
    best = lexical_search.Best(1, 1)
    lexical_search.search_tree(tree, np.full(128, 500), wanted, best, 0)
    assert best.ids[0].tolist() == [3 * 64 + 5] and sum(looked) <= 128
