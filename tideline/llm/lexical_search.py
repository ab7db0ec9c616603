"""Ranking all documents for each of many search texts by the words they share.

Every document is reduced to the words that some search text has, and the documents of a
task are put into a tree: their words are ordered from the most to the least frequent, and
documents that begin alike share a path. Each node knows how often each word occurs at
most in a document below it, and the smallest length factor there. From these follows the
best score that any document below can reach, so a search text skips whole branches once
it has enough better documents. Documents in different languages part near the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import first_per_key, written
from tideline.llm.words import byte_kinds, slices, split_words
from tideline.session import ship_package

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))
# Search texts read together (bytes), and those that go through a tree together.
GROUP_BYTES, TOGETHER = 16 << 20, 256
# Documents in one tree, and in one leaf.
TREE_DOCS, LEAF_DOCS = 16_384, 64
RESTRICTED = "doc_id bigint, n bigint, terms array<int>, times array<int>"


@dataclass
class Searches:
    """Search texts: their ids, and which words they hold how often (``item``, ``term``, ``times``)."""

    ids: list[int]
    vocabulary: list[bytes]
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray


def searches_of(ids: list[int], texts: list[str]) -> Searches:
    words = split_words(pa.array(texts, pa.string()), KINDS)
    size = max(len(words.vocabulary), 1)
    held, times = np.unique(words.text * size + words.ids, return_counts=True)
    return Searches(ids, words.vocabulary, held // size, held % size, times)


def search_groups(items: DataFrame, id_col: str, text_col: str) -> Iterator[Searches]:
    """All search texts, as many at a time as ``GROUP_BYTES`` holds."""
    ids, texts, size = [], [], 0
    for item, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if ids and size + len(text) > GROUP_BYTES:
            yield searches_of(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if ids:
        yield searches_of(ids, texts)


def restricted(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Each document's number of words ``n``, and how often it has each word of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {word: i for i, word in enumerate(known.value)}
        for batch in batches:
            for part in slices(batch, text_col):
                words = split_words(part.column(text_col), KINDS)
                terms = np.array([place.get(w, -1) for w in words.vocabulary], np.int64)[words.ids] \
                    if len(words.ids) else words.ids
                found = terms >= 0
                size = max(len(place), 1)
                held, times = np.unique(words.text[found] * size + terms[found], return_counts=True)
                ends = pa.array(np.searchsorted(held // size, np.arange(part.num_rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % size, times)]
                n = np.bincount(words.text, minlength=part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).cast(pa.int64()), pa.array(n), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select(id_col, text_col).mapInArrow(reduce, RESTRICTED)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after the other, and where each list ends."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def corpus_counts(stored: DataFrame, words: int) -> tuple[int, int, np.ndarray]:
    """Documents with any word, all words, and the documents that hold each of ``words`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words + 2, np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            total[:words] += np.bincount(_flat(batch.column("terms"))[0], minlength=words)
            total[words:] += (n > 0).sum(), n.sum()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    total = np.zeros(words + 2, np.int64)
    for at, n in stored.select("n", "terms").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(
            F.sum("n")).toLocalIterator():
        total[at] = n
    return int(total[words]), int(total[words + 1]), total[:words]


def gains(weights: np.ndarray, times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What one occurrence of a word in a search text adds to a document's score."""
    return weights * (1_000_000_000 * times // (1000 * times + 12 * factor))


@dataclass
class Node:
    """Documents ``first`` to ``end`` of a tree, the most often each of ``terms`` occurs in one, and their
    smallest length factor. A leaf has no children."""

    first: int
    end: int
    terms: np.ndarray
    most: np.ndarray
    factor: int
    children: list[Node]


class DocumentTree:
    """Documents in the order of their words' ranks, with the branches over them."""

    def __init__(self, ids, terms, times, ends, factors, rank):
        def ordered(doc):
            held = slice(ends[doc], ends[doc + 1])
            order = np.argsort(rank[terms[held]])
            return terms[held][order], times[held][order]

        docs = [ordered(doc) for doc in range(len(ids))]
        paths = [rank[t].astype(">u4").tobytes() for t, _ in docs]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.terms, self.times = [docs[i][0] for i in order], [docs[i][1] for i in order]
        self.ids, self.factors = ids[order], factors[order]
        self.root = self.grown(0, len(ids), 0) if len(ids) else None

    def grown(self, first: int, end: int, depth: int) -> Node:
        """The node of documents whose paths agree up to ``depth``."""
        while end - first > LEAF_DOCS:
            steps = [path[4 * depth:4 * depth + 4] for path in self.paths[first:end]]
            if steps[0] != steps[-1]:
                break
            if not steps[0]:  # equal documents, however many
                return self.joined([self.leaf(at, min(at + LEAF_DOCS, end)) for at in range(first, end, LEAF_DOCS)])
            depth += 1  # a stretch without branches
        else:
            return self.leaf(first, end)
        borders = [first, *(first + i for i in range(1, end - first) if steps[i] != steps[i - 1]), end]
        children, start = [], first
        for at, upto in zip(borders, borders[1:]):
            if upto - at > LEAF_DOCS:
                if at > start:
                    children.append(self.leaf(start, at))
                children.append(self.grown(at, upto, depth + 1))
                start = upto
            elif upto - start > LEAF_DOCS:  # small neighbouring branches share a leaf
                children.append(self.leaf(start, at))
                start = at
        if end > start:
            children.append(self.leaf(start, end))
        return self.joined(children)

    def leaf(self, first: int, end: int) -> Node:
        terms, most = _highest(np.concatenate(self.terms[first:end]), np.concatenate(self.times[first:end]))
        return Node(first, end, terms, most, int(self.factors[first:end].min()), [])

    def joined(self, children: list[Node]) -> Node:
        terms, most = _highest(np.concatenate([c.terms for c in children]), np.concatenate([c.most for c in children]))
        return Node(children[0].first, children[-1].end, terms, most, min(c.factor for c in children), children)

    def scores(self, node: Node, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of a leaf's documents for each column of ``wanted``."""
        terms, times = np.concatenate(self.terms[node.first:node.end]), np.concatenate(self.times[node.first:node.end])
        doc = np.repeat(np.arange(node.end - node.first), [len(t) for t in self.terms[node.first:node.end]])
        table = np.zeros((node.end - node.first, len(node.terms)), wanted.dtype)
        table[doc, np.searchsorted(node.terms, terms)] = gains(
            weights[terms], times, self.factors[node.first:node.end][doc])
        return table @ wanted[node.terms]


def _highest(terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(terms, kind="stable")
    terms, times = terms[order], times[order]
    starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
    return terms[starts], np.maximum.reduceat(times, starts) if len(starts) else times


class Best:
    """The ``k`` highest scores of each search text so far; of equal ones, the smallest ids."""

    def __init__(self, searches: int, k: int):
        self.k = k
        self.ids, self.scores = [np.zeros(0, np.int64)] * searches, [np.zeros(0, np.int64)] * searches
        self.least = np.ones(searches, np.int64)

    def add(self, search: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids[search], ids], np.r_[self.scores[search], scores]
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[search], self.scores[search] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[search] = scores[order[-1]]


def search_tree(tree: DocumentTree, weights: np.ndarray, wanted: np.ndarray, best: Best, offset: int) -> None:
    """Walk the tree depth first for all columns of ``wanted`` at once; each leaves a branch on its own."""
    def bounds(node: Node, active: np.ndarray) -> np.ndarray:
        return gains(weights[node.terms], node.most, node.factor).astype(wanted.dtype) @ wanted[node.terms][:, active]

    def visit(node: Node, active: np.ndarray, bound: np.ndarray) -> None:
        active = active[bound >= best.least[offset + active]]
        if not len(active):
            return
        if not node.children:
            scores = tree.scores(node, weights, wanted[:, active])
            good = scores >= best.least[offset + active]
            for i in np.flatnonzero(good.any(axis=0)):
                rows = np.flatnonzero(good[:, i])
                best.add(offset + active[i], tree.ids[node.first + rows], scores[rows, i].astype(np.int64))
            return
        found = [bounds(child, active) for child in node.children]
        for i in sorted(range(len(found)), key=lambda i: -found[i].sum()):
            visit(node.children[i], active, found[i])

    everything = np.arange(wanted.shape[1])
    if tree.root:
        visit(tree.root, everything, bounds(tree.root, everything))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score for each search text in ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; fewer rows if fewer documents
    share a word with the text, none for a null text. Words are rare if few documents hold them;
    a score sums the weights of a text's words (repeats included), each times a share that grows
    with how often the document has the word and falls with the document's length.

    Ids are whole numbers. Equal scores rank by ascending id, a null id last; rows with equal ids are
    ranked each. Null documents have no words. Without documents nothing is returned. Texts of any
    length are read whole; one text with its arrays must fit in a worker's memory.
    """
    ship_package(docs.sparkSession)
    result = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for searches in search_groups(items, item_id_col, item_text_col):
        stored = written(restricted(docs, searches.vocabulary, id_col, text_col), "restricted-documents")
        result = result.unionByName(_searched(stored, searches, k))
    return first_per_key(result, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k).select(
        "item_id", "rank", "doc_id", "score")


def _searched(stored: DataFrame, searches: Searches, k: int) -> DataFrame:
    n_docs, n_words, holding = corpus_counts(stored, len(searches.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holding.tolist()], np.int64)
    rank = np.argsort(np.argsort(-holding, kind="stable"), kind="stable")
    # Doubles hold these whole numbers exactly, and multiply faster; longer texts take integers.
    highest = np.bincount(searches.item, searches.times * weights[searches.term], 1).max() * 1_000_000
    kind = np.float64 if highest < 2**53 else np.int64
    shared = stored.sparkSession.sparkContext.broadcast((searches, weights, rank))
    no_id = 2**63 - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, weights, rank = shared.value
        best = Best(len(searches.ids), k)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                terms, ends = _flat(part.column("terms"))
                n = part.column("n").to_numpy()
                tree = DocumentTree(part.column("doc_id").fill_null(no_id).to_numpy(), terms, _flat(
                    part.column("times"))[0], ends, 100 - 25 + 25 * n * n_docs // max(n_words, 1), rank)
                for offset in range(0, len(searches.ids), TOGETHER):
                    mine = (searches.item >= offset) & (searches.item < offset + TOGETHER)
                    wanted = np.zeros((len(weights), min(TOGETHER, len(searches.ids) - offset)), kind)
                    wanted[searches.term[mine], searches.item[mine] - offset] = searches.times[mine]
                    search_tree(tree, weights, wanted, best, offset)
        for item, ids, scores in zip(searches.ids, best.ids, best.scores):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), item, np.int64)), pa.array(ids, mask=ids == no_id), pa.array(scores)],
                ["item_id", "doc_id", "score"])

    return stored.where(F.size("terms") > 0).mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
