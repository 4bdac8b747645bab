"""The documents that best match each query text, searched in trees of term vectors.

Documents keep only the terms that occur in some query, most frequent term first.  In a block of documents
these vectors form an FP-tree: documents that begin with the same frequent terms share a path.  Each node knows
the largest term frequencies and the smallest length measure below it, which bound the score of every document
there.  The search goes down depth first, the most promising branch first, and leaves a query out of all
branches that cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.words import LETTERS_AND_DIGITS, hashed_words, text_slices

_NO_ID = np.iinfo(np.int64).max


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, tfs``: all terms of each document, and how often it holds those of the sorted ``vocabulary``."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words = hashed_words(data, offsets, LETTERS_AND_DIGITS)
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                wanted = vocabulary[term] == words.hashes
                both, tfs = np.unique(words.document[wanted] * len(vocabulary) + term[wanted], return_counts=True)
                document, term = np.divmod(both, len(vocabulary))
                bounds = pa.array(np.searchsorted(document, np.arange(rows.num_rows + 1)), pa.int32())
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "n": pa.array(np.bincount(words.document, minlength=rows.num_rows), pa.int64()),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                    "tfs": pa.ListArray.from_arrays(bounds, pa.array(tfs, pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(vectors, "doc_id long, n long, terms array<int>, tfs array<int>")


class Node(NamedTuple):
    """Documents ``first`` to ``end`` of a block, which share the first terms of their vectors."""

    number: int
    first: int
    end: int
    children: list


class TermTree:
    """The FP-tree over a block of documents, given as ``terms`` and ``tfs`` per document with ``bounds``."""

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray, n_terms: int,
                 leaf: int = 64, deepest: int = 24) -> None:
        sizes = np.diff(bounds)
        document = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(terms)) - np.repeat(bounds[:-1], sizes)
        path = np.full((deepest, len(sizes)), n_terms)
        top = place < deepest
        path[place[top], document[top]] = terms[top]
        self.order = np.lexsort(path[::-1])
        self.path, self.leaf, self.m = path[:, self.order], leaf, m[self.order]
        # The vectors again, in the order of the tree.
        rank = np.argsort(self.order)
        moved = np.argsort(rank[document], kind="stable")
        self.terms, self.tfs = terms[moved], tfs[moved]
        self.bounds = np.concatenate(([0], np.cumsum(sizes[self.order])))
        self.n_terms, self.most_tf, self.least_m = n_terms, [], []
        self.root = self._grow(0, len(sizes), 0)

    def _grow(self, first: int, end: int, depth: int) -> Node:
        children = []
        while end - first > self.leaf and depth < len(self.path) and not children:
            cuts = (np.flatnonzero(np.diff(self.path[depth, first:end])) + first + 1).tolist()
            begin, depth = first, depth + 1
            for cut, after in zip(cuts, [*cuts[1:], end]):
                if after - begin > self.leaf:  # small branches side by side stay together
                    children.append(self._grow(begin, cut, depth))
                    begin = cut
            if cuts:
                children.append(self._grow(begin, end, depth))
        if children:
            most = np.max([self.most_tf[c.number] for c in children], axis=0)
            least = min(self.least_m[c.number] for c in children)
        else:
            most = np.zeros(self.n_terms, np.int64)
            own = slice(self.bounds[first], self.bounds[end])
            np.maximum.at(most, self.terms[own], self.tfs[own])
            least = self.m[first:end].min()
        self.most_tf.append(most)
        self.least_m.append(least)
        return Node(len(self.most_tf) - 1, first, end, children)


class Best:
    """The best ``top`` documents of each query so far: highest score first, then lowest ``doc_id``."""

    def __init__(self, n_queries: int, top: int) -> None:
        self.top, self.least = top, np.ones(n_queries)
        self.found = [(np.zeros(0), np.zeros(0, np.int64))] * n_queries

    def add(self, query: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = (np.concatenate(x) for x in zip(self.found[query], (scores, doc_ids)))
        order = np.lexsort((doc_ids, -scores))[:self.top]
        self.found[query] = scores[order], doc_ids[order]
        if len(order) == self.top:
            self.least[query] = scores[order[-1]]


def _shares(weights: np.ndarray, tfs: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What terms add to a score; a whole number below 2**53, so sums of floats are exact."""
    return (weights * ((1_000_000_000 * tfs) // (1000 * tfs + 20 * m))).astype(float)


def search_tree(tree: TermTree, doc_ids: np.ndarray, weights: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Add the tree's documents to ``best``; ``queries`` has a row per term and a column per query, 1 where it holds it."""
    doc_ids = doc_ids[tree.order]
    limits = _shares(weights, np.array(tree.most_tf), np.array(tree.least_m)[:, None]) @ queries
    stack = [(tree.root, np.arange(queries.shape[1]))]
    while stack:
        node, live = stack.pop()
        live = live[limits[node.number, live] >= best.least[live]]
        if not len(live):
            continue
        if node.children:
            promise = [limits[c.number, live].max() for c in node.children]
            stack += [(node.children[i], live) for i in np.argsort(promise)]
            continue
        for first in range(node.first, node.end, tree.leaf):
            end = min(first + tree.leaf, node.end)
            own = slice(tree.bounds[first], tree.bounds[end])
            document = np.repeat(np.arange(end - first), np.diff(tree.bounds[first:end + 1]))
            used, at = np.unique(tree.terms[own], return_inverse=True)
            shares = np.zeros((end - first, len(used)))
            shares[document, at] = _shares(weights[tree.terms[own]], tree.tfs[own], tree.m[first:end][document])
            scores = shares @ queries[np.ix_(used, live)]
            good = scores >= best.least[live]
            for i in np.flatnonzero(good.any(axis=0)):
                best.add(live[i], scores[good[:, i], i], doc_ids[first:end][good[:, i]])


def _query_terms(items: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted term hashes of all items, and pairs of term and item without repeats."""
    hashes, item, before = [], [], 0
    for batch in items.combine_chunks().to_batches():
        for rows, data, offsets in text_slices(batch, "text"):
            words = hashed_words(data, offsets, LETTERS_AND_DIGITS)
            hashes.append(words.hashes)
            item.append(words.document + before)
            before += rows.num_rows
    vocabulary, term = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_inverse=True)
    pairs = np.unique(np.stack((term, np.concatenate(item or [np.zeros(0, np.int64)]))), axis=1)
    return vocabulary, pairs[0], pairs[1]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, queries_at_once: int = 500,
                   block_docs: int = 4096) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for the ``text`` of each item, best first.

    Terms are runs of letters and digits, A-Z lower-cased; all characters beyond ASCII count as letters.  With ``N``
    documents that have a term and ``L`` terms in all, a term in ``df`` documents weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document of ``n`` terms that holds it ``tf`` times adds
    ``weight * (10**9 * tf div (1000 * tf + 20 * m))`` with ``m = 50 + 50 * n * N div L``.  Each term of an item counts
    once.  Equal scores go by ascending ``doc_id``, nulls last; documents without a common term are left out.

    A null or empty text has no terms, on either side.  Rows that repeat a ``doc_id`` are ranked as documents of
    their own, and every row of ``items`` is ranked, also one that repeats another.  Other columns are ignored.
    Queries are worked on ``queries_at_once``, which bounds what every task keeps of them; more take more passes.
    """
    spark, schema = docs.sparkSession, "item long, doc_id long, score long"
    numbered = items.select("item_id", "text").withColumn("item", F.row_number().over(Window.orderBy("item_id", "text")) - 1)
    numbered = numbered.checkpoint()
    ranked = spark.createDataFrame([], schema)
    for start in range(0, numbered.count(), queries_at_once):
        some = numbered.filter(F.col("item").between(start, start + queries_at_once - 1)).orderBy("item")
        vocabulary, term, item = _query_terms(some.toArrow())
        if len(vocabulary):
            ranked = ranked.union(_rank(docs, vocabulary, term, item, queries_at_once, top, block_docs)
                                  .withColumn("item", F.col("item") + start))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(numbered, "item").select("item_id", "rank", "doc_id", "score")


def _rank(docs: DataFrame, vocabulary: np.ndarray, term: np.ndarray, item: np.ndarray, n_items: int, top: int,
          block_docs: int) -> DataFrame:
    """``item, doc_id, score``: the best documents that each task found for each item."""
    vectors = term_vectors(docs, vocabulary).checkpoint()
    n_docs, n_all = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    by_frequency = np.argsort(-df, kind="stable")
    place = np.argsort(by_frequency)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df[by_frequency].tolist()])
    queries = np.zeros((len(vocabulary), n_items), bool)
    queries[place[term], item] = True
    shared = docs.sparkSession.sparkContext.broadcast((place, weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, queries = shared.value
        queries, best = queries.astype(float), Best(n_items, top)
        for batch in batches:
            for first in range(0, batch.num_rows, block_docs):
                block = batch.slice(first, block_docs)
                terms, sizes = block.column("terms"), block.column("terms").value_lengths().to_numpy()
                document = np.repeat(np.arange(len(sizes)), sizes)
                ranks = place[terms.flatten().to_numpy()]
                order = np.lexsort((ranks, document))
                m = 50 + 50 * block.column("n").to_numpy() * n_docs // max(n_all, 1)
                tree = TermTree(np.concatenate(([0], np.cumsum(sizes))), ranks[order],
                                block.column("tfs").flatten().to_numpy()[order].astype(np.int64), m, len(place))
                search_tree(tree, block.column("doc_id").fill_null(_NO_ID).to_numpy(), weights, queries, best)
        for number, (scores, doc_ids) in enumerate(best.found):
            if len(scores):
                yield pa.record_batch({"item": pa.array([number] * len(scores), pa.int64()),
                                       "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID),
                                       "score": pa.array(scores.astype(np.int64))})

    return vectors.mapInArrow(search, "item long, doc_id long, score long")
