"""Ranked full-text search: for each query, the documents that fit it best.

Terms are runs of ASCII letters, digits and all non-ASCII characters; only A-Z
are lower-cased.  A document scores ``weight * impact`` for each distinct term of
the query, in whole numbers, so that every run ranks alike:

* ``weight = floor(1000 ln((2N + 2) / (2 df + 1)))`` for a term in ``df`` of the N
  documents that have terms,
* ``impact = 10**9 tf // (1000 tf + 20 (50 + 50 n N // L))`` for a term that
  occurs ``tf`` times among the n terms of a document; L counts all terms.

Documents are read once for a block of queries, which leaves the query terms of
each document.  Tasks then search stretches of bounded size on their own, by the
Best Position Algorithm: every term has a list of documents by falling impact.
The lists are read in step, each document that turns up is looked up in all other
lists, and its places there count as seen.  Up to the first unseen place of each
list, no document is left; the impacts there bound the score of all documents yet
unseen.  The search stops when that bound is strictly below the k-th best score,
so that equal scores are all found.  What a task has found so far counts for its
next stretches.

Equal scores rank by ascending ``doc_id``, a null one first.  Null and empty texts
have no terms; a query without terms has no results.  Repeated documents and
repeated queries count as separate ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ensure_importable
from .components import written

#: Queries come in blocks of at most so many rows and bytes of text.
BLOCK_ROWS, BLOCK_BYTES = 2_000, 32 << 20
#: A task searches stretches of about so many postings at once.
STRETCH = 4_000_000
#: Places of each list that are read first; every further step doubles them.
FIRST_STEP = 64
_SPLITS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return (text or b"").translate(_SPLITS).split()


def _postings(batches: Iterator, vocabulary: dict[bytes, int]) -> Iterator:
    """``doc_id``, ``n_terms``, and the query terms with their counts."""
    import pyarrow as pa

    for batch in batches:
        sizes, found, counts = [], [], []
        offsets = [0]
        for text in batch.column("text").to_pylist():
            words = terms(text)
            known = [i for i in map(vocabulary.get, words) if i is not None]
            ids, repeats = np.unique(np.array(known, "i4"), return_counts=True)
            sizes.append(len(words))
            found.append(ids)
            counts.append(repeats.astype("i4"))
            offsets.append(offsets[-1] + len(ids))
        flat = lambda parts: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), flat(found), flat(counts)], names=["doc_id", "n_terms", "terms", "counts"]
        )


class ImpactLists:
    """Documents by falling impact for each term, with look-up by document."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        key = term[order].astype("i8") * n_docs + self.doc
        self.by_key = np.argsort(key)
        self.keys = key[self.by_key]

    def look_up(self, term: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` hold the term, and their places in its list."""
        lo, hi = self.starts[term], self.starts[term + 1]
        at = lo + np.searchsorted(self.keys[lo:hi], term * self.n_docs + docs)
        held = at < hi
        held[held] = self.keys[at[held]] == term * self.n_docs + docs[held]
        return held, self.by_key[at[held]] - lo


def best_positions(lists: ImpactLists, query: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores that can be among the ``k`` best for a query, given
    that ``k`` documents elsewhere score ``floor`` or more (0: none known)."""
    query = [t for t in query if lists.starts[t] < lists.starts[t + 1] and weights[t]]
    spans = [slice(lists.starts[t], lists.starts[t + 1]) for t in query]
    docs, impacts = [lists.doc[s] for s in spans], [lists.impact[s] for s in spans]
    seen = [np.zeros(len(d), bool) for d in docs]
    best = [0] * len(query)
    is_known = np.zeros(lists.n_docs, bool)
    found, scores = [np.empty(0, "i8")], [np.empty(0, "i8")]
    depth, step = 0, FIRST_STEP
    while any(b < len(d) for b, d in zip(best, docs)):
        read = np.unique(np.concatenate([d[depth : depth + step] for d in docs]))
        new = read[~is_known[read]]
        is_known[new] = True
        score = np.zeros(len(new), "i8")
        for i, t in enumerate(query):
            held, places = lists.look_up(t, new)
            seen[i][places] = True
            score[held] += weights[t] * impacts[i][places]
            rest = seen[i][best[i] :]
            best[i] += len(rest) if rest.all() else int(rest.argmin())
        found.append(new)
        scores.append(score)
        depth, step = depth + step, step * 2
        score = np.concatenate(scores)
        kth = max(floor, np.partition(score, -k)[-k] if len(score) >= k else 0)
        bound = sum(int(weights[t] * impacts[i][best[i]]) for i, t in enumerate(query) if best[i] < len(docs[i]))
        if bound < kth:
            break
    found, scores = np.concatenate(found), np.concatenate(scores)
    return found, scores


def _search(batches: Iterator, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> Iterator:
    """The ``k`` best documents of this task for each query of a block."""
    import pyarrow as pa

    none = np.empty(0, "i8")
    top = [(none, none, none.astype(bool))] * len(queries)

    def search(stretch: list) -> None:
        table = pa.Table.from_batches(stretch).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        flat = lambda name: column(name).flatten().to_numpy()
        sizes = column("n_terms").to_numpy()
        per_doc = np.diff(column("terms").offsets.to_numpy())
        doc, tf = np.repeat(np.arange(len(sizes)), per_doc), flat("counts").astype("i8")
        length = 50 + (50 * sizes * n_docs) // max(all_terms, 1)
        impact = (10**9 * tf) // (1000 * tf + 20 * length[doc])
        lists = ImpactLists(doc, flat("terms"), impact, len(sizes), len(weights))
        is_null = column("doc_id").is_null().to_numpy(zero_copy_only=False)
        ids = column("doc_id").fill_null(np.iinfo("i8").min).to_numpy()
        for q, query in enumerate(queries):
            known = top[q]
            found, scores = best_positions(lists, query, weights, k, int(known[1][-1]) if len(known[1]) == k else 0)
            both = [np.concatenate(p) for p in zip(known, (ids[found], scores, is_null[found]))]
            order = np.lexsort((both[0], -both[1]))
            order = order[both[1][order] > 0][:k]
            top[q] = tuple(b[order] for b in both)

    stretch, size = [], 0
    for batch in batches:
        stretch.append(batch)
        size += len(batch.column("terms").flatten()) + batch.num_rows
        if size >= STRETCH:
            search(stretch)
            stretch, size = [], 0
    if stretch:
        search(stretch)
    for q, (ids, scores, is_null) in enumerate(top):
        if len(ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), q, "i4")), pa.array(ids, mask=is_null), pa.array(scores)], names=["query", "doc_id", "score"]
            )


def _blocks(queries: DataFrame) -> Iterator[list[tuple[Any, set[bytes]]]]:
    """Queries as id and terms, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        text = bytes(row.text or b"")
        if block and (len(block) == BLOCK_ROWS or size + len(text) > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append((row.item_id, set(terms(text))))
        size += len(text)
    yield block


def _search_block(docs: DataFrame, block: Iterable[tuple[Any, set[bytes]]], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*[found for _, found in block])))}
    queries = [np.array(sorted(vocabulary[t] for t in found), "i8") for _, found in block]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    index = written(
        texts.mapInArrow(lambda batches: _postings(batches, vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"),
        "postings",
    )
    n_docs, all_terms = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row for each term of the block.
    frequencies = {r.term: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    df = np.array([frequencies.get(i, 0) for i in range(len(vocabulary))], "f8")
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype("i8")
    found = index.mapInArrow(
        lambda batches: _search(batches, queries, weights, n_docs, all_terms, k), "query int, doc_id long, score long"
    )
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    items = spark.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(block)], "query int, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (``doc_id, text``) of each query
    (``item_id, text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Documents with a score of 0 are no results."""
    ensure_importable(docs.sparkSession)
    results = None
    for block in _blocks(queries):
        found = written(_search_block(docs, block, k), "search-results")
        results = found if results is None else results.unionByName(found)
    return results
