"""Ranked full-text search: the best documents for each query text.

Every task turns its documents, block by block, into inverted lists of the
queried terms, and answers each query one term at a time, the rarest first.
A document gets an accumulator when a term first finds it. Once all terms that
are left could not lift a new document to the k-th best score so far, no
further accumulators are made; those that exist go on to their exact scores.
Bounds come from the block's own lists, so nothing that belongs to the result
is ever missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents
from trigon.llm.query_blocks import answered_in_blocks, best, limits, ranked
from trigon.llm.words import distinct, hash_terms, text_blocks

RESULTS = 10
QUERIES_AT_ONCE = 1000
"""Query texts sent to the tasks in one pass over the documents."""

BLOCK_DOCUMENTS = 16_384
LENGTH_PERCENT = 90
"""How much of the length damping follows a document's length against the average."""


class Lists(NamedTuple):
    """Inverted lists of a block: for each posting its term, document and occurrences; and the length of each document."""

    term: np.ndarray
    document: np.ndarray
    occurrences: np.ndarray
    length: np.ndarray


def inverted_lists(texts: pa.Array, wanted: np.ndarray) -> Lists:
    """Lists of the terms ``wanted`` (sorted hashes), ordered by term and document."""
    found, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, data, offsets in text_blocks(texts):
        terms, bounds = hash_terms(data, offsets)
        lengths.append(np.diff(bounds))
        at = np.searchsorted(wanted, terms)
        at[at == len(wanted)] = 0
        known = wanted[at] == terms if len(wanted) else np.zeros(len(terms), bool)
        document = np.repeat(np.arange(row, row + len(bounds) - 1), lengths[-1])
        found.append(at[known] * len(texts) + document[known])
    postings, occurrences = np.unique(np.concatenate(found), return_counts=True)
    term, document = np.divmod(postings, max(1, len(texts)))
    return Lists(term, document, occurrences, np.concatenate(lengths))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches down to ``BLOCK_DOCUMENTS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            yield batch.slice(start, BLOCK_DOCUMENTS)


class Statistics(NamedTuple):
    """Of the whole corpus: documents with a term, all their terms, and the documents that hold each wanted term."""

    documents: int
    terms: int
    holding: np.ndarray


def corpus_statistics(docs: DataFrame, wanted: np.ndarray) -> Statistics:
    """Counts over all texts of ``docs``. Each task sends one row for each wanted term that it met."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, terms = np.zeros(len(wanted), np.int64), 0, 0
        for batch in _blocks(batches):
            lists = inverted_lists(batch["text"], wanted)
            holding += np.bincount(lists.term, minlength=len(wanted))
            filled += np.count_nonzero(lists.length)
            terms += int(lists.length.sum())
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict(
            {
                "term": pa.array([None, *met.tolist()], pa.int32()),
                "documents": pa.array([filled, *holding[met].tolist()], pa.int64()),
                "terms": pa.array([terms] + [0] * len(met), pa.int64()),
            }
        )

    rows = docs.select("text").mapInArrow(counted, "term int, documents long, terms long")
    holding, filled, terms = np.zeros(len(wanted), np.int64), 0, 0
    for row in rows.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect():
        if row.term is None:
            filled, terms = row.documents, row.terms
        else:
            holding[row.term] = row.documents
    return Statistics(filled, terms, holding)


def term_weights(corpus: Statistics) -> np.ndarray:
    """Integer weight of each wanted term: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in corpus.holding.tolist()], np.int64)


def posting_scores(lists: Lists, corpus: Statistics, weights: np.ndarray) -> np.ndarray:
    """What each posting adds to its document's score, in integers."""
    damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lists.length * corpus.documents // max(1, corpus.terms)
    return weights[lists.term] * (1_000_000_000 * lists.occurrences // (1000 * lists.occurrences + 8 * damping[lists.document]))


def search_block(terms: list[tuple[np.ndarray, np.ndarray]], n_documents: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k``, with their exact scores.

    ``terms`` has the documents and scores of one inverted list each, the rarest
    term first. Documents below ``least``, the k-th best score known from
    elsewhere, are of no use.
    """
    highest = [int(scores.max(initial=0)) for _, scores in terms]
    left = sum(highest)
    total = np.zeros(n_documents, np.int64)
    at = 0
    while at < len(terms) and left >= least:
        found, scores = terms[at]
        total[found] += scores
        left -= highest[at]
        at += 1
        if n_documents >= k:
            least = max(least, int(np.partition(total, -k)[-k]))
    survivors = np.flatnonzero((total > 0) & (total + left >= least))
    exact = total[survivors]
    for found, scores in terms[at:]:
        place = np.minimum(np.searchsorted(found, survivors), len(found) - 1)
        held = found[place] == survivors
        exact[held] += scores[place[held]]
    return survivors, exact


def _search(docs: DataFrame, queries: tuple[Row, ...], k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for one block of queries."""
    texts = pa.array([query.text for query in queries], pa.string())
    of_query: list[np.ndarray] = []
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = hash_terms(data, offsets)
        of_query += [distinct(hashes[begin:end]) for begin, end in zip(bounds[:-1], bounds[1:], strict=True)]
    wanted = distinct(np.concatenate(of_query))
    corpus = corpus_statistics(docs, wanted)
    weights = term_weights(corpus)
    by_rarity = [at[np.argsort(corpus.holding[at], kind="stable")].tolist() for at in (np.searchsorted(wanted, own) for own in of_query)]

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, doc_id = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _blocks(batches):
            lists = inverted_lists(batch["text"], wanted)
            scores = posting_scores(lists, corpus, weights)
            ends = np.searchsorted(lists.term, np.arange(len(wanted) + 1)).tolist()
            ids, least = batch["doc_id"].to_numpy(zero_copy_only=False), limits(query, score, len(by_rarity), k, 1).tolist()
            parts = [(query, score, doc_id)]
            for number, terms in enumerate(by_rarity):
                spans = [slice(ends[t], ends[t + 1]) for t in terms if ends[t] < ends[t + 1]]
                held, exact = search_block([(lists.document[s], scores[s]) for s in spans], batch.num_rows, k, least[number])
                parts.append((np.full(len(held), number), exact, ids[held]))
            query, score, doc_id = map(np.concatenate, zip(*parts, strict=True))
            kept = best(query, score, doc_id, k)
            query, score, doc_id = query[kept], score[kept], doc_id[kept]
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "doc_id": doc_id, "score": score})

    answers = ranked(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(found, "query int, doc_id long, score long"), "doc_id", k)
    names = docs.sparkSession.createDataFrame([(i, query.item_id) for i, query in enumerate(queries)], "query int, item_id long")
    return answers.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of ``docs`` for each text of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    only scores above 0 count, and equal ones go by ascending ``doc_id``. A query
    without terms, or whose terms are nowhere, has no rows. A null text has no
    terms. A document without an id counts in the statistics but can't be
    returned. Repeated rows are documents, and queries, of their own.
    """
    schema = "item_id long, rank int, doc_id long, score long"
    return answered_in_blocks(queries.select("item_id", "text"), QUERIES_AT_ONCE, lambda block: _search(docs, block, k), schema)


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
