"""Exact BM25 top-k search: an inverted index per shard, pruned by block maxima, merged over all shards."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.session import write_checkpoint

K1, B = 1.2, 0.75
SHARD_DOCUMENTS, SHARD_CHARACTERS, BLOCK_DOCUMENTS = 8_192, 24_000_000, 256
#: Queries sent to all shards at once; more are answered in further passes over the index.
QUERIES_AT_ONCE = 2_000
#: A term in more than this share of a shard's documents is kept as a row of scores with block maxima.
COMMON_SHARE = 0.05
#: Queries whose scores of one block are computed as one product of matrices.
QUERIES_TOGETHER = 256
#: More than the relative error of sums in single precision; what comes so near is scored again exactly.
ROUNDING = 1e-4


def terms_of(text: str | None) -> list[str]:
    """Lower-cased words between blanks, without punctuation around them."""
    return [word for word in (piece.strip(".,;:!?\"'()[]") for piece in (text or "").lower().split()) if word]


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for every query.

    ``queries`` has ``doc_id`` and ``text``; a whole text is a query, each term
    counting as often as it occurs, and does not find the document of its own id.
    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Ties go to the
    smaller doc_id.  Only documents that share a term with the query are found, so
    empty texts neither find nor are found.  Rows without doc_id are left out, and
    of rows that repeat one the greatest text counts.  Other columns are ignored.

    Within a shard, rare terms are summed up first.  A block of documents is scored in
    full only if its best such sum and its highest scores for the common terms could
    still reach the k-th best score found so far; this drops no result.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    n_rows, n_characters = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    shards = max(1, -(-n_rows // SHARD_DOCUMENTS), -(-n_characters // SHARD_CHARACTERS))
    index = write_checkpoint(
        docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards))).groupBy("shard").applyInPandas(
            _index_shard, "shard long, n_words long, doc_ids binary, lengths binary, terms string, starts binary, documents binary, counts binary"
        )
    )
    totals = index.select(F.sum(F.length("doc_ids") / 8), F.sum("n_words")).first()
    n_docs, mean_length = float(totals[0] or 0), float(totals[1] or 0) / max(1.0, float(totals[0] or 0))
    frequencies = index.select("terms", "starts").mapInArrow(_frequencies, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    in_query = queries.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("text").alias("text")).mapInPandas(_query_terms, "query_id long, term string, times int")
    weighed = write_checkpoint(in_query.join(frequencies, "term").select(
        "query_id", "term", (F.col("times") * F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))).alias("weight")
    ).groupBy("query_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    passes = max(1, -(-weighed.count() // QUERIES_AT_ONCE))
    found = []
    for number in range(passes):
        block = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number)
        sent = docs.sparkSession.sparkContext.broadcast(_packed(block.toArrow()))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            yield _best_of_shards((_Shard(row, mean_length) for row in _rows(batches)), *sent.value, k)

        found.append(write_checkpoint(index.mapInArrow(search, "query_id long, doc_id long, score double")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, term, n) for doc_id, text in zip(batch.doc_id, batch.text, strict=True) for term, n in Counter(terms_of(text)).items()]
        yield pd.DataFrame(rows, columns=["query_id", "term", "times"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """One shard at a time, not copied."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield pa.RecordBatch.from_arrays([pa.array(row["terms"].as_py().split(), pa.string()), pa.array(np.diff(_numbers(row["starts"], np.int64)))], names=["term", "n"])


def _packed(queries: pa.Table) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries, all their different terms, and query by query the numbers of its terms and their weights."""
    terms = queries.column("terms").combine_chunks()
    lengths = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
    coded = terms.flatten().dictionary_encode()
    weights = queries.column("weights").combine_chunks().flatten().to_numpy()
    return (
        queries.column("query_id").to_numpy(), coded.dictionary.to_pylist(), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
        coded.indices.to_numpy(), weights,
    )


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's documents and, term by term, the documents that hold it and how often."""
    shard = int(rows.shard.iloc[0])
    rows = rows.sort_values(["doc_id", "text"], na_position="first").drop_duplicates("doc_id", keep="last")
    numbers: dict[str, int] = {}
    of_documents = [np.array([numbers.setdefault(term, len(numbers)) for term in terms_of(text)], np.int64) for text in rows.text]
    lengths = np.array([len(x) for x in of_documents], np.int64)
    pairs = np.concatenate([terms * len(rows) + i for i, terms in enumerate(of_documents)])
    pairs, counts = np.unique(pairs, return_counts=True)
    starts = np.searchsorted(pairs // len(rows), np.arange(len(numbers) + 1))
    return pd.DataFrame([{
        "shard": shard, "n_words": int(lengths.sum()), "doc_ids": rows.doc_id.to_numpy(np.int64).tobytes(), "lengths": lengths.astype(np.int32).tobytes(),
        "terms": " ".join(numbers), "starts": starts.astype(np.int64).tobytes(),
        "documents": (pairs % len(rows)).astype(np.int32).tobytes(), "counts": counts.astype(np.int32).tobytes(),
    }])


class _Shard:
    def __init__(self, row: dict[str, pa.Scalar], mean_length: float):
        self.doc_ids, self.terms = _numbers(row["doc_ids"], np.int64), row["terms"].as_py().split()
        n = len(self.doc_ids)
        self.starts, self.documents = _numbers(row["starts"], np.int64), _numbers(row["documents"], np.int32)
        counts, lengths = _numbers(row["counts"], np.int32), _numbers(row["lengths"], np.int32).astype(float)
        norms = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.scores = counts * (K1 + 1) / (counts + norms[self.documents])
        sizes = np.diff(self.starts)
        common = np.flatnonzero(sizes > max(COMMON_SHARE * n, 1))
        self.row_of = np.full(len(sizes), -1, np.int32)
        self.row_of[common] = np.arange(len(common))
        term_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        in_rows = np.flatnonzero(self.row_of[term_of] >= 0)
        self.rows = np.zeros((len(common), -(-n // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS), np.float32)
        self.rows[self.row_of[term_of[in_rows]], self.documents[in_rows]] = self.scores[in_rows]
        self.block_maxima = self.rows.reshape(len(common), -1, BLOCK_DOCUMENTS).max(2)
        by_document = np.argsort(self.documents, kind="stable")
        self.document_starts = np.searchsorted(self.documents[by_document], np.arange(n + 1))
        self.document_terms, self.document_scores = term_of[by_document], self.scores[by_document]
        self.weights = np.zeros(len(sizes))  # of one query at a time

    def candidates(self, queries: list[tuple[int, np.ndarray, np.ndarray]], least: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query the documents that may be among its ``k`` best and reach the score ``least``."""
        n, (n_rows, width) = len(self.doc_ids), self.rows.shape
        sums, row_weights = np.full((len(queries), width), -np.inf, np.float32), np.zeros((len(queries), n_rows), np.float32)
        least = least.copy()
        for i, (query_id, terms, weights) in enumerate(queries):
            row = self.row_of[terms]
            row_weights[i, row[row >= 0]] = weights[row >= 0]
            rare, weights = terms[row < 0], weights[row < 0]
            sizes = self.starts[rare + 1] - self.starts[rare]
            places = np.repeat(self.starts[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            sums[i, :n] = np.bincount(self.documents[places], np.repeat(weights, sizes) * self.scores[places], minlength=n)
            sums[i, :n][self.doc_ids == query_id] = -np.inf
            if least[i] <= 0 and n > k:
                least[i] = np.partition(sums[i, :n], n - k)[n - k]
        most = sums.reshape(len(queries), -1, BLOCK_DOCUMENTS).max(2) + row_weights @ self.block_maxima
        is_open = most >= (least * (1 - ROUNDING))[:, None]
        for block in range(width // BLOCK_DOCUMENTS):
            own = slice(block * BLOCK_DOCUMENTS, (block + 1) * BLOCK_DOCUMENTS)
            sums[~is_open[:, block], own] = -np.inf
            some = np.flatnonzero(is_open[:, block])
            if len(some):
                sums[some, own] += row_weights[some] @ self.rows[:, own]
        for i, own in enumerate(sums[:, :n]):
            enough = max(least[i], np.partition(own, n - k)[n - k] if n > k else 0)
            yield np.flatnonzero((own >= enough * (1 - ROUNDING)) & (own > 0))

    def exact(self, terms: np.ndarray, weights: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Scores that do not depend on the order of terms, so that equal texts tie in all shards."""
        self.weights[terms] = weights
        spans = [slice(self.document_starts[d], self.document_starts[d + 1]) for d in documents]
        scores = [math.fsum((self.weights[self.document_terms[own]] * self.document_scores[own]).tolist()) for own in spans]
        self.weights[terms] = 0
        return np.array(scores, np.float64)


def _best_of_shards(
    shards: Iterable[_Shard], query_ids: np.ndarray, vocabulary: list[str], starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
) -> pa.RecordBatch:
    """The best documents of some shards for every query; what is found in one shard prunes the next."""
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
    least = np.zeros(len(query_ids))
    for shard in shards:
        numbers = {term: i for i, term in enumerate(shard.terms)}
        number_of = np.array([numbers.get(term, -1) for term in vocabulary], np.int64)
        for first in range(0, len(query_ids), QUERIES_TOGETHER):
            some = []
            for i in range(first, min(first + QUERIES_TOGETHER, len(query_ids))):
                own = slice(starts[i], starts[i + 1])
                known = number_of[terms[own]]
                some.append((query_ids[i], known[known >= 0], weights[own][known >= 0]))
            found = shard.candidates(some, least[first : first + len(some)], k)
            for i, (query, documents) in enumerate(zip(some, found, strict=True), first):
                if len(documents):
                    ids = np.concatenate([best[i][0], shard.doc_ids[documents]])
                    scores = np.concatenate([best[i][1], shard.exact(*query[1:], documents)])
                    order = np.lexsort([ids, -scores])[:k]
                    best[i] = ids[order], scores[order]
                    least[i] = scores[order[-1]] if len(order) == k else 0
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(query_ids, [len(ids) for ids, _ in best]), pa.int64()),
            pa.array(np.concatenate([ids for ids, _ in best] or [np.zeros(0, np.int64)]), pa.int64()),
            pa.array(np.concatenate([scores for _, scores in best] or [np.zeros(0)]), pa.float64()),
        ],
        names=["query_id", "doc_id", "score"],
    )
