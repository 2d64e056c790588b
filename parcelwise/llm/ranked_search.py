"""Ranked search for many items at once, which evaluates terms that items share only once.

Items of one collection repeat terms. Pairs of terms, and then pairs of such pairs, that stand
together in several items are mined from them and become common partial sums. A document's
partial sums are worked out once each, and every item adds up a few of them. Scores are
whole numbers, so the order of adding never changes a result.

Documents are read twice, to count terms and to score. Tasks keep the best documents of each
item and hand on no others. A large collection is dealt into blocks, each with two reads.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP = 50
# Bytes of item text that two reads of the documents serve.
BLOCK_BYTES = 1_000_000
# Partial sums that a task holds at a time, over all documents it scores together.
HELD_SUMS = 4_000_000
# Common pairs are sought among so many terms of an item at a time, so mining stays linear in its length.
MINED_TERMS = 32
# Best documents of one item are first ranked in so many groups of tasks.
TASK_GROUPS = 64
LAST_ID = 2**63 - 1

# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def shared_sums(items: list[set[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Pairs to add up once, and for each item the sums that give its score.

    Pair ``i`` makes the number ``n_terms + i``; its members are terms or earlier pairs. The pair
    that most items share is taken first, until no pair is shared.
    """
    frequency = Counter(term for item in items for term in item)
    runs: list[tuple[int, set[int]]] = []
    for number, item in enumerate(items):
        common = sorted((term for term in item if frequency[term] > 1), key=lambda term: (-frequency[term], term))
        runs += [(number, set(common[at : at + MINED_TERMS])) for at in range(0, len(common), MINED_TERMS)]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at, (_, run) in enumerate(runs):
        for pair in combinations(sorted(run), 2):
            holders[pair].add(at)
    queue = [(-len(at), pair) for pair, at in holders.items() if len(at) > 1]
    heapq.heapify(queue)
    pairs: list[tuple[int, int]] = []
    while queue:
        shared, pair = heapq.heappop(queue)
        if len(holders[pair]) < -shared:  # other pairs have taken some of its members since
            if len(holders[pair]) > 1:
                heapq.heappush(queue, (-len(holders[pair]), pair))
            continue
        new = n_terms + len(pairs)
        pairs.append(pair)
        grown = set()
        for at in list(holders[pair]):
            run = runs[at][1]
            run.difference_update(pair)
            for other in run:
                for member in pair:
                    holders[min(member, other), max(member, other)].discard(at)
                holders[other, new].add(at)
                grown.add((other, new))
            run.add(new)
        del holders[pair]
        for other in grown:
            if len(holders[other]) > 1:
                heapq.heappush(queue, (-len(holders[other]), other))
    sums = [[term for term in item if frequency[term] == 1] for item in items]
    for number, run in runs:
        sums[number] += run
    return pairs, sums


def _count_terms(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, then for each text and known term in it: text, term and occurrences."""
    lengths, found = [], []
    for at, text in enumerate(texts):
        terms = terms_of(text)
        lengths.append(len(terms))
        known = np.array([number for number in map(vocabulary.get, terms) if number is not None], dtype=np.int64)
        found.append(known + at * len(vocabulary))
    both, times = np.unique(np.concatenate(found), return_counts=True)
    return np.array(lengths, dtype=np.int64), both // max(len(vocabulary), 1), both % max(len(vocabulary), 1), times


def _corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and for each known term the documents that hold it."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                lengths, _, terms, _ = _count_terms(batch.column(0).slice(at, 256).to_pylist(), vocabulary)
                totals[:size] += np.bincount(terms, minlength=size)
                totals[size:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["place", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "place long, n long")
    totals = np.zeros(size + 2, dtype=np.int64)
    for row in rows.groupBy("place").agg(F.sum("n").alias("n")).collect():
        totals[row["place"]] = row["n"]
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class BestDocuments:
    """The highest scores of each item so far; equal scores go to the lower document id."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, dtype=np.int64)
        self.held = [np.zeros(0, dtype=np.int64)] * 3  # item, score, document
        self.limit = 4 * n_items * top

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        items, columns = np.nonzero(scores >= self.least[:, None])
        new = items, scores[items, columns], ids[columns]
        self.held = [np.concatenate(both) for both in zip(self.held, new, strict=True)]
        if len(self.held[0]) > self.limit:
            self.prune()

    def prune(self) -> None:
        items, scores, ids = self.held
        order = np.lexsort((ids, -scores, items))
        place = np.arange(len(items)) - np.searchsorted(items[order], items[order])
        kept, last = order[place < self.top], order[place == self.top - 1]
        self.held = [column[kept] for column in self.held]
        self.least[items[last]] = scores[last]


def _score_block(docs: DataFrame, items: list[set[int]], vocabulary: dict[bytes, int], top: int) -> DataFrame:
    """The best documents of each item within every task: ``item``, ``doc_id``, ``score``, ``task``."""
    size = len(vocabulary)
    n_docs, n_terms, held_by = _corpus_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], dtype=np.int64)
    pairs, sums = shared_sums(items, size)
    addends = np.array([number for parts in sums for number in parts], dtype=np.int64)
    starts = np.cumsum([0] + [len(parts) for parts in sums])[:-1]
    together = max(1, min(1024, HELD_SUMS // (size + len(pairs) + len(addends))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(items), top)
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                part = batch.slice(at, together)
                lengths, rows, terms, times = _count_terms(part.column(1).to_pylist(), vocabulary)
                if not len(terms):
                    continue
                norms = 50 + 50 * lengths * n_docs // n_terms
                partial = np.zeros((size + len(pairs), part.num_rows), dtype=np.int64)
                partial[terms, rows] = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * norms[rows]))
                for number, (a, b) in enumerate(pairs, size):
                    np.add(partial[a], partial[b], out=partial[number])
                best.add(np.add.reduceat(partial[addends], starts, axis=0), part.column(0).to_numpy())
        best.prune()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.held], ["item", "score", "doc_id"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    found = docs.select(ids, F.col("text").cast("binary")).mapInArrow(score, "item long, score long, doc_id long")
    return found.withColumn("task", F.spark_partition_id() % TASK_GROUPS)


def _ranked(found: DataFrame, by: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A term counts by how few documents hold it, and by how often it stands in a
    document of that length. Equal scores are ranked by document id, null last. Repeated
    documents are ranked separately; an item given in several rows has the terms of all. Items
    that share no term with any document, null and empty ones included, have no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null")
    n_blocks = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    blocks = []
    for block in range(n_blocks):
        terms_by_item: dict[object, set[bytes]] = defaultdict(set)
        for row in texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            terms_by_item[row["item_id"]].update(terms_of(row["text"]))
        named = [(item_id, terms) for item_id, terms in terms_by_item.items() if terms]
        if not named:
            continue
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in named))))}
        found = _score_block(docs, [{vocabulary[term] for term in terms} for _, terms in named], vocabulary, top)
        best = _ranked(_ranked(found, ["item", "task"], top), ["item"], top)
        names = T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"]])
        numbers = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(named)], names)
        blocks.append(best.join(F.broadcast(numbers), "item"))
    doc_id = F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id")
    empty = T.StructType([items.schema["item_id"], *(T.StructField(n, t) for n, t in (("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType())))])
    out = spark.createDataFrame([], empty)
    for block in blocks:
        out = out.unionByName(block.select("item_id", "rank", doc_id, "score"))
    return out
