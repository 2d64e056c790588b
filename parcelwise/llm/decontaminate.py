"""Benchmark decontamination: which words of a document repeat a test question or answer?

Every run of ten words of a benchmark item is a pattern, and so is an item of fewer words.
One Aho-Corasick automaton holds all patterns and reads each document once. Normalising
keeps every byte in its place, so hits are reported as byte offsets in the original text.
A benchmark too large for one automaton is dealt to several, each with tasks of its own,
and the hits of equal texts are brought together afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.llm import textbytes as tb
from parcelwise.llm.columns import free_names

WINDOW_WORDS = 10
# Bytes of benchmark text for one automaton; its patterns need about a hundred times as much memory.
AUTOMATON_BYTES = 4_000_000

# Words are runs of digits, letters and anything beyond ASCII; A-Z is lower-cased.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

HITS = (
    "doc_id long, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, stop: long>>"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def _as_key(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


class Automaton:
    """The patterns of ``items``: pairs of an id and a text."""

    def __init__(self, items: list[tuple[str, str | None]]):
        import ahocorasick

        patterns: dict[str, tuple[int, set[str]]] = {}
        for item_id, text in items:
            words = words_of(text)
            size = min(WINDOW_WORDS, len(words))
            for at in range(len(words) - size + 1 if words else 0):
                patterns.setdefault(_as_key(words[at : at + size]), (size, set()))[1].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for key, found in patterns.items():
            self._automaton.add_word(key, found)
        if patterns:
            self._automaton.make_automaton()
        self._empty = not patterns

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in a pattern's occurrence, and the items whose patterns occur."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        found = [] if self._empty or not words else list(self._automaton.iter(_as_key(words)))
        if found:
            stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
            for stop, (size, ids) in found:
                last = int(np.searchsorted(stops, stop)) + 1
                hit[last - size : last] = True
                items |= ids
        return hit, items


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``text`` start and stop."""
    data = np.frombuffer(text.encode().translate(NORMAL), dtype=np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.r_[False, data, False]))
    return edge[::2], edge[1::2]


def _hit_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte offsets in ``text`` of the maximal runs of hit words."""
    starts, stops = _word_places(text)
    run = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    return [{"start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in zip(run[::2], run[1::2])]


def _as_batch(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    """``rows`` of ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, with their keys."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), span]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays(
        [keys, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_words", "n_hit", "item_ids", "spans"]
    )


def _scanner(items: DataFrame) -> tb.Scan:
    """Finds ``items``, at most about ``AUTOMATON_BYTES`` of them, in batches of keys and texts."""
    shipped = items.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if scan.automaton is None:
            scan.automaton = Automaton(shipped.value)  # once in each task
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                words = words_of(text)
                hit, found = scan.automaton.scan(words)
                rows.append((len(words), int(hit.sum()), sorted(found), _hit_spans(text, hit) if found else []))
            yield _as_batch(batch.column(0), rows)

    scan.automaton = None
    return scan


def _scanners(benchmark: DataFrame) -> list[tb.Scan]:
    """A scanner for each part of the benchmark that fits one automaton."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text")
    ).distinct()
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / AUTOMATON_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [_scanner(items.filter(part == number)) for number in range(parts)]


def _text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def _hits_by_text(docs: DataFrame, scanners: list[tb.Scan]) -> DataFrame:
    """``text_key``, ``item_ids`` and ``spans`` of every different text with a hit, from all scanners."""
    texts = docs.select(_text_key().alias("doc_id"), F.col("text").cast("string"))
    found = texts.mapInArrow(scanners[0], HITS)
    for scanner in scanners[1:]:
        found = found.unionByName(texts.mapInArrow(scanner, HITS))
    # Copies of a text have equal hits, so at most one row for each scanner is left of them.
    return found.filter("n_hit > 0").select("doc_id", "item_ids", "spans").distinct().groupBy(F.col("doc_id").alias("text_key")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.flatten(F.collect_list("spans")).alias("spans"),
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each text, and those inside any of the spans found in it."""
    for batch in batches:
        rows = []
        for value, found, spans in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
            text = value.as_py() or ""
            starts, _ = _word_places(text)
            hit = np.zeros(len(starts), dtype=bool)
            for span in spans.as_py() or []:
                hit[np.searchsorted(starts, span["start"]) : np.searchsorted(starts, span["stop"])] = True
            rows.append((len(starts), int(hit.sum()), found.as_py() or [], _hit_spans(text, hit)))
        yield _as_batch(batch.column(0), rows)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits of ``benchmark`` (``item_id``, ``text``) in every row of ``docs`` (``doc_id``, ``text``).

    Null texts have no words. Items without an id count as one item with an empty id;
    repeated items count once, repeated documents each time. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanners = _scanners(benchmark)
    if len(scanners) == 1:
        return rows.mapInArrow(scanners[0], HITS)
    joined = rows.withColumn("text_key", _text_key()).join(_hits_by_text(docs, scanners), "text_key", "left")
    return joined.select("doc_id", "text", "item_ids", "spans").mapInArrow(_merge, HITS)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any word hit, with all their columns."""
    scanners = _scanners(benchmark)
    if len(scanners) == 1:
        return tb.filter_rows(docs, scanners[0], lambda hits: pc.equal(hits.column("n_hit"), 0))
    [name] = free_names(docs, "hit_text_key")
    hits = _hits_by_text(docs, scanners).select(F.col("text_key").alias(name))
    return docs.join(hits, _text_key() == F.col(name), "left_anti")
