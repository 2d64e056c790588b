"""Exact removal of long repeated byte strings across a corpus.

A string of ``LENGTH`` bytes is a repeat if it also starts anywhere else. As in prefix
doubling over a suffix array, positions are ranked by a short prefix first, and only those
that still share a rank go on to a longer one. Sorting every position of a large corpus is
out of reach, so the first ranking looks at sampled positions: of the ``GRAM``-byte strings
that begin in the first part of each long string, the one with the least hash stands for
it. Equal long strings choose the same one, so nothing is missed. Neighbouring starts with
the same sample are ranked as one run. Where runs agree in part, they are ranked again in
blocks of ``BLOCK`` starts, and only where blocks agree in part is each start ranked alone.
The strings of a block share most of their bytes, so a block keeps only the few around these.
Ranks are hashes of the bytes themselves, so equal strings have equal ranks everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm import textbytes as tb
from parcelwise.llm.stored import stored

LENGTH = 400
GRAM = 100
WINDOW = LENGTH - GRAM + 1
# A longer text is handled in overlapping segments of this many starts.
SEGMENT = 1 << 20
POSITION_BITS = 24
BLOCK = 16
# Bytes that all strings of a block have in common.
CORE = LENGTH - BLOCK + 1

RUNS = "text_key long, gram long, whole long, sample int, low int, high int"
BLOCKS = "text_key long, core long, whole long, low int, high int, before binary, after binary, shared boolean"
RESULT = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def segments(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, offset, bytes, bounds)``: whole short texts together, long ones piece by piece."""
    for first, _, data, bounds in tb.text_slices(column, SEGMENT):
        if len(data) <= SEGMENT + LENGTH:
            yield first, 0, data, bounds
            continue
        for at in range(0, len(data), SEGMENT):
            piece = data[at : at + SEGMENT + LENGTH - 1]
            yield first, at, piece, np.array([0, len(piece)])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts that share a sample: row, sample, first start, last start, sample's hash and whole run's hash."""
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 6
    prefix = tb.prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    order = tb.span_hash(prefix, at, at + GRAM) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
    sample = (least_in_window(order | at.astype(np.uint64), WINDOW) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    row = np.searchsorted(bounds, np.arange(len(sample)), side="right") - 1 if len(bounds) < 3 else np.repeat(
        np.arange(len(bounds) - 1), np.diff(bounds))[: len(sample)]
    fits = np.arange(len(sample)) + LENGTH <= bounds[row + 1]
    new = np.r_[True, (sample[1:] != sample[:-1]) | (row[1:] != row[:-1])]
    low = np.flatnonzero(new & fits)
    ends = np.flatnonzero(fits & np.r_[new[1:] | ~fits[1:], True])
    row, sample = row[low], sample[low]
    gram = tb.span_hash(prefix, sample, sample + GRAM)
    whole = tb.mix(tb.span_hash(prefix, low, ends + LENGTH) + (sample - low).astype(np.uint64))
    return row, sample, low, ends, gram, whole


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first, offset, data, bounds in segments(batch.column(1)):
            row, sample, low, high, gram, whole = find_runs(data, bounds)
            moved = offset - bounds[row]
            yield pa.RecordBatch.from_pydict({
                "text_key": keys[first + row], "gram": gram.view(np.int64), "whole": whole.view(np.int64),
                **{name: (moved + at).astype(np.int32) for name, at in (("sample", sample), ("low", low), ("high", high))},
            })


def byte_slices(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The bytes ``[start, stop)`` of every slice as one binary column."""
    size = stop - start
    ends = np.r_[0, np.cumsum(size)]
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    return pa.Array.from_buffers(
        pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[at].tobytes())]
    )


def find_blocks(data: np.ndarray, sample: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut runs into blocks whose ends lie alike around equal samples.

    Gives each block's run, first and last start, the start of what all its strings have in
    common, the hash of that and the hash of the block's whole.
    """
    size = high - low + 1
    run = np.repeat(np.arange(len(low)), size)
    start = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size) + low[run]
    block = (sample[run] - start) // BLOCK
    new = np.r_[True, (run[1:] != run[:-1]) | (block[1:] != block[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(run)] - 1
    prefix = tb.prefix_hash(data)
    core_start = sample[run[first]] - block[first] * BLOCK
    core = tb.mix(tb.span_hash(prefix, core_start, core_start + CORE) + block[first].astype(np.uint64))
    whole = tb.mix(tb.span_hash(prefix, start[first], start[last] + LENGTH) + (core_start - start[first]).astype(np.uint64))
    return run[first], start[first], start[last], core_start, core, whole


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of the open runs listed with each text."""
    for batch in batches:
        for key, text, runs in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
            fields = runs.values.flatten()  # sample, low, high, shared
            sample, low, high = (np.asarray(fields[i]).astype(np.int64) for i in range(3))
            shared = fields[3].to_numpy(zero_copy_only=False)
            for part in np.unique(low // SEGMENT):
                own = np.flatnonzero(low // SEGMENT == part)
                begin = int(low[own].min())
                piece = data[begin : int(high[own].max()) + LENGTH]
                run, a, b, core_start, core, whole = find_blocks(piece, sample[own] - begin, low[own] - begin, high[own] - begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(run), key.as_py())), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array((begin + a).astype(np.int32)), pa.array((begin + b).astype(np.int32)),
                     byte_slices(piece, a, core_start), byte_slices(piece, core_start + CORE, b + LENGTH), pa.array(shared[own][run])],
                    ["text_key", "core", "whole", "low", "high", "before", "after", "shared"],
                )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the strings that begin in the listed ranges of starts out of each text."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            spans: list[list[int]] = []
            for found in sorted((r["low"], r["high"]) for r in ranges.as_py() or []):
                if spans and found[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], found[1] + LENGTH)
                else:
                    spans.append([found[0], found[1] + LENGTH])
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(kept), [{"start": a, "stop": b} for a, b in spans], kept))
        n_bytes, n_removed, spans, kept = zip(*out, strict=True) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, span),
             pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def _ranked(rows: DataFrame, rank: str, *kept: str) -> DataFrame:
    """One row for each ``rank`` and ``whole``, with the columns of one of its rows; ``shared`` if it has several.

    Only ranks with several wholes are of further use as partners, see ``_open``.
    """
    return stored(rows.groupBy(rank, "whole").agg(
        ((F.count("*") > 1) | F.bool_or("shared")).alias("shared"), *(F.first(c).alias(c) for c in kept)
    ), f"ranked_{rank}")


def _open(classes: DataFrame, rank: str) -> DataFrame:
    """Those ``classes`` that share their rank with others, but differ from them as a whole."""
    several = classes.groupBy(rank).agg(F.count("*").alias("classes")).filter("classes > 1").select(rank)
    return classes.join(several, rank)


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Ranges ``low`` to ``high`` of starts of repeated strings, by ``text_key``.

    ``texts`` has ``text_key``, equal for equal texts, ``doc_id`` and ``text``.
    """
    place = ["text_key", "low", "high"]
    long_texts = texts.filter(F.octet_length("text") >= LENGTH)
    runs = long_texts.select("text_key", "text").mapInArrow(_runs, RUNS)
    shared_grams = stored(runs.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), "shared_grams")
    runs = stored(runs.join(shared_grams, "gram").withColumn("shared", F.lit(False)), "runs")
    run_classes = _ranked(runs, "gram", "sample", *place)
    whole_runs = runs.join(run_classes.filter("shared").select("gram", "whole"), ["gram", "whole"]).select(place)

    open_runs = _open(run_classes, "gram").groupBy("text_key").agg(
        F.collect_list(F.struct("sample", "low", "high", "shared")).alias("runs")
    )
    # Of equal texts one is enough.
    home = long_texts.groupBy("text_key").agg(F.min("doc_id").alias("home"))
    blocks = stored(
        long_texts.join(open_runs.join(home, "text_key"), "text_key").filter(F.col("doc_id").eqNullSafe(F.col("home")))
        .select("text_key", "text", "runs").mapInArrow(_blocks, BLOCKS),
        "blocks",
    )
    block_classes = _ranked(blocks, "core", "before", "after", *place)
    whole_blocks = blocks.filter("not shared").join(
        block_classes.filter("shared").select("core", "whole"), ["core", "whole"]
    ).select(place)

    starts = _open(block_classes, "core").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("high") - F.col("low"))))
    # What a string has besides the core: so many bytes before it, and the rest after it.
    ahead = F.octet_length("before") - F.col("at")
    edges = F.concat(F.substring("before", F.col("at") + 1, ahead), F.substring("after", F.lit(1), F.lit(LENGTH - CORE) - ahead))
    starts = starts.select("core", "shared", "text_key", (F.col("low") + F.col("at")).alias("low"), F.xxhash64(ahead, edges).alias("string"))
    starts = stored(starts.select("core", "string", "shared", "text_key", "low"), "starts")
    strings = starts.groupBy("core", "string").agg(F.count("*").alias("n"))
    single = starts.filter("not shared").join(strings.filter("n > 1").select("core", "string"), ["core", "string"])
    return whole_runs.unionByName(whole_blocks).unionByName(single.select("text_key", "low", F.col("low").alias("high")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the bytes of repeated strings.

    A byte goes if any string of ``LENGTH`` bytes over it also starts elsewhere in the
    corpus, in the same text too. ``spans`` are the maximal removed runs and ``kept`` is the
    rest, which may cut characters in two. Null texts are empty, repeated rows count as
    copies of each other, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    ranges = repeated_starts(texts).groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return texts.join(ranges, "text_key", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, RESULT)
