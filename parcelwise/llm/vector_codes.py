"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The search for the nearest entry goes by component sums. Entries lie sorted by their sum, and
each part looks at them outward from its own sum. A squared gap between two sums, divided by
the number of components, never exceeds the squared distance, so the search ends once the
next gap alone is strictly greater than the best distance so far.

All arithmetic is on integers, so codebooks don't depend on how Spark splits or repeats tasks.
A fitting round sends a few sums per task and codebook component; vectors never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are rounded down to this fraction of one.
SCALE = 4096
LAST_ID = 2**63 - 1


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest row of ``entries`` for every row of ``vectors``; ties go to the lower index."""
    n, width = vectors.shape
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    # Sentinels at both ends end the search on a side without entries.
    far = 2**31
    sorted_sums = np.concatenate([[-far], sums[order], [far]])
    own = vectors.sum(axis=1)
    above = np.searchsorted(sorted_sums, own)
    below = above - 1
    best, index = np.full(n, 2**62 // max(width, 1)), np.full(n, len(entries))
    open_rows = np.arange(n if len(entries) else 0)
    while len(open_rows):
        low, high, total = below[open_rows], above[open_rows], own[open_rows]
        gap_below, gap_above = total - sorted_sums[low], sorted_sums[high] - total
        up = gap_above < gap_below
        gap = np.where(up, gap_above, gap_below)
        going = (gap < far // 2) & (gap * gap <= best[open_rows] * width)
        open_rows, up, low, high = open_rows[going], up[going], low[going], high[going]
        entry = order[np.where(up, high, low) - 1]
        distance = ((vectors[open_rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = distance[better], entry[better]
        above[open_rows[up]] += 1
        below[open_rows[~up]] -= 1
    return index, best


def _whole_numbers(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled integer vectors, and which rows they come from: those without a null or non-finite component."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
    kept = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[kept] * SCALE)
    if len(scaled) and np.abs(scaled).max() * 2 * dimension >= 2**30:
        raise ValueError("a vector component is too large for exact 64-bit distances")
    return scaled.astype(np.int64), np.flatnonzero(kept)


def _common_length(vectors: DataFrame) -> int | None:
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().filter("length > 0")
    most = lengths.orderBy(F.desc("count"), "length").first()
    return most["length"] if most else None


def _first_vectors(vectors: DataFrame, dimension: int, n: int) -> np.ndarray:
    """The vectors with the ``n`` least ids, each id once; a null id comes last."""

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for batch in batches:
            scaled, rows = _whole_numbers(batch.column(1), dimension)
            ids = batch.column(0).to_numpy()[rows]
            for vec_id in np.unique(ids)[:n].tolist():
                first = np.unique(scaled[ids == vec_id], axis=0)[0].tolist()
                found[vec_id] = min(first, found.get(vec_id, first))
            found = {vec_id: found[vec_id] for vec_id in sorted(found)[:n]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["vec_id", "vector"]
        )

    ids = F.coalesce(F.col("vec_id").cast("long"), F.lit(LAST_ID))
    firsts = vectors.select(ids, "embedding").mapInArrow(least, "vec_id long, vector array<long>")
    rows = firsts.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(n).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64).reshape(-1, dimension)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them; unused ones stay."""
    parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, n_entries), dtype=np.int64)
        for batch in batches:
            scaled, _ = _whole_numbers(batch.column(0), parts * width)
            for part, values in enumerate(np.split(scaled, parts, axis=1)):
                index, _ = nearest_entries(values, codebooks[part])
                counts[part] += np.bincount(index, minlength=n_entries)
                for entry in np.unique(index):
                    sums[part, entry] += values[index == entry].sum(axis=0)
        used = np.argwhere(counts > 0)
        at = np.repeat(used, width, axis=0)
        place = np.tile(np.arange(width), len(used))
        columns = [at[:, 0], at[:, 1], place, counts[at[:, 0], at[:, 1]], sums[at[:, 0], at[:, 1], place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "n", "total"])

    sums = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, place long, n long, total long")
    refined = codebooks.copy()
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        refined[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return refined


def _comparable(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).filter(F.size("embedding") == dimension)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, place]`` for ``vectors`` (``vec_id``, ``embedding``), fitted to all rows.

    They start from the vectors with the least ids, so fewer vectors than ``entries`` give
    smaller codebooks, and an empty table gives empty ones. Vectors that are null or hold null
    or non-finite components are left out, and so are those of another length than most have
    (of equally frequent lengths, the shorter). The length must be a multiple of ``parts``.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 256 entries at most")
    vectors = vectors.select("vec_id", "embedding")
    dimension = _common_length(vectors) or parts
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} components don't divide into {parts} equal parts")
    vectors = _comparable(vectors, dimension)
    first = _first_vectors(vectors, dimension, entries)
    codebooks = first.reshape(len(first), parts, -1 if len(first) else dimension // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``label``, ``code`` (a byte per part) and ``error``.

    ``error`` is the squared distance between the scaled vector and the one its code stands
    for. Repeated rows are encoded separately; columns other than ``vec_id``, ``embedding`` and
    ``label`` are ignored. Rows that fitting leaves out have no code and don't appear.
    """
    parts, _, width = codebooks.shape
    schema = T.StructType([
        T.StructField("vec_id", T.LongType()), T.StructField("label", vectors.schema["label"].dataType),
        T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled, rows = _whole_numbers(batch.column(2), parts * width)
            codes, errors = np.zeros((len(scaled), parts), dtype=np.uint8), np.zeros(len(scaled), dtype=np.int64)
            for part, values in enumerate(np.split(scaled, parts, axis=1)):
                codes[:, part], distance = nearest_entries(values, codebooks[part])
                errors += distance
            ids, labels = (batch.column(i).take(pa.array(rows)) for i in (0, 1))
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(errors)], schema.names)

    usable = _comparable(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"), parts * width)
    return usable.mapInArrow(encode, schema)
