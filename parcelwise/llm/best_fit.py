"""Packing documents into as few sequences as possible, by best fit in several capacities at once.

A sequence has room for so many tokens, so many documents and so much attention cost. Pieces are
placed from the largest down, each into the open sequence that it leaves with the smallest
weighted remainder. A capacity weighs as much as the documents need of it.

Pieces are dealt into pools at random and packed pool by pool. What lies in the emptiest
sequence of each pool is dealt again, to ever fewer pools, until one pool takes the rest. So
the number of sequences is about that of a single large pool, while no task holds more than one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.stored import stored
from parcelwise.llm.word_ids import TextEncoder

CONTEXT = 4096
END_ID = 1
# A pool has about so many pieces, and tokens for at least so many sequences.
POOL_PIECES = 4096
POOL_SEQUENCES = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, emptiest boolean"

_encoders: dict[int, TextEncoder] = {}


def cut_documents(docs: DataFrame, tokenizer_json: str, context: int = CONTEXT) -> DataFrame:
    """Pieces of at most ``context`` tokens of each document's ids, which end with ``END_ID``."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [column.split()[0] for column in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shipped.value)
        if key not in _encoders:
            _encoders[key] = TextEncoder(shipped.value)  # workers are reused, and so are their words
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                encoded = _encoders[key].encode_batch(part.column(1).fill_null("").to_pylist())
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * context)):
                        own = ids[start : start + 4 * context]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float]) -> np.ndarray:
    """The bin of each piece. ``capacities`` are tokens, documents and attention cost (squared length) of a bin.

    A piece that exceeds a capacity by itself has a bin of its own.
    """
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / capacities
    weights = needs.sum(axis=0) / needs.sum()
    bins = np.empty(len(lengths), dtype=np.int64)
    free, numbers = np.empty((len(lengths), 3)), np.empty(len(lengths), dtype=np.int64)
    n_open = n_bins = 0
    least = needs.min(axis=0)
    slack = 1e-9  # shares of a capacity are rounded
    for at in np.argsort(-needs @ weights, kind="stable"):
        rest = free[:n_open] - needs[at]
        remainder = np.where((rest >= -slack).all(axis=1), (rest**2) @ weights, np.inf)
        if n_open and np.isfinite(remainder[best := int(remainder.argmin())]):
            free[best] = rest[best]
        else:
            best, n_open, n_bins = n_open, n_open + 1, n_bins + 1
            free[best], numbers[best] = 1 - needs[at], n_bins - 1
        bins[at] = numbers[best]
        if (free[best] < least - slack).any():  # nothing fits there any more
            n_open -= 1
            free[best], numbers[best] = free[n_open], numbers[n_open]
    return bins


def pack_whole_documents(
    docs: DataFrame, tokenizer_json: str, context: int = CONTEXT, max_documents: int | None = None, max_attention: int | None = None
) -> DataFrame:
    """Where each piece of each document lies: ``PIECES`` with ``sequence_id`` and ``offset``.

    Only documents of more than ``context`` tokens are cut. ``max_documents`` and
    ``max_attention`` (the sum of squared piece lengths) limit a sequence further; without
    them only tokens count, which gives the fewest sequences. A piece that exceeds a limit by
    itself has a sequence of its own. Null and empty texts have the end token only. Repeated
    rows are packed separately, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    capacities = (context, max_documents or context, max_attention or context**2)

    def pack_pool(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["length", "doc_id", "piece", "place"], ascending=[False, True, True, True])
        bins = best_fit(pool["length"].to_numpy(), capacities)
        tokens = np.bincount(bins, weights=pool["length"])
        packed = pool.assign(bin=bins, emptiest=bins == tokens.argmin())
        packed["offset"] = packed.groupby("bin")["length"].cumsum() - packed["length"]
        packed["sequence_id"] = packed["first_id"] + packed["bin"]
        return packed[[column.split()[0] for column in PACKED.split(", ")]]

    waiting = stored(cut_documents(docs, tokenizer_json, context), "pieces")
    done, first_id = [], 0
    while True:
        n, tokens = waiting.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        pools = max(1, min(-(-n // POOL_PIECES), tokens // (POOL_SEQUENCES * context)))
        place = F.monotonically_increasing_id()
        dealt = waiting.withColumn("place", place).withColumn("pool", F.pmod(F.xxhash64("place"), F.lit(pools)))
        dealt = dealt.withColumn("first_id", F.lit(first_id) + F.shiftleft("pool", 32))
        packed = stored(dealt.groupBy("pool").applyInPandas(pack_pool, PACKED), "packed")
        if pools == 1:
            done.append(packed)
            break
        done.append(packed.filter(~F.col("emptiest")))
        waiting = packed.filter("emptiest").select(*waiting.columns)
        first_id += 1 << 28
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("emptiest")
