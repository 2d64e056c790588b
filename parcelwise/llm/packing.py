"""Packing token sequences for training at several context sizes.

Each task packs the documents of its own input partition, so no token crosses the network.
A document gives as many full windows of the longest context as it can. The rest of it is
routed to the tier of the smallest window that holds it. The gap in that window is filled
with whole shorter rests and at last with a cut one, so every window is exactly full.
Sequences are dealt to step groups of about equal attention cost.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = 2048
SHORTEST_TIER = 256
END_ID = 1
# Tokens that a task holds while it packs, and tokens that one training step reads.
POOL_TOKENS = 2_000_000
STEP_TOKENS = 65_536

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length int, step_group long"
)


class ByteEncoder:
    """Ids of a byte-level vocabulary, given as the rank file and as the tokenizer file.

    Both hold the same vocabulary. The rank encoder is about four times as fast; texts that
    may hold a special token go to the tokenizer itself, whose default handling counts.
    """

    def __init__(self, ranks: str, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        pairs = (line.split() for line in ranks.encode().splitlines() if line)
        self._fast = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )
        self._exact = Tokenizer.from_str(tokenizer_json)
        self._special = [token.content for token in self._exact.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> np.ndarray:
        if any(special in text for special in self._special):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)


class Packer:
    """Fills windows from a pool of pieces ``(length, document, start)``."""

    def __init__(self, context: int = CONTEXT, shortest: int = SHORTEST_TIER):
        self.context, self.shortest = context, shortest
        self.rests: list[tuple[int, int, int]] = []  # by length

    def add(self, document: int, length: int) -> list[list[tuple[int, int, int]]]:
        """Take a document in; returns its full windows."""
        full = length // self.context
        if rest := length - full * self.context:
            insort(self.rests, (rest, document, full * self.context))
        return [[(self.context, document, i * self.context)] for i in range(full)]

    def pack(self, last: bool) -> list[list[tuple[int, int, int]]]:
        """Windows from the rests, longest first. What fills no window waits, unless this is the last call."""
        out = []
        waiting = sum(piece[0] for piece in self.rests)
        while self.rests:
            window = self.shortest
            while window < self.rests[-1][0]:
                window *= 2
            if waiting < window:
                if not last:
                    break
                window = 1 << (waiting.bit_length() - 1)  # the last few tokens go to ever shorter windows
            pieces, gap = [], window
            while gap:
                at = bisect_right(self.rests, (gap, float("inf"), 0))
                if at:
                    piece = self.rests.pop(at - 1)
                else:
                    length, document, start = self.rests.pop(0)
                    piece = (gap, document, start)
                    insort(self.rests, (length - gap, document, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            waiting -= window
            out.append(pieces)
        return out


def step_groups(sequences: list[list[tuple[int, int, int]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal sequences to groups back and forth in order of attention cost, so that groups cost about the same."""
    cost = [sum(length * length for length, _, _ in pieces) for pieces in sequences]
    groups = max(1, round(sum(length for pieces in sequences for length, _, _ in pieces) / step_tokens))
    out = [0] * len(sequences)
    for i, at in enumerate(sorted(range(len(sequences)), key=lambda x: -cost[x])):
        turn, place = divmod(i, groups)
        out[at] = groups - 1 - place if turn % 2 else place
    return out


_encoders: dict[int, ByteEncoder] = {}


def pack_documents(docs: DataFrame, ranks: str, tokenizer_json: str) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Every document's ids end with ``END_ID``, so null and empty texts give one token. Each
    repeated row is packed as a document of its own; other columns are ignored.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((ranks, tokenizer_json))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shipped.value)
        if key not in _encoders:
            _encoders[key] = ByteEncoder(*shipped.value)
        encoder, packer = _encoders[key], Packer()
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        ready, pooled, arrived = [], 0, 0
        first_id = TaskContext.get().partitionId() << 33
        n_sequences = n_groups = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal ready, pooled, held, n_sequences, n_groups
            sequences = ready + packer.pack(last)
            groups = step_groups(sequences)
            rows = []
            for pieces, group in zip(sequences, groups, strict=True):
                offset, size = 0, sum(piece[0] for piece in pieces)
                for length, document, start in pieces:
                    doc_id, ids = held[document]
                    crc = zlib.crc32(ids[start : start + length].astype("<u4").tobytes())
                    rows.append((doc_id, start, length, crc, len(ids), first_id + n_sequences, offset, size, first_id + n_groups + group))
                    offset += length
                n_sequences += 1
            n_groups += max(groups, default=-1) + 1
            waiting = {document for _, document, _ in packer.rests}
            held = {document: held[document] for document in waiting}
            ready, pooled = [], 0
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            names = [column.split()[0] for column in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encoder.encode(text or ""), np.uint32(END_ID))
                    held[arrived] = (doc_id, ids)
                    ready += packer.add(arrived, len(ids))
                    arrived, pooled = arrived + 1, pooled + len(ids)
                    if pooled >= POOL_TOKENS:
                        yield flush(last=False)
        yield flush(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
