"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints within a few bits of each other are found with a self-join of binary tries.
The 64 bits fall into three parts, and a pair within the limit differs by few bits in at
least one of them. For each part, the fingerprints are dealt by the leading bits of that
part, to their own node of the trie and to the nodes next to it. Each task then walks
pairs of nodes down the trie together and gives up a pair once it differs by too many bits.
Where many near copies crowd into one node, Spark itself takes the first steps down, until
every pair of nodes is small enough for a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.llm.columns import free_names
from parcelwise.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PART_BITS = 21
PARTS = 3
# Fingerprints that a trie node handed to one task has on average.
NODE_SIZE = 2_000
# Fingerprints that one task takes at most (they need up to 800 bytes each), and the bits by
# which larger pairs of nodes are taken apart at a time.
CROWD = 500_000
STEP_BITS = 4
# Pairs of nodes, or of fingerprints, that a task looks at together.
BLOCK = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the shingles' hash bits; zero for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    stops = np.cumsum(size + 1) - 1
    starts = (stops - size).tolist()
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle_words + 1)
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops[min(shingle_words, len(words)) - 1 :].tolist())]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], dtype=">u8")
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            prints = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "fingerprint": prints})

    columns = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(*columns).mapInArrow(convert, "doc_id long, fingerprint long")


class Forest:
    """Disjoint sets of positions; ``root`` always points at the least member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def close_sets(values: np.ndarray, prefix_bits: int, own: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """For sorted distinct ``values``, the position of the least value each one is linked with.

    Looks at pairs inside node ``own`` (the values whose first ``prefix_bits`` bits are
    ``own``) and between it and the other nodes given. Pairs of nodes that are already
    linked throughout are passed over, so a dense crowd of near copies costs little.
    """
    n, forest = len(values), Forest(len(values))
    for step in (1, 2, 3, 4):
        near = np.flatnonzero(np.bitwise_count(values[step:] ^ values[:-step]) <= max_bits)
        forest.link(near, near + step)
    node = values >> np.uint64(64 - prefix_bits) if prefix_bits else np.zeros(n, dtype=np.uint64)
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    last = np.r_[first[1:], n]
    home = np.flatnonzero(node[first] == own)
    if not len(home):
        return forest.root
    lo, hi = np.full(len(first), first[home[0]]), np.full(len(first), last[home[0]])
    bits = np.bitwise_count(node[first] ^ np.uint64(own)).astype(np.int64)
    stack = [(prefix_bits, lo, hi, first, last, bits)]
    zeros: dict[int, np.ndarray] = {}
    while stack:
        depth, a, b, c, d, bits = stack.pop()
        if len(a) > BLOCK:
            half = len(a) // 2
            stack += [(depth, *(x[half:] for x in (a, b, c, d, bits))), (depth, *(x[:half] for x in (a, b, c, d, bits)))]
            continue
        changes = np.r_[0, np.cumsum(forest.root[1:] != forest.root[:-1])]
        linked = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (forest.root[a] == forest.root[c])
        a, b, c, d, bits = (x[~linked] for x in (a, b, c, d, bits))
        small = ((b - a) * (d - c) <= 64) | (depth >= 64)
        _compare(values, forest, a[small], b[small], c[small], d[small], max_bits)
        a, b, c, d, bits = (x[~small] for x in (a, b, c, d, bits))
        if not len(a):
            continue
        if depth not in zeros:
            zeros[depth] = np.r_[0, np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1) == 0)]
        count = zeros[depth]
        middle_a, middle_c = a + count[b] - count[a], c + count[d] - count[c]
        same = a == c  # a node with itself: its two halves meet once
        children = [
            (a, middle_a, c, middle_c, bits), (middle_a, b, middle_c, d, bits), (a, middle_a, middle_c, d, bits + 1),
            tuple(x[~same] for x in (middle_a, b, c, middle_c, bits + 1)),
        ]
        a, b, c, d, bits = (np.concatenate(x) for x in zip(*children))
        alive = (a < b) & (c < d) & (bits <= max_bits)
        stack.append((depth + 1, *(x[alive] for x in (a, b, c, d, bits))))
    return forest.root


def _compare(values, forest, a, b, c, d, max_bits) -> None:
    """Link all close pairs between the ranges ``[a, b)`` and ``[c, d)``."""
    pairs = (b - a) * (d - c)
    ends = np.cumsum(pairs)
    begin = 0
    while begin < len(a):
        base = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, base + BLOCK, side="right")))
        size = pairs[begin:stop]
        which = np.repeat(np.arange(begin, stop), size)
        at = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        width = (d - c)[which]
        x, y = a[which] + at // width, c[which] + at % width
        near = (np.bitwise_count(values[x] ^ values[y]) <= max_bits) & (x != y)
        forest.link(x[near], y[near])
        begin = stop


def _links(group: pd.DataFrame, prefix_bits: int, max_bits: int) -> pd.DataFrame:
    own = int(group["node"].iat[0]) % 2**64
    values = np.unique(group["turned"].to_numpy().view(np.uint64))
    root = close_sets(values, prefix_bits, own, max_bits)
    joined = np.flatnonzero(root != np.arange(len(values)))
    back = np.uint64(PART_BITS * int(group["part"].iat[0]))
    if back:
        values = (values >> back) | (values << (np.uint64(64) - back))
    prints = values.view(np.int64)
    return pd.DataFrame({"src": prints[joined], "dst": prints[root[joined]]})


def _leading(bits: int) -> Column:
    return F.shiftrightunsigned("turned", 64 - bits) if bits else F.lit(0).cast("long")


def _crowd_links(rows: DataFrame, crowds: DataFrame, prefix_bits: int, max_bits: int) -> DataFrame:
    """Links inside the nodes ``crowds`` and between them and the nodes next to them.

    Pairs of nodes ``a``, ``b`` go down the trie by ``STEP_BITS`` until both together have at
    most ``CROWD`` fingerprints. Only nodes are paired here, and no pair beyond ``max_bits`` stays.
    """
    beside = [F.when(F.col("node").bitwiseAND(F.lit(1 << bit)) == 0, F.col("node").bitwiseOR(F.lit(1 << bit))) for bit in range(prefix_bits)]
    large = crowds.select("part", F.col("node").alias("a"), F.explode(F.array_compact(F.array("node", *beside))).alias("b"))
    crowded = large.select("part", F.col("b").alias("node")).distinct()
    rows = checkpointed(rows.join(crowded, ["part", "node"], "left_semi").select("part", "turned"))
    links, depth = rows.sparkSession.createDataFrame([], "src long, dst long"), prefix_bits
    while not large.isEmpty():
        above, depth = depth, min(64, depth + STEP_BITS)
        nodes = rows.groupBy("part", _leading(above).alias("above"), _leading(depth).alias("node")).agg(F.count("*").alias("n"))
        first, second = (nodes.select("part", F.col("above").alias(x), F.col("node").alias(f"next_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
        pairs = checkpointed(
            large.join(first, ["part", "a"]).join(second, ["part", "b"])
            .filter((F.bit_count(F.col("next_a").bitwiseXOR(F.col("next_b"))) <= max_bits) & ((F.col("a") != F.col("b")) | (F.col("next_a") <= F.col("next_b"))))
            .select("part", F.col("next_a").alias("a"), F.col("next_b").alias("b"), (F.col("n_a") + F.col("n_b")).alias("n"))
        )
        large = pairs.filter(F.col("n") > max(2, CROWD)).drop("n")
        small = pairs.filter(F.col("n") <= max(2, CROWD)).select(
            "part", F.col("a").alias("node"), F.col("b").alias("other"), F.explode(F.array_distinct(F.array("a", "b"))).alias("side")
        )
        dealt = rows.withColumn("side", _leading(depth)).join(small, ["part", "side"]).drop("side")
        links = links.unionByName(_node_links(dealt, ["part", "node", "other"], depth, max_bits))
    return links


def _node_links(dealt: DataFrame, task: list[str], prefix_bits: int, max_bits: int) -> DataFrame:
    return dealt.groupBy(*task).applyInPandas(lambda group: _links(group, prefix_bits, max_bits), "src long, dst long")


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct fingerprints within ``max_bits`` bits.

    Not every close pair is listed, but any two close fingerprints are connected.
    """
    if not 0 <= max_bits < 2 * PARTS:
        raise ValueError("the three parts find pairs within five bits at most")
    prefix_bits = min(PART_BITS, max(0, math.ceil(math.log2(max(1, prints.count()) / NODE_SIZE))))
    turned = F.explode(F.array(*[
        F.struct(F.lit(part).alias("part"), (
            F.shiftleft("fingerprint", PART_BITS * part).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - PART_BITS * part))
            if part else F.col("fingerprint")
        ).alias("turned")) for part in range(PARTS)
    ])).alias("x")
    rows = prints.select(turned).select("x.*").withColumn("node", _leading(prefix_bits))
    # A pair of neighbouring nodes meets at the lesser one, so a value also goes where one of its set bits is cleared.
    nodes = [F.col("node")] + [
        F.when(F.col("node").bitwiseAND(F.lit(1 << bit)) != 0, F.col("node").bitwiseXOR(F.lit(1 << bit))) for bit in range(prefix_bits)
    ]
    dealt = rows.select("part", "turned", F.explode(F.array_compact(F.array(*nodes))).alias("node"))
    crowds = checkpointed(dealt.groupBy("part", "node").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD).drop("n"))
    if crowds.isEmpty():
        return _node_links(dealt, ["part", "node"], prefix_bits, max_bits)
    others = dealt.join(crowds, ["part", "node"], "left_anti")
    return _node_links(others, ["part", "node"], prefix_bits, max_bits).unionByName(_crowd_links(rows, crowds, prefix_bits, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the least id reachable over links of at most ``max_bits`` differing
    bits. Texts without words, null ones too, share fingerprint zero. A group whose ids are
    all null has a null component. Other columns are ignored, and repeated rows stay.
    """
    found = checkpointed(fingerprints(docs, shingle_words))
    prints = checkpointed(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(close_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return found.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the least id of every near-duplicate group, with all its columns.

    Rows that share that id stay together, and so do rows without an id if no other row is near.
    """
    [name] = free_names(docs, "kept_id")
    kept = near_duplicates(docs, shingle_words, max_bits).select(F.col("component_id").alias(name)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(name)), "left_semi")
