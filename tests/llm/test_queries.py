"""The training-data jobs over the smallest tables against plain code: columns, checksums and identifiers."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelwise.llm import queries, vector_codes
from test_text_operators import plain_fingerprint

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] or "" for r in queries.read_table(spark, small_dir, "documents").collect()}


def rows_by_id(df, names, key="doc_id"):
    rows = df.select(key, *names.split()).collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def library_ids(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_passages(spark, small_dir, texts):
    data, size = {i: text.encode() for i, text in texts.items()}, 400
    seen = Counter(hash(b[p : p + size]) for b in data.values() for p in range(len(b) - size + 1))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for p in range(len(b) - size + 1):
            if seen[hash(b[p : p + size])] > 1:
                gone[p : p + size] = True
        kept = bytes(np.frombuffer(b, dtype=np.uint8)[~gone[:-1]])
        expected[i] = (len(b), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if b else 0, hashlib.sha256(kept).hexdigest())
    assert rows_by_id(queries.repeated_passages(spark, small_dir), "n_bytes n_removed n_spans kept_sha256") == expected


def test_document_quality(spark, small_dir, texts):
    expected = {}
    for i, text in texts.items():
        words = BLANK_WORD.findall(text)
        lines = [line for line in text.split("\n") if BLANK_WORD.search(line)]
        windows = [tuple(words[p : p + 5]) for p in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {p + k for p, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                       len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    found = rows_by_id(queries.document_quality(spark, small_dir), "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert {i: row[:-1] for i, row in found.items()} == expected
    assert not any(row[-1] and row[-2] for row in found.values()) and any(row[-1] for row in found.values())


def test_token_counts(spark, small_dir, texts):
    ids = library_ids("word_bpe_49k.json")
    expected = {i: (len(text.encode()), n := len(ids(text)), n > 2048) for i, text in texts.items()}
    assert rows_by_id(queries.token_counts(spark, small_dir), "n_bytes n_tokens over_limit") == expected


def test_near_duplicate_groups(spark, small_dir, texts):
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    group = {}
    for first in sorted(prints):
        waiting = [] if first in group else [first]
        while waiting:
            i = waiting.pop()
            if i not in group:
                group[i] = first
                waiting += [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert rows_by_id(queries.near_duplicate_groups(spark, small_dir), "fingerprint component_id") == expected


def test_benchmark_overlap(spark, small_dir, texts):
    windows = defaultdict(set)
    for row in queries.read_table(spark, small_dir, "benchmark").collect():
        words = ITEM_WORD.findall((row["text"] or "").translate(LOWER))
        for p in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[p : p + 10])].add(str(row["item_id"]))
    sizes, expected = {len(window) for window in windows}, {}
    for i, text in texts.items():
        words, hit, items = ITEM_WORD.findall(text.translate(LOWER)), set(), set()
        for size in sizes:
            for p in range(len(words) - size + 1):
                if found := windows.get(tuple(words[p : p + size])):
                    items |= found
                    hit |= set(range(p, p + size))
        expected[i] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert rows_by_id(queries.benchmark_overlap(spark, small_dir), "n_words n_hit n_items items_sha256 contaminated") == expected
    assert any(row[-1] for row in expected.values())


def test_url_verdicts(spark, small_dir):
    expected = {}
    for row in queries.read_table(spark, small_dir, "pages").collect():
        _, known, rest = (row["url"] or "").partition("://")
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0] if known else ""
        host = host.translate(LOWER)
        fitting = [(len(h) + len(p), h + p, verdict) for h, p, verdict in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected[row["page_id"]] = (host, path, *(max(fitting)[1:] if fitting else (None, None)))
    found = rows_by_id(queries.url_verdicts(spark, small_dir), "host path rule verdict", "page_id")
    assert {i: (*row[:3], row[3] if row[2] else None) for i, row in found.items()} == expected
    assert {row[3] for row in found.values()} <= {"allow", "block"}


def test_document_shards(spark, small_dir, texts):
    found = rows_by_id(queries.document_shards(spark, small_dir), "size text_crc32 law grown_shard shard slot")
    assert {i: row[:4] for i, row in found.items()} == {i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "bytes", None) for i, t in texts.items()}
    slots = defaultdict(list)
    for *_, shard, slot in found.values():
        slots[shard].append(slot)
    assert set(slots) <= set(range(40)) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_license_notices(spark, small_dir, texts):
    found = queries.license_notices(spark, small_dir).collect()
    assert all(0 < row["coverage"] <= 1 and 0 <= row["start"] < row["stop"] <= len(texts[row["doc_id"]].encode()) for row in found)
    reserved = {row["doc_id"] for row in found if b"reserved" in texts[row["doc_id"]].encode()[row["start"] : row["stop"]].lower()}
    assert reserved >= {i for i, text in texts.items() if "All rights reserved" in text}


def test_boilerplate_lines(spark, small_dir, texts):
    for i, (n_dropped, text) in rows_by_id(queries.boilerplate_lines(spark, small_dir), "n_dropped text").items():
        before, after = texts[i].split("\n"), (text or "").split("\n")
        rest = iter(before)
        assert after == [""] or all(line in rest for line in after)  # what is left keeps its order
        assert n_dropped == len(before) - len(after) or (after == [""] and n_dropped == len(before))


@pytest.mark.parametrize("query,name,context", [
    (queries.packed_sequences, "byte_bpe_50k.json", 2048), (queries.fewest_sequences, "word_bpe_49k.json", 4096),
])
def test_packed_pieces(spark, small_dir, texts, query, name, context):
    encode = library_ids(name)
    ids = {i: np.array([*encode(text), 1], dtype="<u4") for i, text in texts.items()}
    placed, covered = defaultdict(list), Counter()
    for row in query(spark, small_dir).collect():
        own = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(own.tobytes()) and len(own) == row["length"]
        placed[row["sequence_id"]].append((row["offset"], row["length"]))
        covered.update((row["doc_id"], at) for at in range(row["start"], row["start"] + row["length"]))
    assert set(covered.values()) == {1} and len(covered) == sum(map(len, ids.values()))
    for pieces in placed.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= context


def test_vector_codes_by_label(spark, small_dir):
    vectors = queries.read_table(spark, small_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    label = {row["vec_id"]: row["label"] for row in vectors.collect()}
    codes = {row["vec_id"]: (bytes(row["code"]).hex(), row["error"]) for row in vector_codes.encode_vectors(vectors, books).collect()}
    total = Counter()
    for i, (_, error) in codes.items():
        total[label[i]] += error
    expected = {i: (code, error, total[label[i]], digest) for i, (code, error) in codes.items()}
    assert rows_by_id(queries.vector_codes_by_label(spark, small_dir), "code error label_error codebooks_sha256", "vec_id") == expected
