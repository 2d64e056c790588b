"""Vector codes, ranked search and best-fit packing against plain computations on small invented rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from parcelwise.llm import best_fit, ranked_search, vector_codes
from parcelwise.llm.word_ids import TextEncoder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# --- vector codes ---


@pytest.mark.parametrize("width", [1, 2, 8])
@pytest.mark.parametrize("entries", [1, 3, 16])
@pytest.mark.parametrize("spread", [2, 40, 30_000])
def test_search_by_sums_finds_the_nearest_entry(width, entries, spread):
    rng = np.random.default_rng(width * entries)
    vectors, book = rng.integers(-spread, spread, (300, width)), rng.integers(-spread, spread, (entries, width))
    index, distance = vector_codes.nearest_entries(vectors, book)
    every = ((vectors[:, None] - book[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    vectors = np.array([[math.floor(4096 * x) for x in row[1]] for row in rows]).reshape(len(rows), parts, -1)
    firsts = {row[0]: at for at, row in reversed(list(enumerate(rows)))}
    books = vectors[sorted(firsts.values())[:entries]].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        every = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        index = every.argmin(axis=2)
        for part in range(parts if step < rounds else 0):
            for entry in set(index[:, part].tolist()):
                own = vectors[index[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return books, sorted((row[0] or -1, bytes(code.tolist()), int(error)) for row, code, error in zip(rows, index, every.min(axis=2).sum(axis=1)))


def test_codes_match_plain_clustering(spark):
    rng = random.Random(3)
    good = [(i, [rng.uniform(-2, 2) for _ in range(6)], i % 3 or None) for i in range(60)]
    good += [good[0], (7, [0.5] * 6, 1), (None, [0.25] * 6, None)]
    bad = [(100, None, 1), (101, [1.0, None] + [0.0] * 4, 1), (102, [math.nan] * 6, 1), (103, [math.inf] * 6, 1), (-1, [1.0] * 4, 1), (-2, [], 1)]
    df = spark.createDataFrame([(*row, "x", 5) for row in good + bad], "vec_id long, embedding array<float>, label int, code string, part int")
    df = df.repartition(3)
    books = vector_codes.fit_codebooks(df, parts=3, entries=4, rounds=5)
    found = vector_codes.encode_vectors(df, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    as_float = [(row[0], np.array(row[1], dtype=np.float32).tolist()) for row in good]
    expected_books, expected = plain_codes(as_float, 3, 4, 5)
    assert (books == expected_books).all()
    assert sorted((r["vec_id"] or -1, bytes(r["code"]), r["error"]) for r in found.collect()) == expected


def test_codes_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, -0.5], 1), (2, [0.25, 1.0], None)], "vec_id long, embedding array<double>, label int")
    books = vector_codes.fit_codebooks(df, parts=2)
    assert books.shape == (2, 2, 1)
    assert {r["error"] for r in vector_codes.encode_vectors(df, books).collect()} == {0}
    empty = df.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(df, parts=3)


# --- ranked search ---


def plain_ranking(docs, items, top):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    with_terms = [(doc_id, terms, sum(terms.values())) for doc_id, terms in counts if terms]
    n, total = len(with_terms), sum(length for *_, length in with_terms)
    held = Counter(term for _, terms, _ in with_terms for term in terms)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, own, length in with_terms:
            m = 50 + 50 * length * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * m)) for t in terms if t in own)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


WORDS = ["the", "The", "river", "über", "naïve", "字", "x9", "Cat's", "re-do", "42", "ok.", "́", "##"] + [f"w{i}" for i in range(30)]


@pytest.fixture(scope="module")
def library():
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(120)] + [(120, None), (121, ""), (122, "..."), (123, text(9000))]
    docs += [(200 + i, "the same river") for i in range(20)]
    items = [(i, text(12) + " the river w1 w2 w3") for i in range(12)] + [(50, None), (51, "- -"), (52, "nowhere"), (3, "w29 in a second row")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1_000_000, 200])
def test_ranking_matches_plain_scores(spark, library, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    docs, items = library
    documents = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, item_id int, score int").repartition(4)
    questions = spark.createDataFrame([(*row, 3) for row in items], "item_id long, text string, rank int")
    found = ranked_search.best_documents(documents, questions, top=7).select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 7)


def test_ranking_without_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.best_documents(some.limit(0), items).count() == 0
    assert ranked_search.best_documents(some, items.limit(0)).count() == 0


def test_shared_sums_add_up_to_every_item_with_less_work():
    rng = random.Random(2)
    items = [set(rng.sample(range(40), 15)) for _ in range(50)] + [set(range(40)), {41}, set(range(100, 150))]
    pairs, sums = ranked_search.shared_sums(items, 150)
    members = [{term} for term in range(150)]
    for a, b in pairs:
        assert not members[a] & members[b]
        members.append(members[a] | members[b])
    for item, parts in zip(items, sums, strict=True):
        assert sorted(term for part in parts for term in members[part]) == sorted(item)
    assert len(pairs) + sum(map(len, sums)) < 0.8 * sum(map(len, items))


# --- best-fit packing ---


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Made-up texts with letters, signs and white space that tokenizers treat in special ways.
ODD_TEXTS = [
    "", " ", "  two  blanks ", "It's WE'LL re-do", "a\tb\r\nc", "İstanbul ΣΑΣ ß ﬁ", "é ́x", "x y z", "12345 ½ ²",
    "<|endoftext|> in<|startoftext|>side", "\0 nul\0nul", "字字 😀 نص", "\x1c\x85", "a" * 5000, "soft­hyphen _under_",
]


def test_encoder_gives_the_tokenizers_ids(tokenizer_json):
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_str(tokenizer_json), random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCéüßñ'.,-!?#0123 \n" + " " * 5
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=400)) for _ in range(300)]
    encoder = TextEncoder(tokenizer_json)
    for text, ids in zip(texts, encoder.encode_batch(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_encoder_takes_vocabularies_with_blanks_inside_tokens():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoded = TextEncoder(file.read()).encode_batch(ODD_TEXTS)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoded] == [plain.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}, {"max_attention": 3000}])
def test_sequences_keep_every_limit_and_token(spark, tokenizer_json, monkeypatch, limits):
    from tokenizers import Tokenizer

    monkeypatch.setattr(best_fit, "POOL_PIECES", 40)  # so that several pools and rounds are needed
    plain, rng = Tokenizer.from_str(tokenizer_json), random.Random(5)
    texts = [None, *ODD_TEXTS, *(" ".join(rng.choices("a river ran past stones".split(), k=rng.randrange(90))) for _ in range(300))]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, pool string").repartition(3)
    found = best_fit.pack_whole_documents(df, tokenizer_json, context=100, **limits).toPandas()
    expected = []
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [best_fit.END_ID]
        for piece, start in enumerate(range(0, len(ids), 100)):
            own = np.array(ids[start : start + 100], dtype="<u4")
            expected.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    assert sorted(found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        lengths = sequence["length"]
        assert (lengths.cumsum() - lengths == sequence["offset"]).all() and lengths.sum() <= 100
        assert len(sequence) <= limits.get("max_documents", 100)
        assert len(sequence) == 1 or (lengths**2).sum() <= limits.get("max_attention", 10_000)
    together = best_fit.best_fit(found["length"].to_numpy(), (100, limits.get("max_documents", 100), limits.get("max_attention", 10_000)))
    assert found["sequence_id"].nunique() <= 1.05 * (together.max() + 1)


def test_many_short_documents_leave_no_room():
    lengths = np.random.default_rng(6).integers(1, 60, 3000)
    assert best_fit.best_fit(lengths, (100, 100, 10_000)).max() + 1 == math.ceil(lengths.sum() / 100)


def test_packing_no_documents(spark, tokenizer_json):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_whole_documents(empty, tokenizer_json).count() == 0
