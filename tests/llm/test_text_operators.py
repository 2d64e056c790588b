"""Each text operator against a plain computation, on small invented rows with odd cases."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from parcelwise.llm import decontaminate, licenses, line_templates, packing, quality, sharding, simhash, suffixes, tokens
from parcelwise.llm.license_texts import license_bodies
from parcelwise.operators.components import connected_components

WORDS = "an be the river stone über naïve 字 x9 Cat's re-do a\tb 42 ok. \u0301 ##".split(" ")


def invented(seed, n_words):
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice("     \n") for _ in range(n_words))


# Made-up documents: copies, a near copy, a shared passage, nulls, empty and blank texts, a repeated row.
PASSAGE = invented(99, 150)
TEXTS = [
    None, "", "  \n ", "one two", "one two", invented(1, 300), invented(1, 300), invented(1, 299) + "END", "é" * 700,
    invented(2, 80) + PASSAGE + invented(3, 50), invented(4, 200) + PASSAGE, PASSAGE[:60], "la " * 400, invented(5, 9000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", i) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "kept", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeats_match_brute_force(docs, empty):
    data = {i: (text or "").encode() for i, text in enumerate(TEXTS)}
    size = suffixes.LENGTH
    seen = Counter(b[p : p + size] for b in [*data.values(), data[5]] for p in range(len(b) - size + 1))
    found = by_id(suffixes.remove_repeats(docs))
    assert len(found) == len(TEXTS)
    for i, b in data.items():
        gone = bytearray(len(b))
        for p in range(len(b) - size + 1):
            if seen[b[p : p + size]] > 1:
                gone[p : p + size] = b"\1" * size
        runs = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        assert [(s["start"], s["stop"]) for s in found[i]["spans"]] == runs, i
        assert found[i]["kept"] == bytes(x for x, g in zip(b, gone) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(b), sum(gone))
    assert sum(r["n_removed"] > 0 for r in found.values()) >= 6
    assert suffixes.remove_repeats(empty).count() == 0


def test_blocks_of_strings_take_less_room_than_a_rank_for_each():
    text = invented(7, 3000)
    n = len(text.encode()) - suffixes.LENGTH + 1
    run = {"sample": 300, "low": 0, "high": n - 1, "shared": False}
    batch = pa.RecordBatch.from_pydict({
        "text_key": [1], "text": [text],
        "runs": pa.array([[run]], pa.list_(pa.struct([("sample", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("shared", pa.bool_())]))),
    })
    blocks = list(suffixes._blocks(iter([batch])))
    assert sum(pc.sum(pc.subtract(b["high"], b["low"])).as_py() + len(b) for b in blocks) == n
    assert sum(b.nbytes for b in blocks) < 8 * n


def test_strings_that_differ_at_the_end_are_no_repeats(spark):
    # Two made-up texts whose hashes agree in 32 bits.
    common = "".join(random.Random(1).choices("abcdefgh ", k=388))
    df = spark.createDataFrame([(i, f"{common}{i:012d}") for i in (79962, 103786)], "doc_id long, text string")
    assert {r["n_removed"] for r in suffixes.remove_repeats(df).collect()} == {0}


def test_repeats_in_long_texts_cross_segments(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SEGMENT", 1500)
    import pyarrow as pa

    text = invented(7, 3000)
    runs = [b for b in suffixes._runs(iter([pa.RecordBatch.from_pydict({"k": [1], "t": [text]})]))]
    starts = sorted(p for b in runs for lo, hi in zip(b["low"].to_pylist(), b["high"].to_pylist()) for p in range(lo, hi + 1))
    assert len(runs) > 3 and starts == list(range(len(text.encode()) - suffixes.LENGTH + 1))


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    hit = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_quality_measures_and_verdicts(spark, docs, empty):
    labels = spark.createDataFrame([(5, 1, 0), (9, 1, None), (10, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    ratios = quality.log_ratios(docs, labels)
    found = by_id(quality.score_documents(docs, ratios))
    for i, text in enumerate(TEXTS):
        row, wanted = found[i], plain_measures(text)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == wanted, i
        assert row["base_failed"] == (wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0])
        assert not (row["kept"] and row["base_failed"])
    assert not quality.log_ratios(empty, labels).any()
    assert quality.score_documents(empty, ratios).count() == 0


def test_quality_rejects_text_unlike_the_trusted(spark):
    # Invented prose and invented symbol noise; half of the prose is trusted.
    rng = random.Random(3)
    noun = ["river", "stone", "garden", "window", "letter", "harbour", "candle", "meadow"]
    prose = [(i, " ".join(rng.choice(noun) for _ in range(3000))) for i in range(60)]
    noise = [(100 + i, " ".join("".join(rng.choice("QXZ~^@!") for _ in range(5)) for _ in range(3000))) for i in range(20)]
    docs = spark.createDataFrame(prose + noise, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    scores = by_id(quality.score_documents(docs, quality.log_ratios(docs, labels)))
    held_out = [scores[i]["score"] for i in range(1, 60, 2)]
    assert min(held_out) > max(scores[100 + i]["score"] for i in range(20))


@pytest.mark.parametrize("n_words", [100, 3000])
def test_quality_verdicts_hold_for_small_and_large_tables(spark, n_words):
    # Invented prose, half of it trusted, and invented symbol noise.
    rng = random.Random(4)
    noun = ["river", "stone", "garden", "window", "letter", "harbour", "candle", "meadow"]
    prose = [(i, " ".join(rng.choice(noun) for _ in range(n_words))) for i in range(40)]
    noise = [(100 + i, " ".join("".join(rng.choice("QXZ~^@!") for _ in range(5)) for _ in range(n_words))) for i in range(5)]
    docs = spark.createDataFrame(prose + noise, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int")
    scores = by_id(quality.score_documents(docs, quality.log_ratios(docs, labels)))
    assert {i for i, row in scores.items() if row["score"] >= quality.MIN_SCORE} == set(range(40))
    unlabelled = quality.log_ratios(docs, labels.limit(0))
    assert not unlabelled.any()


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), tokens.read_tokenizer(path)
    found = by_id(tokens.count_tokens(docs, own))
    for i, text in enumerate(TEXTS):
        assert found[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False)), i
        assert found[i]["n_bytes"] == len((text or "").encode())
    assert tokens.count_tokens(empty, own).count() == 0
    # Short chunks make every text a huge one; some of these have no white space to splice at.
    spliced = tokens.TokenCounter(own, huge_chars=150, overlap_chars=12)
    for text in [*filter(None, TEXTS[:13]), "x" * 999, "a<|endoftext|> b " * 90, "\u00a0".join("ab" * 400)]:
        assert spliced.count_spliced(text) == len(library.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_where_blanks_belong_to_tokens(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith("json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False))
        spliced = tokens.TokenCounter(tokens.read_tokenizer(path), huge_chars=150, overlap_chars=12)
        for text in [*filter(None, TEXTS[:13]), "x" * 999, "a  b\n\n  c " * 90]:
            assert spliced.count_spliced(text) == count(text)
    else:
        from sentencepiece import SentencePieceProcessor

        count = lambda text: len(SentencePieceProcessor(model_file=path).encode(text))
    found = by_id(tokens.count_tokens(docs, tokens.read_tokenizer(path)))
    assert [found[i]["n_tokens"] for i in range(len(TEXTS))] == [count(text or "") for text in TEXTS]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, empty):
    prints = {i: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        assert row["fingerprint"] % 2**64 == prints[row["doc_id"]]
        assert row["component_id"] == group[row["doc_id"]]
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("crowd", [simhash.CROWD, 60])
def test_close_fingerprints_connect_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "NODE_SIZE", 20)
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(450):
        values.append(rng.choice(values) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
    for _ in range(300):  # a crowd around one value
        values.append(values[0] ^ sum({1 << rng.randrange(0, 64, 4) for _ in range(rng.randrange(1, 9))}))
    values = sorted(set(values))
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    group = {r["node"] % 2**64: r["component"] for r in connected_components(links).collect()}
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 4:
                assert group[a] == group[b]
    for row in links.collect():
        assert len({group[row["src"] % 2**64], group[row["dst"] % 2**64]}) == 1


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_benchmark_hits_match_brute_force(spark, docs, empty):
    item = re.sub(r"\s+", " ", PASSAGE)[:200]
    items = [(1, item), (20, "One, TWO!"), (3, None), (4, "..."), (5, "not there at all"), (None, "one two"), (20, "One, TWO!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain_words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = by_id(decontaminate.find_benchmark_text(docs, benchmark))
    for i, text in enumerate(TEXTS):
        words, hit, ids = plain_words(text), set(), set()
        for item_id, item_text in items:
            wanted = plain_words(item_text)
            size = min(10, len(wanted))
            for w in range(len(wanted) - size + 1) if wanted else ():
                for p in range(len(words) - size + 1):
                    if words[p : p + size] == wanted[w : w + size]:
                        hit |= set(range(p, p + size))
                        ids.add("" if item_id is None else str(item_id))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"]) == (len(words), len(hit), sorted(ids)), i
        marked = [w for s in found[i]["spans"] for w in plain_words((text or "").encode()[s["start"] : s["stop"]].decode())]
        assert marked == [words[p] for p in sorted(hit)]
    assert found[3]["n_hit"] == 2 and found[9]["n_hit"] > 10
    assert decontaminate.find_benchmark_text(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.find_benchmark_text(empty, benchmark).count() == 0


def test_a_large_benchmark_takes_several_automata(spark, docs, empty, monkeypatch):
    # Made-up items, some of which overlap in the documents.
    items = [(1, "one two"), (2, PASSAGE), (3, PASSAGE[300:500]), (None, "two"), (5, None), (6, TEXTS[9][:90] + TEXTS[9][90:150])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = by_id(decontaminate.find_benchmark_text(docs, benchmark))
    clean = sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, benchmark).collect())
    assert clean == sorted([i for i, row in whole.items() if row["n_hit"] == 0] + [5] * (whole[5]["n_hit"] == 0))
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", 200)
    found = decontaminate.find_benchmark_text(docs, benchmark)
    assert by_id(found) == whole and found.count() == len(TEXTS) + 1
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == clean and kept.columns == docs.columns
    assert decontaminate.find_benchmark_text(empty, benchmark).count() == 0


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"text {i} " * (i % 37), i) for i in range(6000)] + [(None, None, 1), (None, None, 1)]
    many = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    placed = sharding.shard_documents(many, 8).collect()
    assert len(placed) == len(rows) and sorted(map(str, ((r["doc_id"], r["text"]) for r in placed))) == sorted(str(r[:2]) for r in rows)
    slots, size = defaultdict(list), Counter()
    for r in placed:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(8))
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in placed) + 0.002 * sum(size.values()) / 8
    assert sharding.shard_documents(docs, 40).count() == len(TEXTS) + 1
    # Copies share a shard unless there are too many of them.
    copies = [(i, f"text {i // 4 if i < 8_000 else 0} " + "x" * 20) for i in range(10_000)]
    placed = sharding.shard_documents(spark.createDataFrame(copies, "doc_id long, text string"), 8)
    shards_of = {r["text"]: r["n"] for r in placed.groupBy("text").agg(F.count_distinct("shard").alias("n")).collect()}
    assert shards_of.pop(copies[0][1]) > 1 and set(shards_of.values()) == {1}
    sizes = [r["bytes"] for r in placed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
    assert sharding.shard_documents(empty, 40).count() == 0


def test_licenses_are_found_with_their_place(spark, docs, empty):
    mit = licenses.LICENSE_TEXTS["MIT text"]
    changed = mit.replace("free of charge, ", "").replace("the Software", "our Software")
    texts = [
        "Some words.\nReleased under the MIT  license!\nMore.", f"é intro {changed} outro", "released the license under MIT",
        licenses.LICENSE_TEXTS["Apache-2.0 header"], None, "", "All rights reserved",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(df).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (0, "MIT notice"), (1, "MIT text"), (3, "Apache-2.0 header"), (6, "All rights reserved")
    ]
    place = {r["doc_id"]: texts[r["doc_id"]].encode()[r["start"] : r["stop"]].decode() for r in found}
    assert place[0] == "Released under the MIT  license"
    assert place[1].startswith("Permission is hereby") and place[1].endswith("Software")
    assert 0.8 <= next(r["coverage"] for r in found if r["doc_id"] == 1) < 1
    assert licenses.find_licenses(docs).count() == 0 and licenses.find_licenses(empty).count() == 0


def test_related_licenses_are_told_apart(spark):
    gpl = licenses.LICENSE_TEXTS["GPL-3.0 header"]
    wanted = {
        "GPL-3.0 header": gpl, "GPL-2.0 header": gpl.replace("version 3", "version 2"),
        "LGPL-3.0 header": gpl.replace("General", "Lesser General"), "AGPL-3.0 header": gpl.replace("General", "Affero General"),
        "CC BY-NC-SA 3.0 notice": "Licensed under CC BY-NC-SA 3.0.", "Unlicense text": licenses.LICENSE_TEXTS.get("Unlicense text", ""),
        "MPL-2.0 header": licenses.LICENSE_TEXTS.get("MPL-2.0 header", ""),
    }
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*wanted.values(), gpl.replace("version 3", "version 9")])], "doc_id long, text string")
    assert sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(df).collect()) == list(enumerate(wanted))


def test_whole_licenses_give_their_own_name_only(spark):
    bodies = license_bodies()
    texts = dict(bodies)
    gpl = bodies["GPL-2.0 text"]
    words = gpl.split()
    # Made-up changes: another word now and then, some words inserted, the appendix left out.
    changed = " ".join(w if i % 40 else "changed" if i % 80 else f"{w} and more" for i, w in enumerate(words[: int(len(words) * 0.93)]))
    rows = [*texts.values(), f"Our terms.\n{changed}", gpl[: len(gpl) // 2], "GNU General Public License Version 2, June 1991", f"{gpl}\n{gpl}"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = defaultdict(list)
    for row in licenses.find_licenses(df).collect():
        found[row["doc_id"]].append((row["license"], row["coverage"]))
    n = len(texts)
    assert {i: found[i] for i in range(n)} == {i: [(name, 1.0)] for i, name in enumerate(texts)}
    assert [name for name, _ in found[n]] == ["GPL-2.0 text"] and 0.8 < found[n][0][1] < 0.93
    assert "GPL-2.0 text" not in dict(found[n + 1]) and found[n + 2] == [("GPL-2.0 mention", 1.0)]
    assert found[n + 3] == [("GPL-2.0 text", 1.0)] * 2


def test_neighbouring_notices_have_their_own_rows(spark):
    text = "After all, the text is ours. All rights reserved. Printed in spring. All rights reserved."
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r["start"], text[r["start"] : r["stop"]]) for r in found] == [(29, "All rights reserved"), (69, "All rights reserved")]


def test_recurring_lines_go_but_one_copy_stays(spark, docs, empty):
    # Made-up page footers whose number and name vary.
    names = "Ann Bob Cid Dee Eva Fay".split()
    own = [f"{w} alone stands here" for w in ("first", "second", "third", "fourth", "fifth", "sixth")]
    rows = [(i, f"{own[i]}\nPage {i + 10} of this book\n\nThis guide to quiet rivers was sent in by {names[i]}", "x") for i in range(6)]
    df = spark.createDataFrame([*rows, (None, rows[0][1], "x"), (7, None, "x"), (8, "", "x")], "doc_id long, text string, n_dropped string")
    found = by_id(line_templates.drop_recurring_lines(df))
    assert found[0]["text"] == rows[0][1] and found[0]["n_dropped"] == 0
    assert all(found[i]["text"] == f"{own[i]}\n" and found[i]["n_dropped"] == 2 for i in range(1, 6))
    assert found[None]["text"] == rows[0][1] and found[7]["text"] is None and found[8]["text"] == ""
    assert line_templates.drop_recurring_lines(df, min_documents=7).filter("n_dropped > 0").count() == 0
    assert by_id(line_templates.drop_recurring_lines(docs))[5]["text"] == TEXTS[5]
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_short_recurring_lines_go(spark):
    # Made-up pages: a menu of one and two words, a page number, and lines that hold a value or no word.
    rows = [(i, f"Home\n Sign in \nPage {i}\n{i}.5\n\n---\n2024") for i in range(6)]
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0]["text"] == rows[0][1]
    assert all(found[i]["text"] == f"{i}.5\n\n---" and found[i]["n_dropped"] == 4 for i in range(1, 6))


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_short_lines_are_judged_by_their_share_of_documents(spark, size):
    # Made-up documents: one in a hundred has a menu line, one in a thousand the same answer by chance.
    lines = F.concat_ws("\n", F.concat(F.lit("text "), F.md5(F.col("id").cast("string"))), F.when(F.col("id") % 100 == 0, "Back to the menu"),
                        F.when(F.col("id") % 1000 == 1, "Yes of course."))
    found = line_templates.drop_recurring_lines(spark.range(size).select(F.col("id").alias("doc_id"), lines.alias("text")))
    assert found.filter("text LIKE '%menu'").count() == 1
    assert found.filter("text LIKE '%course.'").count() == size // 1000


def test_short_lines_with_a_varying_name_go(spark):
    # Made-up bylines with invented names, a much-repeated line, and a sentence that begins like it.
    names = [f"{a}{b} {b}{a}" for a in ("An", "Bo", "Cy", "Di", "Ed", "Fa", "Gu", "Ha") for b in ("la", "mi", "no", "ru", "se", "ta", "vo")]
    rows = [(i, f"Posted by {name}\nIt was very quiet") for i, name in enumerate(names)]
    rows.append((99, "It was raining hard\nPosted by the old harbour"))
    found = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0]["text"] == rows[0][1] and found[99]["text"] == rows[-1][1]
    assert all(found[i]["text"] == "" and found[i]["n_dropped"] == 2 for i in range(1, len(names)))


@pytest.mark.parametrize("pool", [packing.POOL_TOKENS, 700])
def test_packed_pieces_restore_the_documents(docs, empty, pool, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    folder = os.environ["TOKENIZER_DIR"]
    files = [tokens.read_tokenizer(os.path.join(folder, name)) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")]
    library = Tokenizer.from_str(files[1])
    unique = docs.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(unique, *files).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for row in sorted(pieces[i], key=lambda r: r["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + row["length"]])
            assert (row["start"], row["ids_crc32"], row["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += row["length"]
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at == rows[0]["sequence_length"] <= 2048 and at & (at - 1) == 0  # no padding anywhere
    assert packing.pack_documents(empty, *files).count() == 0


def test_rank_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = [tokens.read_tokenizer(os.path.join(folder, name)) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")]
    encoder, library, rng = packing.ByteEncoder(*files), Tokenizer.from_str(files[1]), random.Random(2)
    parts = ["a", " ", "  ", "\n", "\t", "'s", "é", "\u0301", "<|endoftext|>", "#", "12", "字", "\x1c", "\xa0", "ß", "B", "\r\n", "🙂"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_step_groups_cost_about_the_same():
    rng = random.Random(4)
    sequences = [[(2048, 0, 0)] if rng.random() < 0.5 else [(256, 0, 0)] * 8 for _ in range(640)]
    cost = Counter()
    for pieces, group in zip(sequences, packing.step_groups(sequences)):
        cost[group] += sum(length**2 for length, _, _ in pieces)
    assert len(cost) == 20 and max(cost.values()) < 1.1 * min(cost.values())
