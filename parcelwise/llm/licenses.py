"""License scans: which license texts and notices does a document contain, and where?

Templates are cut into fingerprints of three words and winnowed into an inverted index.
Fingerprints of a document that are in the index propose a template and a place. From there
a banded alignment follows the template both ways and reports how much of it matches.
Whole licenses are looked for passage by passage, and the passages found are put together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm import textbytes as tb
from parcelwise.llm.license_texts import LICENSE_TEXTS, TELLING_PHRASES, license_bodies

GRAM_WORDS = 3
WINNOW_GRAMS = 4
# Words inserted or left out that an alignment can follow.
BAND = 8
MIN_COVERAGE = 0.8
# Whole licenses are cut into passages of about this length. A passage is aligned where this many
# fingerprints agree on its place; one that is four fifths there has at least eight.
PASSAGE_WORDS = 100
PASSAGE_FINGERPRINTS = 6

MATCHES = (
    "doc_id long, license string, coverage double, matched_words int, "
    "start long, stop long"
)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, row, start and stop of every word; words are runs of letters and digits in lower case."""
    lower = tb.LOWER[data]
    inside = ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57)) | (lower >= 128)
    starts, stops, row = tb.spans(inside, bounds)
    return tb.span_hash(tb.prefix_hash(lower), starts, stops), row, starts, stops


def grams(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - GRAM_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM_WORDS):
        out = tb.mix(out + words[i : i + n])
    return out


def text_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def contains(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class LicenseIndex:
    """Winnowed fingerprints of the templates, and the templates as word hashes.

    Passages of the whole licenses in ``bodies`` follow the templates as further ones.
    """

    def __init__(self, templates: dict[str, str], bodies: dict[str, str]):
        self.names = [*templates, *bodies]
        self.words = [text_words(text) for text in templates.values()]
        self.sizes = [len(words) for words in self.words]
        self.phrases = [[text_words(p).tolist() for p in TELLING_PHRASES.get(name, [])] for name in templates]
        self.passages: dict[int, tuple[int, int]] = {}  # name of the license, and words before the passage
        for name, text in enumerate(bodies.values(), len(templates)):
            words, before = text_words(text), 0
            self.sizes.append(len(words))
            for passage in np.array_split(words, -(-len(words) // PASSAGE_WORDS)):
                self.passages[len(self.words)] = (name, before)
                self.words.append(passage)
                self.phrases.append([])
                before += len(passage)
        places = defaultdict(list)
        for number, words in enumerate(self.words):
            found = grams(words)
            for at in range(max(1, len(found) - WINNOW_GRAMS + 1)):
                least = at + int(np.argmin(found[at : at + WINNOW_GRAMS]))
                if (number, least) not in places[int(found[least])]:
                    places[int(found[least])].append((number, least))
        self.places = dict(places)
        self.keys = np.sort(np.array(list(places), dtype=np.uint64))

    def candidates(self, words: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Template, row, word and place in the template of a shared fingerprint, one for each place the template may begin.

        Passages begin within a band rather than at a word, and need more than one fingerprint there.
        """
        found = grams(words)
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == found)
        begins: dict[tuple[int, int, int], list[int]] = {}  # fingerprints that agree, then word and place of the first
        for hit in hits.tolist():
            for template, place in self.places[int(found[hit])]:
                begins.setdefault((template, int(row[hit]), hit - place), [0, hit, place])[0] += 1
        out = [(template, at, hit, place) for (template, at, _), (_, hit, place) in begins.items() if template not in self.passages]
        bands: dict[tuple[int, int, int], list[list[int]]] = defaultdict(list)
        for (template, at, begin), agreeing in begins.items():
            if template in self.passages:
                bands[template, at, begin // (4 * BAND)].append(agreeing)
        for (template, at, _), inside in bands.items():
            if sum(n for n, _, _ in inside) >= PASSAGE_FINGERPRINTS:
                out.append((template, at, *max(inside)[1:]))
        return out

    def whole_licenses(self, found: list[tuple[int, int, int, int]]) -> set[tuple[int, int, int, int]]:
        """Put aligned passages together that belong to one copy of a license, going by where it would begin."""
        copies: dict[int, list[tuple[int, dict[int, tuple[int, int, int]]]]] = defaultdict(list)
        for a, b, matched, passage in sorted(found):
            name, before = self.passages[passage]
            near = [parts for begin, parts in copies[name] if abs(a - before - begin) <= self.sizes[name] // 2]
            if not near:
                near = [{}]
                copies[name].append((a - before, near[0]))
            near[-1][passage] = max(near[-1].get(passage, (0, 0, 0)), (matched, a, b))
        return {
            (min(a for _, a, _ in parts.values()), max(b for _, _, b in parts.values()), sum(m for m, _, _ in parts.values()), name)
            for name, own in copies.items() for _, parts in own
        }


def extend(template: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Most words of ``template`` found in order in ``words``, and the fewest leading ``words`` that hold them."""
    unit = len(words) + 1
    best = np.zeros(unit, dtype=np.int64)  # by number of leading words: matched times unit, minus words used
    for i, wanted in enumerate(template):
        low, high = max(0, i - 2 * BAND), min(len(words), i + 2 * BAND + 1)
        if low >= high:
            break
        matched = -(-best[low:high] // unit) + 1
        taken = np.where(words[low:high] == wanted, matched * unit - np.arange(low + 1, high + 1), 0)
        best[low + 1 : high + 1] = np.maximum.accumulate(np.maximum(best[low + 1 : high + 1], taken))
    top = int(best.max())
    matched = -(-top // unit)
    return matched, matched * unit - top


def align(template: np.ndarray, place: int, words: np.ndarray, hit: int, low: int, high: int) -> tuple[int, int, int]:
    """First word, last word and matched words of ``template`` in ``words[low:high]``, from a shared fingerprint both ways."""
    begin, end = hit - place, hit - place + len(template)
    if low <= begin and end <= high and np.array_equal(words[begin:end], template):
        return begin, end - 1, len(template)
    before, after = words[max(low, begin - 2 * BAND) : hit], words[hit + GRAM_WORDS : min(high, end + 2 * BAND)]
    left, n_left = extend(template[:place][::-1], before[::-1])
    right, n_right = extend(template[place + GRAM_WORDS :], after)
    return hit - n_left, hit + GRAM_WORDS + n_right - 1, left + GRAM_WORDS + right


def one_of_each(matches: set[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of matches of a template that overlap by more than half, the fullest and then the tightest."""
    kept: list[tuple[int, int, int, int]] = []
    for a, b, matched, template in sorted(matches, key=lambda m: (-m[2], m[1] - m[0], m)):
        if not any(t == template and 2 * (min(b, y) - max(a, x) + 1) > min(b - a, y - x) + 1 for x, y, _, t in kept):
            kept.append((a, b, matched, template))
    return kept


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = LICENSE_TEXTS, min_coverage: float = MIN_COVERAGE, bodies: dict[str, str] | None = None
) -> DataFrame:
    """One row per license text found in a row of ``docs`` (``doc_id``, ``text``).

    ``templates`` are notices and short licenses, ``bodies`` whole licenses (default: the library's).

    ``coverage`` is the share of the template's words found in order; ``start`` and ``stop``
    are byte offsets. A match inside a longer one is left out. Null, empty and unlicensed
    texts give no row, repeated rows each give theirs, and other columns are ignored.
    """

    bodies = license_bodies() if bodies is None else bodies

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates, bodies)
        for batch in batches:
            rows = []
            for first, stop, data, bounds in tb.text_slices(batch.column(1)):
                words, row, starts, stops = word_hashes(data, bounds)
                edges = np.searchsorted(row, np.arange(stop - first + 1))
                found: dict[int, set[tuple[int, int, int, int]]] = defaultdict(set)
                passages = defaultdict(list)
                for template, at, hit, place in index.candidates(words, row):
                    low, high = int(edges[at]), int(edges[at + 1])
                    wanted, phrases = index.words[template], index.phrases[template]
                    window = words[max(low, hit - place - 2 * BAND) : min(high, hit - place + len(wanted) + 2 * BAND)] if phrases else words[:0]
                    if hit + GRAM_WORDS > high or not all(contains(window.tolist(), p) for p in phrases):
                        continue
                    a, b, matched = align(wanted, place, words, hit, low, high)
                    if template in index.passages:
                        passages[at].append((a, b, matched, template))
                    elif matched >= min_coverage * len(wanted) and all(contains(words[a : b + 1].tolist(), p) for p in phrases):
                        found[at].add((a, b, matched, template))
                for at, parts in passages.items():
                    found[at] |= {m for m in index.whole_licenses(parts) if m[2] >= min_coverage * index.sizes[m[3]]}
                for at, overlapping in found.items():
                    matches = one_of_each(overlapping)
                    for a, b, matched, template in matches:
                        wider = any(x <= a and b <= y and (m, -t) > (matched, -template) for x, y, m, t in matches)
                        if not wider:
                            rows.append((
                                batch.column(0)[first + at].as_py(), index.names[template], matched / index.sizes[template],
                                matched, int(starts[a] - bounds[at]), int(stops[b] - bounds[at]),
                            ))
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]
            columns = list(zip(*sorted(rows, key=lambda r: (r[0] is None, r)), strict=True)) or [()] * 6
            names = ["doc_id", "license", "coverage", "matched_words", "start", "stop"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, MATCHES)
