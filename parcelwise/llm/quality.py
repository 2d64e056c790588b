"""Quality rules: is a text more like trusted documents than like the raw corpus?

Two multinomials over hashed byte n-grams are counted: one over documents that reviewers
trust, one over the whole corpus. A document's score is the mean log-likelihood ratio of
its n-grams under the two, so long and short texts compare. Simple counts (words, symbols,
repeated lines and phrases) reject texts that no language statistics are needed for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm import textbytes as tb

NGRAM_BYTES = 4
BUCKETS = 1 << 16
# At most this many trusted documents, chosen by the hash of their id, fit the trusted multinomial.
TRUSTED_DOCUMENTS = 50_000
# The raw distribution is mixed into the trusted one, so that n-grams no trusted text has don't
# decide alone. It weighs this share of the trusted n-grams, so verdicts don't hang on their number.
PRIOR_SHARE = 0.5
MIN_SCORE = -0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = True

SCORES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, score double, kept boolean"
)


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every byte n-gram that lies within one row."""
    n = len(data) - NGRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    code = np.zeros(n, dtype=np.uint32)
    for i in range(NGRAM_BYTES):
        code = (code << np.uint32(8)) | data[i : i + n]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:n] == row[NGRAM_BYTES - 1 :]
    return code[inside].astype(np.int64), row[:n][inside]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw = np.zeros(BUCKETS, dtype=np.int64)
    trusted = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        flags = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for first, stop, data, bounds in tb.text_slices(batch.column(0)):
            bucket, row = ngram_buckets(data, bounds)
            raw += np.bincount(bucket, minlength=BUCKETS)
            trusted += np.bincount(bucket[flags[first:stop][row]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"bucket": used, "raw": raw[used], "trusted": trusted[used]})


def log_ratios(docs: DataFrame, labels: DataFrame, trusted_documents: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """Log ratio of the trusted and raw probability of every n-gram bucket.

    The raw counts cover every document. With no trusted documents all ratios are zero.
    """
    ids = (
        labels.filter((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0) & F.col("doc_id").isNotNull())
        .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents)
        .withColumn("trusted", F.lit(True))
    )
    counted = (
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left").select("text", "trusted")
        .mapInArrow(_count_ngrams, "bucket long, raw long, trusted long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()  # one row per bucket at most
    )
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counted["bucket"]], trusted[counted["bucket"]] = counted["raw"], counted["trusted"]
    if not trusted.any():
        return np.zeros(BUCKETS)
    p_raw = (raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)
    prior = PRIOR_SHARE * trusted.sum()
    return np.log((trusted + prior * p_raw) / (trusted.sum() + prior)) - np.log(p_raw)


def text_measures(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The simple counts of every row of a slice."""
    n_rows = len(bounds) - 1
    in_word = ~tb.WHITE[data]
    starts, stops, row = tb.spans(in_word, bounds)
    prefix = tb.prefix_hash(data)
    out = {
        "n_words": np.bincount(row, minlength=n_rows),
        "word_chars": tb.per_row(in_word & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": tb.per_row(SYMBOLS[data], bounds),
    }

    line_start, line_stop, line_row = tb.spans(data != 0x0A, bounds)
    words_before = np.r_[0, np.cumsum(in_word)]
    full = words_before[line_stop] > words_before[line_start]
    line_start, line_stop, line_row = line_start[full], line_stop[full], line_row[full]
    rows = tb.mix(line_row.astype(np.uint64) + np.uint64(1))
    _, before = tb.repeated(tb.span_hash(prefix, line_start, line_stop) ^ rows)
    out["n_dup_lines"] = np.bincount(line_row[before], minlength=n_rows)

    n = len(starts) - REPEAT_WINDOW + 1
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    if n > 0:
        word = tb.span_hash(prefix, starts, stops)
        window = tb.mix(row[:n].astype(np.uint64) + np.uint64(1))
        for i in range(REPEAT_WINDOW):
            window = tb.mix(window + word[i : i + n])
        at = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1 :])
        shared, _ = tb.repeated(window[at])
        np.add.at(covered, at[shared], 1)
        np.add.at(covered, at[shared] + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(row[np.cumsum(covered)[:-1] > 0], minlength=n_rows)
    return out


def _scorer(ratios: np.ndarray, min_score: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in tb.text_slices(batch.column(1)):
                found = text_measures(data, bounds)
                bucket, row = ngram_buckets(data, bounds)
                total = np.bincount(row, weights=ratios[bucket], minlength=stop - first)
                value = total / np.maximum(np.bincount(row, minlength=stop - first), 1)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"]
                )
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0)[first:stop], **found, "base_failed": failed, "score": value,
                     "kept": ~failed & (value >= min_score)}
                )

    return score


def score_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Measures, score and verdict of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no words, score zero and fail the base rules. Repeated rows
    are judged separately, and other columns are ignored.
    """
    columns = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(*columns).mapInArrow(_scorer(ratios, min_score), SCORES)


def keep_good_documents(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with all their columns."""
    return tb.filter_rows(docs, _scorer(ratios, min_score), lambda scores: scores.column("kept"))
