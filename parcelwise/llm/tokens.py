"""Token counts of whole texts, huge ones included.

Where a blank always ends a token, words are encoded once per worker and remembered. A huge
text is encoded in overlapping chunks. Two neighbouring chunks are spliced at a word edge
inside their overlap where both encodings begin a token and agree on the tokens that follow;
if there is none, the overlap is widened until there is one or the text ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HUGE_CHARS = 32_768
OVERLAP_CHARS = 512
AGREEING_TOKENS = 3
# A worker forgets its words when it knows this many (about 100 bytes each).
KNOWN_WORDS = 1_000_000

WORD_EDGE = re.compile(r"(?<=[ \n\t])\S|(?<=\S)[ \n\t]")
# Tells whether a blank ends every token: words before and after blanks, signs and digits.
PROBE = "a  b a. 1 é a"
COUNTS = "doc_id long, n_bytes long, n_tokens long"


def read_tokenizer(path: str) -> str | bytes:
    """The tokenizer file, read where the job starts and sent along with its tasks; bytes for a ``.model`` file."""
    if path.endswith(".model"):
        with open(path, "rb") as file:
            return file.read()
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceCounter:
    """Counts the tokens that ``sentencepiece`` gives for a text; it takes time in proportion to the text's length."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=model)

    def count_batch(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


class TokenCounter:
    """Counts the tokens the ``tokenizers`` library gives for a text."""

    def __init__(self, tokenizer_json: str, huge_chars: int = HUGE_CHARS, overlap_chars: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}
        self._huge, self._overlap = huge_chars, overlap_chars
        parts = [self._encode(part).ids for part in PROBE.split(" ")]
        self._by_word = self._encode(PROBE).ids == [number for ids in parts for number in ids]

    def count_batch(self, texts: list[str]) -> list[int]:
        if not self._by_word:
            return [self.count_spliced(text) for text in texts]
        words = [text.split(" ") if len(text) <= self._huge else None for text in texts]
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set().union(*filter(None, words)).difference(known))
        for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = len(encoded)
        return [self.count_spliced(t) if w is None else sum(map(known.__getitem__, w)) for t, w in zip(texts, words, strict=True)]

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def count_spliced(self, text: str) -> int:
        """Count a long text from overlapping chunks."""
        start, stop = 0, min(self._huge, len(text))
        left, total, skipped = self._encode(text[start:stop]), 0, 0
        while stop < len(text):
            next_start = max(start + 1, stop - self._overlap)
            next_stop = min(next_start + self._huge, len(text))
            right = self._encode(text[next_start:next_stop])
            while (cut := self._common_boundary(text, left, start, stop, right, next_start, next_stop)) is None and stop < len(text):
                stop = min(stop + max(self._overlap, stop - next_start), len(text))
                left = self._encode(text[start:stop])
                if stop > next_stop:
                    next_stop = min(stop + self._huge, len(text))
                    right = self._encode(text[next_start:next_stop])
            if cut is None:
                break  # the left chunk now reaches the end
            total += cut[0] - skipped
            left, start, stop, skipped = right, next_start, next_stop, cut[1]
        return total + len(left) - skipped

    @staticmethod
    def _common_boundary(text, left, start, stop, right, next_start, next_stop) -> tuple[int, int] | None:
        """Tokens of ``left`` and of ``right`` before a boundary that both encodings share."""
        for found in WORD_EDGE.finditer(text, next_start + 1, min(stop, next_stop)):
            at = found.start()
            i, j = left.char_to_token(at - start), right.char_to_token(at - next_start)
            if i is None or j is None:
                continue
            if left.token_to_chars(i)[0] != at - start or right.token_to_chars(j)[0] != at - next_start:
                continue
            if i + AGREEING_TOKENS < len(left) and left.ids[i : i + AGREEING_TOKENS] == right.ids[j : j + AGREEING_TOKENS]:
                return i, j
        return None


_counters: dict[int, TokenCounter | PieceCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str | bytes) -> DataFrame:
    """Bytes and tokens of every row of ``docs`` (``doc_id``, ``text``); null and empty texts have none.

    ``tokenizer`` is what ``read_tokenizer`` gives for a ``.json`` or ``.model`` file.

    Special tokens written out in a text count as the library's default has it. Repeated
    rows are counted separately, and other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shipped.value)
        if key not in _counters:
            kind = PieceCounter if isinstance(shipped.value, bytes) else TokenCounter
            _counters[key] = kind(shipped.value)  # workers are reused, and so are their words
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1).fill_null("").to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column(0), "n_bytes": part.column(2), "n_tokens": _counters[key].count_batch(texts)}
                )

    n_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), n_bytes).mapInArrow(count, COUNTS)
