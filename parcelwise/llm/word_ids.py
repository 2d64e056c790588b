"""Ids of whole texts by a tokenizer file, quickly where tokens never span white space.

A vocabulary whose tokens mark word ends encodes every word by itself, so a worker encodes
each word once and remembers its ids. New words of common letters go through a rank encoder
over the same vocabulary, which is several times as fast; all others go to the tokenizer.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex

# A worker forgets its words when it knows this many (about 150 bytes each).
KNOWN_WORDS = 1_000_000
WORD_END = "</w>"
# How vocabularies with word ends split text: English endings, runs of letters, single digits, runs of other signs.
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Printable characters up to Latin Extended-B. Letter case and composition are plain there.
PLAIN_WORD = regex.compile(r"[\t\n\r!-~¡-ɏ]+")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class TextEncoder:
    """Gives the ids of texts, without added begin and end tokens, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {"": b""}
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(tokenizer_json)["model"]
        self._by_word = model.get("end_of_word_suffix") == WORD_END
        self._ranks = None
        if self._by_word and json.dumps(WORD_PIECES.pattern) in tokenizer_json and '"Lowercase"' in tokenizer_json:
            self._build_ranks(model["vocab"])

    def _build_ranks(self, vocabulary: dict[str, int]) -> None:
        import tiktoken

        byte_of = _byte_of_character()
        # A zero byte stands for the end of a word. It joins the last letter before anything else merges.
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): number
            for token, number in vocabulary.items()
        }
        self._ranks = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._ends_word[[number for token, number in ranks.items() if token.endswith(b"\0")]] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        pieces = WORD_PIECES.sub(r"\g<0>\0", " ".join(words).lower())
        counts = [word.count("\0") for word in pieces.split(" ")]
        ids = self._ranks.encode_to_numpy("".join(pieces.split())).astype("<u4")
        piece_ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1]) * ids.itemsize
        ends = piece_ends[np.cumsum(counts)].tolist()
        encoded = ids.tobytes()
        for word, start, end in zip(words, [0, *ends], ends, strict=False):
            self._known[word] = encoded[start:end]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [self._encode(text) for text in texts]
        if len(self._known) > KNOWN_WORDS:
            self._known = {"": b""}
        words = [text.split(" ") for text in texts]
        plain = []
        for word in set().union(*words).difference(self._known):
            if self._ranks and PLAIN_WORD.fullmatch(word) and not any(special in word for special in self._special):
                plain.append(word)
            else:
                self._known[word] = self._encode(word)
        if plain:
            self._learn_plain(plain)
        return [b"".join(map(self._known.__getitem__, text)) for text in words]

