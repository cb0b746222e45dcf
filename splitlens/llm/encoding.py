"""Encoding many words at once with a byte-level BPE tokenizer.

These tokenizers never merge across the places where they first split a text,
so words can be encoded apart from their text and kept. Words made only of
ASCII and Latin-1 letters, digits, marks and single line feeds are joined and
encoded in one call from the tokenizer's own merge list; all other words go
through the whole tokenizer one by one. Both give the tokenizer's own ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(rf"[!-~{LETTERS}]+(?:\n[!-~{LETTERS}]+)*")
OTHER = re.compile(rf"[^\n!-~{LETTERS}]")
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
MARK = "\0"  # no plain word has it

# How the two public split patterns read on plain words.
KEEP_SPACE = rf"{CONTRACTIONS}| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\n|{MARK}"
FOLD_CASE = re.compile(rf"{CONTRACTIONS}|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")


def byte_alphabet() -> dict[str, int]:
    """The byte that each printable character of the vocabulary stands for:
    printable bytes stand for themselves, the others for U+0100 upwards."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {chr(b if b in own else next(spare)): b for b in range(256)}


def all_plain(words: list[str]) -> bool:
    """Whether every word is plain, from one look at all of them joined."""
    text = "\n" + "\n".join(words) + "\n"
    return "\n\n" not in text and "<|" not in text and not OTHER.search(text)


class WordEncoder:
    """Token ids of words. Tokenizers whose vocabulary marks word ends ignore
    white space and case; for the others, each word has a space before it."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        suffix, alphabet = model["end_of_word_suffix"], byte_alphabet()

        def spelled(token: str) -> bytes:
            end = bool(suffix) and token.endswith(suffix)
            return bytes(alphabet[c] for c in (token[:-len(suffix)] if end else token)) + MARK.encode() * end

        singles = [*alphabet, *(c + suffix for c in alphabet if suffix)]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = list(dict.fromkeys([*singles, *merged]))
        self.ids = np.array([model["vocab"][t] for t in order], np.uint32)
        self.marks_ends = bool(suffix)
        self.bpe = tiktoken.Encoding("words", pat_str=rf"[^\n{MARK}]+{MARK}|\n" if suffix else KEEP_SPACE,
                                     mergeable_ranks={spelled(t): i for i, t in enumerate(order)}, special_tokens={})
        self.stop = self.bpe.encode_ordinary("\n" if suffix else MARK)[0]

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and each word's first id (plus the end)."""
        if not all_plain(words):
            plain = [bool(PLAIN.fullmatch(w)) and "<|" not in w for w in words]
            ids, at = self.encode(list(compress(words, plain))) if any(plain) else (np.zeros(0, np.uint32), [0])
            batch = iter(np.split(ids, at[1:-1]))
            each = [next(batch) if p else np.array(self.whole(w if self.marks_ends else " " + w), np.uint32)
                    for w, p in zip(words, plain)]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        if self.marks_ends:
            mixed = "\n".join([w for w in words if not w.isalpha()]).lower()
            ended = iter(FOLD_CASE.sub(rf"\g<0>{MARK}", mixed).split("\n"))
            text = "\n".join([w + MARK if w.isalpha() else next(ended) for w in words]).lower() + "\n"
        else:
            text = " " + f"{MARK} ".join(words) + MARK
        ranks = self.bpe.encode_to_numpy(text)
        stops = np.flatnonzero(ranks == self.stop)
        return self.ids[ranks[ranks != self.stop]], np.concatenate([[0], stops - np.arange(len(stops))])


class TextEncoder:
    """Token ids of whole texts, for tokenizers that ignore white space.

    Each word is encoded once and its ids are kept in one array; a text is put
    together from there. Beyond ``most_words`` words, all are learnt anew.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 300_000):
        self.encoder, self.most_words = WordEncoder(tokenizer_json), most_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Where ``bounds`` has each of the distinct ``words``; new ones are encoded first."""
        if len(self.known) > self.most_words:
            self.forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missed = np.flatnonzero(at < 0)
        if len(missed):
            at[missed] = np.arange(len(self.known), len(self.known) + len(missed))
            new = [words[i] for i in missed.tolist()]
            ids, bounds = self.encoder.encode(new)
            self.known.update(zip(new, at[missed].tolist()))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first id (plus the end); null counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        word = self.places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        first = self.bounds[word]
        sizes = self.bounds[word + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        return ids, ends[split.offsets.to_numpy()]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The process's encoder, which later tasks find with the words it knows."""
    return TextEncoder(tokenizer_json)
