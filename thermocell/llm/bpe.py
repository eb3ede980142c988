"""Exact, memoised use of two public BPE tokenizer layouts.

Both classes take the text of a `tokenizers` JSON file, so that the driver
reads the file once and tasks need no access to its folder.  Merging runs in
`tiktoken`, several times faster than the original library on unseen words
and equal to it on these vocabularies, whose ids follow the merge order.
Anything unusual (special strings, rare white space) goes to the original
library as it is.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Entries a task keeps of its memo of words; beyond that it starts afresh.
MEMO_WORDS = 400_000

# How byte-level vocabularies write bytes: printable ones as themselves, the
# others as the characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
CHAR_BYTE = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(_OTHERS)}

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _vocabulary(spec: str) -> tuple[dict[str, int], set[str]]:
    """Ordinary vocabulary entries and the special strings."""
    layout = json.loads(spec)
    special = {t["content"] for t in layout["added_tokens"]}
    return {t: i for t, i in layout["model"]["vocab"].items() if t not in special}, special


def whole_tokens(spec: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes alone as one token."""
    tokenizer = Tokenizer.from_str(spec)
    vocab, _ = _vocabulary(spec)
    strings = {}
    for token, i in vocab.items():
        try:
            strings[bytes(CHAR_BYTE[c] for c in token).decode()] = i
        except UnicodeDecodeError:
            continue  # part of a character: never a pre-token
    encoded = tokenizer.encode_batch(list(strings), add_special_tokens=False)
    return frozenset(s for (s, i), e in zip(strings.items(), encoded, strict=True) if e.ids == [i])


class TokenCounter:
    """Token counts of a byte-level BPE with the `WORD_PATTERN` split.

    Texts are cut at single spaces and line ends, where pre-tokens always end.
    A piece's pre-tokens count one each if they are whole tokens; only the
    others are merged.  Each distinct piece is counted once per task.
    """

    def __init__(self, spec: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(spec)
        vocab, self.special = _vocabulary(spec)
        ranks = {bytes(CHAR_BYTE[c] for c in t): i for t, i in vocab.items()}
        self.merges = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = whole
        self.split = regex.compile(WORD_PATTERN).findall
        self.memo: dict[str, int | None] = {}

    def _count_piece(self, piece: str) -> int | None:
        """Tokens of a piece as it stands after a space, or after a line end
        if it starts with one; None if only the whole text can tell."""
        body = piece.removeprefix("\n")
        if not body or any(c.isspace() for c in body) or "<|" in body:
            return None
        pre_tokens = self.split(piece if piece[0] == "\n" else " " + piece)
        return sum(1 if p in self.whole else len(self.merges.encode_ordinary(p)) for p in pre_tokens)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = text.replace("\n", " \n").split(" ")
        memo = self.memo
        try:
            total = sum(map(memo.__getitem__, rest))
        except (KeyError, TypeError):
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for piece in set(rest).difference(memo):
                memo[piece] = self._count_piece(piece)
            counts = [memo[piece] for piece in rest]
            if None in counts:
                return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            total = sum(counts)
        return total + (len(self.tokenizer.encode(first, add_special_tokens=False).ids) if first else 0)


class WordIds:
    """Token ids of a lower-casing BPE with word ends (`</w>`), which drops
    white space, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        vocab, _ = _vocabulary(spec)
        # A zero byte stands for the word end, so that merging sees bytes only.
        ranks = {}
        for token, i in vocab.items():
            end = token.endswith("</w>") and token != "</w>"
            ranks[bytes(CHAR_BYTE[c] for c in (token[:-4] if end else token)) + b"\0" * end] = i
        self.merges = tiktoken.Encoding("word-bpe", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[i for token, i in ranks.items() if len(token) > 1 and token.endswith(b"\0")]] = True
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.memo: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Merge all new words in one call, and cut the ids at the word ends."""
        plain, pieces, parts = [], [], []
        for word in words:
            if "<|" in word or "\0" in word:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.memo[word] = np.array(ids, dtype="<u4").tobytes()
                continue
            # Lower-casing is per character: a capital sigma never ends a word.
            own = word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")
            own = own.lower()
            own = [own] if own.isascii() and own.isalpha() else self.split(own)
            plain.append(word)
            pieces += own
            parts.append(len(own))
        if pieces:
            ids = np.array(self.merges.encode_ordinary("\0".join(pieces) + "\0"), dtype="<u4")
            ends = 4 * np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
            cuts = ends[np.concatenate([[0], np.cumsum(parts)])].tolist()
            data = ids.tobytes()
            self.memo.update(zip(plain, map(data.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        else:
            self.memo.update(dict.fromkeys(plain, b""))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for white space, the tokenizer doesn't
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = text.split()
        memo = self.memo
        try:
            return b"".join(map(memo.__getitem__, words))
        except KeyError:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            self._learn(set(words).difference(memo))
            return b"".join(map(memo.__getitem__, words))
