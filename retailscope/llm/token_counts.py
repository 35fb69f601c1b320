"""Token counts from a tokenizer compiled to a finite-state transducer.

Byte-pair encodings have a local test: tokens form the encoding of their text
exactly when each two neighbours do so for theirs. A deterministic transducer
can therefore read the bytes of a piece one by one. Its state holds what
the next tokens depend on, and every transition carries the number of tokens by
which the count of the text read so far changes. States are built when a text
first reaches them, as a full table would mostly hold states that never occur.

Chunks of text begin where the transducer always is in its start state, so the
state map of a chunk is just its count, and maps compose by addition: a prefix
sum over the chunks of a whole batch of texts.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retailscope.llm.tokens import split_chunks
from retailscope.llm.words import in_slices

#: The byte-level pre-tokenizer's pieces.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: States a process keeps; beyond that it starts anew.
KEPT_STATES = 150_000


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as they are, and the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenTransducer:
    """Counts the tokens of a byte-level BPE vocabulary in a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        byte = byte_of_character()
        tokens = {t: bytes(byte[c] for c in t) for t in described["model"]["vocab"]
                  if all(c in byte for c in t)}
        merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self.rank = {(tokens[a], tokens[b]): i for i, (a, b) in enumerate(merges)}
        self.special = [t["content"] for t in described["added_tokens"]]
        self.cut_special = regex.compile("|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.trie: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for token in {*tokens.values()} - {t.encode() for t in self.special}:
            node = 0
            for b in token:
                if b not in self.trie[node]:
                    self.trie[node][b] = len(self.trie)
                    self.trie.append({})
                    self.token.append(None)
                node = self.trie[node][b]
            self.token[node] = token
        self.forget()

    def forget(self) -> None:
        """Drop all states but the start state, number 0."""
        start = ((0, b"", 0),)
        self.states = [start]
        self.number = {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """Tokens of a short text by the merge rules themselves."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, 1 << 60))
            if best not in self.rank:
                break
            joined, i = [], 0
            while i < len(parts):
                both = (parts[i], parts[i + 1]) == best if i + 1 < len(parts) else False
                joined.append(parts[i] + parts[i + 1] if both else parts[i])
                i += 1 + both
            parts = joined
        return parts

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens are the encoding of their joined text; left is empty at the start."""
        if (left, right) not in self.neighbours:
            self.neighbours[left, right] = self.merged(left + right) == [left, right][not left:]
        return self.neighbours[left, right]

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of a state on a byte: the next state, and the change of the count.

        A state lists the beginnings of tokens that end here: their place in the
        trie, the token before them, and the count before them relative to now.
        """
        open_tokens, last, change = [], b"", 0
        for node, before, count in self.states[state]:
            child = self.trie[node].get(byte)
            if child is None:
                continue
            token = self.token[child]
            if token is not None and self.fit(before, token):
                last, change = token, count + 1
            if self.trie[child]:
                open_tokens.append((child, before, count))
        following = (*((n, t, c - change) for n, t, c in open_tokens), (0, last, 0))
        if following not in self.number:
            self.number[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = self.number[following], change
        return self.moves[state][byte]

    def count(self, text: str) -> int:
        """Tokens of a text that holds no special token."""
        total, moves = 0, self.moves
        for piece in PIECE.findall(text):
            state = 0
            for byte in piece.encode():
                state, change = moves[state].get(byte) or self.move(state, byte)
                total += change
        return total

    def counts(self, texts: pa.Array) -> pa.Array:
        """Tokens of each text; null counts as empty. Strings of special tokens count as one."""
        codes, bounds, distinct = split_chunks(texts, self.special)
        if len(self.states) > KEPT_STATES:
            self.forget()
        found = np.zeros(len(distinct), np.int64)
        for i, chunk in enumerate(distinct.to_pylist()):
            parts = self.cut_special.split(chunk.decode())
            found[i] = sum(map(self.count, parts)) + len(parts) - 1
        scan = np.concatenate(([0], np.cumsum(found[codes])))
        return pa.array(scan[bounds[1:]] - scan[bounds[:-1]])


@lru_cache(maxsize=1)
def token_transducer(path: str) -> TokenTransducer:
    """The transducer of this process for a tokenizer file."""
    return TokenTransducer(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text under a byte-level BPE tokenizer file; 0 for null and empty texts."""

    @F.arrow_udf(LongType())
    def count_tokens(texts: pa.Array) -> pa.Array:
        return in_slices(token_transducer(tokenizer_path).counts, texts)

    return count_tokens(text)
