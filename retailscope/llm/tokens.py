"""Token ids of whole texts, with each distinct chunk of text encoded once.

The pre-tokenizers of the byte-level and word-level vocabularies always start
a new piece where a letter is followed by another kind of character, and where
a run of white space begins. A text cut at such places into chunks has the ids
of its chunks one after another. Chunks repeat often, so encoding only the
distinct ones saves most of the work.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from retailscope.llm.words import IS_SPACE, text_bytes

IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True

IS_MARK = np.zeros(256, bool)  # punctuation and symbols
IS_MARK[33:48] = IS_MARK[58:65] = IS_MARK[91:97] = IS_MARK[123:127] = True

#: Distinct chunks whose ids a process keeps; beyond that it starts anew.
CACHED_CHUNKS = 350_000


def split_chunks(texts: pa.Array, whole: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Chunk codes of all texts end to end, texts + 1 bounds, and the distinct chunks.

    Cuts lie before white space that follows an ASCII character or a letter of
    two bytes, and before punctuation that follows a letter: places that need
    no knowledge of other scripts. A text that holds a string of whole stays one chunk.
    """
    raw, bounds = text_bytes(texts)
    latin = np.zeros(len(raw), bool)  # last bytes of the letters from U+00C0 to U+00FF
    latin[1:] = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    letter = IS_LETTER[raw] | latin
    visible = letter | ((raw > 32) & (raw < 127))
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (IS_SPACE[raw[1:]] & visible[:-1]) | (IS_MARK[raw[1:]] & letter[:-1])
    for string in whole:
        for text in np.flatnonzero(pc.match_substring(pc.fill_null(texts, ""), string)):
            cut[bounds[text]:bounds[text + 1]] = False
    cut[bounds[:-1]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)), pa.py_buffer(raw)])
    encoded = chunks.dictionary_encode()
    return (encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, bounds),
            encoded.dictionary)


class ChunkEncoder:
    """Encodes texts with a tokenizer file, without special tokens around them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def numbers(self, chunks: list[bytes]) -> np.ndarray:
        """Numbers of distinct chunks in the cache, which learns those that it lacks."""
        new = [c for c in chunks if c not in self.number]
        if new and len(self.number) + len(new) > CACHED_CHUNKS:
            self.forget()
            new = chunks
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [c.decode() for c in new], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, np.fromiter(
                (i for ids in found for i in ids), np.uint32, lengths.sum())))
        return np.fromiter(map(self.number.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and texts + 1 bounds; null counts as empty.

        Texts that hold the string of a special token are chunks of their own.
        """
        codes, bounds, distinct = split_chunks(texts, self.special)
        chunk = self.numbers(distinct.to_pylist())[codes]
        lengths = self.ends[chunk + 1] - self.ends[chunk]
        after = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(after[-1]) + np.repeat(self.ends[chunk] - after[:-1], lengths)
        return self.ids[at], after[bounds]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this process for a tokenizer file."""
    return ChunkEncoder(path)
