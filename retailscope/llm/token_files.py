"""Token ids of a corpus in Arrow files of equal-length sequences.

All documents, in ascending order of their ids and each closed by an end token,
form one stream of tokens. Every file holds the stream of a range of documents,
cut into sequences of a fixed length: two fixed-size-list columns, tokens and
mask, in record batches of equal size. Sequence i of a memory-mapped file is
therefore found by arithmetic and read without a copy. A second file beside it
says where each document lies.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.llm.tokens import chunk_encoder
from retailscope.llm.words import slices
from retailscope.session import new_run_dir

SEQUENCES_PER_BATCH = 256
END_ID = 0

MANIFEST = "part int, path string, n_documents long, n_tokens long, n_sequences long"


def id_type(vocabulary: int) -> type[np.unsignedinteger]:
    """The narrowest type that holds every id of a vocabulary."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def sequence_batch(tokens: np.ndarray, length: int) -> pa.RecordBatch:
    """Whole sequences from a run of tokens; only the last may need padding, which its mask marks."""
    rows = -(-len(tokens) // length)
    filled = np.zeros(rows * length, tokens.dtype)
    filled[:len(tokens)] = tokens
    mask = np.arange(rows * length) < len(tokens)
    return pa.record_batch({
        "tokens": pa.FixedSizeListArray.from_arrays(pa.array(filled), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length)})


def write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
               length: int) -> Iterator[pa.RecordBatch]:
    """Encode one range of documents into its two files; yields the row of the manifest.

    Each attempt of a task writes files of its own name, and only the manifest
    of the attempt that succeeded names them.
    """
    encoder = chunk_encoder(tokenizer)
    part = TaskContext.get().partitionId()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    name = f"part-{part:06d}-{uuid.uuid4().hex}"
    per_batch = SEQUENCES_PER_BATCH * length
    documents = n_tokens = 0
    width = id_type(encoder.tokenizer.get_vocab_size())
    waiting = np.zeros(0, width)
    schema = sequence_batch(waiting, length).schema
    places = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
    with (store.open_output_stream(f"{root}/{name}.arrow") as tokens_out,
          pa.ipc.new_file(tokens_out, schema) as sequences,
          store.open_output_stream(f"{root}/{name}.documents.arrow") as places_out,
          pa.ipc.new_file(places_out, places) as index):
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, bounds = encoder.encode(rows["text"])
                ids = np.insert(ids, bounds[1:], END_ID).astype(width)
                sizes = np.diff(bounds) + 1
                starts = n_tokens + np.cumsum(sizes) - sizes
                index.write_batch(pa.record_batch(
                    [rows["doc_id"], pa.array(starts), pa.array(sizes)], schema=places))
                documents, n_tokens = documents + len(sizes), n_tokens + len(ids)
                waiting = np.concatenate((waiting, ids))
                whole = len(waiting) // per_batch * per_batch
                for at in range(0, whole, per_batch):
                    sequences.write_batch(sequence_batch(waiting[at:at + per_batch], length))
                waiting = waiting[whole:]
        if len(waiting):
            sequences.write_batch(sequence_batch(waiting, length))
    if documents:
        row = [[part], [f"{folder}/{name}"], [documents], [n_tokens], [-(-n_tokens // length)]]
        yield pa.record_batch([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])],
                              names=["part", "path", "n_documents", "n_tokens", "n_sequences"])


def write_token_files(documents: DataFrame, tokenizer: str, sequence_length: int = 2048,
                      doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Write the corpus and return its manifest: a row per file, with first_token in the whole stream.

    Null texts are empty and consist of the end token. Documents without an id
    come first; those with equal ids lie together in the order of their texts'
    hashes. An empty corpus has no files.
    """
    folder = folder or new_run_dir(documents.sparkSession, "token-files")
    if "://" not in folder and folder.startswith("file:"):
        folder = folder.removeprefix("file:")
    hashed = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    written = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: write_part(batches, folder, tokenizer, sequence_length), MANIFEST)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "token-manifest").withColumn(
        "first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the sequences of one file, by memory map where the store is local."""

    def __init__(self, path: str):
        store, root = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        opened = lambda p: pa.memory_map(p) if local else store.open_input_file(p)
        self.sequences = pa.ipc.open_file(opened(f"{root}.arrow"))
        self.documents = pa.ipc.open_file(opened(f"{root}.documents.arrow"))
        self.length = self.sequences.schema.field("tokens").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens and mask of sequence i."""
        batch, row = divmod(i, SEQUENCES_PER_BATCH)
        rows = self.sequences.get_batch(batch).slice(row, 1)
        return rows["tokens"].flatten().to_numpy(), rows["mask"].flatten()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens from start to end of the file's stream."""
        per_batch = SEQUENCES_PER_BATCH * self.length
        found = []
        while start < end:
            batch, at = divmod(start, per_batch)
            run = self.sequences.get_batch(batch)["tokens"].flatten()[at:at + end - start].to_numpy()
            found.append(run)
            start += len(run)
        return np.concatenate(found) if found else np.zeros(0, np.uint16)


def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the files that the manifest's rows name."""
    for batch in batches:
        for path, first in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
            file = TokenFile(path)
            for i in range(file.documents.num_record_batches):
                rows = file.documents.get_batch(i)
                starts, sizes = rows["start"].to_numpy(), rows["n_tokens"].to_numpy()
                if not len(starts):
                    continue
                base = int(starts[0])
                ids = file.tokens(base, int(starts[-1] + sizes[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a - base:a - base + n]) for a, n in zip(starts, sizes)]
                yield pa.record_batch(
                    [rows["doc_id"], pa.array(starts + first), rows["n_tokens"], pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])


def documents_in_files(manifest: DataFrame) -> DataFrame:
    """Read the files back: every document's place in the whole stream and the checksum of its ids."""
    return manifest.select("path", "first_token").repartition("path").mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
