"""Token ids of a corpus as Arrow IPC files of equal-length sequences.

Each shard holds the ids of a range of documents, in ascending doc_id order, cut into sequences of
one length: column ``ids`` is a fixed-size list of ids (two bytes each if the vocabulary allows) and
``mask`` one of bytes (0 marks the padding after a shard's last id). Only a shard's last sequence may be
padded, so masks are a dictionary column, which stores each distinct one once. Batches have a fixed number of
sequences, so sequence k is found by division, and a memory-mapped file gives it without copying. A second file per shard lists
the documents: doc_id, place of the first id in the shard, number of ids.

A task writes its shard under a name of its own into the shared folder. Only shards named in the
stored manifest count, and a manifest row exists only for a task that succeeded; so a task that is
run again after a lost executor leaves no double or torn shard behind.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.token_cache import ChunkEncoder
from contrail.session import fresh_dir

SEQUENCE_IDS = 1024
BATCH_SEQUENCES = 256
END_ID = 0
MANIFEST = "path string, first_doc long, documents long, tokens long"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def id_type(path: str) -> np.dtype:
    """The smallest type for the ids of a tokenizer file."""
    return np.dtype(np.uint16 if library_encoder(path).pieces <= 1 << 16 else np.uint32)


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> ChunkEncoder:
    """Encodes texts with the ``tokenizers`` file at ``path``, without truncation, padding or added special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # A space is stored as this letter in byte-level vocabularies.
    pieces = {i: piece.replace("Ġ", " ").encode() for piece, i in tokenizer.get_vocab().items()}

    def encode(strings: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
    return ChunkEncoder(encode, pieces, special)


class SequenceWriter:
    """Writes ids to one shard as they come, holding no more than one batch of sequences."""

    def __init__(self, folder: str, length: int, id_type: np.dtype):
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root)
        self.name = uuid.uuid4().hex
        self._length = length
        self._type = id_type
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                                  ("mask", pa.dictionary(pa.int8(), pa.list_(pa.uint8(), length)))])
        self._files = [filesystem.open_output_stream(f"{root}/{self.name}.{kind}.arrow") for kind in ("ids", "documents")]
        # The padded mask joins the dictionary with the last batch.
        self._ids = pa.ipc.new_file(self._files[0], self._schema, options=pa.ipc.IpcWriteOptions(emit_dictionary_deltas=True))
        self._index = pa.ipc.new_file(self._files[1], INDEX)
        self._held: list[np.ndarray] = []
        self._held_ids = 0
        self.tokens = self.documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents' ids; ``offsets`` tells where each document's ids begin and end."""
        self._index.write_batch(pa.record_batch(
            [doc_ids, pa.array(offsets[:-1] + self.tokens), pa.array(np.diff(offsets))], schema=INDEX))
        self.tokens += len(ids)
        self.documents += len(doc_ids)
        self._held.append(ids.astype(self._type))
        self._held_ids += len(ids)
        full = self._length * BATCH_SEQUENCES
        if self._held_ids >= full:
            together = np.concatenate(self._held)
            whole = len(together) // full * full
            for at in range(0, whole, full):
                self._write(together[at:at + full], full)
            self._held, self._held_ids = [together[whole:]], len(together) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        padded = int(real < len(ids))
        masks = np.ones((1 + padded, self._length), np.uint8)
        which = np.zeros(len(ids) // self._length, np.int8)
        if padded:
            masks[1, real - len(ids):] = 0
            which[-1] = 1
        sequences, masks = (pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), self._length) for x in (ids, masks))
        self._ids.write_batch(pa.record_batch([sequences, pa.DictionaryArray.from_arrays(which, masks)], schema=self._schema))

    def close(self) -> None:
        if self._held_ids:
            rest = np.concatenate(self._held)
            self._write(np.pad(rest, (0, -len(rest) % self._length)), len(rest))
        for part in (self._ids, self._index, *self._files):
            part.close()


class SequenceFile:
    """Random access to the sequences of one shard; views into the file where it is memory-mapped."""

    def __init__(self, path: str):
        filesystem, root = fs.FileSystem.from_uri(path)
        local = isinstance(filesystem, fs.LocalFileSystem)
        files = [pa.memory_map(f"{root}.{kind}.arrow") if local else filesystem.open_input_file(f"{root}.{kind}.arrow")
                 for kind in ("ids", "documents")]
        self._ids, self._index = map(pa.ipc.open_file, files)
        self.length = self._ids.schema.field("ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``, as views into the stored batch."""
        batch = self._ids.get_batch(k // BATCH_SEQUENCES)
        at, mask = k % BATCH_SEQUENCES, batch.column("mask")
        return tuple(lists.flatten()[i * self.length:(i + 1) * self.length].to_numpy(zero_copy_only=True)
                     for lists, i in ((batch.column("ids"), at), (mask.dictionary, mask.indices[at].as_py())))

    def spans(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in one piece per batch that they lie in."""
        full = self.length * BATCH_SEQUENCES
        while count > 0:
            values = self._batch_ids(start // full)[start % full:][:count]
            yield values
            start, count = start + len(values), count - len(values)

    @functools.lru_cache(maxsize=1)
    def _batch_ids(self, batch: int) -> np.ndarray:
        return self._ids.get_batch(batch).column("ids").flatten().to_numpy()

    def documents(self) -> Iterator[pa.RecordBatch]:
        for batch in range(self._index.num_record_batches):
            yield self._index.get_batch(batch)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str,
                      sequence_ids: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and write them below ``folder`` (a path or URI that all executors share).

    Documents are range-partitioned and sorted by doc_id; each gets ``end_id`` after its own ids,
    so a null or empty text has that one id. Returns the stored manifest, one row per shard:
    ``path``, ``first_doc``, ``documents``, ``tokens``. An empty table gives an empty manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, first_doc = None, None
        for batch in batches:
            for first, ids, offsets in library_encoder(tokenizer_path).encode(batch.column("text")):
                if writer is None:
                    writer, first_doc = SequenceWriter(folder, sequence_ids, id_type(tokenizer_path)), batch.column("doc_id")[0].as_py()
                ids = np.insert(ids, offsets[1:], np.uint32(end_id))
                writer.add(batch.column("doc_id").slice(first, len(offsets) - 1), ids, offsets + np.arange(len(offsets)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{writer.name}", "first_doc": first_doc,
                                               "documents": writer.documents, "tokens": writer.tokens}])
    (documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return documents.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_documents(manifest: DataFrame) -> DataFrame:
    """Read every shard back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian 32-bit integers), one row per document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                stored = SequenceFile(shard["path"])
                for index in stored.documents():
                    sums = []
                    for start, count in zip(index["start"].to_pylist(), index["n_tokens"].to_pylist(), strict=True):
                        crc = 0
                        for ids in stored.spans(start, count):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    starts = pa.array(index["start"].to_numpy() + shard["before"])
                    yield pa.RecordBatch.from_arrays([index["doc_id"], starts, index["n_tokens"], pa.array(sums, pa.int64())],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    parallel = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return (shards.repartition(parallel, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write a corpus as token files in a new shared folder and read its documents back."""
    folder = fresh_dir(documents.sparkSession, "token-files")
    return read_token_documents(write_token_files(documents, tokenizer_path, folder))
