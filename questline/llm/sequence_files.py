"""Tokenised corpora as Arrow files of equal-length sequences.

Documents are encoded in ascending id order, each closed by an end id, and
their ids run on through fixed-size rows.  A row group of such rows maps
straight into memory: sequence k of a file is found by arithmetic and read
without copying.  Each row has

- ``input_ids``: ``length`` token ids,
- ``attention_mask``: false on the padding at the end of a file,
- ``document_end``: true on the last id of a document,
- ``doc_ids``: ids of the documents that end in this row.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from questline.llm.bpe import SPACED_PIECES, byte_alphabet, texts_of
from questline.llm.frames import mapped_schema, shared_dir, written

ROWS_PER_BATCH = 512
# Distinct pieces of text whose ids a Python worker remembers; beyond it, the later half, mostly rare ones, is forgotten.
MEMO_PIECES = 1_200_000
# A word of Latin letters, and one followed by an ASCII sign.  Words always end there, except before an apostrophe.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
WORD_THEN_SIGN = re.compile(rf"({WORD.pattern})[!-&(-/:-@\[-`{{-~]")
ALPHABET = byte_alphabet()
MANIFEST = "shard int, path string, n_ids long, n_sequences long"


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, object store), and the path in it."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Packed ids of texts by the ``tokenizers`` library, which sees each distinct piece of text once.

    ``pieces`` is the memory of ids by piece.  Encoders may share it, one after another.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str, pieces: dict[str, bytes]):
        self.tokenizer, self.dtype, self.pieces = tokenizer, np.dtype(dtype), pieces
        splitter = tokenizer.pre_tokenizer
        plain = tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and not splitter.add_prefix_space
        self.model = tokenizer.model if plain else None
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before: words with signs after them as two parts, so that each word is encoded once."""
        parted = [(p, m.end(1)) for p in pieces if (m := WORD_THEN_SIGN.match(p))]
        parts = {part for p, at in parted for part in (p[:at], p[at:])}
        self._encode_parts(list(parts.union(pieces).difference(self.pieces, (p for p, _ in parted))))
        for piece, at in parted:
            self.pieces[piece] = self.pieces[piece[:at]] + self.pieces[piece[at:]]

    def _encode_parts(self, parts: list[str]) -> None:
        if self.model:  # a word of letters alone needs no splitting, so the model gets it in its byte spelling
            words = [p for p in parts if WORD.fullmatch(p)]
            parts = [p for p in parts if not WORD.fullmatch(p)]
            tokens = [self.model.tokenize(w.encode().decode("latin-1").translate(ALPHABET)) for w in words]
            self._remember(words, [t.id for word in tokens for t in word], np.cumsum([len(word) for word in tokens], dtype=np.int64))
        if parts:
            encoded = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
            self._remember(parts, encoded.ids, np.searchsorted(np.array(encoded.word_ids), np.arange(len(parts)), "right"))

    def _remember(self, parts: list[str], ids: list[int], ends: np.ndarray) -> None:
        packed = np.array(ids, self.dtype).tobytes()
        low = 0
        for part, high in zip(parts, (ends * self.dtype.itemsize).tolist()):
            self.pieces[part] = packed[low:high]
            low = high

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text; special strings are found in whole texts only, so texts with one skip the memory."""
        if len(self.pieces) > MEMO_PIECES:
            while len(self.pieces) > MEMO_PIECES // 2:
                self.pieces.popitem()
        cut = [None if any(s in t for s in self.specials) else SPACED_PIECES.findall(t) for t in texts]
        self.learn(set().union(*filter(None, cut)).difference(self.pieces))
        for text, pieces in zip(texts, cut):
            if pieces is None:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
            else:
                yield b"".join(map(self.pieces.__getitem__, pieces))


class SequenceWriter:
    """Packs the ids of one document after another into rows of one file."""

    def __init__(self, sink, length: int, dtype: str, id_type: pa.DataType):
        self.length, self.dtype, self.id_type = length, np.dtype(dtype), id_type
        flags = pa.list_(pa.bool_(), length)
        ids = pa.list_(pa.from_numpy_dtype(self.dtype), length)
        self.schema = pa.schema({"input_ids": ids, "attention_mask": flags, "document_end": flags, "doc_ids": pa.list_(id_type)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.pending, self.size, self.ends, self.doc_ids = [], 0, [], []
        self.n_ids = self.n_sequences = 0

    def add(self, doc_id, ids: bytes) -> None:
        self.pending.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        self.ends.append(self.size - 1)
        self.doc_ids.append(doc_id)
        if self.size >= ROWS_PER_BATCH * self.length:  # all batches but the last are full, so a row's place is known
            self.flush(self.size // (ROWS_PER_BATCH * self.length) * ROWS_PER_BATCH)

    def flush(self, n_rows: int) -> None:
        """Write the first ``n_rows`` rows of what is pending, padded if they reach beyond it."""
        ids = np.frombuffer(b"".join(self.pending), self.dtype)
        ends, used = np.array(self.ends, np.int64), min(self.size, n_rows * self.length)
        for first in range(0, n_rows, ROWS_PER_BATCH):
            rows = min(ROWS_PER_BATCH, n_rows - first)
            low, high = first * self.length, (first + rows) * self.length
            here = ids[low:high]
            n = len(here)
            values = np.zeros(rows * self.length, self.dtype)
            mask, last = np.zeros(rows * self.length, bool), np.zeros(rows * self.length, bool)
            values[:n], mask[:n] = here, True
            lo, hi = np.searchsorted(ends, [low, high])
            last[ends[lo:hi] - low] = True
            offsets = np.searchsorted(ends[lo:hi], np.arange(low, high + 1, self.length)).astype(np.int32)
            docs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.doc_ids[lo:hi], self.id_type))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (values, mask, last)]
            self.file.write_batch(pa.RecordBatch.from_arrays([*lists, docs], schema=self.schema))
        done = int(np.searchsorted(ends, used))
        self.pending = [ids[used:].tobytes()]
        self.size -= used
        self.ends = (ends[done:] - used).tolist()
        self.doc_ids = self.doc_ids[done:]
        self.n_ids += used
        self.n_sequences += n_rows

    def close(self) -> None:
        if self.size:
            self.flush(-(-self.size // self.length))
        self.file.close()


def write_sequences(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, out_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` into sequence files under ``out_dir``; return one row per file.

    Files are numbered by ``shard`` in ascending document order and hold
    ``n_ids`` ids in ``n_sequences`` rows.  ``out_dir`` defaults to a new
    folder in the shared ``spark.checkpoint.dir``.  A null text counts as
    empty, so it yields the end id alone; repeated rows are written each
    time; a null id sorts first.  A task that runs again writes a new file,
    and only files named in the result count.
    """
    spark = docs.sparkSession
    out_dir = out_dir or shared_dir(spark, "sequences")
    schema = mapped_schema(docs.limit(0).selectExpr("1 AS x"), [], MANIFEST)
    tokenizer = _tokenizer(tokenizer_path)
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    # A worker keeps its copy of a broadcast value from task to task, and so what it has put into the memory.
    shared = spark.sparkContext.broadcast((tokenizer, {}))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        tokenizer, pieces = shared.value
        encoder, end = PieceEncoder(tokenizer, dtype, pieces), np.array([end_id], dtype).tobytes()
        shard = TaskContext.get().partitionId()
        store, folder = open_store(out_dir)
        store.create_dir(folder, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{folder}/{name}") as sink:
            writer = SequenceWriter(sink, length, dtype, first.column(0).type)
            for batch in _chain(first, batches):
                for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                    for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts_of(part.column(1)))):
                        writer.add(doc_id, ids + end)
            writer.close()
        row = {"shard": shard, "path": f"{out_dir}/{name}", "n_ids": writer.n_ids, "n_sequences": writer.n_sequences}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64()), ("n_sequences", pa.int64())]))

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    return written(ordered.mapInArrow(write, schema), "sequence-files")


def _chain(first, rest):
    yield first
    yield from rest


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and attention mask of one sequence (from 0) of a file.  Only its record batch is read; ids are not copied."""
    store, name = open_store(path)
    with store.open_input_file(name) as source:
        batch = pa.ipc.open_file(source).get_batch(number // ROWS_PER_BATCH)
        ids, mask = (batch.column(c)[number % ROWS_PER_BATCH].values for c in ("input_ids", "attention_mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def documents_in(path: str) -> Iterator[tuple]:
    """(document id, position of its first id in the file, number of ids, CRC-32 of the ids as 32-bit integers)."""
    store, name = open_store(path)
    with store.open_input_file(name) as source:
        file = pa.ipc.open_file(source)
        at, start, crc = 0, 0, 0
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            ids = batch.column("input_ids").values.to_numpy()
            n_ids = batch.column("attention_mask").values.true_count
            wide = ids[:n_ids].astype("<u4")
            ends = np.flatnonzero(batch.column("document_end").values.to_numpy(zero_copy_only=False)) + 1
            low = 0
            for doc_id, high in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
                yield doc_id, start, at + high - start, zlib.crc32(wide[low:high], crc)
                low, start, crc = high, at + high, 0
            crc = zlib.crc32(wide[low:], crc)
            at += n_ids


def read_documents(files: DataFrame, id_field) -> DataFrame:
    """Where each document lies in the files that ``write_sequences`` returned, read from the files themselves.

    Returns the id column ``id_field``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))  # one row per file
    schema = mapped_schema(files, [], "start long, n_tokens long, ids_crc32 long")
    schema.fields.insert(0, id_field)
    schema.names.insert(0, id_field.name)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for doc in documents_in(row["path"]):
                    rows.append(doc)
                    if len(rows) == 50_000:
                        yield _batch(rows, row["before"])
                        rows = []
                if rows:
                    yield _batch(rows, row["before"])

    def _batch(rows: list[tuple], offset: int) -> pa.RecordBatch:
        ids, start, n, crc = zip(*rows)
        counts = [pa.array(x, pa.int64()) for x in ([s + offset for s in start], n, crc)]
        return pa.RecordBatch.from_arrays([pa.array(ids), *counts], names=schema.names)

    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)
