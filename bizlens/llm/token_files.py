"""Token ids in Arrow files of equal-length sequences that can be read at random without copying.

A file holds one part of the corpus. Its record batches have the columns ``ids`` and ``mask``, both
fixed-size lists, so sequence i lies at a fixed place and a memory-mapped file serves it as it is.
The documents of a part follow each other without gaps; only the last sequence is filled up, and
its mask tells how far it counts. An index file beside it lists the part's documents in order.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import store
from bizlens.llm.subword import encoder

#: Sequences in each record batch but the last.
BATCH = 256
#: Bytes of text encoded at a time, or one text if it is longer.
ENCODED = 32 << 20
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class TokenFileWriter:
    def __init__(self, system: fs.FileSystem, path: str, length: int, dtype: np.dtype):
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.length, self.dtype, self.held, self.size = length, dtype, [], 0
        self.files = [system.open_output_stream(path), system.open_output_stream(f"{path}.index")]
        self.out = pa.ipc.new_file(self.files[0], self.schema)
        self.index = pa.ipc.new_file(self.files[1], INDEX)

    def add(self, doc_ids: pa.Array, tokens: list[bytes]) -> None:
        sizes = np.array([len(t) // self.dtype.itemsize for t in tokens], np.int64)
        self.index.write_batch(pa.record_batch([doc_ids, pa.array(sizes)], schema=INDEX))
        for t in tokens:
            self.held.append(t)
            self.size += len(t)
            if self.size >= BATCH * self.length * self.dtype.itemsize:
                self._write(False)

    def _write(self, last: bool) -> None:
        flat = np.frombuffer(b"".join(self.held), self.dtype)
        step = BATCH * self.length
        whole = len(flat) // step * step
        for at in range(0, len(flat) if last else whole, step):
            piece = flat[at:at + step]
            rows = -(-len(piece) // self.length)
            ids = np.zeros(rows * self.length, self.dtype)
            ids[:len(piece)] = piece
            mask = np.arange(len(ids)) < len(piece)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
            self.out.write_batch(pa.record_batch(columns, schema=self.schema))
        rest = flat[whole:].tobytes()
        self.held, self.size = [rest], len(rest)

    def close(self) -> None:
        self._write(True)
        for x in (self.out, self.index, *self.files):
            x.close()


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file as Spark names it (``s3a://`` is S3 too)."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class TokenFile:
    """Random access to the sequences and the running token stream of one file."""

    def __init__(self, uri: str):
        system, path = _located(uri)
        local = isinstance(system, fs.LocalFileSystem)
        opened = [pa.memory_map(p) if local else system.open_input_file(p) for p in (path, f"{path}.index")]
        self.reader = pa.ipc.open_file(opened[0])
        self.documents = pa.ipc.open_file(opened[1]).read_all()
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``."""
        batch = self.reader.get_batch(i // BATCH)
        at = i % BATCH * self.length
        return batch["ids"].flatten().to_numpy()[at:at + self.length], batch["mask"][i % BATCH].values

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the file's token stream."""
        step, parts = BATCH * self.length, []
        for b in range(start // step, -(-(start + n) // step)):
            flat = self.reader.get_batch(b)["ids"].flatten().to_numpy()
            parts.append(flat[max(0, start - b * step):start + n - b * step])
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint16), *parts])


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of at most ``ENCODED`` bytes of text, or a single longer one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        beyond = max(at + 1, int(np.searchsorted(ends, before + ENCODED, "right")))
        yield batch.slice(at, beyond - at)
        at = beyond


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order under ``folder``.

    ``end_id`` follows each document; a NULL text is just that id. A NULL ``doc_id`` comes first,
    and equal ids are ordered by text. Returns the stored list of files: ``part``, ``file``,
    ``n_tokens`` and ``start``, the number of ids in all files before it. A task that runs twice
    writes two files, of which the list names the one that counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, out = TaskContext.get().partitionId(), 0, None
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            if out is None:
                system, path = _located(uri)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = TokenFileWriter(system, path, sequence_length, encode.dtype)
            for piece in _pieces(batch):
                tokens = [t + end for t in encode.encode(piece["text"])]
                out.add(piece["doc_id"], tokens)
                total += sum(map(len, tokens)) // encode.dtype.itemsize
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [uri], "n_tokens": [total]})

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    written = store(
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "part bigint, file string, n_tokens bigint"),
        "token-files",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                held = TokenFile(uri)
                sizes = held.documents["n_tokens"].to_numpy()
                places = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(held.tokens(a, n).astype("<u4")) for a, n in zip(places.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [held.documents["doc_id"].combine_chunks(), pa.array(places + start), pa.array(sizes),
                     pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("file", "start").repartition(max(1, files.count()))  # a task for each file
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
