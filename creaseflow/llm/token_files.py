"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, closed with an end id and laid
end to end.  Each task writes its stretch as one Arrow file: record batches of
``BATCH_SEQUENCES`` rows with two fixed-size lists of ``length`` values, ``ids``
(unsigned 16-bit) and ``mask`` (false on the padding after the last document).
As all lists are equally long, a position in the stretch names its batch and
place, and a memory-mapped file gives any sequence without copying or parsing.

Files carry unique names and count only if the index that Spark returns names
them, so a repeated task leaves no half-written data behind in the result.

Defined results: a null text is an empty document (its end id alone); null ids
come first; rows that repeat an id follow one another.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseflow.llm.common import cut, hinted
from creaseflow.llm.tokens import END_ID, encoder, tokenizer_path

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256


def _schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


class TokenWriter:
    """Collects ids and writes them as full batches; ``close`` pads the last sequence."""

    def __init__(self, path: str, length: int) -> None:
        files, name = fs.FileSystem.from_uri(path)
        self.length, self.written, self.waiting, self.size = length, 0, [], 0
        self.sink = files.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, _schema(length))

    def add(self, ids: bytes) -> int:
        """Append ids (unsigned 16-bit, little-endian) and return their position."""
        at = self.written + self.size
        self.waiting.append(ids)
        self.size += len(ids) // 2
        if self.size >= BATCH_SEQUENCES * self.length:
            self._flush(BATCH_SEQUENCES * self.length)
        return at

    def _flush(self, step: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u2")
        whole = len(ids) // step * step
        for i in range(0, whole, step):
            self._write(ids[i : i + step], step)
        self.waiting, self.size = [ids[whole:].tobytes()], len(ids) - whole
        self.written += whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.record_batch(lists, schema=_schema(self.length)))

    def close(self) -> None:
        if self.size:
            ids = np.frombuffer(b"".join(self.waiting), dtype="<u2")
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class TokenReader:
    """Random access to one file by position; local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        files, name = fs.FileSystem.from_uri(path)
        local = isinstance(files, fs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else files.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.step = BATCH_SEQUENCES * self.file.schema.field("ids").type.list_size
        self.number, self.values = -1, None

    def _batch(self, number: int) -> np.ndarray:
        if number != self.number:
            self.values = self.file.get_batch(number).column("ids").flatten().to_numpy(zero_copy_only=True)
            self.number = number
        return self.values

    def ids(self, at: int, size: int) -> np.ndarray:
        """``size`` ids from position ``at`` on."""
        parts = []
        while size:
            number, first = divmod(at, self.step)
            parts.append(self._batch(number)[first : first + size])
            at, size = at + len(parts[-1]), size - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, folder: str, length: int = SEQUENCE_LENGTH, tokenizer: str | None = None
) -> DataFrame:
    """Write all documents to ``folder`` and return the index of the files.

    The index has a row per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``file`` and ``at``, its position in that file.
    ``folder`` is a URI or an absolute path that all executors reach.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer, name = encoder(path).encode, None, f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        end = np.array([END_ID], dtype="<u2").tobytes()
        for batch in batches:
            writer = writer or TokenWriter(name, length)
            ids = [x + end for x in encode(batch["text"].tolist())]
            at = np.array([writer.add(x) for x in ids], dtype=np.int64)
            sizes = np.array([len(x) // 2 for x in ids], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": sizes, "file": name, "at": at})
        if writer:
            writer.close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    written = ordered.mapInPandas(run, "doc_id long, n_tokens long, file string, at long")
    index = cut(written.withColumn("task", F.shiftright(F.monotonically_increasing_id(), 33)))
    files = index.groupBy("task").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    before = cut(files.select("task", (F.sum("ids").over(Window.orderBy("task")) - F.col("ids")).alias("before")))
    return index.join(hinted(before, before.count()), "task").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "file", "at"
    )


def checksums(index: DataFrame) -> DataFrame:
    """Every document read back from the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, at, size in zip(batch["file"], batch["at"].tolist(), batch["n_tokens"].tolist(), strict=True):
                if file != name:
                    name, reader = file, TokenReader(file)
                sums.append(zlib.crc32(reader.ids(at, size).astype("<u4").tobytes()))
            yield batch[["doc_id", "start", "n_tokens"]].assign(ids_crc32=np.array(sums, dtype=np.int64))

    by_file = index.repartition("file").sortWithinPartitions("file", "at")
    return by_file.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
