"""Token ids of a corpus as flat binary files that can be memory-mapped.

``write_token_files`` sorts documents by id into parts and writes for each

* ``.tokens``   ids as unsigned 16- or 32-bit little-endian integers,
* ``.offsets``  where each document starts in the part and where the last one
  ends, as 64-bit integers,
* ``.ids``      document ids as 64-bit integers.

A manifest table names the files of the tasks that succeeded, so files of
failed or repeated attempts are never read.  Prefix sums over the manifest give
each part's place in the corpus.

Null texts are empty documents (an end id alone); documents with a null id come
first; rows with equal ids are ordered by text; an empty table has no parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ..runtime import ensure_importable
from .tokens import library_encoder, strings

MANIFEST = "part long, name string, nulls long, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with the ``tokenizers`` file at
    ``tokenizer`` into ``folder``, a new folder that all executors can reach.
    ``id_bytes`` is 2 or 4; 2 holds vocabularies of up to 65,536 ids."""
    ensure_importable(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        ids: list[np.ndarray] = []
        ends, nulls = [0], 0
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                column = batch.column("doc_id")
                nulls += column.null_count
                ids.append(column.fill_null(0).to_numpy(zero_copy_only=False))
                for encoded in encoder.encode(strings(batch.column("text"))):
                    tokens = np.append(np.frombuffer(encoded, "<u4"), np.uint32(end_id))
                    out.write(tokens.astype(f"<u{id_bytes}").tobytes())
                    ends.append(ends[-1] + len(tokens))
        for suffix, values in (("offsets", np.array(ends)), ("ids", np.concatenate(ids) if ids else np.empty(0))):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        row = {"part": [part], "name": [name], "nulls": [nulls], "documents": [len(ends) - 1], "tokens": [ends[-1]]}
        yield pa.RecordBatch.from_pydict(row)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _values(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where the store is a mounted
    folder, else read."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return np.frombuffer(source.read_buffer(), kind)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (unsigned 32-bit integers)."""
    ensure_importable(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").where("documents > 0").orderBy("part").collect()
    starts = accumulate((row["tokens"] for row in manifest), initial=0)
    parts = [(row["name"], start, row["nulls"]) for row, start in zip(manifest, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for part in chain_rows(batches):
            file = f"{path}/{part['name']}"
            tokens, offsets = _values(store, f"{file}.tokens", f"<u{id_bytes}"), _values(store, f"{file}.offsets", "<i8")
            ids = _values(store, f"{file}.ids", "<i8")
            for first in range(0, len(ids), 500):
                last = min(first + 500, len(ids))
                bounds = offsets[first : last + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first:last], mask=np.arange(first, last) < part["nulls"]),
                        pa.array(bounds[:-1] + part["start"]),
                        pa.array(np.diff(bounds)),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.createDataFrame(parts, "name string, start long, nulls long").repartition(max(1, len(parts)))
    return files.mapInArrow(read, DOCUMENTS)


def chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
