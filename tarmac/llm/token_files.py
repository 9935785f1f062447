"""Token ids in flat binary files with document offsets.

A token file set is a folder of parts in document order. Part ``k`` has

* ``k.ids``: the token ids of its documents one after another, as unsigned
  little-endian integers of 16 or 32 bits,
* ``k.offsets``: one more 64-bit integer than documents, the position in
  ``k.ids`` where each document starts, in ids, and the end,
* ``k.docs``: the 64-bit document ids.

A small manifest table lists the parts with their numbers of documents and ids;
running sums over it give each part's first position in the whole corpus, so
that readers map parts into memory independently.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tokens import encoder, text_slices

NO_ID = -(2**63)  # stands for a NULL document id
MANIFEST = "part int, file string, width int, n_docs long, n_ids long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL texts
    count as empty and still get the end id; NULL ids come first; rows with one
    id are ordered by text. ``folder`` must be reachable from every executor.
    Returns the manifest, read from the folder. A part is written under a name
    of its own for each attempt and listed by the attempt that succeeds, so a
    lost or repeated task leaves no trace in the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        enc = encoder(tokenizer)
        end = np.array([end_id], enc.dtype).tobytes()
        lengths, ids = [], []
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for rows in text_slices(batch, "text", 400_000):  # words just split are still in the processor's cache
                    texts = [t or "" for t in rows.column("text").to_pylist()]
                    for data in enc.encode(texts):
                        out.write(data + end)
                        lengths.append(len(data) // enc.dtype.itemsize + 1)
                    ids.append(rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        docs_written = np.concatenate(ids).astype("<i8") if ids else np.zeros(0, "<i8")
        for suffix, values in (("offsets", offsets), ("docs", docs_written)):
            with files.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        if lengths:
            row = {"part": part, "file": name, "width": enc.dtype.itemsize, "n_docs": len(lengths), "n_ids": int(offsets[-1])}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .drop("tie")
    )
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all earlier documents; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers. Parts are mapped
    into memory where the file system allows it and read document by document.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per part: the running sum needs no more room than the manifest itself.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            path = os.path.join(root, part["file"])
            if isinstance(files, fs.LocalFileSystem):
                ids = np.memmap(f"{path}.ids", f"<u{part['width']}", "r", shape=(part["n_ids"],))
            else:
                ids = np.frombuffer(files.open_input_file(f"{path}.ids").read(), f"<u{part['width']}")
            offsets = np.frombuffer(files.open_input_file(f"{path}.offsets").read(), "<i8")
            docs = np.frombuffer(files.open_input_file(f"{path}.docs").read(), "<i8")
            first = 0
            while first < len(docs):  # about 2 million ids at a time
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 2_000_000, "right")) - 1)
                cuts = offsets[first : last + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs[first:last], mask=docs[first:last] == NO_ID),
                        pa.array(cuts[:-1] + part["base"]),
                        pa.array(np.diff(cuts)),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    ],
                    schema=schema,
                )
                first = last

    spread = bases.repartition(max(1, manifest.count()), "part")  # a task for each part, though its row is small
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
