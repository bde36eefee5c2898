"""Write documents as flat files of token ids for training, and read them back.

A folder holds, for each partition, ``<name>.ids`` (the ids of its documents, one
after another, as little-endian unsigned 16- or 32-bit integers) and
``<name>.docs`` (64-bit integers: the n document ids, then n + 1 offsets into the
ids). Its ``manifest`` table lists the files in document order with the number of
ids before each, so a document's place in the whole corpus is its file's base
plus its offset. Both kinds of file can be memory-mapped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encode_with_end, id_dtype, text_slices, tokenizer_path
from marketlens.llm.storage import new_folder, open_store

NO_ID = -(1 << 63)
READ_IDS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text of ``docs`` into ``folder`` in ascending doc_id order; return the manifest.

    Each document is followed by ``end_id``, so an empty or NULL text is that id
    alone. Rows that share a doc_id lie side by side, ordered by text; NULL ids
    come first. Other columns are ignored; without rows there are no files.

    A task writes files under names of its own and reports them as its result.
    Only results of successful tasks reach the manifest, so a repeated or lost
    task leaves at most an unlisted file behind.
    """
    dtype = id_dtype(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        keys, sizes = [], []
        out = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}.ids")
            for some in text_slices(batch):
                ids, starts = encode_with_end(tokenizer, some.column("text"), end_id, dtype)
                sizes.append(np.diff(starts))
                out.write(ids.tobytes())
            keys.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        with store.open_output_stream(f"{root}/{name}.docs") as index:
            index.write(np.concatenate([*keys, offsets]).astype("<i8").tobytes())
        yield pa.record_batch([[part], [name], [len(offsets) - 1], [int(offsets[-1])]],
                              schema=pa.schema([("part", pa.int64()), ("name", pa.string()), ("docs", pa.int64()),
                                                ("ids", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    spark = docs.sparkSession
    ordered.mapInArrow(write, "part long, name string, docs long, ids long").write.parquet(f"{folder}/files")
    # One row per file: the running sum stays small however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    files.select("*", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"),
                 F.lit(dtype).alias("dtype")).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of each document in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            width, n = np.dtype(file["dtype"]).itemsize, file["docs"]
            with (store.open_input_file(f"{root}/{file['name']}.docs") as index,
                  store.open_input_file(f"{root}/{file['name']}.ids") as data):
                numbers = np.frombuffer(index.read_buffer(), "<i8")
                keys, offsets = numbers[:n], numbers[n:]
                at = 0
                while at < n:
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                    first = int(offsets[at])
                    ids = np.frombuffer(data.read_at(int(offsets[to] - first) * width, first * width), file["dtype"])
                    wide = ids.astype("<u4")
                    cuts = offsets[at:to + 1] - first
                    yield pa.record_batch([
                        pa.array(keys[at:to], mask=keys[at:to] == NO_ID), pa.array(offsets[at:to] + file["base"]),
                        pa.array(np.diff(cuts)), pa.array([wide[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], schema=schema)
                    at = to

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one's place, size and checksum from the files."""
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
