"""Pack documents into training sequences of bounded length with little padding.

A document's ids are cut into full sequences and one shorter rest. The rests are
packed by their length histogram alone: lengths are placed longest first, each
into the emptiest packing patterns it fits, so the planning costs the same for
a thousand documents and for a trillion. Patterns are joined back to the pieces
by each piece's rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.encoding import encode_with_end, id_dtype, text_slices, tokenizer_path
from marketlens.llm.storage import materialize
from marketlens.llm.workers import lean
from marketlens.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 1024


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths, count) that use each length of ``histogram`` exactly as often as it occurs.

    Longest lengths go first. A length joins the patterns with the most room
    left, and opens new ones when none has room for it.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left > 0:
            free = max((r for r, patterns in room.items() if patterns), default=0)
            if free < length:
                # As many as fit together share a new pattern; the last one may be shorter.
                per = capacity // length
                if left >= per:
                    room[capacity - per * length].append(((length,) * per, left // per))
                if left % per:
                    room[capacity - left % per * length].append(((length,) * (left % per), 1))
                break
            pattern, count = room[free].pop()
            used = min(count, left)
            if count > used:
                room[free].append((pattern, count - used))
            room[free - length].append(((*pattern, length), used))
            left -= used
    return [x for _, patterns in sorted(room.items()) for x in patterns]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every slot of every pattern."""
    slots, used, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return slots


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode documents and cut their ids into pieces of at most ``capacity``, numbered per task and length."""
    dtype = id_dtype(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("part", pa.int64()),
                        ("nth", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in (some for whole in batches for some in text_slices(whole)):
            ids, places = encode_with_end(tokenizer, batch.column("text"), end_id, dtype)
            wide, rows = ids.astype("<u4"), []
            for key, first, end in zip(batch.column("doc_id").to_pylist(), places.tolist(), places[1:].tolist()):
                for start in range(first, end, capacity):
                    length = min(capacity, end - start)
                    rows.append((key, start - first, length, zlib.crc32(wide[start:start + length]), end - first, part, seen[length],
                                 ids[start:start + length].tobytes()))
                    seen[length] += 1
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lean(cut, encodes=True), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Place every token of ``docs`` in training sequences of at most ``capacity`` ids.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (over little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset (in the sequence) and ids (packed little-endian unsigned
    integers, 16-bit where the vocabulary allows). Each document ends in
    ``end_id``, so an empty or NULL text is one piece of one id. Repeated rows are
    packed each, NULL doc_ids are kept, other columns are ignored, and no rows
    give no sequences.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per length, so the histogram has at most `capacity` rows.
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        pattern_slots(plan_patterns(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("nth")
    return (pieces.join(broadcast_if_small(bases, rows=counts.count()), ["length", "part"])
            .join(F.broadcast(slots), "length")  # bounded by the capacity, not by the documents
            .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset", "ids"))


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and report where each piece lies, with its checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).drop("ids")
