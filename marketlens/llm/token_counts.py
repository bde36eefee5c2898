"""Count the tokens of every document, to budget training runs and find texts over a context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.encoding import text_encoder, text_slices, tokenizer_path

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of ``docs``, by the vocabulary file ``tokenizer``.

    Whole texts are encoded in batches of even size without begin, end or padding
    tokens; only lengths leave the Python workers. A NULL text counts as empty, an
    empty text has no tokens, repeated rows are counted each, and columns other
    than doc_id and text are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some for whole in batches for some in text_slices(whole)):
            text = batch.column("text")
            _, starts = text_encoder(tokenizer)(text)
            yield pa.record_batch([
                batch.column("doc_id"), pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), pa.array(np.diff(starts)),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
