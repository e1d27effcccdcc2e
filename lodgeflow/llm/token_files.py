"""Flat token files, and token counts found by scanning them for separators.

A file is nothing but 16-bit token ids, little-endian, with an end-of-document
id after each document; there is no index. Each document starts with a few
tokens that hold its id. To count tokens, files are cut into blocks, each block
is searched for separators at once, and a prefix scan over the blocks of a file
joins the documents that cross block borders.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.pieces import shared_codec
from lodgeflow.llm.text import text_blocks
from lodgeflow.session import work_dir

#: The end-of-document id; both of its bytes are ASCII, so Spark's text writer can put it after each row.
SEPARATOR = 2
#: Tokens that hold a document's id, 15 bits each, moved up so that none equals the separator.
HEADER, _DIGIT = 5, 15
BLOCK_TOKENS = 1 << 19
#: Blocks of about a megabyte of text that go into one file, so that a task can hold any file in memory.
FILE_BLOCKS = 32


def id_header(doc_id: int) -> np.ndarray:
    return np.array([((doc_id & (1 << 64) - 1) >> _DIGIT * k & (1 << _DIGIT) - 1) + 3 for k in range(HEADER)], "<u2")


def header_id(tokens: np.ndarray) -> int:
    value = sum((int(t) - 3) << _DIGIT * k for k, t in enumerate(tokens)) & (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def write_token_files(docs: DataFrame, model: bytes, path: str, file_blocks: int = FILE_BLOCKS) -> None:
    """Encode every text whole and write flat token files, compressed as files.

    A task starts a new file after `file_blocks` blocks of texts, however many it encodes. Null texts and empty ones become documents without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    separator = SEPARATOR.to_bytes(2, "little")

    def pack(batches):
        codec = shared_codec(shared.value)
        for block in text_blocks(batches):
            rows = [id_header(i).tobytes() + ids.astype("<u2").tobytes() for i, ids in
                    zip(block.column("doc_id").to_pylist(), codec.encode_all(block.column("text").to_pylist()))]
            yield pa.RecordBatch.from_arrays([pa.array([separator.join(rows)], pa.binary())], ["value"])
        codec.forget()

    (docs.select("doc_id", "text").mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", file_blocks).text(path, compression="gzip", lineSep=separator.decode()))


def read_blocks(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of all token files under `path`: `file`, `start` (in tokens), `last` and `data`.

    `data` also holds the few tokens after the block, in case a document's id
    crosses its end. A file is read whole by one task.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("content"))
             .withColumn("tokens", (F.octet_length("content") / 2).cast("int")))
    starts = F.sequence(F.lit(0), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(block_tokens))
    return files.select("file", "tokens", "content", F.explode(starts).alias("start")).select(
        "file", F.col("start").cast("long").alias("start"), (F.col("start") + block_tokens >= F.col("tokens")).alias("last"),
        F.substring(F.col("content"), F.col("start") * 2 + 1, F.lit(2 * (block_tokens + HEADER))).alias("data"))


def scan_block(data: bytes, start: int, last: bool, block_tokens: int):
    """Separators of one block: the first one's place, the documents between them, and the one left open."""
    tokens = np.frombuffer(data, "<u2")
    own = tokens if last else tokens[:block_tokens]
    ends = np.flatnonzero(own == SEPARATOR)
    if last and len(own) and own[-1] != SEPARATOR:
        ends = np.append(ends, len(own))  # the end of a file ends its last document
    begins = np.concatenate([[0] if start == 0 else [], ends + 1]).astype(np.int64)
    begins = begins[begins + HEADER <= len(tokens)]
    ids = [header_id(tokens[b:b + HEADER]) for b in begins]
    first = None if start == 0 or not len(ends) else int(start + ends[0])
    inner = ends if start == 0 else ends[1:]
    closed = [{"doc_id": i, "n_tokens": int(e - b - HEADER)} for i, b, e in zip(ids, begins, inner)]
    left = {"doc_id": ids[-1], "start": int(start + begins[-1])} if len(begins) > len(inner) else None
    return first, closed, left


def count_tokens(blocks: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """`file`, `doc_id` and `n_tokens` of every document in the blocks, separators and id tokens not counted."""
    schema = ("file string, start long, first_end long, closed array<struct<doc_id:long,n_tokens:long>>, "
              "left_open struct<doc_id:long,start:long>")

    def scan(batches):
        for batch in batches:
            found = [scan_block(d, s, e, block_tokens) for d, s, e in
                     zip(*(batch.column(c).to_pylist() for c in ("data", "start", "last")))]
            first, closed, left = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("file"), batch.column("start"), pa.array(first, pa.int64()),
                pa.array(closed, pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))),
                pa.array(left, pa.struct([("doc_id", pa.int64()), ("start", pa.int64())])),
            ], ["file", "start", "first_end", "closed", "left_open"])

    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (blocks.mapInArrow(scan, schema)
                .withColumn("open", F.last("left_open", ignorenulls=True).over(earlier))
                .withColumn("crossing", F.when(F.col("first_end").isNotNull() & F.col("open").isNotNull(), F.array(F.struct(
                    F.col("open.doc_id").alias("doc_id"),
                    (F.col("first_end") - F.col("open.start") - HEADER).alias("n_tokens"))))))
    found = F.concat("closed", F.coalesce("crossing", F.array().cast("array<struct<doc_id:bigint,n_tokens:bigint>>")))
    return stitched.select("file", F.inline(found))


def document_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Write all documents to token files in the shared work folder, and count each one's tokens from the files."""
    path = f"{work_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, model, path)
    return count_tokens(read_blocks(docs.sparkSession, path)).select("doc_id", "n_tokens")
