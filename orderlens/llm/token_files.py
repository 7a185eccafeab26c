"""Token ids of a corpus in a compact binary layout, and back.

Documents are encoded, each followed by an end id, and laid out in ascending
``doc_id`` order. The ids are cut into fixed-size blocks; a block is transposed
so that byte 0 of all its ids comes first, then byte 1, and so on (or bit by
bit), and each such plane is compressed with zstandard. High planes are almost
constant, so they nearly vanish.

The files are Parquet, which any cluster file system can hold. A row is one
segment: consecutive whole documents of one shard with about ``SEGMENT_IDS``
ids. Beside the compressed planes it stores the chunk index (where each block's
planes end) and the id and length of each document, so every segment can be
read alone and any part of a document located without decoding the rest.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path
from orderlens.sources.store import scratch_table

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
MEMO_WORDS = 1_000_000

FILE_SCHEMA = ("shard int, segment int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
               "plane_ends array<long>, planes binary")
FILE_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary())])

# A byte-level tokenizer first splits text where a word, a run of signs or a run
# of blanks begins, and no token crosses such a place. These are the Unicode
# blanks; a word followed by an ASCII sign is taken without it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = re.compile(
    rf" ?[^\W_]++(?=[!-/:-@\[-`{{-~{BLANK}]|\Z)| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


class WordEncoder:
    """Ids of whole texts as little-endian 32-bit integers, as the tokenizer gives them.

    Words repeat, so each is encoded once and remembered, up to ``MEMO_WORDS`` of
    them. That needs a byte-level tokenizer without a normalizer. Other
    tokenizers, and texts that hold one of the added tokens (such as an end
    mark), encode the text as a whole.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        settings = json.loads(model)
        split = settings["pre_tokenizer"] or {}
        self.by_words = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                         and not settings["normalizer"] and not settings["truncation"] and not settings["padding"])
        self.added = [token["content"] for token in settings["added_tokens"]]
        self.tokenizer, self.memo = Tokenizer.from_str(model), {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def encode(self, text: str) -> bytes:
        if not self.by_words or any(token in text for token in self.added):
            return self.encode_all([text])[0]
        parts = PARTS.findall(text)
        try:
            return b"".join(map(self.memo.__getitem__, parts))
        except KeyError:
            new = list(set(parts).difference(self.memo))
        fresh = dict(zip(new, self.encode_all(new)))
        if len(self.memo) < MEMO_WORDS:
            self.memo.update(fresh)
            return b"".join(map(self.memo.__getitem__, parts))
        return b"".join(fresh.get(part) or self.memo[part] for part in parts)


def pack_block(ids: np.ndarray, compressor, bits: bool = False) -> list[bytes]:
    """The compressed planes of one block: 4 byte planes, or 32 bit planes."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").reshape(4, -1, 8).transpose(0, 2, 1)
                             .reshape(32, -1), axis=1)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n_ids: int, decompressor) -> np.ndarray:
    """The ids of one block, from its planes."""
    rows = np.stack([np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes])
    if len(planes) == 32:
        flags = np.unpackbits(rows, axis=1)[:, :n_ids].reshape(4, 8, n_ids).transpose(0, 2, 1)
        rows = np.packbits(flags.reshape(4, -1), axis=1, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_token_files(docs: DataFrame, model: str, end_id: int = 0, bits: bool = False,
                      label: str = "token-files") -> DataFrame:
    """Encode ``docs`` and store the ids; returns the stored table of segments.

    ``model`` is the tokenizer's JSON text. Shards are ranges of ``doc_id``, in
    order (null first, repeated ids side by side, ordered by text). A null text
    counts as empty: its document holds the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        kept = shared.value  # lives as long as the Python worker, so one memo serves all its tasks
        encoder = kept.get("encoder") or kept.setdefault("encoder", WordEncoder(kept["model"]))
        compressor = zstandard.ZstdCompressor(level=3)
        shard, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        number, doc_ids, parts = 0, [], []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            planes = [p for i in range(0, len(ids), BLOCK_IDS) for p in pack_block(ids[i:i + BLOCK_IDS], compressor, bits)]
            row = {"shard": shard, "segment": number, "n_ids": len(ids), "doc_ids": doc_ids,
                   "doc_lengths": [len(p) // 4 for p in parts],
                   "plane_ends": np.cumsum([len(p) for p in planes]).tolist(), "planes": b"".join(planes)}
            return pa.RecordBatch.from_pylist([row], FILE_ARROW)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                parts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id.as_py())
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, doc_ids, parts, size = number + 1, [], [], 0
        if parts:
            yield segment()

    return scratch_table(ordered.mapInArrow(segments, FILE_SCHEMA), label)


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of stored token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                ends, n_ids = row["plane_ends"], row["n_ids"]
                planes = [row["planes"][a:b] for a, b in zip([0, *ends], ends)]
                width = len(planes) // -(-n_ids // BLOCK_IDS)
                ids = b"".join(
                    unpack_block(planes[k * width:(k + 1) * width], min(BLOCK_IDS, n_ids - k * BLOCK_IDS), decompressor).tobytes()
                    for k in range(len(planes) // width))
                lengths = np.array(row["doc_lengths"], np.int64)
                stops = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["offset"] + stops - lengths), pa.array(lengths),
                    pa.array([ids[4 * (b - n):4 * b] for b, n in zip(stops.tolist(), lengths.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    # One row per segment: the running total stays small however long the texts are.
    before = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    starts = (files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
              .join(shards, "shard").select("shard", "segment", (F.col("offset") + F.col("shard_start")).alias("offset")))
    placed = files.join(starts, ["shard", "segment"])
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_model(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads back each one's place, length and checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    stored = read_documents(write_token_files(docs, read_model(tokenizer)))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
