"""Documents' token ids in files, in the order of doc_id, and read back from them.

The files are Parquet, so that they can lie in any store that Spark writes to
and a repeated task leaves no second copy. Each row is a block of whole
documents: which they are, how many ids each has, and the ids as
`token_coder.encode_block` packs them. A block can be read without the others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callwire.llm.token_coder import decode_block, encode_block
from callwire.llm.tokens import with_end_ids, word_tokenizer

END_OF_TEXT = 2
BLOCK_IDS = 1 << 20


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_OF_TEXT,
                      block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every document (doc_id, text), each followed by `end_id`, to a new folder.

    Parts follow each other in the order of doc_id, null first, and so do the blocks of a part
    and the documents of a block. A null or empty text has its `end_id` only. Rows that share a
    doc_id are documents of their own, side by side. A block closes at `block_ids` ids; a
    longer document fills one alone. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def block(part, number, start, held):
        ids, doc_ids, sizes = (np.concatenate([h[0] for h in held]), pa.concat_arrays([h[1] for h in held]),
                               np.concatenate([h[2] for h in held]))
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([start], pa.int64()),
            pa.array([len(ids)], pa.int64()), pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            pa.ListArray.from_arrays([0, len(sizes)], pa.array(sizes, pa.int64())), pa.array([encode_block(ids)], pa.binary())],
            ["part", "block", "start", "n_ids", "doc_ids", "sizes", "ids"])

    def pack(batches):
        tokenizer, part = word_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        number, start, held, size = 0, 0, [], 0
        for batch in batches:
            own = batch.column("doc_id")
            for low, ids, bounds in tokenizer.encode(batch.column("text")):
                ids, bounds = with_end_ids(ids, bounds, end_id)
                at = 0
                while at < len(bounds) - 1:
                    # Up to the document that fills the block, and at least one.
                    to = min(int(np.searchsorted(bounds, bounds[at] + block_ids - size)), len(bounds) - 1)
                    held.append((ids[bounds[at]:bounds[to]], own.slice(low + at, to - at), np.diff(bounds[at:to + 1])))
                    size += int(bounds[to] - bounds[at])
                    at = to
                    if size >= block_ids:
                        yield block(part, number, start, held)
                        number, start, held, size = number + 1, start + size, [], 0
        if held:
            yield block(part, number, start, held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, "part int, block int, start bigint, n_ids bigint, "
                             f"doc_ids array<{kind}>, sizes array<bigint>, ids binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, and its `ids`.

    `start` counts the ids of all documents before it; `ids` holds little-endian unsigned 32-bit
    numbers, and the checksum is theirs. A damaged block raises an error.
    """
    blocks = spark.read.parquet(folder)
    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = decode_block(batch.column("ids")[row].as_py()).astype("<u4")
                sizes = batch.column("sizes")[row].values.to_numpy()
                if sizes.sum() != len(ids):
                    raise ValueError("damaged block of token ids: the sizes of its documents differ")
                ends = np.cumsum(sizes)
                texts = [ids[a:b] for a, b in zip(ends - sizes, ends)]
                columns = [pa.array(np.full(len(sizes), batch.column("part")[row].as_py()), pa.int32()),
                           batch.column("doc_ids")[row].values,
                           pa.array(batch.column("start")[row].as_py() + ends - sizes, pa.int64()),
                           pa.array(sizes, pa.int64()), pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([t.tobytes() for t in texts], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    found = blocks.select("part", "start", "doc_ids", "sizes", "ids").mapInArrow(
        unpack, f"part int, doc_id {doc_id}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids)
    # One row for each task that wrote, so the table stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before")))
    return (found.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("_before"))
            .drop("part", "_before"))
