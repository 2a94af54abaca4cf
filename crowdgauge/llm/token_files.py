"""Write a corpus as range-coded token ids ordered by document id, and read it back.

A token store is a directory with two Parquet tables. Spark writes and commits both, so the store
works on any file system and tolerates executor loss:

- `groups` has one row per group of consecutive documents: their ids and lengths, the `shard`, the
  `offset` of their first token in that shard, and their tokens as `blocks` (see `range_coder`).
  A group has one block, unless a single document is longer than a block.
- `shards` has the global offset `shard_start` of each shard's first token. It is written last, so
  a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.errors import SettingsError
from crowdgauge.llm.arrays import split_by_size, counts_to_offsets, split_text_batches
from crowdgauge.llm.copies import text_or_empty
from crowdgauge.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_checksum,
)
from crowdgauge.llm.tokenizing import BatchEncoder
from crowdgauge.llm.workspace import working_space

_TEXT_BATCH_BYTES = 8 << 20

# Blocks are already compressed and megabytes in size, so limit each row group to a few of them.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse the broadcast value across a job's tasks, preserving the encoder's word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = BatchEncoder(
            worker_state["definition"], worker_state["by_word"]
        )
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        ids, counts = worker_state["encoder"].encode(batch["text"])
        terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
        tokens = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts + 1), terminated_ids
        )
        yield pa.record_batch({"id": batch["id"], "tokens": tokens})


def _batch_by_block_size(
    documents: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents so that each batch holds as many as fit in one block."""
    pending = []
    for batch in documents:
        batch = pa.concat_batches([*pending, batch])
        *full_chunks, last_chunk = split_by_size(
            batch["tokens"].value_lengths().to_numpy(), block_ids
        )
        yield from (batch[chunk] for chunk in full_chunks)
        pending = [batch[last_chunk]]
    yield from pending


def _encode_shard(
    tokenizer: Broadcast, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for group in _batch_by_block_size(_tokenize(tokenizer, end_id, batches), block_ids):
        ids = group["tokens"].flatten().to_numpy()
        blocks = [
            encode_block(ids[i : i + block_ids]) for i in range(0, len(ids), block_ids)
        ]
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(group)], group["id"]),
                "lengths": [group["tokens"].value_lengths().to_numpy()],
                "blocks": [blocks],
            }
        )
        offset += len(ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id`, and write a new token store at `path`.

    `tokenizer_file` is a `tokenizers` JSON file and is read only on the driver. Set `by_word` if
    the tokenizer supports per-word encoding (see `BatchEncoder`). Each shuffle partition becomes
    one shard, and a block holds up to `block_ids` tokens.

    A null or empty text is encoded as `end_id` alone, and a long text spans as many blocks as it
    needs. Every row is written: rows with duplicate ids are ordered by text hash, and null ids
    sort last. Other columns are ignored; empty input produces an empty store.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise SettingsError(f"block_ids must be between 1 and {MAX_BLOCK_IDS}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not BatchEncoder(definition, by_word).can_go_by_word():
        raise SettingsError(
            f"{tokenizer_file} minds white space or case, so it cannot go by word"
        )
    spark = docs.sparkSession
    rows = docs.select(
        id_col, text_or_empty(text_col), F.xxhash64(text_or_empty(text_col))
    )
    # Use the input partition id as the last sort key so that heavily duplicated rows still split
    # across shards.
    rows = rows.toDF("id", "text", "text_hash").withColumn(
        "origin", F.spark_partition_id()
    )
    sort_keys = F.asc_nulls_last("id"), "text_hash", "origin"
    shards = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "text")
    )
    schema = (
        f"shard long, offset long, n_tokens long, doc_ids array<{dict(shards.dtypes)['id']}>, "
        "lengths array<long>, blocks array<binary>"
    )
    tokenizer = spark.sparkContext.broadcast(
        {"definition": definition, "by_word": by_word}
    )
    with working_space(spark):
        groups = shards.mapInArrow(
            partial(_encode_shard, tokenizer, end_id, block_ids), schema
        )
        groups.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/groups")
    tokenizer.destroy()
    written_groups = spark.read.parquet(f"{path}/groups")
    shard_sizes = written_groups.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_start_expr = "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
    shard_sizes.selectExpr("shard", shard_start_expr, "n_tokens").write.parquet(
        f"{path}/shards"
    )


def _decode_groups(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = np.concatenate([decode_block(block) for block in blocks.as_py()])
            offsets = counts_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the blocks of a group do not hold the tokens of its documents"
                )
            documents = {
                "id": doc_ids.values,
                "start": group_start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": [
                    ids_checksum(ids[start:end]) for start, end in pairwise(offsets)
                ],
            }
            if with_ids:
                documents["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids
                )
            yield pa.record_batch(documents)


def read_tokens(
    spark: SparkSession, path: str, with_ids: bool = True, id_col: str = "doc_id"
) -> DataFrame:
    """Read and decode a token store. A corrupt block fails the job.

    Returns one row per document with its id, global token offset `start`, `n_tokens`, the checksum
    `ids_crc32` (see `ids_checksum`) and, if `with_ids` is set, the token `ids`.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    # Safe to broadcast: `shards` has one row per shuffle partition of the job that wrote the store.
    groups = spark.read.parquet(f"{path}/groups").join(F.broadcast(shards), "shard")
    groups = groups.selectExpr(
        "shard_start + offset AS start", "doc_ids", "lengths", "blocks"
    )
    id_type = groups.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long"
    documents = groups.mapInArrow(
        partial(_decode_groups, with_ids),
        f"{schema}, ids array<int>" if with_ids else schema,
    )
    return documents.withColumnRenamed("id", id_col)
