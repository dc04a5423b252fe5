"""Store a tokenized corpus as grammar-compressed shards with random access.

Each published version contains two Parquet tables. ``shards`` has one row per shard, holding its document ids, their
token counts and the Re-Pair grammar of their token ids. ``index`` stores each shard's token offsets in the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.batches import iter_chunks, split_bytes, sizes_to_offsets
from shelfwise.llm.joins import broadcast_if_small
from shelfwise.llm.re_pair import TOKEN_ID, Grammar, compress
from shelfwise.llm.tokenizing import Encoder
from shelfwise.operators.ranking import with_running_total
from shelfwise.sources.storage import VersionedFolder

SHARD_TEXT_BYTES = 4 << 20

_SHARD = pa.schema(
    [("shard_no", pa.int64()), ("n_tokens", pa.int64())]
    + [
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("symbol_bytes", pa.int32()),
    ]
    + [(name, pa.binary()) for name in ("terminals", "rules", "lengths", "sequence")]
)
_INDEX_SCHEMA = "shard_no bigint, shard_start bigint, shard_end bigint"
# Rows are megabytes in size. Small row groups limit reader memory and allow row group pruning by shard.
_WRITER_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    for shard_no, chunk in enumerate(
        iter_chunks(batches, shard_text_bytes), TaskContext.get().partitionId() << 32
    ):
        token_ids, offsets = worker_state["encoder"].encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_metadata = {
            "doc_ids": chunk["doc_id"].to_pylist(),
            "doc_tokens": np.diff(offsets) + 1,
        }
        shard = (
            {"shard_no": shard_no, "n_tokens": len(token_ids)}
            | doc_metadata
            | compress(token_ids).to_record()
        )
        yield pa.RecordBatch.from_pylist([shard], _SHARD)


def _decode_documents(shard: dict[str, Any]) -> dict[str, Any]:
    offsets = sizes_to_offsets(np.array(shard["doc_tokens"], np.int64))
    token_ids = Grammar.from_record(shard).expand(0, offsets[-1])
    return {
        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
        "start": shard["shard_start"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "token_ids": split_bytes(token_ids, offsets * TOKEN_ID.itemsize).cast(
            pa.binary()
        ),
    }


def _decode_token_range(shard: dict[str, Any], start: int, end: int) -> dict[str, Any]:
    shard_start = shard["shard_start"]
    token_ids = Grammar.from_record(shard).expand(
        max(start - shard_start, 0), min(end - shard_start, shard["n_tokens"])
    )
    return {"start": [max(start, shard_start)], "token_ids": [token_ids.tobytes()]}


def _decode(
    shards: DataFrame,
    decode_shard: Callable[[dict[str, Any]], dict[str, Any]],
    schema: str,
) -> DataFrame:
    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.record_batch(
                    decode_shard(batch.slice(row_idx, 1).to_pylist()[0])
                )

    return shards.mapInArrow(decode_batches, schema)


class TokenShards:
    """Reader for the latest corpus version published in a folder. ``token_ids`` columns hold little-endian uint32s."""

    def __init__(self, spark: SparkSession, folder: str):
        version = VersionedFolder(spark, folder).latest()
        self.shards = spark.read.schema(from_arrow_schema(_SHARD)).parquet(
            version.path("shards")
        )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(version.path("index"))

    def documents(self) -> DataFrame:
        """Return doc_id, start (token offset in the corpus), n_tokens and token_ids for each document.

        Both n_tokens and token_ids include the end-of-document token.
        """
        joined_df = self.shards.join(broadcast_if_small(self.index), "shard_no")
        return _decode(
            joined_df,
            _decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the token ids in ``[start, end)`` as one (start, token_ids) row per overlapping shard."""
        overlapping = self.index.where(
            F.greatest("shard_start", F.lit(start)) < F.least("shard_end", F.lit(end))
        )
        min_shard, max_shard = overlapping.agg(
            F.min("shard_no"), F.max("shard_no")
        ).first()
        joined_df = self.shards.where(
            F.col("shard_no").between(min_shard, max_shard)
        ).join(broadcast_if_small(overlapping), "shard_no")
        return _decode(
            joined_df,
            partial(_decode_token_range, start=start, end=end),
            "start bigint, token_ids binary",
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenShards:
    """Tokenize each text, append ``end_id``, and publish the token ids in ascending ``doc_id`` order.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format and is broadcast to the executors. Texts are
    shuffled once, by range partitioning. Documents never span shards, and each task holds one shard at a time.

    Null or empty text is encoded as just ``end_id``, and a long text produces a larger shard. Duplicate rows are all
    written. Null ids sort first, and ties are ordered by text. Other columns are ignored. Empty input produces a
    corpus with no shards.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    build_shards = partial(
        _build_shards,
        tokenizer=tokenizer,
        end_id=end_id,
        shard_text_bytes=shard_text_bytes,
    )
    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange("doc_id")
    shards = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_shards, from_arrow_schema(_SHARD)
    )
    with VersionedFolder(spark, folder).publish() as version:
        shards.write.options(**_WRITER_OPTIONS).parquet(version.path("shards"))
        shard_sizes = spark.read.schema("shard_no bigint, n_tokens bigint").parquet(
            version.path("shards")
        )
        offsets = with_running_total(
            shard_sizes, "n_tokens", F.col("shard_no"), "shard_end"
        )
        index = offsets.select(
            "shard_no",
            (F.col("shard_end") - F.col("n_tokens")).alias("shard_start"),
            "shard_end",
        )
        index.write.parquet(version.path("index"))
        version.notes.update(tokenizer=Path(tokenizer_path).name, end_id=end_id)
    tokenizer.unpersist()
    return TokenShards(spark, folder)
