"""Write and read a corpus as compressed token ids.

Documents are tokenised, range-partitioned, sorted by id and split into blocks of whole documents. Each block is
self-describing and encoded by `range_coder` with a fresh model, so any task can validate and decode it independently.
All numbers are little-endian:

    header     "TKR1", vocabulary size, document count, null doc_id count, CRC-32 of the raw token ids (32 bits each)
    documents  the doc_ids (signed), then each document's token count (64 bits each)
    payload    the encoded token ids
    trailer    CRC-32 of everything before it

Blocks are stored in the `block` column of uncompressed Parquet files, along with their doc_id range. Spark can
therefore commit the files atomically on any store, split them across tasks and skip blocks when filtering by doc_id.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx
from pyspark.sql.pandas.types import from_arrow_schema

from tenurekit.functions.common import constant_array
from tenurekit.llm import range_coder
from tenurekit.llm.arrays import SLICE_BYTES, slice_batches, run_bounds
from tenurekit.llm.byte_bpe import TextEncoder, load_encoder
from tenurekit.operators.joins import lookup_join
from tenurekit.runtime import ship_package, stage

Batches = Iterable[pa.RecordBatch]

# Repeated words are encoded only once within this many bytes of text.
SPAN_BYTES = 20 << 20

MAGIC = b"TKR1"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")

_MIN_INT64 = -(1 << 63)
_TOKENISED_SCHEMA = "part int, doc_id bigint, tie bigint, ids binary"

# `part` is a doc_id range partition written by one task. `ids_before` is the block's token offset within it.
_BLOCK_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("part", "ids_before", "n_ids", "first_doc_id", "last_doc_id")
    }
    | {"block": pa.binary()}
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


@dataclass(frozen=True)
class TokenFormat:
    """Token file settings: the `tokenizers` file, the `end_id` appended to each document and the target block size."""

    tokenizer_file: str
    end_id: int
    block_ids: int = 1 << 21


@dataclass(frozen=True)
class Block:
    """A block of consecutive documents: their doc_ids (nulls first), token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def pack(self, vocabulary: int) -> bytes:
        """Serialize the block to its storage format."""
        header = _HEADER.pack(
            MAGIC,
            vocabulary,
            len(self.doc_ids),
            self.doc_ids.null_count,
            zlib.crc32(self.ids),
        )
        doc_index = np.array([self.doc_ids.fill_null(0), self.lengths], "<i8").tobytes()
        body = header + doc_index + range_coder.encode(self.ids, vocabulary)
        return body + _TRAILER.pack(zlib.crc32(body))

    @classmethod
    def unpack(cls, block_bytes: bytes) -> Block:
        """Deserialize a block, verifying the checksum of the bytes before decoding and of the token ids after."""
        body = memoryview(block_bytes)[: -_TRAILER.size]
        if not block_bytes.startswith(MAGIC) or block_bytes[
            -_TRAILER.size :
        ] != _TRAILER.pack(zlib.crc32(body)):
            raise CorruptBlockError("A block of token ids does not match its checksum.")
        _, vocabulary, n_docs, n_null_ids, checksum = _HEADER.unpack_from(body)
        doc_index = np.frombuffer(body, "<i8", 2 * n_docs, _HEADER.size)
        doc_ids, lengths = doc_index.reshape(2, n_docs).copy()
        ids = range_coder.decode(
            body[_HEADER.size + doc_index.nbytes :], int(lengths.sum()), vocabulary
        )
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError(
                "A block of token ids does not decode to the ids that were written."
            )
        return cls(pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids), lengths, ids)


def write_token_files(docs: DataFrame, token_format: TokenFormat, path: str) -> None:
    """Tokenise each row's `text` and write the ids to a new directory, sorted by `doc_id`. Other columns are not read.

    Null or empty text yields only the end id, and documents are never split across blocks. Null doc_ids sort first.
    Rows with duplicate doc_ids are all written, ordered by the checksum of their tokens. Empty input writes no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(token_format.tokenizer_file).read_text(encoding="utf-8")
    )
    vocabulary = max(
        load_encoder(tokenizer_json.value).vocabulary, token_format.end_id + 1
    )
    end_token = np.array([token_format.end_id], np.min_scalar_type(vocabulary - 1))
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    bounds = _compute_partition_bounds(
        texts, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    (
        texts.mapInArrow(
            lambda batches: _tokenise(
                load_encoder(tokenizer_json.value), end_token, bounds, batches
            ),
            _TOKENISED_SCHEMA,
        )
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("part", "doc_id", "tie")
        .mapInArrow(
            partial(
                _encode_blocks, vocabulary, end_token.dtype, token_format.block_ids
            ),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )


def _compute_partition_bounds(docs: DataFrame, n_partitions: int) -> np.ndarray:
    """Compute range bounds from doc_id quantiles. Spark's range partitioner would rerun tokenisation to sample them."""
    probabilities = constant_array(
        [partition_id / n_partitions for partition_id in range(n_partitions)], "double"
    )
    quantiles = percentile_approx(
        coalesce("doc_id", lit(_MIN_INT64)),
        probabilities,
        max(10_000, 10 * n_partitions),
    )
    return np.array(docs.agg(quantiles).first()[0] or [], np.int64)[1:]


def _tokenise(
    encoder: TextEncoder, end_token: np.ndarray, bounds: np.ndarray, batches: Batches
) -> Batches:
    """Tokenise documents and assign partitions. A doc_id spanning several partitions is distributed in `tie` order."""
    for span in slice_batches(batches, SPAN_BYTES):
        slices = list(slice_batches([span], SLICE_BYTES))
        for batch, (ids, lengths) in zip(
            slices, encoder.encode([batch["text"] for batch in slices]), strict=True
        ):
            packed = [
                tokens.tobytes() + end_token.tobytes()
                for tokens in np.split(
                    ids.astype(end_token.dtype), lengths.cumsum()[:-1]
                )
            ]
            tiebreakers, doc_ids = np.int64(list(map(zlib.crc32, packed))), batch[
                "doc_id"
            ].fill_null(_MIN_INT64)
            first_partition, last_partition = (
                np.searchsorted(bounds, doc_ids, side) for side in ("left", "right")
            )
            partition_ids = np.int32(
                first_partition
                + (tiebreakers * (last_partition - first_partition + 1) >> 32)
            )
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "doc_id": batch["doc_id"],
                    "tie": tiebreakers,
                    "ids": packed,
                }
            )
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def _encode_blocks(
    vocabulary: int, id_type: np.dtype, block_ids: int, batches: Batches
) -> Batches:
    """Encode sorted documents into evenly sized blocks that never cross a partition boundary."""
    tokens_written: Counter[int] = Counter()
    for batch in batches:
        lengths = (
            pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
            // id_type.itemsize
        )
        block_indices = (
            (lengths.cumsum() - lengths)
            * math.ceil(lengths.sum() / block_ids)
            // lengths.sum()
        )
        for start, stop in pairwise(
            run_bounds(block_indices + batch["part"].to_numpy())
        ):
            partition_id = batch["part"][start].as_py()
            doc_ids = batch["doc_id"][start:stop]
            ids = np.frombuffer(
                b"".join(batch["ids"][start:stop].to_pylist()), id_type
            ).astype("<u4")
            block_bytes = Block(doc_ids, lengths[start:stop], ids).pack(vocabulary)
            row = (
                partition_id,
                tokens_written[partition_id],
                len(ids),
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
                block_bytes,
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
            tokens_written[partition_id] += len(ids)


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Token ids are little-endian unsigned 32-bit integers and include the end id. If `between` is set, only documents in
    that inclusive doc_id range are returned, and other blocks are not decoded. A corrupt block fails the job.
    """
    ship_package(spark)
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)
    partition_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("part_start"),
    )
    if between:
        within_upper_bound = coalesce(col("first_doc_id") <= between[1], lit(True))
        blocks = blocks.where(within_upper_bound & (col("last_doc_id") >= between[0]))
    blocks_with_offsets = lookup_join(
        blocks, stage(partition_offsets, "token-parts"), ["part"]
    )
    documents = blocks_with_offsets.select(
        expr("part_start + ids_before").alias("start"), "block"
    ).mapInArrow(_decode_blocks, _DOCUMENT_SCHEMA)
    return documents.where(col("doc_id").between(*between)) if between else documents


def _decode_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start, block_bytes in zip(batch["start"], batch["block"]):
            block = Block.unpack(block_bytes.as_py())
            offsets = np.append(0, block.lengths.cumsum())
            buffers = [
                None,
                pa.py_buffer(np.int32(offsets * block.ids.itemsize)),
                pa.py_buffer(block.ids),
            ]
            token_ids = pa.Array.from_buffers(pa.binary(), len(block.lengths), buffers)
            columns = (
                block.doc_ids,
                start.as_py() + offsets[:-1],
                block.lengths,
                token_ids,
            )
            yield pa.record_batch(
                list(columns), names=["doc_id", "start", "n_tokens", "token_ids"]
            )
