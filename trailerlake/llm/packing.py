"""Sequence packing: combine documents into training sequences with balanced compute cost.

With cross-document attention masked, a piece of n tokens costs `linear * n + quadratic * n^2`.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough capacity.
They are hash-partitioned into pools of bounded size that are packed independently, so the
texts are tokenized once and the tokens are shuffled once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from trailerlake.llm.batches import (
    get_bytes_and_offsets,
    to_binary_array,
    expand_ranges,
    limit_arrow_batch_size,
    text_slices,
    sanitize_text,
)
from trailerlake.llm.bpe import TOKENIZER_SLICE_BYTES, ArrayTokenizer, Vocabulary
from trailerlake.llm.groups import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, copy long, start long, doc_tokens long, ids binary"
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)


class PackingConfig(NamedTuple):
    """Packing settings: sequence length, end-of-document token id, cost model and pool size.

    The default costs model a transformer with hidden size 768, whose layers take about 24 * 768^2
    operations per token and 4 * 768 per pair of tokens.
    """

    capacity: int = 1024
    end_id: int = 0
    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)
    pool_bytes: int = 2**21

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length**2


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack `docs` into sequence rows of `sequence_id`, `n_tokens`, `cost`, `token_ids` and `pieces`.

    `token_ids` holds unpadded little-endian uint32 values. Each piece has its `doc_id`, its `start`
    within that document's `doc_tokens`, its `length` and its `offset` in the sequence. Every token
    belongs to exactly one piece, and each pool's unused capacity is less than one sequence.

    A null or empty text yields only the end-of-document token. Rows with null or duplicate ids are
    packed normally. Ties are broken by id and start, so for rows with distinct ids the result is
    independent of input order and partitioning.
    """
    vocabulary = Vocabulary(tokenizer_file)
    token_dtype = np.min_scalar_type(max(vocabulary.size - 1, config.end_id))
    doc_bytes = coalesce(octet_length(text), lit(0)) + 1
    num_pools = (docs.select(F.sum(doc_bytes)).first()[0] or 0) // config.pool_bytes + 1
    num_partitions = min(num_pools, get_shuffle_partitions(docs.sparkSession))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = ArrayTokenizer(vocabulary)
        for batch in batches:
            for chunk in text_slices(batch["text"], TOKENIZER_SLICE_BYTES):
                token_ids, bounds = tokenizer.encode(batch["text"][chunk])
                yield _split_documents(
                    batch["doc_id"][chunk],
                    token_ids.astype(token_dtype),
                    bounds,
                    config,
                )

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_pool(pieces, num_pools, token_dtype, config)

    texts_df = limit_arrow_batch_size(docs).select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    pieces_df = texts_df.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    pool_id = pmod(xxhash64("doc_id", "copy", "start", "ids"), lit(num_pools)).cast(
        "int"
    )
    partitioned_df = pieces_df.withColumn("pool", pool_id).repartitionById(
        num_partitions, "pool"
    )
    return partitioned_df.groupBy("pool").applyInArrow(pack, _SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's `token_ids` and their CRC-32."""
    token_ids = expr("substring(token_ids, 4 * piece.offset + 1, 4 * piece.length)")
    return sequences_df.select(
        "sequence_id", "token_ids", explode("pieces").alias("piece")
    ).select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        crc32(token_ids).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        token_ids.alias("token_ids"),
    )


def bin_pack_pieces(lengths: np.ndarray, config: PackingConfig) -> np.ndarray:
    """Bin-pack pieces into the minimum number of sequences while balancing their costs.

    A piece that fits nowhere is split to fill the emptiest sequence, and its remainder is requeued.
    Returns sorted rows of (sequence index, offset in sequence, piece index, offset in piece, length).
    """
    num_sequences = math.ceil(lengths.sum() / config.capacity)
    free_capacity = np.full(num_sequences, config.capacity)
    costs = np.zeros(num_sequences)
    heap = [
        (-length, piece_idx, 0) for piece_idx, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)

    assignments = []
    while heap:
        neg_length, piece_idx, piece_offset = heapq.heappop(heap)
        length = min(-neg_length, int(free_capacity.max()))
        seq_idx = np.where(free_capacity >= length, costs, np.inf).argmin()
        assignments.append(
            (
                seq_idx,
                config.capacity - free_capacity[seq_idx],
                piece_idx,
                piece_offset,
                length,
            )
        )
        free_capacity[seq_idx] -= length
        costs[seq_idx] += config.cost(length)
        if length < -neg_length:
            heapq.heappush(
                heap, (neg_length + length, piece_idx, piece_offset + length)
            )
    return np.array(sorted(assignments), np.int64)


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, config: PackingConfig
) -> pa.RecordBatch:
    """Append the end token to each document and split it into pieces no longer than a sequence."""
    token_ids = np.insert(token_ids, bounds[1:], config.end_id)
    bounds = bounds + np.arange(len(bounds))
    doc_tokens = np.diff(bounds)
    doc_idx, piece_idx = expand_ranges(
        np.zeros_like(doc_tokens), -(-doc_tokens // config.capacity)
    )
    starts = piece_idx * config.capacity
    # Number duplicate rows so that their identical pieces are spread across pools.
    doc_keys = pd.Series(doc_ids.fill_null(-1).to_numpy())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "copy": doc_keys.groupby(doc_keys).cumcount().to_numpy()[doc_idx],
            "start": starts,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(
                token_ids, np.append(bounds[doc_idx] + starts, len(token_ids))
            ),
        }
    )


def _pack_pool(
    pieces: pa.Table, num_pools: int, token_dtype: np.dtype, config: PackingConfig
) -> pa.Table:
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    (pieces,) = pieces.sort_by(sort_keys).combine_chunks().to_batches()
    token_bytes, bounds = get_bytes_and_offsets(pieces["ids"])
    token_ids = token_bytes.view(token_dtype)
    bounds = bounds // token_dtype.itemsize

    seq_idx, seq_offsets, piece_idx, piece_offsets, lengths = bin_pack_pieces(
        np.diff(bounds), config
    ).T
    metadata = pieces.drop_columns("ids").take(piece_idx)
    starts = metadata["start"].to_numpy() + piece_offsets
    fields = [metadata["doc_id"], starts, lengths, metadata["doc_tokens"], seq_offsets]
    seq_bounds = np.append(np.flatnonzero(seq_offsets == 0), len(seq_offsets))
    token_bounds = np.append(0, np.cumsum(lengths))[seq_bounds]
    packed_tokens = token_ids[
        expand_ranges(bounds[piece_idx] + piece_offsets, lengths)[1]
    ].astype("<u4")
    return pa.table(
        {
            "sequence_id": seq_idx[seq_bounds[:-1]] * num_pools
            + pieces["pool"][0].as_py(),
            "n_tokens": np.diff(token_bounds),
            "cost": np.bincount(seq_idx, config.cost(lengths)),
            "token_ids": to_binary_array(packed_tokens, token_bounds),
            "pieces": pa.ListArray.from_arrays(
                seq_bounds, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
            ),
        }
    )
