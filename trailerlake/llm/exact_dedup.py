"""Exact deduplication using Golomb-coded fingerprints to minimize shuffle volume.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013). Most texts are unique, and proving that takes only a few bytes per text:

1. Each partition sorts short fingerprints of its texts, range-partitions them, and sends each range
   to its owner as Golomb-coded deltas.
2. The owners respond with bitmaps marking the fingerprints they saw more than once. The responses
   are written to the shared scratch folder, partitioned by sender.
3. Each partition reads its responses, and only duplicate candidates are shuffled and compared byte
   by byte. Duplicates within a partition are aggregated map-side, so it shuffles each text only once.

A row is a candidate unless a response marks its fingerprint as unique. If a partition is recomputed
with different rows or cannot read its responses, more texts are compared but the result is the same.
"""

from __future__ import annotations

import hashlib
import logging
import math
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    sha2,
    spark_partition_id,
    unhex,
)

from trailerlake.execution import snapshot
from trailerlake.llm.batches import limit_arrow_batch_size
from trailerlake.llm.groups import (
    member,
    keep_representatives,
    add_salt,
    get_shuffle_partitions,
)
from trailerlake.session import allocate_scratch_folder

SPARE_BITS = 10
FINGERPRINTS_PER_OWNER = 2_000_000
_HEADER_FORMAT = "<IB"


def exact_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    spare_bits: int = SPARE_BITS,
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared byte by byte after ASCII lowercasing, and null is treated as empty. Exactly
    one row per group is kept, even if rows are identical: one with the largest id, with nulls
    ranked lowest. About one in 2^`spare_bits` unique texts is a false positive and compared in full.
    """
    return _build_group_members(docs, key, text, spare_bits).select(
        col("member.id").alias(key),
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("member.row") == col("keeper.row")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    spare_bits: int = SPARE_BITS,
) -> DataFrame:
    """Deduplicate `docs`, returning the original rows that `exact_duplicate_groups` marks as kept."""
    return keep_representatives(
        docs, _build_group_members(docs, key, text, spare_bits), key, text
    )


def screen_duplicate_candidates(
    docs: DataFrame, key: str, text: str, spare_bits: int = SPARE_BITS
) -> DataFrame:
    """Return each row's `member` and `sha256`, plus lowercased `content` for duplicate candidates."""
    spark = docs.sparkSession
    num_docs = docs.count()
    bits = min(max(num_docs.bit_length() + spare_bits, 1), 62)
    num_owners = max(
        get_shuffle_partitions(spark), math.ceil(num_docs / FINGERPRINTS_PER_OWNER)
    )
    span = math.ceil(2**bits / num_owners)
    responses_path = allocate_scratch_folder(spark)

    content_df = limit_arrow_batch_size(docs).select(
        member(key, text).alias("member"),
        spark_partition_id().alias("sender"),
        coalesce(col(text).cast("binary"), lit(b"")).alias("content"),
    )
    messages_df = content_df.drop("member").mapInArrow(
        lambda batches: _encode_fingerprint_messages(batches, bits, span),
        "sender int, owner int, message binary",
    )
    responses_df = messages_df.groupBy("owner").applyInArrow(
        _add_duplicate_bitmaps, "sender int, owner int, message binary, bitmap binary"
    )
    responses_df.repartition("sender").write.partitionBy("sender").parquet(
        responses_path
    )

    output_schema = content_df.select(
        "member", col("content").alias("sha256"), "content"
    ).schema
    return content_df.mapInArrow(
        lambda batches: _mark_duplicate_candidates(batches, responses_path, bits, span),
        output_schema.toNullable(),
    )


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode sorted non-negative integers as Golomb-Rice deltas, fitting the divisor to their mean."""
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.mean()).bit_length() - 1, 0)
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bitstream = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER_FORMAT, len(values), width) + bitstream.tobytes()


def golomb_decode(message: bytes) -> np.ndarray:
    """Decode the output of `golomb_encode` into the original sorted integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, message)
    bitstream = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bitstream[: count * width].reshape(count, width) @ (
        1 << np.arange(width)
    )
    quotients = np.diff(np.flatnonzero(bitstream[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)


def _build_group_members(
    docs: DataFrame, key: str, text: str, spare_bits: int
) -> DataFrame:
    screened_df = snapshot(screen_duplicate_candidates(docs, key, text, spare_bits))
    unique_df = screened_df.where(col("content").isNull()).select(
        "member", "sha256", col("member").alias("keeper"), lit(1).alias("group_size")
    )
    candidates_df = add_salt(screened_df.where(col("content").isNotNull()))
    groups_df = candidates_df.groupBy("content").agg(
        F.max("member").alias("keeper"),
        F.count("*").alias("group_size"),
        collect_set("salt").alias("salts"),
    )
    # Join verified groups back on their SHA-256 to avoid shuffling the texts again.
    content_hash = unhex(sha2("content", 256)).alias("sha256")
    lookup_df = groups_df.select(content_hash, "keeper", "group_size", "salts")
    verified_df = candidates_df.join(
        lookup_df.withColumn("salt", explode("salts")), ["sha256", "salt"]
    )
    return verified_df.select(*unique_df.columns).union(unique_df)


def _contents(batch: pa.RecordBatch) -> list[bytes]:
    return [content.lower() for content in batch["content"].to_pylist()]


def _compute_fingerprints(contents: list[bytes], bits: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(contents)
    )
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], bits: int, span: int
) -> Iterator[pa.RecordBatch]:
    hashed_batches = [
        (batch["sender"][0], _compute_fingerprints(_contents(batch), bits))
        for batch in batches
    ]
    if not hashed_batches:
        return
    fingerprints, counts = np.unique(
        np.concatenate([chunk for _, chunk in hashed_batches]), return_counts=True
    )
    # Two occurrences prove a duplicate, so cap counts at two to keep hot keys from skewing an owner.
    owners, offsets = np.divmod(np.repeat(fingerprints, np.minimum(counts, 2)), span)
    distinct_owners, starts = np.unique(owners, return_index=True)
    yield pa.record_batch(
        {
            "sender": pa.repeat(hashed_batches[0][0], len(distinct_owners)),
            "owner": distinct_owners.astype(np.int32),
            "message": [
                golomb_encode(chunk) for chunk in np.split(offsets, starts[1:])
            ],
        }
    )


def _add_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb_decode(message) for message in messages["message"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(chunk) for chunk in decoded])[:-1]
    )
    return messages.append_column(
        "bitmap", [[np.packbits(chunk).tobytes() for chunk in duplicate_masks]]
    )


def _read_unique_fingerprints(partition_path: str, span: int) -> pd.Index:
    try:
        responses = pq.read_table(
            partition_path.replace("s3a://", "s3://"), use_threads=False
        )
    except (OSError, pa.ArrowException) as error:
        logging.getLogger(__name__).warning(
            "Comparing all texts without %s: %s", partition_path, error
        )
        return pd.Index([], np.int64)
    unique_fingerprints = []
    for response in responses.to_pylist():
        fingerprints = golomb_decode(response["message"]) + response["owner"] * span
        is_duplicate = np.unpackbits(
            np.frombuffer(response["bitmap"], np.uint8), count=len(fingerprints)
        )
        unique_fingerprints.append(fingerprints[is_duplicate == 0])
    return pd.Index(np.concatenate(unique_fingerprints))


def _mark_duplicate_candidates(
    batches: Iterator[pa.RecordBatch], responses_path: str, bits: int, span: int
) -> Iterator[pa.RecordBatch]:
    unique_fingerprints = None
    for batch in batches:
        if unique_fingerprints is None:
            unique_fingerprints = _read_unique_fingerprints(
                f"{responses_path}/sender={batch['sender'][0]}", span
            )
        contents = _contents(batch)
        is_unique = (
            unique_fingerprints.get_indexer(_compute_fingerprints(contents, bits)) >= 0
        )
        yield pa.record_batch(
            {
                "member": batch["member"],
                "sha256": [hashlib.sha256(content).digest() for content in contents],
                "content": pa.array(contents, pa.binary(), mask=is_unique),
            }
        )
