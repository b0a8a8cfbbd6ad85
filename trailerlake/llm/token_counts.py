"""Per-document token counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from trailerlake.llm.batches import (
    TextFunction,
    limit_arrow_batch_size,
    map_text_batches,
    sanitize_text,
)
from trailerlake.llm.bpe import TOKENIZER_SLICE_BYTES, ArrayTokenizer, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the length of each text in bytes and in BPE tokens.

    No special tokens are added and nothing is truncated; a special token that appears in the text
    counts as one token. Both counts are 0 for null and empty texts. The tokenizer file is read on
    the driver, so executors don't need a copy. Does not shuffle.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def make_batch_fn() -> TextFunction:
        tokenizer = ArrayTokenizer(vocabulary)
        return lambda texts: pa.array(np.diff(tokenizer.encode(texts)[1]))

    return limit_arrow_batch_size(docs).withColumns(
        {
            "n_bytes": coalesce(octet_length(text), lit(0)).cast("long"),
            "n_tokens": map_text_batches(
                sanitize_text(text), make_batch_fn, "long", TOKENIZER_SLICE_BYTES
            ),
        }
    )
