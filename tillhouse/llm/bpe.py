"""BPE encoding and decoding of full documents, matching the output of the ``tokenizers`` library.

Each word is first tokenized by greedy longest match. A vectorized check validates every adjacent token pair, and only
words that fail fall back to exact merging (see ``merges``). Both operators run in the scan stage with no shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.session import limit_arrow_batch_size


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column. Null or empty text produces no tokens.

    No BOS or EOS tokens are added, and special token strings in the text are encoded as those tokens. Rows are
    encoded independently, so duplicate rows and null or duplicate IDs have no effect. Each task holds one batch of
    texts in memory, or a single text if that is larger.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts).ids

    return docs.withColumn("token_ids", encode_batch(text_or_empty().cast("binary")))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, preserving special tokens.

    A null array decodes to an empty string. An out-of-vocabulary ID raises an error.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded_df.withColumn(
        "decoded", decode_batch(F.coalesce("token_ids", F.array()))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``round_trip`` struct with the outputs of ``encode`` and ``decode``, computed in a single Python UDF."""
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts).ids
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return docs.withColumn(
        "round_trip", round_trip_batch(text_or_empty().cast("binary"))
    )


def digests(round_trips: Column) -> Column:
    """Return a struct of ``n_tokens``, ``ids_sha256`` (over little-endian uint32 IDs) and ``decoded_sha256``.

    If nothing else is selected, Spark chains this UDF with the round-trip UDF, so the token IDs and decoded text
    never leave the Python worker.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batch: pa.Array) -> pa.Array:
        ids, decoded = batch.flatten()
        packed_ids = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )[1:-1]
        hashes = [
            pa.array(
                [hashlib.sha256(payload).hexdigest() for payload in payloads],
                pa.string(),
            )
            for payloads in (packed_ids, decoded.cast(pa.binary()).to_pylist())
        ]
        token_counts = ids.value_lengths().cast(pa.int64())
        return pa.StructArray.from_arrays(
            [token_counts, *hashes], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return compute_digests(round_trips)
