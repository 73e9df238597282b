"""HMAC-SHA256 (RFC 2104) built on Spark's `sha2`, for verifying stored requests in bulk."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def hmac_sha256(spark: SparkSession, key: bytes, message: Column) -> Column:
    """Return the lowercase hex HMAC-SHA256 digest of the message's UTF-8 bytes.

    The key is passed as a scalar subquery rather than a literal so that it does not leak into query
    plans, event logs or error messages.
    """
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_BLOCK_BYTES, b"\0")
    pads_df = spark.createDataFrame(
        pa.table(
            {
                "inner": [bytes(byte ^ _INNER_PAD for byte in padded_key)],
                "outer": [bytes(byte ^ _OUTER_PAD for byte in padded_key)],
            }
        )
    )
    inner_hash = F.sha2(
        F.concat(pads_df.select("inner").scalar(), message.cast("binary")), 256
    )
    return F.sha2(F.concat(pads_df.select("outer").scalar(), F.unhex(inner_hash)), 256)
