"""Decompression of HTTP response bodies, for which Spark has no built-in function."""

import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, when
from pyspark.sql.types import BinaryType

# zlib `wbits` value for each content encoding.
_WINDOW_BITS = {"gzip": 16 + zlib.MAX_WBITS, "deflate": zlib.MAX_WBITS}


def _decompress_body(body: bytes | None, encoding: str) -> bytes | None:
    if not body:
        return None
    chunks = []
    while body:
        decompressor = zlib.decompressobj(_WINDOW_BITS[encoding])
        try:
            chunks.append(decompressor.decompress(body))
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        body = decompressor.unused_data
    return b"".join(chunks)


@pandas_udf(BinaryType())
def _decompress_batch(bodies: pd.Series, encodings: pd.Series) -> pd.Series:
    return pd.Series(map(_decompress_body, bodies, encodings), dtype=object)


def unpack(body: Column, encoding: Column) -> Column:
    """Decompress a body if needed, returning null if the compressed data is corrupt or truncated.

    Only gzip and deflate bodies are sent to the Python UDF.
    """
    is_compressed = encoding.isin(*_WINDOW_BITS)
    return when(
        is_compressed, _decompress_batch(when(is_compressed, body), encoding)
    ).otherwise(body)
