"""Helpers for Python workers: model broadcasting, text UDFs, and bounded-size batches and chunks."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wreckon.arrays import register_pickle_by_value

CHUNK_LENGTH = 1 << 18
BATCH_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITESPACE = r"[\x20\x09-\x0D]"
_WHITESPACE_PATTERNS = {
    str: re.compile(_WHITESPACE),
    bytes: re.compile(_WHITESPACE.encode()),
}


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, whose classes need not be installed on the workers."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size once to each Python worker, which caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES``, unless one is already configured.

    An executor holds several off-heap copies of each batch, and retains those buffers afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty(text: Column) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def map_bytes(
    text: Column, function: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``function`` to each text's UTF-8 bytes in an Arrow UDF, converting one text at a time to Python."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (function(scalar.as_py()) for scalar in texts), arrow_type, size=len(texts)
        )

    return map_batch(text_or_empty(text).cast("binary"))


def map_text(text: Column, function: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``function`` to each text, replacing invalid UTF-8 bytes with U+FFFD."""
    return map_bytes(
        text, lambda data: function(data.decode(errors="replace")), result_type
    )


def pieces[Text: (str, bytes)](
    text: Text, length: int = CHUNK_LENGTH
) -> Iterator[Text]:
    """Yield the full text in chunks of about ``length``, splitting only before whitespace.

    A word list takes ten times the memory of its text, so long texts are tokenized chunk by chunk.
    """
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERNS[type(text)].search(text, start + length)
        end = whitespace_match.start() if whitespace_match else len(text)
        yield text[start:end]
        start = end


register_pickle_by_value(__name__)
