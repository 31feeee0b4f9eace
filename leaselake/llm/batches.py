"""Helpers for running vectorized code on executors, in chunks of about 1 MB of text."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def chunk_slices(values: pa.Array) -> list[slice]:
    """Return slices that group strings or lists into chunks of about `CHUNK_BYTES`, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield chunks of UTF-8 encoded text from the first column of each record batch."""
    for batch in batches:
        texts = batch.column(0)
        for chunk_slice in chunk_slices(texts):
            yield encode_utf8(texts[chunk_slice])


def apply_chunked_udf(
    func: Callable[..., Mapping[str, Sequence]], schema: str, *inputs: Column
) -> Column:
    """Apply `func` to each chunk of `inputs` in an Arrow UDF, returning a struct with DDL `schema`.

    The first input determines the chunk boundaries. Only the input columns are sent to Python.
    """
    result_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def per_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk_slice in chunk_slices(columns[0]):
                result = func(*(column[chunk_slice] for column in columns))
                arrays = [
                    pa.array(result[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    input_struct = struct(*(value.alias(f"input{i}") for i, value in enumerate(inputs)))
    return arrow_udf(per_chunk, result_type)(input_struct)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package isn't installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker receives it only once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
