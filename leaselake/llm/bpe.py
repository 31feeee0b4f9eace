"""Encode text to byte-level BPE token IDs and decode it back, without a shuffle."""

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, lit

from leaselake.llm.batches import encode_utf8, broadcast_model, apply_chunked_udf
from leaselake.llm.bpe_tables import Encoder, Vocabulary
from leaselake.llm.columns import text_or_empty, with_struct_fields

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    Paths without a URI scheme are read from the driver's filesystem; others are read through Spark.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    if ":/" in path:
        return Vocabulary(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


class _Codec:
    """Vocabulary and lazily initialized encoder, cached by each Python worker across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._encoder = None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        self._encoder = self._encoder or Encoder(self.vocabulary)
        packed = (
            self._encoder.encode(text.decode(errors="replace"))
            for text in encode_utf8(texts)
        )
        return [np.frombuffer(ids, "<u4") for ids in packed]

    def decode(self, sequences: list[np.ndarray]) -> list[str]:
        return [self.vocabulary.decode(ids) for ids in sequences]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, matching `tokenizers` with `add_special_tokens=False`.

    The IDs are an int array or, if `packed`, a binary of little-endian unsigned 32-bit integers.
    Special tokens that appear literally in the text are encoded as their IDs. `decode_again` also
    adds the `decoded` column from `decode`, without starting a second Python worker per task.

    Null or empty text has no tokens, and duplicate rows get identical results. Long texts are
    encoded in linear time without truncation. Output columns overwrite existing columns of the
    same name, and empty input produces empty output.
    """
    codec = _broadcast_codec(docs, vocabulary)

    def encode_chunk(texts: pa.Array) -> dict:
        sequences = codec.value.encode(texts)
        return {
            "token_ids": [
                ids.tobytes() if packed else ids.view("<i4") for ids in sequences
            ],
            "n_tokens": [len(ids) for ids in sequences],
            "decoded": codec.value.decode(sequences) if decode_again else None,
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if decode_again else ""
    return with_struct_fields(
        docs, apply_chunked_udf(encode_chunk, schema, text_or_empty(text_col))
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode an array or packed binary of token IDs into `decoded`, keeping special tokens.

    A null or empty sequence decodes to an empty string. Null and unknown IDs are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Other edge cases are handled as in `encode`.
    """
    codec = _broadcast_codec(df, vocabulary)
    packed = df.select(token_ids_col).dtypes[0][1] == "binary"

    def decode_chunk(column: pa.Array) -> dict:
        if packed:
            sequences = [np.frombuffer(ids, "<u4") for ids in encode_utf8(column)]
        else:
            sequences = column.to_numpy(zero_copy_only=False)
        return {"decoded": codec.value.decode(sequences)}

    if packed:
        ids = coalesce(token_ids_col, lit(b""))
    else:
        ids = coalesce(array_compact(token_ids_col), array())
    return with_struct_fields(
        df, apply_chunked_udf(decode_chunk, "decoded string", ids)
    )


def _broadcast_codec(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return broadcast_model(df.sparkSession, _Codec(vocabulary))
