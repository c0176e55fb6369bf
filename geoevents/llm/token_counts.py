"""Token counting over Arrow batches. Python workers return only the counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from geoevents.llm.pieces import BATCH_BYTES, count_by_piece
from geoevents.llm.text import encode_utf8
from geoevents.llm.tokenizer_files import load_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add each text's UTF-8 size as ``n_bytes`` and its token count from the ``tokenizers`` library as ``n_tokens``.

    No special tokens are added, and any already in the text count as one token each. Batches hold about
    ``batch_bytes``; texts are split at safe boundaries, so a long text spans several batches. No shuffle is needed.
    Null or empty text has 0 tokens, and each row is counted independently.

    A ``.model`` file is loaded with ``sentencepiece``, which receives unsplit texts and treats special tokens as
    plain text.
    """
    broadcast_tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = broadcast_tokenizer.encoder()

        def count_batch_tokens(texts: list[str]) -> pa.Array:
            return pa.array(map(len, encode(texts)), pa.int64())

        return count_by_piece(
            batches, count_batch_tokens, broadcast_tokenizer.cuttable, batch_bytes
        )

    return docs.withColumns(
        {
            "n_bytes": length(encode_utf8("text")).cast("long"),
            "n_tokens": count_tokens_udf(encode_utf8("text")),
        }
    )
