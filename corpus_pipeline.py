"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last
return the ``documents`` schema and drop any extra input columns. See each operator for how it handles nulls,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from geoevents.llm.bpe import encode_and_decode
from geoevents.llm.mixing import assign_round_robin_weights, mix_sources
from geoevents.llm.near_duplicates import drop_near_duplicates
from geoevents.llm.quality import drop_low_quality
from geoevents.llm.queries import BYTE_TOKENIZER, MIX_CONFIG, SOURCE_WEIGHTS
from geoevents.llm.repeats import remove_repeats
from geoevents.llm.tables import read_corpus_table
from geoevents.llm.text import null_to_empty
from geoevents.llm.tokenizer_files import tokenizer_path
from geoevents.operators.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including those with null or empty text. Thresholds are calibrated on ``labels``."""
    return drop_low_quality(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars``. Rows left with empty text are kept."""
    return remove_repeats(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights. Documents with no words are dropped."""
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_CONFIG,
    )


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and flag whether they decode back to its text. Null text yields no tokens."""
    return encode_and_decode(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == null_to_empty("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
