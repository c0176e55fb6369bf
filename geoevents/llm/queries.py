"""Queries that run each text operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from geoevents.llm.bpe import encode_and_decode
from geoevents.llm.licenses import scan_licenses
from geoevents.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from geoevents.llm.near_duplicates import group_near_duplicates
from geoevents.llm.quality import apply_quality_rules
from geoevents.llm.repeats import remove_byte_spans, find_repeats
from geoevents.llm.tables import read_corpus_table
from geoevents.llm.text import encode_utf8
from geoevents.llm.token_counts import count_tokens
from geoevents.llm.token_files import read_token_files, write_token_files
from geoevents.llm.tokenizer_files import tokenizer_path
from geoevents.operators.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules, with cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs, read_corpus_table(spark, data_dir, "labels")).drop(
        "text", "lang"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir)
    mix_plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_byte_spans(encode_utf8("text"), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the license its full text matches, and the licenses it references."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "canonical_sha256", "license", "licenses"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85, and flag the one to keep in each group."""
    grouped_docs = group_near_duplicates(
        read_corpus_table(spark, data_dir), similarity=0.85
    )
    return grouped_docs.select("doc_id", "n_shingles", "component_id", "kept")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
