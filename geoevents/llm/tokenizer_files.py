"""Load ``tokenizers`` and ``sentencepiece`` tokenizer files and broadcast them to the executors."""

import json
import os
from collections.abc import Callable, Iterable, Sized
from functools import partial

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geoevents.llm.pieces import is_split_safe

# Normalizers that process the two sides of a safe split point independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The pre-tokenizer for word-level vocabularies: keeps words, digits and punctuation, and drops whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

BatchEncoder = Callable[[list[str]], Iterable[Sized]]


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class TokenizerFile:
    """A JSON tokenizer config, read once and broadcast. Its size depends on the vocabulary, not the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            config_json = file.read()
        self.cuttable = _supports_safe_splits(json.loads(config_json))
        self._definition = spark.sparkContext.broadcast(config_json)

    def load(self) -> Tokenizer:
        """Load the tokenizer for a single-core task, with truncation and padding disabled."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> BatchEncoder:
        """Return a batch encoder that adds no special tokens."""
        return partial(self.load().encode_batch_fast, add_special_tokens=False)


class SentencePieceFile:
    """A SentencePiece model, read once and broadcast.

    Its tokens may span punctuation and whitespace, so texts are never split before encoding.
    """

    cuttable = False

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self._model = spark.sparkContext.broadcast(file.read())

    def encoder(self) -> BatchEncoder:
        """Return a batch encoder that adds no special tokens."""
        return partial(
            SentencePieceProcessor(model_proto=self._model.value).encode, num_threads=1
        )


def load_tokenizer(spark: SparkSession, path: str) -> TokenizerFile | SentencePieceFile:
    """Load a SentencePiece model if the path ends in ``.model``, otherwise a JSON tokenizer config."""
    return (
        SentencePieceFile(spark, path)
        if os.fspath(path).endswith(".model")
        else TokenizerFile(spark, path)
    )


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether every added token is matched literally in any context and contains no safe split point."""
    return all(
        is_split_safe(token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word", "normalized")))
        for token in config["added_tokens"]
    )


def is_byte_level_split(step: dict | None) -> bool:
    """Return whether the step is a ``ByteLevel`` pre-tokenizer with regex splitting and no prefix space."""
    return (
        bool(step)
        and step["type"] == "ByteLevel"
        and step.get("use_regex", True)
        and not step["add_prefix_space"]
    )


def _supports_safe_splits(config: dict) -> bool:
    """Return whether splitting at safe boundaries is known to preserve the tokens. If not, texts are encoded whole."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and any(
            step == _WORD_SPLIT or is_byte_level_split(step)
            for step in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and has_plain_added_tokens(config)
        and not config["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
