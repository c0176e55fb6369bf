"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from geoevents.llm.tables import SCHEMAS
from geoevents.operators.projection import create_literal_df
from geoevents.sources.tables import table_path

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "DOC_KEY_",
    "fields",
    "key",
    "node",
    "digest",
    "level",
    "content",
    "row",
    "words",
    "weight",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "it's  we'll\n\n  I'M 'tis o'clock, 3.14; 1,000!? end.",
    "no  break  　 wide\u0085 next\x1c \x1f sep ​ zero  line",
    "é ́ ΟΔΟΣ. İstanbul ß ǅ 한국어 ᄒ ᅡ 日本語のテキスト。 👩‍👩‍👧 ½ ٣ é, à ©",
    "<|endoftext|> a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|end oftext|>  <|endoftext|>,",
    "nul\x00byte � \r\n",
]


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstuvéèß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with unusual and very long texts, null ids, a duplicate id and a duplicate row."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9100, prose(9100, 30_000)),
        (-1, prose(9101, 70)),
    ]
    duplicates = [(9102, prose(9102, 60))] * 2 + [
        (9103, prose(9103, 60)),
        (9103, prose(9104, 60)),
    ]
    return [*rows, *duplicates, (None, prose(9105, 60)), (None, None)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and setting ``CONFLICTING_COLUMNS`` to "mine"."""
    df = create_literal_df(spark, rows, SCHEMAS["documents"])
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS}).coalesce(
        3
    )


def check_passthrough_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that column names are unique and ``CONFLICTING_COLUMNS`` are unchanged, then collect ``columns``."""
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMNS)
    return list(zip(*(table[name].to_pylist() for name in columns)))


def read_sample_rows(input_dir: str, *columns: str) -> list[tuple]:
    """Read ``columns`` (by default ``doc_id`` and ``text``) from the sample documents, sorted by ``doc_id``."""
    table = pq.read_table(table_path(input_dir, "documents")).sort_by("doc_id")
    return list(
        zip(*(table[name].to_pylist() for name in columns or ("doc_id", "text")))
    )
