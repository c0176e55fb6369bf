"""Word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Numbers are dropped as measurements or serial numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]++"), 0)
