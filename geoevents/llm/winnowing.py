"""Document fingerprinting by winnowing, using built-in Spark functions and no shuffle.

Each token k-gram gets a rolling hash. The minimum of each window of consecutive hashes is kept with its position,
taking the rightmost on ties. Two texts that share ``k + window - 1`` consecutive tokens therefore share a selected
hash, while matches shorter than ``k`` tokens are ignored. (Based on Schleimer, Wilkerson and Aiken, "Winnowing:
local algorithms for document fingerprinting", 2003.)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from geoevents.llm.text import WORD_PATTERN, let, extract_matches
from geoevents.operators.joins import join_lookup
from geoevents.operators.scratch import materialize

K = 4
WINDOW = 8
# Character-level tokens for scripts written without spaces. Use with a larger ``k`` and ``window``.
CHARACTER_PATTERN = r"\S"

# Appending to an array copies it, so the rolling hash is reseeded after this many steps to limit the cost.
_ROLL_STEPS = 24


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW, token: str = WORD_PATTERN
) -> DataFrame:
    """Add each text's :func:`fingerprint`. Rows are processed independently, so duplicates get equal fingerprints."""
    return docs.withColumn("fingerprint", fingerprint("text", k, window, token))


def fingerprint(
    text: Column | str, k: int = K, window: int = WINDOW, token: str = WORD_PATTERN
) -> Column:
    """Return an array of each selected ``hash`` and its first token's zero-based ``position``, sorted by position.

    Tokens are matches of the ``token`` regex. A text with fewer than ``k`` tokens is hashed as a single k-gram, and
    fewer than ``window`` hashes form a single window. The fingerprint is empty only if the text is null or has no
    tokens.
    """
    if min(k, window) < 1:
        raise ValueError("k and window must be at least 1")
    token_hashes = transform(
        extract_matches(text, token), lambda match: xxhash64(match)
    )
    return let(
        token_hashes,
        lambda hashes: when(
            size(hashes) > 0, winnow(rolling_hashes(hashes, k), window)
        ).otherwise(array()),
    )


def rolling_hashes(tokens: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of each k-gram in a non-empty bigint array."""
    last_start = greatest(size(tokens) - k, lit(0))

    def hash_kgram(start: Column) -> Column:
        positions = sequence(start, least(start + k, size(tokens)) - 1)
        return aggregate(
            positions,
            lit(0).cast("long"),
            lambda acc, i: _rotate_left(acc, 1).bitwiseXOR(tokens[i]),
        )

    def append_next_hash(hashes: Column, start: Column) -> Column:
        delta = _rotate_left(tokens[start - 1], k).bitwiseXOR(tokens[start + (k - 1)])
        return concat(
            hashes, array(_rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta))
        )

    def hash_block(start: Column) -> Column:
        next_starts = F.slice(
            sequence(start, least(start + (_ROLL_STEPS - 1), last_start)),
            2,
            _ROLL_STEPS,
        )
        return aggregate(next_starts, array(hash_kgram(start)), append_next_hash)

    return flatten(
        transform(sequence(lit(0), last_start, lit(_ROLL_STEPS)), hash_block)
    )


def winnow(hashes: Column, window: int) -> Column:
    """Select each window's rightmost minimum from a non-empty array, as distinct (``position``, ``hash``) structs."""

    def select_minima(values: Column, minima: Column) -> Column:
        def has_new_minimum(start: Column) -> Column:
            return (
                (start == 0)
                | (minima[start] != minima[start - 1])
                | (values[start + (window - 1)] == minima[start])
            )

        def find_rightmost_minimum(start: Column) -> Column:
            positions = sequence(start, least(start + window, size(values)) - 1)
            rightmost = element_at(
                F.filter(positions, lambda i: values[i] == minima[start]), -1
            )
            return struct(rightmost.alias("position"), minima[start].alias("hash"))

        starts = sequence(lit(0), greatest(size(values) - window, lit(0)))
        return transform(F.filter(starts, has_new_minimum), find_rightmost_minimum)

    return let(
        hashes,
        lambda values: let(
            _window_minima(values, window), lambda minima: select_minima(values, minima)
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    hashes = left["hash"], right["hash"]
    return coalesce(
        try_divide(size(array_intersect(*hashes)), size(array_union(*hashes))), lit(1.0)
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint_col,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return concat_ws(" ", entries)


def find_earlier_matches(
    docs: DataFrame, k: int = K, window: int = WINDOW, token: str = WORD_PATTERN
) -> DataFrame:
    """Find passages that also occur in a document with a lower id.

    Returns ``doc_id``, ``position``, ``first_doc_id`` and ``first_position``. Each selected hash is matched only to
    its first occurrence, which avoids a pairwise blowup on common passages. Rows with a null id are dropped, and
    duplicate rows count once.
    """
    entries = docs.dropna(subset="doc_id").select(
        "doc_id", inline(fingerprint("text", k, window, token))
    )
    entries = materialize(entries)
    first_occurrences = entries.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("first")
    )
    matches = join_lookup(entries, first_occurrences, ["hash"], "inner").filter(
        "doc_id != first.doc_id"
    )
    first_occurrence_exprs = (
        "first.doc_id as first_doc_id",
        "first.position as first_position",
    )
    return matches.selectExpr("doc_id", "position", *first_occurrence_exprs).distinct()


def _window_minima(values: Column, window: int, span: int = 1) -> Column:
    """Compute forward sliding-window minima by repeated doubling. Windows are truncated at the end of the array."""
    if span == window:
        return values
    step = min(span, window - span)
    widened = let(
        values,
        lambda minima: transform(
            minima, lambda value, i: least(value, get(minima, i + step))
        ),
    )
    return _window_minima(widened, window, span + step)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))
