"""Licence detection based on digests of canonicalised text.

Canonicalisation ignores case, punctuation, whitespace, comment markers, list numbers, copyright lines and
spelling variants, similar to the SPDX matching guidelines. Any other change produces a different digest, so a
licence with an added or modified clause never matches the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from geoevents.llm.documents import join_doc_attributes, doc_key, stored
from geoevents.llm.license_catalogue import load_known_licenses
from geoevents.llm.text import extract_matches, null_to_empty
from geoevents.operators.projection import with_columns_once
from geoevents.operators.scratch import materialize_with_metrics

# Broadcast catalogues with up to this many digests (about 20 MB). Larger catalogues use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants and words that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Patterns for a lowercased line, matching a full copyright notice or a leading list marker (number or letter).
_COPYRIGHT_PATTERN = r"copyright\W*?(?:\(c\)|©|\d{4}|[<\[]).*|(?:\(c\)|©)\s*+(?:copyright\s++)?\d{4}.*|all rights reserved\W*+$"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s)"
_IGNORED_PATTERN = (
    rf"(?sU)^[^\p{{L}}\p{{N}}(©]*+(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|&"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add ``canonical_sha256``, ``license`` (the full-text match) and ``licenses`` (all matches) to each document.

    Each complete paragraph and line is looked up as well as the full text, to detect notices in longer documents.
    ``catalogue`` has ``license`` and ``text`` columns and defaults to :func:`load_known_licenses`. A row may provide
    ``canonical_sha256`` instead of ``text``. If several licences share a text, all are listed and ``license`` is
    the first by name. Catalogue rows with no name or no words are ignored, so null or empty text never matches.
    Duplicate rows get the same result.
    """
    catalogue = (
        load_known_licenses(docs.sparkSession) if catalogue is None else catalogue
    )
    return join_doc_attributes(docs, _match_licenses(docs, catalogue), "inner")


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the canonicalised text."""
    return sha2(concat_ws("", _canonical_lines(text)), 256)


@stored
def _match_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    precomputed_digest = (
        col("canonical_sha256")
        if "canonical_sha256" in catalogue.columns
        else lit(None)
    )
    license_digests = catalogue.select(
        "license",
        coalesce(precomputed_digest, canonical_digest("text")).alias("digest"),
    ).dropna()
    lookup, digest_count = materialize_with_metrics(
        license_digests.filter(col("digest") != sha2(lit(""), 256)).distinct(),
        count("*"),
    )
    doc_lines = with_columns_once(
        docs.select(doc_key().alias("doc_key"), "text"), lines=_canonical_lines("text")
    )
    paragraphs = transform(
        split(concat_ws("\n", "lines"), "\n\n"),
        lambda paragraph: replace(paragraph, lit("\n")),
    )
    segments = array_distinct(
        concat(array(concat_ws("", "lines")), paragraphs, "lines")
    )
    segment_digests = doc_lines.select(
        "doc_key", posexplode(segments).alias("place", "unit")
    ).select(
        "doc_key",
        (col("place") == 0).alias("entire"),
        sha2("unit", 256).alias("digest"),
    )
    joined = segment_digests.join(
        broadcast(lookup) if digest_count <= MAX_BROADCAST_DIGESTS else lookup,
        "digest",
        "left",
    )
    return (
        joined.filter("entire or license is not null")
        .groupBy("doc_key")
        .agg(
            F.min(when(col("entire"), col("digest"))).alias("canonical_sha256"),
            F.min(when(col("entire"), col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _canonical_lines(text: Column | str) -> Column:
    """Normalise each line's words and join them without separators, so line wrapping does not affect the digest."""
    spelling_map = create_map(
        *(lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    def canonicalize_line(line: Column) -> Column:
        return concat_ws(
            "",
            transform(
                extract_matches(
                    regexp_replace(line, _IGNORED_PATTERN, ""), _TOKEN_PATTERN
                ),
                normalize_spelling,
            ),
        )

    return transform(split(lower(null_to_empty(text)), "\n"), canonicalize_line)
