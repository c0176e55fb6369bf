"""Tests for licence text normalisation and matching. Names and copyright holders are fictional."""

import hashlib
import textwrap
from collections import Counter
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from geoevents.llm.license_catalogue import LONG_TEXT_DIGESTS, read_licenses
from geoevents.llm.licenses import scan_licenses
from geoevents.llm.queries import license_findings
from geoevents.operators.projection import create_literal_df
from tests.llm.corpus import (
    check_passthrough_and_collect,
    documents,
    edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def read_license_text(license_id: str) -> str:
    return (files("geoevents.llm") / "license_texts" / f"{license_id}.txt").read_text()


def test_matching_ignores_formatting_and_spelling_but_not_changed_terms(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    commented = textwrap.fill(mit, 31, initial_indent=" * ", subsequent_indent=" * ")
    spelling_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
    )
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2020 Example Ltd\nAll rights reserved.\n\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (
            f"/*\n * © 1999 Someone\n{commented}\n */".replace("\n", "\r\n"),
            "MIT",
            ["MIT"],
        ),
        (spelling_variant.replace('"', "”").upper(), "MIT", ["MIT"]),
        (
            bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii)"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (read_license_text("BSD-2-Clause"), "BSD-2-Clause", ["BSD-2-Clause"]),
        (
            read_license_text("Apache-2.0").replace("http:", "https:"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (
            f"{prose(1, 30)}\n\n{read_license_text('MPL-2.0')}\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
        ),
        (
            f"{prose(2, 30)}\nLicenced under CC BY-SA 4.0.\n{prose(3, 30)}",
            None,
            ["CC-BY-SA-4.0"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit}The Software shall not be used on Sundays.", None, []),
        ("This is not released under the MIT License.", None, []),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    actual = sorted(
        check_passthrough_and_collect(
            scan_licenses(docs), "doc_id", "text", "license", "licenses"
        )
    )
    assert [row[1:] for row in actual] == cases


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_long_licenses_match_regardless_of_formatting_or_appendix(spark):
    cases = []
    for license_id in dict.fromkeys(LONG_TEXT_DIGESTS.values()):
        filenames = (
            license_id,
            license_id.removesuffix(".0"),
            license_id.partition("-")[0],
        )
        text = next(
            filter(Path.exists, map(SYSTEM_LICENSES.joinpath, filenames))
        ).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        commented = textwrap.indent(text.upper().replace("LICENSE ", "LICENCE "), "# ")
        cases += [
            (commented, license_id),
            (terms + end_marker, license_id),
            (f"{text}\nNot on Sundays.", None),
        ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(text for text, _ in cases))),
        "doc_id",
        "license",
    )
    assert actual == list(enumerate(license_id for _, license_id in cases))


def test_accepts_catalogue_from_text_directory_or_digest_table(spark, tmp_path):
    (tmp_path / "House rules 1.0+.txt").write_text("Keep it dry.\nBring it back.\n")
    docs = documents(spark, [(1, "KEEP IT DRY; bring it back!"), (2, "Keep it wet.")])
    scanned = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    digests = scanned.selectExpr("license", "string(null) as text", "canonical_sha256")
    for result in (scanned, scan_licenses(docs, digests)):
        assert collect_sorted_rows(result, "doc_id", "license") == [
            (1, "House rules 1.0+"),
            (2, None),
        ]


def test_handles_edge_cases_when_catalogue_is_too_large_to_broadcast(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr("geoevents.llm.licenses.MAX_BROADCAST_DIGESTS", 1)
    entries = [
        ("B", "Two words!"),
        ("A", "two WORDS"),
        ("A", "two words"),
        ("Blank", "..."),
        ("C", None),
        (None, "x"),
    ]
    docs = documents(spark, edge_case_rows()).withColumn("license", lit("replaced"))
    result = scan_licenses(
        docs, create_literal_df(spark, entries, "license string, text string")
    )
    actual = check_passthrough_and_collect(
        result, "doc_id", "text", "canonical_sha256", "license", "licenses"
    )
    assert Counter(row[:2] for row in actual) == Counter(edge_case_rows())
    matched = [row[1:] for row in actual if row[3] or row[4]]
    assert matched == [
        ("Two words", hashlib.sha256(b"twowords").hexdigest(), "A", ["A", "B"])
    ]


def test_query_detects_license_notices_in_sample_corpus(spark, sample_corpus):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0",
        "MIT License": "MIT",
    }
    expected = [
        (
            doc_id,
            [
                license_id
                for phrase, license_id in license_by_phrase.items()
                if phrase in text
            ],
        )
        for doc_id, text in read_sample_rows(sample_corpus)
    ]
    assert (
        collect_sorted_rows(
            license_findings(spark, sample_corpus), "doc_id", "licenses"
        )
        == expected
    )


def test_empty_input_returns_no_licenses(spark):
    assert (
        check_passthrough_and_collect(scan_licenses(documents(spark, [])), "license")
        == []
    )
