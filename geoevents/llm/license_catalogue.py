"""The default licence catalogue, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from geoevents.operators.projection import create_literal_df

# Aliases for each licence, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause License"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD", "2-Clause BSD"),
    "BSD-3-Clause": ("New BSD", "3-Clause BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License (MIT)", "Expat"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": (),
}

# Canonical digests of long licences, computed from the texts shipped by Debian. Where a licence has two digests, the
# first covers the full text and the second omits the appendix after "END OF TERMS AND CONDITIONS".
LONG_TEXT_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572": "CC0-1.0",
    "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552": "GFDL-1.2",
    "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff": "GFDL-1.3",
    "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644": "GPL-1.0",
    "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b": "GPL-1.0",
    "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68": "GPL-2.0",
    "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017": "GPL-2.0",
    "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1": "GPL-3.0",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0",
    "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af": "LGPL-2.0",
    "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674": "LGPL-2.0",
    "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c": "LGPL-2.1",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141": "MPL-1.1",
    "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363": "MPL-2.0",
}

# Phrases that precede the licence name in a one-line notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "a", "the", "the terms of the")


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the default licence catalogue.

    Each row has a ``license`` and either ``text`` (short licences, headers and notices) or ``canonical_sha256``
    (long licences).
    """
    digest_entries = (
        (spdx_id, None, digest) for digest, spdx_id in LONG_TEXT_DIGESTS.items()
    )
    entries = [*_iter_full_texts(), *_iter_notices(), *digest_entries]
    return create_literal_df(
        spark, entries, "license string, text string, canonical_sha256 string"
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one text file named after each licence, e.g. ``MIT`` or ``MIT.txt``."""
    name = regexp_replace(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))), r"\.txt$", ""
    )
    return spark.read.text(directory, wholetext=True).select(
        name.alias("license"), col("value").alias("text")
    )


def _title_variants(spdx_id: str) -> list[str]:
    return [
        f"{name}{suffix}"
        for name in (spdx_id, *LICENSE_NAMES[spdx_id])
        for suffix in ("", " License")
    ]


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    for file in (files(__package__) / "license_texts").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield spdx_id, text
        for article, title in product(("", "The "), _title_variants(spdx_id)):
            yield spdx_id, f"{article}{title}\n\n{text}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    for spdx_id in LICENSE_NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for parts in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES, _title_variants(spdx_id)
        ):
            yield spdx_id, " ".join(parts)
