import pytest

from airstrata.llm.license_templates import PROPRIETARY, TEMPLATES
from airstrata.llm.licenses import (
    MIN_SIMILARITY,
    UNRECOGNIZED,
    NoticeFinder,
    scan_licenses,
)
from tests.llm.texts import generate_text

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Licensed under Creative Commons Attribution 4.0": "CC-BY-4.0",
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License": (
        "CC-BY-SA-3.0"
    ),
    """This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0
    Unported License.""": "CC-BY-NC-ND-3.0",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "Licensed under the Eclipse Public License, version 1.0": "EPL-1.0",
    "Apache License\n  Version 2.0, January 2004": "Apache-2.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "# SPDX-License-Identifier: Unlicense": "Unlicense",
    "Copyright 2020 A. Person. All rights reserved.": PROPRIETARY,
    f"All rights reserved. {MIT}": "MIT",
    """# Tool is free software; you can redistribute it and/or modify it under the
    # terms of the GNU Lesser General Public License as published by the Free Software
    # Foundation; either version 2.1 of the License, or (at your option) any later version.
    """: "LGPL-2.1",
    "Pubs are licensed under the local rules.": None,
    "Grants are available under the license of the council.": None,
}


@pytest.fixture(scope="module")
def finder() -> NoticeFinder:
    return NoticeFinder(TEMPLATES, MIN_SIMILARITY)


def test_each_template_matches_its_license(finder):
    assert [finder.find(template) for _, template in TEMPLATES] == [
        (name, 1) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("notice", LICENSE_NOTICES)
def test_detects_notices_embedded_in_text(finder, notice):
    match = finder.find(f"{generate_text(1, 300)}\n{notice}\n{generate_text(2, 300)}")
    assert (match and match.license) == LICENSE_NOTICES[notice]


def test_multiple_notices_return_strongest_match(finder):
    all_notices = "".join(f"{template}\n" for _, template in TEMPLATES)
    assert (
        finder.find(all_notices * 100)
        == finder.find(all_notices)
        == ("BSD-3-Clause", 1)
    )


def test_files_inherit_from_nearest_license_file(spark):
    long_text = f"{generate_text(1, 200_000)} {APACHE}"
    cases = [
        ("a", "LICENSE", MIT, "MIT", "LICENSE", False),
        ("a", "src/deep/er/main.py", "code", "MIT", "LICENSE", True),
        *[("a", "src/twice.py", "", "MIT", "LICENSE", True)] * 2,
        ("a", "src/license.py", long_text, "Apache-2.0", "src/license.py", False),
        ("a", "lib/COPYING.txt", APACHE, "Apache-2.0", "lib/COPYING.txt", False),
        ("a", "lib/LICENSE-MIT", MIT, "MIT", "lib/LICENSE-MIT", False),
        ("a", "./lib//x/y.c", None, "Apache-2.0", "lib/COPYING.txt", True),
        ("a", "library/y.c", None, "MIT", "LICENSE", True),
        ("a", "own/LICENCE", "Ask us first.", UNRECOGNIZED, "own/LICENCE", False),
        ("a", "own/z.c", "code", UNRECOGNIZED, "own/LICENCE", True),
        ("a", None, "code", None, None, None),
        ("b", "src/main.py", "code", None, None, None),
        (None, "LICENSE", MIT, "MIT", "LICENSE", False),
        (None, "main.py", "code", None, None, None),
    ]
    files_df = spark.createDataFrame(
        [(None, *case[:3], "own", "own") for case in cases],
        "doc_id long, repository string, path string, text string, folder string, license string",
    )
    actual = scan_licenses(files_df).drop("doc_id", "similarity").collect()
    expected = [(*case[:2], *case[3:]) for case in cases]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert scan_licenses(files_df.limit(0)).collect() == []
