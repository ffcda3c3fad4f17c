"""Test license detection on a small file tree. The projects and their owners are fictional."""

import math
import re
import textwrap

import pytest

from lapledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lapledger.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, random_text, table
from tests.support import sorted_tuples

FILES_SCHEMA = "path string, text string"


def test_detects_every_template_as_wrapped_comment_deep_in_file(spark):
    def make_source_file(notice):
        lines = [
            "Copyright (c) 2021 Example Widgets Ltd.",
            "All rights reserved.",
            "",
            *textwrap.wrap(notice, 76),
        ]
        return "\n".join(
            [
                *[random_text(0, 9)] * 300,
                *(f" * {line}" for line in lines),
                random_text(1, 50),
            ]
        )

    rows = [(str(i), make_source_file(text)) for i, (_, text) in enumerate(TEMPLATES)]
    actual = index_by_id(scan_licenses(table(spark, FILES_SCHEMA, rows)), "path")
    assert [
        (actual[str(i)].license, text) for i, (_, text) in enumerate(TEMPLATES)
    ] == list(TEMPLATES)


def test_classifies_non_template_wording(spark):
    expected = {
        "This project is distributed under the MIT licence.": "MIT",
        "// Available under the terms of the GNU Lesser General Public License, version 2.1 or later": "LGPL-2.1",
        "Photos: CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Use of this code is governed by the Apache License, Version 2.0": "Apache-2.0",
        "(c) 2020 Example Press. All Rights Reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving license under the bridge.": None,
        "The distribution of lap times has a long tail, and the warranty has run out.": None,
        "He was released under the watch of a guard, with permission to work at MIT.": None,
    }
    actual = scan_licenses(
        table(spark, FILES_SCHEMA, [(text.replace("/", ""), text) for text in expected])
    )
    assert dict(actual.select("path", "license").collect()) == {
        text.replace("/", ""): expected[text] for text in expected
    }


def test_file_without_header_inherits_nearest_license_file(spark):
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache License, Version 2.0."
    tree = [
        (
            "LICENSE",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "license file",
            "LICENSE",
        ),
        ("a/LICENSE.md", mit, "MIT", "license file", "a/LICENSE.md"),
        ("a/x/y/deep.py", None, "MIT", "inherited", "a/LICENSE.md"),
        ("/a//x/own.py", apache, "Apache-2.0", "header", "/a//x/own.py"),
        ("a/x/license.py", "import os", "MIT", "inherited", "a/LICENSE.md"),
        ("a/v/COPYING", "Ask us first.", UNRECOGNISED, "license file", "a/v/COPYING"),
        ("a/v/w/lib.c", "", UNRECOGNISED, "inherited", "a/v/COPYING"),
        ("ab/other.py", "", ALL_RIGHTS_RESERVED, "inherited", "LICENSE"),
        ("b/LICENSE-MIT", mit, "MIT", "license file", "b/LICENSE-MIT"),
        ("b/LICENSE-APACHE", apache, "Apache-2.0", "license file", "b/LICENSE-APACHE"),
        ("b/dual.rs", "", "Apache-2.0", "inherited", "b/LICENSE-APACHE"),
        ("b/dual.rs", "", "Apache-2.0", "inherited", "b/LICENSE-APACHE"),
        (None, mit, "MIT", "header", None),
        *((None, text, None, None, None) for text in EDGE_CASE_TEXTS),
    ]
    actual = scan_licenses(
        table(
            spark,
            f"{FILES_SCHEMA}, id int, license int",
            [(*row[:2], 1, 2) for row in tree],
        )
    )
    assert actual.columns == [
        "path",
        "id",
        "license",
        "similarity",
        "evidence",
        "license_path",
    ]
    assert sorted_tuples(actual.drop("similarity")) == sorted_tuples(
        (path, 1, *expected) for path, _, *expected in tree
    )
    assert not re.search(
        "Python|InArrow|Cartesian",
        actual._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_is_tf_idf_cosine(spark):
    templates = [("A", "license one"), ("B", "license two")]
    (actual,) = scan_licenses(
        table(spark, FILES_SCHEMA, [("f", "License one one")]), templates, 0.1
    ).collect()
    idf, tf = 1 + math.log(2 / 1), 1 + math.log(2)
    cosine = (
        (1 + tf * idf**2 + idf**2)
        / math.hypot(1, tf * idf, idf, 2)
        / math.hypot(1, idf, idf)
    )
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine))


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).collect() == []
