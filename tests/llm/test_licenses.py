"""Tests for license detection by cosine similarity and for license inheritance. All repositories are synthetic."""

import math
import textwrap

import pytest

from fieldmark.llm.license_texts import TEMPLATES
from fieldmark.llm.licenses import scan_licenses
from tests.llm.support import generate_text
from tests.support import as_dicts, as_tuples

FILES_SCHEMA = "repo string, path string, text string, License int, folder int"


def header(license_id):
    """Return source code with a header comment containing a copyright line and the rewrapped license text."""
    paragraphs = [
        textwrap.fill(paragraph, 60)
        for paragraph in TEMPLATES[license_id][0].strip().split("\n\n")
    ]
    comment = "\n\n".join(
        ["Copyright (c) 2019 A. N. Author. All rights reserved.", *paragraphs]
    )
    return (
        textwrap.indent(comment, "# ", lambda line: True)
        + "\n\nimport sys\nprint(sys.argv)\n"
    )


def test_identifies_every_license_template(frame):
    rows = [(license_id, "header.py", header(license_id)) for license_id in TEMPLATES]
    rows += [
        (license_id, "tag.c", f"// SPDX-License-Identifier: {license_id}\nint x;")
        for license_id in TEMPLATES
    ]
    rows += [
        (license_id, "footer.md", f"{generate_text(1, 200)}\n{texts[-1]}.")
        for license_id, texts in TEMPLATES.items()
    ]
    rows += [
        (
            "MIT",
            "long.txt",
            f"{generate_text(2, 200_000)}\nReleased under the MIT Licence.",
        )
    ]
    actual = as_tuples(
        scan_licenses(frame(FILES_SCHEMA, rows)), "repo", "path", "license", "origin"
    )
    assert actual == sorted(
        (license_id, path, license_id, "notice") for license_id, path, _ in rows
    )


def test_files_inherit_license_from_nearest_licensed_directory_in_same_repo(
    like_a_cluster, frame
):
    mit = TEMPLATES["MIT"][0]
    apache = TEMPLATES["Apache-2.0"][0]
    cases = [
        ("a", "LICENSE", mit, "MIT", "license_file", "LICENSE"),
        ("a", "main.py", "pass", "MIT", "inherited", "LICENSE"),
        ("a", "main.py", "pass", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            apache,
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "/lib//deep/er/x.py", None, "Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("a", "lib/own.py", header("GPL-2.0"), "GPL-2.0", "notice", "lib/own.py"),
        (
            "a",
            "library/license.py",
            "You need a driving licence.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "a",
            "vendor/LICENSE",
            "Ask the porter first.",
            "NOASSERTION",
            "license_file",
            "vendor/LICENSE",
        ),
        ("a", "vendor/y.py", "", "NOASSERTION", "inherited", "vendor/LICENSE"),
        (
            "a",
            "both/LICENSE-APACHE",
            apache,
            "Apache-2.0",
            "license_file",
            "both/LICENSE-APACHE",
        ),
        ("a", "both/LICENSE-MIT", mit, "MIT", "license_file", "both/LICENSE-MIT"),
        ("a", "both/z.py", "", "MIT", "inherited", "both/LICENSE-MIT"),
        ("a", None, None, "MIT", "inherited", "LICENSE"),
        ("b", "lib/x.py", "pass", None, None, None),
        (None, None, None, None, None, None),
    ]
    result_df = scan_licenses(
        frame(FILES_SCHEMA, [(*case[:3], 0, index) for index, case in enumerate(cases)])
    )
    assert result_df.columns == [
        "repo",
        "path",
        "folder",
        "license",
        "origin",
        "license_path",
        "similarity",
    ]
    actual = as_tuples(
        result_df, "folder", "repo", "path", "license", "origin", "license_path"
    )
    assert actual == [(index, *case[:2], *case[3:]) for index, case in enumerate(cases)]


def test_similarity_matches_tf_idf_cosine(frame):
    files_df = frame(FILES_SCHEMA, [("r", "LICENSE", "red fox runs")])
    (row,) = as_dicts(
        scan_licenses(
            files_df, {"A": ["red fox"], "B": ["red hen"]}, min_similarity=0.1
        )
    )
    common_idf, rare_idf, unseen_idf = (
        1 + math.log(3 / (1 + n_licenses)) for n_licenses in (2, 1, 0)
    )
    dot_product = common_idf**2 + 2 * rare_idf**2
    assert row["license"] == "A"
    assert row["similarity"] == pytest.approx(
        math.sqrt(dot_product / (dot_product + 2 * unseen_idf**2)), abs=1e-6
    )


def test_empty_input_returns_no_rows(frame):
    assert scan_licenses(frame(FILES_SCHEMA, [])).isEmpty()
