"""License detection tests. All files, authors and projects are fictional."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest

from depotlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from depotlens.llm.licenses import UNRECOGNISED, TemplateIndex, scan_licenses
from tests.llm.corpus import generate_prose, table, with_conflicting_columns

LICENSE_TEXTS = dict(reversed(TEMPLATES))
DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING THE IMPLIED WARRANTIES OF MERCHANTABILITY, ARE DISCLAIMED.
"""


def scan(spark, rows):
    files_df = table(spark, rows, "doc_id bigint, path string, text string")
    return scan_licenses(with_conflicting_columns(files_df))


def test_cosine_similarity_matches_manual_calculation():
    index = TemplateIndex([("A", "free use"), ("B", "paid use")])
    rare_idf = 1 + math.log(2)
    # Both contain "free", "use" and "free use"; the passage also has two out-of-vocabulary terms.
    dot_product = 2 * rare_idf**2 + 1
    assert index.nearest("Free use, Jo") == (
        "A",
        pytest.approx(math.sqrt(dot_product / (dot_product + 2))),
    )
    assert index.nearest("") == ("A", 0)


def test_every_template_matches_itself():
    index = TemplateIndex(TEMPLATES)
    assert all(index.nearest(text) == (license_id, 1) for license_id, text in TEMPLATES)


def test_detects_notices_at_any_position_without_false_positives(spark):
    copyright_line = "Copyright (c) 2019 Jo Example. All rights reserved.\n\n"
    cases = [
        (
            f"{generate_prose(1, 20_000)}\nReleased under the MIT License.\n{generate_prose(2, 50)}",
            "MIT",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Copyright 2020 Jo Example. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main() {}", "GPL-2.0"),
        (
            f"/* {copyright_line}{LICENSE_TEXTS['Apache-2.0']} */\nclass A {{}}",
            "Apache-2.0",
        ),
        *(
            (
                textwrap.indent(
                    f"{copyright_line}{LICENSE_TEXTS[name]}\n{DISCLAIMER}", "# ", bool
                )
                + "x = 1",
                name,
            )
            for name in (
                "BSD-2-Clause",
                "BSD-3-Clause",
                "GPL-2.0",
                "GPL-3.0",
                "LGPL-3.0",
            )
        ),
        (f"{generate_prose(3, 40)}\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        (copyright_line, ALL_RIGHTS_RESERVED),
        ("The pilot lost their licence and asked for permission to walk.", None),
        ("Released under the Frobnicator License.", None),
        (generate_prose(4, 300), None),
    ]
    actual = scan(spark, [(n, f"r/{n}", text) for n, (text, _) in enumerate(cases)])
    assert [row.license for row in sorted(actual.collect())] == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("stop", [".", ""])
def test_detects_every_template_inside_long_line(spark, stop):
    prefix, suffix = (
        generate_prose(seed, 2000, 2000).replace(".", stop) for seed in (5, 6)
    )
    notices = [" ".join(text.split()).removesuffix(".") + stop for _, text in TEMPLATES]
    rows = [
        (n, f"r/{n}", f"{prefix} {notice} {suffix}") for n, notice in enumerate(notices)
    ]
    actual = sorted(scan(spark, rows).collect())
    assert [row.license for row in actual] == [
        license_id for license_id, _ in TEMPLATES
    ]


def test_only_recognised_notice_in_long_line_overrides_directory_license(spark):
    cases = [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("All rights reserved. Released under the MIT License.", "MIT"),
        ("Licensed to you under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Available under the MIT License.", "MIT"),
        ("They got the new license.", "ISC"),
        ("The food was distributed under the terms of the new treaty", "ISC"),
        ("The land was sold with mineral rights reserved", "ISC"),
        ("Released under the Frobnicator License.", "ISC"),
    ]
    line_template = f"{generate_prose(7, 300, 300)} {{}} {generate_prose(8, 300, 300)}"
    rows = [
        (n, f"r/{n}", line_template.format(text)) for n, (text, _) in enumerate(cases)
    ]
    actual = sorted(
        scan(spark, [(-1, "r/LICENSE", LICENSE_TEXTS["ISC"]), *rows]).collect()
    )
    assert [row.license for row in actual[1:]] == [expected for _, expected in cases]


def test_files_inherit_from_nearest_license_file(strained):
    mit_text = f"MIT License\n\nCopyright (c) Jo Example\n\n{LICENSE_TEXTS['MIT']}\n{DISCLAIMER}"
    cases = [
        ("r/LICENSE", mit_text, "MIT", "r/LICENSE", "license_file"),
        ("r/a.py", "x = 1", "MIT", "r/LICENSE", "inherited"),
        ("r/a.py", "x = 1", "MIT", "r/LICENSE", "inherited"),
        ("r/license.py", None, "MIT", "r/LICENSE", "inherited"),
        ("./r//deep/er/b.py", "", "MIT", "r/LICENSE", "inherited"),
        (
            "r/lib/copying.txt",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "r/lib/copying.txt",
            "license_file",
        ),
        (
            "r/lib/LICENSE-MPL",
            LICENSE_TEXTS["MPL-2.0"],
            "MPL-2.0",
            "r/lib/LICENSE-MPL",
            "license_file",
        ),
        ("r/lib/x/c.py", "y = 2", "MPL-2.0", "r/lib/LICENSE-MPL", "inherited"),
        (
            "r/lib/d.py",
            "# Licensed under CC BY 4.0.",
            "CC-BY-4.0",
            "r/lib/d.py",
            "header",
        ),
        ("r/library/e.py", "z = 3", "MIT", "r/LICENSE", "inherited"),
        ("r/own/LICENCE.md", None, UNRECOGNISED, "r/own/LICENCE.md", "license_file"),
        ("r/own/f.py", "w = 4", UNRECOGNISED, "r/own/LICENCE.md", "inherited"),
        ("s/r/g.py", "v = 5", None, None, None),
        ("", "u = 6", None, None, None),
        (None, None, None, None, None),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, None, "header"),
        *((f"r/hot/{n}.py", "", "MIT", "r/LICENSE", "inherited") for n in range(300)),
    ]
    actual = scan(strained, [(None, path, text) for path, text, *_ in cases])
    actual = actual.select("path", "license", "license_path", "origin").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (path, *expected) for path, _, *expected in cases
    )


def test_root_license_file_applies_to_all_files(spark):
    actual = scan(
        spark,
        [(1, "LICENSE", LICENSE_TEXTS["ISC"]), (2, "a/b.c", ""), (3, "top.c", "")],
    )
    assert [row.license for row in actual.collect()] == ["ISC"] * 3
    assert scan(spark, []).count() == 0
