import math
import random
import re
from collections import Counter
from itertools import pairwise
from textwrap import fill, indent

import pytest

from orderloom.llm.license_templates import LICENSE_TEXTS
from orderloom.llm.licenses import scan_licenses
from orderloom.skew.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import explain_plan
from tests.llm.helpers import collect_by_id, generate_text

FILE_SCHEMA = "repository string, path string, text string"
TEMPLATE_SCHEMA = "license string, text string"
# The copyright holder is fictional.
COPYRIGHT_HEADER = "Copyright (c) 2019 Example Widget Makers\n\n"
VERBOSE_NOTICE = (
    "Licensed under the MIT License. See LICENSE.txt in the project root for details."
)


def test_detects_licenses_in_license_files_and_rewrapped_headers(frame):
    rows = [
        (spdx_id, "LICENSE", COPYRIGHT_HEADER + text)
        for spdx_id, text in LICENSE_TEXTS.items()
    ]
    rows += [
        (
            spdx_id,
            "main.py",
            indent(COPYRIGHT_HEADER + fill(text, 70), "# ")
            + "\nimport os\nprint(os.name)",
        )
        for spdx_id, text in LICENSE_TEXTS.items()
    ]
    rows += [
        ("Apache-2.0", "a.c", "// SPDX-License-Identifier: Apache-2.0\nint main() {}"),
        (
            "CC-BY-SA-4.0",
            "b.md",
            f"{generate_text(random.Random(1), 90_000)} Licensed under CC BY-SA 4.0.",
        ),
        (
            "MIT",
            "c.ts",
            f"// {COPYRIGHT_HEADER}// All rights reserved.\n// {VERBOSE_NOTICE}",
        ),
        (
            "BSD-3-Clause",
            "COPYING",
            f"{COPYRIGHT_HEADER}All rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        ),
        (
            "GPL-2.0",
            "COPYING",
            f"\n GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n{COPYRIGHT_HEADER}",
        ),
    ]
    actual = scan_licenses(frame(rows, FILE_SCHEMA)).collect()
    assert len(actual) == len(rows)
    assert [row for row in actual if row.license != row.repository] == []
    assert all(row.license_path == row.path for row in actual)


def test_detects_notices_without_license_keyword(frame):
    rng = random.Random(3)
    notices = {
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Distributed under GPL-3.0.": "GPL-3.0",
        "Available under Apache-2.0.": "Apache-2.0",
        f"{generate_text(rng, 500)} Available under MPL-2.0. {generate_text(rng, 500)}": "MPL-2.0",
        'name = "widget"\nversion = "2.0"': "MIT",
    }
    rows = [("r", str(n), text) for n, text in enumerate(notices)]
    rows_by_path = collect_by_id(
        scan_licenses(
            frame([*rows, ("r", "LICENSE", LICENSE_TEXTS["MIT"])], FILE_SCHEMA)
        ),
        "path",
    )
    assert [rows_by_path[path].license for _, path, _ in rows] == list(notices.values())


def test_single_word_partial_match_counts_only_in_license_files(frame):
    cases = [
        ("a.txt", "Mit oder ohne Zucker?\nMit.", None),
        ("b.txt", "Mit, mit.", None),
        ("c.txt", "MIT", None),
        ("LICENSE", "MIT", "MIT"),
        ("README.md", "## License\n\nMIT", "MIT"),
        ("d.txt", "Mit.\nDas war alles.\nAvailable under Apache-2.0.", "Apache-2.0"),
        ("e.c", "// Unlicense", "Unlicense"),
    ]
    rows = [(path, path, text) for path, text, _ in cases]
    rows_by_path = collect_by_id(scan_licenses(frame(rows, FILE_SCHEMA)), "path")
    assert [
        (path, text, rows_by_path[path].license) for path, text, _ in cases
    ] == cases


def test_wrapped_headers_keep_every_line(frame):
    rows = [
        (
            spdx_id,
            str(width),
            indent(COPYRIGHT_HEADER + fill(text, width, break_long_words=False), "# "),
        )
        for spdx_id, text in LICENSE_TEXTS.items()
        for width in (25, 40, 60)
    ]
    first_line = "Frobnicator twiddles knobs, dials, levers, cranks, pedals: GNU Lesser"
    rows += [("LGPL-3.0", "a", f"{first_line}\nGeneral Public License, version 3")]
    body = "\nimport os\n" + "if a in files:\n  print(os.name)\n" * 50
    files_df = frame(
        [(spdx_id, path, text + body) for spdx_id, path, text in rows], FILE_SCHEMA
    )
    actual = scan_licenses(files_df).collect()
    assert [
        row for row in actual if row.license != row.repository or row.cosine < 0.999
    ] == []


def test_prefilter_keeps_all_lines_meeting_min_cosine(frame):
    rng = random.Random(4)
    templates = [(f"L{n}", " ".join(rng.choices("abcdef", k=4))) for n in range(5)]
    lines = [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(400)
    ]
    files_df = frame([("r", str(n), line) for n, line in enumerate(lines)], FILE_SCHEMA)

    def collect_matches(min_cosine):
        scanned_df = scan_licenses(
            files_df, frame(templates, TEMPLATE_SCHEMA), min_cosine=min_cosine
        )
        return sorted(scanned_df.where("cosine >= 0.5").collect())

    expected = collect_matches(0)
    assert len(expected) > 20
    assert collect_matches(0.5) == expected


def test_cosine_similarities_match_reference_tfidf(frame):
    rng = random.Random(2)
    texts = [" ".join(["license", *rng.choices("abcdefgh", k=12)]) for _ in range(30)]
    templates = {f"L{n}": text for n, text in enumerate(texts[:4])}

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def idf(term):
        return 1 + math.log(
            5
            / (1 + max(1, sum(term in count_terms(template) for template in texts[:4])))
        )

    def vectorize(text):
        vector = {
            term: (1 + math.log(n)) * idf(term) for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*vector.values()) for term, w in vector.items()}
        )

    files_df = frame([("r", str(n), text) for n, text in enumerate(texts)], FILE_SCHEMA)
    rows_by_path = collect_by_id(
        scan_licenses(
            files_df, frame(templates.items(), TEMPLATE_SCHEMA), min_cosine=0
        ),
        "path",
    )
    for n, text in enumerate(texts):
        cosines = {
            license_id: sum(
                weight * vectorize(template)[term]
                for term, weight in vectorize(text).items()
            )
            for license_id, template in templates.items()
        }
        assert rows_by_path[str(n)].license == max(cosines, key=cosines.get)
        assert rows_by_path[str(n)].cosine == pytest.approx(
            max(cosines.values()), abs=1e-6
        )


@pytest.mark.parametrize("broadcast_limit", [0, 10**7])
def test_files_inherit_license_from_nearest_ancestor_directory(
    frame, settings, broadcast_limit
):
    no_license = (None, None, None)
    cases = [
        ("r", "LICENSE", LICENSE_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        ("r", "a.py", None, "MIT", "inherited", "LICENSE"),
        ("r", "a.py", None, "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib/COPYING",
        ),
        (
            "r",
            "lib/LICENSE-MIT",
            LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "lib/LICENSE-MIT",
        ),
        ("r", "/lib//x/y/b.py", "", "ISC", "inherited", "lib/COPYING"),
        ("r", "lib/c.py", LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "header", "lib/c.py"),
        (
            "r",
            "library/license.py",
            "My driving licence ran out.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "odd/LICENSE.md",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "odd/LICENSE.md",
        ),
        ("r", "odd/d.py", "pass", "NOASSERTION", "inherited", "odd/LICENSE.md"),
        ("r", None, "pass", *no_license),
        ("other", "lib/e.py", "pass", *no_license),
        (None, "LICENSE", LICENSE_TEXTS["ISC"], "ISC", "license_file", "LICENSE"),
        (None, "f.py", "pass", *no_license),
    ]
    rows = [(*case[:3], n, "replaced") for n, case in enumerate(cases)]
    with settings({BROADCAST_LIMIT_SETTING: broadcast_limit}):
        scanned_df = scan_licenses(
            frame(rows, f"{FILE_SCHEMA}, directory int, license string")
        )
        assert not re.search(
            "Python|Arrow|NestedLoop|Cartesian", explain_plan(scanned_df)
        )
        actual_df = scanned_df.orderBy("directory").select(
            "license", "license_origin", "license_path"
        )
        assert actual_df.collect() == [case[3:] for case in cases]


def test_handles_empty_input(frame):
    assert scan_licenses(frame([], FILE_SCHEMA)).count() == 0
    files_df = frame([("r", "LICENSE", LICENSE_TEXTS["MIT"])], FILE_SCHEMA)
    assert (
        scan_licenses(files_df, frame([], TEMPLATE_SCHEMA)).first().license
        == "NOASSERTION"
    )
