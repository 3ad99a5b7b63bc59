import re
import runpy
import textwrap

from ledgersift import cli
from ledgersift.llm import jobs
from ledgersift.llm.license_rules import ALL_RIGHTS_RESERVED, SENTENCE_PATTERNS
from ledgersift.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, query

# The notices and their copyright holders are synthetic test data, based on the wording of public licenses.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example, Inc. All rights reserved.\n"
BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. All advertising materials mentioning features or use of this software must display an acknowledgement.",
    "4. Its name may not be used to endorse or promote products derived from this software.",
)
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS".'
GPL = (
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version. See the "
    "GNU Lesser General Public License for more details. You should have received a copy of the GNU General Public "
    "License."
)

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "a heading without a stop\nLICENCED UNDER THE APACHE LICENCE, V2": ["Apache-2.0"],
    f'{COPYRIGHT_NOTICE}Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "License: GPLv2+": ["GPL-2.0-or-later"],
    "Distributed under the GNU Affero General Public License.": ["AGPL-1.0-or-later"],
    "Text is available under the GNU Free Documentation License, Version 1.3.": [
        "GFDL-1.3-only"
    ],
    textwrap.indent(textwrap.fill(GPL, 50), " * "): ["LGPL-2.1-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Made available under the terms of the Eclipse Public License v1.0.": ["EPL-1.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Released under CC0. It is dedicated to the public domain.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This file is in the public domain.": ["LicenseRef-Public-Domain"],
    "Dual licensed under the MIT license or the Apache License 2.0.": [
        "MIT",
        "Apache-2.0",
    ],
    "Licensed under the ISC license. Parts are released under the 3-Clause BSD License.": [
        "ISC",
        "BSD-3-Clause",
    ],
    "// SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-or-later\nint main();": [
        "BSD-3-Clause",
        "GPL-2.0-or-later",
    ],
    COPYRIGHT_NOTICE + "\n".join(BSD_CLAUSES): ["BSD-4-Clause"],
    COPYRIGHT_NOTICE + "\n".join(BSD_CLAUSES[:3] + BSD_CLAUSES[4:]): ["BSD-3-Clause"],
    COPYRIGHT_NOTICE + "\n".join(BSD_CLAUSES[:3]): ["BSD-2-Clause"],
    "\n".join(reversed(BSD_CLAUSES)): [],
    f"MIT License\n\n{MIT}{MIT_NOTICE}{WARRANTY_DISCLAIMER}": ["MIT"],
    MIT + WARRANTY_DISCLAIMER: ["MIT-0"],
    f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies.": [
        "ISC"
    ],
    f"{ISC}. {WARRANTY_DISCLAIMER}": ["0BSD"],
    "Permission is granted to anyone to use this software for any purpose, including commercial applications. The "
    "origin of this software must not be misrepresented. Altered source versions must be plainly marked as such, and "
    "must not be misrepresented as being the original software.": ["Zlib"],
    "All rights reserved.": [ALL_RIGHTS_RESERVED],
    "© 2021 Example Ltd. All rights reserved.": [ALL_RIGHTS_RESERVED],
    "This is not licensed under the MIT License. It isn't released under the GPL either.": [],
    "She studied at MIT, and compared the MIT License with the GPL.": [],
}


def run_license_scan(spark, texts):
    return collect_sorted_by_id(
        scan_licenses(
            with_conflicting_columns(documents(spark, texts), "license", "licenses")
        )
    )


def test_detects_notices_and_covers_all_sentence_patterns(spark):
    rows = run_license_scan(spark, NOTICES)
    assert {text: row["licenses"] for text, row in zip(NOTICES, rows)} == NOTICES
    assert {sentence_id for row in rows for sentence_id in row["sentence_ids"]} == {
        *SENTENCE_PATTERNS,
        "unknown",
    }


def test_finds_most_restrictive_license_anywhere_in_long_text(spark):
    mit = "Released under the MIT License."
    long_text = "\n".join(
        [mit, generate_text(0, 200_000), "Licensed under CC BY-NC 4.0.", mit]
    )
    texts = [
        long_text,
        "Ask us for a license.",
        "SPDX-License-Identifier: WTFPL",
        "All rights reserved. License: MIT",
    ]
    assert [
        (row["license"], row["license_category"], row["n_unknown_sentences"])
        for row in run_license_scan(spark, texts)
    ] == [
        ("CC-BY-NC-4.0", "non_commercial", 0),
        (None, "unknown", 1),
        ("WTFPL", "unknown", 0),
        (ALL_RIGHTS_RESERVED, "proprietary", 0),
    ]


def test_extracts_all_licenses_from_long_spdx_tags(spark):
    # The tags and the LicenseRef names are synthetic test data.
    license_ids = "GPL-2.0-or-later LGPL-2.1-or-later BSD-3-Clause BSD-2-Clause CC-BY-SA-4.0 Apache-2.0 MIT".split()
    tags = [
        " AND ".join(license_ids),
        "(BSD-3-Clause OR Zlib) AND " * 5000 + "CC-BY-NC-4.0",
        "Zlib SPDX-License-Identifier: MPL-2.0",
        "LicenseRef" + "-part" * 5000,
    ]
    *rows, long_name_row = run_license_scan(
        spark, [f"// SPDX-License-Identifier: {tag}\nint main();" for tag in tags]
    )
    assert [(row["licenses"], row["license_category"]) for row in rows] == [
        (license_ids, "copyleft"),
        (["BSD-3-Clause", "Zlib", "CC-BY-NC-4.0"], "non_commercial"),
        (["Zlib", "MPL-2.0"], "weak_copyleft"),
    ]
    assert long_name_row["licenses"] == [tags[-1].upper()]


def test_regex_does_not_hang_or_overflow_on_long_tags_and_grants(spark):
    texts = [
        "SPDX-License-Identifier: " + "abcdefghijklmnop " * 5000,
        "Licensed under CC BY-NC-SA" + " nc" * 50_000,
    ]
    assert [row["licenses"] for row in run_license_scan(spark, texts)] == [
        [],
        ["CC-BY-NC-SA"],
    ]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(
                spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
            )
        )
    )
    actual = [
        (row["license"], row["license_category"], row["licenses"], row["sentence_ids"])
        for row in rows
    ]
    assert actual == [(None, "none", [], [])] * 2 * len(EDGE_CASE_TEXTS)
    assert run_license_scan(spark, []) == []


def test_job_finds_all_license_notices_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    result = jobs.document_licenses(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result))
    expected = query(
        medium_dir,
        "FROM documents WHERE regexp_matches(text, '(?i)license|rights res') ORDER BY doc_id",
    )
    assert (
        [row["doc_id"] for row in collect_sorted_by_id(result) if row["license"]]
        == expected["doc_id"].to_pylist()
        != []
    )


def test_scan_runs_from_cli(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setattr(
        "sys.argv", ["ledgersift.llm", "document_licenses", small_dir, str(tmp_path)]
    )
    runpy.run_module("ledgersift.llm", run_name="__main__")
    output_df = spark.read.parquet(str(tmp_path / "document_licenses"))
    assert collect_sorted_by_id(output_df) == collect_sorted_by_id(
        jobs.document_licenses(spark, small_dir)
    )
