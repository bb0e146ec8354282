"""Test license detection on synthetic notices based on standard license wording."""

from tests.llm.support import make_documents, make_documents_from_texts, generate_text
from tests.support import read_table_records, collect_sorted_rows
from vacantia.llm.license_rules import STANDARD_RULES, LicenseRules
from vacantia.llm.licenses import scan_licenses
from vacantia.llm.queries import document_licenses

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example, Inc. All rights reserved.\n\n"
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary\n *    form must reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor those of its contributors may be used to
 *    endorse or promote products derived from this software without prior written permission.\n"""
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """# This library is free software; you can redistribute it and/or modify it under
# the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License{}."""
OR_LATER = ", or (at your option) any later version"


def scan_licenses_by_text(spark, texts, rules=STANDARD_RULES):
    rows = collect_sorted_rows(
        scan_licenses(make_documents_from_texts(spark, texts), rules),
        "doc_id",
        "licenses",
    )
    return {texts[doc_id]: licenses for doc_id, licenses in rows}


def test_detects_license_when_sentences_match_rule_order(spark):
    cases = {
        COPYRIGHT_NOTICE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
        COPYRIGHT_NOTICE
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "An ordinary remark. "
        + BSD_BINARY_CLAUSE
        + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER: [],
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + "You may not distribute it on Sundays. "
        + WARRANTY_DISCLAIMER: [],
        COPYRIGHT_NOTICE + MIT: ["MIT"],
        MIT.partition("\n\n")[0]: [],
        GNU.format("", 2, OR_LATER): ["GPL-2.0-or-later"],
        GNU.format("", 3, ""): ["GPL-3.0-only"],
        GNU.format("Lesser ", 2.1, OR_LATER): ["LGPL-2.1-or-later"],
        GNU.format("Affero ", 3, ""): ["AGPL-3.0-only"],
    }
    assert scan_licenses_by_text(spark, list(cases)) == cases


def test_detects_spelling_variants_of_short_notices(spark):
    cases = {
        "LICENCED UNDER THE APACHE LICENCE, V2.0": ["Apache-2.0"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main();": [
            "GPL-3.0-or-later"
        ],
        "Released under GPLv2.": ["GPL-2.0-only"],
        "Dual licensed under Apache 2.0 or MIT. Released under MIT.": [
            "Apache-2.0",
            "MIT",
        ],
        "Licensed under Creative Commons Attribution-ShareAlike 3.0.": ["CC-BY-SA-3.0"],
        "no stop here\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        COPYRIGHT_NOTICE: ["LicenseRef-All-Rights-Reserved"],
        "This is not licensed under the MIT License.": [],
        "They studied at MIT and hold a driving licence.": [],
        f"{generate_text(1, 200_000)} Released under the MIT License.": ["MIT"],
        "license " * 50_000 + "\n" + " " * 50_000: [],
    }
    assert scan_licenses_by_text(spark, list(cases)) == cases


def test_reports_edge_case_rows_and_unknown_sentences(spark):
    notice_row = (3, "A licence fee applies. All rights reserved.")
    result_df = scan_licenses(
        make_documents(spark, [(None, "x"), (1, None), (2, ""), notice_row, notice_row])
    )
    expected_row = (
        3,
        ["LicenseRef-All-Rights-Reserved"],
        ["unknown", "all_rights_reserved"],
        1,
    )
    assert collect_sorted_rows(result_df) == [
        (None, [], [], 0),
        (1, [], [], 0),
        (2, [], [], 0),
        *[expected_row] * 2,
    ]
    assert scan_licenses(make_documents_from_texts(spark, [])).collect() == []


def test_supports_custom_rules(spark):
    rules = LicenseRules(["beer"], {"offer": "buy me a beer"}, [("Beerware", "offer")])
    assert scan_licenses_by_text(spark, ["Buy me\na BEER!"], rules) == {
        "Buy me\na BEER!": ["Beerware"]
    }


def test_every_rule_uses_known_sentences():
    sentence_names = {
        name.removesuffix("?")
        for _, rule in STANDARD_RULES.rules
        for name in rule.split()
    }
    assert sentence_names <= set(STANDARD_RULES.sentences)


def test_detects_all_license_notices_in_sample_data(spark, sample_dir):
    license_by_notice = {
        "licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in row["text"]
        ]
        for row in read_table_records(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                document_licenses(spark, sample_dir), "doc_id", "licenses"
            )
        )
        == expected
    )
