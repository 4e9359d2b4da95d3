"""Tests for license detection on wording not seen in training. All notices are synthetic."""

import random
import re

from tests.builders import collect_dicts
from tests.llm.corpora import create_documents_df, random_text
from wirehouse.llm import licenses
from wirehouse.llm.license_notices import (
    LICENSE_KEYWORD_PATTERN,
    NOTICES,
    ALL_RIGHTS_RESERVED,
)

UNSEEN_LICENSE_NOTICES = {
    "Our tool is free and comes with the MIT licence, see the file.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License');": "Apache",
    "Ships under the 3-clause BSD license.": "BSD",
    "You may copy it under the GNU General Public License, version 2 or later.": "GPL",
    "Covered by the GNU Lesser General Public License v2.1": "LGPL",
    "SERVER!! UNDER!! GNU!! AFFERO!! GENERAL!! PUBLIC!! LICENSE!!": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by A. Nobody, CC BY-SA 3.0": "CC-BY-SA",
    "Figures: CC BY-NC-SA 2.5": "CC-BY-NC",
    "Data set (CC BY 4.0).": "CC-BY",
    "The author has released into the public domain all of these maps.": "public-domain",
    "© 1999 Example Ltd. All Rights Reserved": ALL_RIGHTS_RESERVED,
    "All rights reserved.\nUse it under the MIT license.": "MIT",
    "His fishing license ran out last year.": "unknown",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "Apache scouts fought for their rights.": "unknown",
    "Nothing legal here.": None,
    "": None,
    None: None,
}


def test_all_known_notices_match_keyword_filter():
    assert all(
        re.search(LICENSE_KEYWORD_PATTERN, text.lower())
        for texts in NOTICES.values()
        for text in texts
    )


def test_classifies_license_family_of_known_and_unseen_notices(spark):
    rng = random.Random(1)
    expected = UNSEEN_LICENSE_NOTICES | {
        text: family for family, texts in NOTICES.items() for text in texts
    }
    expected[
        f"{random_text(rng, 50_000)} under the ISC license {random_text(rng, 50)}"
    ] = "ISC"
    texts = list(expected)
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    notices = licenses.find_notices(docs, licenses.fit_license_model(docs))
    report = collect_dicts(licenses.license_report(docs, notices))
    assert len(report) == len(texts) + 2
    rows_by_text = {texts[row["doc_id"] or 0]: row for row in report}
    assert {text: row["license"] for text, row in rows_by_text.items()} == expected
    licenses_by_text = {text: row["licenses"] for text, row in rows_by_text.items()}
    assert licenses_by_text["All rights reserved.\nUse it under the MIT license."] == [
        "MIT",
        ALL_RIGHTS_RESERVED,
    ]
    assert (
        licenses_by_text[None]
        == licenses_by_text["His fishing license ran out last year."]
        == []
    )
