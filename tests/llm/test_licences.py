"""Licence notices: wordings without a name, tags, wrapped headers, and ordinary text with the same words."""

from callwire.llm.licences import scan_licences, train

GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# It comes with a manual."""

# Made-up documents around usual notices.
CASES = [
    ("All rights reserved.", ["unknown"]),
    ("ordinary " * 300 + "All rights reserved. " + "ordinary " * 300, ["unknown"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: Apache-2.0\nimport os\nimport sys", ["Apache-2.0"]),
    ("SPDX-License-Identifier: EPL-2.0", ["unknown"]),
    (GNU_HEADER, ["GPL-3.0"]),
    (GNU_HEADER.replace("General", "Lesser General"), ["LGPL-3.0"]),
    ("Released under the MIT License\nLicensed under CC BY-NC 4.0", ["CC-BY-NC-4.0", "MIT"]),
    ("The cat sat on the mat.\nHe lost his driving license in spring.", []),
    ("The software was released in version 3.", []),
    ("", []),
    (None, []),
]


def test_every_notice_is_found(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert [found[i].licences for i in range(len(CASES))] == [licences for _, licences in CASES]
    assert all((r.n_notices > 0) == bool(r.licences) == (r.score is not None) for r in found.values())


def test_every_document_is_learnt_from(spark):
    """The model follows from the texts, not from the ids by which a part of them could be chosen."""
    ends = ["public", "file", "source", "software", "version", "agreement", "domain"]
    # Made-up sentences with words of notices.
    texts = [f"The {a} of the {b} is in the {c}." for a in ends for b in ends for c in ends] * 3
    models = []
    for first in (0, 1_000_000):
        docs = spark.createDataFrame([(first + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
        model, _, least = train(docs)
        models.append((model.coefficientMatrix.toArray(), least))
    assert abs(models[0][0] - models[1][0]).max() < 1e-3
    assert abs(models[0][1] - models[1][1]) < 1e-3
