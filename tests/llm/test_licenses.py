from tarmac.llm.license_templates import TEXTS
from tarmac.llm.licenses import find_licenses


def test_notices_are_found_line_by_line(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "text\nreleased under the MIT license\nmore"), (2, "under the bridge")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {1: ["MIT"], 2: []}
    assert all(not r.licenses for r in find_licenses(odd_docs).collect())
    assert find_licenses(no_docs).count() == 0


def test_notices_are_found_inside_lines_and_across_them(spark):
    texts = ["This project is released under the MIT License. See LICENSE for details.",
             "# Licensed under the Apache\n# License, Version\n# 2.0.", "word " * 500 + "under the MIT License " + "word " * 500,
             "The license of MIT students was released under pressure."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: ["MIT"], 3: []}


def test_common_licenses_and_versions_are_told_apart(spark):
    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {0}\n"
              "# as published by the Free Software Foundation; either version {1}\n# of the License, or (at your option) any "
              "later version.")
    full = {x.license: x.text for x in TEXTS if x.license in ("MIT", "MIT-0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD")}
    texts = [("Licensed under the MIT License.", "MIT"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
             ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
             ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
             ("Released under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
             ("Licensed under the Apache License, Version 1.1", None), ("Available under the 3-clause BSD licence", "BSD-3-Clause"),
             ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ('{"license": "MIT"}', "MIT"), ("License: MIT-0", "MIT-0"),
             (header.format("General Public License", 2), "GPL-2.0"), (header.format("Affero General Public License", 3), "AGPL-3.0"),
             ("This software is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
             *((f"Copyright (c) 2020 Some One\n\n{text}\n\nMore text.", name) for name, text in full.items())]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == {i: [name] if name else [] for i, (_, name) in enumerate(texts)}


def test_everyday_notices(spark):
    both = ["Apache-2.0", "MIT"]
    texts = [("Licensed under either of Apache License, Version 2.0 or MIT license at your option", both),
             ("This code is MIT licensed.", ["MIT"]), ("License: Apache 2.0", ["Apache-2.0"]), ("License: GPLv3", ["GPL-3.0"]),
             ("Creative Commons Attribution-ShareAlike License 4.0", ["CC-BY-SA-4.0"]),
             ("// SPDX-License-Identifier: MIT OR Apache-2.0", both),
             ("SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)", ["BSD-3-Clause", "GPL-2.0"]),
             ("This is not released under the MIT License.", []), ("It is no longer MIT licensed.", []),
             ("This is not only released under the MIT License.", ["MIT"]), ("Ask MIT or Apache 2.0 users.", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {i: names for i, (_, names) in enumerate(texts)}


def test_long_wordings_may_differ_anywhere_but_in_the_version(spark):
    full = {x.license: " ".join(x.text.split()) for x in TEXTS if x.license in ("MIT", "BSD-2-Clause", "BSD-3-Clause")}
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as issued by the Free Software Foundation; either version {0} of the License, or (at your "
              "option) any later version.")
    texts = [(full["MIT"].replace("subject to the following conditions", "on these conditions"), ["MIT"]),
             (full["BSD-2-Clause"].replace("THIS SOFTWARE IS PROVIDED", "THIS PROGRAM IS PROVIDED"), ["BSD-2-Clause"]),
             (full["BSD-3-Clause"].replace("prior written permission", "written permission"), ["BSD-3-Clause"]),
             (header.format(2), ["GPL-2.0"]), (header.format(3), ["GPL-3.0"]), (header.format(4), [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {i: names for i, (_, names) in enumerate(texts)}
