"""Corpus operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import bpe, decontaminate, fingerprints, licenses, lines, pii, simhash, warc

WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_byte_pairs_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, own = Tokenizer.from_file(path), bpe.Codec(path)
    texts = ["", "It's 12 o'clock!!", "aaaaaaa Éé ΟΔΟΣ", "a<|endoftext|>b", "x" * 3000, "日本 🎉\n\tend"]
    for text, ids in zip(texts, own.encode(texts)):
        want = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == known.decode(want, skip_special_tokens=False)
    assert own.encode([None]) == [b""]


def test_every_code_point_is_read_as_the_library_does():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, own = Tokenizer.from_file(path), bpe.Codec(path)
    points = [c for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{chr(c)}a" for c in points[i:i + 97]) for i in range(0, len(points), 97)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids, ascii(text)


def test_simhash_groups_equal_comparing_all(spark):
    texts = [_text(1), _text(1), _text(2), None, "", _text(1) + " more", "one", _text(3)]
    found = {r.doc_id: r for r in simhash.groups(_docs(spark, texts)).collect()}
    prints = [simhash.simhash((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for p, g in zip(prints, group) if (p ^ q).bit_count() <= 2) for q in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_crowded_fingerprints_lose_no_link(spark):
    near = [0] + [1 << i for i in range(63)] + [3 << i for i in range(40)]
    pairs = simhash.links(spark.createDataFrame([(p,) for p in near], "fp long"))
    from tickframe.llm.components import components
    assert {r.component for r in components(pairs).collect()} == {0}


def test_later_copies_of_a_passage_go(spark):
    passage = _text(5, 54)
    texts = [_text(6) + "\n" + passage, _text(7) + "\n" + passage + "\n" + _text(8), None, "", "short"]
    kept = [r.text for r in lines.without_repeats(_docs(spark, texts)).sort("doc_id").collect()]
    assert kept == [texts[0], _text(7) + "\n" + _text(8), None, "", "short"]


def test_passages_around_a_frequent_line_go(spark):
    line = _text(9, 18).replace(".", "") + "."
    passages = [f"{_text(20 + k, 17)}.\n{line}\n{_text(60 + k, 17)}." for k in range(20)]
    texts = [line, *passages, *[f"{_text(100 + k)}.\n{p}" for k, p in enumerate(passages)]]
    kept = [r.text for r in lines.without_repeats(_docs(spark, texts)).sort("doc_id").collect()]
    assert kept == texts[:21] + [f"{_text(100 + k)}.\n" for k in range(20)]


def test_benchmark_items_are_found(spark):
    items = [(k, _text(100 + k, 30)) for k in range(8)] + [(8, None), (9, "two words")]
    texts = [_text(1), _text(2) + " " + items[3][1] + " " + _text(4), None, "two words"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(_docs(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 3)]


def test_archives_return_every_page(spark):
    big = "<p>" + "x" * 1200
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c", None), (4, "http://d", "é")]
    folder = tempfile.mkdtemp(prefix="archive-")
    index = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read(index, folder).collect()}
    assert {k: r.type for k, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response"}
    data = warc.record(1, "http://a", b"<p>", "0", None, "2024-01-01T00:00:00Z")
    head, block = warc.parse(data)
    assert head["WARC-Date"] == "2024-01-01T00:00:00Z" and head["Content-Type"] == "application/http;msgtype=response"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(b"Content-Length: 3\r\n\r\n<p>")
    assert found[1].refers_to == 2 and bytes(found[4].content) == "é".encode() and found[3].length == 0


def test_personal_data_and_licences(spark):
    texts = ["mail a.b@c.example.com or +1 (555) 555-0100", "ip 10.0.0.1 not 10.0.0.999", None, "Released under the MIT License."]
    docs = _docs(spark, texts)
    found = {r.doc_id: r.base_spans for r in pii.summary(docs).collect()}
    assert found == {0: "email:5:22,phone:26:43", 1: "ip:3:11", 2: "", 3: ""}
    named = [r[0] for r in docs.sort("doc_id").select(licenses.licenses(docs.text)).collect()]
    assert named[3] == ["MIT"] and not named[0] and not named[2]


def test_repeated_rows_and_secrets_in_personal_data(spark):
    # Made-up secrets: five long random ones teach the context in which the short one stands.
    texts = [f'token = "{k}f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fd{k}" mail a{k}@b.example' for k in range(6)] + ['token = "ab12cd34ef"']
    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in pii.summary(docs.union(docs)).distinct().collect()}
    assert len(found) == 7 and found[0].n_email == 1 and found[0].base_spans == "email:57:69"
    assert found[0].spans == "email:57:69,secret:9:50" and found[6].spans == "secret:9:19"


def test_short_licence_notices(spark):
    texts = {"Released under Apache-2.0.": "Apache-2.0", "Distributed under GPL version 3.": "GPL-3.0",
             "Released under CC-BY-4.0.": "CC-BY-4.0"}
    found = _docs(spark, texts).sort("doc_id").select(licenses.licenses(F.col("text"))).collect()
    assert [r[0] for r in found] == [[name] for name in texts.values()]


def test_everyday_licence_notices(spark):
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "# SPDX-License-Identifier: GPL-2.0-only\nx = 1": ["GPL-2.0"],
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": ["Apache-2.0", "MIT"], "It is dual licensed (MIT OR Apache-2.0).": ["Apache-2.0", "MIT"],
        "Licensed under GPL v3": ["GPL-3.0"], "It was released under the GPLv3.": ["GPL-3.0"], "Use it under MIT.": ["MIT"],
        "You may use it under the terms of the 3-clause BSD license.": ["BSD-3-Clause"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        "He got his degree in 1999. MIT. Then he left.": [], "MIT": [], "ISC\n": [], "She worked under MIT professors.": [],
        "The license of the driver (HIS OR HERS) had expired under the new law.": [], "Version 3, 29 June 2007": []}
    found = _docs(spark, texts).sort("doc_id").select(licenses.licenses(F.col("text"))).collect()
    assert [(t, r[0]) for t, r in zip(texts, found)] == list(texts.items())


GNU = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU {} as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{}1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{}2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL"""
THIRD = """3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
FULL_NOTICES = [
    ("MIT", """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"""),
    ("GPL-3.0", GNU.format(":", "General Public License", ",", 3)),
    ("GPL-2.0", GNU.format(";", "General Public License", ";", 2)),
    ("LGPL-3.0", GNU.format(":", "Lesser General Public License", ",", 3)),
    ("AGPL-3.0", GNU.format(":", "Affero General Public License", ",", 3)),
    ("Apache-2.0", """# Copyright 2020 Example
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law"""),
    ("Apache-2.0", """you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law"""),
    ("BSD-2-Clause", BSD.format("", "", "")), ("BSD-2-Clause", BSD.format("\n", "\n", "")),
    ("BSD-3-Clause", BSD.format("", "", THIRD)), ("BSD-3-Clause", BSD.format("\n", "\n", "\n" + THIRD)),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    *[(f"CC-{kind.upper()}-4.0", f"""This work is licensed under the Creative Commons {name} 4.0
International License. To view a copy of this license, visit
http://creativecommons.org/licenses/{kind}/4.0/ or send a letter to Creative
Commons, PO Box 1866, Mountain View, CA 94042, USA.""") for kind, name in [
        ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial")]],
]


def test_full_licence_notices(spark):
    texts = [text for _, text in FULL_NOTICES]
    found = _docs(spark, texts).sort("doc_id").select(licenses.licenses(F.col("text"))).collect()
    assert [r[0] for r in found] == [[name] for name, _ in FULL_NOTICES]


def test_words_weigh_as_often_as_they_stand(spark):
    texts = ["a b a c a", "d " * 4999 + "d", None, ""]
    found = fingerprints.word_weights(_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.weight) for r in found) == [(0, 1), (0, 1), (0, 3), (1, 5000), (2, 1), (3, 1)]
    assert {r.doc_id for r in found if r.word is None} == {2, 3}


def test_fingerprints_estimate_the_likeness(spark):
    texts = [_text(1, 400), _text(1, 400), _text(1, 200) + " " + _text(2, 200), None, ""]
    found = [r.samples for r in fingerprints.samples(_docs(spark, texts), ["doc_id"]).sort("doc_id").collect()]
    same = np.mean(np.array(found[0]) == np.array(found[2]))
    assert found[0] == found[1] and found[3] == found[4] and 0.1 < same < 0.95


@pytest.mark.parametrize("call", [simhash.groups, lines.without_repeats, pii.summary])
def test_empty_tables(spark, call):
    assert call(_docs(spark, ["x"]).limit(0)).count() == 0
