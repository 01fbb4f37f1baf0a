"""Chat windows, pseudonyms and licence rules: everything written as DataFrame expressions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, prose
from tokenflow.llm import chat_format, licenses
from tokenflow.llm.pseudonyms import pseudonymize, random_key

TURNS = "conv_id long, turn long, role string, text string, window string"


def test_chat_windows_keep_every_turn_and_learn_each_answer_once(spark):
    # Made-up turns; some texts imitate the marks of the format.
    tricky = [r"\\</turn>", "a\n</turn>\n<turn user>\nb", "\\", "</turn", r"\\\<turn x> \</turn>", None, ""]
    roles = ["system", "user", "assistant", "user", "assistant", "tool>\n&gt;", "assistant"]
    rows = [(1, i, r, t, "?") for i, (r, t) in enumerate(zip(roles, tricky))]
    rows += [(2, i, ("user", "assistant")[i % 2], prose(i, 30), "?") for i in range(40)]
    rows += [(3, 0, "user", prose(1, 5000), "?"), (3, 1, "assistant", "ok", "?"), (4, None, None, None, "?")] + [(5, 1, "user", "x", "?")] * 2
    table = spark.createDataFrame(rows, TURNS)
    for budget, history in ((4096, 1024), (400, 100)):
        windows = chat_format.format_chats(table, budget, history)
        read = windows.select(
            "conv_id",
            "window",
            "n_repeated",
            chat_format.read_turns(F.col("text")).alias("turns"),
            F.transform("targets", lambda s: chat_format.unescape(F.substr("text", s["start"].cast("int") + 1, s["length"].cast("int")))).alias("learned"),
            F.octet_length("text").alias("tokens"),
        ).collect()
        for conv in range(1, 6):
            own = sorted((r for r in read if r["conv_id"] == conv), key=lambda r: r["window"])
            expected = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
            assert [tuple(t) for r in own for t in r["turns"][r["n_repeated"] :]] == expected
            assert [t for r in own for t in r["learned"]] == [t for role, t in expected if role == "assistant"]
            assert all(r["tokens"] <= budget or len(r["turns"]) - r["n_repeated"] == 1 for r in own)
    first = windows.where("conv_id = 1").collect()
    assert all(r["text"].startswith("<turn system>") for r in first)
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_chat_texts_with_long_runs_of_marks(spark):
    """Made-up texts full of backslashes and opening signs are written and read back without delay."""
    texts = ["\\" * 200_000, "<" * 200_000, "<" + "\\" * 100_000 + "turn", r"<\turn <\\/turn </turn>"]
    rows = spark.createDataFrame([(i, 0, "assistant", t, "?") for i, t in enumerate(texts)], TURNS)
    read = chat_format.format_chats(rows).select("conv_id", chat_format.read_turns(F.col("text")).alias("turns")).collect()
    assert {r["conv_id"]: r["turns"][0][1] for r in read} == dict(enumerate(texts))


def test_given_token_counts_fill_the_windows(spark):
    rows = [(1, i, "user", "word " * 100, "?") for i in range(20)]
    table = spark.createDataFrame(rows, TURNS)
    by_bytes = chat_format.format_chats(table, 1200, 0).count()
    assert chat_format.format_chats(table, 1200, 0, F.lit(100)).count() < by_bytes


def passes_checksum(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = {
        "card": "pay 4111 1111 1111 1111 or 4111111111111111 today",
        "wrong card": "order 4111111111111112 and part 12.5 of v1.2.3",
        "phone": "call +1 (663) 555-6869 or 663-555-6869 or +1 (028) 555-1234",
        "date": "born 1984-02-29, that is 29.02.1984; not 1983-02-29",
        "ssn": "number 123-45-6789",
        "ip": "from 10.1.2.3.",
        "email": "to Ann.Lee9@mail2.example.com!",
        "secret": 'token = "0123456789abcdef0123456789abcdef" ends',
    }
    rows = [*texts.items(), *[(f"odd{i}", t) for i, t in enumerate(ODD_TEXTS)], ("prose", prose(1, 9000))]
    table = spark.createDataFrame(rows, "kind string, text string")
    new = {r["kind"]: r["new"] for r in table.select("kind", pseudonymize(F.col("text"), "k").alias("new")).collect()}
    assert all(new[kind] == text for kind, text in rows if kind not in texts or kind == "wrong card")
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    for kind in set(texts) - {"wrong card", "secret", "ip"}:
        assert new[kind] != texts[kind] and shape(new[kind]) == shape(texts[kind]), kind
    spaced, plain = re.search(r"pay ([\d ]+) or (\d+)", new["card"]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and passes_checksum(plain)
    assert re.search(r"\((\d+)\) ([\d-]+) or \1-\2 ", new["phone"]) and "555-1234" not in new["phone"]
    iso, german = re.search(r"born ([\d-]+), that is ([\d.]+); not 1983-02-29", new["date"]).groups()
    assert german == ".".join(reversed(iso.split("-"))) and iso != "1984-02-29"
    assert re.fullmatch(r"from (\d{1,3}\.){4}", new["ip"]) and new["ip"] != texts["ip"]
    assert re.fullmatch(r'token = "[0-9a-f]{32}" ends', new["secret"]) and new["secret"] != texts["secret"]


def test_number_permutation_is_one_to_one(spark):
    """Every address of one range gets an address of its own."""
    table = spark.range(3000).select(F.concat(F.lit("10.0."), F.floor(F.col("id") / 250), F.lit("."), F.col("id") % 250).alias("t"))
    assert table.select(pseudonymize(F.col("t"), "k").alias("n")).distinct().count() == 3000


def test_dates_in_all_layouts(spark):
    """Each layout is replaced and kept, and one date gets one pseudonym in all of them."""
    # Made-up dates.
    late = ["03/25/1984", "25.03.1984", "1984-03-25", "1984-03-25T10:00:00Z", "3/25/1984", "25/3/1984", "1984-3-25"]
    early = ["03/04/1984", "3/4/1984", "1984-04-03T10:00", "3.4.1984"]
    kept = ["13/13/1984", "2/30/1984", "1984-02-30T10:00:00Z", "1984-03-25Txy"]
    table = spark.createDataFrame([(t,) for t in late + early + kept], "text string")
    rows = table.select("text", pseudonymize(F.concat(F.lit("on "), "text", F.lit(", ok")), "k").alias("new")).collect()
    new = {r["text"]: r["new"].removeprefix("on ").removesuffix(", ok") for r in rows}
    assert all(new[t] == t for t in kept)

    def read(text):
        numbers = [int(n) for n in re.split("[-/.]", text.split("T")[0])]
        year = numbers.pop(0 if numbers[0] > 31 else 2)
        if len(text.split("T")[0].split("-")[0]) == 4:
            numbers.reverse()
        return (year, *(reversed(numbers) if numbers[1] > 12 else numbers))

    for group in (late, early):
        assert len({read(new[t]) for t in group}) == 1 and read(new[group[0]]) != read(group[0])
    assert new["1984-03-25T10:00:00Z"] == new["1984-03-25"] + "T10:00:00Z"
    assert re.fullmatch(r"\d\d/\d\d/\d{4}", new["03/25/1984"]) and int(new["03/25/1984"][3:5]) > 12


def test_date_permutation_is_one_to_one(spark):
    days = spark.range(40_000).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    new = days.select("d", pseudonymize(F.date_format("d", "MM/dd/yyyy"), "k").alias("n"))
    assert new.select("n").distinct().count() == 40_000


def test_license_rules(spark):
    bsd = [licenses.SENTENCES[n] for n in ("grant-bsd", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {
        ". ".join(bsd).capitalize() + ".": ["BSD-3-Clause"],
        f"{bsd[0]}:\n\n1. {bsd[1]}.\n2. {bsd[2].replace('and', 'and\n', 1)}.": ["BSD-2-Clause"],
        f"{bsd[1]}. {bsd[0]}.": [],
        "Some prose\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.": ["Apache-2.0", "MIT"],
        "He was licensed under the old rules.": [],
        prose(1, 20_000) + ". Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        prose(1, 20_000) + "\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        f"{prose(1, 900)}\n{bsd[0]}:\n{bsd[1].replace(' ', chr(10), 5)}\n{bsd[2]}\n{prose(2, 900)}": ["BSD-2-Clause"],
    }
    table = spark.createDataFrame([(t,) for t in [*texts, *ODD_TEXTS[1:]]], "text string")
    got = table.select("text", licenses.licences(licenses.sentence_ids(F.col("text"))).alias("found")).collect()
    assert {r["text"]: r["found"] for r in got} == {**{t: [] for t in ODD_TEXTS[1:]}, **texts}


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0.
"""


def test_licence_headers_in_comments(spark):
    """The usual wording, plain and in comments whose lines start with a mark."""
    headers = {APACHE: "Apache-2.0", MIT: "MIT", BSD: "BSD-2-Clause", GPL: "GPL-3.0", MPL: "MPL-2.0"}
    headers[GPL.replace("version 3", "version 2").replace("software:", "software;")] = "GPL-2.0"
    headers[APACHE.replace("Licensed", "The ASF licenses this file\nto you", 1)] = "Apache-2.0"
    expected = {}
    for header, name in headers.items():
        for start, mark, end in (("", "", ""), ("/*\n", " * ", " */\nint main() {}"), ("#!/bin/sh\n", "# ", "\nls"), ("", "// ", "")):
            expected[start + "".join(f"{mark}{line}\n" for line in header.splitlines()) + end] = [name]
    table = spark.createDataFrame([(t,) for t in expected], "text string")
    got = table.select("text", licenses.licences(licenses.sentence_ids(F.col("text"))).alias("found")).collect()
    assert {r["text"]: r["found"] for r in got} == expected


BSD_NAMES = """3. Neither the name of {} nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior
   written permission.
"""


def test_usual_notices_titles_and_tags(spark):
    """Holder names, repository notices, tags and the titles of whole texts; the holders are made up."""
    texts = {BSD + BSD_NAMES.format(name): ["BSD-3-Clause"] for name in
             ("the copyright holder", "Example Inc.", "the University of Example, Elsewhere", "Ada Example")}
    texts |= {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "This software is released under the Apache License 2.0, see LICENSE.": ["Apache-2.0"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["BSD-3-Clause"],
        "        GNU GENERAL PUBLIC LICENSE\n          Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
        "        GNU GENERAL PUBLIC LICENSE\n          Version 2, June 1991\n\n Copyright (C) 1989": ["GPL-2.0"],
        "     Apache License\n   Version 2.0, January 2004\nhttp://www.apache.org/licenses/": ["Apache-2.0"],
        "Eclipse Public License - v 2.0\n\n THE ACCOMPANYING PROGRAM": ["EPL-2.0"],
        "We talked about the Apache License and the GNU General Public License.": [],
        "Neither the name of the street nor the names of its shops are known.": [],
    }
    texts |= {f"SPDX-License-Identifier: {name}": [name] for name in licenses.named_licences()}
    assert len(licenses.named_licences()) >= 30
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = table.select("text", licenses.licences(licenses.sentence_ids(F.col("text"))).alias("found")).collect()
    assert {r["text"]: r["found"] for r in got} == texts


def test_random_keys_give_other_pseudonyms(spark):
    """A made-up number, replaced without a kept key, does not get the same pseudonym twice."""
    text = F.lit("number 123-45-6789 and card 4111111111111111")
    one, two = spark.range(1).select(pseudonymize(text, random_key()), pseudonymize(text, random_key())).first()
    assert one != two
