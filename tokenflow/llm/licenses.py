"""Licence recognition by the sentences of licence texts and notices.

Every sentence of a document is normalised and looked up among known licence
sentences.  A document then reads as a short sequence of sentence identifiers, and
a licence is an ordered rule over such sequences: its sentences in order, other
sentences allowed between them.  Longer rules go first and use up their sentences,
so a three-clause licence is not also reported as the two-clause one it contains.

The known sentences are a fixed table inside the expressions; nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that notices use, and the licence each means.
NAMES = {
    "the mit license": "MIT",
    "mit": "MIT",
    "the isc license": "ISC",
    "the apache license version 2 0": "Apache-2.0",
    "the apache license 2 0": "Apache-2.0",
    "apache 2 0": "Apache-2.0",
    "the bsd 2 clause license": "BSD-2-Clause",
    "the bsd 3 clause license": "BSD-3-Clause",
    "the gnu general public license version 2": "GPL-2.0",
    "the gnu general public license version 3": "GPL-3.0",
    "the gnu lesser general public license version 2 1": "LGPL-2.1",
    "the gnu lesser general public license version 3": "LGPL-3.0",
    "the gnu affero general public license version 3": "AGPL-3.0",
    "the mozilla public license version 2 0": "MPL-2.0",
    "the eclipse public license 1 0": "EPL-1.0",
    "the eclipse public license 2 0": "EPL-2.0",
    "the boost software license version 1 0": "BSL-1.0",
    "the sil open font license version 1 1": "OFL-1.1",
    "the zlib license": "Zlib",
    "the unlicense": "Unlicense",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "cc by nc sa 4 0": "CC-BY-NC-SA-4.0",
    "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
    "cc0 1 0": "CC0-1.0",
}
# How a notice introduces the name.
OPENINGS = ("licensed under", "released under", "distributed under", "available under", "this work is licensed under")

# What may stand before and after a notice in the same sentence.
LEAD_IN = r"(?:this (?:project|software|program|library|package|code|file|repository) is[ \n]+)?"
FOLLOW_UP = r"(?:[ \n]+see (?:the )?(?:file )?(?:licen[sc]e|copying)[^\n]*)?"

# Title lines of whole licence texts, and the licence each names.
TITLES = {
    "apache license version 2 0 january 2004": "Apache-2.0",
    "gnu general public license version 2 june 1991": "GPL-2.0",
    "gnu general public license version 3 29 june 2007": "GPL-3.0",
    "gnu lesser general public license version 2 1 february 1999": "LGPL-2.1",
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3.0",
    "gnu affero general public license version 3 19 november 2007": "AGPL-3.0",
    "mozilla public license version 2 0": "MPL-2.0",
    "eclipse public license v 1 0": "EPL-1.0",
    "eclipse public license v 2 0": "EPL-2.0",
    "boost software license version 1 0 august 17th 2003": "BSL-1.0",
    "sil open font license version 1 1 26 february 2007": "OFL-1.1",
    "european union public licence v 1 2": "EUPL-1.2",
    "the artistic license 2 0": "Artistic-2.0",
    "microsoft public license ms pl": "MS-PL",
    "common development and distribution license cddl version 1 0": "CDDL-1.0",
    "open software license v 3 0": "OSL-3.0",
    "do what the fuck you want to public license": "WTFPL",
    "cc0 1 0 universal": "CC0-1.0",
    "creative commons attribution 4 0 international public license": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0 international public license": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4 0 international public license": "CC-BY-NC-4.0",
    "creative commons attribution noncommercial sharealike 4 0 international public license": "CC-BY-NC-SA-4.0",
    "creative commons attribution noderivatives 4 0 international public license": "CC-BY-ND-4.0",
    "creative commons attribution noncommercial noderivatives 4 0 international public license": "CC-BY-NC-ND-4.0",
}

# Headers of source files that say more than a plain notice, and the licence each means.
HEADERS = {
    "licensed under the apache license version 2 0 the license": "Apache-2.0",
    "licensed to you under the apache license version 2 0 the license": "Apache-2.0",
    "the asf licenses this file to you under the apache license version 2 0 the license": "Apache-2.0",
}

# Sentences of whole licence texts, normalised, by identifier.
SENTENCES = {
    "grant-mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction including without"
    " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    " and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "keep-notice": "the above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the software",
    "grant-isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
    " hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "grant-bsd": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and"
    " the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and"
    " the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation either version 3 of the license or at your"
    " option any later version",
    "gpl-free-2": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation either version 2 of the license or at your"
    " option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even"
    " the implied warranty of merchantability or fitness for a particular purpose",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "grant-zlib": "permission is granted to anyone to use this software for any purpose including commercial"
    " applications and to alter it and redistribute it freely subject to the following restrictions",
    "grant-postgresql": "permission to use copy modify and distribute this software and its documentation for any"
    " purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and"
    " this paragraph and the following two paragraphs appear in all copies",
    "grant-0bsd": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
    " hereby granted",
    "lgpl-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu"
    " lesser general public license as published by the free software foundation either version 2 1 of the license or at"
    " your option any later version",
    "agpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " affero general public license as published by the free software foundation either version 3 of the license or at"
    " your option any later version",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Words of a sentence in whose place a text may name someone, in one to fifteen words.
NAMED_HOLDERS = {"bsd-names": "the copyright holder"}

# Ordered rules over whole texts, longest first.
RULES = (
    ("BSD-3-Clause", ("grant-bsd", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("grant-bsd", "bsd-source", "bsd-binary")),
    ("MIT", ("grant-mit", "keep-notice")),
    ("Apache-2.0", ("notice-Apache-2.0", "apache-comply")),
    ("GPL-3.0", ("gpl-free", "gpl-hope")),
    ("GPL-2.0", ("gpl-free-2", "gpl-hope")),
    ("GPL-3.0", ("gpl-free",)),
    ("GPL-2.0", ("gpl-free-2",)),
    ("ISC", ("grant-isc",)),
    ("0BSD", ("grant-0bsd",)),
    ("Zlib", ("grant-zlib",)),
    ("PostgreSQL", ("grant-postgresql",)),
    ("LGPL-2.1", ("lgpl-free",)),
    ("AGPL-3.0", ("agpl-free",)),
    ("MPL-2.0", ("mpl-subject",)),
    ("Unlicense", ("unlicense",)),
)


def named_licences() -> list[str]:
    """The licences that a notice, a title or an identifier tag can name."""
    return list(dict.fromkeys([*NAMES.values(), *TITLES.values(), *(licence for licence, _ in RULES)]))


def tags() -> dict[str, str]:
    """The identifier tags of source files, normalised, and the licence each names."""
    out = {}
    for licence in named_licences():
        for ending in ("", "-only", "-or-later") if "GPL" in licence else ("",):
            words = re.sub(r"[^a-z0-9]+", " ", f"{licence}{ending}".lower())
            out[f"spdx license identifier {words}"] = licence
    return out


def known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier: the notices, one per opening and name, titles, tags and the texts' sentences."""
    notices = {f"{opening} {name}": licence for name, licence in NAMES.items() for opening in OPENINGS}
    named = notices | HEADERS | TITLES | tags()
    return {sentence: f"notice-{licence}" for sentence, licence in named.items()} | {
        sentence: name for name, sentence in SENTENCES.items()
    }


def ordered_rules() -> list[tuple[str, tuple[str, ...]]]:
    return [*RULES, *((licence, (f"notice-{licence}",)) for licence in named_licences())]


def any_holder() -> dict[str, str]:
    """The sentences that name someone, as patterns for any name."""
    name = r"(?:[\p{L}\p{N}]+[ \n]+){0,14}?[\p{L}\p{N}]+"
    return {identifier: SENTENCES[identifier].replace(words, name) for identifier, words in NAMED_HOLDERS.items()}


def normalized(sentence: Column) -> Column:
    """Lower case, with single spaces for all else than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order.

    A known sentence starts and ends at a line break, at ``. ! ? ; :`` before white
    space or a quote, or after a list mark.  Between its words may stand anything but
    letters and digits, so it may run over several lines of a comment block, whatever
    text without a sentence end surrounds it.  Notices may say what they are about
    ("this project is ...") and where to read on ("... see the LICENSE file").
    """
    table = known_sentences()
    known = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
    ends = r"[.!?;:]+(?=[\s\"')]|$)|\n[^\p{L}\p{N}\n]*[0-9a-z][.)]\s"
    lines = F.regexp_replace(F.regexp_replace(F.lower(text), ends, "\n"), r"[^\p{L}\p{N}\n]+", " ")
    # Longest first, since one sentence may begin with another.
    sentences = [*any_holder().values(), *sorted(table, key=len, reverse=True)]
    any_known = "|".join(re.sub(r"(?<!\[) ", r"[ \\n]+", s) for s in sentences)
    found = F.regexp_extract_all(lines, F.lit(rf"(?m)^ ?{LEAD_IN}({any_known}){FOLLOW_UP} ?$"), F.lit(1))

    def identifier(sentence: Column) -> Column:
        words = normalized(sentence)
        return F.coalesce(known[words], *(F.when(words.rlike(f"^{p}$"), name) for name, p in any_holder().items()))

    return F.transform(found, identifier)


def licences(ids: Column) -> Column:
    """The licences whose rules match a sequence of sentence identifiers, as a sorted array.

    The sequence is written as one line, ``|a|b|``.  A rule that matches takes its
    sentences out before the next one is tried.
    """
    between = r"((?:\|[^|]+\|)*?)"
    line = F.array_join(F.transform(ids, lambda name: F.concat(F.lit("|"), name, F.lit("|"))), "")
    start = F.struct(line.alias("line"), F.array().cast("array<string>").alias("found"))
    patterns = []
    for licence, names in ordered_rules():
        pattern = between.join(rf"\|{name}\|".replace(".", r"\.") for name in names)
        left = "".join(f"${place}" for place in range(1, len(names)))
        patterns.append(F.struct(F.lit(licence).alias("licence"), F.lit(pattern).alias("pattern"), F.lit(left).alias("left")))
    matched = F.aggregate(
        F.array(*patterns),
        start,
        lambda state, rule: F.when(
            F.rlike(state["line"], rule["pattern"]),
            F.struct(
                F.regexp_replace(state["line"], rule["pattern"], rule["left"]).alias("line"),
                F.array_append(state["found"], rule["licence"]).alias("found"),
            ),
        ).otherwise(state),
    )
    return F.when(F.size(ids) > 0, F.array_sort(F.array_distinct(matched["found"]))).otherwise(
        F.array().cast("array<string>")
    )
