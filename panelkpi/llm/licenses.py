"""Recognise licences from the order of their known sentences.

A licence notice is a sequence of sentences. Each text is cut at the ends of its lines and sentences and brought to a
plain form: words and digits in lower case. A known sentence may run over several lines, with or without comment marks,
so from every piece that opens like a known sentence the following pieces are added one by one and looked up in the
table of sentences; the longest hit counts. The identifiers found, in text order, are then matched against the licence
rules: a rule is a sequence of identifiers that must follow each other among the recognised sentences.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: how short declarations name each licence, in plain form
NAMES = {
    "Apache-2.0": ["the apache license version 2 0", "the apache license 2 0", "the apache 2 0 license", "apache 2 0"],
    "MIT": ["the mit license", "mit license", "mit"],
    "ISC": ["the isc license"],
    "BSD-2-Clause": ["the bsd 2 clause license", "the 2 clause bsd license"],
    "BSD-3-Clause": ["the bsd 3 clause license", "the 3 clause bsd license"],
    "GPL-2.0": ["the gnu general public license version 2", "the gnu general public license v2 0", "the gnu gpl v2", "the gpl v2", "gplv2"],
    "GPL-3.0": ["the gnu general public license version 3", "the gnu general public license v3 0", "the gnu gpl v3", "the gpl v3", "gplv3"],
    "LGPL-2.1": ["the gnu lesser general public license version 2 1", "the gnu lgpl v2 1"],
    "LGPL-3.0": ["the gnu lesser general public license version 3", "the gnu lgpl v3"],
    "AGPL-3.0": ["the gnu affero general public license version 3", "the gnu agpl v3"],
    "MPL-2.0": ["the mozilla public license version 2 0", "the mozilla public license 2 0"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0", "a creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "a creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "a creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-NC-SA-4.0": ["cc by nc sa 4 0", "a creative commons attribution noncommercial sharealike 4 0 international license"],
}
#: what comes before the name
SUBJECTS = ["", "this work is ", "this project is ", "this software is ", "this program is ", "this file is ", "this code is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under ", "licensed under the terms of "]
#: licence, work and number of the notices for free software of the GNU licences
GNU_NOTICES = [("GPL", "general", "program", "2"), ("GPL", "general", "program", "3"), ("LGPL", "lesser general", "library", "2 1"),
               ("LGPL", "lesser general", "library", "3"), ("LGPL", "lesser general", "program", "3"), ("AGPL", "affero general", "program", "3")]
#: sentences of whole notices in plain form, and their identifiers
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-header",
    "the asf licenses this file to you under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-header",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "you may obtain a copy of the license at https www apache org licenses license 2 0": "apache-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL-2.0",
}
#: licence, and the sentences that declare it, in order; "BSD" stands for a notice whose conditions are not known
NOTICE_RULES = [
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
]


def known_sentences() -> dict[str, str]:
    """Every known sentence in plain form with its identifier; one that declares a licence alone is named for it."""
    known = {subject + verb + name: license for license, names in NAMES.items() for subject, verb, name in product(SUBJECTS, VERBS, names)}
    for license in NAMES:
        plain = license.lower().replace("-", " ").replace(".", " ")
        endings = ["", " only", " or later"] if "GPL" in license else [""]
        known |= {f"spdx license identifier {plain}{ending}": license for ending in endings}
    for family, kind, work, number in GNU_NOTICES:
        version = number.replace(" ", ".") if " " in number else f"{number}.0"
        known[f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {kind} public license as published "
              f"by the free software foundation either version {number} of the license or at your option any later version"] = f"{family}-{version}"
    return known | NOTICES


#: where a sentence can start or end: a line end, a comment mark made of letters, or a full stop, question or exclamation mark before white space
SENTENCE_END = r"(?im)^[\x20\t]*(?:dnl|rem)(?=[\x20\t\r\n])|[.!?](?=[\x20\x09-\x0D])|[\r\n]"


def plain_text(text: Column) -> Column:
    """Letters and digits, with a line end for every sentence end and one space for any other run of characters."""
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n")), SENTENCE_END, "\n")
    return F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " ")


def find_licenses(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None,
                  text: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in text order) and ``licenses`` (distinct, sorted).

    ``sentences`` maps plain sentences to identifiers. Where one known sentence begins or holds another, the longer one
    counts, and so does the longer of two rules. Everything happens within the row, so long texts and repeated rows need
    no shuffle. A null or empty text has neither; columns of ``docs`` with these names are replaced.
    """
    sentences = sentences or known_sentences()
    rules = rules or [*NOTICE_RULES, *[(name, [name]) for name in sorted({*NAMES} & {*sentences.values()})]]
    known = F.from_json(F.lit(json.dumps(sentences)), "map<string,string>")
    openings = sorted({" ".join(s.split()[:n]) for s in sentences for n in (1, 2)})
    longest = max(len(s.split()) for s in sentences)
    pieces = F.transform(F.split(F.lower(plain_text(F.col(text))), "\n"), lambda s: F.trim(s))
    docs = docs.withColumn("license_sentences", F.filter(pieces, lambda s: s != ""))
    pieces = F.col("license_sentences")

    def sentence_from(i: Column) -> Column:
        """The longest known sentence that begins with piece ``i``: its first piece, the one after it, and its identifier."""
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.size(pieces) - i + 1))
        hits = F.transform(lengths, lambda n: F.struct(i.alias("start"), (i + n).alias("end"), F.try_element_at(
            known, F.array_join(F.slice(pieces, i, n), " ")).alias("id")))
        return F.try_element_at(F.filter(hits, lambda x: x["id"].isNotNull()), F.lit(-1))

    starts = F.array_compact(F.transform(pieces, lambda s, i: F.when(F.substring_index(s, " ", 2).isin(openings), i + 1)))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("ids"))
    found = F.aggregate(F.array_compact(F.transform(starts, sentence_from)), none, lambda a, x: F.when(x["start"] < a["end"], a).otherwise(
        F.struct(x["end"].alias("end"), F.concat(a["ids"], F.array(x["id"])).alias("ids"))), lambda a: a["ids"])
    docs = docs.withColumn("license_sentences", found)
    order = F.concat(F.lit("|"), F.array_join("license_sentences", "||"), F.lit("|"))
    marks = [(name, "".join(f"|{i}|" for i in ids)) for name, ids in rules]

    def declared(mark: str) -> Column:
        rest = order
        for longer in sorted({m for _, m in marks if mark in m and m != mark}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit("||"))
        return F.contains(rest, F.lit(mark))

    return docs.withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(declared(mark), F.lit(name)) for name, mark in marks])))))
