"""Licence recognition by sentences: known sentences get identifiers, ordered rules read sequences of them.

Texts and known sentences are normalised alike to plain lower-case words, with marks where a sentence ends or may
end: at a line end it often only goes on. What lies between two marks and equals a known licence sentence gives its
identifier, however the lines are wrapped. Rules are tried in order on each document's sequence of identifiers, the longer and
more specific first; what a rule has matched is used up, so a full licence text is not also reported as a mention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences as published with the licences, by identifier. ``*`` stands for any words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2-use": "You may not use this file except in compliance with the License.",
    "apache-2-mention": "Licensed under the Apache License, Version 2.0.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-mention": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-mention": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-3-mention": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3-mention": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mit-mention": "Released under the MIT License.",
    "mit-mention-2": "Licensed under the MIT License.",
    "bsd-mention": "Licensed under the BSD License.",
    "cc-by-mention": "Licensed under CC BY 4.0.",
    "cc-by-sa-mention": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-mention": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-mention": "Licensed under CC BY-ND 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mit-project": "This * is licensed under the MIT License.",
    "apache-2-project": "This * is licensed under the Apache License 2.0.",
    "gpl-3-project": "This * is licensed under the GNU General Public License v3.0.",
    "bsd-3-project": "This * is licensed under the BSD 3-Clause License.",
    "reserved": "All rights reserved.",
}
#: Licences that a machine-readable line can name, by their SPDX identifiers.
SPDX = ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
        "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "Unlicense", "CC0-1.0",
        "CC-BY-4.0", "CC-BY-SA-4.0"]
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in SPDX}

#: Licence, and the sentence identifiers that state it, in this order. Earlier rules win.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-use"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("Unlicense", ["unlicense"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-mention"]),
    ("GPL-3.0-only", ["gpl-3-mention"]),
    ("GPL-2.0-only", ["gpl-2-mention"]),
    ("LGPL-3.0-only", ["lgpl-3-mention"]),
    ("AGPL-3.0-only", ["agpl-3-mention"]),
    ("MIT", ["mit-mention"]),
    ("MIT", ["mit-mention-2"]),
    ("BSD", ["bsd-mention"]),
    ("CC-BY-4.0", ["cc-by-mention"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-mention"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-mention"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-mention"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("MIT", ["mit-project"]),
    ("Apache-2.0", ["apache-2-project"]),
    ("GPL-3.0-only", ["gpl-3-project"]),
    ("BSD-3-Clause", ["bsd-3-project"]),
    *[(name, [f"spdx-{name}"]) for name in SPDX],
    ("proprietary", ["reserved"]),
]
#: Stated only where no other rule applies: free licences reserve rights, too.
LAST_RESORT = "proprietary"


#: Marks that normalised texts hold between words: a sentence ends here, or it may end here.
END, MAYBE = "\f", "\n"
#: What may stand before the words of a line: signs of lists, comments and quotes, and numbers such as ``(1)`` or ``a)``.
_LINE_MARKS = r"(?:[-*#;%>•·–—|+]{1,80}|/{2,80}|/\*{1,80}|\(?(?:\d{1,2}|[a-zA-Z]|[ivx]{1,4})\))"


def normalised(text: Column) -> Column:
    """Lower-case words (letters, digits, dots before digits) with single spaces and marks; ``licence`` is spelled ``license``.

    ``END`` stands at empty lines and after ``. ; : ! ?`` before white space. ``MAYBE`` stands at other line ends and after
    a dot before a lower-case word or after a single letter, as in abbreviations. Lines that go on in lower case are joined.
    """
    steps = [
        (r"[^\S\n]+", " "),
        (r"(SPDX-License-Identifier: ?[^\s]+) ?\n", "$1\n\n"),  # names a licence on its own, whatever code comes next
        (rf"(?<![^\n]) ?(?:{_LINE_MARKS}(?: |(?=\n)|\z)){{1,3}}", "\t"),  # a tab keeps marked lines apart from those that go on
        (r"[ \t]*\n[ \t]*\n[ \t\n]*|(?<=[;:!?])[ \t\n]+|(?<=\.)(?<!\b\p{L}\.)[ \t\n]++(?![a-z])", END),
        (r"(?<=\.)[ \t\n]+", "\n\t"),
        (r" ?\n ?(?=[a-z])", " "),
        (rf"\f{_LINE_MARKS} ", END),
    ]
    for pattern, instead in steps:
        text = F.regexp_replace(text, pattern, instead)
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\n\f]+|\.(?!\d)", " ")
    words = F.regexp_replace(F.regexp_replace(words, r" *\n[ \n]*", " \n "), r"[ \n]*\f[ \n\f]*", " \f ")
    return F.trim(F.regexp_replace(F.regexp_replace(words, " +", " "), "licence", "license"))


def _plain(sentence: Column) -> Column:
    """A normalised sentence without its outer marks and those that only may end it."""
    return F.regexp_replace(F.regexp_replace(sentence, r"^[ \f\n]+|[ \f\n]+$", ""), r" \n ", " ")


def find_licenses(docs: DataFrame, known: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, sentence_ids, licenses``: for every document the licence sentences found, in order, and what they state.

    Both are empty arrays for texts without a known sentence, and for null texts. Licences are listed once each, in the
    order of the rules. Rows that repeat an id get a row each. Sentences with ``*`` match any words in its place.
    """
    plain = {i: [_plain(normalised(F.lit(part))) for part in s.split("*")] for i, s in known.items()}
    lookup = F.create_map(*[c for i, parts in plain.items() if len(parts) == 1 for c in (parts[0], F.lit(i))])
    longest_first = sorted(plain, key=lambda i: -len(known[i]))
    written = F.concat_ws("|", *[F.concat_ws("*", *plain[i]) for i in longest_first])
    for part, pattern in ((".", "[.]"), (" \f ", "\t"), (" ", r"[ \n]+"), ("\t", r" \f "), ("*", r"[ \n][^\f]*?[ \n]")):
        written = F.replace(written, F.lit(part), F.lit(pattern))
    pattern = F.concat(F.lit(r"(?<=[\n\f] )(?:"), written, F.lit(r")(?= [\n\f])"))

    def identify(sentence: Column) -> Column:
        found = F.try_element_at(lookup, sentence)
        for sentence_id, parts in plain.items():
            if len(parts) > 1:
                fits = sentence.startswith(parts[0]) & sentence.endswith(parts[-1])
                found = F.coalesce(found, F.when(fits, F.lit(sentence_id)))
        return found

    # A sentence can only be known if it has one of the words that all known sentences share among them.
    telling = r"(?i)licen[sc]|permi|redistribut|copyright|rights reserved|public domain|endorse"
    marked = F.concat(F.lit(f"{END} "), normalised(F.col(text_col)), F.lit(f" {END}"))
    ids = F.filter(F.transform(F.regexp_extract_all(marked, pattern, F.lit(0)), lambda s: identify(_plain(s))), lambda x: x.isNotNull())
    worth = F.col(text_col).rlike(telling)
    found = docs.select(id_col, F.when(worth, ids).otherwise(F.array().cast("array<string>")).alias("sentence_ids"))
    found = found.withColumn("sentence_ids", F.coalesce("sentence_ids", F.array().cast("array<string>")))

    # Each rule takes its sequence out of what earlier rules left; "|" keeps the parts on both sides apart.
    step = lambda state, rule: F.struct(
        F.replace(state["rest"], rule["needs"], F.lit(" | ")).alias("rest"),
        F.when(F.contains(state["rest"], rule["needs"]), F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" <{x}> " for x in needs)).alias("needs")) for name, needs in rules])
    start = F.struct(F.array_join(F.transform("sentence_ids", lambda x: F.concat(F.lit(" <"), x, F.lit("> "))), "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))
    stated = F.aggregate(listed, start, step, lambda state: F.array_distinct(state["found"]))
    stated = F.when(F.size(stated) > 1, F.array_remove(stated, LAST_RESORT)).otherwise(stated)
    return found.withColumn("licenses", F.when(F.size("sentence_ids") > 0, stated).otherwise(F.array().cast("array<string>")))
