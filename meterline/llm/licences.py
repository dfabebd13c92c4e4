"""Licence recognition: known sentences become identifiers, and ordered rules over them name the licence.

Everything is a column expression. Sentences may run over several lines, as wrapped
licence texts do; a notice on a line of its own is a sentence too, even without a stop.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence sentences in normal form: lower case, words and numbers only. Colons and semicolons end a sentence.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "agpl-grant": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    # Its "v. 2.0" ends the sentence early.
    "mpl-grant": "this source code form is subject to the terms of the mozilla public license v",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "apache-named": "licensed under the apache license version 2 0",
    "gpl-named": "this work is licensed under the gnu general public license version 3",
    "gpl-licensed": "licensed under the gnu general public license version 3",
    "by-nc-named": "licensed under cc by nc 4 0",
    "by-named": "licensed under cc by 4 0",
    "by-sa-named": "licensed under cc by sa 4 0",
    "reserved": "all rights reserved",
}
# Licences that a notice or an SPDX tag names: licence, what it allows, and patterns of its names in normal form.
_CC, _V4 = "(?:cc|creative commons) (?:by|attribution)", "(?: international)?(?: license)? (?:version |v ?)?4 0"
_NC, _ND, _SA = " (?:nc|non ?commercial)", " (?:nd|no ?deriv(?:ative)?s?)", " (?:sa|share ?alike)"
_GNU = lambda name, short, version: f"(?:gnu )?(?:{name}(?: license)?|{short})(?: {short})? ?(?:version |v ?)?{version}"
NAMES = (
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? (?:version |v ?)?2(?: 0)?"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd)"),
    ("Unlicense", "permissive", "unlicense"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2 0"),
    ("AGPL-3.0", "copyleft", _GNU("affero general public", "agpl", 3)),
    ("LGPL-3.0", "copyleft", _GNU("lesser general public", "lgpl", 3)),
    ("GPL-3.0", "copyleft", _GNU("general public", "gpl", 3)),
    ("GPL-2.0", "copyleft", _GNU("general public", "gpl", 2)),
    ("CC-BY-NC-ND-4.0", "restricted", _CC + _NC + _ND + _V4),
    ("CC-BY-NC-SA-4.0", "restricted", _CC + _NC + _SA + _V4),
    ("CC-BY-NC-4.0", "restricted", _CC + _NC + _V4),
    ("CC-BY-ND-4.0", "restricted", _CC + _ND + _V4),
    ("CC-BY-SA-4.0", "copyleft", _CC + _SA + _V4),
    ("CC-BY-4.0", "permissive", _CC + _V4),
)
# A notice speaks of the work it stands in; other sentences only mention a licence.
_WORKS = "project|software|code|source code|library|program|package|module|file|work|text|article|page|document|documentation|content|site|material|dataset|data|repository"
_NOTICE = (
    f"^(?:spdx license identifier|(?:(?:this|these|the|our|all)(?: [a-z0-9]+)?(?: (?:{_WORKS})s?)? (?:is|are) (?:[a-z]+ )?)?"
    "(?:licensed|released|distributed|published|available) under)(?: the)?(?: terms of)?(?: the| a)? "
)
# Licence, what it allows, and the identifiers that must occur in this order; the first rule that holds wins.
RULES = (
    ("MIT", "permissive", ("mit-grant", "mit-notice", "as-is")),
    ("ISC", "permissive", ("isc-grant",)),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-names")),
    ("BSD-2-Clause", "permissive", ("bsd-grant",)),
    ("Apache-2.0", "permissive", ("apache-grant",)),
    ("GPL-3.0", "copyleft", ("gpl-grant",)),
    ("GPL-2.0", "copyleft", ("gpl2-grant",)),
    ("AGPL-3.0", "copyleft", ("agpl-grant",)),
    ("LGPL-3.0", "copyleft", ("lgpl-grant",)),
    ("MPL-2.0", "copyleft", ("mpl-grant",)),
    ("Unlicense", "permissive", ("unlicense-grant",)),
    ("GPL-3.0", "copyleft", ("gpl-named",)),
    ("GPL-3.0", "copyleft", ("gpl-licensed",)),
    ("CC-BY-NC-4.0", "restricted", ("by-nc-named",)),
    ("CC-BY-SA-4.0", "copyleft", ("by-sa-named",)),
    ("CC-BY-4.0", "permissive", ("by-named",)),
    ("Apache-2.0", "permissive", ("apache-named",)),
    ("MIT", "permissive", ("mit-named",)),
    ("MIT", "permissive", ("mit-licensed",)),
    ("proprietary", "restricted", ("reserved",)),
    *((licence, use, (f"notice-{licence}",)) for licence, use, _ in NAMES),
)
_HINT = r"(?i)licen[sc]e|rights reserved|permission (is|to use)|redistribution and use|free software|unencumbered|(released|published|available|distributed) under"


# A paragraph ends at a line without letters and numbers, such as an empty line of a comment; a sentence ends at a mark before white space.
_ENDS = r"\n[^\p{L}\p{N}\n]*(?=\n)|(?<=[.:;!?])\s+"


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for x in chain.from_iterable((s, i) for i, s in SENTENCES.items())))
    exact = lambda sentence: F.element_at(known, sentence)

    def name(sentence: Column) -> Column:
        """The identifier of a known sentence, or of the licence that a notice names, whatever the notice goes on to say."""
        named = [F.when(sentence.rlike(f"{_NOTICE}{names}(?: |$)"), F.lit(f"notice-{licence}")) for licence, _, names in NAMES]
        return F.coalesce(exact(sentence), F.when(sentence.rlike(_NOTICE), F.coalesce(*named)))

    def set_apart(sentence: Column) -> Column:
        """The sentence, or what its lines hold if some of them are known sentences themselves."""
        lines = F.transform(F.split(sentence, "\n"), _plain)
        apart = F.transform(lines, lambda x: F.when(name(x).isNotNull(), F.concat(F.lit("\n"), x, F.lit("\n"))).otherwise(x))
        return F.when(exact(_plain(sentence)).isNotNull(), F.array(_plain(sentence))).otherwise(F.transform(F.split(F.array_join(apart, " "), "\n"), lambda x: F.trim(x)))

    # The colon of an SPDX tag ends no sentence.
    tagged = F.regexp_replace(text, r"(?i)SPDX-License-Identifier:\s*", "SPDX-License-Identifier ")
    return F.filter(F.transform(F.flatten(F.transform(F.split(tagged, _ENDS), set_apart)), name), lambda i: i.isNotNull())


def licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentences (identifiers in order), licences (distinct names) and use.

    use is what the strictest licence found allows: restricted, copyleft,
    permissive, or none if no licence is named. Null and empty texts name none.
    Whole texts are scanned; only doc_id and text are read.
    """
    hinted = F.col("text").rlike(_HINT)
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(hinted, _identifiers(F.col("text"))).otherwise(none).alias("sentences"))
    order = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    # The BSD text itself begins with this line.
    order = F.replace(order, F.lit(" reserved  bsd-grant "), F.lit(" bsd-grant "))
    hits = F.array_compact(
        F.array(*(F.when(order.like("%" + "%".join(f" {i} " for i in ids) + "%"), F.struct(F.lit(n).alias("name"), F.lit(u).alias("use"))) for n, u, ids in RULES))
    )
    uses = F.transform("hits", lambda h: h["use"])
    use = F.when(F.array_contains(uses, "restricted"), "restricted").when(F.array_contains(uses, "copyleft"), "copyleft")
    return found.withColumn("hits", F.when(F.size("sentences") > 0, hits).otherwise(F.array().cast("array<struct<name:string,use:string>>"))).select(
        "doc_id", "sentences", F.array_distinct(F.transform("hits", lambda h: h["name"])).alias("licences"),
        use.when(F.size("hits") > 0, "permissive").otherwise("none").alias("use"),
    )
