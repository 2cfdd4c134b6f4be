"""Licence scan by sentence rules, in DataFrame operations.

Sentences are normalised and mapped to identifiers of known licence sentences;
the sequence of identifiers is matched against ordered rules, where a rule that
matches claims its sentences.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.tables import read_documents

# Known sentences as published, cut where SENTENCE_END cuts them and normalised: lower
# case, letters and digits only, without what AROUND matches.
SENTENCES = {
    "apache-short": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-short": "licensed under the mit license",
    "mit-short-release": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mit-terms": "licensed under the terms of the mit license",
    "mit-distributed": "distributed under the mit license",
    "apache-name": "licensed under the apache license 2 0",
    "apache-name-last": "licensed under the apache 2 0 license",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "gpl3-short": "licensed under the gnu general public license version 3",
    "gpl3-short-v": "licensed under the gnu general public license v3 0",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-later": "either version 3 of the license or at your option any later version",
    "gpl2-later": "either version 2 of the license or at your option any later version",
    "gpl2-version": "version 2 of the license",
    "gpl-free": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl3-only": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3",
    "gpl2-only": "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-short": "licensed under the mozilla public license 2 0",
    "cc-by-short": "licensed under cc by 4 0",
    "cc-by-sa-short": "licensed under cc by sa 4 0",
    "cc-by-nc-short": "licensed under cc by nc 4 0",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl21-later": "either version 2 1 of the license or at your option any later version",
    "lgpl-free": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl-free": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc0-short": "licensed under cc0 1 0",
    "cc0-dedicated": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    # How the full texts begin.
    "apache-text": "apache license version 2 0 january 2004 http",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "gpl3-text": "gnu general public license version 3 29 june 2007",
    "lgpl21-text": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-text": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-text": "gnu affero general public license version 3 19 november 2007",
    "mpl-text": "mozilla public license version 2 0",
    "cc0-text": "cc0 1 0 universal",
    "reserved": "all rights reserved",
}

# Rules in order: the licence (SPDX identifier where there is one) and its
# sentences, which must follow each other among the known ones.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-short",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-short-release",)),
    ("MIT", ("mit-terms",)),
    ("MIT", ("mit-distributed",)),
    ("Apache-2.0", ("apache-name",)),
    ("Apache-2.0", ("apache-name-last",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl3-later")),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-2.0-or-later", ("gpl-terms", "gpl2-later")),
    ("GPL-2.0-only", ("gpl-terms", "gpl2-version")),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-3.0-only", ("gpl3-only",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-3.0-only", ("gpl3-short-v",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("MPL-2.0", ("mpl-short",)),
    ("CC-BY-4.0", ("cc-by-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("LGPL-3.0-or-later", ("lgpl-free",)),
    ("LGPL-2.1-or-later", ("lgpl-terms", "lgpl21-later")),
    ("AGPL-3.0-or-later", ("agpl-free",)),
    ("CC0-1.0", ("cc0-short",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("Apache-2.0", ("apache-text",)),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("LGPL-2.1-only", ("lgpl21-text",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("MPL-2.0", ("mpl-text",)),
    ("CC0-1.0", ("cc0-text",)),
    ("all rights reserved", ("reserved",)),
)

# A line "SPDX-License-Identifier: MIT" names a licence by its identifier.
SPDX = sorted({licence for licence, _ in RULES} - {"all rights reserved"})
SENTENCES |= {f"spdx-{name}": "spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()) for name in SPDX}
RULES += tuple((name, (f"spdx-{name}",)) for name in SPDX)

#: Every known sentence holds one of these words; texts without any are skipped.
CUES = r"(?i)licen[sc]ed?|copyright|redistribut|permission|all\W+rights|cc0"
#: The clause of the BSD licence that protects the holder's name, which may hold stops.
HOLDER = r"(?is)neither[^a-z]+the[^a-z]+names?[^a-z]+of\W.{1,200}?\Wnor[^a-z]+the[^a-z]+names?[^a-z]+of[^a-z]+(?:its|any)[^a-z]+contributors"
ANY_HOLDER = "Neither the name of the copyright holder nor the names of its contributors"
#: What a notice calls the work, and where it says that the full text is.
AROUND = (
    r"^th(?:is|e) (?:project|work|software|program|library|package|repository|source code|code|file|document|module) is (?=(?:licensed|released|distributed) under )"
    r"| see (?:the )?(?:license|copying)(?: (?:license|copying|md|txt|file))* for (?:more )?(?:details|information)$"
)
#: Sentences end at a stop followed by white space (but not in "v. 2.0"), at a colon (but
#: not in an SPDX line) or semicolon, at an empty line and at a copyright line.  Other line breaks are white space, as
#: licences are wrapped.
SENTENCE_END = r"(?<!\b[vV])[.!?][\s\"']+|(?<!License-Identifier):|;|\n\s*\n|[.!?]$|(?im:^\s*copyright (?:\(c\)|©|[0-9])[^\n]*\n)"


def licence_sentences(text: str) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A short notice often stands on a line of its own amid other text, so each
    line is looked up too where its paragraph's sentence is not known.
    """
    known = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)))

    def name(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
        return F.element_at(known, F.regexp_replace(words, AROUND, ""))

    def names(sentence: Column) -> Column:
        whole = name(sentence)
        lines = F.transform(F.split(sentence, "\n"), name)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    sentences = F.split(F.regexp_replace(text, HOLDER, ANY_HOLDER), SENTENCE_END)
    found = F.array_compact(F.flatten(F.transform(sentences, names)))
    return F.when(F.col(text).rlike(CUES), found).otherwise(F.array().cast("array<string>"))


def match_rules(sentences: str) -> Column:
    """Licences whose rules match a sequence of identifiers, without repeats and
    in the order of the rules.  Claimed sentences are closed to later rules."""
    rules = ", ".join(f"named_struct('licence', '{licence}', 'names', ' {'  '.join(names)} ')" for licence, names in RULES)
    return F.expr(f"""aggregate(array({rules}),
        named_struct('open', concat(' ', array_join({sentences}, '  '), ' '), 'found', CAST(array() AS array<string>)),
        (a, r) -> IF(contains(a.open, r.names),
                     named_struct('open', replace(a.open, r.names, ' | '), 'found', array_union(a.found, array(r.licence))), a),
        a -> a.found)""")


def find_licences(documents: DataFrame) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` (arrays, empty for null and
    empty texts and for those without a known sentence)."""
    return documents.withColumn("licence_sentences", licence_sentences("text")).withColumn(
        "licences", F.when(F.size("licence_sentences") > 0, match_rules("licence_sentences")).otherwise(F.array().cast("array<string>"))
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document: ``doc_id``, ``licences``,
    ``licence_sentences``."""
    return find_licences(read_documents(spark, data_dir)).select("doc_id", "licences", "licence_sentences")
