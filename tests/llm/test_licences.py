import re

from hitlog.llm.licences import CUES, RULES, SENTENCES, SPDX, find_licences

MIT = """Copyright 2020 Someone
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
GPL_2 = """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""
# One for each rule, in their order.
NOTICES = (
    BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    BSD,
    MIT,
    APACHE,
    APACHE.split("\n")[0],
    "Licensed under the Apache License, Version 2.0.",
    "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.",
    "Released under the MIT License.",
    "This package is licensed under the terms of the MIT license.",
    "Distributed under the MIT License. See `LICENSE.txt` for more information.",
    "This project is licensed under the Apache License 2.0.",
    "This project is licensed under the Apache-2.0 License.",
    ISC,
    ISC.replace("and/or", "and"),
    GPL,
    GPL_2.replace("version 2", "version 3"),
    GPL.replace("version 3", "version 2"),
    GPL_2,
    GPL_2.split("either")[0] + "version 2 of the License.",
    """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.""",
    GPL.split("either")[0] + "version 3.",
    "This work is licensed under the GNU General Public License, version 3.",
    "This project is licensed under the GNU General Public License v3.0.",
    """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "This project is licensed under the Mozilla Public License 2.0.",
    "This work is licensed under CC BY 4.0.",
    "This work is licensed under CC BY-SA 4.0.",
    "This work is licensed under CC BY-NC 4.0.",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    GPL.replace("GNU General", "GNU Lesser General"),
    GPL_2.replace("GNU General", "GNU Lesser General").replace("program", "library").replace("version 2", "version 2.1"),
    GPL.replace("GNU General", "GNU Affero General"),
    "This work is licensed under CC0 1.0.",
    """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.""",
    """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,""",
    """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007
""",
    """                  GNU LESSER GENERAL PUBLIC LICENSE
                       Version 2.1, February 1999
""",
    """                   GNU LESSER GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007
""",
    """                    GNU AFFERO GENERAL PUBLIC LICENSE
                       Version 3, 19 November 2007
""",
    """Mozilla Public License Version 2.0
==================================

1. Definitions""",
    """Creative Commons Legal Code

CC0 1.0 Universal

    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM""",
    "All rights reserved.",
    *(f"// SPDX-License-Identifier: {name}\nint main() {{}}" for name in SPDX),
)


def test_every_rule_matches_its_published_notice(documents):
    rows = find_licences(documents(list(enumerate(NOTICES)))).collect()
    got = {r.doc_id: (r.licences, tuple(r.licence_sentences)) for r in rows}
    assert [got[i] for i in range(len(NOTICES))] == [([licence], names) for licence, names in RULES]


def test_every_rule_names_known_sentences_with_a_cue():
    assert {name for _, names in RULES for name in names} <= set(SENTENCES)
    assert all(re.search(CUES, s) for s in SENTENCES.values())


def test_rules_match_in_order(spark, documents, odd_rows):
    cases = {
        100: (MIT, ["MIT"]),
        101: ("Some text\nLicensed under CC BY-NC 4.0.\nmore text", ["CC-BY-NC-4.0"]),
        102: ("Licensed under the Apache License, Version 2.0. All rights reserved.", ["Apache-2.0", "all rights reserved"]),
        103: ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', ["Apache-2.0"]),
        104: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        107: (NOTICES[0].replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
        108: (NOTICES[0].replace("the copyright holder nor the names of its", "the University nor the names of any"), ["BSD-3-Clause"]),
        105: ("A licence to fish is required.", []),
        106: (MIT.split("\n\n")[1] + "\n\n" + MIT.split("\n\n")[0], []),
    }
    docs = documents([(i, text) for i, (text, _) in cases.items()] + odd_rows)
    rows = find_licences(docs).collect()
    got = {r.doc_id: r.licences for r in rows}
    assert len(rows) == docs.count()
    assert {i: got[i] for i in cases} == {i: want for i, (_, want) in cases.items()}
    assert all(r.licences == [] for r in rows if r.doc_id not in cases)
    assert find_licences(docs.limit(0)).collect() == []
