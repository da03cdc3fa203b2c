"""Signature rules of the license scan, in order of priority.

Patterns run on normalised text: lower-case words, each preceded by exactly one
space ("Version 2.0" is " version 2 0"). A pattern starts with the space before
its first word and ends before the space that follows its last one.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    name: str
    label: str
    keywords: list[str]   # every match contains one of them; the rule is skipped without them
    pattern: str
    confidence: float
    gate: str             # pattern that every match contains; texts without any rule's gate are skipped


# label | words as they follow "SPDX-License-Identifier" | keywords | name in prose
LICENSES = """
mit | mit | mit, expat | (?:mit|expat|mit expat)(?: x11)?
mit-0 | mit 0 | mit | mit no attribution
apache-2.0 | apache 2 0 | apache | apache(?: software)?(?: public)?(?: license)?(?: version)?(?: v)? ?2(?: 0)?
apache-1.1 | apache 1 1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1
apache-1.0 | apache 1 0 | apache | apache(?: software)?(?: license)?(?: version)? 1 0
gpl-3.0 | gpl 3 0(?: only| or later)? | g | (?:gnu )?(?:gpl|general public license)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
gpl-2.0 | gpl 2 0(?: only| or later)? | g | (?:gnu )?(?:gpl|general public license)(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)?
gpl-1.0 | gpl 1 0(?: only| or later)? | g | (?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?
lgpl-3.0 | lgpl 3 0(?: only| or later)? | l | (?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lgpl 2 1(?: only| or later)? | l | (?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?2 1
lgpl-2.0 | lgpl 2 0(?: only| or later)? | l | (?:gnu )?(?:lgpl|library general public license)(?: version| v)? ?2(?: 0)?
agpl-3.0 | agpl 3 0(?: only| or later)? | a | (?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?
gfdl-1.3 | gfdl 1 3(?: only| or later)? | free doc | (?:gnu )?free documentation license(?: version)? 1 3
gfdl-1.2 | gfdl 1 2(?: only| or later)? | free doc | (?:gnu )?free documentation license(?: version)? 1 2
bsd-2-clause | bsd 2 clause | bsd, freebsd | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)
bsd-3-clause | bsd 3 clause | bsd | (?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4-clause | bsd 4 clause | bsd | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd)
0bsd | 0bsd | bsd, 0bsd | (?:0bsd|zero clause bsd|bsd zero clause)
mpl-2.0 | mpl 2 0 | m | (?:mpl|mozilla public license)(?: version| v)? ?2(?: 0)?
mpl-1.1 | mpl 1 1 | m | (?:mpl|mozilla public license)(?: version| v)? ?1 1
epl-2.0 | epl 2 0 | e | (?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?
epl-1.0 | epl 1 0 | e | (?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?
cddl-1.0 | cddl 1 0 | c | (?:cddl|common development and distribution license)(?: version| v)? ?1(?: 0)?
cddl-1.1 | cddl 1 1 | c | (?:cddl|common development and distribution license)(?: version| v)? ?1 1
cpl-1.0 | cpl 1 0 | common | common public license(?: version)?(?: 1 0)?
eupl-1.2 | eupl 1 2 | eu | (?:eupl|european union public licen[cs]e)(?: version| v)? ?1 2
eupl-1.1 | eupl 1 1 | eu | (?:eupl|european union public licen[cs]e)(?: version| v)? ?1 1
isc | isc | isc | isc
zlib | zlib | zlib | (?:zlib|zlib libpng)
libpng | libpng(?: 2 0)? | libpng | libpng
bsl-1.0 | bsl 1 0 | boost | boost(?: software)?(?: license)?(?: version)?(?: 1 0)?
busl-1.1 | busl 1 1 | business | business source license(?: version)?(?: 1 1)?
unlicense | unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl | wtfpl(?: version)?(?: 2)?
artistic-2.0 | artistic 2 0 | artistic | artistic license(?: version)? 2(?: 0)?
artistic-1.0 | artistic 1 0 | artistic | artistic license(?: version)? 1(?: 0)?
psf-2.0 | psf 2 0 | python | python software foundation(?: license)?(?: version)?(?: 2)?
php-3.01 | php 3 01 | php | php license(?: version)? 3 01
ruby | ruby | ruby | ruby license
postgresql | postgresql | postgresql | postgresql
openssl | openssl | openssl | openssl
curl | curl | curl | curl license
ofl-1.1 | ofl 1 1 | o | (?:sil )?(?:ofl|open font license)(?: version)?(?: 1 1)?
ms-pl | ms pl | microsoft | microsoft public license
ms-rl | ms rl | microsoft | microsoft reciprocal license
afl-3.0 | afl 3 0 | academic | academic free license(?: version)?(?: 3 0)?
osl-3.0 | osl 3 0 | open software | open software license(?: version)?(?: 3 0)?
ecl-2.0 | ecl 2 0 | educational | educational community license(?: version)?(?: 2 0)?
ncsa | ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
upl-1.0 | upl 1 0 | universal | universal permissive license(?: version)?(?: 1 0)?
vim | vim | vim | vim license
w3c | w3c | w3c | w3c software(?: notice and)?
x11 | x11 | x11 | x11
odbl-1.0 | odbl 1 0 | o | (?:odbl|open database license)(?: version)?(?: 1 0)?
odc-by-1.0 | odc by 1 0 | open data | open data commons attribution(?: license)?(?: 1 0)?
pddl-1.0 | pddl 1 0 | public domain ded | public domain dedication and license(?: 1 0)?
cc0-1.0 | cc0 1 0 | c | (?:cc0|creative commons zero)(?: 1 0)?(?: universal)?
cc-by-4.0 | cc by 4 0 | c | (?:cc by|creative commons attribution) 4 0
cc-by-3.0 | cc by 3 0 | c | (?:cc by|creative commons attribution) 3 0
cc-by-2.0 | cc by 2 0 | c | (?:cc by|creative commons attribution) 2 0
cc-by-sa-4.0 | cc by sa 4 0 | c | (?:cc by sa|creative commons attribution share ?alike) 4 0
cc-by-sa-3.0 | cc by sa 3 0 | c | (?:cc by sa|creative commons attribution share ?alike) 3 0
cc-by-nc-4.0 | cc by nc 4 0 | c | (?:cc by nc|creative commons attribution non ?commercial) 4 0
cc-by-nc-3.0 | cc by nc 3 0 | c | (?:cc by nc|creative commons attribution non ?commercial) 3 0
cc-by-nd-4.0 | cc by nd 4 0 | c | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0
cc-by-nc-sa-4.0 | cc by nc sa 4 0 | c | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0
cc-by-nc-nd-4.0 | cc by nc nd 4 0 | c | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0
elastic-2.0 | elastic 2 0 | elastic | elastic license(?: version)?(?: 2 0)?
sspl-1.0 | sspl 1 0 | s | (?:sspl|server side public license)(?: version| v)?(?: ?1)?
""".strip().splitlines()

# label | keywords | sentence of the license's own text
SENTENCES = """
mit | deal in the software | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-family | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | neither the name of .{1,80} may be used to endorse or promote products derived from this software
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledg(?:e)?ment
apache-2.0 | except in compliance | you may not use this file except in compliance with the license
apache-2.0 | licenses license 2 0 | apache org licenses license 2 0
gpl-family | redistribute it and | you can redistribute it and or modify it under the terms of the gnu general public license
gpl-family | general public license | you should have received a copy of the gnu general public license
gpl-family | gnu org licenses | gnu org licenses(?: gpl)?
lgpl-family | lesser general public | you can redistribute it and or modify it under the terms of the gnu lesser general public license
agpl-family | affero general public | you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license
bsl-1.0 | boost org | boost org license 1 0 txt
zlib | as is without any express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | what the | do what the [a-z]+ you want to public license
cc-family | creativecommons org | creativecommons org licenses(?: [a-z0-9]+){1,5}
cc0-1.0 | creativecommons org publicdomain | creativecommons org publicdomain zero 1 0
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
proprietary | all rights reserved | all rights reserved
proprietary | confidential | proprietary and confidential
proprietary | redistribution, reproduction | (?:redistribution|reproduction) (?:is )?(?:strictly )?prohibited
""".strip().splitlines()

# Plain phrases that mark a family whatever else is around them.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

GRANTED = "licensed licenced released distributed published available provided offered covered".split()
GRANT = (rf" (?:{'|'.join(GRANTED)})"
         r"(?: for use)? (?:under|by|subject to)(?: the)?(?: terms of(?: the)?)?")


def _rule(kind: str, at: int, label: str, keywords: str, pattern: str, confidence: float, gate: str | None = None) -> Rule:
    words = [f" {word}" for word in keywords.split(", ")]
    return Rule(f"{kind}-{at}-{label}", label, words, f"{pattern}(?= )", confidence, gate or "|".join(words))


def signature_rules() -> list[Rule]:
    """All rules, most trusted first: declared identifiers, license sentences,
    grants ("licensed under ..."), license names, then plain phrases."""
    rows = [[part.strip() for part in line.split(" | ")] for line in LICENSES]
    rules = [_rule("identifier", i, label, "spdx license identifier", f" spdx license identifier {ids}", 1.0)
             for i, (label, ids, _, _) in enumerate(rows)]
    for i, line in enumerate(SENTENCES):
        label, keywords, sentence = (part.strip() for part in line.split(" | "))
        rules.append(_rule("sentence", i, label, keywords, f" {sentence}", 0.95))
    rules += [_rule("grant", i, label, keywords, f"{GRANT} {name}(?: licen[cs]e)?", 0.9, GRANT)
              for i, (label, _, keywords, name) in enumerate(rows)]
    rules += [_rule("name", i, label, keywords, f" {name} licen[cs]e", 0.7, " license| licence")
              for i, (label, _, keywords, name) in enumerate(rows)]
    rules += [Rule(f"phrase-{label}", label, [f" {phrase}"], f" {phrase}(?= )", 0.5, f" {phrase}")
              for phrase, label in PHRASES.items()]
    return rules
