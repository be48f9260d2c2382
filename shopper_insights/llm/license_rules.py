"""Signatures of licences, as regular expressions over lower-case words with single spaces between them."""

from __future__ import annotations

import re
from typing import NamedTuple

#: Licence, the beginning of a word or phrase that stands in each of its names, and how texts name it.
NAMES = """
apache-1.1 | apache | apache (?:software )?(?:license )?(?:version |v ?)?1 1
apache-2.0 | apache | apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?
apache | apache | apache(?: software)?
mit | mit | mit(?: x11)?
mit | expat | expat(?: x11)?
mit-0 | mit | mit (?:0|no attribution)
x11 | x11 | x11
agpl-3.0 | affero | gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
agpl-3.0 | agpl | agpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
agpl | affero | (?:gnu )?affero general public
lgpl-2.0 | library general | gnu library general public license(?: version| v)? ?2(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2 1
lgpl-3.0 | lesser | gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
lgpl-2.1 | lgpl | lgpl ?(?:version |v ?)?2 1(?: only| or later)?
lgpl-3.0 | lgpl | lgpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
lgpl | lesser | (?:gnu )?lesser general public
lgpl | library general | (?:gnu )?library general public
gpl-1.0 | gnu | gnu general public license(?: version| v)? ?1(?: 0)?
gpl-2.0 | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)?
gpl-3.0 | gnu | gnu general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
gpl | gnu | gnu (?:general public|gpl)
gpl | gpl | gpl
gfdl | gnu free | gnu free documentation(?: license)?(?: version)?(?: 1 [123])?
bsd-0 | bsd | (?:0|zero) clause bsd|bsd (?:0|zero) clause
bsd-2 | bsd | (?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause
bsd-3 | bsd | (?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause
bsd-4 | bsd | (?:original|old|4 clause|four clause) bsd|bsd (?:4|four) clause
bsd | bsd | bsd(?: style)?
isc | isc | isc
isc | internet systems | internet systems consortium
mpl-1.1 | mozilla | mozilla public license(?: version| v)? ?1 1
mpl-2.0 | mozilla | mozilla public license(?: version| v)? ?2(?: 0)?
mpl-2.0 | mpl | mpl ?(?:version |v ?)?2(?: 0)?
mpl | mozilla | mozilla public
epl-1.0 | eclipse | eclipse public license(?: version| v)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public license(?: version| v)? ?2(?: 0)?
epl | eclipse | eclipse public
edl | eclipse | eclipse distribution
eupl | european union | european union public(?: licence)?(?: v ?)?(?:1 [012])?
cddl | cddl | cddl(?: 1 [01])?
cddl | common development | common development and distribution
cpl | common public | common public
cpal | common public | common public attribution
cpal | cpal | cpal(?: 1 0)?
osl | open software | open software license(?: 3 0)?
afl | academic free | academic free(?: license)?(?: 3 0)?
artistic-2.0 | artistic | artistic license 2(?: 0)?
artistic | artistic | (?:perl )?artistic
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
bsl-1.0 | boost | boost software(?: license)?(?: 1 0)?
busl-1.1 | business source | business source(?: license)?(?: 1 1)?
sspl | server side | server side public
elastic-2.0 | elastic | elastic(?: license)?(?: 2 0)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
wtfpl | do what the fuck | do what the fuck you want to public
zlib | zlib | zlib(?: libpng)?
libpng | libpng | libpng(?: version 2)?
libpng | plib | plib(?: version 2)?
openssl | openssl | openssl(?: ssleay)?
python | python | python software foundation
python | psf | psf
ruby | ruby | ruby
php | php | php(?: 3 0 1)?
postgresql | postgresql | postgresql
json | json | json
vim | vim | vim
ofl-1.1 | sil open | sil open font(?: license)?(?: version)?(?: 1 1)?
ofl-1.1 | ofl | ofl(?: 1 1)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
upl-1.0 | universal permissive | universal permissive(?: license)?(?: v ?1 0)?
blueoak-1.0 | blue oak | blue oak model(?: license)?(?: 1 0 0)?
odbl | open database | open (?:data commons open )?database
odc-by | open data commons | open data commons attribution
pddl | open data commons | open data commons public domain dedication
ogl | open government | open government(?: licence)?(?: v ?[123](?: 0)?)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])?
cc-by-nc-nd | creative commons by | creative commons by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])?
cc-by-nc-sa | creative commons by | creative commons by nc sa(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nc | creative commons by | creative commons by nc(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])?
cc-by-nd | creative commons by | creative commons by nd(?: [1-4] [05])?
cc-by-sa | cc by | cc by sa(?: [1-4] [05])?
cc-by-sa | creative commons by | creative commons by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])?
cc-by | creative commons by | creative commons by(?: [1-4] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by | creative commons | creative commons attribution(?: [1-4] [05])?
creative-commons | creative commons | creative commons
"""

#: Licences whose names are those of products or organisations too. They count only beside the word licence.
PRODUCTS = {"apache", "elastic-2.0", "isc", "json", "libpng", "openssl", "php", "postgresql", "python", "ruby", "vim", "x11", "zlib"}

#: How a licence is declared, from the surest wording to the least sure, with how sure it is. The last three need the word
#: licence somewhere in them; all others do without it, and so don't hold for ``PRODUCTS``.
UNDER = r"(?:licensed|released|distributed|available|published|provided|used|covered)(?: \w+)? (?:under|subject to)(?: the)?(?: terms of)?(?: the)?(?: an?)? (?:{})"
WORDINGS = [(r"spdx license identifier (?:{})(?: license)?", 1.0), (UNDER, 0.95)]
LICENCE_WORDINGS = [
    (UNDER + r"(?: licen[cs]es?)?", 0.95),
    (r"(?:covered|governed|licensed) (?:by|with)(?: the)?(?: terms of)?(?: the)?(?: an?)? (?:{})(?: licen[cs]es?)?", 0.95),
    (r"(?:{})(?: licen[cs]es?)?", 0.8),
]
#: A name alone counts in a list with another licence. Between them stands nothing but one of these.
JOINTS = {" ", " and ", " or ", " and the ", " or the ", " and or "}

#: Notices known by their own words: licence, the beginning of a word or phrase in them, words, how sure.
NOTICES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "permission", r"permission to use copy modify and (?:or )?distribute this software for any purpose", 0.95),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms", 0.95),
    ("zlib", "express or implied warranty", r"this software is provided as is without any express or implied warranty", 0.9),
    ("gpl", "gnu", r"free software you can redistribute it and or modify it under the terms of the gnu", 0.95),
    ("apache", "apache", r"www apache org licenses license 2 0", 1.0),
    ("mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public", 1.0),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("cc-by", "creativecommons", r"creativecommons org licenses by [1-4] [05]", 1.0),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa [1-4] [05]", 1.0),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc [1-4] [05]", 1.0),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd [1-4] [05]", 1.0),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0", 1.0),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain", 0.8),
    ("all-rights-reserved", "reserved", r"all rights reserved", 0.7),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.8),
    ("proprietary", "unauthorized copying", r"unauthorized copying of this (?:file|work)", 0.8),
]


class Rule(NamedTuple):
    """A signature: its place in the order, licence, keyword, pattern and sureness.

    ``says_licence`` is set where a match must contain the word licence, ``listed`` where it must stand beside another.
    """

    priority: int
    label: str
    keyword: str
    pattern: re.Pattern
    sureness: float
    says_licence: bool = False
    listed: bool = False


def signatures() -> list[Rule]:
    """All rules in order of priority: own notices, then every name in every wording, then names in lists."""
    names = [tuple(part.strip() for part in line.split(" | ", 2)) for line in NAMES.strip().splitlines()]
    plain = [name for name in names if name[0] not in PRODUCTS]
    listed = [(label, keyword, text, sure, False, False) for label, keyword, text, sure in NOTICES]
    listed += [(label, keyword, form.replace("{}", name), sure, False, False) for form, sure in WORDINGS for label, keyword, name in (names if form.startswith("spdx") else plain)]
    listed += [(label, keyword, form.replace("{}", name), sure, True, False) for form, sure in LICENCE_WORDINGS for label, keyword, name in names]
    listed += [(label, keyword, name, 0.8, False, True) for label, keyword, name in plain]
    return [
        Rule(i, label, keyword, re.compile(rf"(?<!\S)(?:{text})(?!\S)"), *how)
        for i, (label, keyword, text, *how) in enumerate(listed)
    ]
