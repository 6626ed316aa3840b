"""Templates for detecting common licences by their notices, titles and SPDX tags."""

import re
from collections.abc import Buffer, Iterator
from typing import NamedTuple

PROPRIETARY = "LicenseRef-Proprietary"
SPDX_TAG = "SPDX-License-Identifier"


class Template(NamedTuple):
    """One `wording` of a licence. A match must contain its `key_phrases` verbatim.

    Key phrases are the names and versions that distinguish it from otherwise identical notices, and
    the words that distinguish a licence grant from a mere mention.
    """

    license: str
    wording: str
    key_phrases: tuple[str, ...] = ()


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version. This program is distributed in the hope that
    it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Opening lines of the full licence texts.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Licences are named by their SPDX identifiers.
_NOTICES = (
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("under", "Apache", "2.0"),
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
        ("Apache", "2.0"),
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    *(
        (
            f"BSD-{n}-Clause",
            f"Licensed under the BSD {n}-Clause License",
            ("under", f"BSD {n}"),
        )
        for n in (2, 3)
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"Licensed under CC {terms} 4.0",
            ("under", f"CC {terms} 4.0"),
        )
        for terms in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"Creative Commons {name} 4.0 International License",
            (f"{name} 4.0",),
        )
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)),
    *(
        (
            identifier,
            wording.format(name=name, version=version),
            ("under", name, version),
        )
        for identifier, (name, version) in _GNU_LICENSES.items()
        for wording in ("Licensed under the {name}, version {version}", _GNU_HEADER)
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (PROPRIETARY, "All rights reserved"),
    ("MIT", "Licensed under the MIT License", ("under", "MIT")),
    ("MIT", "Released under the MIT License", ("under", "MIT")),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License.""",
        ("Mozilla Public License", "1.1"),
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
        ("Mozilla Public License", "2.0"),
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = (
    *(Template(*notice) for notice in _NOTICES),
    *(Template(identifier, title, (title,)) for identifier, title in _TITLES.items()),
    Template(SPDX_TAG, SPDX_TAG),
)

_CANONICAL_LICENSE_IDS = {
    template.license.lower(): template.license for template in TEMPLATES
}
_IDENTIFIER_PATTERN = rb"[ \t(]*+([0-9A-Za-z]++(?:[.-][0-9A-Za-z]++)*+)[+]?[)]*+"
_FIRST_TERM_RE = re.compile(rb"(:)" + _IDENTIFIER_PATTERN)
_NEXT_TERM_RE = re.compile(rb"[ \t]++(AND|OR|WITH)\b" + _IDENTIFIER_PATTERN)


def parse_spdx_expression(
    content: Buffer, start: int
) -> Iterator[tuple[str, tuple[int, int]]]:
    """Yield each licence id and its span from the expression after an SPDX tag ending at `start`.

    Identifiers are matched in full, even if unknown. `WITH` exceptions are skipped, and the `+`,
    `-only` and `-or-later` suffixes are stripped.
    """
    match = _FIRST_TERM_RE.match(content, start)
    while match:
        if bytes(match[1]) != b"WITH":
            license_id = re.sub("(?i)-(only|or-later)$", "", bytes(match[2]).decode())
            yield _CANONICAL_LICENSE_IDS.get(
                license_id.lower(), license_id
            ), match.span(2)
        match = _NEXT_TERM_RE.match(content, match.end())
