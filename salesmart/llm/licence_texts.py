"""Sentences of common licences and their notices, and the rules that name a licence by them.

``SENTENCES`` maps an identifier to a sentence, ``RULES`` lists licences with the identifiers
that show them, in order.  Full texts and standard headers are written out; the usual short
notices are put together from each licence's names.
"""

from __future__ import annotations

# Sentences of licence texts and of standard file headers.
SENTENCES = {
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-condition": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-warranty": 'software distributed under the License is distributed on an "AS IS" BASIS',
    "artistic-2": "The Artistic License 2.0 Copyright",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorsement": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "has waived all copyright and related or neighboring rights",
    "epl-1-text": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")',
    "epl-1-header": "made available under the terms of the Eclipse Public License v1.0",
    "epl-2-text": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE 2.0 ("AGREEMENT")',
    "epl-2-header": "made available under the terms of the Eclipse Public License 2.0",
    "eupl-header": "Licensed under the EUPL, Version 1.2",
    "gpl-2": "licensed under the GNU General Public License, version 2",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "isc-condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies",
    "mit-condition-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies",
    "mit-notice": "Released under the MIT License",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "mpl-1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "wtfpl": "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
}

# Longer rules win, so a full text counts once.
RULES = [
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice", "apache-condition", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-title", "apache-notice", "apache-condition", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-condition", "apache-copy", "apache-warranty"]),
    ("Artistic-2.0", ["artistic-2"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("BSL-1.0", ["bsl-grant", "mit-warranty"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-title", "cc0-waiver"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("EPL-1.0", ["epl-1-text"]),
    ("EPL-1.0", ["epl-1-header"]),
    ("EPL-2.0", ["epl-2-text"]),
    ("EPL-2.0", ["epl-2-header"]),
    ("EUPL-1.2", ["eupl-header"]),
    ("GPL-2.0", ["gpl-2"]),
    ("GPL-3.0", ["gpl-3"]),
    ("ISC", ["isc-grant", "isc-condition"]),
    ("ISC", ["isc-grant-and", "isc-condition"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-condition-next", "mit-warranty"]),
    ("MIT", ["mit-notice"]),
    ("MIT-0", ["mit-grant", "mit-warranty"]),
    ("MPL-1.1", ["mpl-1-header"]),
    ("MPL-2.0", ["mpl-2"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-grant", "mit-warranty"]),
    ("WTFPL", ["wtfpl"]),
    ("Zlib", ["zlib-grant"]),
]

# Licence: names that notices give it.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "ISC": ["ISC License", "ISC Licence"],
    "MIT": ["MIT License", "MIT Licence"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0 License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
# What comes before a name where a text is put under a licence.
UNDER = [f"{verb}under {the}" for verb in ("", "licensed ") for the in ("", "the ", "a ", "an ", "the terms of ", "the terms of the ")]
# What comes before a short identifier.
TAGS = ["SPDX-License-Identifier: ", "License: ", "Licence: ", "licensed under ", "licensed under the ", "released under ", "released under the "]

# GNU licences: a family's names, its short names, and its versions.
GNU = {
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
}

# When the versions of the GNU licences came out, as their title lines say.
GNU_DATES = {
    "GPL-1.0": "February 1989",
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
}

# Creative Commons: code, and the words its full name adds to "Attribution".
CREATIVE_COMMONS = {
    "BY": "",
    "BY-SA": "-ShareAlike",
    "BY-NC": "-NonCommercial",
    "BY-ND": "-NoDerivatives",
    "BY-NC-SA": "-NonCommercial-ShareAlike",
    "BY-NC-ND": "-NonCommercial-NoDerivatives",
}



def _add(licence: str, *sentences: str) -> None:
    """Sentences that each show the licence alone; the sentence is its own identifier."""
    for sentence in sentences:
        SENTENCES[sentence] = sentence
        RULES.append((licence, [sentence]))


for _licence, _names in NAMES.items():
    _add(_licence, *(under + name for name in _names for under in UNDER), *(tag + _licence for tag in TAGS))
_add("MIT OR Apache-2.0", *(tag + "MIT OR Apache-2.0" for tag in TAGS))
_add("Apache-2.0 OR MIT", *(tag + "Apache-2.0 OR MIT" for tag in TAGS))

for _family, (_names, _versions) in GNU.items():
    _named = [under + name for name in _names for under in UNDER]
    _add(_family, *_named, *(tag + _family for tag in TAGS))
    for _version in _versions:
        _short = _version.removesuffix(".0")
        _later = f"{_family}-{_version}-or-later"
        for _number in {_version, _short}:
            if _date := GNU_DATES.get(f"{_family}-{_version}"):
                _add(f"{_family}-{_version}", *(f"{_name} Version {_number}, {_date}" for _name in _names[:2]))
            for _name in _named:
                _exact = [f"{_name} {v}{_number}" for v in ("", "v", "version ")]
                _published = f"{_name} as published by the Free Software Foundation"
                _add(f"{_family}-{_version}", *_exact, f"{_published}, version {_number}")
                _add(_later, *(f"{exact} or {later}" for exact in _exact for later in ("later", "any later version", "newer")))
                _add(_later, f"{_published}, either version {_number}")
            _add(f"{_family}-{_version}", *(f"{tag}{_family}{v}{_number}" for tag in TAGS for v in ("-", "v")))
        _add(f"{_family}-{_version}", *(f"{tag}{_family}-{_version}-only" for tag in TAGS))
        _add(_later, *(f"{tag}{_family}-{_version}-or-later" for tag in TAGS))

for _code, _words in CREATIVE_COMMONS.items():
    _full = f"Creative Commons Attribution{_words}"
    _spaced = _full.replace("NonCommercial", "Non-Commercial").replace("NoDerivatives", "No-Derivatives").replace("ShareAlike", "Share-Alike")
    _add(f"CC-{_code}", *(under + name for name in (_full, _spaced, f"CC {_code}") for under in UNDER))
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _names = [f"{name} {_version}" for name in (_full, _spaced, f"CC {_code}")]
        _add(f"CC-{_code}-{_version}", *_names, *(under + name for name in _names for under in UNDER), *(tag + _names[-1] for tag in TAGS))
