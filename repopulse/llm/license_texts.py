"""Notices by which software and content licenses are recognised, by SPDX identifier.

Short licenses are here in full. Long ones are recognised by their opening, which
each full copy has, and by the standard headers they recommend. Statements such as
"licensed under the MIT License" are made from the licenses' names and the usual verbs.
"""

from __future__ import annotations

AS_IS_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
VERBATIM = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."


def gnu_header(name: str, version: str, later: bool) -> str:
    """The header that the GNU licenses recommend for source files."""
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        f"Free Software Foundation, {'either ' if later else ''}version {version} of the License"
        f"{', or (at your option) any later version' if later else ''}."
    )


TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", f"{BSD_2} {BSD_3} {AS_IS_BSD}"),
    ("BSD-2-Clause", f"{BSD_2} {AS_IS_BSD}"),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. {ISC_AS_IS}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted. {ISC_AS_IS}"""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
misrepresented; you must not claim that you wrote the original software."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""),
    ("GPL-3.0-only", f"""GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.
<https://fsf.org/> {VERBATIM} Preamble The GNU General Public License is a free, copyleft license for software and other
kinds of works."""),
    ("AGPL-3.0-only", f"""GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software
Foundation, Inc. <https://fsf.org/> {VERBATIM} Preamble The GNU Affero General Public License is a free, copyleft license for
software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network
server software."""),
    ("LGPL-3.0-only", f"""GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software
Foundation, Inc. <https://fsf.org/> {VERBATIM} This version of the GNU Lesser General Public License incorporates the terms and
conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."""),
    ("GPL-2.0-only", """The licenses for most software are designed to take away your freedom to share and change it. By contrast,
the GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure the
software is free for all its users. This General Public License applies to most of the Free Software Foundation's software and
to any other program whose authors commit to using it."""),
    ("LGPL-2.1-only", """This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library
Public License, version 2, hence the version number 2.1."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that
creates, contributes to the creation of, or owns Covered Software."""),
    *((f"EPL-{v}", f"""This program and the accompanying materials are made available under the terms of the Eclipse Public License
{name}""") for v, name in (("1.0", "v1.0"), ("2.0", "v2.0"), ("2.0", "2.0"))),
    *((f"EPL-{v}", f"""Eclipse Public License - v {v} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC
LICENSE ("AGREEMENT").""") for v in ("1.0", "2.0")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright"),
    ("CC0-1.0", """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights
(defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship"""),
]

GNU = [
    ("GPL", "2.0", "General Public License"), ("GPL", "3.0", "General Public License"), ("AGPL", "3.0", "Affero General Public License"),
    ("LGPL", "2.1", "Lesser General Public License"), ("LGPL", "3.0", "Lesser General Public License"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
#: Names that statements use, after "the" where that is usual.
NAMES = [
    ("MIT", ["MIT License", "MIT Licence", "terms of the MIT License"]),
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache License v2.0"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "New BSD License"]),
    ("ISC", ["ISC License"]), ("Zlib", ["zlib License"]), ("Unlicense", ["Unlicense"]),
    ("BSL-1.0", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    ("MPL-2.0", ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"]),
    *((f"EPL-{v}", [f"Eclipse Public License {v}", f"Eclipse Public License v{v}", f"Eclipse Public License, Version {v}"]) for v in ("1.0", "2.0")),
    *((f"{short}-{v}-only", [
        name for n in {v, v.removesuffix(".0")}
        for name in (f"GNU {full}, version {n}", f"GNU {full} v{n}", f"GNU {short} v{n}", f"GNU {short} version {n}", f"{short}v{n}", f"{short} v{n}", f"{short}-{n}")
    ]) for short, v, full in GNU),
    *((f"CC-{short}-{v}", [f"CC {short} {v}", f"CC-{short}-{v}", f"Creative Commons {full} {v}"])
      for short, full in CREATIVE_COMMONS for v in ("3.0", "4.0")),
    ("CC0-1.0", ["CC0 1.0", "CC0 1.0 Universal"]),
]
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "shared"]


def statements(name: str, least_words: int) -> list[str]:
    """The usual ways to say that something is under a license, none shorter than ``least_words``."""
    found = []
    for verb in VERBS:
        for article in ("", "the ", "a "):
            phrase = f"{verb} under {article}{name}"
            missing = least_words - len(phrase.split())
            if missing <= 0:
                found.append(phrase)
            elif missing == 1:
                found += [f"{before} {phrase}" for before in ("is", "are")]
            else:
                found += [f"{before} {phrase}" for before in ("project is", "software is", "code is", "work is", "library is", "package is")]
    return found


def all_notices(least_words: int) -> list[tuple[str, str]]:
    """License and text of every notice."""
    headers = [
        (f"{short}-{v}-{'or-later' if later else 'only'}", gnu_header(full, n, later))
        for short, v, full in GNU for n in sorted({v, v.removesuffix(".0")}) for later in (False, True)
    ]
    named = [
        ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ]
    return named + TEXTS + headers + [(license_id, s) for license_id, names in NAMES for name in names for s in statements(name, least_words)]
