"""Wordings by which texts state their licence, by SPDX identifier.

A template has a text, to which a notice must be alike, and a mark: words that
must stand in the notice exactly. Marks keep versions and sister licences apart,
whose wordings are otherwise nearly equal.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str
    mark: str


# What notices say before the name of a licence, whatever else they begin with.
LEADS = ("under", "under either", "under either of", "terms of", "conditions of", "covered by", "governed by")
ARTICLES = ("the ", "a ", "")


def _gnu(family: str, short: str, *versions: str) -> list[str]:
    return [name for v in versions for name in (
        f"GNU {family}, version {v}", f"GNU {family} v{v}", f"GNU {family} {v}", f"{family} version {v}",
        f"version {v} of the GNU {family}", f"GNU {short} version {v}", f"GNU {short} v{v}", f"GNU {short} {v}",
        f"version {v} of the GNU {short}", f"{short} version {v}", f"version {v} of the {short}", f"{short} v{v}",
        f"{short} {v}", f"{short}v{v}", f"GNU {short}v{v}")]


def _creative_commons(short: str, name: str, version: str) -> list[str]:
    return [f"CC {short} {version}", f"CC {short}-{version}", f"Creative Commons {name} {version} International License",
            f"Creative Commons {name} {version} Unported License", f"Creative Commons {name} {version} License",
            f"Creative Commons {name} {version}", f"Creative Commons {name} License {version}",
            f"Creative Commons {short} {version}"]


CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL": "General Public License", "LGPL": "Lesser General Public License", "AGPL": "Affero General Public License",
       "FDL": "Free Documentation License"}

NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache License v2.0",
                   "version 2.0 of the Apache License", "Apache 2 License", "Apache License, Version 2"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "MIT-0": ["MIT-0 License", "MIT No Attribution License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License",
                     "the two-clause BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License", "New BSD License",
                     "the three-clause BSD License", "Modified BSD License", "the revised BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0",
                "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0", "Artistic 2.0 License"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0",
                "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0",
                "Eclipse Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal License", "Creative Commons Zero v1.0"],
    "GFDL-1.2": _gnu(GNU["FDL"], "FDL", "1.2"),
    "GFDL-1.3": _gnu(GNU["FDL"], "FDL", "1.3"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "2.0"),
    "GPL-1.0": _gnu(GNU["GPL"], "GPL", "1", "1.0"),
    "GPL-2.0": _gnu(GNU["GPL"], "GPL", "2", "2.0"),
    "GPL-3.0": _gnu(GNU["GPL"], "GPL", "3", "3.0"),
    "LGPL-2.1": _gnu(GNU["LGPL"], "LGPL", "2.1"),
    "LGPL-3.0": _gnu(GNU["LGPL"], "LGPL", "3", "3.0"),
    "AGPL-3.0": _gnu(GNU["AGPL"], "AGPL", "3", "3.0"),
} | {f"CC-{short}-{version}": _creative_commons(short, name, version)
     for short, name in CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
VERBATIM = """Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not
allowed."""


def _gnu_texts(license: str, family: str, version: str, dated: str) -> list[Template]:
    """The standard header of source files, and the heading of the full text."""
    published = f"GNU {family} as published by the Free Software Foundation, either version {version} of the License"
    title = f"GNU {family} Version {version}, {dated}"
    return [Template(license, f"you can redistribute it and/or modify it under the terms of the {published}, or (at your "
                              "option) any later version", published),
            Template(license, f"{title} Copyright (C) Free Software Foundation, Inc. {VERBATIM}", title)]


# Short licences stand here in full; long ones are known by the heading that every copy begins with.
TEXTS = [
    Template("MIT", f"""{MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software. {MIT_WARRANTY}""",
             "to do so, subject to the following conditions: The above copyright notice and this permission notice"),
    Template("MIT-0", f"{MIT_GRANT}. {MIT_WARRANTY}", "furnished to do so. THE SOFTWARE IS PROVIDED"),
    Template("BSD-2-Clause", f"{BSD_GRANT} {BSD_WARRANTY}", "with the distribution. THIS SOFTWARE IS PROVIDED"),
    Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_NAMES} {BSD_WARRANTY}",
             "to endorse or promote products derived from this software without specific prior written permission"),
    Template("ISC", f"""{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all
        copies. {ISC_WARRANTY}""", "hereby granted, provided that the above copyright notice and this permission notice appear"),
    Template("0BSD", f"{ISC_GRANT}. {ISC_WARRANTY}", "is hereby granted. THE SOFTWARE IS PROVIDED"),
    Template("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
        authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use
        this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject
        to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you
        wrote the original software. If you use this software in a product, an acknowledgment in the product documentation
        would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. 3. This notice may not be removed or altered from any source
        distribution.""", "The origin of this software must not be misrepresented"),
    Template("BSL-1.0", """Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of
        charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this
        license""", "Boost Software License - Version 1.0"),
    Template("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""", "free and unencumbered software"),
    Template("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION""", "Apache License Version 2.0, January 2004"),
    Template("Artistic-2.0", f"The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation. {VERBATIM}",
             "Artistic License 2.0"),
    Template("MPL-1.1", """Mozilla Public License Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or
        otherwise making the Covered Code available to a third party.""", "Mozilla Public License Version 1.1"),
    Template("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
        entity that creates, contributes to the creation of, or owns Covered Software.""",
             "Mozilla Public License Version 2.0"),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
             "Mozilla Public License, v. 2.0"),
    Template("EPL-1.0", """Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE
        PUBLIC LICENSE""", "Eclipse Public License - v 1.0"),
    Template("EPL-2.0", """Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE
        PUBLIC LICENSE""", "Eclipse Public License - v 2.0"),
    Template("CC0-1.0", """CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL
        SERVICES.""", "CC0 1.0 Universal"),
    *_gnu_texts("GFDL-1.2", GNU["FDL"], "1.2", "November 2002"),
    *_gnu_texts("GFDL-1.3", GNU["FDL"], "1.3", "3 November 2008"),
    *_gnu_texts("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    *_gnu_texts("GPL-1.0", GNU["GPL"], "1", "February 1989"),
    *_gnu_texts("GPL-2.0", GNU["GPL"], "2", "June 1991"),
    *_gnu_texts("GPL-3.0", GNU["GPL"], "3", "29 June 2007"),
    *_gnu_texts("LGPL-2.1", GNU["LGPL"], "2.1", "February 1999"),
    *_gnu_texts("LGPL-3.0", GNU["LGPL"], "3", "29 June 2007"),
    *_gnu_texts("AGPL-3.0", GNU["AGPL"], "3", "19 November 2007"),
    *(Template(f"CC-{short}-{version}", f"Creative Commons {name} {version} {kind} Public License By exercising the Licensed "
               "Rights (defined below), You accept and agree to be bound by the terms and conditions of this",
               f"{name} {version} {kind} Public License")
      for short, name in CREATIVE_COMMONS.items() for version, kind in (("4.0", "International"),)),
]


def _notices(name: str) -> list[str]:
    """What short notices say with the name of a licence, as "under the MIT License" or "MIT licensed"."""
    alone = [name] if name.startswith("Creative Commons") else []
    return alone + [f"{lead} {article}{name}" for lead in LEADS for article in ARTICLES] + [
        f"License: {name}", f"{name.removesuffix(' License')} licensed",
        *(f"or {article}{name} at your option" for article in ARTICLES)]


def _short_notices() -> list[Template]:
    named = [Template(license, notice, notice) for license, names in NAMES.items() for name in names
             for notice in _notices(name)]
    tagged = [Template(license, f"{tag}: {license}", f"{tag.split('-')[-1]}: {license}")
              for license in NAMES for tag in ("SPDX-License-Identifier", "License")]
    return named + tagged


TEMPLATES = _short_notices() + TEXTS
