"""Text templates for common license notices.

Words in double braces distinguish a notice from similar ones, and must all be present for it to match.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template and the SPDX identifier of its license."""

    license: str
    name: str
    text: str


# License names as they appear in prose, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the {{MIT}} License"],
    "ISC": ["the {{ISC}} License"],
    "BSD-2-Clause": ["the {{BSD 2-Clause}} License", "the {{2-Clause BSD}} License"],
    "BSD-3-Clause": ["the {{BSD 3-Clause}} License", "the {{3-Clause BSD}} License"],
    "Apache-2.0": [
        "the {{Apache}} License, Version {{2.0}}",
        "the {{Apache 2.0}} License",
    ],
    "MPL-2.0": ["the {{Mozilla}} Public License, version {{2.0}}"],
    "GPL-2.0": [
        "the GNU {{General}} Public License, version {{2}}",
        "the GNU {{GPLv2}}",
    ],
    "GPL-3.0": [
        "the GNU {{General}} Public License, version {{3}}",
        "the GNU {{GPLv3}}",
    ],
    "LGPL-2.1": ["the GNU {{Lesser}} General Public License, version {{2.1}}"],
    "LGPL-3.0": ["the GNU {{Lesser}} General Public License, version {{3}}"],
    "AGPL-3.0": ["the GNU {{Affero}} General Public License, version {{3}}"],
    "GFDL-1.3": ["the GNU {{Free Documentation}} License, Version {{1.3}}"],
    "CC0-1.0": ["{{CC0}} 1.0"],
}

# Creative Commons license terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NAMES = {
    f"CC-{abbrev}-{version}": [
        "{{CC %s %s}}" % (abbrev, version),
        "a Creative Commons {{%s %s}}" % (full_name, version),
    ]
    for abbrev, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
}

_SHORT_NOTICES = [
    LicenseTemplate(spdx_id, "short notice", f"{verb} under {name}")
    for spdx_id, names in (_LICENSE_NAMES | _CREATIVE_COMMONS_NAMES).items()
    for name in names
    for verb in ("Licensed", "Released", "Distributed", "This work is licensed")
]

_SPDX_TAGS = [
    LicenseTemplate(spdx_id, "tag", "SPDX-License-Identifier: {{%s}}" % spdx_id)
    for spdx_id in _LICENSE_NAMES | _CREATIVE_COMMONS_NAMES
]

# Standard license texts and file headers.
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either {{version %d}} of the License, or
    (at your option) any later version."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution. %s THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
    OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {{endorse or promote}} products derived from this software without specific prior written permission."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
    OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without
    fee}} is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies."""

_APACHE_HEADER = """Licensed under the {{Apache}} License, Version {{2.0}} (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at. Unless required by applicable law
    or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""

_MPL_HEADER = "This Source Code Form is subject to the terms of the {{Mozilla}} Public License, v. {{2.0}}."

_UNLICENSE_TEXT = (
    "This is free and {{unencumbered}} software released into the {{public domain}}."
)

COMMON_TEMPLATES = (
    *_SHORT_NOTICES,
    *_SPDX_TAGS,
    LicenseTemplate("GPL-2.0", "header", _GPL_HEADER % 2),
    LicenseTemplate("GPL-3.0", "header", _GPL_HEADER % 3),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_TEXT % ""),
    LicenseTemplate("BSD-3-Clause", "text", _BSD_TEXT % _BSD_THIRD_CLAUSE),
    LicenseTemplate("MIT", "text", _MIT_TEXT),
    LicenseTemplate("ISC", "text", _ISC_TEXT),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", "header", _MPL_HEADER),
    LicenseTemplate("Unlicense", "text", _UNLICENSE_TEXT),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "short notice", "{{All rights reserved}}"
    ),
)
