"""Templates for common license texts and the one-line notices that reference them."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license, labeled with its SPDX identifier.

    Every match must contain the ``required`` phrase, which distinguishes licenses with nearly
    identical text.
    """

    license: str
    form: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted
to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_BOOST_OPENING = """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce,
display, distribute, execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the
following
"""

_APACHE_OPENING = """
Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
1. Definitions. "License" shall mean the terms and conditions for use, reproduction, and
distribution as defined by Sections 1 through 9 of this document.
"""

_MOZILLA_OPENING = """
Mozilla Public License Version 2.0
1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes to
the creation of, or owns Covered Software.
"""

_UNLICENSE_HEADER = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {name} for more details.
"""

# GNU licenses: abbreviation, full name, and the date in the title of each version.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", {"2": "June 1991", "3": "29 June 2007"}),
    (
        "LGPL",
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3": "29 June 2007"},
    ),
    ("AGPL", "GNU Affero General Public License", {"3": "19 November 2007"}),
)

# Creative Commons license terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Names of the remaining licenses as they appear in notices, and common notice prefixes.
_LICENSE_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("GFDL-1.3-only", "the GNU Free Documentation License, Version 1.3"),
    (
        "GFDL-1.3-or-later",
        "the GNU Free Documentation License, Version 1.3 or any later version",
    ),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under the terms of",
    "This work is licensed under",
)


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in license templates.

    These cover the full text of short licenses, the opening text and file headers of long ones,
    and short notices.
    """
    templates = [
        LicenseTemplate("MIT", "text", _MIT),
        LicenseTemplate("ISC", "text", _ISC),
        LicenseTemplate("BSD-2-Clause", "text", _BSD.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause",
            "text",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            "endorse",
        ),
        LicenseTemplate("Zlib", "text", _ZLIB),
        LicenseTemplate("BSL-1.0", "opening", _BOOST_OPENING, "organization"),
        LicenseTemplate("Apache-2.0", "opening", _APACHE_OPENING, "Apache"),
        LicenseTemplate("MPL-2.0", "opening", _MOZILLA_OPENING, "Mozilla"),
        LicenseTemplate("Unlicense", "header", _UNLICENSE_HEADER),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
        LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER, "Mozilla"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."
        ),
        _exact_match_template(
            "CC0-1.0", "link", "creativecommons.org/publicdomain/zero/1.0"
        ),
    ]
    license_names = list(_LICENSE_NAMES)
    deprecated_ids = []
    for abbreviation, name, versions in _GNU_LICENSES:
        for version, date in versions.items():
            base_id = f"{abbreviation}-{float(version)}"
            short_name = f"{abbreviation}v{version}"
            header = _GNU_HEADER.format(name=name, version=version)
            templates.append(
                LicenseTemplate(
                    f"{base_id}-or-later", "header", header, f"version {version}"
                )
            )
            title = f"{name} Version {version}, {date}"
            templates.append(_exact_match_template(f"{base_id}-only", "opening", title))
            for alias in (
                f"the {name}, version {version}",
                f"the {short_name}",
                short_name,
            ):
                license_names += (f"{base_id}-only", alias), (
                    f"{base_id}-or-later",
                    f"{alias} or later",
                )
            deprecated_ids.append(base_id)
    for variant, version in product(_CC_VARIANTS, _CC_VERSIONS):
        license_id = f"CC-{variant}-{version}"
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        if version != "4.0":
            full_name = full_name.replace("NoDerivatives", "NoDerivs")
        license_names.append((license_id, f"CC {variant} {version}"))
        license_names.append(
            (license_id, f"the Creative Commons {full_name} {version}")
        )
        wiki_notice = f"Creative Commons {full_name} License {version}"
        link = f"creativecommons.org/licenses/{variant.lower()}/{version}"
        templates.append(_exact_match_template(license_id, "notice", wiki_notice))
        templates.append(_exact_match_template(license_id, "link", link))

    for license_id, name in license_names:
        required = name.removeprefix("the ")
        templates += [
            LicenseTemplate(license_id, "notice", f"{prefix} {name}", required)
            for prefix in _NOTICE_PREFIXES
        ]
    for license_id in sorted(
        {*dict(license_names), *deprecated_ids, "Unlicense", "Zlib"}
    ):
        templates.append(
            _exact_match_template(
                license_id, "tag", f"SPDX-License-Identifier: {license_id}"
            )
        )
    return templates


def load_templates(directory: str) -> list[LicenseTemplate]:
    """Load full license texts from a local directory of SPDX-style files such as ``MIT.txt``."""
    paths = sorted(Path(directory).glob("*.txt"))
    if not paths:
        raise FileNotFoundError(f"{directory} holds no license texts")
    return [
        LicenseTemplate(path.stem, "text", path.read_text(encoding="utf-8"))
        for path in paths
    ]


def _exact_match_template(license_id: str, form: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(license_id, form, text, required=text)
