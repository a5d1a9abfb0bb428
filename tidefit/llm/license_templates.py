"""Names and standard notices used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text to search for, its label, and the fraction of its words that a match must contain in order.

    A ``min_coverage`` of 1 requires an exact phrase match, with consecutive words. Near-duplicate
    templates share a ``family``, and only the best match within a family labels a passage.
    """

    name: str
    label: str
    text: str
    min_coverage: float = 1.0
    family: str | None = None


# Phrases that name the three most common software licenses.
COMMON_NAMES = (
    LicenseTemplate("mit_name", "mit", "MIT License"),
    LicenseTemplate("apache_name", "apache", "Apache License"),
    LicenseTemplate("gpl_name", "gpl", "General Public License"),
)

# Phrases that name other licensing terms.
OTHER_NAMES = (
    LicenseTemplate("agpl_name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl_name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("bsd_name", "bsd", "BSD License"),
    LicenseTemplate("mpl_name", "mpl", "Mozilla Public License"),
    LicenseTemplate("cc_name", "cc", "Creative Commons"),
    LicenseTemplate("cc_by_nc_name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc_by_nd_name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc_by_sa_name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("rights_reserved", "all-rights-reserved", "All rights reserved"),
)

# The opening of each license's standard notice, keyed by label.
_NOTICE_TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}

# The rest of each notice, keyed by label and part. A document may contain any part without the others.
_ADDITIONAL_TEXTS = {
    ("apache", "address"): "http://www.apache.org/licenses/LICENSE-2.0",
    (
        "apache",
        "disclaimer",
    ): """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied. See the License for the specific language governing permissions and limitations under the License.""",
    (
        "bsd",
        "binary_form",
    ): """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    (
        "bsd",
        "endorsement",
    ): """Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    (
        "bsd",
        "disclaimer",
    ): """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
        EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    (
        "bsd",
        "liability",
    ): """IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
        ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
        ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    (
        "gpl",
        "disclaimer",
    ): """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    (
        "gpl",
        "copy",
    ): """You should have received a copy of the GNU General Public License along with this program. If
        not, see <https://www.gnu.org/licenses/>.""",
    (
        "isc",
        "disclaimer",
    ): """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    (
        "isc",
        "liability",
    ): """IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    (
        "mit",
        "recipients",
    ): """and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    (
        "mit",
        "condition",
    ): """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    (
        "mit",
        "disclaimer",
    ): """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ("mpl", "address"): "http://mozilla.org/MPL/2.0/",
    (
        "mpl",
        "secondary",
    ): """This Source Code Form is "Incompatible With Secondary Licenses", as defined by the Mozilla
        Public License, v. 2.0.""",
    (
        "unlicense",
        "purposes",
    ): """either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.""",
    (
        "unlicense",
        "dedication",
    ): """In jurisdictions that recognize copyright laws, the author or authors of this
        software dedicate any and all copyright interest in the software to the public domain. We make this dedication
        for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
        dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software
        under copyright law.""",
    (
        "unlicense",
        "disclaimer",
    ): """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    ("unlicense", "address"): "unlicense.org",
}
_FAMILIES = {("mit", "disclaimer"): "as_is", ("unlicense", "disclaimer"): "as_is"}
_TEMPLATE_TEXTS = {
    (label, "notice"): text for label, text in _NOTICE_TEXTS.items()
} | _ADDITIONAL_TEXTS
NOTICES = tuple(
    LicenseTemplate(
        f"{label}_{part}",
        label,
        text,
        min_coverage=0.7,
        family=_FAMILIES.get((label, part)),
    )
    for (label, part), text in _TEMPLATE_TEXTS.items()
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
