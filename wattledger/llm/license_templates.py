"""Templates for common license notices, as officially published, labeled by SPDX identifier.

Words in braces distinguish a license from similar ones, so a match must contain all of them.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice.

    `text` is the full notice. If it starts with an `opening` that is often quoted alone, matching
    the opening is sufficient, but coverage is still reported as a fraction of the full text.
    """

    license: str
    text: str
    opening: str = ""


_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_OPENINGS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "Apache-2.0": """
    Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": _BSD_TERMS
    + """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {endorse} or promote products derived from this software without specific prior written
    permission.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, {provided} that the above copyright notice and this permission notice
    appear in all copies.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a
    copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and {unencumbered} software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved.}",
}

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_ENDINGS = {
    "MIT": """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "Apache-2.0": """
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.""",
    "MPL-2.0": " https://mozilla.org/MPL/2.0.",
    "Unlicense": """
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means. In jurisdictions that recognize copyright laws, the author or authors of this
    software dedicate any and all copyright interest in the software to the public domain. We make
    this dedication for the benefit of the public at large and to the detriment of our heirs and
    successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
    present and future rights to this software under copyright law.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    For more information, please refer to https://unlicense.org""",
}

_NAMES = {
    "MIT": "the {MIT} License",
    "Apache-2.0": "the {Apache} License, Version {2.0}",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "ISC": "the {ISC} License",
    "MPL-2.0": "the {Mozilla} Public License {2.0}",
    "CC0-1.0": "{CC0} 1.0",
} | {
    f"CC-{terms}-{version}": f"{{CC {terms} {version}}}"
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}

_GNU_LICENSES = {
    "GPL-2.0": ("{GNU} General", "{2}"),
    "GPL-3.0": ("{GNU} General", "{3}"),
    "LGPL-2.1": ("{GNU Lesser} General", "{2.1}"),
    "LGPL-3.0": ("{GNU Lesser} General", "{3}"),
    "AGPL-3.0": ("{GNU Affero} General", "{3}"),
}

_GNU_NAME = "Licensed under the {0} Public License, version {1}."
_GNU_OPENING = """
    This program is free software: you can redistribute it and/or modify it under the terms of
    the {0} Public License as published by the Free Software Foundation, either version {1} of the
    License, or (at your option) any later version."""
_GNU_DISCLAIMER = """
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {0} Public License for more details. You should have received a copy of the {0} Public
    License along with this program. If not, {1}."""
_GNU_ADDRESSES = (
    "see https://www.gnu.org/licenses",
    """write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA
    02110-1301 USA""",
)


def _gnu_templates(spdx: str, name: str, version: str) -> list[Template]:
    opening = _GNU_OPENING.format(name, version)
    plain_name = name.replace("{", "").replace("}", "")
    endings = (
        _GNU_DISCLAIMER.format(plain_name, address) for address in _GNU_ADDRESSES
    )
    notices = [Template(spdx, opening + ending, opening) for ending in endings]
    return [Template(spdx, _GNU_NAME.format(name, version)), *notices]


TEMPLATES = (
    *(
        Template(spdx, opening + _ENDINGS.get(spdx, ""), opening)
        for spdx, opening in _OPENINGS.items()
    ),
    *(
        Template(spdx, f"{verb} under {name}.")
        for spdx, name in _NAMES.items()
        for verb in ("Licensed", "Released")
    ),
    *(
        template
        for spdx, parts in _GNU_LICENSES.items()
        for template in _gnu_templates(spdx, *parts)
    ),
)
