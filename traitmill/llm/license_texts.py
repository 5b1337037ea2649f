"""Built-in license texts and notices, keyed by SPDX identifier.

Long licenses are represented only by their notices. Full texts can be added from any collection.
"""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full texts of short licenses and standard headers of long ones.
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
LICENSE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "0BSD": _ISC.format(condition=""),
    "ISC": _ISC.format(
        condition=", provided that the above copyright notice and this permission notice appear "
        "in all copies"
    ),
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# License aliases, and the license families from which further aliases are generated.
LICENSE_NAMES = {
    "MIT": ["MIT"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD"],
    "0BSD": ["BSD Zero Clause"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "MPL-2.0": [
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The parts of a one-line notice, such as "This work is | licensed under | the {} License".
NOTICE_PARTS = (
    ["", "This work is", "This project is", "This software is"],
    ["licensed under", "released under", "distributed under", "available under"],
    ["{}", "the {}", "the {} License", "a {} License", "the terms of the {}"],
)


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield (license id, reference text) pairs for all built-in licenses."""
    for license_id, text in LICENSE_TEXTS.items():
        yield license_id, text
        for name in LICENSE_NAMES.get(license_id, []):
            for title in (
                f"{name} License",
                f"The {name} License",
                f"The {name} License ({name})",
            ):
                yield license_id, f"{title}\n{text}"
    for family, (name, versions) in GNU_FAMILIES.items():
        for version, work_type in product(versions, ("program", "library")):
            header = _GNU_HEADER.format(
                work=work_type, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header
    for license_id, names in _all_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name, notice in product(names, product(*NOTICE_PARTS)):
            yield license_id, " ".join(notice).format(name)


def _all_names() -> Iterator[tuple[str, list[str]]]:
    yield from LICENSE_NAMES.items()
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{family}v{short_version}",
                f"{name}, version {short_version}",
                f"{name} v{version}",
            ]
            yield f"{family}-{version}-only", names
            yield f"{family}-{version}-or-later", [
                f"{alias} or later" for alias in names
            ]
    for (code, terms), (version, scope) in product(
        CREATIVE_COMMONS.items(), [("3.0", "Unported"), ("4.0", "International")]
    ):
        names = [f"CC {code} {version}", f"Creative Commons {terms} {version} {scope}"]
        yield f"CC-{code}-{version}", names
