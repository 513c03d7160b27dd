"""Catalog of common public licences: full texts, standard headers and one-line notices."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class License:
    """A licence's SPDX ID, category (one of `CATEGORIES`) and the texts that identify it."""

    license_id: str
    category: str
    wordings: tuple[str, ...]


def build_notices(*names: str) -> tuple[str, ...]:
    """Build the common one-line notices for each of a licence's names."""
    return tuple(
        f"{subject}{verb} under {article}{name}"
        for name in names
        for subject in ("", "This work is ", "This project is ", "This software is ")
        for verb in ("licensed", "released", "distributed")
        for article in ("", "the ")
    )


def _public_license(
    license_id: str, category: str, names: list[str], *texts: str
) -> License:
    text_variants = [f"{title}\n{text}" for title in ("", *names) for text in texts]
    spdx_tag = f"SPDX-License-Identifier: {license_id}"
    return License(
        license_id,
        category,
        (spdx_tag, *build_notices(license_id, *names), *text_variants),
    )


def _gnu_license(family: str, name: str, version: str) -> License:
    header = f"""This program is free software: you can redistribute it and/or modify it under
        the terms of the {name} as published by the Free Software Foundation, either
        version {version} of the License, or (at your option) any later version."""
    names = [
        f"{name}, version {version}",
        f"{name} v{float(version)}",
        f"{family}v{version}",
    ]
    return _public_license(f"{family}-{float(version)}", "copyleft", names, header)


def _creative_commons_license(code: str, category: str, name: str) -> License:
    names = [f"Creative Commons {name} 4.0 International License"]
    return _public_license(f"CC-{code}-4.0", category, names)


MIT_TEXT = """\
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
"""

ISC_TEXT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """\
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

BSD_2_TEXT = _BSD_CONDITIONS + _BSD_DISCLAIMER
BSD_3_TEXT = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER

# The first paragraph of each standard header.
_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

KNOWN_LICENSES = (
    _public_license("CC0-1.0", "public_domain", ["CC0 1.0 Universal"]),
    _public_license("Unlicense", "public_domain", [], _UNLICENSE_HEADER),
    _public_license(
        "MIT", "permissive", ["MIT License", "The MIT License (MIT)"], MIT_TEXT
    ),
    _public_license("ISC", "permissive", ["ISC License"], ISC_TEXT),
    _public_license("BSD-2-Clause", "permissive", ["BSD 2-Clause License"], BSD_2_TEXT),
    _public_license("BSD-3-Clause", "permissive", ["BSD 3-Clause License"], BSD_3_TEXT),
    _public_license(
        "Apache-2.0",
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
        _APACHE_HEADER,
    ),
    _creative_commons_license("BY", "permissive", "Attribution"),
    _public_license(
        "MPL-2.0", "copyleft", ["Mozilla Public License 2.0"], _MOZILLA_HEADER
    ),
    _gnu_license("LGPL", "GNU Lesser General Public License", "2.1"),
    _gnu_license("LGPL", "GNU Lesser General Public License", "3"),
    _gnu_license("GPL", "GNU General Public License", "2"),
    _gnu_license("GPL", "GNU General Public License", "3"),
    _gnu_license("AGPL", "GNU Affero General Public License", "3"),
    _creative_commons_license("BY-SA", "copyleft", "Attribution-ShareAlike"),
    _creative_commons_license("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    _creative_commons_license(
        "BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"
    ),
    _creative_commons_license(
        "BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"
    ),
    License("LicenseRef-All-Rights-Reserved", "proprietary", ("All rights reserved.",)),
)
