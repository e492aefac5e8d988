"""Built-in license templates: short notices generated from names, file headers and full texts."""

from importlib import resources

# An "all rights reserved" notice. It often appears alongside a license, which takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers mapped to the license names used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 License", "CC BY 4.0"),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
}

# Standard license text found in file headers.
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
details."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)


def _load_license_text(spdx: str) -> str:
    """Load a license's full text from ``license_texts``, falling back to ``reconstructed``.

    Reconstructed texts are derived from a related license by rewriting the clauses that differ.
    They are for matching only and are not official copies; a file in the parent directory
    overrides them.
    """
    directory = resources.files(__package__) / "license_texts"
    name = f"{spdx}.txt"
    path = (
        directory / name
        if (directory / name).is_file()
        else directory / "reconstructed" / name
    )
    return path.read_text(encoding="utf-8")


FULL_TEXTS = {spdx: _load_license_text(spdx) for spdx in _LICENSE_NAMES}

# (license id, template text) pairs.
TEMPLATES = (
    *(
        (spdx, f"Licensed under the {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    ("AGPL-3.0", GNU_HEADER.format(kind="Affero General", version="3")),
    ("Apache-2.0", APACHE_HEADER),
    ("BSD-2-Clause", BSD_TEXT.format(third_clause="")),
    ("BSD-3-Clause", BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE)),
    ("GPL-2.0", GNU_HEADER.format(kind="General", version="2")),
    ("GPL-3.0", GNU_HEADER.format(kind="General", version="3")),
    ("ISC", ISC_TEXT),
    ("LGPL-2.1", GNU_HEADER.format(kind="Lesser General", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(kind="Lesser General", version="3")),
    ("MIT", MIT_TEXT),
    ("MPL-2.0", MOZILLA_HEADER),
    ("Unlicense", UNLICENSE_OPENING),
    *FULL_TEXTS.items(),
    # The LGPL only adds permissions to the GPL, so the two often appear in the same file.
    ("LGPL-3.0", FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["GPL-3.0"]),
    (ALL_RIGHTS_RESERVED, "All rights reserved"),
)
