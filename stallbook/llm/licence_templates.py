"""Default templates for licence scanning, labelled by SPDX identifier."""

from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Opening words and licence aliases used to generate one-sentence notices.
_SUBJECTS = ("", "This work is")
_VERBS = ("licensed", "released", "distributed")
_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License", "the terms of the MIT License"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "MPL 2.0"),
}

# GNU licence variants and Creative Commons conditions used to generate their notices.
_GNU = {
    ("GPL", 2): "General",
    ("GPL", 3): "General",
    ("LGPL", 3): "Lesser General",
    ("AGPL", 3): "Affero General",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# The published text of the short licences, and the standard file headers of the long ones.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""


def standard_templates() -> list[tuple[str, str]]:
    """Return (licence id, template) pairs for notices, file headers and full licence texts."""
    aliases_by_licence = dict(_NAMES)
    templates = [
        ("Apache-2.0", _APACHE_HEADER),
        ("BSD-2-Clause", f"{_BSD_CLAUSES}\n\n{_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}"),
        ("ISC", _ISC_GRANT),
        ("MIT", _MIT_GRANT),
        ("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
        ("MPL-2.0", _MOZILLA_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    for (short_name, version), kind in _GNU.items():
        licence = f"{short_name}-{version}.0"
        full_name = f"the GNU {kind} Public License, version {version}"
        aliases_by_licence[licence] = (full_name, f"the {short_name} v{version}")
        templates.append((licence, _GNU_HEADER.format(kind=kind, version=version)))
    for short_name in _CREATIVE_COMMONS:
        full_name = "-".join(_TERMS[term] for term in short_name.split("-"))
        aliases_by_licence[f"CC-{short_name}-4.0"] = (
            f"CC {short_name} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
    for licence, aliases in aliases_by_licence.items():
        for subject, verb, alias in product(_SUBJECTS, _VERBS, aliases):
            templates.append((licence, f"{subject} {verb} under {alias}."))
    return templates
