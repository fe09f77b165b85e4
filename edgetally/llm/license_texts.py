"""Known licences: full texts, and one-line notices made of a phrase and a name."""

from __future__ import annotations

from importlib.resources import files

NOTICE_PHRASES = (
    "Released under",
    "Licensed under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This file is licensed under",
    "This software is released under",
    "This project is licensed under",
    "This program is distributed under",
    "SPDX-License-Identifier:",
)

LICENSE_NAMES = {
    "MIT": ("MIT", "the MIT License"),
    "Apache-2.0": ("Apache-2.0", "the Apache License, Version 2.0", "the Apache License 2.0"),
    "GPL-2.0": ("GPL-2.0", "GPLv2", "the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("GPL-3.0", "GPLv3", "the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-3.0": ("LGPL-3.0", "LGPLv3", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("AGPL-3.0", "AGPLv3", "the GNU Affero General Public License, version 3"),
    "MPL-2.0": ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    "BSD-2-Clause": ("BSD-2-Clause", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD-3-Clause", "the BSD 3-Clause License"),
    "CC0-1.0": ("CC0-1.0", "CC0 1.0"),
    "CC-BY-4.0": ("CC-BY-4.0", "CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    "CC-BY-ND-4.0": ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
}

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD + _AS_IS,
    "BSD-3-Clause": _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n" + _AS_IS,
}


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of every full text and notice; of long licences, the terms without preamble and appendix."""
    terms = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files("edgetally.llm").joinpath("license_terms").iterdir()]
    notices = [(name, f"{phrase} {spelling}") for phrase in NOTICE_PHRASES for name, spellings in LICENSE_NAMES.items() for spelling in spellings]
    return [*FULL_TEXTS.items(), *sorted(terms), *notices]
