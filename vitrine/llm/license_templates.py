"""Templates for the license scanner, labelled with their SPDX identifiers.

The templates cover official license texts and notices, as well as common short statements. Long texts are stored in
the ``license_texts`` directory. Square brackets mark required words that distinguish a license from similar ones;
a match must contain all of them.
"""

import re
from importlib.resources import files
from typing import NamedTuple

# Template kinds: the full license text, its standard notice, a statement that a work uses the license, or a mention
# of its heading or URL. SPDX tags are parsed without a template.
TEXT = "text"
NOTICE = "notice"
STATEMENT = "statement"
MENTION = "mention"
TAG = "tag"


class Template(NamedTuple):
    license: str
    text: str
    kind: str = TEXT


# Phrases that precede the license name in a statement.
STATEMENT_PREFIXES = [
    "licensed [under]",
    "released [under]",
    "distributed [under]",
    "available [under]",
    "[under the terms of]",
]

# Name variants used for each license in short statements.
LICENSE_NAMES = {
    "MIT": ["the [MIT] License"],
    "ISC": ["the [ISC] License"],
    "Apache-2.0": ["the [Apache] License, Version [2].0", "the [Apache 2].0 License"],
    "BSD-2-Clause": ["the [BSD 2]-Clause License"],
    "BSD-3-Clause": ["the [BSD 3]-Clause License"],
    "MPL-2.0": ["the [Mozilla] Public License, version [2].0"],
    "EPL-2.0": ["the [Eclipse] Public License, version [2].0"],
    "GPL-2.0": ["the GNU [General Public] License, version [2]", "the [GPLv2] license"],
    "GPL-3.0": ["the GNU [General Public] License, version [3]", "the [GPLv3] license"],
    "LGPL-2.1": ["the GNU [Lesser] General Public License, version [2.1]"],
    "LGPL-3.0": ["the GNU [Lesser] General Public License, version [3]"],
    "AGPL-3.0": ["the GNU [Affero] General Public License, version [3]"],
    "CC0-1.0": ["[CC0] 1.0"],
}

# Creative Commons variant codes mapped to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Creative Commons major versions mapped to their jurisdiction labels.
CREATIVE_COMMONS_VERSIONS = {3: "Unported", 4: "International"}
LICENSE_NAMES |= {
    f"CC-{code}-{version}.0": [
        f"[CC {code} {version}].0",
        f"a Creative Commons [{full_name} {version}].0 {jurisdiction} License",
    ]
    for code, full_name in CREATIVE_COMMONS.items()
    for version, jurisdiction in CREATIVE_COMMONS_VERSIONS.items()
}
DEED_URLS = {
    f"CC-{code}-{version}.0": f"[creativecommons.org/licenses/{code.lower()}/{version}.0]"
    for code in CREATIVE_COMMONS
    for version in CREATIVE_COMMONS_VERSIONS
}

# Opening headings of the long license texts.
HEADINGS = {
    "Apache-2.0": "[Apache] License, Version [2].0, January [2004]",
    "MPL-1.1": "[MOZILLA] PUBLIC LICENSE Version [1.1] 1. [Definitions]",
    "MPL-2.0": "[Mozilla] Public License Version [2].0 1. [Definitions]",
    "EPL-2.0": "[Eclipse] Public License - v [2].0 THE [ACCOMPANYING] PROGRAM IS PROVIDED",
    "GPL-2.0": "GNU [GENERAL PUBLIC] LICENSE Version [2], June [1991]",
    "GPL-3.0": "GNU [GENERAL PUBLIC] LICENSE Version [3], 29 June [2007]",
    "LGPL-2.0": "GNU [LIBRARY] GENERAL PUBLIC LICENSE Version [2], June [1991]",
    "LGPL-2.1": "GNU [LESSER] GENERAL PUBLIC LICENSE Version [2.1], February [1999]",
    "LGPL-3.0": "GNU [LESSER] GENERAL PUBLIC LICENSE Version [3], 29 June [2007]",
    "AGPL-3.0": "GNU [AFFERO] GENERAL PUBLIC LICENSE Version [3], 19 November [2007]",
    "GFDL-1.2": "GNU Free [Documentation] License Version [1.2], November [2002]",
    "GFDL-1.3": "GNU Free [Documentation] License Version [1.3], 3 November [2008]",
    "CC0-1.0": "Creative Commons Legal Code [CC0] 1.0 Universal",
    "BSL-1.0": "[Boost] Software License - Version 1.0 - August 17th, [2003]",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, [provided that] the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote]
products derived from this software without specific prior written permission.
"""

APACHE_NOTICE = """
Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the GNU [{name}] Public License as
published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any later
version.
"""

# Name and version substituted into GNU_NOTICE for each GNU license.
GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

FULL_TEXTS = {
    file.name.removesuffix(".txt"): re.sub(
        r"[\[\]]", " ", file.read_text(encoding="utf-8")
    )
    for file in sorted((files("vitrine.llm") / "license_texts").iterdir(), key=str)
}

TEMPLATES = (
    Template("MIT", MIT),
    Template("ISC", ISC),
    Template("BSD-2-Clause", BSD.format(third_clause="")),
    Template("BSD-3-Clause", BSD.format(third_clause=BSD_THIRD_CLAUSE)),
    *(Template(spdx_id, text) for spdx_id, text in FULL_TEXTS.items()),
    Template("Apache-2.0", APACHE_NOTICE, NOTICE),
    Template("MPL-2.0", MOZILLA_NOTICE, NOTICE),
    *(
        Template(spdx_id, GNU_NOTICE.format(name=name, version=version), NOTICE)
        for spdx_id, (name, version) in GNU_LICENSES.items()
    ),
    Template(
        "Unlicense",
        "This is free and [unencumbered] software released into the [public domain].",
        STATEMENT,
    ),
    Template("LicenseRef-All-Rights-Reserved", "[All rights reserved].", STATEMENT),
    *(
        Template(spdx_id, text, MENTION)
        for spdx_id, text in [*HEADINGS.items(), *DEED_URLS.items()]
    ),
    *(
        Template(spdx_id, f"{prefix} {name}", STATEMENT)
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in STATEMENT_PREFIXES
    ),
)
