"""Texts by which files state common licences: full texts, headers of source files, and sentences."""

from __future__ import annotations

import re
from importlib.resources import files

RESERVED = "all-rights-reserved"
# The sentences that most files use.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    RESERVED: "All rights reserved.",
}
SENTENCES = ("{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
             "This project is licensed under the {} - see the LICENSE file for details.",
             "Distributed under the {}. See LICENSE for more information.",
             "This source code is licensed under the {} found in the LICENSE file in the root directory of this source tree.")
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2.0, January 2004", "Apache 2 License"],
    "MIT": ["MIT License"],
    "BSD-3-Clause": ["BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0 License"],
    "CC0-1.0": ["CC0 1.0 Universal License", "Creative Commons CC0 1.0 Universal public domain dedication"],
}
GNU = {"GPL": ("General Public License", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
       "LGPL": ("Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
       "AGPL": ("Affero General Public License", {"3": "19 November 2007"})}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
APACHE_FOUNDATION = """\
Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file
distributed with this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0"""
MPL_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """\
This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation; {version}."""
GNU_WARRANTY = """\
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this program; if not, """
GNU_ADDRESSES = ("see <http://www.gnu.org/licenses/>.",
                 "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")


def full_text(license: str) -> str:
    """The text of a licence, without copyright holders."""
    return files("acqflow.llm").joinpath("license_texts", f"{license}.txt").read_text(encoding="utf-8")


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, (name, versions) in GNU.items():
        names = [(short, f"GNU {name}"), (short, f"GNU {short} License")]
        for number, date in versions.items():
            license = f"{short}-{number}" if "." in number else f"{short}-{number}.0"
            names += [(license, text) for text in (
                f"GNU {name}, version {number}", f"GNU {name} v{number}.0", f"GNU {short} version {number} License",
                f"{short}v{number} License")]
            found.append((license, f"GNU {name} Version {number}, {date}"))
            for version in (f"either version {number} of the License, or (at your option) any later version", f"version {number} of the License"):
                head = GNU_HEADER.format(name=name, version=version)
                found += [(license, head), *((license, f"{head}\n\n{GNU_WARRANTY.format(name=name)}{a}") for a in GNU_ADDRESSES)]
        found += [(license, sentence.format(text)) for license, text in names for sentence in SENTENCES]
    return found


def all_templates() -> list[tuple[str, str]]:
    """(licence, text) of every known way to state a licence."""
    texts = [(license, full_text(license)) for license in (
        "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1",
        "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Zlib")]
    # The Affero licence is the GPL under another name, with a clause on use over a network.
    texts.append(("AGPL-3.0", full_text("GPL-3.0").replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")))
    university = re.sub("COPYRIGHT HOLDERS?", "REGENTS", full_text("BSD-3-Clause").replace("copyright holder", "University"))
    texts.append(("BSD-3-Clause", university))
    headers = [("Apache-2.0", APACHE_HEADER), ("Apache-2.0", APACHE_HEADER.split("\n\n")[0]),
               ("Apache-2.0", APACHE_HEADER.split("\n")[0]), ("Apache-2.0", APACHE_FOUNDATION),
               ("Apache-2.0", f"{APACHE_FOUNDATION} {APACHE_HEADER.partition('Version 2.0 ')[2]}"), ("MPL-2.0", MPL_HEADER)]
    names = [(license, name) for license, own in NAMES.items() for name in own]
    for short, name in CREATIVE_COMMONS.items():
        for version, kind in (("3.0", "Unported"), ("4.0", "International")):
            names += [(f"CC-{short}-{version}", text) for text in (
                f"CC {short} {version}", f"CC {short} {version} License", f"Creative Commons {name} {version} {kind} License",
                f"Creative Commons {name} {version} {kind} Public License")]
            headers += [(f"CC-{short}-{version}", f"{name} {version} {kind}"),
                        (f"CC-{short}-{version}", f"Licensed under CC {short} {version}.")]
    sentences = [(license, sentence.format(name)) for license, name in names for sentence in SENTENCES]
    go = [("MIT", NOTICES["BSD-3-Clause"].replace("BSD", "MIT"))]
    return list(dict.fromkeys([*NOTICES.items(), *texts, *headers, *_gnu(), *sentences, *go]))
