"""Templates for the texts, notices and names of common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

import string
from importlib.resources import files
from itertools import product
from typing import NamedTuple

# License families, ordered from least to most restrictive.
FAMILIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """One text variant of a license. Matching ignores case and punctuation."""

    license: str
    family: str
    text: str


# Standard texts for short licenses and standard notices for long ones.
MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software. The
    software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
    or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the software or the use or other dealings in the software."""

ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
    provided "as is" and the author disclaims all warranties with regard to this software including all implied
    warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect,
    or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action
    of contract, negligence or other tortious action, arising out of or in connection with the use or performance of
    this software."""

BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {third_clause} This software is provided by the copyright holders and contributors "as is" and any
    express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness
    for a particular purpose are disclaimed."""

BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis,
    without warranties or conditions of any kind, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""

GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version."""

MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at"""

UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means."""

# Short name, full name and versions.
GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)

# Creative Commons: the family for each combination of conditions, each condition's spelling variants, and versions.
CREATIVE_COMMONS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    **dict.fromkeys(("BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), "restricted"),
}
CREATIVE_COMMONS_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": (
        "NoDerivatives",
        "No Derivatives",
        "NoDerivs",
        "No Derivs",
        "No Derivative Works",
    ),
    "SA": ("ShareAlike", "Share Alike"),
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Ambiguous identifiers and their families. They only count as a license after one of `IDENTIFIER_PREFIXES`.
CONTEXT_DEPENDENT_IDENTIFIERS = (
    ("MIT", "permissive"),
    ("ISC", "permissive"),
    ("Apache-2.0", "permissive"),
    ("MPL-1.1", "copyleft"),
    ("MPL-2.0", "copyleft"),
    ("Unlicense", "public_domain"),
)
IDENTIFIER_PREFIXES = ("SPDX-License-Identifier:", "License:", "licensed under")

# Long licenses whose full texts are bundled in the `license_texts` directory, mapped to their families.
FULL_TEXT_LICENSES = {
    "CC0-1.0": "public_domain",
    "Apache-2.0": "permissive",
    **dict.fromkeys(
        (
            "GFDL-1.3",
            "GPL-2.0",
            "GPL-3.0",
            "LGPL-2.1",
            "LGPL-3.0",
            "MPL-1.1",
            "MPL-2.0",
        ),
        "copyleft",
    ),
}


def _read_license_text(spdx_id: str) -> str:
    text = (files("tidebook.llm") / "license_texts" / f"{spdx_id}.txt").read_text(
        "utf-8"
    )
    return text.strip(string.whitespace + string.punctuation)


def _creative_commons_names(code: str) -> list[str]:
    spellings = product(
        *(CREATIVE_COMMONS_CONDITIONS[condition] for condition in code.split("-"))
    )
    full_names = (f"Creative Commons {'-'.join(words)}" for words in spellings)
    return [
        f"CC {code}",
        f"Creative Commons {code}",
        f"creativecommons.org/licenses/{code}",
        *full_names,
    ]


LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", MIT),
    LicenseTemplate("MIT", "permissive", "the MIT License"),
    LicenseTemplate("MIT", "permissive", "MIT License"),
    LicenseTemplate("ISC", "permissive", ISC),
    LicenseTemplate("ISC", "permissive", "the ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD.format(third_clause="")),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2-Clause"),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", BSD.format(third_clause=BSD_THIRD_CLAUSE)
    ),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3-Clause"),
    LicenseTemplate("Apache-2.0", "permissive", APACHE),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "copyleft", MOZILLA),
    *(
        LicenseTemplate(
            f"MPL-{version}",
            "copyleft",
            f"Mozilla Public License {version_prefix} {version}",
        )
        for version, version_prefix in product(("1.1", "2.0"), ("", "version", "v."))
    ),
    *(
        LicenseTemplate(f"{short_name}-{float(version)}", "copyleft", text)
        for short_name, full_name, versions in GNU_LICENSES
        for version in versions
        for text in (
            GNU.format(name=full_name, version=version),
            f"{full_name}, version {version}",
            f"{full_name} v{version}",
            f"{short_name}v{version}",
            f"{short_name} v{version}",
            *(
                f"{prefix} {short_name}-{float(version)}"
                for prefix in IDENTIFIER_PREFIXES
            ),
        )
    ),
    *(
        LicenseTemplate(name, family, f"{prefix} {name}")
        for name, family in CONTEXT_DEPENDENT_IDENTIFIERS
        for prefix in IDENTIFIER_PREFIXES
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", family, text)
        for (code, family), version in product(
            CREATIVE_COMMONS.items(), CREATIVE_COMMONS_VERSIONS
        )
        for text in (f"{name} {version}" for name in _creative_commons_names(code))
    ),
    *(
        LicenseTemplate(name, family, _read_license_text(name))
        for name, family in FULL_TEXT_LICENSES.items()
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0"),
    LicenseTemplate("Unlicense", "public_domain", UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
)
