"""Standard notice and grant templates for common licenses, labelled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a license. Bracketed key phrases distinguish similar licenses and must match contiguously."""

    license: str
    category: str
    text: str


_MIT_GRANT = """
    Permission is hereby granted, [free of charge], to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to [deal in the Software] without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby
    granted, provided that the above copyright notice and this permission notice [appear in all copies].
"""
_BSD_GRANT = """
    Redistribution and use in [source and binary forms], with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote]
    products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
    Licensed under the [Apache License], Version [2.0] (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the [{name}] as published by the
    Free Software Foundation, either [version {version}] of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]."
_UNLICENSE = (
    "This is free and [unencumbered] software released into the [public domain]."
)

# SPDX identifier, full name and version of each GNU license.
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
# Short name, full name and category of each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]

COMMON_LICENSES = (
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate("MIT", "permissive", "Released under the [MIT License]"),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD_GRANT + _BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Licensed under the [Apache License], Version [2.0]"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER),
    *(
        LicenseTemplate(
            spdx_id, "copyleft", template.format(name=name, version=version)
        )
        for spdx_id, name, version in _GNU_LICENSES
        for template in (
            _GNU_HEADER,
            "Licensed under the [{name}], [version {version}]",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}", category, f"Licensed under {title}"
        )
        for short_name, name, category in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for title in (
            f"[CC {short_name} {version}]",
            f"a Creative [Commons {name} {version}]",
        )
    ),
    LicenseTemplate("CC0-1.0", "public domain", "Licensed under [CC0 1.0] Universal"),
    LicenseTemplate("Unlicense", "public domain", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "[All rights reserved]"
    ),
)
