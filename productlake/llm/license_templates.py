"""Full texts, file headers and one-line notices of common public licences, keyed by SPDX identifier."""

from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence. A passage must contain the ``required`` words to match, regardless of similarity."""

    license: str
    text: str
    required: str = ""


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program."""

GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# A notice is a prefix followed by a licence name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "is licensed under",
    "This work is licensed under",
)
NOTICE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}


def load_templates(directory: Traversable) -> list[LicenseTemplate]:
    """Load a template from each ``<licence>.txt`` in a directory, such as the SPDX licence list's text directory."""
    paths = [path for path in directory.iterdir() if path.name.endswith(".txt")]
    return sorted(
        LicenseTemplate(
            path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")
        )
        for path in paths
    )


def get_builtin_templates() -> list[LicenseTemplate]:
    """Return the built-in templates, several per licence. Headers and notices require the licence name and version."""
    templates = load_templates(files(__package__) / "license_texts")
    names = list(NOTICE_NAMES.items())
    for spdx_id, (name, version) in GNU_LICENSES.items():
        templates.append(
            LicenseTemplate(
                spdx_id,
                GNU_HEADER.format(name=name, version=version),
                f"{name} {version}",
            )
        )
        names.append((spdx_id, f"the {name}, version {version}"))
    for version, jurisdiction in CREATIVE_COMMONS_VERSIONS.items():
        for code, terms in CREATIVE_COMMONS_TERMS.items():
            notice = f"This work is licensed under a Creative Commons {terms} {version} {jurisdiction} License."
            templates.append(
                LicenseTemplate(f"CC-{code}-{version}", notice, f"{terms} {version}")
            )
            names.append((f"CC-{code}-{version}", f"CC {code} {version}"))
    for spdx_id, name in names:
        required = " ".join(
            word for word in name.split() if word.lower() not in ("the", "version")
        )
        templates += [
            LicenseTemplate(spdx_id, f"{prefix} {name}.", required)
            for prefix in NOTICE_PREFIXES
        ]
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        )
    return [
        *templates,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
