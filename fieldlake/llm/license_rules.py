"""Sentence templates for common licence notices, and rules that map their sequences to licences.

Templates follow the officially published wording. Matching ignores case and punctuation. ``*``
matches a few arbitrary words such as a name, or a subject of any length at the start of a template.
``[...]`` marks optional words.
Licences are named by SPDX identifier where one exists.
"""

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


@dataclass(frozen=True)
class LicenseRule:
    """Matches a text to ``license`` if it contains ``sentences`` in the given order."""

    license: str
    sentences: tuple[str, ...]


def _build_gnu_aliases(
    short_name: str, full_name: str, version: str
) -> tuple[str, ...]:
    version_template = version if "." in version else f"{version} [0]"
    return (
        f"GNU {full_name} License, [version] [v] {version_template} [only] [or later]",
        f"GNU {full_name} License v{version_template} [only] [or later]",
        f"[GNU] {short_name} [version] {version_template} [only] [or later]",
        f"[GNU] {short_name} v{version_template} [only] [or later]",
        f"[GNU] {short_name}v{version_template} [only] [or later]",
    )


def _build_creative_commons_licenses() -> dict[str, tuple[str, tuple[str, ...]]]:
    variants = {
        "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
        "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
        "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
        "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
        "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
        "BY": (PERMISSIVE, "Attribution"),
    }
    return {
        f"CC-{code}-{version}": (
            category,
            (
                f"CC {code} {version}",
                f"Creative Commons {name} {version} [{jurisdiction}]",
            ),
        )
        for code, (category, name) in variants.items()
        for version, jurisdiction in (("4.0", "International"), ("3.0", "Unported"))
    }


# Maps each licence to its category and the aliases used in one-sentence notices.
_LICENSE_DEFINITIONS = _build_creative_commons_licenses() | {
    "AGPL-3.0": (COPYLEFT, _build_gnu_aliases("AGPL", "Affero General Public", "3")),
    "GPL-3.0": (COPYLEFT, _build_gnu_aliases("GPL", "General Public", "3")),
    "GPL-2.0": (COPYLEFT, _build_gnu_aliases("GPL", "General Public", "2")),
    "LGPL-3.0": (COPYLEFT, _build_gnu_aliases("LGPL", "Lesser General Public", "3")),
    "LGPL-2.1": (COPYLEFT, _build_gnu_aliases("LGPL", "Lesser General Public", "2.1")),
    "MPL-2.0": (COPYLEFT, ("Mozilla Public License, [version] [v.] 2.0", "MPL 2.0")),
    "EPL-2.0": (COPYLEFT, ("Eclipse Public License, [version] [v.] 2.0", "EPL 2.0")),
    "ODbL-1.0": (COPYLEFT, ("Open Database License [ODbL] [1.0]", "ODbL [1.0]")),
    "Apache-2.0": (PERMISSIVE, ("Apache [Software] [License,] [Version] 2 [0]",)),
    "BSD-3-Clause": (PERMISSIVE, ("BSD 3-Clause", "3-Clause BSD", "New BSD")),
    "BSD-2-Clause": (PERMISSIVE, ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")),
    "MIT": (PERMISSIVE, ("MIT",)),
    "ISC": (PERMISSIVE, ("ISC",)),
    "CC0-1.0": (PERMISSIVE, ("[Creative Commons] CC0 [1.0] [Universal]",)),
    "Unlicense": (PERMISSIVE, ("Unlicense",)),
}

CATEGORIES = {
    name: category for name, (category, _) in _LICENSE_DEFINITIONS.items()
} | {"All-Rights-Reserved": RESTRICTED}

# A one-sentence notice is one of these prefixes plus an alias. Its sentence id is the licence id.
NOTICE_PREFIXES = (
    *(
        f"{subject} {verb} under [the terms of] [the] [a]"
        for subject in ("[* is]", "* are")
        for verb in (
            "licensed",
            "released",
            "distributed",
            "published",
            "[made] available",
        )
    ),
    "SPDX-License-Identifier:",
    "License:",
)
NOTICE_NAMES = {
    license: tuple(f"{alias} [License]" for alias in aliases)
    for license, (_, aliases) in _LICENSE_DEFINITIONS.items()
}

_GNU_GRANTS = {
    "AGPL-3.0": ("Affero General Public", "3"),
    "GPL-3.0": ("General Public", "3"),
    "GPL-2.0": ("General Public", "2"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
}

SENTENCES = (
    {
        f"{license}-grant": f"""* is free software: you can redistribute it and/or modify it under the
        terms of the GNU {name} License as published by the Free Software Foundation, [either]
        version {version} [of the License,] [or (at your option) any later version]"""
        for license, (name, version) in _GNU_GRANTS.items()
    }
    | {
        "apache-grant": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License""",
        "mpl-grant": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0""",
        "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
        "mit-notice": """The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software""",
        "isc-grant": """Permission to use, copy, modify, and [or] distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies""",
        "bsd-grant": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met""",
        "bsd-source": """[1.] Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer""",
        "bsd-binary": """[2.] Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution""",
        "bsd-endorsement": """[3.] Neither the name of * nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission""",
        "unlicense-grant": "This is free and unencumbered software released into the public domain",
        "rights-reserved": "[Copyright *] All rights reserved",
    }
)

# Order matters: a match consumes its sentences, so a rule must precede any rule it extends.
# "All rights reserved" comes last because many notices start with it and then grant rights.
RULES = (
    *(LicenseRule(license, (f"{license}-grant",)) for license in _GNU_GRANTS),
    LicenseRule("MPL-2.0", ("mpl-grant",)),
    LicenseRule("Apache-2.0", ("apache-grant",)),
    LicenseRule(
        "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")
    ),
    LicenseRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenseRule("MIT", ("mit-grant", "mit-notice")),
    LicenseRule("ISC", ("isc-grant",)),
    LicenseRule("Unlicense", ("unlicense-grant",)),
    *(LicenseRule(license, (license,)) for license in _LICENSE_DEFINITIONS),
    LicenseRule("All-Rights-Reserved", ("rights-reserved",)),
)
