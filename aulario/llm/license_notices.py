"""Default notices for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A license notice template. All ``key_phrases`` must match; if there are none, the full ``wording`` must."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a license family wherever they appear.
BASE_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Common names and aliases of widely used licenses.
_LICENSE_NAMES = {
    "agpl": ("Affero General Public License", "GNU AGPL", "AGPLv3"),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2",
        "Apache 2.0 License",
    ),
    "artistic": ("Artistic License 2.0", "Perl Artistic License"),
    "bsd": ("BSD License", "BSD-style License", "BSD 2-Clause", "BSD 3-Clause"),
    "bsl-1.0": ("Boost Software License",),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "cc-by-nc-nd": (
        "CC BY-NC-ND",
        "NonCommercial-NoDerivatives",
        "NonCommercial-NoDerivs",
    ),
    "cc-by-nc-sa": ("CC BY-NC-SA", "NonCommercial-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "cc-by-sa": ("CC BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"),
    "cc0": (
        "CC0 1.0",
        "CC0 License",
        "Creative Commons Zero",
        "creativecommons.org/publicdomain/zero",
    ),
    "cddl": ("Common Development and Distribution License",),
    "epl": ("Eclipse Public License",),
    "eupl": ("European Union Public License",),
    "gfdl": ("GNU Free Documentation License",),
    "gpl": ("GNU GPL",),
    "gpl-2.0": (
        "GPLv2",
        "GPL v2",
        "GPL-2.0",
        "GPL version 2",
        "GNU General Public License v2",
    ),
    "gpl-3.0": (
        "GPLv3",
        "GPL v3",
        "GPL-3.0",
        "GPL version 3",
        "GNU General Public License v3",
    ),
    "isc": ("ISC License",),
    "lgpl": (
        "Lesser General Public License",
        "Library General Public License",
        "GNU LGPL",
        "LGPLv3",
    ),
    "mit": ("MIT License", "MIT-licensed", "opensource.org/licenses/MIT"),
    "mpl-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0",
        "MPL-2.0",
    ),
    "odbl": ("Open Database License",),
    "ofl": ("SIL Open Font License",),
    "unlicense": ("The Unlicense",),
    "zlib": ("zlib License",),
}
# Labels that are SPDX identifiers or prefixes of them, and the license codes used in Creative Commons URLs.
_SPDX_LABELS = (
    "agpl",
    "apache-2.0",
    "bsl-1.0",
    "epl",
    "isc",
    "lgpl",
    "mit",
    "unlicense",
    "zlib",
)
_CREATIVE_COMMONS_TERMS = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")

# Verbatim excerpts from standard license headers and grant clauses.
_SENTENCE_NOTICES = (
    Notice(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms", "are permitted"),
    ),
    *(
        Notice(
            f"gpl-{version}.0",
            wording.format(version),
            ("GNU General Public", f"version {version}"),
        )
        for version in (2, 3)
        for wording in (
            "GNU General Public License, version {}",
            "GNU General Public License as published by the Free Software Foundation, either version {} of the License",
        )
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("for any purpose", "with or without fee"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    Notice(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
        ("permission notice", "substantial portions"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Notice(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original",
        ("misrepresented", "not claim"),
    ),
)

NOTICES = (
    *BASE_PHRASES,
    *_SENTENCE_NOTICES,
    *(
        Notice(label, spelling)
        for label, names in _LICENSE_NAMES.items()
        for name in names
        for spelling in sorted({name, name.replace("License", "Licence")})
    ),
    *(Notice(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_LABELS),
    *(
        Notice(f"cc-{terms}", f"creativecommons.org/licenses/{terms}")
        for terms in _CREATIVE_COMMONS_TERMS
    ),
)
