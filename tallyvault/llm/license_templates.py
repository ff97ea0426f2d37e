"""Licence notice templates. Braces mark required key phrases; the other words only contribute to the match score."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    label: str
    notice: str
    is_base: bool = False


# Generic phrases that identify a licence family regardless of version or surrounding wording.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "{CC BY}", is_base=True),
    LicenseTemplate("gpl", "{General Public License}", is_base=True),
    LicenseTemplate("reserved", "{All rights reserved}", is_base=True),
)

# GNU licences as (label, title, published versions).
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
    ("gfdl", "GNU Free Documentation License", ("1.2", "1.3")),
)
_GNU_NOTICES = (
    "This work is licensed under the {%s, version %s}.",
    "you can redistribute it and/or modify it under the terms of the {%s} as published by the Free Software"
    " Foundation, either {version %s} of the License, or (at your option) any later version.",
)

# Creative Commons licences as (code, title), followed by their published versions.
_CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Standard short notices and opening grant clauses of other common licences, labelled by SPDX name.
_OTHER_NOTICES = (
    LicenseTemplate("mit", "Released under the {MIT License}."),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), {to deal in the Software without restriction}',
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided"
        " that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used {to endorse or promote"
        " products derived from this software} without {specific prior written permission}.",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is"
        " hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    LicenseTemplate(
        "epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}."
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    LicenseTemplate("cc0-1.0", "This work is marked with {CC0 1.0} Universal."),
)

# SPDX identifiers of common licences. GNU identifiers may have an `-only` or `-or-later` suffix.
_SPDX_IDENTIFIERS = (
    *"apache-2.0 bsd-2-clause bsd-3-clause bsl-1.0 cc0-1.0 epl-2.0 isc mit mpl-2.0 unlicense zlib".split(),
    *[
        f"{label}-{float(version)}"
        for label, _, versions in _GNU_LICENSES
        for version in versions
    ],
)

TEMPLATES = (
    *BASE_PHRASES,
    *[
        LicenseTemplate(f"{label}-{float(version)}", notice % (title, version))
        for label, title, versions in _GNU_LICENSES
        for version in versions
        for notice in _GNU_NOTICES
    ],
    *[
        LicenseTemplate(f"cc-{code}-{version}", f"Licensed under {{{name} {version}}}")
        for code, title in _CREATIVE_COMMONS_LICENSES
        for version in _CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {code}", f"Creative Commons {title}")
    ],
    *_OTHER_NOTICES,
    *[
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {label}}}")
        for label in _SPDX_IDENTIFIERS
    ],
)
