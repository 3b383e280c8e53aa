"""Default notice templates for licence scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence notice and the key phrases required for a match.

    If no key phrases are given, the full wording is the key phrase and must match word for word.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family rather than a specific licence.
FAMILY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Labels follow the SPDX identifiers, and wordings are the licences' own standard notices and names.
_NOTICES = (
    Template("apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")),
    Template(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    Template(
        "epl-2.0", "Eclipse Public License 2.0", ("Eclipse Public License", "2.0")
    ),
    Template(
        "bsl-1.0", "Boost Software License, Version 1.0", ("Boost Software License",)
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("Permission is hereby granted", "free of charge"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("distribute this software", "with or without fee"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted provided"),
    ),
    Template(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        ("endorse or promote products", "prior written permission"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "{name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either version {version} of the "
    "License",
)

_CREATIVE_COMMONS_TERMS = {
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_TAGGED_LICENSES = (
    "apache-2.0",
    "mit",
    "isc",
    "mpl-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    *(gnu[0] for gnu in _GNU_LICENSES),
)

TEMPLATES = (
    *FAMILY_PHRASES,
    *_NOTICES,
    *(
        Template(
            label,
            wording.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
        for wording in _GNU_WORDINGS
    ),
    *(
        Template(f"cc-{code}", wording)
        for code, name in _CREATIVE_COMMONS_TERMS.items()
        for wording in (f"CC {code}", f"Creative Commons {name}")
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in _TAGGED_LICENSES
    ),
)
