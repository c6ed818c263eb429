"""Names, passages and notice templates for common licences, used to train the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Licence(NamedTuple):
    """A licence's SPDX identifier, family, common names and excerpts from its text."""

    identifier: str
    family: str
    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _build_gnu_licence(family: str, qualifier: str, version: str) -> Licence:
    number = version.removesuffix(".0")
    title = f"GNU {qualifier}General Public License"
    names = (f"{title}, version {number}", f"{title} v{version}", f"{family}v{number}")
    grant = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by"
        f" the Free Software Foundation, either version {number} of the License"
    )
    return Licence(
        f"{family}-{version}", family, (*names, f"GNU {family} v{number}"), (grant,)
    )


def _build_cc_licence(terms: str, title: str, family: str, version: str) -> Licence:
    names = (f"CC {terms} {version}", f"Creative Commons {title} {version}")
    return Licence(f"CC-{terms}-{version}", family, names)


# Creative Commons variants as (terms, title, family). The most restrictive term sets the family.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "CC-BY"),
    ("BY-SA", "Attribution-ShareAlike", "CC-BY-SA"),
    ("BY-ND", "Attribution-NoDerivatives", "CC-BY-ND"),
    ("BY-NC", "Attribution-NonCommercial", "CC-BY-NC"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "CC-BY-NC"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "CC-BY-NC"),
)

LICENCES = (
    Licence(
        "Apache-2.0",
        "Apache",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    Licence(
        "MIT",
        "MIT",
        ("MIT License", "MIT licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    Licence(
        "BSD-2-Clause",
        "BSD",
        ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    Licence(
        "BSD-3-Clause",
        "BSD",
        ("BSD 3-Clause License", "3-clause BSD license", "New BSD License"),
        (
            "nor the names of its contributors may be used to endorse or promote products derived"
            " from this software without specific prior written permission",
        ),
    ),
    Licence(
        "ISC",
        "ISC",
        ("ISC License", "ISC licence"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    Licence(
        "MPL-2.0",
        "MPL",
        ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    _build_gnu_licence("GPL", "", "2.0"),
    _build_gnu_licence("GPL", "", "3.0"),
    _build_gnu_licence("LGPL", "Lesser ", "2.1"),
    _build_gnu_licence("LGPL", "Lesser ", "3.0"),
    _build_gnu_licence("AGPL", "Affero ", "3.0"),
    *(
        _build_cc_licence(*kind, version)
        for kind in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    Licence(
        "CC0-1.0",
        "public-domain",
        ("CC0 1.0 Universal", "Creative Commons Zero"),
        ("has waived all copyright and related or neighboring rights to this work",),
    ),
    Licence(
        "Unlicense",
        "public-domain",
        passages=(
            "This is free and unencumbered software released into the public domain",
        ),
    ),
    Licence(
        "LicenseRef-Proprietary",
        "proprietary",
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
)

# Sentences that grant a named licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Available under a {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "Content is provided under {}.",
    "under the {}",
    "under a {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Negative examples: sentences that use a licence's name or wording without granting it.
MENTION_TEMPLATES = (
    "The article compares the {} with other choices.",
    "What does the {} mean for companies?",
    "A short history of the {}.",
)
HARD_NEGATIVES = (
    "She studied at MIT and was licensed to practise law.",
    "The Apache server was released in a new version.",
    "The prisoner was released under the terms of the treaty.",
    "All seats are reserved, and all visitors have the same rights.",
    "The general public needs a license to fish here.",
    "This work is under way and will be distributed to the commons.",
    "Permission is granted to park free of charge.",
)
