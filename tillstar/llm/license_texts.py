"""Titles and excerpts of well-known licenses, notice templates and synthetic license titles."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The ``titles`` that identify a license in a notice, and its standalone ``passages``."""

    titles: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Titles, SPDX identifiers and characteristic sentences from the published license texts.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        )
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        )
    ),
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPL-3.0",
        )
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0")
    ),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-1.0", "EPL-2.0")
    ),
    "CC-BY": LicenseFamily(
        (
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0 International License",
            "CC BY 3.0",
            "CC BY 4.0",
        )
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "Creative Commons Attribution-ShareAlike License",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "CC BY-SA",
            "CC BY-SA 3.0",
            "CC BY-SA 4.0",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial License",
            "Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "Creative Commons Attribution-NoDerivatives License",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "CC BY-ND",
            "CC BY-ND 4.0",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal Public Domain Dedication", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Copyright by the publisher. All rights reserved",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

# Notice sentences with a placeholder for the license title.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation.",
    "Copyright the authors. All rights reserved. Made available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Synthetic titles used to train the classifier to recognize notices for unlisted licenses.
PLACEHOLDER_NAME = "Example"
UNLISTED_TITLES = tuple(
    f"{PLACEHOLDER_NAME} {qualifier}License{version}"
    for qualifier in (
        "",
        "Public ",
        "Public ",
        "Software ",
        "General ",
        "Community ",
        "End User ",
    )
    for version in (
        "",
        "",
        " Agreement",
        " 1.0",
        " 2.0",
        " 4.0",
        ", Version 2.0",
        ", version 3",
    )
)
