"""Licence declaration templates: each notice template filled with each name, plus SPDX tags and standard notices."""

from __future__ import annotations

NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
)

# Common licence names, by family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache 2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
        "the BSD License",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "CC-BY-NC-ND": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC-SA": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the Eclipse Public License v1.0"),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "MIT": ("the MIT License", "the Expat License", "MIT"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX licence identifiers, by family.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "EPL": ("EPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by "
    "the Free Software Foundation."
)

# Opening text of the standard notices, by family.
NOTICES = {
    "AGPL": (_GNU_NOTICE_TEMPLATE.format("the GNU Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "GPL": (_GNU_NOTICE_TEMPLATE.format("the GNU General Public License"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "LGPL": (_GNU_NOTICE_TEMPLATE.format("the GNU Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}


def standard_templates() -> dict[str, list[str]]:
    """Return the templates for each licence family."""
    return {
        family: [
            *(
                template.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for template in NOTICE_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *NOTICES.get(family, ()),
        ]
        for family in sorted(LICENSE_NAMES | NOTICES)
    }
