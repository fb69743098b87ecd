"""Licence notice templates used to train the licence classifier and verify its predictions."""

from itertools import product

UNKNOWN = "unknown"

# Common licence grant phrases, and the names and SPDX identifiers of each family.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
)
LICENCE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License",
    ),
    "BSD": (
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "the BSD License",
        "a BSD-style license",
    ),
    "CC0": (
        "CC0 1.0 Universal",
        "the Creative Commons CC0 Public Domain Dedication",
        "CC0",
    ),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 2.1",
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL 2.0",
    ),
}
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC0": ("CC0-1.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
}
CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Standard opening sentences of licences and their file headers, plus all-rights-reserved notices.
STANDARD_TEXTS = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{}General Public License as published by the Free Software Foundation"
)
GNU_VARIANTS = {"AGPL": "Affero ", "GPL": "", "LGPL": "Lesser "}

# Hard negatives: licences outside the known families, and non-licence sentences with overlapping vocabulary.
UNKNOWN_LICENCE_NAMES = (
    "a commercial license",
    "a separate agreement",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, Version 2.0",
    "the Educational Community License, Version 2.0",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the ISC License",
    "the Open Government Licence, version 3",
    "the SIL Open Font License",
    "the zlib License",
)
NON_LICENCE_TEXTS = (
    "All rights come with duties, and these seats are reserved.",
    "Apache is a web server, and version 2.0 runs on BSD and GNU systems.",
    "Creative Commons is an international organisation.",
    "Mozilla released the source code of its browser.",
    "Permission to use the hall is granted free of charge.",
    "She studied at MIT and has a driving license.",
    "The general public may work under these terms.",
    "The prisoner was released under the new law.",
)


def templates() -> list[tuple[str, str]]:
    """Return all known licence notices as ``(family, text)`` pairs."""
    names = dict(LICENCE_NAMES)
    identifiers = dict(SPDX_IDENTIFIERS)
    for code in CREATIVE_COMMONS:
        title = "-".join(CC_CONDITIONS[condition] for condition in code.split("-"))
        long_names = (
            f"a Creative Commons {title} 4.0 International License",
            f"the Creative Commons {title} License",
        )
        names[f"CC-{code}"] = (f"CC {code} 3.0", f"CC {code} 4.0", *long_names)
        identifiers[f"CC-{code}"] = (f"CC-{code}-4.0",)
    return [
        *(
            (family, grant.format(name))
            for family in names
            for grant, name in product(GRANT_TEMPLATES, names[family])
        ),
        *(
            (family, f"SPDX-License-Identifier: {code}")
            for family in identifiers
            for code in identifiers[family]
        ),
        *(
            (family, text)
            for family in STANDARD_TEXTS
            for text in STANDARD_TEXTS[family]
        ),
        *(
            (family, GNU_HEADER.format(variant))
            for family, variant in GNU_VARIANTS.items()
        ),
    ]


def build_negative_examples() -> list[tuple[str, str]]:
    """Return hard negatives that resemble known notices, as ``(UNKNOWN, text)`` pairs."""
    unknown_notices = (
        grant.format(name)
        for grant, name in product(GRANT_TEMPLATES, UNKNOWN_LICENCE_NAMES)
    )
    return [(UNKNOWN, text) for text in (*unknown_notices, *NON_LICENCE_TEXTS)]
