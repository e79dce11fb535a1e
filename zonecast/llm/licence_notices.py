"""Training data for the licence classifier: example notices for each family, plus hard negatives."""

UNKNOWN = "unknown"

# Commonly cited licence names, by family.
LICENCE_NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache 2.0 license",
        "Apache Software License 1.1",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "New BSD License",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL v2",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v2.1",
    ),
    "MIT": ("MIT License", "MIT (Expat) License"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
    "public-domain": (
        "CC0 1.0 Universal",
        "Creative Commons Zero license",
        "Unlicense",
    ),
    UNKNOWN: (
        "license",
        "same license",
        "vendor's license, version 2.0",
        "Acme Public License",
        "Acme Community License, version 3",
        "Example General Use License 4.0",
        "Eclipse Public License, version 2.0",
        "GNU Free Documentation License, version 1.3",
        "Artistic License 2.0",
        "Open Government License v3.0",
        "liquor act",
    ),
}

# SPDX identifiers, by family.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("NOASSERTION", "EPL-2.0", "GFDL-1.3-or-later", "LicenseRef-1"),
}

# Templates for common licence grants (formatted with a name) and tags (formatted with an SPDX identifier).
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Released under {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "This software is published under the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
)
TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Boilerplate sentences from licence texts and file headers, by family.
NOTICE_TEXTS = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    # Synthetic hard negatives: text that uses licence vocabulary but is not a licence notice.
    UNKNOWN: (
        "She studied at MIT and later obtained a license to practice law.",
        "The Apache helicopter was released from service under a new program.",
        "The gnu is a large antelope that the general public can see at the zoo.",
        "We reserved all the rooms, and guests have the same rights as members.",
        "Version 2.0 of the software was released last week, and version 3 will follow.",
        "The prisoner was released under supervision.",
        "Please cc the creative team on the attribution report by 4.",
        "This work is a copy of a file that was published without permission.",
        "Redistribution of income is subject to the terms of the following agreements.",
        "The domain is public, and its source code and documentation are available free of charge.",
        "Copyright 2020 the authors.",
    ),
}

# Templates that mention a licence without granting it, and copyright lines that do not change a grant's label.
MENTION_TEMPLATES = (
    "Many developers compare the {} with its rivals.",
    "What does the {} mean for companies?",
    "This work is not licensed under the {}.",
)
COPYRIGHT_LINES = (
    "Copyright 2020 the authors.",
    "Copyright (c) the authors. All rights reserved.",
)


def labelled_paragraphs() -> list[dict[str, str | bool]]:
    """Build examples with ``family`` and ``text``; ``is_template`` flags those used to confirm predictions."""
    canonical = [
        (family, text) for family, texts in NOTICE_TEXTS.items() for text in texts
    ]
    for templates, names_by_family in (
        (GRANT_TEMPLATES, LICENCE_NAMES),
        (TAG_TEMPLATES, SPDX_IDENTIFIERS),
    ):
        canonical += [
            (family, template.format(name))
            for family, names in names_by_family.items()
            for name in names
            for template in templates
        ]

    augmented = []
    for family, names in LICENCE_NAMES.items():
        for index, name in enumerate(names):
            augmented += [
                (UNKNOWN, mention.format(name)) for mention in MENTION_TEMPLATES
            ]
            if family != UNKNOWN:
                augmented += [
                    (family, f"{line} {GRANT_TEMPLATES[index].format(name)}")
                    for line in COPYRIGHT_LINES
                ]
    augmented.append(("proprietary", COPYRIGHT_LINES[1]))
    return [
        {
            "family": family,
            "text": text,
            "is_template": examples is canonical and family != UNKNOWN,
        }
        for examples in (canonical, augmented)
        for family, text in examples
    ]
