"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Key phrases in square brackets are required; other words may differ."""

    label: str
    text: str
    is_base: bool = False


# Generic phrases that identify a license family anywhere in a text.
BASE_PHRASES = (
    Template("cc-by", "[CC BY]", is_base=True),
    Template("gpl", "[General Public License]", is_base=True),
    Template("reserved", "[All rights reserved]", is_base=True),
)

# Standard names, identifiers and opening lines of common public licenses.
NOTICES = (
    Template("agpl", "GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in source and binary forms, with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template("cc-by-4.0", "[CC BY 4.0]"),
    Template("cc-by-4.0", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "[GNU General Public License], version [2]"),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation;"
        " either [version 2] of the License",
    ),
    Template("gpl-3.0", "[GNU General Public License], version [3]"),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation,"
        " either [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("mit", "[MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + NOTICES
