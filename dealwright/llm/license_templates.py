"""Default notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. Square brackets mark key phrases, which must match word for word."""

    label: str
    text: str


# Standalone phrases that indicate license terms regardless of context.
BASE_PHRASES = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)

# Standard notices and opening sentences of widely used public licenses.
NOTICES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "Licensed under the [Apache Software License, Version 2.0]"),
    Template("apache-2.0", "under the [Apache License 2.0]"),
    Template("apache-2.0", "under the [Apache 2.0 License]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "boost-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "licensed under a [Creative Commons Attribution]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nc-nd", "[CC BY-NC-ND]"),
    Template(
        "cc-by-nc-nd",
        "licensed under a [Creative Commons Attribution-NonCommercial-NoDerivatives]",
    ),
    Template(
        "cc-by-nc-nd",
        "licensed under a [Creative Commons Attribution-NonCommercial-NoDerivs]",
    ),
    Template("cc-by-nc-sa", "[CC BY-NC-SA]"),
    Template(
        "cc-by-nc-sa",
        "licensed under a [Creative Commons Attribution-NonCommercial-ShareAlike]",
    ),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"
    ),
    Template("cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivs]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template("gfdl", "under the terms of the GNU [Free Documentation License]"),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template(
        "isc",
        "Permission to [use, copy, modify, and/or distribute] this software for any purpose",
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl", "subject to the terms of the [Mozilla Public License]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)
