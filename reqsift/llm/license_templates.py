"""Default templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a licence.

    Square brackets mark key phrases, which must match word for word; the rest is fuzzy-matched.
    A template without brackets is treated as a single key phrase.
    """

    label: str
    wording: str


# Basic licence mentions, counted separately in reports.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Names of public licences, and distinctive sentences from their texts and notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 2] of the License",
    ),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2.0"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
