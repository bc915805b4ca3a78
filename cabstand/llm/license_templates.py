"""Templates for license detection: standard one-line notices and the opening grant clauses of full license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text to match. ``license`` is the SPDX identifier, if any; ``name`` distinguishes a license's templates."""

    license: str
    name: str
    text: str


STANDARD_TEMPLATES = (
    LicenseTemplate(
        "AGPL-3.0",
        "notice",
        "Licensed under the GNU Affero General Public License, version 3.",
    ),
    LicenseTemplate(
        "Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "Apache-2.0",
        "header",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "BSD",
        "grant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate("CC-BY-4.0", "notice", "Licensed under CC BY 4.0."),
    LicenseTemplate(
        "CC-BY-4.0", "title", "Creative Commons Attribution 4.0 International"
    ),
    LicenseTemplate("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
    LicenseTemplate(
        "CC-BY-NC-4.0",
        "title",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    LicenseTemplate("CC-BY-ND-4.0", "notice", "Licensed under CC BY-ND 4.0."),
    LicenseTemplate(
        "CC-BY-ND-4.0",
        "title",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    LicenseTemplate("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0."),
    LicenseTemplate(
        "CC-BY-SA-4.0",
        "title",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    LicenseTemplate("CC0-1.0", "title", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("GPL", "notice", "Licensed under the GNU General Public License."),
    LicenseTemplate(
        "GPL",
        "header",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate("LGPL", "title", "GNU Lesser General Public License"),
    LicenseTemplate("MIT", "notice", "Released under the MIT License."),
    LicenseTemplate("MIT", "statement", "Licensed under the MIT License."),
    LicenseTemplate(
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate("Proprietary", "notice", "All rights reserved."),
    LicenseTemplate(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
)
