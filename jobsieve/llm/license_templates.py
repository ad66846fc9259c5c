"""Notice templates for detecting common licenses, keyed by SPDX identifier.

Templates cover each license's standard file header or opening text, and the short notices commonly
used to refer to it.
"""

RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

# License names as they appear in notices such as "Licensed under ...".
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

# Excerpts from the published license texts.
_LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software."""
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at. Unless
        required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied.""",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD-2-Clause": [_BSD_NOTICE],
    "BSD-3-Clause": [
        f"""{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior
        written permission."""
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at"""
    ],
    "GPL-2.0": [_GNU_NOTICE.format("General", 2)],
    "GPL-3.0": [_GNU_NOTICE.format("General", 3)],
    "LGPL-3.0": [_GNU_NOTICE.format("Lesser General", 3)],
    "AGPL-3.0": [_GNU_NOTICE.format("Affero General", 3)],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    spdx_id: [
        f"SPDX-License-Identifier: {spdx_id}",
        *(
            f"{verb} under {name}"
            for verb in ("Licensed", "Released")
            for name in names
        ),
        *_LICENSE_TEXTS.get(spdx_id, []),
    ]
    for spdx_id, names in _LICENSE_NAMES.items()
} | {RIGHTS_RESERVED: ["All rights reserved."]}
