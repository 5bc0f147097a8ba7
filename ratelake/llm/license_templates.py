"""Notices by which texts declare a licence, under the licence's SPDX identifier.

A reservation of all rights, which grants none, has an identifier of its own.
"""

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
        "AGPL-3.0": ("Affero ", "3")}

TEMPLATES = {
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache Software License, Version 1.1."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
                not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
                "Licensed under the Mozilla Public License, version 2.0."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
TEMPLATES |= {
    f"CC-{code}-{version}": [f"Licensed under CC {code} {version}.",
                             f"This work is licensed under a Creative Commons {name} {version} International License."]
    for code, name in _CREATIVE_COMMONS.items() for version in ("3.0", "4.0")}
TEMPLATES |= {
    license: [f"This work is licensed under the GNU {kind}General Public License, version {version}.",
              f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General
              Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
              option) any later version."""]
    for license, (kind, version) in _GNU.items()}
