"""Wording of common licence notices, by SPDX identifier.

Words in braces must stand in a notice as they are. They tell licences apart
whose wording is nearly the same, such as the versions of one licence.
"""

REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# kind in the identifier, name, and versions as the notices write them
GNU_LICENSES = (
    ("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)),
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(name: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the {{GNU {name}}} Public License, {{version {version}}}.",
        f"This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU {name}}} Public License "
        f"as published by the Free Software Foundation; either {{version {version} of}} the License, or (at your option) any later version.",
    )


def _creative_commons_notices(kind: str, name: str, version: str) -> tuple[str, ...]:
    scope = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
    return (
        f"Licensed under {{CC {kind} {version}}}.",
        f"This work is licensed under a Creative {{Commons {name} {version}}} {scope} License.",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-2-Clause": (REDISTRIBUTION,),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        REDISTRIBUTION + " Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote "
        "products} derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
TEMPLATES |= {
    f"{kind}-{version if '.' in version else version + '.0'}": _gnu_notices(name, version)
    for kind, name, versions in GNU_LICENSES for version in versions
}
TEMPLATES |= {
    f"CC-{kind}-{version}": _creative_commons_notices(kind, name, version)
    for kind, name in CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")
}
