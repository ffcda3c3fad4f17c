"""Templates for licence detection, as (SPDX identifier, text) pairs."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# GNU licence titles and versions by SPDX identifier, and Creative Commons conditions by abbreviation.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Common licence names and the sentence templates they appear in.
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("Unlicense", "the Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {title}, version {version}")
        for spdx, (title, version) in _GNU.items()
    ),
    *(
        (f"CC-{abbreviation}-4.0", f"CC {abbreviation} 4.0")
        for abbreviation in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbreviation}-4.0",
            f"a Creative Commons {conditions} 4.0 International License",
        )
        for abbreviation, conditions in _CREATIVE_COMMONS.items()
    ),
]
_SENTENCES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# Standard notices and short licence texts, using the officially published wording.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received
a copy of the {0} along with this program."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(
        (spdx, sentence.format(name))
        for spdx, name in _NAMES
        for sentence in _SENTENCES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NAMES)),
    *(
        (spdx, _GNU_NOTICE.format(title, version))
        for spdx, (title, version) in _GNU.items()
    ),
    ("Apache-2.0", _APACHE_NOTICE),
    ("MPL-2.0", _MOZILLA_NOTICE),
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("Unlicense", _UNLICENSE),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
