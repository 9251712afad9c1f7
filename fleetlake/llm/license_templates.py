"""Text templates for common licenses and license notices, keyed by label.

The markup follows the SPDX template syntax: text between `<<beginOptional>>` and `<<endOptional>>` is optional, and
`<<var>>` is a placeholder whose `match` is either a length range in characters or pipe-separated alternatives.
"""

_HOLDER = '<<var;name="holder";match=".{1,120}">>'
_ADDRESS = '<<var;name="address";match=".{0,100}">>'
_BULLET = '<<var;name="bullet";match=".{0,3}">>'
_VERSION = '<<var;name="version";match="1.0|2.0|2.5|3.0|4.0">>'

# The unversioned names of the three most common license families.
LICENSE_NAMES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
<<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<var;name="spelling";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>
"""

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BSD_CLAUSES = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED <<beginOptional>>BY {_HOLDER}<<endOptional>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES
"""

_APACHE = f"""
Licensed under the Apache License, Version 2.0
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License.
<<beginOptional>>You may obtain a copy of the License at {_ADDRESS} Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied.<<endOptional>><<endOptional>>
"""

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License
<<var;name="version";match=".{{0,20}}">> as published by the Free Software Foundation
"""

_MPL = f"""
is subject to the terms of the Mozilla Public License, <<var;name="abbreviation";match="v.|version">> {_VERSION}.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_ZLIB = f"""
This software is provided 'as-is', without any express or implied warranty. In no event will {_HOLDER} be held liable
for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
"""

_NON_COMMERCIAL = '<<var;name="use";match="NC|NonCommercial|Non-Commercial">>'
_SHARE_ALIKE = '<<var;name="sharing";match="SA|ShareAlike|Share-Alike">>'
_NO_DERIVATIVES = (
    '<<var;name="changes";match="ND|NoDerivatives|NoDerivs|No Derivatives">>'
)
_ATTRIBUTION = '<<var;name="family";match="CC BY|Creative Commons Attribution">>'

LICENSE_TEXTS = {
    "mit": _MIT,
    "isc": _ISC,
    "bsd-2-clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CLAUSES + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "apache": _APACHE,
    "gpl": _GNU.format(""),
    "lgpl": _GNU.format('<<var;name="kind";match="Lesser|Library">>'),
    "agpl": _GNU.format("Affero"),
    "mpl": _MPL,
    "unlicense": _UNLICENSE,
    "zlib": _ZLIB,
    "cc-by": _ATTRIBUTION + _VERSION,
    "cc-by-sa": _ATTRIBUTION + _SHARE_ALIKE + _VERSION,
    "cc-by-nd": _ATTRIBUTION + _NO_DERIVATIVES + _VERSION,
    "cc-by-nc": _ATTRIBUTION + _NON_COMMERCIAL + _VERSION,
    "cc-by-nc-sa": _ATTRIBUTION + _NON_COMMERCIAL + _SHARE_ALIKE + _VERSION,
    "cc-by-nc-nd": _ATTRIBUTION + _NON_COMMERCIAL + _NO_DERIVATIVES + _VERSION,
    "cc0": "CC0 1.0 <<beginOptional>>Universal<<endOptional>>",
    "all-rights-reserved": "All rights reserved.",
}

# The short identifiers that follow the tag "SPDX-License-Identifier:" in source files.
SPDX_IDS = {
    "mit": "MIT",
    "isc": "ISC",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "apache": "Apache-2.0",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "agpl": "AGPL",
    "mpl": "MPL",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}
