"""Patterns for the license scan: plain license names and standard notices in template markup."""

# Phrases that mention a license by name, regardless of context.
LICENSE_NAMES = {
    "mit": ["MIT license"],
    "apache": ["Apache license"],
    "gpl": ["General Public License"],
}

_LICENSED_UNDER = """
    (licensed|licenced|released|distributed|published|available|provided) under
    [the terms [and conditions] of] [the|a]"""
_SPDX_PREFIX = "SPDX-License-Identifier:"
_FREE_SOFTWARE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU"""
_CREATIVE_COMMONS = f"{_LICENSED_UNDER} (CC BY|Creative Commons Attribution)"
_NON_COMMERCIAL = "(NC|NonCommercial|Non-Commercial)"
_SHARE_ALIKE = "(SA|ShareAlike|Share-Alike)"
_NO_DERIVATIVES = "(ND|NoDerivs|NoDerivatives|No Derivatives)"
_CC_VERSION = "(1.0|2.0|2.5|3.0|4.0|license|licence)"
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {bullet:1} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {bullet:1} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The standard notices that license publishers instruct authors to include.
LICENSE_NOTICES = {
    "mit": [
        f"{_LICENSED_UNDER} MIT (license|licence)",
        f"{_SPDX_PREFIX} MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        {software:10} to deal in the {software:1} without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the {software:1} and to permit persons to whom the {software:1} (is|are) furnished to do
        so, subject to the following conditions: The above copyright notice and this permission
        notice [including the next paragraph] shall be included in all copies or substantial
        portions of the""",
    ],
    "apache": [
        f"{_LICENSED_UNDER} Apache [Software] [2.0] (license|licence) [[version] 2.0]",
        f"{_SPDX_PREFIX} Apache-2.0",
    ],
    "gpl": [
        f"{_LICENSED_UNDER} [GNU] (General Public (license|licence)|GPL|GPLv2|GPLv3) [version (2|3)]",
        f"{_FREE_SOFTWARE} General Public License",
        f"{_SPDX_PREFIX} GPL",
    ],
    "lgpl": [
        f"{_LICENSED_UNDER} [GNU] ((Lesser|Library) General Public (license|licence)|LGPL|LGPLv2|LGPLv3)",
        f"{_FREE_SOFTWARE} (Lesser|Library) General Public License",
        f"{_SPDX_PREFIX} LGPL",
    ],
    "agpl": [
        f"{_LICENSED_UNDER} [GNU] (Affero General Public (license|licence)|AGPL|AGPLv3)",
        f"{_FREE_SOFTWARE} Affero General Public License",
        f"{_SPDX_PREFIX} AGPL",
    ],
    "mpl": [
        f"{_LICENSED_UNDER} Mozilla Public (license|licence)",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        f"{_SPDX_PREFIX} MPL",
    ],
    "bsd-2-clause": [
        f"{_BSD_CLAUSES} This software is provided by {{holder:12}} as is",
        f"({_LICENSED_UNDER}|{_SPDX_PREFIX}) BSD 2-Clause",
    ],
    "bsd-3-clause": [
        f"""{_BSD_CLAUSES} {{bullet:1}} Neither the (name|names) of {{holder:12}} nor the names of
        {{its:2}} contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
        f"({_LICENSED_UNDER}|{_SPDX_PREFIX}) BSD 3-Clause",
    ],
    "isc": [
        """Permission to use, copy, modify, and [or] distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""",
        f"{_SPDX_PREFIX} ISC",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": [f"({_LICENSED_UNDER}|{_SPDX_PREFIX}) (CC0|Creative Commons (Zero|CC0))"],
    "cc-by": [f"{_CREATIVE_COMMONS} {_CC_VERSION}"],
    "cc-by-sa": [f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}"],
    "cc-by-nd": [f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}"],
    "cc-by-nc": [f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_CC_VERSION}"],
    "cc-by-nc-sa": [f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}"],
    "cc-by-nc-nd": [f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}"],
    "all-rights-reserved": ["[Copyright {holder:8}] All rights reserved"],
}
