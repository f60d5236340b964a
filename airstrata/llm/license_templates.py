"""Notice templates for common licences, labelled by SPDX identifier."""

# A plain "All rights reserved" notice. Any other licence in the same file takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"

# Creative Commons licence terms (abbreviation to full name) and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _format_cc_names(terms: str, version: str) -> list[str]:
    full_name = _CC_TERMS[terms]
    if version != "4.0":
        full_name = full_name.replace("NoDerivatives", "NoDerivs")
    return [f"CC {terms} {version}", f"a Creative Commons {full_name} {version}"]


# Verbs and licence names used to build one-line "<verb> under <name>" notices.
_VERBS = ("Licensed", "Released", "Distributed", "Available")
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "Apache-1.1": ["the Apache Software License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{terms}-{version}": _format_cc_names(terms, version)
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
}

# Title lines of the full licence texts.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
}

# Standard GNU header template, and the name and version to substitute for each licence.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under
    the terms of the GNU {} Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Grant clauses for licences that are usually copied without the licence name.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions
    of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# (license_id, template text) pairs. A licence can have multiple templates.
TEMPLATES = (
    *(
        (license_id, f"{verb} under {name}")
        for license_id, names in _NAMES.items()
        for name in names
        for verb in _VERBS
    ),
    *((license_id, f"SPDX-License-Identifier: {license_id}") for license_id in _NAMES),
    *((license_id, _GNU_HEADER.format(*parts)) for license_id, parts in _GNU.items()),
    *_TITLES.items(),
    *_GRANTS.items(),
)
