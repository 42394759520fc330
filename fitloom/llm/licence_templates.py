"""Text templates used to identify licence families."""

# Names, identifiers and characteristic sentences of widely used public licences and their standard notices.
_LICENCE_PHRASES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"
        " by the Free Software Foundation",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "BSD License",
        "BSD-style license",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 3.0 Unported License",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "creativecommons.org/licenses/by-nd",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "creativecommons.org/licenses/by-sa",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-2.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
        " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    "MIT": (
        "MIT License",
        "MIT licensed",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    "public-domain": (
        "CC0 1.0",
        "CC0 1.0 Universal Public Domain Dedication",
        "dedicated to the public domain",
        "released into the public domain",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Short licence identifiers used in package metadata and file headers.
_LICENCE_TAGS = {
    "AGPL": ("AGPL", "AGPLv3"),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD",),
    "GPL": ("GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL", "LGPLv2", "LGPLv3"),
    "MIT": ("MIT",),
    "MPL": ("MPL",),
}
# A tag appears either as the only value of its field or after OR in an SPDX expression.
_TAG_FORMATS = ("License: {}", "SPDX-License-Identifier: OR {}")

TEMPLATES = {
    family: (
        *phrases,
        *(
            fmt.format(tag)
            for tag in _LICENCE_TAGS.get(family, ())
            for fmt in _TAG_FORMATS
        ),
    )
    for family, phrases in _LICENCE_PHRASES.items()
}

# Generic phrases that can introduce any licence and therefore do not identify a family.
NOTICE_PREFIXES = (
    "",
    "Licensed under the",
    "This work is licensed under a",
    "This program is free software, released under the",
    "Distributed under the terms of the",
    "The text is available under the license",
    "Copyright (c) the authors.",
    "Use of this source code is governed by version 2 or 3 of a",
)

# Synthetic sentences that use licence vocabulary without declaring a known licence.
HARD_NEGATIVES = (
    "",
    "Example Company End User License",
    "Example Public License, Version 2.0",
    "SPDX-License-Identifier: LicenseRef-Example",
    "license agreement that came with your copy of the software",
    "A driving license is required by law",
    "The general public may use the library free of charge",
    "Version 2.0 of the Apache web server was released",
    "Researchers at MIT published the source code",
    "The GNU compiler runs on BSD and other systems",
    "The Mozilla Foundation released version 4.0 of its browser",
    "All seats are reserved, and human rights apply to any person",
    "Register a public domain name for the site",
    "Creative work on the commons needs attribution",
    "Send it by mail with a cc to the publisher",
    "Written permission is granted if the following conditions are met",
)
