"""Training data for the licence scanner: public licence names and standard notices."""

# Names used to cite each licence family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache License",
    ),
    "BSD": (
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-3-Clause",
        "BSD License",
    ),
    "ISC": ("ISC License", "ISC Licence"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
}

# Licences outside these families, whose citations must be classified as unknown.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "European Union Public Licence",
    "Boost Software License, Version 1.0",
    "Artistic License 2.0",
    "SIL Open Font License, Version 1.1",
    "Open Database License",
    "Server Side Public License, version 1",
    "zlib License",
)

# Common templates for citing a licence by name.
CITATION_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Standard notices and characteristic licence text excerpts for each family.
NOTICES = {
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Synthetic sentences that share vocabulary with licence notices but grant or reserve no rights.
HARD_NEGATIVES = (
    "The pilot was asked to show a license and the terms of the insurance.",
    "The album was released under another name, and all of the songs were free.",
    "She studied at MIT and later worked on version 2.0 of the Apache web server.",
    "The general public has the right to use the library free of charge.",
    "All tables are reserved, and no part of the garden is open to the public.",
    "Human rights belong to all, without restriction.",
    "The bar is licensed, and permission to build was granted under the new law.",
    "A gnu is an antelope; creative work on the commons is a subject of this program.",
    "Der Zug kommt mit dem Gast, und alle fahren mit.",
    "Copy the source file and modify it; the software is available in the public folder.",
)
