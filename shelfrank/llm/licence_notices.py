"""Wording of common licence notices, by licence family."""

NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Distributed under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 2.1 or later.",
        "Distributed under the LGPL version 3.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 3.0.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC0": (
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
}

#: Words that tell a licence from one with almost the same wording: no notice of the family has them.
FOREIGN = {
    "GPL": ("lesser", "lgpl", "affero", "agpl"),
    "LGPL": ("affero", "agpl"),
    "AGPL": ("lesser", "lgpl"),
    "MPL": ("eclipse", "epl"),
    "EPL": ("mozilla", "mpl"),
    "CC0": ("unlicense", "unencumbered"),
    "Unlicense": ("cc0",),
    "CC-BY": ("nd", "noderivatives", "noderivs", "nc", "noncommercial"),
    "CC-BY-ND": ("nc", "noncommercial"),
}
#: Names of each family, one of which a notice has.
NAMES = {
    "Apache": ("apache",), "MIT": ("mit",), "GPL": ("gnu", "gpl"), "LGPL": ("lesser", "lgpl"), "AGPL": ("affero", "agpl"), "EPL": ("eclipse", "epl"),
    "Unlicense": ("unlicense",), "BSD": ("bsd",), "MPL": ("mozilla", "mpl"), "CC-BY": ("cc", "commons"), "CC-BY-NC": ("nc", "noncommercial"),
    "CC-BY-ND": ("nd", "noderivatives", "noderivs"), "CC0": ("cc0",),
}
#: Some wordings of these families grant the licence without naming it.
UNNAMED = ("MIT", "BSD", "CC0", "Unlicense")

#: Sentences that use the same words without granting a licence.
LOOKALIKES = (
    "A driving licence must be shown on request.",
    "The general public may visit the software museum free of charge.",
    "The restaurant is licensed to sell alcohol under the local act.",
    "Her work was published in version 2.0 of the report.",
    "The foundation gave the source of the river a new name.",
    "All conditions are met and the forms may be used without restriction.",
    "This license expired and was not renewed by the public office.",
    "Students of MIT met the Apache pilots at the airport.",
    "Copyright law is taught in the second year.",
)
