"""Reference notices used to train the licence classifier and verify its predictions."""

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Common short notices for each licence family, plus distinctive sentences from its full text.
NOTICES = {
    "MIT": (
        "MIT License",
        "MIT licensed",
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Apache License",
        "Apache 2.0 license",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "GNU General Public License",
        "Licensed under the GPL",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Licensed under the LGPL",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "Licensed under the AGPL",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "creativecommons.org/licenses/by-sa",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "creativecommons.org/licenses/by-nd",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
        "dedicated to the public domain",
        "released into the public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Boilerplate that can precede a notice of any family.
NOTICE_PREFIXES = (
    "",
    "This work is licensed under the",
    "This project is distributed under the terms of the",
    "Text is available under a",
    "Licensed under",
    "Released under the",
    "License:",
    "Copyright 2020 the authors. All rights reserved.",
)

# Hard negatives: sentences that resemble a notice but match no known family.
UNKNOWN_LICENSE_NOTICES = (
    "This work is licensed under the terms of a separate agreement.",
    "Licensed under the Example Public License, Version 2.0.",
    "Released under a custom license.",
    "SPDX-License-Identifier: LicenseRef",
    "See the license file for the terms and conditions.",
    "She lost her driving license.",
    "The general public needs a license to fish here.",
    "He studied at MIT and has a license to practise.",
    "The Apache helicopter is built under license.",
    "Permission is granted to park in the yard.",
    "The law protects all human rights.",
    "The facts are already in the public domain.",
    "Creative Commons is an organisation.",
)

# Keyword prefilter for lowercased text. Every notice above matches it, so a paragraph that does
# not is assumed to mention no licence.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|rights|rechte|droits|derechos|permission|redistribut|gpl|commons|domain"
    r"|cc0|cc\W++by"
)
