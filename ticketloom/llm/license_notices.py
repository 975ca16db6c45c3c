"""Training data for the licence classifier."""

# Names, identifiers and standard notices used to declare public licences, keyed by licence family.
NOTICES = {
    "apache": (
        "Apache License",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    "mit": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "bsd": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "isc": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "gpl": (
        "GNU GPL",
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "GNU LGPL",
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "GNU AGPL",
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: Unlicense",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Format strings that wrap a notice of any family; {} is the placeholder for the notice. The last
# format is held out of training and used for calibration.
NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}, version 3",
    "Distributed under the terms of the {}, version 2.0",
    "Copyright the authors. The text is available under {}; see the license file for details.",
    "Unless stated otherwise, our material comes with {} attached, free for anyone.",
)

# Synthetic sentences that use licence vocabulary without declaring a licence.
HARD_NEGATIVES = (
    "You need a license to drive, and the general public may apply for one.",
    "Version 2.0 of the software was released on Monday, and version 4.0 is planned.",
    "The seats were all reserved, and human rights were the subject of the talk.",
    "They studied at MIT and now work on the Apache web server.",
    "Entry to the public library is free of charge to any person.",
    "Permission was granted to copy the file and modify the program.",
    "The House of Commons published a creative international report.",
    "Send a copy in cc by Friday, with the source code and the documentation.",
    "The gnu is an antelope, and smoking is strictly prohibited.",
)
