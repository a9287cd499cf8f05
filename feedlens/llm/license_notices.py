"""Reference texts used to train the licence classifier and to confirm its predictions."""

# Standard notices and best-known sentences of public licences, keyed by family.
NOTICES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Distributed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0"
        " International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0"
        " International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-sa": (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Synthetic sentences that share vocabulary with the notices but state no licence terms.
HARD_NEGATIVES = (
    "She renewed her driving license at the general office, which is open to the public.",
    "The bar is licensed to sell wine under a permit from the city.",
    "Only licensed electricians may work under these conditions.",
    "He studied at MIT and later joined a software foundation.",
    "Wir fahren mit dem Zug, und die Kinder kommen mit.",
    "The Apache web server was released as version 2.0 long ago.",
    "Apache Spark 4.0 reads source files in text and binary forms.",
    "All seats are reserved, and passengers know their rights.",
    "The prisoner was released under strict conditions.",
    "The general public may attend free of charge.",
    "The House of Commons debated funding for creative work.",
    "Mozilla published version 3 of its browser with new documentation.",
    "The gnu is a lesser known antelope of the plains.",
    "Please cc me on the 2nd draft, and send a copy to the international office.",
    "Permission to park was granted to any person with a written invitation.",
    "The public can register a domain without prior notice.",
    "The redistribution of income is the subject of this publication.",
    "Smoking is strictly prohibited, and unauthorized visitors must leave.",
    "You can modify the identifier in clause 3 of the form.",
    "The attribution of the painting is uncertain, and its style was often reproduced.",
    "Which license should a new contributor choose for the code?",
    "The terms of the agreements are not yet available.",
    "Version 2.1 is distributed to one or more dedicated servers.",
    "The country is governed by a council, provided that the following terms are met.",
)

# Words too common to use as a unigram or as the first word of a bigram.
STOP_WORDS = (
    *(
        "a",
        "and",
        "any",
        "are",
        "as",
        "be",
        "can",
        "in",
        "into",
        "is",
        "it",
        "may",
        "more",
        "no",
    ),
    *("of", "one", "or", "that", "the", "this", "to", "with", "you"),
)
