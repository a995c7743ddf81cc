"""Signature rules of the licence scan: how licences are worded, named, abbreviated and declared.

All expressions are matched against a text's words in lower case with one space
between them, so "BSD-3-Clause" reads ``bsd 3 clause`` and "v2.0" ``v2 0``.
``~`` stands for a gap of up to 200 words.
"""

from __future__ import annotations

# Sentences of the licences themselves and of the notices that they ask for: label, words that every match holds, expression.
WORDINGS = (
    ("mit-0", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files~ furnished to do so the software is provided as is"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software( and associated documentation files)?( the software to deal in the software without restriction)?"),
    ("mit", "permission notice shall be included", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software~ except as contained in this notice the name"),
    ("json", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software~ the software shall be used for good not evil"),
    ("ncsa", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("boost", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of (the unicode )?data files"),
    ("0bsd", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("isc", "permission to use copy modify", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted( provided that the above copyright notice)?"),
    ("postgresql", "permission to use copy modify", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "permission to use copy modify", "permission to use copy modify and distribute this software and its documentation for any purpose (and )?without fee is hereby granted"),
    ("w3c", "permission to copy modify and distribute this work", "permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("bsd-4-clause", "redistribution and use in source and binary forms", "(all rights reserved )?redistribution and use in source and binary forms~ all advertising materials mentioning features or use of this software~ neither the name"),
    ("bsd-3-clause", "redistribution and use in source and binary forms", "(all rights reserved )?redistribution and use in source and binary forms~ (neither the name|the names? of the (author|copyright holder|contributor)s?)"),
    ("bsd-2-clause", "redistribution and use in source and binary forms", "(all rights reserved )?redistribution and use in source and binary forms~ provided with the distribution this software is provided"),
    ("bsd", "redistribution and use in source and binary forms", "(all rights reserved )?redistribution and use in source and binary forms with or without modification are permitted( provided that the following conditions are met)?"),
    ("apache", "apache license version 2 0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache", "apache license version 2 0", "apache license version 2 0 january 2004"),
    ("apache", "apache software foundation", "licensed to the apache software foundation( asf)? under one or more contributor license agreements"),
    ("apache", "apache software license", "the apache software license version 1 [01]( copyright)?"),
    ("agpl", "affero general public license", "(is free software )?you can redistribute it and or modify it under the terms of the gnu affero general public license( as published by the free software foundation)?( either version \\d+ of the license or at your option any later version)?"),
    ("lgpl", "general public license", "(is free software )?you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license( as published by the free software foundation)?( either version \\d+( \\d+)? of the license or at your option any later version)?"),
    ("gpl", "gnu general public license", "(is free software )?you can redistribute it and or modify it under the terms of( version \\d+ of)? the gnu general public license( as published by the free software foundation)?( either version \\d+ of the license or at your option any later version)?"),
    ("agpl", "affero general public license", "you should have received a copy of the gnu affero general public license( along with this program)?"),
    ("lgpl", "general public license", "you should have received a copy of the gnu (lesser|library) general public license( along with this library)?"),
    ("gpl", "gnu general public license", "you should have received a copy of the gnu general public license( along with this program)?"),
    ("agpl", "affero general public license", "gnu affero general public license version 3 19 november 2007"),
    ("lgpl", "lesser general public license", "gnu lesser general public license version (3 29 june 2007|2 1 february 1999)"),
    ("gpl", "gnu general public license", "gnu general public license version (3 29 june 2007|2 june 1991|1 february 1989)"),
    ("gfdl", "gnu free documentation license", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl", "mozilla public license", "the contents of this file are subject to the mozilla public license version 1 [01]"),
    ("mpl", "license", "mozilla public license~ if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("epl", "eclipse public license", "the accompanying (program|materials) (is|are) provided under the terms of this eclipse public license"),
    ("edl", "eclipse distribution license", "this program and the accompanying materials are made available under the terms of the eclipse distribution license"),
    ("cpl", "common public license", "the accompanying program is provided under the terms of this common public license"),
    ("cddl", "common development and distribution license", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "european union public licence", "licensed under the eupl~ european union public licence"),
    ("boost", "boost software license", "distributed under the boost software license version 1 0( see accompanying file)?"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("libpng", "libpng license", "(png reference library license|libpng license)~ this copy of the libpng notices is provided for your convenience"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("cc0", "public domain", "has dedicated the work to the public domain by waiving all (of his or her )?rights"),
    ("cc0", "waived all copyright", "waived all copyright and related or neighboring rights to"),
    ("wtfpl", "public license", "do what the [^ ]+ you want to public license"),
    ("artistic", "artistic control", "such that the copyright holder maintains some semblance of artistic control"),
    ("artistic", "artistic license", "redistribute it and or modify it under (the same terms as perl itself|the terms of the artistic license)"),
    ("perl", "perl itself", "(licensed|redistribute it and or modify it) under the same terms as perl( 5)? itself"),
    ("ofl", "open font license", "this font software is licensed under the sil open font license( version 1 [01])?"),
    ("python", "license agreement", "this license agreement is between the python software foundation psf and the individual or organization licensee"),
    ("php", "php license", "this source file is subject to version \\d+ \\d+ of the php license"),
    ("openssl", "redistribution", "redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the openssl project"),
    ("sleepycat", "redistribution", "redistributions in any form must be accompanied by information on how to obtain complete source code for the db software"),
    ("ijg", "permission", "permission is hereby granted to use copy modify and distribute this software or portions thereof for any purpose without fee"),
    ("beerware", "license", "the beer ?ware license( revision 42)?"),
    ("elastic", "licensor", "you may not provide the software to third parties as a hosted or managed service~ licensor"),
    ("sspl", "server side public license", "server side public license version 1( october 16 2018)?"),
    ("busl", "licensed work", "make non production use of the licensed work"),
    ("odbl", "open database license", "(is|are) made available under the open database license"),
    ("pddl", "public domain dedication", "(is|are) made available under the public domain dedication and license"),
    ("openrail", "licensor", "responsible ai license~ use based restrictions"),
    ("llama", "community license", "llama \\d+( \\d+)? community license( agreement)?"),
    ("gemma", "gemma terms of use", "gemma is provided under and subject to the gemma terms of use"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd( \\d+ \\d+)?"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa( \\d+ \\d+)?"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc( \\d+ \\d+)?"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd( \\d+ \\d+)?"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa( \\d+ \\d+)?"),
    ("cc-by", "creativecommons", "creativecommons org licenses by( \\d+ \\d+)?"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero( \\d+ \\d+)?"),
    ("public-domain", "public domain", "(is|are|been|hereby) (released|placed|dedicated) (into?|to) the public domain"),
    ("proprietary", "proprietary", "(is|contains) (the )?confidential and proprietary (information|property) of"),
    ("proprietary", "permission", "no part of this [^ ]+ may be reproduced~ without( the)?( prior)?( written)? permission"),
    ("proprietary", "reserved", "all rights reserved"),
)

# Label; a text that each full name holds; full name; a text that each short name holds; short name.
# A short name after ``=`` tells the licence wherever it stands, others only where a licence is declared.
NAMES = (
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", "agpl", "=(gnu )?agpl(v?\\d+)?"),
    ("lgpl", "general public", "(gnu )?(lesser|library) general public licen[cs]e", "lgpl", "=(gnu )?lgpl(v?\\d+)?"),
    ("gfdl", "documentation", "(gnu )?free documentation licen[cs]e", "gfdl", "=(gnu )?gfdl(v?\\d+)?"),
    ("gpl", "general public", "(gnu )?general public licen[cs]e", "gpl", "=(gnu )?gpl(v?\\d+)?"),
    ("apache", "apache", "apache (software |public )?licen[cs]e", "apache", "(the )?apache(v?2)?"),
    ("mit-0", "no attribution", "mit no attribution( licen[cs]e)?", "mit 0", "mit 0"),
    ("mit", "mit", "mit (style |x11 |expat )?licen[cs]e", "mit", "mit"),
    ("mit", "expat", "expat licen[cs]e", "expat", "expat"),
    ("x11", "x11", "x11 licen[cs]e", "x11", "x11"),
    ("0bsd", "bsd", "(zero|0) clause bsd( licen[cs]e)?", "bsd", "=(0bsd|bsd (0|zero) clause)"),
    ("bsd-2-clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd( licen[cs]e)?", "bsd", "=bsd (2|two) clause( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(new|revised|modified|3 clause|three clause) bsd( licen[cs]e)?", "clause", "=bsd (3|three) clause( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(original|4 clause|four clause) bsd( licen[cs]e)?", "clause", "=bsd (4|four) clause( licen[cs]e)?"),
    ("bsd", "bsd", "bsd (style |type )?licen[cs]e", "bsd", "bsd"),
    ("isc", "isc", "isc licen[cs]e", "isc", "isc"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "mpl", "=mpl ?v?[12]"),
    ("mpl", "mozilla", "mozilla licen[cs]e", "mpl", "mpl"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "epl", "=epl ?v?[12]"),
    ("epl", "eclipse", "eclipse licen[cs]e", "epl", "epl"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", "edl", "edl"),
    ("cddl", "development and", "common development and distribution licen[cs]e", "cddl", "=cddl"),
    ("cpl", "common public", "common public licen[cs]e", "cpl", "cpl"),
    ("cpal", "attribution", "common public attribution licen[cs]e", "cpal", "cpal"),
    ("eupl", "european union", "european union public licen[cs]e", "eupl", "=eupl"),
    ("zlib", "zlib", "zlib (libpng )?licen[cs]e", "zlib", "zlib"),
    ("libpng", "libpng", "libpng licen[cs]e", "libpng", "libpng"),
    ("boost", "boost", "boost software licen[cs]e", "boost", "boost"),
    ("boost", "boost", "boost licen[cs]e", "bsl 1", "bsl 1"),
    ("artistic", "artistic", "(perl )?artistic licen[cs]e", "artistic", "artistic"),
    ("wtfpl", "do what", "do what [^ ]+ [^ ]+ you want to( public)? licen[cs]e", "wtfpl", "=wtfpl"),
    ("unlicense", "unlicen", "the unlicen[cs]e", "unlicen", "unlicen[cs]e"),
    ("ofl", "open font", "(sil )?open font licen[cs]e", "ofl", "(sil )?ofl"),
    ("odbl", "database", "open (data commons open )?database licen[cs]e", "odbl", "odbl"),
    ("pddl", "public domain", "public domain dedication and licen[cs]e", "pddl", "pddl"),
    ("odc-by", "open data", "open data commons attribution licen[cs]e", "odc by", "odc by"),
    ("cdla", "community data", "community data licen[cs]e agreement", "cdla", "cdla"),
    ("afl", "academic", "academic free licen[cs]e", "afl", "afl"),
    ("osl", "open software", "open software licen[cs]e", "osl", "osl"),
    ("apsl", "apple", "apple public source licen[cs]e", "apsl", "apsl"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", "ms pl", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", "ms rl", "ms rl"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql", "postgresql"),
    ("python", "python", "python licen[cs]e", "python", "python"),
    ("python", "python", "python software foundation licen[cs]e", "psf", "psf"),
    ("php", "php", "php licen[cs]e", "php", "php"),
    ("ruby", "ruby", "ruby licen[cs]e", "ruby", "ruby"),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl", "openssl"),
    ("curl", "curl", "curl licen[cs]e", "curl", "curl"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa (open source )?licen[cs]e", "ncsa", "ncsa"),
    ("vim", "vim", "vim licen[cs]e", "vim", "vim"),
    ("zpl", "zope", "zope public licen[cs]e", "zpl", "zpl"),
    ("ecl", "educational", "educational community licen[cs]e", "ecl", "ecl"),
    ("qpl", "q public", "q public licen[cs]e", "qpl", "qpl"),
    ("ipl", "ibm", "ibm public licen[cs]e", "ipl", "ipl"),
    ("upl", "universal", "universal permissive licen[cs]e", "upl", "upl"),
    ("w3c", "w3c", "w3c (software )?(notice and )?licen[cs]e", "w3c", "w3c"),
    ("lppl", "latex", "latex project public licen[cs]e", "lppl", "lppl"),
    ("blueoak", "blue oak", "blue oak model licen[cs]e", "blueoak", "blueoak"),
    ("mulan", "mulan", "mulan (permissive software|public) licen[cs]e", "mulanpsl", "mulanpsl"),
    ("cecill", "cecill", "cecill( free software)? licen[cs]e", "cecill", "=cecill( [abc12])?"),
    ("elastic", "elastic", "elastic licen[cs]e", "elastic", "elastic"),
    ("sspl", "server side", "server side public licen[cs]e", "sspl", "sspl"),
    ("busl", "business source", "business source licen[cs]e", "busl", "busl"),
    ("openrail", "licen", "(open )?responsible ai licen[cs]e", "rail", "(creativeml |bigscience )?(open)?rail( m)?"),
    ("cc0", "creative", "creative commons (zero|0|cc0|public domain)", "cc", "=(cc0|cc zero)"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(ative|ativework)?s", "cc by nc nd", "=cc by nc nd"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike", "cc by nc sa", "=cc by nc sa"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "cc by nc", "=cc by nc"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative|ativework)?s", "cc by nd", "=cc by nd"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "cc by sa", "=cc by sa"),
    ("cc-by", "creative", "creative commons attribution", "cc by", "=cc by"),
)
VERSION = "( licen[cs]e)?( (version|v))?( v?\\d+)*( only| or( any)? later( version)?)?"
DECLARED = ("(spdx licen[cs]e identifier |licen[cs]es?( type| name| id| text| expression| osi approved)? |"
            "(licen[cs]ed|released|distributed|published|available|provided|covered) under (the |an? )?"
            "(terms (and conditions )?of (the |an? )?)?)")

# Something that every match of a signature holds: only texts with it are looked at closely.
MENTION = (r"(?i)licen[sc]|permission|redistribution|misrepresented|warranty|proprietary|reserved|creative|public[^a-z]+domain|"
           r"waived|artistic|perl[^a-z]|gemma|gpl|gfdl|cddl|eupl|wtfpl|cecill|"
           r"(?:released|distributed|published|available|provided|covered)[^a-z]+under|(?<![a-z0-9])(?:cc0?(?![a-z0-9])|mpl|epl|0?bsd)")


def signatures() -> list[tuple[str, str, str, float]]:
    """(label, expression, text that each match holds, confidence) in order of priority."""
    gap = "(?: [^ ]+){0,200}?"
    rules = [(label, wording.replace("~", gap), text, 0.5 if wording == "all rights reserved" else 0.95) for label, text, wording in WORDINGS]
    rules += [(label, f"{DECLARED}?{name}{VERSION}", text, 0.9) for label, text, name, _, _ in NAMES]
    rules += [(label, f"{DECLARED}{short.lstrip('=')}{VERSION}", text, 0.8) for label, _, _, text, short in NAMES]
    rules += [(label, short[1:] + VERSION, text, 0.7) for label, _, _, text, short in NAMES if short[0] == "="]
    return [(label, f"(?<= ){expression}(?= )", text, sure) for label, expression, text, sure in rules]
