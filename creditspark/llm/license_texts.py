"""Sentences by which the texts of common licenses are known, also where no name is given.

Each is a label, a keyword that the sentence holds, its strength, and a regex
over lower-cased words with single spaces between them.  Sentences that several
licenses share are weaker and bear the most general label.
"""

TEXT_SIGNATURES = (
    ("mit", "hereby granted", 0.85, "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "without restriction", 0.8, "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "substantial portions", 0.7, "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("ncsa", "without restriction", 0.85, "to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("x11", "x consortium", 0.85, "the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("json", "good not evil", 0.9, "the software shall be used for good not evil"),
    ("bsl-1.0", "hereby granted", 0.9, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1.0", "object code", 0.8, "machine executable object code generated by a source language processor"),
    ("upl-1.0", "hereby granted", 0.85, "permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "hereby granted", 0.85, "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby granted", 0.75, "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "disclaims all warranties", 0.6, "the software is provided as is and the author disclaims all warranties with regard to this software"),
    ("hpnd", "hereby granted", 0.8, "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ntp", "hereby granted", 0.8, "permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", 0.9, "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "binary forms", 0.8, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", 0.7, "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", 0.7, "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-3-clause", "endorse or promote", 0.85, "neither the names? of(?: \\S+){1,20} may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", 0.9, "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("openssl", "openssl project", 0.85, "this product includes software developed by the openssl project"),
    ("apache-1.1", "apache", 0.8, "this product includes software developed by the apache software foundation"),
    ("apache-2.0", "in compliance with the license", 0.85, "you may not use this file except in compliance with the license"),
    ("apache-2.0", "as is basis", 0.75, "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "derivative works", 0.85, "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or without modifications and in source or object form"),
    ("zlib", "misrepresented", 0.85, "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "misrepresented", 0.85, "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", 0.9, "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free", 0.85, "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "what the fuck", 0.9, "you just do what the fuck you want to"),
    ("beerware", "a beer", 0.9, "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("ijg", "jpeg group", 0.85, "this software is based in part on the work of the independent jpeg group"),
    ("gpl", "gnu", 0.85, "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "freedom to share", 0.85, "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-2.0", "verbatim copies", 0.85, "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium"),
    ("gpl-3.0", "freedom to share", 0.8, "the licenses for most software and other practical works are designed to take away your freedom to share and change the works"),
    ("gpl-3.0", "verbatim copies", 0.8, "you may convey verbatim copies of the program s source code as you receive it in any medium"),
    ("lgpl", "gnu", 0.85, "free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("lgpl-2.1", "verbatim copies", 0.85, "you may copy and distribute verbatim copies of the library s complete source code as you receive it in any medium"),
    ("lgpl-3.0", "gnu", 0.97, "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl", "affero", 0.85, "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl-3.0", "computer network", 0.85, "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("sspl-1.0", "as a service", 0.85, "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("gfdl", "gnu", 0.92, "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "invariant sections", 0.8, "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-2.0", "mozilla", 0.85, "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "mozilla", 0.75, "the contents of this file are subject to the mozilla public license"),
    ("epl", "eclipse", 0.85, "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "common public", 0.85, "the accompanying program is provided under the terms of this common public license"),
    ("cddl", "common development", 0.85, "the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "sublicensable", 0.85, "the licensor hereby grants you a worldwide royalty free non exclusive sublicensable licence to do the following"),
    ("artistic-1.0", "artistic", 0.85, "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "free software package", 0.85, "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("python-2.0", "python", 0.85, "psf is making python available to licensee on an as is basis"),
    ("ms-pl", "accept this license", 0.8, "if you use the software you accept this license if you do not accept the license do not use the software"),
    ("ofl-1.1", "font software", 0.9, "this font software is licensed under the sil open font license"),
    ("ofl-1.1", "font software", 0.85, "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("busl-1.1", "non production use", 0.85, "the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2.0", "managed service", 0.85, "you may not provide the software to third parties as a hosted or managed service"),
    ("cc0-1.0", "public domain", 0.85, "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", "affirmer", 0.85, "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("cc-by", "appropriate credit", 0.8, "you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("cc-by-sa", "build upon the material", 0.85, "if you remix transform or build upon the material you must distribute your contributions under the same license as the original"),
    ("cc-by-nd", "build upon the material", 0.85, "if you remix transform or build upon the material you may not distribute the modified material"),
    ("cc-by-nc", "commercial purposes", 0.8, "you may not use the material for commercial purposes"),
    ("proprietary", "proprietary", 0.8, "this software is the confidential and proprietary information of"),
    ("proprietary", "unauthorized copying", 0.8, "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "retrieval system", 0.75, "no part of this (?:publication|book|document|work) may be reproduced(?: \\S+){0,3} stored in a retrieval system or transmitted"),
    ("proprietary", "reverse engineer", 0.7, "you may not(?: \\S+){0,6} reverse engineer decompile or disassemble the software"),
)
