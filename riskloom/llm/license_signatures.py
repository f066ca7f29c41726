"""Hand-written signatures for detecting license names, URLs and quoted clauses in text.

A pattern is a regular expression over a text's lowercased words, joined by single spaces. Punctuation is stripped,
so "GPL-2.0" becomes "gpl 2 0" and a URL becomes "gnu org licenses gpl". Matches start and end on word boundaries.
Spaces in a pattern may only separate words and must not appear inside character classes.

Keywords act as a prefilter: a pattern is evaluated only if the text contains at least one word from each
space-separated group. Labels are lowercase SPDX identifiers where one exists.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule.

    When detections overlap, the higher `priority` wins. `confidence` is the likelihood that a match is a real notice.
    """

    label: str
    keywords: str
    pattern: str
    priority: int
    confidence: float


_LICENSE, _LICENSED = "licen[cs]e", "licen[cs]ed"
_LICENSE_WORDS = "license|licence|licensed|licenced|licenses|licences"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_VERSION = "(?:version |ver |v |v)?"
_FSF_VERSION = (
    f"(?:as published by the free software foundation )?(?:either )?{_VERSION}"
)
_GPL = f"general public {_LICENSE}"
_PUBLIC = f"public {_LICENSE}"
_SPDX = f"spdx {_LICENSE} identifier"
_CC = "creative commons attribution"
_CC_SPANISH = "creative commons (?:reconocimiento|atribución)"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Machine-readable SPDX tags in file headers.
_SPDX_RULES = [
    ("0bsd", "spdx 0bsd", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx agpl", f"{_SPDX} agpl 3 0"),
    ("apache-2.0", "spdx apache", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "spdx artistic", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx bsl", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx cc0", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx epl", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx gpl", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx gpl", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx isc", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx lgpl", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx lgpl", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx mit", f"{_SPDX} mit"),
    ("mit-0", "spdx mit", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx mpl", f"{_SPDX} mpl 2 0"),
    ("ncsa", "spdx ncsa", f"{_SPDX} ncsa"),
    ("postgresql", "spdx postgresql", f"{_SPDX} postgresql"),
    ("unlicense", "spdx unlicense", f"{_SPDX} unlicense"),
    ("x11", "spdx x11", f"{_SPDX} x11"),
    ("zlib", "spdx zlib", f"{_SPDX} zlib"),
]

# URLs of license texts.
_URL_RULES = [
    ("agpl", "gnu agpl", "gnu org licenses agpl"),
    ("agpl-3.0", "gnu agpl", "gnu org licenses agpl 3 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource apache", "opensource org licenses? apache 2 0"),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource bsd", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons nc", "creativecommons org licenses by nc"),
    (
        "cc-by-nc-nd",
        "creativecommons nc nd",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons nc sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons sa", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons zero", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu gpl", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu lgpl|lesser", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "latex lppl", "latex project org lppl"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("mit", "mit license org", "mit license org"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl-1.1", "sil ofl", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons mark", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
]

# Distinctive phrases from the body or standard header of a license.
_CLAUSE_RULES = [
    (
        "agpl-3.0",
        "remotely interacting",
        "all users interacting with it remotely through a computer network",
    ),
    (
        "apache-2.0",
        "compliance file",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("artistic", "semblance artistic", "maintains some semblance of artistic control"),
    ("beerware", "beer stuff", "this stuff is worth it you can buy me a beer"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse promote derived",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived neighboring",
        "waived all copyright and related or neighboring rights",
    ),
    (
        "gfdl",
        "invariant cover",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    ("gpl", "copyleft general", f"{_GPL} is a free copyleft {_LICENSE}"),
    (
        "hpnd",
        "documentation fee hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "distribute fee",
        "(?:and or|and) distribute this software for any purpose with or without fee",
    ),
    ("json", "software evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("ofl-1.1", "font reserved", "with reserved font names?"),
    (
        "openssl",
        "openssl developed",
        "includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "fee agreement hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims (?:all )?copyright to this source code",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# License names. A match with a version or variant contains the match on the base name, and so suppresses it.
_NAME_RULES = [
    ("0bsd", "0bsd|bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:gpl|{_GPL})"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero (?:gpl|{_GPL}) {_FSF_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agpl|agpl3|agplv3", f"(?:gnu )?agpl(?:v| {_VERSION})?3(?: 0)?"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache under", f"{_LICENSED_UNDER}apache {_VERSION}2(?: 0)?"),
    ("apsl", "apple source", f"apple public source {_LICENSE}"),
    (
        "artistic",
        "artistic perl|under",
        f"(?:perl |{_LICENSED_UNDER})artistic {_LICENSE}",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"(?:perl |{_LICENSED_UNDER})?artistic {_LICENSE} {_VERSION}2 0",
    ),
    ("beerware", "beerware|ware", f"beer ?ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak model", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: {_LICENSE}d?)?",
    ),
    ("bsd-2-clause", "simplified|freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: {_LICENSE}d?)?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd clause",
        f"(?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: {_LICENSE}d?)?",
    ),
    ("bsd-4-clause", "bsd original", f"original bsd {_LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE}"),
    ("busl-1.1", f"business source {_LICENSE_WORDS}", f"business source {_LICENSE}"),
    ("cc", "creative commons", f"creative commons {_LICENSE}[ds]?"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by", "commons attribution", _CC),
    ("cc-by", "commons namensnennung", "creative commons namensnennung"),
    ("cc-by", "commons reconocimiento|atribución", _CC_SPANISH),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"{_CC} {_NC}"),
    ("cc-by-nc", "commons commerciale", f"{_CC} pas d(?: |’)utilisation commerciale"),
    (
        "cc-by-nc",
        "commons namensnennung",
        "creative commons namensnennung nicht ?kommerziell",
    ),
    ("cc-by-nc", "commons reconocimiento|atribución", f"{_CC_SPANISH} no ?comercial"),
    ("cc-by-nc-nd", "cc nc nd", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-nd", "commons attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc nc sa", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nc-sa", "commons attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{_CC} {_ND}"),
    (
        "cc-by-nd",
        "commons namensnennung",
        "creative commons namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "commons attribution", f"{_CC} {_SA}"),
    ("cc-by-sa", "commons partage", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons weitergabe",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "commons reconocimiento|atribución",
        f"{_CC_SPANISH} compartir ?igual",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    (
        "cddl",
        "common development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    (
        "cdla-permissive",
        "permissive cdla|agreement",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing cdla|agreement",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("commons-clause", "commons clause", f"commons clause {_LICENSE} condition"),
    ("cpal-1.0", "common attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", f"common public {_LICENSE_WORDS}", f"common {_PUBLIC}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl-2.0", "educational community", f"educational community {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl", "eclipse public", f"eclipse {_PUBLIC}"),
    ("epl-1.0", "eclipse|epl", f"(?:epl|eclipse {_PUBLIC}) {_VERSION}1 0"),
    ("epl-2.0", "eclipse|epl", f"(?:epl|eclipse {_PUBLIC}) {_VERSION}2 0"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("eupl", "eupl", "eupl(?: 1 [012])?"),
    ("eupl", f"european union {_LICENSE_WORDS}", f"european union {_PUBLIC}"),
    ("fal", f"art {_LICENSE_WORDS}", f"free art {_LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("gfdl", "gfdl|fdl", "gfdl|gnu fdl"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    (
        "gfdl-1.2",
        "gfdl|documentation",
        f"(?:gfdl|(?:gnu )?free documentation {_LICENSE}) {_VERSION}1 2",
    ),
    (
        "gfdl-1.3",
        "gfdl|documentation",
        f"(?:gfdl|(?:gnu )?free documentation {_LICENSE}) {_VERSION}1 3",
    ),
    ("gpl", f"general public {_LICENSE_WORDS}", f"(?:gnu )?{_GPL}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("gpl", "publique générale", "licence publique générale gnu"),
    ("gpl", "licencia pública", "licencia pública general (?:de )?gnu"),
    ("gpl-1.0", "gnu general", f"gnu {_GPL} {_FSF_VERSION}1(?: 0)?"),
    (
        "gpl-2.0",
        f"general public {_LICENSE_WORDS}",
        f"(?:gnu )?{_GPL} {_FSF_VERSION}2(?: 0)?",
    ),
    ("gpl-2.0", "gnu version", f"version 2 of the gnu (?:gpl|{_GPL})"),
    ("gpl-2.0", "gpl|gpl2|gplv2", f"(?:gnu )?gpl(?:v| {_VERSION})?2(?: 0)?"),
    (
        "gpl-3.0",
        f"general public {_LICENSE_WORDS}",
        f"(?:gnu )?{_GPL} {_FSF_VERSION}3(?: 0)?",
    ),
    ("gpl-3.0", "gnu version", f"version 3 of the gnu (?:gpl|{_GPL})"),
    ("gpl-3.0", "gpl|gpl3|gplv3", f"(?:gnu )?gpl(?:v| {_VERSION})?3(?: 0)?"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl-1.0", "ibm public", f"ibm {_PUBLIC}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    (
        "lgpl",
        "lesser|library gpl|general",
        f"(?:gnu )?(?:lesser|library) (?:gpl|{_GPL})",
    ),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    (
        "lgpl-2.0",
        "lesser|library gpl|general",
        f"(?:gnu )?(?:lesser|library) (?:gpl|{_GPL}) {_FSF_VERSION}2(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl|lgpl2|lgplv2", f"(?:gnu )?lgpl(?:v| {_VERSION})?2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser (?:gpl|{_GPL}) {_FSF_VERSION}2 1"),
    ("lgpl-2.1", "lgpl|lgpl2|lgplv2", f"(?:gnu )?lgpl(?:v| {_VERSION})?2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser (?:gpl|{_GPL}) {_FSF_VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgpl|lgpl3|lgplv3", f"(?:gnu )?lgpl(?:v| {_VERSION})?3(?: 0)?"),
    ("lppl", "lppl|latex", f"lppl|latex project {_PUBLIC}"),
    ("mit", f"mit {_LICENSE_WORDS}", f"mit (?:x11 |expat |style )?{_LICENSE}d?"),
    ("mit", "mit lizenz", "unter der mit lizenz"),
    ("mit", "mit license|licence|licencia", "licen(?:se|ce|cia) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl", "mozilla public", f"mozilla {_PUBLIC}"),
    ("mpl-1.1", "mozilla|mpl", f"(?:mpl|mozilla {_PUBLIC}) {_VERSION}1 1"),
    ("mpl-2.0", "mozilla|mpl", f"(?:mpl|mozilla {_PUBLIC}) {_VERSION}2(?: 0)?"),
    ("ms-pl", "microsoft public", f"microsoft {_PUBLIC}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("nasa-1.3", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC}"),
    ("odbl-1.0", "odbl|database", f"odbl|open database {_LICENSE}"),
    ("odc-by-1.0", "odc|commons", f"odc by|open data commons attribution {_LICENSE}"),
    ("ofl-1.1", "ofl|font", f"ofl 1 1|(?:sil )?open font {_LICENSE}"),
    (
        "ogl-canada",
        f"government canada {_LICENSE_WORDS}",
        f"open government {_LICENSE} canada",
    ),
    ("ogl-uk", f"open government {_LICENSE_WORDS}", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC}"),
    ("openrail", "openrail|rail", "(?:creativeml |bigscience )?open ?rail m"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", f"open publication {_LICENSE_WORDS}", f"open publication {_LICENSE}"),
    (
        "osl",
        f"open software {_LICENSE_WORDS}",
        f"open software {_LICENSE} {_VERSION}[123] [01]",
    ),
    ("pddl-1.0", "dedication domain", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|strict|shield|perimeter|small business) {_LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "psf|python", f"(?:psf|python software foundation) {_LICENSE}"),
    ("qpl-1.0", "q public", f"q {_PUBLIC}"),
    ("rpl", "reciprocal public", f"reciprocal {_PUBLIC}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl-1.0", "sspl|server", f"sspl|server side {_PUBLIC}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}d?"),
    ("zpl", "zope", f"zope {_PUBLIC}"),
]

# Rights statements that do not name a license.
_NOTICE_RULES = [
    (
        "no-derivatives",
        "derivative|derivatives",
        "no derivative(?:s| works) (?:are )?(?:allowed|permitted)",
    ),
    (
        "no-redistribution",
        "redistributed",
        "may not be (?:published broadcast rewritten or |copied or )?redistributed",
    ),
    (
        "no-redistribution",
        "part reproduced",
        "no part of this [a-z]+ may be reproduced",
    ),
    (
        "no-redistribution",
        "reproduction interdite",
        "(?:toute )?reproduction (?:est )?interdite",
    ),
    ("no-redistribution", "prohibida reproducción", "prohibida (?:su|la) reproducción"),
    ("no-redistribution", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    (
        "no-text-mining",
        "mining reserved",
        "reserved including (?:those|rights) for text and data mining",
    ),
    (
        "no-text-mining",
        "train|training used",
        "not be used (?:to train|for training) (?:ai|machine learning|language)",
    ),
    (
        "non-commercial",
        "commercial|noncommercial only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial use",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "user agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "copying prohibited",
        "unauthori[sz]ed copying (?:[a-z]+ ){0,8}prohibited",
    ),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated) (?:into|in|to) the public domain",
    ),
    (
        "public-domain",
        "public domain",
        "this (?:work|file|image|text|code|software) is in the public domain",
    ),
    ("public-domain", "known restrictions", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "research-only",
        "research only",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    ("reserved", "rights reserved", "all rights reserved"),
    ("reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("reserved", "derechos reservados", "todos los derechos reservados"),
    ("reserved", "direitos reservados", "todos os direitos reservados"),
    ("reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie prawa", "wszelkie prawa zastrzeżone"),
    ("some-rights-reserved", "some reserved", "some rights reserved"),
]

# Weak signals that some terms apply, without identifying which.
_HINT_RULES = [
    ("copyright", "copyright|©", "(?:copyright (?:c |© ?)?|© )(?:19|20)[0-9][0-9]"),
    ("copyright", "protected copyright", "protected by (?:international )?copyright"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("crown-copyright", "crown copyright", "crown copyright"),
    ("dual-license", "dual", f"dual {_LICENSED}"),
    ("other-license", "spdx", _SPDX),
    (
        "other-license",
        f"see file {_LICENSE_WORDS}",
        f"see (?:the )?(?:accompanying )?{_LICENSE} (?:txt |md )?file",
    ),
    (
        "permission",
        "reprinted|reproduced permission",
        "(?:reprinted|reproduced) (?:with|by) (?:kind )?permission",
    ),
]

SIGNATURES = tuple(
    Signature(*rule, priority, confidence)
    for rules, priority, confidence in (
        (_SPDX_RULES, 3, 0.99),
        (_URL_RULES, 3, 0.95),
        (_CLAUSE_RULES, 3, 0.9),
        (_NAME_RULES, 2, 0.8),
        (_NOTICE_RULES, 1, 0.7),
        (_HINT_RULES, 0, 0.4),
    )
    for rule in rules
)
