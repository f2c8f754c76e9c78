"""License detection rules, in order of precedence.

Patterns match whole words in the normalised text, which consists of lowercase words separated by single
spaces (``GPL-2.0+`` becomes ``gpl 2 0``). Each line of a rule table is ``label | keywords | pattern``.
Every rule needs at least one keyword and is only evaluated on texts that contain all of its keywords;
``a/b`` matches either word.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. The higher ``priority`` wins when matches overlap. Unlabelled rules only suppress others."""

    label: str
    keywords: tuple[tuple[str, ...], ...]
    pattern: str
    priority: int
    confidence: float


# Macros expanded in rule patterns.
_PATTERN_MACROS = {
    "{L}": "licen[cs]e",
    "{V}": "(?:version |ver |v ?)?",
    "{CC}": "(?:cc|creative commons)",
    "{GPL}": "general public licen[cs]e",
    "{NC}": "non ?commercial",
    "{ND}": "no ?deriv(?:s|atives|ative works)",
    "{SA}": "share ?alike",
    "{SPDX}": "spdx license identifier",
    "{UNDER}": (
        "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
    ),
    "{FSF}": "as published by the free software foundation (?:either )?version",
}

_NEGATION_RULES = """
| not under | not {UNDER}(?:[^ ]+ ){0,4}?(?:{L}|a?gpl|lgpl|mit|bsd)
| longer under | no longer {UNDER}(?:[^ ]+ ){0,4}?(?:{L}|a?gpl|lgpl|mit|bsd)
| not domain | not (?:yet )?in the public domain
| domain name/names | public domain names?
| gpl compatible/incompatible | gpl (?:in)?compatible
"""

_SPDX_RULES = """
mit-0 | spdx | {SPDX} mit 0
mit | spdx | {SPDX} mit
apache-2.0 | spdx | {SPDX} apache 2 0
gpl-2.0 | spdx | {SPDX} gpl 2 0
gpl-3.0 | spdx | {SPDX} gpl 3 0
lgpl-2.0 | spdx | {SPDX} lgpl 2 0
lgpl-2.1 | spdx | {SPDX} lgpl 2 1
lgpl-3.0 | spdx | {SPDX} lgpl 3 0
agpl-3.0 | spdx | {SPDX} agpl 3 0
bsd-2-clause | spdx | {SPDX} bsd 2 clause
bsd-3-clause | spdx | {SPDX} bsd 3 clause
0bsd | spdx | {SPDX} 0bsd
isc | spdx | {SPDX} isc
mpl-2.0 | spdx | {SPDX} mpl 2 0
epl-1.0 | spdx | {SPDX} epl 1 0
epl-2.0 | spdx | {SPDX} epl 2 0
bsl-1.0 | spdx | {SPDX} bsl 1 0
busl-1.1 | spdx | {SPDX} busl 1 1
zlib | spdx | {SPDX} zlib
unlicense | spdx | {SPDX} unlicense
cc0-1.0 | spdx | {SPDX} cc0 1 0
proprietary | spdx | {SPDX} (?:unlicensed|licenseref proprietary)
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org publicdomain mark
apache-2.0 | apache licenses | apache org licenses license 2 0
mit | opensource | opensource org licenses? mit
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
isc | opensource | opensource org licenses? isc
gpl-2.0 | gnu licenses | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu licenses | gnu org licenses gpl 3 0
lgpl-2.1 | gnu licenses | gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 | gnu licenses | gnu org licenses lgpl 3 0
agpl-3.0 | gnu licenses | gnu org licenses agpl(?: 3 0)?
gfdl | gnu licenses/copyleft | gnu org (?:licenses|copyleft) fdl
mpl-2.0 | mozilla mpl | mozilla org (?:en us )?mpl 2 0
epl-1.0 | eclipse epl | eclipse org legal epl v10
epl-2.0 | eclipse epl | eclipse org legal epl (?:2 0|v20)
bsl-1.0 | boost org | boost org license 1 0
unlicense | unlicense | unlicense org
ofl-1.1 | ofl/openfontlicense | scripts sil org ofl|openfontlicense org
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
ogl-uk | nationalarchives | nationalarchives gov uk doc open government licence
"""

_LICENSE_TEXT_RULES = """
mit | hereby charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | portions | this permission notice (?:[^ ]+ ){0,4}?shall be included in all copies or substantial portions
ofl-1.1 | hereby granted font | permission is hereby granted free of charge to any person obtaining a copy of the font
bsl-1.0 | organization obtaining | free of charge to any person or organization obtaining a copy of the software
unicode | unicode obtaining | to any person obtaining a copy of (?:the )?unicode data files
ncsa | deal restriction | to deal with the software without restriction
isc | hereby granted fee | with or without fee is hereby granted provided that the above copyright notice
0bsd | hereby granted fee | with or without fee is hereby granted the software is provided
postgresql | hereby granted fee | for any purpose without fee and without a written agreement is hereby granted
hpnd | hereby granted fee | and its documentation for any purpose and without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse promote | be used to endorse or promote products derived from this software
bsd-4-clause | advertising mentioning | all advertising materials mentioning features or use of this software
openssl | openssl project | this product includes software developed by the openssl project
apache-2.0 | asf contributor | licensed to the apache software foundation asf under one or more contributor license
apache-2.0 | apache january | apache license version 2 0 january 2004
gpl-2.0 | gnu foundation | gnu {GPL} {FSF} 2
gpl-3.0 | gnu foundation | gnu {GPL} {FSF} 3
lgpl-2.0 | gnu foundation | gnu library {GPL} {FSF} 2
lgpl-2.1 | gnu foundation | gnu lesser {GPL} {FSF} 2 1
lgpl-3.0 | gnu foundation | gnu lesser {GPL} {FSF} 3
agpl-3.0 | affero foundation | gnu affero {GPL} {FSF} 3
gfdl | invariant sections | with no invariant sections no front cover texts
mpl-2.0 | mozilla subject | this source code form is subject to the terms of the mozilla public {L}
mpl-1.1 | mozilla subject | contents of this file are subject to the mozilla public {L} version 1 1
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | waived all copyright and related (?:or|and) neighbou?ring rights
json | evil | the software shall be used for good not evil
beerware | beer return | you can buy me a beer in return
blessing | disclaims | the author disclaims copyright to this source code
fsfap | royalty medium | are permitted in any medium without royalty provided the copyright notice
artistic | perl itself | under the same terms as perl itself
proprietary | strictly prohibited | unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}?is strictly prohibited
"""

_LICENSE_NAME_RULES = """
mit-0 | mit attribution | mit no attribution(?: {L})?
mit | mit license | mit license
mit | mit licence/licensed/licenced/lizenz | mit (?:licence|licen[cs]ed)|(?:der|unter) mit lizenz
mit | mit license/licence/licencia/licenza | (?:{L}|licencia|licenza) mit
mit | mit under | {UNDER}mit(?: x11)?(?: style)?
mit | expat | expat {L}
x11 | x11 | x11 {L}
apache-2.0 | apache 2/v2 | apache (?:software |public )?(?:{L} )?{V}2 0|apache (?:software )?{L} {V}2
apache-1.1 | apache 1/v1 | apache (?:software )?{L} {V}1 1
apache-1.0 | apache 1/v1 | apache (?:software )?{L} {V}1 0
apache | apache license | apache license
apache | apache | apache (?:licence|lizenz|(?:software|public) {L})|(?:licence|licencia|licenza) apache
agpl-3.0 | affero | (?:gnu )?affero (?:{GPL}|gpl) {V}3
agpl-3.0 | agpl/agplv3/agpl3 | agpl ?{V}3
agpl | affero | (?:gnu )?affero (?:{GPL}|gpl)
lgpl-3.0 | lesser | (?:gnu )?lesser (?:gnu )?(?:{GPL}|gpl) {V}3
lgpl-2.1 | lesser | (?:gnu )?lesser (?:gnu )?(?:{GPL}|gpl) {V}2 1
lgpl-2.0 | library general | (?:gnu )?library {GPL} {V}2
lgpl-3.0 | lgpl/lgplv3/lgpl3 | lgpl ?{V}3
lgpl-2.1 | lgpl/lgplv2/lgpl2 | lgpl ?{V}2 1
lgpl | lesser/library general/gpl | (?:gnu )?(?:lesser|library) (?:gnu )?(?:{GPL}|gpl)
gpl-3.0 | general public 3/v3 | (?:gnu )?{GPL} {V}3|version 3 of the gnu {GPL}
gpl-2.0 | general public 2/v2 | (?:gnu )?{GPL} {V}2|version 2 of the gnu {GPL}
gpl-1.0 | general public 1/v1 | (?:gnu )?{GPL} (?:version |v)1
gpl-3.0 | gpl/gplv3/gpl3 | (?:gnu )?gpl ?{V}3
gpl-2.0 | gpl/gplv2/gpl2 | (?:gnu )?gpl ?{V}2
gpl | general public license | general public license
gpl | gnu | gnu (?:{GPL}|public {L}|gpl)
gpl | gnu publique | licence publique générale gnu
gpl | gnu licencia | licencia pública general (?:de )?gnu
gfdl-1.3 | gnu documentation | gnu free documentation {L} {V}1 3
gfdl-1.2 | gnu documentation | gnu free documentation {L} {V}1 2
gfdl | gnu documentation/fdl | gnu (?:free documentation {L}|fdl)
0bsd | bsd zero | (?:bsd zero clause|zero clause bsd)(?: {L})?
bsd-2-clause | bsd clause | (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {L})?
bsd-3-clause | bsd clause | (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {L})?
bsd-4-clause | bsd clause | (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {L})?
bsd-2-clause | bsd/freebsd | (?:simplified bsd|freebsd) {L}
bsd-3-clause | bsd | (?:new|modified|revised) bsd {L}
bsd-4-clause | bsd original/old | (?:original|old) bsd {L}
bsd | bsd | bsd (?:style |like )?{L}d?|(?:{L}|licencia) bsd
isc | isc | isc {L}d?|{L} isc
mpl-2.0 | mozilla/mpl | (?:mozilla public {L}|mpl) {V}2(?: 0)?
mpl-1.1 | mozilla/mpl | (?:mozilla public {L}|mpl) {V}1 1
mpl | mozilla public | mozilla public {L}
npl | netscape public | netscape public {L}
epl-2.0 | eclipse/epl | (?:eclipse public {L}|epl) {V}2 0
epl-1.0 | eclipse/epl | (?:eclipse public {L}|epl) {V}1 0
epl | eclipse public | eclipse public {L}
edl-1.0 | eclipse distribution | eclipse distribution {L}
cpl-1.0 | common public license/licence | common public {L}
cpal-1.0 | common attribution | common public attribution {L}
cddl | common development distribution | common development and distribution {L}
eupl-1.2 | eupl/european 2 | (?:european union public {L}|eupl) {V}1 2
eupl | european union license/licence | european union public {L}
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
artistic-2.0 | artistic | artistic (?:{L} )?{V}2 0
artistic | artistic perl/under | perl artistic {L}|{UNDER}artistic {L}
bsl-1.0 | boost software | boost software {L}
zlib | zlib | zlib (?:libpng )?{L}
libpng | libpng | libpng {L}
psf-2.0 | python/psf license/licence | (?:python software foundation|psf) {L}
php | php license/licence | php {L}
ruby | ruby license/licence | ruby (?:s )?{L}
postgresql | postgresql license/licence | postgresql {L}
openssl | openssl/ssleay | (?:openssl|ssleay) {L}
openldap | openldap | openldap public {L}
ncsa | ncsa | ncsa (?:open source )?{L}
afl | academic free | academic free {L}
osl | open software license/licence | open software {L}
ecl | educational community | educational community {L}
upl-1.0 | permissive | universal permissive {L}
ms-pl | microsoft public/permissive | microsoft (?:public|permissive) {L}
ms-rl | microsoft reciprocal | microsoft reciprocal {L}
apsl | apple source | apple public source {L}
ipl-1.0 | ibm public | ibm public {L}
spl-1.0 | sun public | sun public {L}
qpl-1.0 | q public | q public {L}
zpl | zope | zope public {L}
lppl | latex | latex project public {L}
w3c | w3c | w3c (?:software|document) (?:and document )?(?:notice and )?{L}
vim | vim | vim {L}
sleepycat | sleepycat | sleepycat (?:public )?{L}
mulanpsl | mulan | mulan (?:permissive software {L}|psl)
blueoak-1.0.0 | oak | blue oak model {L}
nasa-1.3 | nasa agreement | nasa open source agreement
ofl-1.1 | font open | (?:sil )?open font {L}
unlicense | unlicense | the unlicense
beerware | beerware/ware | beer ?ware {L}
cc-by-nc-nd | cc/commons nd | {CC} by nc nd
cc-by-nc-sa | cc/commons sa | {CC} by nc sa
cc-by-nc | cc/commons nc | {CC} by nc
cc-by-nd | cc/commons nd | {CC} by nd
cc-by-sa | cc/commons sa | {CC} by sa
cc-by | cc | cc by (?:[1-4] [05]|{L})
cc-by-nc-nd | attribution | (?:{CC} )?attribution {NC} {ND}
cc-by-nc-sa | attribution | (?:{CC} )?attribution {NC} {SA}
cc-by-nc | attribution | (?:{CC} )?attribution {NC}
cc-by-nd | attribution | (?:{CC} )?attribution {ND}
cc-by-sa | attribution | (?:{CC} )?attribution {SA}
cc-by-nc | attribution commerciale | (?:{CC} )?attribution pas d.utilisation commerciale
cc-by-sa | attribution partage | (?:{CC} )?attribution partage dans les mêmes conditions
cc-by-nc | namensnennung | (?:{CC} )?namensnennung nicht ?kommerziell
cc-by-sa | namensnennung | (?:{CC} )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc | atribución/reconocimiento | (?:{CC} )?(?:atribución|reconocimiento) no ?comercial
cc-by-sa | atribución/reconocimiento | (?:{CC} )?(?:atribución|reconocimiento) compartir ?igual
cc-by | cc/commons | {CC} (?:attribution|namensnennung|atribución|reconocimiento)
cc0-1.0 | cc0/zero 1/commons | cc0 1 0|creative commons (?:cc0|zero)
odbl-1.0 | database open | open database {L}
odc-by-1.0 | commons attribution | open data commons attribution {L}
pddl-1.0 | dedication | public domain dedication and {L}
cdla-permissive | permissive | (?:community data {L} agreement|cdla) permissive
cdla-sharing | sharing agreement/cdla | (?:community data {L} agreement|cdla) sharing
ogl-canada | government canada | open government licence canada
ogl-uk | government licence | open government licence
etalab | ouverte | licence ouverte
dl-de | datenlizenz | datenlizenz deutschland
fal | art license/licence | free art {L}|licence art libre
sspl-1.0 | server side public | server side public {L}
busl-1.1 | business source | business source {L}
elastic | elastic | elastic {L}
fsl | functional source | functional source {L}
commons-clause | commons clause | commons clause
polyform-noncommercial | polyform | polyform {NC}
hippocratic | hippocratic | hippocratic {L}
openrail | rail/openrail | (?:creativeml|bigscience|bigcode) open ?rail
llama | llama community | llama (?:[0-9] ){0,2}community {L}
"""

_HINT_RULES = """
agpl | agpl | agpl
lgpl | lgpl | lgpl
gpl | gpl/gpled | gpl(?:ed)?
gfdl | gfdl | gfdl
cddl | cddl | cddl
eupl | eupl | eupl
cecill | cecill | cecill
wtfpl | wtfpl | wtfpl
odbl-1.0 | odbl | odbl
sspl-1.0 | sspl | sspl
cc0-1.0 | cc0 | cc0
creative-commons | creative commons | creative commons
public-domain | public domain | (?:in|into|to) the public domain
public-domain | domaine/dominio/gemeinfrei | dans le domaine public|de dominio público|gemeinfrei
all-rights-reserved | rights reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | droits | tous droits r(?:é|É|e)serv(?:é|É|e)s
all-rights-reserved | reservados | todos (?:los derechos|os direitos) reservados
all-rights-reserved | riservati | tutti i diritti (?:sono )?riservati
proprietary | proprietary confidential | proprietary and confidential|confidential and proprietary
proprietary | user agreement | end user {L} agreement
proprietary | reproduced | no part of this (?:[^ ]+ ){1,2}may be reproduced
non-commercial | commercial/noncommercial only | for (?:personal (?:and )?)?{NC} (?:use|purposes) only
"""

_FALLBACK_RULES = """
other | under license/licence | {UNDER}(?:[^ ]+ ){1,5}?{L}
other | spdx | {SPDX} [^ ]+
"""


def parse_rules(table: str, priority: int, confidence: float) -> list[Rule]:
    """Parse a table of ``label | keywords | pattern`` lines into rules, expanding pattern macros."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = (field.strip() for field in line.split("|", 2))
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        keyword_groups = tuple(tuple(word.split("/")) for word in keywords.split())
        rules.append(Rule(label, keyword_groups, pattern, priority, confidence))
    return rules


RULES = (
    *parse_rules(_NEGATION_RULES, priority=6, confidence=0.0),
    *parse_rules(_SPDX_RULES, priority=5, confidence=1.0),
    *parse_rules(_LICENSE_TEXT_RULES, priority=4, confidence=0.95),
    *parse_rules(_LICENSE_NAME_RULES, priority=3, confidence=0.85),
    *parse_rules(_HINT_RULES, priority=2, confidence=0.5),
    *parse_rules(_FALLBACK_RULES, priority=1, confidence=0.3),
)
