"""Signatures for detecting licence statements, in priority order.

Each line holds a label, a list of keywords and a regular expression. Every match contains at least
one of the keywords as a whole word. Patterns run on normalised text (lower-case words separated by
single spaces, without punctuation), so "Apache-2.0" becomes ``apache 2 0``. They may use the macros
in ``_PATTERN_MACROS``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Precedence of each match type, used to resolve overlapping detections."""

    MENTION = 1
    NAME = 2
    WORDING = 3
    IDENTIFIER = 4
    DENIAL = 5


CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.85,
    Priority.WORDING: 0.95,
    Priority.IDENTIFIER: 1.0,
    Priority.DENIAL: 0.0,
}


@dataclass(frozen=True)
class Signature:
    """A whole-word pattern. A signature without a label only suppresses overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: Priority
    pinned: bool = False
    """Whether the label is reported even when a higher-priority detection overlaps the match."""


_PATTERN_MACROS = {
    "LICENCE": "licen[cs]e",
    "GRANTED": "(?:licen[cs]ed|released|distributed|published|available|provided) under",
    "VERSION": "(?:version |ver |v ?)?",
    "GAP": "(?:[^ ]+ ){0,12}?",
    "GPL": "(?:general public licen[cs]e|gpl)",
    "SPDX": "spdx licen[cs]e identifier",
    "CCURL": "creativecommons org licenses",
    "CCBY": "creative commons (?:licen[cs]e )?attribution",
    "CCBYDE": "creative commons (?:lizenz )?namensnennung",
    "CCBYES": "creative commons (?:atribución|reconocimiento)",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}

_NEGATION_PATTERNS = """
-  licensed,licenced  (?:not|never|no longer) licen[cs]ed under (?:the |an? |any )?[^ ]+
-  domain             (?:not|never|no longer) (?:in|part of) the public domain
-  source             (?:not|never|no longer) (?:an? )?open source
-  compatible         (?:[al]?gpl|mit|bsd|apache) compatible
-  incompatible       incompatible with (?:the )?(?:gnu )?[al]?gpl
"""

_IDENTIFIER_PATTERNS = """
0bsd          spdx             SPDX 0bsd
afl-3         spdx             SPDX afl 3 0
agpl-3        spdx             SPDX agpl 3 0(?: only| or later)?
apache-1.1    spdx             SPDX apache 1 1
apache-2      spdx             SPDX apache 2 0
artistic-2    spdx             SPDX artistic 2 0
boost-1       spdx             SPDX bsl 1 0
bsd-2-clause  spdx             SPDX bsd 2 clause
bsd-3-clause  spdx             SPDX bsd 3 clause
bsd-4-clause  spdx             SPDX bsd 4 clause
busl-1.1      spdx             SPDX busl 1 1
cc0           spdx             SPDX cc0 1 0
cddl          spdx             SPDX cddl 1 [01]
epl-1         spdx             SPDX epl 1 0
epl-2         spdx             SPDX epl 2 0
eupl          spdx             SPDX eupl 1 [012]
gfdl          spdx             SPDX gfdl 1 [123]
gpl-2         spdx             SPDX gpl 2 0(?: only| or later)?
gpl-3         spdx             SPDX gpl 3 0(?: only| or later)?
isc           spdx             SPDX isc
lgpl-2        spdx             SPDX lgpl 2 0(?: only| or later)?
lgpl-2.1      spdx             SPDX lgpl 2 1(?: only| or later)?
lgpl-3        spdx             SPDX lgpl 3 0(?: only| or later)?
mit           spdx             SPDX mit
mit-0         spdx             SPDX mit 0
mpl-1.1       spdx             SPDX mpl 1 1
mpl-2         spdx             SPDX mpl 2 0
ofl           spdx             SPDX ofl 1 [01]
unlicense     spdx             SPDX unlicense
zlib          spdx             SPDX zlib
cc-by         creativecommons  CCURL by
cc-by-sa      creativecommons  CCURL by sa
cc-by-nd      creativecommons  CCURL by nd
cc-by-nc      creativecommons  CCURL by nc
cc-by-nc-sa   creativecommons  CCURL by nc sa
cc-by-nc-nd   creativecommons  CCURL by (?:nc nd|nd nc)
cc0           creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
agpl-3        gnu              gnu org licenses agpl(?: 3 0)?
apache-2      apache           apache org licenses license 2 0
boost-1       boost            boost org license 1 0
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
epl-1         eclipse          eclipse org legal epl v10
epl-2         eclipse          eclipse org legal epl (?:2 0|v20)
gfdl          gnu              gnu org (?:licenses|copyleft) fdl
gpl-2         gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3         gnu              gnu org licenses gpl 3 0
lgpl-2.1      gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3        gnu              gnu org licenses lgpl 3 0
mit           opensource       opensource org licenses? mit
mpl-2         mozilla          mozilla org (?:en us )?mpl 2 0
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
ofl           sil              scripts sil org ofl
ogl-uk        nationalarchives nationalarchives gov uk doc open government licence
pddl          opendatacommons  opendatacommons org licenses pddl
unlicense     unlicense        unlicense org
"""

_LICENSE_TEXT_PATTERNS = """
agpl-3        affero           affero general public LICENCE as published by GAPversion 3
apache-2      asf              licensed to the apache software foundation asf under one or more
apache-2      reproduction     terms and conditions for use reproduction and distribution
artistic-2    package          establishes the terms under which a given free software package
beerware      beer             you think this stuff is worth it you can buy (?:me|us) a beer
boost-1       organization     free of charge to any person or organization obtaining a copy
bsd           redistribution   redistribution and use in source and binary forms with or without
bsd-3-clause  endorse          neither the names? of GAPmay be used to endorse or promote
bsd-4-clause  advertising      all advertising materials mentioning features or use of this software
cc0           waived           has waived all copyright and related or neighbou?ring rights
cc0           dedicated        dedicated all copyright and related and neighbou?ring rights
gfdl          invariant        with no invariant sections no front cover texts
gpl-2         gnu              gnu general public LICENCE as published by GAPversion 2
gpl-3         gnu              gnu general public LICENCE as published by GAPversion 3
hpnd          supporting       and this permission notice appear in supporting documentation
isc           fee              distribute this software for any purpose with or without fee
json          evil             the software shall be used for good not evil
lgpl-2        library          library general public LICENCE as published by GAPversion 2
lgpl-2.1      lesser           lesser general public LICENCE as published by GAPversion 2 1
lgpl-3        lesser           lesser general public LICENCE as published by GAPversion 3
mit           hereby           permission is hereby granted free of charge to any person obtaining
mpl-2         mpl              if a copy of the mpl was not distributed with this file
ncsa          deal             to deal with the software without restriction
ofl           font             neither the font software nor any of its individual components
openssl       openssl          includes software developed by the openssl project
perl          perl             under the same terms as (?:the )?perl(?: 5)?(?: itself)?
php           php              this product includes php software freely available
postgresql    written          for any purpose without fee and without a written agreement
unlicense     unencumbered     free and unencumbered software released into the public domain
verbatim      verbatim         verbatim copying and distribution of this GAPpermitted
zlib          misrepresented   the origin of this software must not be misrepresented
fsf-permissive royalty         are permitted in any medium without royalty provided the copyright
no-reproduction reproduced     no part of this GAPmay be (?:used or |copied or )?reproduced
no-reproduction broadcast      may not be published broadcast rewritten or redistributed
proprietary   prohibited       unauthori[sz]ed (?:copying|use|reproduction) GAPprohibited
no-ai-training train,training  not be used (?:to train|for training) GAP(?:ai|models?)
no-ai-training mining          rights? GAPtext and data mining GAPreserved
"""

_NAME_PATTERNS = """
afl-3         academic         academic free LICENCE(?: afl)? VERSION3(?: 0)?
agpl-3        affero           (?:gnu )?affero GPL(?: agpl)? VERSION3(?: 0)?
agpl-3        agpl,agplv3      (?:gnu )?agpl(?:v3| VERSION3)(?: 0)?
apache-1.1    apache           apache (?:software )?LICENCE VERSION1 1
apache-2      apache           apache (?:software |public )?LICENCE VERSION2(?: 0)?
apache-2      apache           apache VERSION2(?: 0)? LICENCE
apache-2      apache           GRANTED (?:the )?apache VERSION2(?: 0)?
apsl          apple            apple public source LICENCE
artistic-1    artistic         artistic LICENCE VERSION1(?: 0)?
artistic-2    artistic         artistic LICENCE VERSION2(?: 0)?
beerware      beer,beerware    beer ?ware LICENCE
blueoak       oak              blue oak model LICENCE
boost-1       boost            boost software LICENCE(?: VERSION1 0)?
0bsd          bsd              (?:(?:zero|0) clause bsd|bsd zero clause)(?: LICENCE)?
bsd-2-clause  bsd              (?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: LICENCE)?
bsd-2-clause  bsd,freebsd      (?:simplified bsd|freebsd) LICENCE
bsd-3-clause  bsd              (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: LICENCE)?
bsd-3-clause  bsd              (?:new|modified|revised) bsd LICENCE
bsd-4-clause  bsd              (?:4|four) clause bsd|bsd (?:4|four) clause|original bsd LICENCE
busl-1.1      business         business source LICENCE(?: VERSION1 1)?
cc-by         cc               cc by(?: [1-4] [05])?
cc-by-sa      cc               cc by sa(?: [1-4] [05])?
cc-by-nd      cc               cc by nd(?: [1-4] [05])?
cc-by-nc      cc               cc by nc(?: [1-4] [05])?
cc-by-nc-sa   cc               cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd   cc               cc by nc nd(?: [1-4] [05])?
cc-by         commons          CCBY
cc-by-sa      commons          CCBY SA
cc-by-nd      commons          CCBY ND
cc-by-nc      commons          CCBY NC
cc-by-nc-sa   commons          CCBY NC SA
cc-by-nc-nd   commons          CCBY NC ND
cc-by         namensnennung    CCBYDE
cc-by-sa      namensnennung    CCBYDE weitergabe unter gleichen
cc-by-nd      namensnennung    CCBYDE keine ?bearbeitung(?:en)?
cc-by-nc      namensnennung    CCBYDE nicht ?kommerziell
cc-by-sa      partage          CCBY partage (?:dans les mêmes conditions|à l identique)
cc-by-nd      modification     CCBY pas de modification
cc-by-nc      commerciale      CCBY pas d[ ’]utilisation commerciale
cc-by         commons          CCBYES
cc-by-sa      commons          CCBYES compartir ?igual
cc-by-nd      commons          CCBYES sin ?(?:obras? ?)?derivadas?
cc-by-nc      commons          CCBYES no ?comercial
cc0           cc0              cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0           zero             (?:creative commons|cc) zero
cddl          common           common development and distribution LICENCE
cdla-permissive community      community data LICENCE agreement permissive
cdla-sharing  community        community data LICENCE agreement sharing
cecill        cecill           cecill(?: [bc])?(?: free software)? LICENCE|licence cecill
cpal          common           common public attribution LICENCE
cpl-1         common           common public LICENCE
dl-de         datenlizenz      datenlizenz deutschland
ecl-2         educational      educational community LICENCE
elastic       elastic          elastic LICENCE
epl-1         eclipse          eclipse public LICENCE(?: epl)? VERSION1(?: 0)?
epl-2         eclipse          eclipse public LICENCE(?: epl)? VERSION2(?: 0)?
etalab        ouverte,etalab   licence ouverte|etalab open LICENCE
eupl          european         european union public LICENCE
gfdl          gnu              gnu (?:free documentation LICENCE|fdl)
gpl-1         general          (?:gnu )?general public LICENCE(?: gpl)? VERSION1(?: 0)?
gpl-2         general          (?:gnu )?general public LICENCE(?: gpl)? VERSION2(?: 0)?
gpl-3         general          (?:gnu )?general public LICENCE(?: gpl)? VERSION3(?: 0)?
gpl-2         gpl,gplv2,gpl2   (?:gnu )?gpl(?:v?2| VERSION2)(?: 0)?
gpl-3         gpl,gplv3,gpl3   (?:gnu )?gpl(?:v?3| VERSION3)(?: 0)?
gpl-2         gnu              version 2 of the gnu general public LICENCE
gpl-3         gnu              version 3 of the gnu general public LICENCE
hippocratic   hippocratic      hippocratic LICENCE
ipl-1         ibm              ibm public LICENCE
isc           isc              isc LICENCE
lgpl-2        library          (?:gnu )?library general public LICENCE(?: lgpl)? VERSION2(?: 0)?
lgpl-2.1      lesser           (?:gnu )?lesser GPL(?: lgpl)? VERSION2(?: 1)?
lgpl-3        lesser           (?:gnu )?lesser GPL(?: lgpl)? VERSION3(?: 0)?
lgpl-2.1      lgpl,lgplv2      (?:gnu )?lgpl(?:v2| VERSION2) 1
lgpl-3        lgpl,lgplv3      (?:gnu )?lgpl(?:v3| VERSION3)(?: 0)?
lppl          latex            latex project public LICENCE
mit           license,licence  (?:mit|expat|x11) LICENCE
mit           license,licence  LICENCE mit
mit           licensed,licenced mit licen[cs]ed|licen[cs]ed under (?:the )?mit
mit           lizenz,licencia  unter der mit lizenz|licencia mit
mit-0         attribution      mit no attribution(?: LICENCE)?
mpl-1.1       mozilla          mozilla public LICENCE(?: mpl)? VERSION1 1
mpl-2         mozilla          mozilla public LICENCE(?: mpl)? VERSION2(?: 0)?
mpl-2         mpl              mpl VERSION2 0
ms-pl         microsoft        microsoft public LICENCE
ms-rl         microsoft        microsoft reciprocal LICENCE
mulan         mulan            mulan (?:permissive software LICENCE|psl)
nasa          nasa             nasa open source agreement
ncsa          ncsa             ncsa open source LICENCE
odbl          database         open (?:data commons open )?database LICENCE
odc-by        odc,commons      odc by|open data commons attribution LICENCE
ofl           font             (?:sil )?open font LICENCE
ogl-canada    government       open government LICENCE canada
ogl-uk        government       open government LICENCE(?: VERSION[123] 0)?
openldap      openldap         openldap public LICENCE
openrail      openrail,rail    (?:creativeml |bigscience )?open ?rail m
osl-3         software         open software LICENCE VERSION3(?: 0)?
pddl          dedication       public domain dedication and LICENCE
php           php              php LICENCE
polyform      polyform         polyform (?:noncommercial|shield|strict|small business)
postgresql    postgresql       postgresql LICENCE
psf           python,psf       (?:python software foundation|psf) LICENCE
ruby          ruby             ruby (?:s )?LICENCE
sleepycat     sleepycat        sleepycat (?:public )?LICENCE
sspl          server           server side public LICENCE
unicode       unicode          unicode (?:inc )?LICENCE
unlicense     unlicense        the unlicense
upl           universal        universal permissive LICENCE
vim           vim              vim LICENCE
w3c           w3c              w3c (?:software|document) (?:and document )?(?:notice and )?LICENCE
wtfpl         wtfpl            wtfpl
zlib          zlib             zlib (?:libpng )?LICENCE
zpl           zope             zope public LICENCE
all-rights-reserved reserved   all rights (?:are )?reserved
all-rights-reserved rechte     alle rechte vorbehalten
all-rights-reserved droits     tous (?:les )?droits (?:sont )?r[eéÉ]serv[eéÉ]s
all-rights-reserved derechos   todos los derechos reservados|reservados todos los derechos
all-rights-reserved diritti    tutti i diritti (?:sono )?riservati
all-rights-reserved direitos   todos os direitos reservados
all-rights-reserved rechten    alle rechten voorbehouden
proprietary   proprietary      proprietary and confidential|confidential and proprietary
eula          agreement        end user LICENCE agreement
"""

_MENTION_PATTERNS = """
agpl          affero,agpl      (?:gnu )?(?:affero GPL|agpl)
apache        apache           apache (?:software )?LICENCE
artistic      artistic         (?:perl|under the) artistic LICENCE
bsd           bsd              bsd (?:style |like )?licen[cs]ed?
cddl          cddl             cddl
creative-commons commons       creative commons
creative-commons reserved      some rights reserved
epl           eclipse          eclipse public LICENCE
eupl          eupl             eupl
gfdl          gfdl             gfdl
gpl           general,gpl      (?:gnu )?GPL
gpl           gnu              licence publique générale gnu|licencia pública general (?:de )?gnu
lgpl          lesser,lgpl      (?:gnu )?(?:lesser GPL|lgpl)
mit           license,licence  mit (?:style|like) LICENCE
mpl           mozilla          mozilla public LICENCE
odbl          odbl             odbl
open-source   source           open source LICENCE
public-domain domain           (?:in|into|to) the public domain
public-domain gemeinfrei       gemeinfrei
public-domain domaine,dominio  dans le domaine public|(?:en el|de) dominio público
non-commercial only            (?:for )?(?:personal (?:and )?)?NC (?:use|purposes) only
research-only only             for (?:academic|research|educational) (?:use|purposes) only
"""


def _parse_signatures(table: str, priority: Priority) -> list[Signature]:
    signatures = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = re.sub("[A-Z]{2,}", lambda match: _PATTERN_MACROS[match[0]], pattern)
        label = None if label == "-" else label
        signatures.append(
            Signature(label, tuple(keywords.split(",")), pattern, priority)
        )
    return signatures


SIGNATURES = (
    *_parse_signatures(_NEGATION_PATTERNS, Priority.DENIAL),
    *_parse_signatures(_IDENTIFIER_PATTERNS, Priority.IDENTIFIER),
    *_parse_signatures(_LICENSE_TEXT_PATTERNS, Priority.WORDING),
    *_parse_signatures(_NAME_PATTERNS, Priority.NAME),
    *_parse_signatures(_MENTION_PATTERNS, Priority.MENTION),
)
