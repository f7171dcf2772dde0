"""Signatures for common licenses: names, identifiers, URLs and distinctive license text.

Each rule line has a label, a keyword that every match must contain as a whole word, and a regex
over lowercase words joined by single spaces. "~" is a placeholder for a version number prefix.
"""

from typing import NamedTuple

HINT, NAME, WORDING, DENIAL = 1, 2, 3, 4
_VERSION = "(?: version | ver | v ?| )"


class Signature(NamedTuple):
    """A license detection rule. A signature without a label only suppresses other matches."""

    label: str | None
    priority: int
    keyword: str
    pattern: str


_DENIAL_RULES = """
-  licensed     (?:not|never|no longer) licensed under (?:the |an? )?[^ ]+
-  released     (?:not|never|no longer) released under (?:the |an? )?[^ ]+
-  available    (?:not|no longer) available under (?:the |an? )?[^ ]+
-  covered      not covered by (?:the |an? )?[^ ]+
-  compatible   compatible with (?:the |an? )?[^ ]+
-  incompatible incompatible with (?:the |an? )?[^ ]+
-  domain       not (?:in )?(?:the )?public domain
"""

_WORDING_RULES = """
mit          hereby          permission is hereby granted free of charge to any person obtaining a copy
mit          substantial     shall be included in all copies or substantial portions of the software
x11          consortium      the name of the x consortium shall not be used in advertising
isc          hereby          distribute this software for any purpose with or without fee is hereby granted
hpnd         hereby          its documentation for any purpose and without fee is hereby granted
postgresql   hereby          without fee and without a written agreement is hereby granted
ncsa         restriction     to deal with the software without restriction
bsd          redistribution  redistribution and use in source and binary forms
bsd          redistributions redistributions of source code must retain the above copyright notice
bsd          redistributions redistributions in binary form must reproduce the above copyright notice
bsd-3-clause endorse         be used to endorse or promote products derived from this software
bsd-4-clause advertising     all advertising materials mentioning features or use of this software
apache       foundation      licensed to the apache software foundation asf under one or more
apache       compliance      you may not use this file except in compliance with the license
apache-1.1   apache          this product includes software developed by the apache software foundation
apache-2.0   reproduction    terms and conditions for use reproduction and distribution
gpl          copyleft        is a free copyleft license for software and other kinds of works
gpl-2.0      freedom         the licenses for most software are designed to take away your freedom
lgpl         redistribute    this library is free software you can redistribute it
agpl         cooperation     ensure cooperation with the community in the case of network server software
gfdl         invariant       with no invariant sections no front cover texts and no back cover texts
fsfap        royalty         are permitted in any medium without royalty provided the copyright notice
fsful        unlimited       gives unlimited permission to copy distribute and modify it
mpl-2.0      mpl             if a copy of the mpl was not distributed with this file
epl          accompanying    this program and the accompanying materials are made available under
cddl         cddl            cddl header (?:start|end)
zlib         misrepresented  the origin of this software must not be misrepresented
zlib         plainly         altered source versions must be plainly marked as such
bsl-1.0      organization    free of charge to any person or organization obtaining a copy of the software
unlicense    unencumbered    free and unencumbered software released into the public domain
beerware     beer            you can buy me a beer in return
json         evil            the software shall be used for good not evil
blessing     blessing        in place of a legal notice here is a blessing
artistic     perl            under the same terms as perl itself
ofl          font            with reserved font names?
lppl         lppl            this work has the lppl maintenance status
unicode      unicode         obtaining a copy of the unicode data files
busl-1.1     grant           additional use grant
cc0          waived          has waived all copyright and related or neighbou?ring rights
public-domain restrictions   is free of known copyright restrictions
ogl          sector          contains public sector information licensed under
proprietary  reproduced      no part of this (?:publication|book|work|document|website) may be reproduced
proprietary  unauthorized    unauthorized (?:copying|reproduction|distribution) (?:[^ ]+ ){0,6}is (?:strictly )?prohibited
proprietary  rewritten       may not be published broadcast rewritten or redistributed
"""

_NAME_RULES = """
mit          license      mit license
apache       apache       apache license
gpl          general      general public license
mit          licence      mit licence
mit          licensed     mit licensed|licensed under (?:the )?mit
mit          expat        expat licen[sc]e
mit          spdx         spdx license identifier mit
mit          opensource   opensource org licenses mit
mit-0        attribution  mit no attribution
mit-0        spdx         spdx license identifier mit 0
x11          x11          x11 licen[sc]e
isc          isc          isc licen[sc]e|spdx license identifier isc
apache       apache       apache (?:software licen[sc]e|licence)
apache-1.0   apache       apache(?: software)? licen[sc]e~1 0
apache-1.1   apache       apache(?: software)? licen[sc]e~1 1
apache-2.0   apache       apache(?: software)? licen[sc]e~2(?: 0)?
apache-2.0   apache       apache v?2(?: 0)? licen[sc]ed?|spdx license identifier apache 2 0
apache-2.0   apache2      apache2 licen[sc]ed?
apache-2.0   apache       apache org licenses license 2 0
gpl          gnu          gnu (?:general public licen[sc]e|gpl)
gpl          gnu          gnu org (?:licenses|copyleft) gpl
gpl-1.0      general      (?:gnu )?general public licen[sc]e~1(?: 0)?
gpl-2.0      general      (?:gnu )?general public licen[sc]e~2(?: 0)?
gpl-3.0      general      (?:gnu )?general public licen[sc]e~3(?: 0)?
gpl-2.0      foundation   gnu general public licen[sc]e as published by the free software foundation(?: either)?~2
gpl-3.0      foundation   gnu general public licen[sc]e as published by the free software foundation(?: either)?~3
gpl-2.0      gpl          (?:gnu (?:org licenses )?)?gpl (?:version |v ?)?2(?: 0)?
gpl-3.0      gpl          (?:gnu (?:org licenses )?)?gpl (?:version |v ?)?3(?: 0)?
gpl-2.0      gplv2        gplv2
gpl-3.0      gplv3        gplv3
lgpl         lesser       (?:gnu )?lesser general public licen[sc]e
lgpl         lgpl         gnu (?:org licenses )?lgpl
lgpl-2.0     library      (?:gnu )?library general public licen[sc]e(?:~2(?: 0)?)?
lgpl-2.1     lesser       (?:gnu )?lesser general public licen[sc]e~2(?: 1)?
lgpl-3.0     lesser       (?:gnu )?lesser general public licen[sc]e~3(?: 0)?
lgpl-2.0     lgpl         (?:gnu )?lgpl (?:version |v ?)?2 0
lgpl-2.1     lgpl         (?:gnu (?:org licenses )?)?lgpl (?:version |v ?)?2 1
lgpl-3.0     lgpl         (?:gnu (?:org licenses )?)?lgpl (?:version |v ?)?3(?: 0)?
lgpl-2.1     lgplv2       lgplv2(?: 1)?
lgpl-3.0     lgplv3       lgplv3
agpl         affero       (?:gnu )?affero (?:general public licen[sc]e|gpl)
agpl         agpl         gnu (?:org licenses )?agpl
agpl-3.0     affero       (?:gnu )?affero (?:general public licen[sc]e|gpl)~3(?: 0)?
agpl-3.0     agpl         (?:gnu (?:org licenses )?)?agpl (?:version |v ?)?3(?: 0)?
agpl-3.0     agplv3       agplv3
gfdl         documentation (?:gnu )?free documentation licen[sc]e
gfdl-1.2     documentation (?:gnu )?free documentation licen[sc]e~1 2
gfdl-1.3     documentation (?:gnu )?free documentation licen[sc]e~1 3
gfdl         fdl          gnu (?:org licenses )?fdl
bsd          bsd          bsd (?:style )?licen[sc]ed?
0bsd         0bsd         0bsd
0bsd         bsd          (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd-2-clause bsd          (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?
bsd-2-clause freebsd      freebsd licen[sc]e
bsd-3-clause bsd          (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?
bsd-3-clause bsd          (?:new|modified|revised) bsd licen[sc]e
bsd-4-clause bsd          (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?
bsd-3-clause-clear bsd    clear bsd licen[sc]e|bsd 3 clause clear(?: licen[sc]e)?
mpl          mozilla      mozilla public licen[sc]e|mozilla org mpl
mpl-1.1      mozilla      mozilla public licen[sc]e~1 1
mpl-2.0      mozilla      mozilla (?:public licen[sc]e|org mpl)~2(?: 0)?
mpl-1.1      mpl          mpl v?1 1
mpl-2.0      mpl          mpl v?2 0
npl          netscape     netscape public licen[sc]e
epl          eclipse      eclipse public licen[sc]e|eclipse org legal epl
epl-1.0      eclipse      eclipse public licen[sc]e~1 0
epl-2.0      eclipse      eclipse public licen[sc]e~2 0
epl-1.0      epl          epl v?1 0
epl-2.0      epl          epl v?2 0
edl          eclipse      eclipse distribution licen[sc]e
cpl          common       common public licen[sc]e
cpal         attribution  common public attribution licen[sc]e
cddl         development  common development and distribution licen[sc]e
cddl         cddl         cddl v?1 [01]
eupl         european     european union public licen[sc]e
eupl-1.1     eupl         eupl (?:version |v ?)?1 1
eupl-1.2     eupl         eupl (?:version |v ?)?1 2
cecill       cecill       cecill (?:free software )?licen[sc]e|licence cecill|cecill v?2 [01]
cecill-b     cecill       (?:licence )?cecill b
cecill-c     cecill       (?:licence )?cecill c
artistic     artistic     artistic licen[sc]e~1 0|perl artistic licen[sc]e
artistic-2.0 artistic     artistic(?: licen[sc]e)? (?:version )?2 0
afl          academic     academic free licen[sc]e
afl          afl          afl v?(?:2 1|3 0)
osl          software     open software licen[sc]e
osl          osl          osl v?3 0
ecl          educational  educational community licen[sc]e
ms-pl        microsoft    microsoft public licen[sc]e
ms-rl        reciprocal   microsoft reciprocal licen[sc]e
rpl          reciprocal   reciprocal public licen[sc]e
apsl         apple        apple public source licen[sc]e
ipl          ibm          ibm public licen[sc]e
spl          sun          sun public licen[sc]e
qpl          public       q public licen[sc]e
upl          permissive   universal permissive licen[sc]e
bsl-1.0      boost        boost software licen[sc]e|boost org license 1 0
bsl-1.0      bsl          bsl 1 0
zlib         zlib         zlib (?:libpng )?licen[sc]e|spdx license identifier zlib
libpng       libpng       libpng licen[sc]e
curl         curl         curl licen[sc]e
openssl      openssl      openssl licen[sc]e
openldap     openldap     openldap public licen[sc]e
postgresql   postgresql   postgresql licen[sc]e
python       python       python (?:software foundation )?licen[sc]e
python       psf          psf (?:licen[sc]e|2 0)
php          php          php licen[sc]e
ruby         ruby         ruby licen[sc]e
vim          vim          vim licen[sc]e
zpl          zope         zope public licen[sc]e
sleepycat    sleepycat    sleepycat (?:public )?licen[sc]e
ncsa         ncsa         ncsa open source licen[sc]e
nasa         nasa         nasa open source agreement
w3c          w3c          w3c (?:software|document) (?:and document )?(?:notice and )?licen[sc]e
unicode      unicode      unicode (?:inc )?licen[sc]e
icu          icu          icu licen[sc]e
lppl         latex        latex project public licen[sc]e
ofl          font         (?:sil )?open font licen[sc]e
ofl          ofl          ofl v?1 1|sil (?:org )?ofl
ufl          ubuntu       ubuntu font licen[sc]e
ipa          ipa          ipa font licen[sc]e
mulan        mulan        mulan (?:psl|permissive software licen[sc]e)
blueoak      oak          blue oak model licen[sc]e
unlicense    unlicense    the unlicense|unlicense org|spdx license identifier unlicense
wtfpl        wtfpl        wtfpl
beerware     beer         beer ware licen[sc]e
hippocratic  hippocratic  hippocratic licen[sc]e
sspl         server       server side public licen[sc]e
sspl         sspl         sspl v?1(?: 0)?
busl-1.1     business     business source licen[sc]e
busl-1.1     busl         busl 1 1
elastic      elastic      elastic licen[sc]e
fsl          functional   functional source licen[sc]e
commons-clause clause     commons clause
polyform     polyform     polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
cern-ohl     cern         cern (?:ohl|open hardware licen[sc]e)
tapr-ohl     tapr         tapr (?:ohl|open hardware licen[sc]e)
solderpad    solderpad    solderpad hardware licen[sc]e
openrail     openrail     openrail(?: m)?
openrail     rail         open rail m|rail licen[sc]e
odbl         database     open database licen[sc]e
odbl         odbl         odbl(?: v?1 0)?
odc-by       attribution  open data commons attribution licen[sc]e
odc-by       odc          odc by
pddl         dedication   public domain dedication and licen[sc]e
cdla         community    community data licen[sc]e agreement
cdla         cdla         cdla (?:permissive|sharing)
ogl          government   open government licen[sc]e
etalab       ouverte      licence ouverte
dl-de        datenlizenz  datenlizenz deutschland
opl          publication  open publication licen[sc]e
open-game    game         open game licen[sc]e
fal          art          free art licen[sc]e|licence art libre
cc0          cc0          cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0          commons      creative commons zero
cc0          creativecommons creativecommons org publicdomain zero
cc-by        cc           cc by(?: [1-4] [05])?
cc-by-sa     cc           cc by sa(?: [1-4] [05])?
cc-by-nd     cc           cc by nd(?: [1-4] [05])?
cc-by-nc     cc           cc by nc(?: [1-4] [05])?
cc-by-nc-sa  cc           cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd  cc           cc by nc nd(?: [1-4] [05])?
cc-by        attribution  creative commons attribution
cc-by-sa     attribution  (?:creative commons )?attribution share ?alike
cc-by-nd     attribution  (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc     attribution  (?:creative commons )?attribution non ?commercial
cc-by-nc-sa  attribution  (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd  attribution  (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by        creativecommons creativecommons org licenses by
cc-by-sa     creativecommons creativecommons org licenses by sa
cc-by-nd     creativecommons creativecommons org licenses by nd
cc-by-nc     creativecommons creativecommons org licenses by nc
cc-by-nc-sa  creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd  creativecommons creativecommons org licenses by nc nd
cc-by        namensnennung creative commons namensnennung
cc-by        commons      creative commons (?:reconocimiento|atribución|paternité)
public-domain domain      (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain      public domain mark
public-domain creativecommons creativecommons org publicdomain mark
proprietary  proprietary  proprietary and confidential|confidential and proprietary
proprietary  agreement    end user licen[sc]e agreement
"""

_HINT_RULES = """
gpl           gpl          gpl
lgpl          lgpl         lgpl
agpl          agpl         agpl
gfdl          gfdl         gfdl
eupl          eupl         eupl
cddl          cddl         cddl
cc            commons      creative commons
cc            reserved     some rights reserved
public-domain domain       public domain
public-domain domaine      domaine public
public-domain dominio      dominio público
public-domain gemeinfrei   gemeinfrei
non-commercial commercial  for non commercial (?:use|purposes) only
proprietary   eula         eula
all-rights-reserved reserved    all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits      tous droits réservés
all-rights-reserved reservados  todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati   tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
"""


def _parse_signatures(rules_text: str, priority: int) -> list[Signature]:
    return [
        Signature(
            None if label == "-" else label,
            priority,
            keyword,
            regex.replace("~", _VERSION),
        )
        for label, keyword, regex in (
            line.split(None, 2) for line in rules_text.strip().splitlines()
        )
    ]


SIGNATURES = (
    *_parse_signatures(_DENIAL_RULES, DENIAL),
    *_parse_signatures(_WORDING_RULES, WORDING),
    *_parse_signatures(_NAME_RULES, NAME),
    *_parse_signatures(_HINT_RULES, HINT),
)
