"""Signature rules for license detection.

Each line of a rule table has a label, a keyword and a regular expression that matches normalized
text (lowercase words separated by single spaces). Every match must contain the keyword as a whole
word. The label ``-`` marks a negation rule, which grants no license and suppresses matches inside
its span. A label ending in ``-#`` expands to one rule per license version, with ``#`` in the
expression as the version placeholder.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license signature. A ``pinned`` rule reports its label even if its match is suppressed."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


# Published versions of each license family.
_VERSIONS = {
    "afl": "1.1 1.2 2 2.1 3",
    "agpl": "1 3",
    "apache": "1 1.1 2",
    "apsl": "1 1.1 1.2 2",
    "artistic": "1 2",
    "cc": "1 2 2.5 3 4",
    "cddl": "1 1.1",
    "cecill": "1 1.1 2 2.1",
    "ecl": "1 2",
    "epl": "1 2",
    "eupl": "1 1.1 1.2",
    "gfdl": "1.1 1.2 1.3",
    "gpl": "1 2 3",
    "lgpl": "2 2.1 3",
    "lppl": "1 1.1 1.2 1.3",
    "mpl": "1 1.1 2",
    "ofl": "1 1.1",
    "ogl": "1 2 3",
    "osl": "1 1.1 2 2.1 3",
    "zpl": "1.1 2 2.1",
}

# Shared regex fragments, substituted into rule patterns by name.
_PHRASES = {
    "LICENSE": "licen[cs]e",
    "GRANTED": "(licen[cs]ed|released|distributed|published|available|provided|offered) under"
    "( the terms of)?( the| an?)?",
    "LATER": "(or|and)( at your option)?( any)? (later|newer|higher)( version)?",
    "BY_FSF": "as published by the free software foundation( either)?",
    "NC": "non ?commercial",
    "ND": "no ?deriv(s|atives|ative works)",
    "SA": "share ?alike",
}

_PINNED_RULES = """
mit        mit     under the mit license
apache-2   apache  apache license version 2
cc-by-nc   nc      cc by nc
"""

_NEGATION_RULES = """
-  mit         (not|never|no longer) (GRANTED|under the) mit( LICENSE)?
-  apache      (not|never|no longer) (GRANTED|under the) apache( LICENSE)?( version)?( v?[12]( [01])?)?( LICENSE)?
-  gpl         (not|never|no longer) (GRANTED|under the) (gnu )?gpl( version)?( v?[123]( 0)?)?( LICENSE)?
-  gnu         (not|never|no longer) (GRANTED|under the) gnu (lesser |affero )?general public LICENSE( version)?( v?[123]( [01])?)?
-  bsd         (not|never|no longer) (GRANTED|under the) bsd( [234] clause)?( LICENSE)?
-  commons     (not|never|no longer) GRANTED creative commons( LICENSE)?
-  domain      (not|never|no longer) (in|released into|dedicated to) the public domain
-  gpl         (in)?compatible with the (gnu )?gpl( version)?( v?[123]( 0)?)?( LICENSE)?
-  gpl         (gnu )?gpl (in)?compatible
-  domain      (in the )?public domain (names?|registry|registrars?)
-  apache      apache (v|version )?2 [0-4]( [0-9]+)? (web |http )?server
"""

# Phrases from license texts and standard license headers.
_LICENSE_TEXT_RULES = """
mit            hereby           permission is hereby granted free of charge to any person obtaining a copy
mit            substantial      this permission notice shall be included in all copies or substantial portions
x11            consortium       the name of the x consortium shall not be used in advertising
ncsa           restriction      to deal with the software without restriction
isc            fee              distribute this software for any purpose with or without fee is hereby granted provided that
0bsd           fee              for any purpose with or without fee is hereby granted the software is provided
hpnd           fee              this software and its documentation for any purpose and without fee is hereby granted
postgresql     agreement        for any purpose without fee and without a written agreement is hereby granted
bsd            redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause   endorse          neither the names? of( [^ ]+){1,20} may be used to endorse or promote products
bsd-4-clause   advertising      all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent      no express or implied licenses to any party s patent rights are granted
apache-2       apache           licensed to the apache software foundation( asf)? under one or more contributor LICENSE agreements
apache-2       reproduction     terms and conditions for use reproduction and distribution
apache-1.1     apache           this product includes software developed by the apache software foundation
gpl            gnu              you should have received a copy of the gnu general public LICENSE
gpl-#          gnu              gnu general public LICENSE BY_FSF #
lgpl           gnu              you should have received a copy of the gnu (lesser|library) general public LICENSE
lgpl-#         gnu              gnu (lesser|library) general public LICENSE BY_FSF #
agpl           affero           you should have received a copy of the gnu affero general public LICENSE
agpl-#         affero           gnu affero general public LICENSE BY_FSF #
gfdl           invariant        with no invariant sections no front cover texts and no back cover texts
mpl-2          mpl              if a copy of the mpl was not distributed with this file
mpl-2          secondary        this source code form is incompatible with secondary licenses
epl            eclipse          the accompanying program is provided under the terms of this eclipse public LICENSE
cddl           cddl             include this cddl header in each file
zlib           misrepresented   the origin of this software must not be misrepresented
zlib           plainly          altered source versions must be plainly marked as such
bsl-1          organization     free of charge to any person or organization obtaining a copy of the software
unlicense      unencumbered     this is free and unencumbered software released into the public domain
cc0            waived           (has|have) waived all copyright and related or neighbou?ring rights
cc0            affirmer         affirmer hereby overtly fully permanently irrevocably and unconditionally waives
ofl            font             permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl            font             with reserved font names?
openssl        openssl          this product includes software developed by the openssl project
php            php              this product includes php software freely available
json           evil             the software shall be used for good not evil
beerware       beer             you can buy me a beer in return
artistic       perl             under the same terms as perl( 5)? itself
ruby           ruby             under the same terms as ruby( itself)?
fsfap          royalty          are permitted in any medium without royalty provided the copyright notice
fsful          unlimited        gives unlimited permission to copy (and or )?distribute
unicode        unicode          permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
w3c            w3c              w3c liability trademark and( permissive)? document (use|LICENSE) rules apply
ietf-trust     ietf             subject to bcp 78 and the ietf trust s legal provisions
ogl            sector           contains public sector information licen[cs]ed
us-government  government       work of the (united states|u s|us)( federal)? government
commons-clause sell             does not grant to you the right to sell the software
proprietary    unauthorized     unauthorized (copying|reproduction|distribution|use)( [^ ]+){0,8} is (strictly )?prohibited
proprietary    reproduced       no part of this (publication|book|work|document|site|website) may be reproduced
proprietary    redistributed    may not be published broadcast rewritten or redistributed
proprietary    written          (not|never) be (copied|reproduced|distributed)( [^ ]+){0,8} without( the)?( prior| express){0,2} written (permission|consent)
no-ai-training train            (not|never) be used to train (ai|artificial intelligence|machine learning|language models)
no-ai-training mining           (including|rights) (those )?for text and data mining
"""

# SPDX identifiers and license URLs.
_REFERENCE_RULES = """
mit            spdx             spdx license identifier mit
mit-0          spdx             spdx license identifier mit 0
isc            spdx             spdx license identifier isc
zlib           spdx             spdx license identifier zlib
unlicense      spdx             spdx license identifier unlicense
bsl-1          spdx             spdx license identifier bsl 1 0
bsd-2-clause   spdx             spdx license identifier bsd 2 clause
bsd-3-clause   spdx             spdx license identifier bsd 3 clause
apache-#       spdx             spdx license identifier apache #
gpl-#          spdx             spdx license identifier gpl #( only| LATER)?
lgpl-#         spdx             spdx license identifier lgpl #( only| LATER)?
agpl-#         spdx             spdx license identifier agpl #( only| LATER)?
mpl-#          spdx             spdx license identifier mpl #
epl-#          spdx             spdx license identifier epl #
mit            opensource       opensource org licenses? mit( license)?
isc            opensource       opensource org licenses? isc( license)?
bsd-2-clause   opensource       opensource org licenses? bsd 2 clause
bsd-3-clause   opensource       opensource org licenses? bsd 3 clause
apache-#       apache           apache org licenses license #
gpl            gnu              gnu org (licenses|copyleft) gpl
gpl-#          gnu              gnu org licenses (old licenses )?gpl #
lgpl           gnu              gnu org (licenses|copyleft) (lgpl|lesser)
lgpl-#         gnu              gnu org licenses (old licenses )?lgpl #
agpl-3         agpl             gnu org licenses agpl( 3 0)?
gfdl           fdl              gnu org (licenses|copyleft) fdl
mpl-#          mozilla          mozilla org (en us )?mpl #
epl-1          eclipse          eclipse org legal epl v10
epl-2          eclipse          eclipse org legal epl (v20|2 0)
bsl-1          boost            boost org license 1 0
unlicense      unlicense        unlicense org
ofl            sil              scripts sil org ofl
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
cc-by-#        creativecommons  creativecommons org licenses by #
cc-by-sa-#     creativecommons  creativecommons org licenses by sa #
cc-by-nd-#     creativecommons  creativecommons org licenses by nd #
cc-by-nc-#     creativecommons  creativecommons org licenses by nc #
cc-by-nc-sa-#  creativecommons  creativecommons org licenses by nc sa #
cc-by-nc-nd-#  creativecommons  creativecommons org licenses by nc nd #
"""

_NAME_RULES = """
mit            mit          GRANTED mit( LICENSE)?
mit            mit          mit( x11| expat| style)? licen[cs]ed?
mit            expat        expat LICENSE
mit-0          mit          (GRANTED )?mit (no attribution|0 LICENSE)
x11            x11          x11 LICENSE
isc            isc          isc LICENSE
apache         apache       apache (software )?LICENSE
apache-#       apache       apache (software )?LICENSE #
apache-#       apache       apache # licen[cs]ed?
apache-#       apache       GRANTED apache #( LICENSE)?
bsd            bsd          bsd( style| like)? licen[cs]ed?
0bsd           bsd          (zero clause bsd|bsd zero clause)( LICENSE)?
bsd-2-clause   bsd          (bsd (2|two) clause|((2|two) clause|simplified) bsd)( LICENSE)?
bsd-2-clause   freebsd      freebsd LICENSE
bsd-3-clause   bsd          (bsd (3|three) clause|((3|three) clause|new|modified|revised) bsd)( LICENSE)?
bsd-4-clause   bsd          (bsd (4|four) clause|((4|four) clause|original) bsd)( LICENSE)?
gpl            general      (gnu )?general public LICENSE
gpl-#          general      (gnu )?general public LICENSE( gpl)? #( only| LATER)?
gpl-#          gnu          # of the gnu general public LICENSE
gpl-#          gpl          (GRANTED )?(gnu )?gpl #( only| LATER)?
gpl            gpl          GRANTED (gnu )?gpl
gpl-2          gplv2        gplv2
gpl-3          gplv3        gplv3
lgpl           general      (gnu )?(lesser|library) general public LICENSE
lgpl-#         general      (gnu )?(lesser|library) general public LICENSE( lgpl)? #( only| LATER)?
lgpl-#         lgpl         (gnu )?lgpl #( only| LATER)?
lgpl-2         lgplv2       lgplv2
lgpl-2.1       lgplv2       lgplv2 1
lgpl-3         lgplv3       lgplv3
agpl           affero       (gnu )?affero (general public LICENSE|gpl)
agpl-#         affero       (gnu )?affero (general public LICENSE|gpl)( agpl)? #( only| LATER)?
agpl-#         agpl         (gnu )?agpl #( only| LATER)?
agpl-3         agplv3       agplv3
gfdl           gnu          gnu free documentation LICENSE
gfdl-#         gnu          gnu free documentation LICENSE #
gfdl-#         gfdl         gfdl #
mpl            mozilla      mozilla public LICENSE
mpl-#          mozilla      mozilla public LICENSE( mpl)? #
mpl-#          mpl          mpl #
npl            netscape     netscape public LICENSE
epl            eclipse      eclipse public LICENSE
epl-#          eclipse      eclipse public LICENSE( epl)? #
bsd-3-clause   eclipse      eclipse distribution LICENSE
cpl-1          common       common public LICENSE
ipl-1          ibm          ibm public LICENSE
cddl           development  common development and distribution LICENSE
cddl-#         development  common development and distribution LICENSE( cddl)? #
cddl-#         cddl         cddl #
eupl           european     european union public LICENSE
eupl-#         european     european union public LICENSE( eupl)? #
eupl-#         eupl         eupl #
cecill-#       cecill       cecill( LICENSE)? #
cecill-b       cecill       cecill b
cecill-c       cecill       cecill c
artistic       perl         perl artistic LICENSE
artistic-#     artistic     (perl )?artistic LICENSE #
afl            academic     academic free LICENSE
afl-#          academic     academic free LICENSE( afl)? #
osl-#          software     open software LICENSE( osl)? #
ecl-#          educational  educational community LICENSE #
apsl           apple        apple public source LICENSE
apsl-#         apple        apple public source LICENSE #
ms-pl          microsoft    microsoft public LICENSE
ms-rl          microsoft    microsoft reciprocal LICENSE
bsl-1          boost        boost software LICENSE
zlib           zlib         zlib( libpng)? LICENSE
libpng         libpng       libpng LICENSE
openssl        openssl      openssl LICENSE
openldap       openldap     openldap public LICENSE
postgresql     postgresql   postgresql LICENSE
psf            python       python software foundation LICENSE
php            php          php LICENSE
ruby           ruby         ruby LICENSE
vim            vim          vim LICENSE
zpl            zope         zope public LICENSE
zpl-#          zope         zope public LICENSE( zpl)? #
lppl           latex        latex project public LICENSE
lppl-#         latex        latex project public LICENSE( either)? #
ncsa           ncsa         (university of illinois )?ncsa open source LICENSE
nasa-1.3       nasa         nasa open source agreement
upl-1          permissive   universal permissive LICENSE
mulan-psl      mulan        mulan (psl|permissive software LICENSE)
blue-oak-1     oak          blue oak model LICENSE
sleepycat      sleepycat    sleepycat (public )?LICENSE
cern-ohl       cern         cern (ohl|open hardware LICENSE)
w3c            w3c          w3c (software|document)( and document)?( notice and)? LICENSE
ofl            font         (sil )?open font LICENSE
ofl-#          font         (sil )?open font LICENSE( ofl)? #
unlicense      unlicense    the unlicense
sspl           server       server side public LICENSE
busl           business     business source LICENSE
elastic        elastic      elastic LICENSE
commons-clause commons      commons clause
polyform-nc    polyform     polyform NC
hippocratic    hippocratic  hippocratic LICENSE
openrail       creativeml   creativeml open ?rail( m)?
odbl           database     open database LICENSE
odc-by         commons      open data commons attribution( LICENSE)?
pddl           dedication   public domain dedication and LICENSE
cdla-permissive  community  community data LICENSE agreement permissive
cdla-sharing   community    community data LICENSE agreement sharing
ogl            government   open government LICENSE
ogl-#          government   open government LICENSE #
etalab         ouverte      licence ouverte
dl-de          datenlizenz  datenlizenz deutschland
free-art       art          free art LICENSE|licence art libre
cc0            cc0          cc0( 1 0)?( universal)?( public domain dedication)?
cc0            zero         (creative commons|cc) zero
cc-by          cc           cc by
cc-by-#        cc           cc by #
cc-by-sa       cc           cc by sa
cc-by-sa-#     cc           cc by sa #
cc-by-nd       cc           cc by nd
cc-by-nd-#     cc           cc by nd #
cc-by-nc-#     nc           cc by nc #
cc-by-nc-sa    nc           cc by nc sa
cc-by-nc-sa-#  nc           cc by nc sa #
cc-by-nc-nd    nc           cc by nc nd
cc-by-nc-nd-#  nc           cc by nc nd #
cc-by          attribution  creative commons attribution
cc-by-#        attribution  creative commons attribution( LICENSE)? #
cc-by-sa       attribution  (creative commons )?attribution SA
cc-by-sa-#     attribution  (creative commons )?attribution SA( LICENSE)? #
cc-by-nd       attribution  (creative commons )?attribution ND
cc-by-nd-#     attribution  (creative commons )?attribution ND( LICENSE)? #
cc-by-nc       attribution  (creative commons )?attribution NC
cc-by-nc-#     attribution  (creative commons )?attribution NC( LICENSE)? #
cc-by-nc-sa    attribution  (creative commons )?attribution NC SA
cc-by-nc-sa-#  attribution  (creative commons )?attribution NC SA( LICENSE)? #
cc-by-nc-nd    attribution  (creative commons )?attribution NC ND
cc-by-nc-nd-#  attribution  (creative commons )?attribution NC ND( LICENSE)? #
cc-by          namensnennung  creative commons( lizenz)? namensnennung
cc-by-sa       namensnennung  (creative commons( lizenz)? )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       namensnennung  (creative commons( lizenz)? )?namensnennung nicht ?kommerziell
cc-by-sa       partage      (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc       commerciale  (creative commons )?attribution pas d utilisation commerciale
cc-by-sa       atribución   (creative commons )?atribución compartir ?igual
cc-by-nc       atribución   (creative commons )?atribución no ?comercial
public-domain  domain       (released|placed|dedicated|donated) (in|into|to) the public domain
"""

# Weak signals: bare mentions, and rights-reserved notices that also precede many open licenses.
_HINT_RULES = """
gpl                  gpl           (gnu )?gpl
lgpl                 lgpl          lgpl
agpl                 agpl          agpl
gfdl                 gfdl          gfdl
cddl                 cddl          cddl
eupl                 eupl          eupl
cecill               cecill        cecill
odbl                 odbl          odbl
sspl                 sspl          sspl
wtfpl                wtfpl         wtfpl
0bsd                 0bsd          0bsd
beerware             beerware      beerware
creative-commons     commons       creative commons
creative-commons     reserved      some rights reserved
public-domain        domain        in the public domain
public-domain        gemeinfrei    gemeinfrei
public-domain        domaine       dans le domaine public
public-domain        dominio       (de|en el) dominio público
non-commercial       only          for( personal)?( and)? NC (use|purposes) only
proprietary          proprietary   proprietary and confidential|confidential and proprietary
proprietary          agreement     end user LICENSE agreement
all-rights-reserved  reserved      all rights (are )?reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  reservados    todos los derechos reservados
all-rights-reserved  reservados    todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti (sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
all-rights-reserved  zastrzeżone   wszelkie prawa zastrzeżone
"""


def _parse_rules(
    table: str, priority: int, confidence: float, pinned: bool = False
) -> list[LicenseRule]:
    rules = []
    for line in table.strip().splitlines():
        label_template, keyword, raw_pattern = line.split(maxsplit=2)
        expanded_pattern = re.sub(
            "[A-Z_]+", lambda match: _PHRASES[match[0]], raw_pattern
        )
        for label, pattern in _expand_versions(label_template, expanded_pattern):
            rules.append(
                LicenseRule(label, keyword, pattern, priority, confidence, pinned)
            )
    return rules


def _expand_versions(label: str, pattern: str) -> Iterator[tuple[str | None, str]]:
    if "#" not in label:
        yield None if label == "-" else label, pattern
        return
    for version in _VERSIONS[label.split("-")[0]].split():
        version_pattern = (
            version.replace(".", " ") if "." in version else f"{version}( 0)?"
        )
        yield label.replace("#", version), pattern.replace(
            "#", f"(version |ver |v ?)?{version_pattern}"
        )


RULES = (
    *_parse_rules(_NEGATION_RULES, priority=4, confidence=0.0),
    *_parse_rules(_REFERENCE_RULES, priority=3, confidence=1.0),
    *_parse_rules(_PINNED_RULES, priority=2, confidence=0.9, pinned=True),
    *_parse_rules(_LICENSE_TEXT_RULES, priority=2, confidence=0.95),
    *_parse_rules(_NAME_RULES, priority=2, confidence=0.8),
    *_parse_rules(_HINT_RULES, priority=1, confidence=0.5),
)
