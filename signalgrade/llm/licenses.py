"""Licence statements in texts, by ordered signatures over normalised words.

A text is reduced to its words, in lower case and one space apart, so that line breaks and
punctuation don't matter.  Signatures are regular expressions in order of priority, each behind a
keyword that must occur before the expression is tried.  Where detections overlap, one inside
another is dropped first, and of the others the one of higher priority stays.

All of it is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalgrade.llm.expressions import bound

#: Plain phrases that name a licence family.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences of licence texts and names of versioned licences: label, keyword, expression.
TEXTS = """
apache-2.0        apache      licensed under the apache license version 2 0
apache-2.0        perpetual   subject to the terms and conditions of this license each contributor hereby grants to you a perpetual
apache-2.0        apache      http(s)? www apache org licenses license 2 0
mit               charge      permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit               merchant    the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc               purpose     permission to use copy modify (and or|and) distribute this software for any purpose with or without fee is hereby granted provided
0bsd              purpose     permission to use copy modify (and or|and) distribute this software for any purpose with or without fee is hereby granted the software
bsd-3-clause      endorse     neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote products
bsd-4-clause      advertising all advertising materials mentioning features or use of this software must display the following acknowledg(e)?ment
bsd-2-clause      redistribut redistributions in binary form must reproduce the above copyright notice
bsd-2-clause      redistribut redistribution and use in source and binary forms with or without modification are permitted
gpl-3.0-or-later  general     gnu general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
gpl-2.0-or-later  general     gnu general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
gpl-2.0-only      general     gnu general public license (as published by the free software foundation )?version 2 (only|as published by the free software foundation)
gpl-3.0-only      general     gnu general public license (as published by the free software foundation )?version 3 (only|as published by the free software foundation)
lgpl-2.1-or-later lesser      gnu lesser general public license as published by the free software foundation either version 2 1 of the license or (at your option )?any later version
lgpl-3.0-or-later lesser      gnu lesser general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
lgpl-2.0-or-later library     gnu library general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
agpl-3.0-or-later affero      gnu affero general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
gfdl-1.3-or-later documentation gnu free documentation license version 1 3 or any later version published by the free software foundation
gfdl-1.2-or-later documentation gnu free documentation license version 1 2 or any later version published by the free software foundation
mpl-2.0           mozilla     this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1           mozilla     the contents of this file are subject to the mozilla public license version 1 1
unlicense         unencumbered this is free and unencumbered software released into the public domain
wtfpl             want        do what the [^ ]{1,12} you want to public licen[cs]e
zlib              origin      the origin of this software must not be misrepresented
bsl-1.0           executable  machine executable object code generated by a source language processor
artistic-2.0      artistic    everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed .{0,80} artistic license 2 0
ofl-1.1           font        this font software is licensed under the sil open font license version 1 1
postgresql        university  in no event shall the university of california be liable to any party for direct indirect
python-2.0        python      this license agreement is between the python software foundation
epl-2.0           eclipse     this program and the accompanying materials are made available under the terms of the eclipse public license (v )?2 0
epl-1.0           eclipse     this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
cc0-1.0           waived      to the extent possible under law .{1,80} has waived all copyright and related or neighboring rights
pddl-1.0          public      open data commons public domain dedication and licen[cs]e
ncsa              ncsa        university of illinois ncsa open source license
hpnd              documentation permission to use copy modify and distribute this software and its documentation for any purpose .{0,40}without fee is hereby granted
beerware          beer        as long as you retain this notice you can do whatever you want with this stuff .{0,120} buy me a beer
json              evil        the software shall be used for good not evil
proprietary       reserved    all rights reserved (unauthori[sz]ed copying|no part of this)
proprietary       confidential (proprietary and confidential|confidential and proprietary)
"""

#: Names of licences with their versions, then names alone.
NAMES = """
apache-2.0        apache      apache (software )?(public )?licen[cs]e (version |v )?(2 0|2|v2 0|v2)
apache-1.1        apache      apache (software )?licen[cs]e (version |v )?(1 1|v1 1)
apache-1.0        apache      apache (software )?licen[cs]e (version |v )?(1 0|v1 0)
agpl-3.0          affero      (gnu )?affero general public licen[cs]e (version |v )?(3 0|3|v3 0|v3)
agpl-3.0          agpl        (gnu )?agpl (version |v )?(3 0|3|v3 0|v3)
agpl-3.0          agplv3      (gnu )?agplv3( 0)?
agpl-1.0          affero      affero general public licen[cs]e (version |v )?(1 0|1|v1)
lgpl-2.1          lesser      (gnu )?lesser general public licen[cs]e (version |v )?(2 1|v2 1)
lgpl-3.0          lesser      (gnu )?lesser general public licen[cs]e (version |v )?(3 0|3|v3 0|v3)
lgpl-2.0          library     (gnu )?library general public licen[cs]e (version |v )?(2 0|2|v2 0|v2)
lgpl-2.1          lgpl        (gnu )?(lgpl (version |v )?(2 1|v2 1)|lgplv2 1)
lgpl-3.0          lgpl        (gnu )?(lgpl (version |v )?(3 0|3|v3 0|v3)|lgplv3( 0)?)
gpl-3.0           general     (gnu )?general public licen[cs]e (version |v )?(3 0|3|v3 0|v3)
gpl-2.0           general     (gnu )?general public licen[cs]e (version |v )?(2 0|2|v2 0|v2)
gpl-1.0           general     (gnu )?general public licen[cs]e (version |v )?(1 0|1|v1 0|v1)
gpl-3.0           gpl         (gnu )?(gpl (version |v )?(3 0|3|v3 0|v3)|gplv3( 0)?)
gpl-2.0           gpl         (gnu )?(gpl (version |v )?(2 0|2|v2 0|v2)|gplv2( 0)?)
gfdl-1.3          documentation (gnu )?free documentation licen[cs]e (version |v )?(1 3|v1 3)
gfdl-1.2          documentation (gnu )?free documentation licen[cs]e (version |v )?(1 2|v1 2)
gfdl-1.1          documentation (gnu )?free documentation licen[cs]e (version |v )?(1 1|v1 1)
mpl-2.0           mozilla     mozilla public licen[cs]e (version |v )?(2 0|v2 0|2)
mpl-1.1           mozilla     mozilla public licen[cs]e (version |v )?(1 1|v1 1)
mpl-1.0           mozilla     mozilla public licen[cs]e (version |v )?(1 0|v1 0)
mpl-2.0           mpl         mpl (version |v )?(2 0|v2 0|2)
epl-2.0           eclipse     eclipse public licen[cs]e (version |v )?(2 0|v2 0|2)
epl-1.0           eclipse     eclipse public licen[cs]e (version |v )?(1 0|v1 0|1)
cddl-1.1          distribution common development and distribution licen[cs]e (cddl )?(version |v )?(1 1|v1 1)
cddl-1.0          distribution common development and distribution licen[cs]e (cddl )?(version |v )?(1 0|v1 0)
cpl-1.0           common      common public licen[cs]e (version |v )?(1 0|v1 0)
eupl-1.2          european    european union public licen[cs]e (version |v )?(1 2|v1 2)
eupl-1.1          european    european union public licen[cs]e (version |v )?(1 1|v1 1)
osl-3.0           open        open software licen[cs]e (version |v )?(3 0|v3 0)
afl-3.0           academic    academic free licen[cs]e (version |v )?(3 0|v3 0)
afl-2.1           academic    academic free licen[cs]e (version |v )?(2 1|v2 1)
artistic-2.0      artistic    artistic licen[cs]e (version |v )?(2 0|v2 0)
artistic-1.0      artistic    artistic licen[cs]e (version |v )?(1 0|v1 0)
ofl-1.1           font        (sil )?open font licen[cs]e (ofl )?(version |v )?(1 1|v1 1)
bsl-1.0           boost       boost software licen[cs]e (version |v )?(1 0|v1 0)
busl-1.1          business    business source licen[cs]e (version |v )?(1 1|v1 1)
sspl-1.0          server      server side public licen[cs]e (version |v )?(1|v1)
elastic-2.0       elastic     elastic licen[cs]e (version |v )?(2 0|v2 0|2)
odbl-1.0          database    open database licen[cs]e (odbl )?(version |v )?(1 0|v1 0)
odc-by-1.0        commons     open data commons attribution licen[cs]e (version |v )?(1 0|v1 0)
upl-1.0           permissive  universal permissive licen[cs]e (version |v )?(1 0|v1 0)
blueoak-1.0.0     blue        blue oak model licen[cs]e (version |v )?1 0 0
mulan-2.0         mulan       mulan permissive software licen[cs]e (version |v )?(2|v2)
cecill-2.1        cecill      cecill (free software licen[cs]e agreement )?(version |v )?(2 1|v2 1)
cecill-b          cecill      cecill b
cecill-c          cecill      cecill c
zpl-2.1           zope        zope public licen[cs]e (version |v )?(2 1|v2 1)
php-3.01          php         php licen[cs]e (version |v )?(3 01|v3 01)
ms-pl             microsoft   microsoft public licen[cs]e( ms pl)?
ms-rl             microsoft   microsoft reciprocal licen[cs]e( ms rl)?
npl-1.1           netscape    netscape public licen[cs]e (version |v )?(1 1|v1 1)
apsl-2.0          apple       apple public source licen[cs]e (version |v )?(2 0|v2 0|2)
ecl-2.0           educational educational community licen[cs]e (version |v )?(2 0|v2 0)
lppl-1.3c         latex       latex project public licen[cs]e (version |v )?(1 3c|v1 3c)
openldap-2.8      openldap    openldap public licen[cs]e (version |v )?(2 8|v2 8)
qpl-1.0           public      q public licen[cs]e (version |v )?(1 0|v1 0)
ipl-1.0           ibm         ibm public licen[cs]e (version |v )?(1 0|v1 0)
spl-1.0           sun         sun public licen[cs]e (version |v )?(1 0|v1 0)
rpl-1.5           reciprocal  reciprocal public licen[cs]e (version |v )?(1 5|v1 5)
w3c               w3c         w3c software (notice and )?(document )?licen[cs]e
bsd-4-clause      bsd         (bsd 4 clause|4 clause bsd|four clause bsd|original bsd)( licen[cs]e)?
bsd-3-clause      bsd         (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-2-clause      bsd         (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( licen[cs]e)?
0bsd              bsd         (0bsd|zero clause bsd|bsd zero clause|0 clause bsd)( licen[cs]e)?
mit-0             mit         (mit no attribution|mit 0)( licen[cs]e)?
cc0-1.0           cc0         cc0( 1 0)?( universal)?( public domain dedication)?
"""

#: Creative Commons terms, by the words of their short and their long names.
COMMONS = {"by-nc-nd": "noncommercial no ?derivatives", "by-nc-sa": "noncommercial share ?alike", "by-nc": "noncommercial",
           "by-nd": "no ?derivatives", "by-sa": "share ?alike", "by": ""}
COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

#: Mentions without a version: the family is certain, the terms are not.
MENTIONS = """
apache            apache      (apache licen[cs]e|apache software licen[cs]e|apache licensed|asl 2)
agpl              affero      (gnu )?affero general public licen[cs]e
lgpl              general     (gnu )?(lesser|library) general public licen[cs]e
gpl               general     (gnu )?general public licen[cs]e
agpl              agpl        (gnu )?agpl( licen[cs]ed?)?
lgpl              lgpl        (gnu )?lgpl( licen[cs]ed?)?
gpl               gpl         (gnu gpl|gpl licen[cs]ed?|under the gpl)
gfdl              documentation (gnu )?free documentation licen[cs]e
mpl               mozilla     mozilla public licen[cs]e
epl               eclipse     eclipse public licen[cs]e
cddl              distribution common development and distribution licen[cs]e
eupl              european    european union public licen[cs]e
artistic          artistic    artistic licen[cs]e
ofl               font        (sil )?open font licen[cs]e
bsl-1.0           boost       boost software licen[cs]e
busl              business    business source licen[cs]e
sspl              server      server side public licen[cs]e
odbl              database    open database licen[cs]e
elastic           elastic     elastic licen[cs]e
zpl               zope        zope public licen[cs]e
php               php         php licen[cs]e
python            python      (python software foundation licen[cs]e|psf licen[cs]e|python licen[cs]e)
ruby              ruby        ruby licen[cs]e
perl              perl        same terms as perl( itself)?
vim               vim         vim licen[cs]e
openssl           openssl     openssl licen[cs]e
curl              curl        curl licen[cs]e
zlib              zlib        (zlib libpng|zlib)( licen[cs]e)
libpng            libpng      libpng licen[cs]e
ftl               freetype    freetype (project )?licen[cs]e
ijg               jpeg        independent jpeg group( s)? licen[cs]e
icu               icu         icu licen[cs]e
unicode           unicode     unicode licen[cs]e( agreement)?
x11               x11         x11 licen[cs]e
mit               expat       expat licen[cs]e
mit               mit         (mit licen[cs]e|mit licensed|licensed under mit|mit style licen[cs]e|licen[cs]e mit)
isc               isc         isc licen[cs]e
bsd               bsd         (bsd style )?bsd licen[cs]ed?
bsd               bsd         bsd (style|type) licen[cs]e
postgresql        postgresql  postgresql licen[cs]e
ncsa              ncsa        ncsa (open source )?licen[cs]e
wtfpl             wtfpl       wtfpl
unlicense         unlicense   unlicense
beerware          beerware    beerware( licen[cs]e)?
cc-by-nc          commons     creative commons non ?commercial
cc                commons     creative commons( attribution)?( licen[cs]e)?
public-domain     public      (in|into|to) the public domain
proprietary       proprietary proprietary licen[cs]e
open-source       open        open source licen[cs]e
"""


@dataclass(frozen=True)
class Signature:
    """A licence's label, the expression that finds it, the text it must hold, and how certain it is."""

    label: str
    keyword: str
    pattern: str
    certainty: float


def _table(text: str, certainty: float) -> list[Signature]:
    return [Signature(*line.split(None, 2), certainty) for line in text.strip().splitlines()]


def signatures() -> list[Signature]:
    """All signatures, the highest priority first.

    Tags such as ``SPDX-License-Identifier: MIT`` and links to Creative Commons deeds follow from
    the labels, so they are derived from them.
    """
    texts, names, mentions = _table(TEXTS, 1.0), _table(NAMES, 0.9), _table(MENTIONS, 0.6)
    commons = []
    for version in COMMONS_VERSIONS:
        words = version.replace(".", " ")
        for terms, long in COMMONS.items():
            short = terms.replace("-", " ")
            name = f"creative commons attribution{' ' if long else ''}{long}( {words}| licen[cs]e {words})"
            commons += [Signature(f"cc-{terms}-{version}", "creativecommons", f"creativecommons org licenses {short} {words}", 1.0),
                        Signature(f"cc-{terms}-{version}", f"cc {short} ", f"cc {short} (v )?{words}", 0.9),
                        Signature(f"cc-{terms}-{version}", "commons", name, 0.9)]
    commons += [Signature(f"cc-{terms}", f"cc {terms.replace('-', ' ')} ", f"cc {terms.replace('-', ' ')}", 0.6) for terms in COMMONS]
    labels = dict.fromkeys(s.label for s in texts + names + commons if s.label != "proprietary")
    tags = [Signature(label, "spdx", f"spdx licen[cs]e identifier {label.replace('-', ' ').replace('.', ' ')}", 1.0)
            for label in sorted(labels, key=lambda name: (-len(name), name))]
    return tags + texts + [s for s in commons if s.certainty > 0.6] + names + mentions + [s for s in commons if s.certainty <= 0.6]


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST, _LAST = "\x01", "\x02"  # never part of normalised words


def normalised(text: Column) -> Column:
    """Words of a text, A-Z in lower case, with one space before, between and after them.

    Words are runs of letters a-z, digits and characters outside ASCII.
    """
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def word_count(words: Column) -> Column:
    """Number of words in ``normalised`` text."""
    gaps = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "  ", 0).otherwise(gaps - 1).cast("long")


def _marked(marked: Column, test: Column) -> Column:
    """Positions of the words of a marked text that pass ``test``."""
    return F.filter(F.transform(F.split(F.trim(marked), " "), lambda w, i: F.when(test(w), i)), F.isnotnull)


def phrase_starts(words: Column, phrase: str) -> Column:
    """Positions of the words, from 0, at which a phrase starts in ``normalised`` text."""
    starts = _marked(F.regexp_replace(words, f"(?<= )(?={phrase} )", _FIRST), lambda w: F.startswith(w, F.lit(_FIRST)))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), starts).otherwise(F.array().cast("array<int>"))


def _detections(words: Column, rule: Column) -> Column:
    """First word, last word and rule of every match of a signature, from left to right."""
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit(f"{_FIRST}$0{_LAST}"))

    def pairs(marked: Column) -> Column:
        ends = F.arrays_zip(_marked(marked, lambda w: F.startswith(w, F.lit(_FIRST))).alias("first"),
                            _marked(marked, lambda w: F.endswith(w, F.lit(_LAST))).alias("last"))
        return F.transform(ends, lambda e: F.struct(e["first"].alias("first"), (-e["last"]).alias("before"), rule["rank"].alias("rank"),
                                                    rule["label"].alias("label"), rule["certainty"].alias("certainty")))

    return bound(marked, lambda m: F.when(F.contains(m, F.lit(_FIRST)), pairs(m)))


def license_spans(words: Column, rules: Sequence[Signature] | None = None, longest: int = 96) -> Column:
    """Array of ``first`` and ``last`` word, ``rank``, ``label`` and ``certainty`` of licence statements.

    ``words`` is ``normalised`` text.  A detection inside another is dropped; where two others
    overlap, the rule that stands earlier wins.  No signature may match more than ``longest``
    words, which is how far overlaps are looked for.  Texts without a statement have an empty array.
    """
    rows = [{"rank": i, **asdict(rule)} for i, rule in enumerate(signatures() if rules is None else rules)]
    kind = "rank int, label string, keyword string, pattern string, certainty double"
    table = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind.replace(' ', ':').replace(',:', ',')}>>")
    keywords = F.array(*[F.lit(k) for k in sorted({r["keyword"] for r in rows})])

    def found(words: Column) -> Column:
        present = F.filter(keywords, lambda k: F.contains(words, k))
        tried = bound(present, lambda present: F.when(F.size(present) > 0, F.filter(table, lambda r: F.array_contains(present, r["keyword"]))))
        return F.array_sort(F.flatten(F.filter(F.transform(tried, lambda r: _detections(words, r)), F.isnotnull)))

    def widest(all: Column) -> Column:
        """The longest detection at each first word."""
        return F.filter(all, lambda d, i: (i == 0) | (F.get(all, i - 1)["first"] != d["first"]))

    def outermost(all: Column) -> Column:
        """Those that no earlier one covers; each word starts at most one, so few can reach this far."""
        def covered(d: Column, i: Column) -> Column:
            start = F.greatest(i - longest, F.lit(0))
            return F.exists(F.slice(all, start + 1, i - start), lambda e: e["before"] <= d["before"])
        return F.filter(all, lambda d, i: ~covered(d, i))

    def ranked(all: Column) -> Column:
        """Those that overlap none of a higher priority."""
        def beaten(d: Column, i: Column) -> Column:
            near = F.slice(all, F.greatest(i - longest, F.lit(0)) + 1, F.lit(2 * longest + 1))
            return F.exists(near, lambda e: (e["rank"] < d["rank"]) & (e["first"] <= -d["before"]) & (d["first"] <= -e["before"]))
        return F.filter(all, lambda d, i: ~beaten(d, i))

    steps = bound(bound(bound(bound(words, found), widest), outermost), ranked)
    kept = F.transform(steps, lambda d: F.struct(d["first"].alias("first"), (-d["before"]).alias("last"), d["rank"].alias("rank"),
                                                 d["label"].alias("label"), d["certainty"].alias("certainty")))
    return F.coalesce(kept, F.array().cast("array<struct<first:int,last:int,rank:int,label:string,certainty:double>>"))


def phrase_places(words: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Array of ``first`` word and ``label`` of every place where a phrase stands, by phrase."""
    def places(phrase: str, label: str) -> Column:
        return F.transform(phrase_starts(words, phrase), lambda at: F.struct(at.alias("first"), F.lit(label).alias("label")))

    return F.concat(*[places(*named) for named in phrases.items()])
