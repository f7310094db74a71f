"""License statements in texts, found by ordered signature rules.

Rules are regular expressions over the lower-case words of a text. A rule is tried only
where its keyword stands. Detections overlap: within the notice "licensed under the GNU
General Public License, version 3" lies the name of the license and in that a shorter name.
Rules therefore have priorities, and a detection goes when one of higher priority, or a
longer one of the same, covers its whole interval.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.sources.tables import read_table

# In UTF-8 all bytes of other scripts are 0x80 or more, so words can be taken from bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IS_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
PHRASE_SCORE = 0.5

# Label, keyword (part of every spelling) and name of each license as words. '@' marks where the word "license" may
# stand and '#' where it does after names that are ordinary words; '~' marks where a notice tells the publisher.
NAMES = """
0bsd | bsd | (?:0 clause bsd|zero clause bsd|0bsd)@
afl-3.0 | academic | academic free@(?: version| v)? 3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public@~(?: version| v)? 3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:version |v)?3(?: 0)?@
apache-1.1 | apache | apache(?: software)?@(?: version| v)? 1 1
apache-2.0 | apache | apache(?: software)?@(?: version| v)? ?2(?: 0)?
artistic-1.0 | artistic | artistic@(?: version| v)? 1(?: 0)?
artistic-2.0 | artistic | artistic@(?: version| v)? 2(?: 0)?
beerware | beer | beer ?ware@
bsd | bsd | bsd(?: style)?@
bsd-2-clause | bsd | (?:simplified bsd|freebsd|bsd 2 clause|(?:2|two) clause bsd)@
bsd-3-clause | bsd | (?:(?:new|modified|revised) bsd|bsd 3 clause|(?:3|three) clause bsd)@
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|(?:4|four) clause bsd)@
bsl-1.0 | boost | boost software@(?: version| v)?(?: 1 0)?
busl-1.1 | business | business source@(?: version| v)? 1 1
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?@
cddl-1.0 | common | common development and distribution@(?: version| v)?(?: 1 0)?
cecill-2.1 | cecill | cecill(?: free software)?@(?: version| v)?(?: 2 1)?
cpl-1.0 | common | common public#(?: version| v)?(?: 1 0)?
ecl-2.0 | educational | educational community@(?: version| v)?(?: 2 0)?
elastic-2.0 | elastic | elastic#(?: version| v)? 2(?: 0)?
epl-1.0 | eclipse | eclipse public@(?: version| v)? 1(?: 0)?
epl-2.0 | eclipse | eclipse public@(?: version| v)? 2(?: 0)?
eupl-1.2 | european | european union public@(?: version| v)?(?: 1 2)?
gfdl-1.3 | documentation | (?:gnu )?free documentation@(?: version| v)?(?: 1 3)?
gpl-2.0 | general | (?:gnu )?general public@~(?: version| v)? 2(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v)?2(?: 0)?@
gpl-3.0 | general | (?:gnu )?general public@~(?: version| v)? 3(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v)?3(?: 0)?@
ipl-1.0 | ibm | ibm public@(?: version| v)?(?: 1 0)?
isc | isc | isc@
json | json | json#
lgpl-2.1 | lesser | (?:gnu )?lesser general public@~(?: version| v)? 2(?: 1)?
lgpl-2.1 | library | (?:gnu )?library general public@~(?: version| v)? 2(?: 1)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v)?2(?: 1)?@
lgpl-3.0 | lesser | (?:gnu )?lesser general public@~(?: version| v)? 3(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:version |v)?3(?: 0)?@
lppl-1.3 | latex | latex project public@(?: version| v)?(?: 1 3c?)?
mit | expat | expat@
mit | mit | mit@
mit-0 | mit | (?:mit no attribution|mit 0)@
mpl-1.1 | mozilla | mozilla public@(?: version| v)? 1 1
mpl-2.0 | mozilla | mozilla public@(?: version| v)? 2(?: 0)?
ms-pl | microsoft | microsoft public@
ms-rl | microsoft | microsoft reciprocal@
mulan-2.0 | mulan | mulan permissive software@(?: version| v)?(?: 2)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?@
odbl-1.0 | database | open (?:data commons open )?database@(?: version| v)?(?: 1 0)?
odc-by-1.0 | commons | open data commons attribution@(?: version| v)?(?: 1 0)?
ofl-1.1 | font | (?:sil )?open font@(?: version| v)?(?: 1 1)?
openssl | openssl | openssl#
osl-3.0 | open | open software#(?: version| v)?(?: 3 0)?
php-3.01 | php | php#(?: version| v)?(?: 3 01)?
postgresql | postgresql | postgresql#
psf-2.0 | python | python(?: software foundation)?#(?: version| v)?(?: 2)?
qpl-1.0 | public | q public@(?: version| v)?(?: 1 0)?
ruby | ruby | ruby#
sleepycat | sleepycat | sleepycat#
sspl-1.0 | server | server side public@(?: version| v)?(?: 1)?
unlicense | unlicense | unlicense
upl-1.0 | universal | universal permissive@(?: version| v)?(?: 1 0)?
vim | vim | vim#
w3c | w3c | w3c(?: software)?(?: notice and)?#
wtfpl | wtfpl | wtfpl@(?: version| v)?(?: 2)?
zlib | zlib | (?:zlib|zlib libpng)@
zpl-2.1 | zope | zope public@(?: version| v)?(?: 2 1)?
""".strip().splitlines()

# Terms of the Creative Commons licenses and their names as words. Without a version the last one is meant.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "1(?: 0)?", "2.0": "2(?: 0)?", "2.5": "2 5", "3.0": "3(?: 0)?", "4.0": "4(?: 0)?"}
for terms, title in CREATIVE_COMMONS.items():
    for version, number in CREATIVE_COMMONS_VERSIONS.items():
        given = f" (?:version |v)?{number}(?: (?:international|unported|generic))?"
        # The version stands before or after the word "license".
        places = f"(?:{given}@|@{given}{'|(?: international)?@' if version == '4.0' else ''})"
        NAMES += [
            f"cc-{terms}-{version} | creative | creative commons {title}{places}",
            f"cc-{terms}-{version} | cc by | cc {terms.replace('-', ' ')}{places}",
        ]

# How the texts of licenses begin: label, keyword and words.
TEXTS = """
apache-2.0 | reproduction | terms and conditions for use reproduction and distribution
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
isc | granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | granted | permission is granted to anyone to use this software for any purpose including commercial applications
""".strip().splitlines()
TEXT_PRIORITY, TEXT_SCORE = 4, 0.9

# How a text states a license: priority, score, and the words around its name or identifier. {name} is any name,
# {plain} one that is no ordinary word unless "license" follows, {named} one with that word.
TERMS = "(?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?"
STATEMENTS = (
    (5, 1.0, "spdx license identifier {id}"),
    (4, 0.95, f"licen[sc]ed under {TERMS}{{name}}"),
    (4, 0.95, f"(?:released|distributed|available|provided|published) under {TERMS}{{plain}}"),
    (4, 0.9, "(?:opensource org|spdx org) licenses {id}"),
    (3, 0.8, "licen[sc]e (?:is |type )?(?:an? |the )?{name}"),
    (2, 0.7, "{named}"),
)
# A further license, right after a statement.
FURTHER = (4, 0.9, "(?:and|or|and or) (?:an? |the )?{plain}")
NOTICE = "(?: as published by the free software foundation)?(?: either)?"

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, detections array<struct<label: string, first_word: int, end_word: int, score: double>>"
)


class Rule(NamedTuple):
    priority: int
    score: float
    label: str
    keyword: bytes
    pattern: bytes


class Detection(NamedTuple):
    first: int
    end: int
    priority: int
    score: float
    label: str


def license_rules(forms: Iterable[tuple[int, float, str]]) -> list[Rule]:
    """Every license in each of the ``forms`` of statement."""
    made = []
    for label, keyword, name in (re.split(r" \| ", line) for line in NAMES):
        identifier = " ".join(re.findall("[a-z0-9]+", label))
        name = name.replace("~", NOTICE)
        named = re.sub("[@#]", " licen[sc]e", name)
        words = {
            "name": re.sub("[@#]", "(?: licen[sc]e)?", name),
            "plain": name.replace("@", "(?: licen[sc]e)?").replace("#", " licen[sc]e"),
            "named": named,
        }
        # An identifier may stand for the name, unless it is an ordinary word too.
        short = {"id": identifier, "name": identifier} | ({"plain": identifier} if "#" not in name or " " in identifier else {})
        for priority, score, form in forms:
            for fill, word in ((words, keyword), (short, identifier)):
                if any(f"{{{field}}}" in form for field in fill):
                    made.append(Rule(priority, score, label, word.encode(), f"(?<= )(?:{form.format(**fill)})(?= )".encode()))
    return made


RULES = license_rules(STATEMENTS) + [
    Rule(TEXT_PRIORITY, TEXT_SCORE, label, keyword.encode(), f"(?<= ){words}(?= )".encode())
    for label, keyword, words in (line.split(" | ") for line in TEXTS)
]
RULES.sort(key=lambda rule: -rule.priority)
FURTHER_RULES = license_rules([FURTHER])


def matches(rules: list[Rule], words: bytes) -> list[tuple[int, int, Rule]]:
    return [(m.start(), m.end(), rule) for rule in rules if rule.keyword in words for m in re.finditer(rule.pattern, words)]


def detect(words: bytes) -> list[Detection]:
    """Detections of all rules in a text given as words between single blanks, most covered ones removed."""
    found = matches(RULES, words)
    if not found:
        return []
    ends = {end for _, end, _ in found}
    for further in sorted(matches(FURTHER_RULES, words)):
        if further[0] - 1 in ends:
            found.append(further)
            ends.add(further[1])
    # Words are counted by the blanks before them.
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.searchsorted(blanks, [start for start, _, _ in found]) - 1
    ends = np.searchsorted(blanks, [end for _, end, _ in found])
    kept, covers = [], []
    ordered = sorted(
        (Detection(int(a), int(b), rule.priority, rule.score, rule.label) for a, b, (_, _, rule) in zip(starts, ends, found)),
        key=lambda d: (d.first, -d.end, -d.priority),
    )
    for detection in ordered:
        # Furthest end of the detections of each priority that start no later.
        if not any(priority >= detection.priority and end >= detection.end for priority, end in covers):
            kept.append(detection)
        covers = [(p, e) for p, e in covers if p != detection.priority] + [
            (detection.priority, max([detection.end, *(e for p, e in covers if p == detection.priority)]))
        ]
    return kept


def scan_text(text: bytes) -> dict:
    """Phrases, labels, score and detections of one lower-case text."""
    words = b" " + b" ".join(WORD.findall(text)) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = words.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = words.find(b" " + phrase + b" ", at + 1)
    detections = detect(words)
    labels = base | {d.label for d in detections}
    out = {
        "n_base": len(places),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": max([d.score for d in detections] + [PHRASE_SCORE] * bool(places), default=0.0),
        "detections": [{"label": d.label, "first_word": d.first, "end_word": d.end, "score": d.score} for d in detections],
    }
    if places:
        out |= {"first_word": words.count(b" ", 0, min(places)), "last_word": words.count(b" ", 0, max(places))}
    return out


# Every statement has one of these: "license" in some form, "released under" and the like, or words of a license's text.
SIGNS = b"licen", b"under", *sorted({line.split(" | ")[1].encode() for line in TEXTS})
NOTHING = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "detections": []}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements in each text of ``docs`` (``doc_id``, ``text``), one row per row.

    Words are counted from 0. A null or empty text has no words, labels or detections and
    scores 0; repeated rows and missing ids are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start in range(0, len(texts), 500):
                part = [(text or b"").lower() for text in texts[start : start + 500]]
                # A zero byte, which is no part of a word, stands before every text.
                is_word = IS_WORD[np.frombuffer(b"\0" + b"\0".join(part), np.uint8)]
                begins = np.cumsum(is_word[1:] & ~is_word[:-1])
                ends = np.cumsum([len(text) + 1 for text in part]) - 2
                n_words = np.diff(np.where(ends >= 0, begins[np.maximum(ends, 0)] if len(begins) else 0, 0), prepend=0)
                rows = [NOTHING | (scan_text(text) if any(sign in text for sign in SIGNS) else {}) for text in part]
                columns = {name: [row[name] for row in rows] for name in NOTHING}
                ids = batch.column("doc_id").slice(start, len(part))
                table = {"doc_id": ids, "n_words": n_words} | columns
                yield pa.RecordBatch.from_pydict({name: table[name] for name in schema.names}, schema)

    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
        + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
        + [("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())])))]
    )
    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")
    return docs.select(*columns).mapInArrow(scan, FOUND)


def licenses_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
