"""Recognise licences by their sentences.

A text's sentences are normalised and looked up among known licence sentences,
which gives a list of sentence names in text order. Ordered rules then name the
licences: a rule applies where its sentences follow one another in that list, and
takes them, so a general rule can't claim what a special one has explained.
Sentences that put something under a licence by name, and SPDX lines, name theirs
themselves; one sentence may name several.
Licence sentences that no rule explains are returned as ``unexplained``.

Texts may wrap sentences over lines and put comment signs before them. Null, empty
and licence-free texts give empty lists. Repeated licences are named once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkrec.llm.corpus import prepare_session, read_corpus

# Licence sentences as they read after normalising (lower case, words and versions only), by name.
SENTENCES: dict[str, str] = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "apache-2-use": r"you may not use this file except in compliance with the licen[sc]e",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products",
    "cc0-waiver": r"to the extent possible under law .*waived all copyright and related or neighbou?ring rights",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
}


def _versioned(title: str, version: str, tail: str = "") -> str:
    """A licence's title with its version after it ('version 3', 'v3.0', '3') or before it ('version 3 of the')."""
    major, minor = version.split(".")
    number = rf"(?:version |v\.? ?)?{major}{r'(?:\.0)?' if minor == '0' else rf'\.{minor}'}(?![.\d])"
    publisher = r"(?:as published by the free software foundation (?:inc )?)?"
    return rf"(?:(?:{title}) ?{publisher}(?:either )?{number}|{number} of the (?:{title})){tail}"


_LATER = r"(?: of the licen[sc]e)?(?: as published by the free software foundation(?: inc)?)? or (?:at your (?:option|choice) )?(?:any )?(?:later|newer|higher|greater)"
_GNU = {
    "GPL": (r"(?:gnu )?(?:general public licen[sc]e(?: gpl)?|gpl)", ["2.0", "3.0"]),
    "LGPL": (r"(?:gnu )?(?:(?:lesser|library) (?:general public licen[sc]e|gpl)(?: lgpl)?|lgpl)", ["2.0", "2.1", "3.0"]),
    "AGPL": (r"(?:gnu )?(?:affero (?:general public licen[sc]e|gpl)(?: agpl)?|agpl)", ["3.0"]),
}
_CC = {
    "BY-NC-SA": r"(?:attribution non ?commercial share ?alike|by nc sa)",
    "BY-NC-ND": r"(?:attribution non ?commercial no ?deriv\w+|by nc nd)",
    "BY-NC": r"(?:attribution non ?commercial|by nc)",
    "BY-SA": r"(?:attribution share ?alike|by sa)",
    "BY-ND": r"(?:attribution no ?deriv\w+|by nd)",
    "BY": r"(?:attribution|by)",
}
_CC_TITLE = r"(?:creative commons|cc)(?: cc)? {}(?: cc by[a-z ]*?)?(?: (?:international|public))?(?: licen[sc]e)?"

# How sentences name a licence, by its SPDX identifier. The first that fits counts.
NAMES: dict[str, str] = {
    "MIT": r"(?:mit|expat|mit expat)(?: licen[sc]e|(?= and | or |$))",
    "ISC": r"isc(?: licen[sc]e|(?= and | or |$))",
    "Apache-2.0": _versioned(r"apache(?: software)?(?: licen[sc]e)?(?: asl)?", "2.0"),
    "BSD-3-Clause": r"(?:(?:(?:3|three) clause|new|revised|modified) bsd|bsd (?:3|three) clause)",
    "BSD-2-Clause": r"(?:(?:(?:2|two) clause|simplified) bsd|bsd (?:2|two) clause)",
    **{f"{k}-{v}-or-later": _versioned(title, v, _LATER) for k, (title, versions) in _GNU.items() for v in versions},
    **{f"{k}-{v}-only": _versioned(title, v) for k, (title, versions) in _GNU.items() for v in versions},
    **{f"MPL-{v}": _versioned(r"(?:mozilla public licen[sc]e(?: mpl)?|mpl)", v) for v in ("1.1", "2.0")},
    "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero|zero)(?![a-z0-9])",
    **{f"CC-{k}-{v}": _versioned(_CC_TITLE.format(words), v) for k, words in _CC.items() for v in ("4.0", "3.0", "2.5", "2.0", "1.0")},
    "Unlicense": r"unlicen[sc]e",
}
# Names that lack the version or variant, which no rule explains.
VAGUE: dict[str, str] = {
    **{f"{k.lower()}-any": title for k, (title, _) in _GNU.items()},
    "apache-any": r"apache(?: software)? licen[sc]e",
    "bsd-any": r"bsd",
    "mpl-any": r"(?:mozilla public licen[sc]e|mpl)",
    "cc-any": r"creative commons",
}

# Tried in this order; the sentences of a rule must follow one another.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["Apache-2.0-name", "apache-2-use"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-grant"]),
]
NAME = "-name"

# Every known sentence holds one of these, so texts without them need no further look.
SIGNS = ("licen", "permission", "redistribut", "neither the name", "under", "public domain", "subject to")

_KNOWN = {name: re.compile(rf"\b{pattern}\b") for name, pattern in SENTENCES.items()}
# What leads to a licence's name, with a word of denial if there is one.
_GRANT = re.compile(
    r"(?:\b(not|never|no longer|isn t|aren t) (?:be |been |yet )?)?"
    r"\b(?:(?:released|licen[sc]ed|distributed|redistribute|modify|available|published|provided|offered|shared|covered)(?: \w+){0,6}? under|subject to)\b"
)
_FILLER = r"(?: (?:the|a|an|either|both|of|terms|conditions|and|or|your|choice))*"
_LISTED = [(name, re.compile(rf"{_FILLER} (?:{pattern})(?![a-z0-9])(?: licen[sc]e\b)?")) for name, pattern in [*((f"{k}{NAME}", v) for k, v in NAMES.items()), *VAGUE.items()]]

_SPDX_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[A-Za-z0-9+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)", re.IGNORECASE)
_SPDX_CASE = {name.lower(): name for name in NAMES}

_COMMENT = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|--|;+|%+)?[ \t]*", re.MULTILINE)
# Notices put a colon or semicolon before these words, and the sentence goes on.
_GOES_ON = r"you\s+can\s+redistribute|either\s+version"
_END = re.compile(rf"(?<=[.!?])(?<!\bv\.)\s+|(?<=[:;])\s+(?!\s|{_GOES_ON})|\n\s*\n", re.IGNORECASE)
_OTHER = re.compile(r"[^a-z0-9.]+|\.(?!\d)")
_PLUS = re.compile(r"(?<=\d)\+")


def spdx_names(expression: str) -> list[str]:
    """The names of the licences in an SPDX expression; exceptions after WITH are left out."""
    names = []
    for word in re.sub(r"\s+WITH\s+\S+", "", expression, flags=re.IGNORECASE).replace("(", " ").replace(")", " ").split():
        if word.upper() in ("AND", "OR", "NONE", "NOASSERTION"):
            continue
        # GNU identifiers without an ending are the older form of '-only', those with '+' of '-or-later'.
        low = word.lower()
        forms = [low, f"{low}-only", low.replace("+", "-or-later")]
        names.append(next((_SPDX_CASE[x] for x in forms if x in _SPDX_CASE), word) + NAME)
    return names


def names_in_sentence(sentence: str) -> list[str]:
    """The names of the known licence sentences, and of the licences named, in a sentence."""
    plain = " ".join(_OTHER.sub(" ", _PLUS.sub(" or later ", sentence.lower())).split())
    found = [(m.start(), name) for name, known in _KNOWN.items() if (m := known.search(plain))]
    for grant in _GRANT.finditer(plain):
        at = grant.end()
        while not grant[1] and (next_one := next(((m, name) for name, listed in _LISTED if (m := listed.match(plain, at))), None)):
            found.append((at, next_one[1]))
            at = next_one[0].end()
    return [name for _, name in sorted(found)]


def sentence_names(text: str) -> list[str]:
    """The names of all licence sentences of a text, in order."""
    low = text.lower()
    if not any(sign in low for sign in SIGNS):
        return []
    names = []
    # Splitting by a pattern with one group gives text and SPDX expressions in turn.
    for i, part in enumerate(_SPDX.split(text)):
        if i % 2:
            names += spdx_names(part)
            continue
        for sentence in _END.split(_COMMENT.sub("", part)):
            low = " ".join(sentence.lower().split())
            if any(sign in low for sign in SIGNS):
                names += names_in_sentence(sentence)
    return names


def explain(names: list[str]) -> tuple[list[str], list[str]]:
    """The licences that the rules find, in text order, and the sentences left over."""
    found: dict[int, str] = {}
    rest: list[str | None] = list(names)
    for licence, rule in RULES:
        for at in range(len(rest) - len(rule) + 1):
            if rest[at : at + len(rule)] == rule:
                found[at] = licence
                rest[at : at + len(rule)] = [None] * len(rule)
    for at, name in enumerate(rest):
        if name and name.endswith(NAME):
            found[at], rest[at] = name.removesuffix(NAME), None
    return list(dict.fromkeys(found[at] for at in sorted(found))), [x for x in rest if x]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences``, the names of their ``sentences``, and those ``unexplained``."""
    prepare_session(docs.sparkSession)
    lists = ["licences", "sentences", "unexplained"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                names = sentence_names(text.as_py() or "")
                licences, unexplained = explain(names)
                rows.append((licences, names, unexplained))
            columns = [pa.array([r[i] for r in rows], pa.list_(pa.string())) for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *lists])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{x} array<string>" for x in lists))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan(read_corpus(spark, data_dir))
