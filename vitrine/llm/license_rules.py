"""Licences recognised from their names in notices and from the sentences of their texts.

Texts are split into normalised sentences. A notice is a lead-in, such as
"this project is licensed under", with the name of a licence; sentences of
licence texts have patterns of their own. The identifiers found in a text, in
order, are matched against the ordered rules of each licence. All of it is one
SQL projection. Other wordings and licences can be passed in as tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# what stands before the name of a licence that applies: some words may lie between, or none after a label
_LEAD = (
    r"\b(?:(?:licen[sc]ed|released|(?:re)?distributed?|modify it|published|available|provided|covered|offered|shared|used)(?: \S+){0,8}? under|governed by|subject to|under the terms)\b"
)
_LABEL = r"\blicen[sc]ed?(?: identifier| as| is)?(?: the| gnu| a)*"

# a licence denied: "is not licensed under the", "may not be distributed under"; what follows "but" applies again ("but under the")
_DENIED = (
    r"\b(?:not|never|no longer|[a-z]+n t)(?: (?:be|been|being|yet|currently|itself))?"
    r" (?:(?:licen[sc]ed|released|(?:re)?distributed|published|available|provided|covered|offered|shared)(?: \S+){0,8}? under|governed by|subject to)\b.*?(?= but | instead |$)"
)


def _gnu_names() -> list[tuple[str, str]]:
    """The GNU licences by version, each alone or with later versions, and without a version."""
    between = r"(?: l?a?gpl| licen[sc]e| as published by the free software foundation| either)*(?: version)?[ v.]*"
    later = r"(?:\+| (?:\S+ ){0,8}?(?:later|newer)\b)"
    names = []
    for licence, name, versions in (
        ("AGPL", r"(?:affero general public licen[sc]e|agpl)", ("3.0",)),
        ("LGPL", r"(?:(?:lesser|library) general public licen[sc]e|lgpl)", ("2.0", "2.1", "3.0")),
        ("GPL", r"(?:(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e|gpl)", ("1.0", "2.0", "3.0")),
    ):
        for version in versions:
            exact = name + between + _number(version)
            names += [(f"{licence}-{version}-or-later", exact + later), (f"{licence}-{version}-only", f"{exact}(?!{later})")]
        names.append((licence, rf"{name}(?!{between}\d)"))
    return names


def _creative_commons_names() -> list[tuple[str, str]]:
    """The Creative Commons licences by version, and without one."""
    nc, sa, nd = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv\w*)"
    between = r"(?: international| unported| generic| public| licen[sc]e)*(?: version)?[ v.]*"
    names = []
    for licence, terms in (("BY-NC-SA", nc + sa), ("BY-NC-ND", nc + nd), ("BY-NC", nc), ("BY-SA", sa), ("BY-ND", nd), ("BY", "")):
        name = rf"(?:cc|creative ?commons(?:.org licenses)?) (?:by|attribution){terms}\b(?!{nc}|{sa}|{nd})"
        names += [(f"CC-{licence}-{v}", name + between + _number(v)) for v in ("4.0", "3.0", "2.5", "2.0", "1.0")]
        names.append((f"CC-{licence}", rf"{name}(?!{between}\d)"))
    return names


def _number(version: str) -> str:
    """A version number; a last ``.0`` may be missing."""
    whole, _, part = version.partition(".")
    return whole + (r"(?:\.0)?" if part == "0" else rf"\.{part}") + r"(?!\.?\d)"


# licences and patterns of their names, as they read once normalised
NAMES = (
    ("Apache-2.0", r"apache(?: software)?(?: licen[sc]e)?(?: version)?[ v.]*" + _number("2.0")),
    ("Apache-1.1", r"apache(?: software)?(?: licen[sc]e)?(?: version)?[ v.]*" + _number("1.1")),
    ("MIT", r"(?:mit|expat)(?= licen[sc]e| x11| expat| or\b| and\b|\.?$)"),
    ("ISC", r"isc(?= licen[sc]e| or\b| and\b|\.?$)"),
    ("BSD-2-Clause", r"(?:(?:bsd 2|2|two) clause(?: bsd)?|(?:simplified|freebsd) bsd|freebsd licen[sc]e)\b"),
    ("BSD-3-Clause", r"(?:(?:bsd 3|3|three) clause(?: bsd)?|(?:new|modified|revised) bsd)\b"),
    ("MPL-1.1", r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version)?[ v.]*" + _number("1.1")),
    ("MPL-2.0", r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?(?: version)?[ v.]*" + _number("2.0")),
    ("EPL-1.0", r"(?:eclipse public licen[sc]e|epl)(?: version)?[ v.]*" + _number("1.0")),
    ("EPL-2.0", r"(?:eclipse public licen[sc]e|epl)(?: version)?[ v.]*" + _number("2.0")),
    ("BSL-1.0", r"boost software licen[sc]e\b"),
    ("Zlib", r"zlib(?: libpng)? licen[sc]e\b"),
    ("Unlicense", r"unlicense\b"),
    ("CC0-1.0", r"(?:cc0|creative commons zero)\b"),
    *_gnu_names(),
    *_creative_commons_names(),
)

# patterns for the beginnings of sentences in public licence texts
SENTENCES = (
    ("all-rights", r"(?:copyright .*)?all rights reserved\.?$"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-copyright", r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software"),
    ("isc-grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd-grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted\.?$"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", r"redistributions of source code must retain the (?:above )?copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the (?:above )?copyright notice"),
    ("bsd-advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-names", r"(?:neither )?the names? .*\bused to endorse or promote products derived from this software"),
    ("unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("apache-2-title", r"apache license version 2\.0 january 2004"),
    ("gpl-2-title", r"gnu general public license version 2 june 1991"),
    ("gpl-3-title", r"gnu general public license version 3 29 june 2007"),
    ("lgpl-2.1-title", r"gnu lesser general public license version 2\.1 february 1999"),
    ("lgpl-3-title", r"gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3-title", r"gnu affero general public license version 3 19 november 2007"),
    ("mpl-2-title", r"mozilla public license version 2\.0$"),
)

# a licence applies where the sentences of one of its rules follow each other; longer rules stand before their beginnings
RULES = (
    ("MIT", ("mit-grant", "mit-copyright")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Unlicense", ("unlicense-grant",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-2.0-only", ("gpl-2-title",)),
    ("GPL-3.0-only", ("gpl-3-title",)),
    ("LGPL-2.1-only", ("lgpl-2.1-title",)),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("AGPL-3.0-only", ("agpl-3-title",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("all-rights-reserved", ("all-rights",)),
)


def sentences(text: Column) -> Column:
    """Normalised sentences of a text, in order: lower case, words of letters and digits, single spaces.

    A sentence ends at ``. ! ? : ;`` before white space or at a line break,
    unless the next line goes on in lower case or within the name of a
    licence; comment marks before it do not count. ``License:``, ``v. 2`` and
    ``; either version`` do not end one.
    """
    goes_on = r"[a-z(\"]|(?:Licen[sc]e|General|Lesser|Affero|Public|Software|Foundation|Version|Attribution)\b(?!:|[ \t\r]*(?:\n|$))"
    flowing = F.regexp_replace(text, rf"(?<![.!?:\s])[ \t\r]*\n[ \t]*(?:(?:[/*#;%!]+|--+)[ \t]*)?(?={goes_on})", " ")
    end = r"[.!?:;](?<!licen[sc]e:|identifier:|[ ,]v\.)(?!(?<=;)\s+either version)[.!?:;]*(?=\s|$)"
    ended = F.regexp_replace(F.lower(flowing), rf"{end}|[\r\n]+", "\n")
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}.+\n]+", " ")
    return F.split(words, r" ?\n[ \n]*")


def known_sentences(text: Column, names: Sequence[tuple[str, str]] = NAMES, known: Sequence[tuple[str, str]] = SENTENCES) -> Column:
    """Identifiers of the licence sentences in a text, in order; a notice has the licence's with ``-notice`` added.

    A notice that denies a licence ("not licensed under ...") gives none.
    """
    patterns = [(identifier, f"^(?:{pattern})") for identifier, pattern in known]
    patterns += [(f"{licence}-notice", f"(?:{_LEAD}(?: \\S+){{0,12}}?|{_LABEL}) (?:{pattern})") for licence, pattern in names]
    likely = "|".join([_LEAD, _LABEL + " ", *(f"^(?:{pattern})" for _, pattern in known)])
    found = F.filter(F.transform(sentences(text), lambda s: F.trim(s)), lambda s: s.rlike(likely))
    found = F.transform(found, lambda s: F.regexp_replace(s, _DENIED, "licensed"))
    return F.flatten(F.transform(found, lambda s: F.array_compact(F.array(*(F.when(s.rlike(p), F.lit(i)) for i, p in patterns)))))


def scan_licenses(
    docs: DataFrame, names: Sequence[tuple[str, str]] = NAMES, known: Sequence[tuple[str, str]] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES
) -> DataFrame:
    """``doc_id, sentences, licenses`` for every row of ``docs(doc_id, text, ...)``.

    ``sentences`` lists the identifiers found, ``licenses`` each licence once:
    first those of notices in the order of ``names``, then those of the rules.
    A rule that a longer one contains counts only where it also stands outside
    it. Both are empty for texts without licence sentences and for null texts.

    ``names`` holds licences and patterns of their names, ``known`` identifiers
    and patterns for the beginnings of sentences; both are regular expressions
    over normalised sentences. A licence may have several rows in each table.
    """
    found = docs.select("doc_id", F.coalesce(known_sentences(F.col("text"), names, known), F.array().cast("array<string>")).alias("sentences"))
    hits = [F.when(F.array_contains("sentences", f"{licence}-notice"), F.lit(licence)) for licence, _ in names]
    left = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    for licence, rule in rules:
        sought = " " + "  ".join(rule) + " "
        hits.append(F.when(left.contains(sought), F.lit(licence)))
        left = F.replace(left, F.lit(sought), F.lit("|"))
    return found.select("doc_id", "sentences", F.array_distinct(F.array_compact(F.array(*hits))).alias("licenses"))


def document_licenses(spark, root: str) -> DataFrame:
    """Licences named in the documents of the table folder ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
