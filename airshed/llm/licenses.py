"""Licence scan: ordered signature rules behind a keyword prefilter.

A text that holds none of the keywords is only counted. The others are
matched with every rule whose keyword they contain. Where detections overlap,
one that lies inside a detection of a higher or equal priority is dropped, so
"GNU Lesser General Public License v3" is not also reported as a mention of
the plain family.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.text import count_words, let, running

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence families: label, a keyword every name contains, a pattern of the
#: name in running text, and the identifier used in file headers. Keywords and
#: patterns are in lower case.
FAMILIES = [
    ("mit", "mit", r"mit", r"mit(?:-0)?"),
    ("mit", "expat", r"expat", r"expat"),
    ("apache", "apache", r"apache(?: software)?", r"apache-[12]\.[01]"),
    ("gpl", "gpl", r"(?:gnu )?gpl", r"gpl-[123]\.0(?:-only|-or-later|\+)?"),
    ("gpl", "general public", r"(?:gnu )?general public", r"gnu-gpl"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"lgpl-[23]\.[01](?:-only|-or-later|\+)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public", r"gnu-lgpl"),
    ("agpl", "agpl", r"(?:gnu )?agpl", r"agpl-[13]\.0(?:-only|-or-later|\+)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public", r"gnu-agpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation", r"gfdl-1\.[123](?:-only|-or-later)?"),
    ("bsd", "bsd", r"(?:[234]-clause |new |simplified |modified )?bsd", r"bsd-[0-4]-clause(?:-[a-z]+)?"),
    ("isc", "isc", r"isc", r"isc"),
    ("mpl", "mpl", r"mpl", r"mpl-[12]\.[01]"),
    ("mpl", "mozilla", r"mozilla public", r"mozilla-public"),
    ("epl", "eclipse", r"eclipse (?:public|distribution)", r"epl-[12]\.0"),
    ("eupl", "european union public", r"european union public", r"eupl-1\.[012]"),
    ("cddl", "common development", r"common development and distribution", r"cddl-1\.[01]"),
    ("cc0", "cc0", r"(?:creative commons )?cc0", r"cc0-1\.0"),
    ("cc-by-nc", "by-nc", r"(?:creative commons |cc )?by-nc(?:-sa|-nd)?", r"cc-by-nc(?:-sa|-nd)?-[1234]\.[05]"),
    ("cc-by-nc", "noncommercial", r"attribution-noncommercial(?:-sharealike|-noderivatives)?", r"by-noncommercial"),
    ("cc-by-sa", "by-sa", r"(?:creative commons |cc )?by-sa", r"cc-by-sa-[1234]\.[05]"),
    ("cc-by-nd", "by-nd", r"(?:creative commons |cc )?by-nd", r"cc-by-nd-[1234]\.[05]"),
    ("cc-by", "cc by", r"cc by", r"cc by [1234]\.[05]"),
    ("cc-by", "cc-by", r"cc-by", r"cc-by-[1234]\.[05]"),
    ("cc", "creative commons", r"creative commons(?: attribution)?", r"creative-commons"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?:/libpng)?", r"zlib"),
    ("boost", "boost software", r"boost software", r"boost-software"),
    ("boost", "bsl-1", r"bsl-1\.0", r"bsl-1\.0"),
    ("artistic", "artistic", r"artistic", r"artistic-[12]\.0"),
    ("python", "python software", r"python software foundation", r"python-software"),
    ("python", "psf", r"psf", r"(?:psf|python)-2\.0(?:\.1)?"),
    ("ofl", "open font", r"(?:sil )?open font", r"open-font"),
    ("ofl", "ofl", r"(?:sil )?ofl", r"ofl-1\.[01]"),
    ("odbl", "open database", r"open database", r"open-database"),
    ("odbl", "odbl", r"odbl", r"odbl-1\.0"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl", r"openssl"),
    ("php", "php", r"php", r"php-3\.0[1]?"),
    ("ruby", "ruby", r"ruby", r"ruby"),
    ("vim", "vim", r"vim", r"vim"),
    ("ms-pl", "microsoft public", r"microsoft public", r"ms-[pr]l"),
]

#: Before an identifier in file headers. It is the keyword of identifiers, as
#: many of them do not contain their family's.
HEADER = "spdx-license-identifier:"

#: How a family is named: priority, pattern with the family's name as {n} and
#: its identifier as {i}. Higher priorities are more certain.
FORMS = [
    (90, HEADER + r"\s*{i}"),
    (80, r"(?:re)?(?:licen[sc]ed|released|distributed|available)(?: for use)? under (?:the )?(?:terms of )?(?:the )?{n}(?:[ -]licen[sc]e)?(?:,? v(?:ersion)?\.?)?(?: ?\d(?:\.\d)*)?"),
    (75, r"(?:subject to|under|governed by) the terms (?:and conditions )?of the {n}(?:[ -]licen[sc]e)?"),
    (70, r"{n} licen[sc]e,? v(?:ersion)?\.? ?\d(?:\.\d)*"),
    (60, r"licen[sc]e:\s*{n}"),
    (50, r"{n}[ -]licen[sc]ed?"),
]

#: Licence texts and notices known by a sentence of their own.
NOTICES = [
    ("mit", 95, "permission is hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", 95, "permission to use", r"permission to use, copy, modify,? and(?:/or)? distribute this software"),
    ("bsd", 95, "redistribution and use", r"redistribution and use in source and binary forms"),
    ("gpl", 95, "free software foundation", r"under the terms of the gnu general public licen[sc]e as published by the free software foundation"),
    ("apache", 95, "apache.org/licenses", r"https?://www\.apache\.org/licenses/license-2\.0"),
    ("cc", 85, "creativecommons.org", r"https?://creativecommons\.org/(?:licenses|publicdomain)/[a-z-]+/\d\.\d"),
    ("unlicense", 95, "released into the public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", 70, "public domain", r"(?:dedicated to|placed in|released into|in) the public domain"),
    ("proprietary", 70, "all rights reserved", r"all rights reserved"),
    ("proprietary", 80, "proprietary and confidential", r"proprietary and confidential"),
]


def rules() -> list[dict]:
    """Every signature rule, most certain first: 6 forms for each family, and the notices."""
    made = [
        {"label": label, "priority": priority, "keyword": HEADER if form.startswith(HEADER) else keyword, "pattern": rf"(?<![a-z0-9])(?:{form.format(n=f'(?:{name})', i=f'(?:{ident})')})(?![a-z0-9])"}
        for priority, form in FORMS
        for label, keyword, name, ident in FAMILIES
    ]
    made += [{"label": label, "priority": priority, "keyword": keyword, "pattern": pattern} for label, priority, keyword, pattern in NOTICES]
    return sorted(made, key=lambda r: -r["priority"])


#: Every match of a phrase or rule contains one of these, so a text without them has none.
HINTS = ["licens", "licenc", "ed under ", "available under", "for use under", "the terms", "public domain", "permission", "redistribution", "creativecommons", "all rights", "proprietary and"]


def _intervals(text: Column, rule: Column) -> Column:
    """(label, priority, start, end) of each match of the rule: the text between
    matches and the matches themselves, laid end to end."""

    def place(found: Column) -> Column:
        between = F.slice(F.split(text, rule["pattern"], -1), 1, F.size(found))
        ends = running(F.zip_with(between, found, lambda b, f: F.length(b) + F.length(f)), "int", lambda a, b: a + b)
        return F.zip_with(
            ends,
            found,
            lambda end, f: F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), (end - F.length(f)).alias("start"), end.alias("end")),
        )

    return F.flatten(F.transform(F.filter(F.array(F.regexp_extract_all(text, rule["pattern"], F.lit(0))), lambda f: F.size(f) > 0), place))


def _outermost(found: Column) -> Column:
    """The detections that lie inside no other of a higher priority, and inside no
    longer one of the same, by start.

    Sorted by start, the longer and more certain first, a detection can only lie inside
    an earlier one. Of those, the one that reaches furthest decides, for each priority.
    """
    levels = sorted({r["priority"] for r in rules()})
    # Orders by end, then by how early the start is.
    reach = lambda d: F.shiftleft(d["end"].cast("long"), 31) - d["start"]
    reaches = lambda d: let(reach(d), lambda r: F.array(*[F.when(d["priority"] >= p, r) for p in levels]))
    furthest = lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y))

    def is_inside(d: Column, most: Column) -> Column:
        level = F.array_position(F.array(*map(F.lit, levels)), d["priority"]).cast("int")
        return F.coalesce(F.get(most, level) >= reach(d), F.lit(False)) | (F.get(most, level - 1) > reach(d))

    def keep(d: Column) -> Column:
        pairs = F.zip_with(d, running(F.transform(d, reaches), "array<bigint>", furthest), lambda x, most: F.when(~is_inside(x, most), x))
        return F.filter(pairs, lambda x: x.isNotNull())

    order = lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("less"), d["label"].alias("label"))
    restore = lambda d: F.struct(d["label"].alias("label"), (-d["less"]).alias("priority"), d["start"].alias("start"), (-d["back"]).alias("end"))
    return let(F.transform(F.array_sort(F.transform(found, order)), restore), keep)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of each document.

    ``docs`` has doc_id and text. Returns, for each of its rows: doc_id,
    n_words; n_base, first_word and last_word (how many places hold one of
    ``PHRASES`` as consecutive words, and the first and last of them, counted
    in words from 0, else null); base_labels and labels (comma-joined, those
    of the phrases, and those of the phrases and rules together); score (the
    best detection's certainty, 0 without any) and detections (label, priority,
    start and end in characters). Null and empty texts have no words and no
    labels. Repeated rows are scanned each; other columns are ignored.
    """
    names = "|".join(p.removesuffix(" license").replace(" ", f"{_GAP}+") for p in PHRASES)
    phrase = rf"(?<!{WORD[:-1]})(?:{names}){_GAP}+license(?!{WORD[:-1]})"
    words = lambda c: count_words(c, f"{_GAP}+")
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<label:string,priority:int,keyword:string,pattern:string>>")
    low = F.lower("text")
    hinted = reduce(or_, [F.contains(low, F.lit(h)) for h in HINTS])
    named = F.transform("places", lambda p: F.when(p.startswith("mit"), "mit").when(p.startswith("apache"), "apache").otherwise("gpl"))
    n_base, best = F.size("places"), F.array_max(F.transform("detections", lambda d: d["priority"]))
    rest = F.split("low", phrase, -1)
    last = F.col("n_words") - words(F.element_at(rest, -1)) - words(F.element_at("places", -1))
    return (
        docs.select("doc_id", words(F.col("text")).alias("n_words"), F.when(hinted, F.translate("text", _UPPER, _UPPER.lower())).otherwise("").alias("low"))
        .withColumn("places", F.regexp_extract_all("low", F.lit(phrase), F.lit(0)))
        .withColumn("likely", F.when(F.col("low") != "", F.filter(table, lambda r: F.contains(F.col("low"), r["keyword"]))).otherwise(F.array()))
        .withColumn("found", F.flatten(F.transform("likely", lambda r: _intervals(F.col("low"), r))))
        .withColumn("detections", _outermost(F.col("found")))
        .select(
            "doc_id",
            "n_words",
            n_base.cast("long").alias("n_base"),
            F.when(n_base > 0, words(F.element_at(rest, 1))).alias("first_word"),
            F.when(n_base > 0, last).alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(F.concat(named, F.transform("detections", lambda d: d["label"])))), ",").alias("labels"),
            (F.greatest(F.coalesce(best, F.lit(0)), F.when(n_base > 0, 50).otherwise(0)) / 100).alias("score"),
            "detections",
        )
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet")).drop("detections")
