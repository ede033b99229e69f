"""License detection by ordered signature rules, in built-in expressions only.

A text becomes its words, lower-cased and set apart by single spaces.  A rule is
a regex over those words with a keyword that each of its matches holds; rules
run only on texts that hold their keyword.  Where matches overlap, one that lies
inside another of the same or a stronger rule gives way.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.license_texts import TEXT_SIGNATURES

#: Phrases that are always reported, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label prefix, keyword, regex of the name, versions.
FAMILIES = (
    ("apache", "apache", "apache (?:software )?license", ("1.0", "1.1", "2.0")),
    ("gpl", "gnu", "gnu (?:general public license|gpl)", ("1.0", "2.0", "3.0")),
    ("lgpl", "gnu", "gnu (?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    ("agpl", "affero", "(?:gnu )?affero general public license", ("1.0", "3.0")),
    ("gfdl", "gnu", "gnu free documentation license", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "mozilla public license", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", "eclipse public license", ("1.0", "2.0")),
    ("cddl", "common development", "common development and distribution license", ("1.0", "1.1")),
    ("cpl", "common public", "common public license", ("1.0",)),
    ("eupl", "european union", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("osl", "open software", "open software license", ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("afl", "academic free", "academic free license", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", "artistic license", ("1.0", "2.0")),
    ("bsl", "boost", "boost software license", ("1.0",)),
    ("odbl", "open database", "open database license", ("1.0",)),
    ("python", "python", "python (?:software foundation )?license", ("2.0",)),
    ("zpl", "zope", "zope public license", ("1.1", "2.0", "2.1")),
    ("php", "php", "php license", ("3.0", "3.01")),
    ("mit", "mit license", "mit license", ()),
    ("isc", "isc license", "isc license", ()),
    ("bsd", "bsd", "(?:[234] clause )?bsd license", ()),
    ("zlib", "zlib", "zlib license", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl", "wtfpl", ()),
)
#: Creative Commons: words of the element codes, and how they are spelt out.
CREATIVE_COMMONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s?",
    "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Short names that stand with a version (``GPLv3``, ``LGPL-2.1``, ``Apache-2.0``); each is its family's label too.
SHORT_NAMES = ("apache", "gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl")

GRANT = "(?:licen[cs]ed|released|distributed|available|published|offered) under (?:the )?(?:terms of (?:the )?)?"


@dataclass(frozen=True)
class Rule:
    """``strength`` (0 to 1) is how sure a match is; of rules that match the same words the stronger one stays."""

    label: str
    keyword: str
    pattern: str
    strength: float


def license_rules() -> list[Rule]:
    """All signature rules, strongest first."""
    rules = []

    def add(label: str, keyword: str, name: str, version: str | None, identifier: str | None) -> None:
        number = "" if version is None else " (?:version |v ?)?" + version.removesuffix(".0").replace(".", " ") + (
            "(?: 0)?" if version.endswith(".0") else "")
        label = label if version is None else f"{label}-{version}"
        later = "(?: or (?:any )?later(?: version)?)?" if version else ""
        if identifier:
            rules.append(Rule(label, "spdx", f"spdx license identifier {identifier}", 1.0))
        rules.append(Rule(label, keyword, GRANT + name + number + later, 0.95 if version else 0.9))
        rules.append(Rule(label, keyword, name + number + later, 0.8 if version else 0.6))

    for label, keyword, name, versions in FAMILIES:
        for version in (*versions, None):
            add(label, keyword, name, version, " ".join([label, *(version or "").split(".")]).strip())
            if version and label in SHORT_NAMES:
                major, minor = version.split(".")
                # A bare "Apache 2" may be the server, as is every name with a third number.
                rest = "(?: 0)?" if minor == "0" and label != "apache" else f" {minor}"
                rules.append(Rule(f"{label}-{version}", label, f"{label} ?(?:version |v ?)?{major}{rest}(?! [0-9])", 0.75))
    for code, spelt in CREATIVE_COMMONS.items():
        for version in (*CREATIVE_COMMONS_VERSIONS, None):
            label, words = "cc-" + code.replace(" ", "-"), "cc " + code
            add(label, " cc ", words, version, " ".join([words, *(version or "").split(".")]).strip())
            add(label, "creative commons", "creative commons " + spelt, version, None)
    rules += [Rule("mit", "under", GRANT + "mit", 0.7), Rule("bsd-2-clause", "bsd", "bsd 2 clause(?: license)?", 0.8),
              Rule("bsd-3-clause", "bsd", "bsd 3 clause(?: license)?", 0.8),
              Rule("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", 0.8),
              Rule("public-domain", "public domain", "(?:dedicated to|released into|in) the public domain", 0.7),
              Rule("proprietary", "proprietary", "proprietary and confidential", 0.7),
              Rule("proprietary", "without", "(?:may|must) not be (?:copied|reproduced|distributed)(?: \\S+){0,6} without", 0.6),
              Rule("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}", 0.5)]
    rules += [Rule(label, keyword, pattern, strength) for label, keyword, strength, pattern in TEXT_SIGNATURES]
    return sorted(dict.fromkeys(rules), key=lambda r: -r.strength)


def spaced_words(text: Column) -> Column:
    """The text's words (runs of ASCII letters and digits and of all characters beyond ASCII), A-Z lower-cased, with one
    space before, between and behind them."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """``struct(first word, last word)`` of every match: the text is cut before each and the words before it counted."""
    cut = F.split(F.regexp_replace(words, pattern, F.lit("\x01$0\x02")), "\x01")
    found = F.aggregate(
        F.slice(cut, 2, F.size(cut)),
        F.struct(_spaces(cut[0]).alias("before"), F.array().cast("array<struct<first:int,last:int>>").alias("places")),
        lambda seen, part: F.struct(
            (seen["before"] + _spaces(part)).alias("before"),
            F.concat(seen["places"], F.array(F.struct(
                (seen["before"] - 1).alias("first"),
                (seen["before"] - 1 + _spaces(F.substring_index(part, "\x02", 1))).alias("last")))).alias("places")))
    return found["places"]


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License notices of every whole text.

    ``id_column``, ``n_words``, ``n_base``, ``first_word`` and ``last_word`` (the
    places of the base phrases, words counted from 0), ``base_labels``,
    ``labels``, ``score`` (the strongest detection; 0.5 for base phrases alone)
    and ``detections`` (``label``, ``first``, ``last``, ``strength``).

    Null, empty and blank texts have no words and no labels.  Repeated rows give
    equal results, other columns are not read, and an empty table gives no rows.
    """
    rules = license_rules()
    known = F.from_json(F.lit(json.dumps([asdict(r) | {"pattern": f"(?<= ){r.pattern}(?= )"} for r in rules])),
                        "array<struct<label:string,keyword:string,pattern:string,strength:double>>")
    keywords = F.array(*(F.lit(k) for k in sorted({r.keyword for r in rules})))
    phrases = "|".join(BASE_PHRASES)

    words = documents.select(F.col(id_column).alias("id"),
                             spaced_words(F.coalesce(F.col(text_column), F.lit(""))).alias("words"))
    has = lambda part: F.contains(F.col("words"), part)
    base = [F.when(has(F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in BASE_PHRASES.items()]
    gated = words.select("id", "words", F.array_sort(F.array_compact(F.array(*base))).alias("base"),
                         F.filter(keywords, has).alias("keywords"))
    cut = F.when(F.size("base") > 0, F.split(F.regexp_replace("words", f"(?<= )(?:{phrases})(?= )", "\x01$0"), "\x01"))
    matches = F.flatten(F.transform(
        F.filter(known, lambda rule: F.array_contains(F.col("keywords"), rule["keyword"])),
        lambda rule: F.transform(_places(F.col("words"), rule["pattern"]), lambda place: F.struct(
            rule["label"].alias("label"), place["first"].alias("first"), place["last"].alias("last"),
            rule["strength"].alias("strength")))))
    found = gated.select("id", "words", "base", cut.alias("cut"), F.when(F.size("keywords") > 0, matches).alias("matches"))
    inside = lambda a, b: (b["first"] <= a["first"]) & (b["last"] >= a["last"]) & (b["strength"] >= a["strength"]) & (
        (b["strength"] > a["strength"]) | (b["last"] - b["first"] > a["last"] - a["first"]))
    detections = F.coalesce(F.filter("matches", lambda a: ~F.exists("matches", lambda b: inside(a, b))),
                            F.array().cast("array<struct<label:string,first:int,last:int,strength:double>>"))
    told = found.withColumn("detections", detections)
    labels = F.array_sort(F.array_union("base", F.transform("detections", lambda d: d["label"])))
    return told.select(
        F.col("id").alias(id_column), (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.coalesce(F.size("cut") - 1, F.lit(0)).cast("long").alias("n_base"),
        (_spaces(F.col("cut")[0]) - 1).cast("long").alias("first_word"),
        (_spaces(F.col("words")) - _spaces(F.element_at("cut", -1)) - 1).cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["strength"])), F.lit(0.0)),
                   F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"), "detections")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
