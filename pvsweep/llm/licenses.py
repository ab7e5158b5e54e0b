"""Which licenses a text names, grants or quotes, by ordered signature rules.

The rules are regular expressions over the words of a text (``license_rules.txt``), and each group of
rules runs only on texts that hold its keyword. Several rules often match the same place: the
wording of a license holds its name, and "GNU General Public License, version 3" holds "GNU General
Public License". A match is dropped if it lies inside a match of a stronger kind, or inside a longer
one of its own kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvsweep.llm.tables import read_table

# Kinds of rules with their strength and how sure a match is. Tags are SPDX lines, phrases are given by the caller.
KINDS = {"tag": (4, 1.0), "text": (3, 1.0), "phrase": (2, 0.9), "notice": (2, 0.9), "name": (1, 0.6), "hint": (0, 0.2)}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# What a byte becomes before a text is split at blanks: words are letters, digits and all characters beyond ASCII.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
FOUND = "n_words long, found array<struct<label:string,kind:string,first:long,words:long,kept:boolean>>"


class Rule(NamedTuple):
    kind: str
    label: str
    pattern: re.Pattern[bytes]


def whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")


@cache
def standard_rules() -> dict[bytes, list[Rule]]:
    """The rules of ``license_rules.txt`` by keyword, and one for the SPDX tag of each of their labels."""
    groups, rules = {}, []
    for line in files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines():
        if line.startswith("["):
            rules = groups.setdefault(line.strip("[]").encode(), [])
        elif line and not line.startswith("#"):
            kind, label, pattern = line.split(" ", 2)
            rules.append(Rule(kind, label, whole_words(pattern)))
    labels = dict.fromkeys(rule.label for rules in groups.values() for rule in rules)
    tag = r"spdx license identifier {}(?: 0)?(?: clause| only| or later| \d 0)?(?! \d)"
    groups[b"spdx license identifier"] = [Rule("tag", label, whole_words(tag.format(re.sub(r"\W", " ", label)))) for label in labels]
    return groups


def contained(first: np.ndarray, end: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Whether each match lies inside a stronger one, or a longer or earlier equal one of the same strength."""
    inside = np.zeros(len(first), dtype=bool)
    starts, reach = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for level in np.unique(strength)[::-1]:
        at = np.flatnonzero(strength == level)
        at = at[np.lexsort((-end[at], first[at]))]
        before = np.searchsorted(starts, first[at], "right") - 1
        if len(starts):
            inside[at] = (before >= 0) & (reach[before] >= end[at])
        inside[at[1:]] |= np.maximum.accumulate(end[at])[:-1] >= end[at[1:]]
        both = np.concatenate((starts, first[at]))
        order = np.argsort(both, kind="stable")
        starts, reach = both[order], np.maximum.accumulate(np.concatenate((reach, end[at]))[order])
    return inside


def scan_text(text: str | None, groups: Mapping[bytes, list[Rule]]) -> tuple[int, list[tuple]]:
    """Number of words, and the matches as ``(label, kind, first word, words, kept)`` in the order of the text."""
    split = (text or "").encode().translate(WORD_BYTES).split()
    words = b" ".join(split)
    found = [(m.start(), m.end(), rule) for key, rules in groups.items() if key in words for rule in rules for m in rule.pattern.finditer(words)]
    if not found:
        return len(split), []
    blanks = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    first, end = (np.searchsorted(blanks, [m[k] for m in found]) for k in (0, 1))
    end += 1
    inside = contained(first, end, np.array([KINDS[rule.kind][0] for *_, rule in found]))
    rows = [(rule.label, rule.kind, int(a), int(b - a), not drop) for (*_, rule), a, b, drop in zip(found, first, end, inside)]
    return len(split), sorted(rows, key=lambda row: row[2])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] | None = None) -> DataFrame:
    """``doc_id, n_words, found``: the license statements of every whole text.

    ``phrases`` adds phrases of one's own, written in lower-case words, with their labels. ``found``
    lists every match, those inside better ones with ``kept`` false. Null text has no words, texts
    without a license have an empty list, repeated rows are scanned alike, other columns are ignored,
    and an empty table gives an empty result.
    """
    given = {phrase.encode(): [Rule("phrase", label, whole_words(re.escape(phrase)))] for phrase, label in (phrases or {}).items()}

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        groups = [*given.items(), *standard_rules().items()]
        merged = {}
        for key, rules in groups:
            merged.setdefault(key, []).extend(rules)
        for texts in batches:
            yield pd.DataFrame([scan_text(text, merged) for text in texts], columns=["n_words", "found"])

    return docs.select("doc_id", F.pandas_udf(scan, FOUND)("text").alias("scan")).select("doc_id", "scan.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document; the ``n_base`` columns cover the phrases of ``PHRASES`` alone."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), PHRASES)
    base = F.filter("found", lambda m: m["kind"] == "phrase")
    firsts = F.transform(base, lambda m: m["first"])
    labels = F.transform(F.filter("found", lambda m: m["kept"] | (m["kind"] == "phrase")), lambda m: m["label"])
    sure = F.create_map(*[F.lit(x) for kind, (_, score) in KINDS.items() for x in (kind, score)])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda m: m["label"]))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: sure[m["kind"]])), F.lit(0.0)).alias("score"),
    )
