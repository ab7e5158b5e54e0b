"""SpotSigs fingerprints: short chains of content words behind common words.

Common words such as "the" or "und" occur all over running text but hardly in menus and
boilerplate. Each place where one is followed by a content word starts a signature: the common
word and the next content words. Inside a long run without common words, as in word lists, code and
other languages, content words chosen by their hash start signatures too, so that all parts of a
text count. The set of signatures is the fingerprint of a text, and the likeness of two texts is
the Jaccard likeness of their sets.

Sets fall into partitions by their length. A set can only be like another one of similar
length, so sets of distant partitions are told apart without comparing them.

Everything here is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common short words of English, French, German and Spanish.
ANCHORS = (
    "the of and to a in is that it for was on with as be by this at are from "
    "de la le et les des en un du une que est pour au dans qui par sur pas avec "
    "der und die zu den von das sich mit für auf ist im nicht dem ein eine als "
    "el los se del y por las con una no su para es lo al"
).split()
CHAIN = 3  # content words in a signature
TOKEN = r"[\p{L}\p{N}]++"


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def signatures(text: Column, anchors=tuple(ANCHORS), chain: int = CHAIN) -> Column:
    """The distinct signatures of a whole text as a sorted array of 64-bit hashes.

    The start of a text counts as a common word, so every text with a content word has a
    signature; a chain that meets the end is shorter. A text of common words only has one
    signature for all of them, and a null or blank text has none. Case does not matter.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    # A word is a number from here on: odd if it is a common word, else even.
    numbers = F.transform(tokens, lambda w: F.xxhash64(w).bitwiseAND(-2).bitwiseOR(w.isin(*anchors).cast("long")))

    def spots(words: Column) -> Column:
        content = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).bitwiseAND(1) == 0)

        def chains(places: Column) -> Column:
            def start(place: Column, k: Column) -> Column:
                before = F.coalesce(F.get(words, place - 1), F.lit(1))
                # In a run of content words, one whose number is no larger than that of the word before it
                # counts as a common word, and so does the last but one of the text.
                behind = F.get(places, k - chain) == place - chain
                ahead = F.get(places, k + chain - 1) == place + chain - 1
                chosen = behind & ((ahead & (before <= F.get(words, place - 2))) | F.get(places, k + 1).isNull())
                return F.when(
                    (before.bitwiseAND(1) == 1) | chosen, F.xxhash64(before, *[F.get(words, F.get(places, k + i)) for i in range(chain)])
                )

            return F.when(F.size(places) > 0, F.array_compact(F.transform(places, start))).otherwise(
                F.array(F.xxhash64(F.array_join(words.cast("array<string>"), " ")))
            )

        return F.when(F.size(words) > 0, let(content, chains)).otherwise(F.array().cast("array<bigint>"))

    return F.sort_array(F.array_distinct(let(numbers, spots)))


def fingerprint(spots: Column) -> Column:
    """A set of signatures as one string of 32 hexadecimal digits: equal sets, equal strings."""
    return F.md5(F.array_join(spots.cast("array<string>"), " "))


def length_partition(spots: Column, least: float) -> Column:
    """Number of the length partition: lengths in partitions two or more apart differ by more than ``1 / least``."""
    return F.floor(F.log(F.greatest(F.size(spots), F.lit(1)).cast("double")) / F.lit(-math.log(least)))


def likeness(a: Column, b: Column, least: float | None = None) -> Column:
    """Jaccard likeness of two sets of signatures.

    With ``least``, a likeness below it is given as 0, and sets of distant length partitions or whose
    lengths alone rule it out are not compared. Two empty sets are alike, an empty and another one
    are not.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    exact = let(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))
    if least is not None:
        apart = (F.abs(length_partition(a, least) - length_partition(b, least)) > 1) | (small < large * least)
        exact = F.when(apart, 0.0).otherwise(F.when(exact >= least, exact).otherwise(0.0))
    return F.when(large == 0, 1.0).otherwise(exact)
