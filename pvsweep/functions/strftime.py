"""Parse wall-clock text with per-plant strftime patterns, entirely inside Spark.

Each plant names its own pattern (``%d/%m/%Y %H:%M``, ``%m/%d/%Y %I:%M %p`` ...). The
pattern column is rewritten into a Java regular expression, and the capture-group number
of every field is derived from the directives' positions, all with native expressions;
the per-row parse is then one ``regexp_replace`` and ``try_make_timestamp_ntz``.

Matching follows Python's ``datetime.strptime``: unpadded fields are accepted, a blank in
the pattern matches one or more white-space characters, AM/PM is case-insensitive, the
match is anchored at the start and must consume the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field patterns of Python's strptime (CPython ``_strptime.TimeRE``) for the supported directives.
DIRECTIVE_PATTERNS = {
    "d": r"(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])",
    "m": r"(1[0-2]|0[1-9]|[1-9])",
    "Y": r"(\d\d\d\d)",
    "H": r"(2[0-3]|[0-1]\d|\d)",
    "I": r"(1[0-2]|0[1-9]|[1-9])",
    "M": r"([0-5]\d|\d)",
    "S": r"(6[0-1]|[0-5]\d|\d)",
    "p": r"(am|pm)",
}
DIRECTIVES = "".join(DIRECTIVE_PATTERNS)
REGEX_SPECIALS = r"([\\.\[\]{}()*+?^$|])"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def pattern_regex(fmt: Column) -> Column:
    """Anchored, case-insensitive Java regex for a strftime pattern; null if it uses other directives."""
    r = F.regexp_replace(fmt, REGEX_SPECIALS, r"\\$1")
    r = F.regexp_replace(r, r"\s+", r"\\s+")
    for d, pat in DIRECTIVE_PATTERNS.items():
        r = F.replace(r, F.lit("%" + d), F.lit(pat))
    supported = ~fmt.rlike(f"%[^{DIRECTIVES}]") & ~fmt.rlike("%$")
    return F.when(supported, F.concat(F.lit("(?i)^"), r, F.lit("$")))


def group_index(fmt: Column, directive: str) -> Column:
    """Capture-group number of ``%<directive>`` in ``fmt`` (0 if absent)."""
    pos = F.locate("%" + directive, fmt)
    before = F.substring(fmt, F.lit(1), pos - 1)
    n_before = F.size(F.regexp_extract_all(before, F.lit(f"%[{DIRECTIVES}]"), F.lit(0)))
    return F.when(pos > 0, n_before + 1).otherwise(F.lit(0))


def compiled_pattern(fmt: Column) -> Column:
    """Struct of the regex and the group number of every field, computed once per plant."""
    return F.struct(
        pattern_regex(fmt).alias("regex"), *[group_index(fmt, d).alias(f"at_{i}") for i, d in enumerate(DIRECTIVE_PATTERNS)]
    )


# Empty groups appended to every pattern so that a replacement naming eight groups is always valid.
_PAD_GROUPS = "()" * len(DIRECTIVE_PATTERNS)
_ALL_GROUPS = "|".join(f"${k}" for k in range(1, len(DIRECTIVE_PATTERNS) + 1))


def parse_timestamp_text(df: DataFrame, text: str, compiled: str, out: str) -> DataFrame:
    """Add ``out``: ``timestamp_ntz`` parsed from trimmed ``text`` with the compiled pattern in
    column ``compiled``; null if the text does not match in full or names an impossible date.

    The regex runs once per row: one ``regexp_replace`` rewrites the text into its fields
    joined by ``|``, and the fields are then picked by the pattern's group numbers. Each
    step is its own projection, which keeps the generated code small.
    """
    c = F.col(compiled)
    regex = c.getField("regex")
    names = list(DIRECTIVE_PATTERNS)
    t = df.withColumn("_t", strip_blanks(F.col(text)))
    matched = regex.isNotNull() & (F.length("_t") > 0) & F.regexp_like(F.col("_t"), regex)
    fields = F.split(F.regexp_replace(F.col("_t"), F.concat(regex, F.lit(_PAD_GROUPS)), F.lit(_ALL_GROUPS)), r"\|")
    t = t.withColumn("_f", F.when(matched, fields))

    def group(directive: str) -> Column:
        at = c.getField(f"at_{names.index(directive)}")
        return F.when(at > 0, F.try_element_at(F.col("_f"), at))

    def number(directive: str, default: int) -> Column:
        return F.coalesce(F.trim(group(directive)).cast("int"), F.lit(default))

    t = t.withColumns(
        {
            "_y": number("Y", 1900),
            "_mo": number("m", 1),
            "_d": number("d", 1),
            "_h": F.when(
                c.getField(f"at_{names.index('I')}") > 0,
                number("I", 0) % 12 + F.when(F.lower(group("p")) == "pm", 12).otherwise(0),
            ).otherwise(number("H", 0)),
            "_mi": number("M", 0),
            "_s": number("S", 0),
        }
    )
    ts = F.try_make_timestamp_ntz("_y", "_mo", "_d", "_h", "_mi", F.col("_s").cast("decimal(16,6)"))
    t = t.withColumn(out, F.when(F.col("_f").isNotNull() & (F.col("_s") < 60), ts))
    return t.drop("_t", "_f", "_y", "_mo", "_d", "_h", "_mi", "_s")


def parse_with_pattern(text: Column, compiled: Column) -> Column:
    """Column form of :func:`parse_timestamp_text` for a single expression (small inputs)."""
    t = strip_blanks(text)
    regex = compiled.getField("regex")
    names = list(DIRECTIVE_PATTERNS)
    matched = regex.isNotNull() & (F.length(t) > 0) & F.regexp_like(t, regex)
    fields = F.split(F.regexp_replace(t, F.concat(regex, F.lit(_PAD_GROUPS)), F.lit(_ALL_GROUPS)), r"\|")

    def group(directive: str) -> Column:
        at = compiled.getField(f"at_{names.index(directive)}")
        return F.when(matched & (at > 0), F.try_element_at(fields, at))

    def number(directive: str, default: int) -> Column:
        return F.coalesce(F.trim(group(directive)).cast("int"), F.lit(default))

    is_pm = F.lower(group("p")) == "pm"
    hour_12 = number("I", 0) % 12 + F.when(is_pm, 12).otherwise(0)
    hour = F.when(compiled.getField(f"at_{names.index('I')}") > 0, hour_12).otherwise(number("H", 0))
    second = number("S", 0)
    ts = F.try_make_timestamp_ntz(
        number("Y", 1900), number("m", 1), number("d", 1), hour, number("M", 0), second.cast("decimal(16,6)")
    )
    return F.when(matched & (second < 60), ts)
