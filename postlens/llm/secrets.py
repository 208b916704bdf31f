"""Find secrets in texts: known forms of credentials, and strings too random to be words.

Known forms are matched by pattern: values assigned to a name like ``password``,
cloud access keys and long hexadecimal strings. Keys of unknown form are found by
how evenly they use their characters. A window slides over every long unbroken
string, and the Shannon entropy of the characters in it is kept up to date as one
character enters and one leaves. Each character class has its own limit, as random
hexadecimal digits vary less than random letters. Strings on the allow-list
(identifiers made of words, numbers, placeholders) are not reported.

Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 20

_PIECE = "(?:[A-Z]?[a-z]*+|[A-Z]++)[0-9]{0,4}+"

#: Harmless strings of high entropy, as patterns that match the whole string.
ALLOWED = (
    r"[0-9+/_=-]+",  # numbers, dates and rules
    rf"{_PIECE}(?:[-_/+=]++{_PIECE})*+",  # words and short numbers between separators, as in paths
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2}))++[0-9]{0,4}",  # names in camel case
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs name things, they do not open them
    r"(?i).*(?:example|placeholder|changeme|xxxx|0123456789|abcdefgh).*",
)


@dataclass(frozen=True)
class Kind:
    """One sort of secret: its pattern, and which matches count.

    ``least`` is the least length of the pattern's ``group``. ``bits`` is the
    entropy that some window of the match must reach, if any.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 0
    bits: float | None = None


#: Patterns end at the last character of their class, so a least length that is
#: part of the pattern finds the same strings as one checked afterwards. Assigned
#: values are checked afterwards: a short value may itself be a name like ``token``.
KNOWN = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "[0-9a-f]{24,}"),
)
RANDOM = (
    Kind("random_hex", rf"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{{{WINDOW},}}(?![A-Za-z0-9+/_=-])", bits=3.0),
    Kind("random_text", rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}", bits=3.75),
)


def _spread(count: Column) -> Column:
    """What a character seen ``count`` times adds to the sum that entropy is made of."""
    return F.when(count < 2, F.lit(0.0)).otherwise(count * F.log2(count))


def reaches_entropy(text: Column, bits: float, width: int = WINDOW) -> Column:
    """Whether some ``width`` characters in a row of an ASCII text have ``bits`` of entropy.

    The entropy of a window is log2(width) less the mean of log2(count) over its
    characters. The fold carries the window and the sum of count * log2(count),
    and stops working once a window has passed. The text is taken in pieces, so
    that a very long one is never held character by character.
    """
    most = width * (math.log2(width) - bits)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def leave(s: Column) -> Column:
        first = F.substring(s["window"], 1, 1)
        seen = count(s["window"], first)
        return F.when(F.length(s["window"]) < width, s).otherwise(
            F.struct(
                F.substring(s["window"], 2, width).alias("window"),
                (s["sum"] - _spread(seen) + _spread(seen - 1)).alias("sum"),
                s["found"].alias("found"),
            )
        )

    def enter(s: Column, char: Column) -> Column:
        seen = count(s["window"], char)
        total = s["sum"] - _spread(seen) + _spread(seen + 1)
        full = F.length(s["window"]) == width - 1
        return F.struct(
            F.concat(s["window"], char).alias("window"),
            total.alias("sum"),
            (full & (total <= most + 1e-9)).alias("found"),
        )

    def step(s: Column, char: Column) -> Column:
        # A one-element fold names the state after leaving, which is used several times.
        moved = F.aggregate(F.array(char), leave(s), enter)
        return F.when(s["found"], s).otherwise(moved)

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(False).alias("found"))
    pieces = F.regexp_extract_all(text, F.lit("(?s).{1,4096}"), F.lit(0))
    return F.aggregate(
        pieces, start, lambda s, piece: F.aggregate(F.split(piece, ""), s, step), lambda s: s["found"]
    )


def _spans(text: Column, kind: Kind, order: int, allowed: Sequence[str]) -> Column:
    """Start, place in the list of kinds, and end of every match that counts.

    The text between matches and the matches themselves, laid end to end, give
    the positions. Texts without a match are only searched once.
    """

    def wanted(match: Column, value: Column) -> Column:
        keep = F.length(value) >= kind.least
        if kind.bits is None:
            return keep
        harmless = F.lit(False)
        for pattern in allowed:
            harmless |= match.rlike(f"^(?:{pattern})$")
        return keep & ~harmless & reaches_entropy(match, kind.bits)

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.zip_with(matches, values, wanted).alias("wanted"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def place(s: Column, part: Column) -> Column:
        start = s["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        found = F.when(part["wanted"], F.concat(s["found"], span)).otherwise(s["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(kind.pattern), F.aggregate(parts, first, place, lambda s: s["found"])).otherwise(none)


def find(docs: DataFrame, kinds: Sequence[Kind] = KNOWN + RANDOM, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``: every secret of a text as ``kind``, ``start`` and ``end``.

    Positions count characters from 0, and ``end`` is the one after the last.
    Secrets are ordered by start, then as their kinds are listed. Within a kind
    they do not overlap; a value may be of several kinds. NULL and empty texts
    have none. All rows and columns stay; a column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [_spans(text, kind, i, allowed) for i, kind in enumerate(kinds)]
    names = F.array(*[F.lit(kind.name) for kind in kinds])
    named = F.transform(
        F.array_sort(F.concat(*found)),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return docs.withColumn("secrets", named)


def listed(secrets: Column, keep: Callable[[Column], Column] = lambda s: F.lit(True)) -> Column:
    """Secrets as text, each ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(F.filter(secrets, keep), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
