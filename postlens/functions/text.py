"""Text cleaning and matching as native Spark column expressions.

Every function maps a Column to a Column and compiles to JVM regular
expressions, so cleaning stays inside whole-stage code generation with no
Python worker in the plan.

The patterns spell whitespace and digits out explicitly rather than using
``\\s`` or ``\\d``: those shorthands match different code points in Java,
Python and other engines, while the explicit sets below mean the same thing
everywhere. The four cleaning passes run one after another, in order, because
a merged pattern gives different results on overlapping matches
(``@bobhttps://t.co/x y`` must become ``" y"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as a character-class body: tab to carriage return, the four
# information separators, next line, and every Unicode space separator.
WHITESPACE = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"

# A lower-case http:// or https:// link up to the next whitespace.
URL = r"https?://[^" + WHITESPACE + r"]*"

# '@' or '#' followed by a run of ASCII letters, digits and underscores.
MENTION = r"@[A-Za-z0-9_]+"
HASHTAG = r"#[A-Za-z0-9_]+"

# The four emoji blocks that cleaning deletes: emoticons, miscellaneous
# symbols and pictographs, transport and map symbols, regional indicators.
EMOJI = r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+"

# A contact solicitation at the very start of the text: 'contact', whitespace,
# then 'us' or 'me'; or 'contact:', optional whitespace, then a decimal digit
# of any script. Case-sensitive and without a word boundary.
CONTACT = (
    r"^(?:contact[" + WHITESPACE + r"]+(?:us|me)|contact:[" + WHITESPACE + r"]*\p{Nd})"
)

# Characters that may not touch a topic term for it to count as a whole word.
WORD_CHAR = r"\p{L}\p{N}_"


def _quote(term: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join(ch if ch.isalnum() and ch.isascii() else "\\" + ch for ch in term)


def topic_pattern(term: str) -> str:
    """Pattern matching ``term`` as a whole word, ASCII letters in any case."""
    return (
        r"(?i)(?:^|[^" + WORD_CHAR + r"])" + _quote(term) + r"(?:$|[^" + WORD_CHAR + r"])"
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Delete lower-case http(s) links up to the next whitespace."""
    return F.regexp_replace(_col(text), F.lit(URL), F.lit(""))


def strip_mentions(text: Column | str) -> Column:
    """Delete '@' with the ASCII word characters after it."""
    return F.regexp_replace(_col(text), F.lit(MENTION), F.lit(""))


def strip_hashtags(text: Column | str) -> Column:
    """Delete '#' with the ASCII word characters after it."""
    return F.regexp_replace(_col(text), F.lit(HASHTAG), F.lit(""))


def strip_emoji(text: Column | str) -> Column:
    """Delete every code point of the four emoji blocks, nothing else."""
    return F.regexp_replace(_col(text), F.lit(EMOJI), F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Links, then mentions, then hashtags, then emoji; no trimming.

    NULL stays NULL and an all-deleted text becomes the empty string.
    """
    return strip_emoji(strip_hashtags(strip_mentions(strip_urls(text))))


def relevance_flag(cleaned: Column | str) -> Column:
    """0 when cleaned text opens with a contact solicitation, else 1 (NULL too)."""
    return F.when(_col(cleaned).rlike(CONTACT), F.lit(0)).otherwise(F.lit(1))


def mentions_topic(text: Column | str, term: str = "inec") -> Column:
    """True when ``term`` occurs as a whole word; NULL for NULL text."""
    return _col(text).rlike(topic_pattern(term))


def has_hashtag_outside_links(text: Column | str) -> Column:
    """True when an ASCII hashtag remains once links are removed."""
    return strip_urls(text).rlike(r"#[A-Za-z0-9_]")


def mentioned_handles(text: Column | str) -> Column:
    """Array of the handles after every '@' (ASCII word characters)."""
    return F.regexp_extract_all(_col(text), F.lit(r"@([A-Za-z0-9_]+)"), 1)


def split_words(text: Column | str) -> Column:
    """Lower-cased pieces of the text split on U+0020 only; empties kept.

    Lower-casing the whole text before splitting equals lower-casing each
    piece, since case mapping never creates or removes a U+0020.
    """
    return F.split(F.lower(_col(text)), " ", -1)
