"""Text cleaning and content fingerprints as JVM-side column expressions.

The cleaner's character classes follow Python's Unicode semantics, which differ
from Java's defaults, so the classes are spelled out here instead of using
``\\s`` and ``\\w``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java character-class body:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  U+200B (zero-width space) is not in it.
# Java tries the ranges of a class one by one on every character, so the property stands for most of them.
WS = r"\p{IsWhite_Space}\x{1c}\x{1d}\x{1e}\x{1f}"

#: The same characters themselves; none lies beyond U+3000.
WS_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

#: A word character: Unicode letter, Unicode digit or underscore.
WORD = r"\p{L}\p{N}_"

URL_PATTERN = rf"https?://[^{WS}]+|www\.[^{WS}]+"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
HASHTAG_PATTERN = rf"#[{WORD}]+"
WHITESPACE_RUN = rf"[{WS}]+"


@dataclass(frozen=True)
class CleanOptions:
    """Switches of the cleaner; the defaults are the collector's configuration."""

    lowercase: bool = True
    remove_urls: bool = True
    remove_mentions: bool = True
    remove_hashtags: bool = False
    normalize_whitespace: bool = True
    # Accepted for configuration compatibility; emoji are always kept.
    strip_emojis: bool = False

    @classmethod
    def from_mapping(cls, opts: dict | None) -> "CleanOptions":
        opts = dict(opts or {})
        known = {k: bool(v) for k, v in opts.items() if k in cls.__dataclass_fields__}
        return cls(**known)


def clean_text_col(text: Column, opts: CleanOptions | dict | None = None) -> Column:
    """Clean ``text``: lowercase, drop URLs, mentions and (optionally) hashtags, squeeze spaces.

    Null stays null and the empty string stays empty.  Disabled steps never enter
    the plan.
    """
    if not isinstance(opts, CleanOptions):
        opts = CleanOptions.from_mapping(opts)
    out = text
    if opts.lowercase:
        out = F.lower(out)
    if opts.remove_urls:
        out = F.regexp_replace(out, URL_PATTERN, "")
    if opts.remove_mentions:
        out = F.regexp_replace(out, MENTION_PATTERN, "")
    if opts.remove_hashtags:
        out = F.regexp_replace(out, HASHTAG_PATTERN, "")
    if opts.normalize_whitespace:
        # After collapsing, the only whitespace left at the ends is a plain space.
        out = F.trim(F.regexp_replace(out, WHITESPACE_RUN, " "))
    return out


def post_text_col(title: Column, selftext: Column) -> Column:
    """The raw post text: title, a space, and the body (empty when absent)."""
    return F.concat(title, F.lit(" "), F.coalesce(selftext, F.lit("")))


def strip_ws_col(text: Column) -> Column:
    """Trim Unicode whitespace (Python's ``str.strip()``) from both ends."""
    return F.btrim(text, F.lit(WS_CHARS))


def content_hash_col(text: Column) -> Column:
    """Hex SHA-256 of the lowercased, stripped UTF-8 text; null for null or empty text."""
    return F.when(text != F.lit(""), F.sha2(strip_ws_col(F.lower(text)), 256))


def hashtags_col(text: Column) -> Column:
    """Array of hashtags (``#`` plus a maximal run of word characters) found in ``text``."""
    return F.regexp_extract_all(text, F.lit(f"(#[{WORD}]+)"), 1)


def tokens_col(text: Column) -> Column:
    """Maximal runs of word characters, as an array (empty strings removed)."""
    return F.filter(F.split(text, f"[^{WORD}]+"), lambda t: t != F.lit(""))
