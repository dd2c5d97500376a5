"""Tokenizer patterns and per-token expressions.

The patterns run in the JVM regex engine through ``regexp_extract_all``, so
tokenization stays inside whole-stage code generation; no Python touches a row.

Word characters are Unicode letters, Unicode decimal digits and ``_``. Word
boundaries are spelled out with look-arounds over that class instead of
``\\b``, whose meaning changed between JDK releases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{Nd}_]"
NOT_AFTER_WORD = r"(?<![\p{L}\p{Nd}_])"
BOUNDARY = (r"(?:(?<=[\p{L}\p{Nd}_])(?![\p{L}\p{Nd}_])"
            r"|(?<![\p{L}\p{Nd}_])(?=[\p{L}\p{Nd}_]))")

# '#' plus the whole run of ASCII letters after it; the '#' must not follow a
# word character and the run must not be followed by a word character or ';'.
HASHTAG_PATTERN = NOT_AFTER_WORD + r"#[a-z]+(?![\p{L}\p{Nd}_;])"

# 'http://' or 'https://' plus the longest run of ASCII letters, '!' and the
# characters '$' through '_' (which include digits and , ; ' . / : = ?).
URL_PATTERN = r"https?://[a-zA-Z!$-_]+"

# A run of ASCII letters, digits, '_' and "'" between word boundaries; a run
# may start with "'" only when no further "'" follows on the same line.
WORD_PATTERN = r"(?!'.*')" + BOUNDARY + r"[a-zA-Z0-9_']+" + BOUNDARY

# At each position the first alternative that matches wins.
TOKEN_PATTERN = URL_PATTERN + "|" + HASHTAG_PATTERN + "|" + WORD_PATTERN

# '@' plus the whole run of ASCII letters, digits and '_' after it, neither next
# to a word character. The other tokens are matched too, so that an '@' inside a
# URL is passed over; only a mention fills the group.
MENTION_PATTERN = (TOKEN_PATTERN + "|" + NOT_AFTER_WORD + r"@(?=([a-z0-9_]++)(?![\p{L}\p{Nd}_]))")


def decode_entities(text: Column) -> Column:
    """Replace the HTML entities the source leaves in post text; '&amp;' last."""
    text = F.replace(text, F.lit("&lt;"), F.lit("<"))
    text = F.replace(text, F.lit("&gt;"), F.lit(">"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def hashtags_of(text: Column) -> Column:
    """Array of the hashtags in ``text``, lower-cased, in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), 0)


def tokens_of(text: Column) -> Column:
    """Array of URL, hashtag and word tokens of ``text``, lower-cased, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def mentions_of(text: Column) -> Column:
    """Array of the account names mentioned in ``text`` as '@name', lower-cased."""
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(MENTION_PATTERN), 1), lambda name: name != "")


def keyword_of(token: Column, stop_words: list[str]) -> Column:
    """The token with stop words removed, pieces joined by '|'.

    The token is split at runs of white space; empty pieces and pieces whose
    lower case is in ``stop_words`` (given lower-cased) are dropped. A stop word
    or a null token gives ''. Tokens without white space, nearly all of them,
    skip the array path.
    """
    stops = [w for w in stop_words if w is not None]

    def is_stop(piece: Column) -> Column:
        return F.lower(piece).isin(stops) if stops else F.lit(False)

    pieces = F.filter(F.split(token, r"\s+"), lambda p: (p != F.lit("")) & ~is_stop(p))
    return (F.when(token.isNull(), F.lit(""))
            .when(~token.rlike(r"\s"),
                  F.when((token == F.lit("")) | is_stop(token), F.lit("")).otherwise(token))
            .otherwise(F.array_join(pieces, "|")))


def watch_term_of(token: Column, terms: list[str]) -> Column:
    """The first of ``terms`` (in priority order) contained in ``token``, else null.

    ``contains`` is a literal, case-sensitive substring test, so '_' and '%'
    are ordinary characters.
    """
    listed = F.array(*[F.lit(term) for term in terms]).cast("array<string>")
    return F.try_element_at(F.filter(listed, lambda term: token.contains(term)), F.lit(1))
