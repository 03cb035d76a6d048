"""Tokenizer and cleaning chain as Spark column expressions.

The tokenizer scans a post left to right and, at each position, takes the
first of eight token classes that matches (not the longest match).  Word,
digit and space classes are ASCII-only, so every accented letter, emoji code
point or no-break space becomes a one-character token of its own.

Everything here compiles to JVM-side expressions (``regexp_extract_all``,
``transform``, ``filter``), so no Python runs per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight token classes, in order of precedence.  Java regex syntax.
# The URL body is a single character class and the number class uses a
# possessive group: a repeated alternation would overflow the JVM stack on
# very long posts.
# A "<" right behind another one is only reached if that one found no ">" in the
# rest of the text, so it can't open markup either.  Without this test a long
# run of "<" would scan the rest of its text once for each of them.
TOKEN_CLASSES = [
    ("markup", r"(?<!<)<[^>]++>"),
    ("mention", r"@\w+"),
    ("hashtag", r"#+\w[\w'-]*\w"),
    ("url", r"[Hh][Tt][Tt][Pp][Ss]?://[!$-_a-z]+"),
    ("number", r"(?:\d+,?)++(?:\.\d+)?"),
    ("word", r"[A-Za-z][A-Za-z'_-]+[A-Za-z]"),
    ("other_word", r"\w+"),
    ("single_char", r"[^ \t\n\x0B\f\r]"),
]

# Most tokens start with a letter other than h, with which no URL starts: they
# can only be a word or another word, so these two are tried first.
LETTER_START = r"[A-GI-Za-gi-z](?:[A-Za-z'_-]+[A-Za-z]|\w*)"


def _listed(pattern: str) -> str:
    """The same pattern with each letter and digit of the word classes written out, which Java looks up in one table."""
    letters = string.ascii_letters
    word = letters + string.digits + "_"
    for short, chars in {r"[\w'-]": f"[{word}'-]", r"\w": f"[{word}]", "[A-Za-z'_-]": f"[{letters}'_-]", "[A-Za-z]": f"[{letters}]"}.items():
        pattern = pattern.replace(short, chars)
    return pattern


TOKEN_PATTERN = _listed("|".join([LETTER_START, *(p for _, p in TOKEN_CLASSES)]))


def _re2(pattern: str) -> str:
    """The same pattern for RE2 (DuckDB), which has no possessive quantifier and no lookbehind."""
    return pattern.replace("++", "+").replace("(?<!<)", "")


TOKEN_PATTERN_RE2 = _re2("|".join(p for _, p in TOKEN_CLASSES))

# The 32 ASCII punctuation marks stripped from the right end of a token.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Cleaning steps of the preprocess switches, in the order they apply.
PREPROCESS_DEFAULTS = {
    "lowercase": False,
    "punct": False,
    "http": False,
    "hashtag": False,
    "user": True,
    "rt": False,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_simple(s: Column) -> Column:
    """Lowercase with the one-to-one Unicode mapping.

    Java's full mapping turns the dotted capital I (U+0130) into two code
    points; the simple mapping, used by most text tools, gives a plain ``i``.
    """
    return F.lower(F.replace(s, F.lit("\u0130"), F.lit("i")))


def raw_tokens(text: Column | str) -> Column:
    """Array of raw tokens of ``text``, case kept; NULL text gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def preprocess_tokens(
    tokens: Column,
    lowercase: bool = False,
    punct: bool = False,
    http: bool = False,
    hashtag: bool = False,
    user: bool = True,
    rt: bool = False,
) -> Column:
    """Apply the switched-on cleaning steps to a token array, in fixed order.

    The switches are resolved while the plan is built, so only the chosen
    steps appear in the expression tree.
    """
    out = tokens
    if lowercase:
        out = F.transform(out, lambda t: lower_simple(t))
    if punct:
        out = F.filter(F.transform(out, lambda t: F.rtrim(t, F.lit(PUNCTUATION))), lambda t: t != "")
    if http:
        out = F.filter(out, lambda t: ~t.startswith("http"))
    if hashtag:
        out = F.filter(out, lambda t: ~t.startswith("#"))
    if user:
        out = F.filter(out, lambda t: ~t.startswith("@"))
    if rt:
        out = F.filter(out, lambda t: F.lower(t) != "rt")
    return out


def clean_tokens(text: Column | str) -> Column:
    """The analyses' fixed cleaning chain over ``text``: tokenize, then :func:`cleaned`."""
    return cleaned(raw_tokens(text))


def cleaned(tokens: Column) -> Column:
    """Clean an array of raw tokens.

    Lowercase, strip ASCII punctuation from the right end, drop
    empty tokens, drop tokens starting with ``http``, ``#`` or ``@`` and drop
    the repost marker ``rt``.  Written as one ``transform`` and one
    ``filter`` so the array is rebuilt only twice per post.
    """
    lowered = F.transform(tokens, lambda t: F.rtrim(lower_simple(t), F.lit(PUNCTUATION)))
    return F.filter(
        lowered,
        lambda t: (t != "")
        & ~t.startswith("http")
        & ~t.startswith("#")
        & ~t.startswith("@")
        & (t != "rt"),
    )


def token_class(token: Column | str) -> Column:
    """Name of the tokenizer class that produced a raw token.

    A raw token is a whole match of the tokenizer, so the first class whose
    pattern matches the entire token is the class that produced it.  No other
    class before ``other_word`` matches a whole word, so words, which are the
    most frequent, are tested first.
    """
    tok = _col(token)
    expr = None
    for name, pattern in sorted(TOKEN_CLASSES, key=lambda c: c[0] != "word"):
        cond = tok.rlike("^(?:" + _listed(pattern) + r")\z")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("single_char"))


def duckdb_clean_tokens(text_sql: str) -> str:
    """The cleaning chain as a DuckDB expression, for check queries."""
    pat = TOKEN_PATTERN_RE2.replace("'", "''")
    punct = PUNCTUATION.replace("'", "''")
    return (
        "list_filter(list_transform(regexp_extract_all(coalesce({t}, ''), '{p}'), "
        "lambda t: rtrim(lower(t), '{q}')), "
        "lambda t: t <> '' AND NOT starts_with(t, 'http') AND NOT starts_with(t, '#') "
        "AND NOT starts_with(t, '@') AND t <> 'rt')"
    ).format(t=text_sql, p=pat, q=punct)


def duckdb_raw_tokens(text_sql: str) -> str:
    """The raw tokenizer as a DuckDB expression, for check queries."""
    return "regexp_extract_all({t}, '{p}')".format(t=text_sql, p=TOKEN_PATTERN_RE2.replace("'", "''"))


def duckdb_token_class(token_sql: str) -> str:
    """The tokenizer class of a raw token as a DuckDB expression."""
    whens = " ".join(
        "WHEN regexp_full_match({t}, '{p}') THEN '{n}'".format(t=token_sql, p=_re2(p).replace("'", "''"), n=n)
        for n, p in TOKEN_CLASSES
    )
    return f"CASE {whens} ELSE 'single_char' END"
