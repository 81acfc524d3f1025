"""Link patterns and the column expressions built on them.

Spark evaluates these with Java regular expressions. ``^`` without flags
anchors at the start of the text and ``\\z`` at its very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A body that is nothing but a link: r/NAME or /r/NAME, NAME of ASCII letters,
# digits and _, followed by at most one final line break (\n, \r\n, \r, U+0085,
# U+2028 or U+2029). Case is kept.
EXACT = "^/?r/([A-Za-z0-9_]+)(?:\\r\\n|[\\n\\r\\u0085\\u2028\\u2029])?\\z"

# A link anywhere: r/NAME at the start of the body or after a character that is
# not an ASCII letter, digit or _; NAME is the longest run of those characters.
EMBEDDED = "(?:^|[^A-Za-z0-9_])r/([A-Za-z0-9_]+)"

# Loose store-key candidates: every r/ at the start or after a non-word
# character, with the run of characters up to the next space, tab, line feed,
# carriage return, form feed or vertical tab. The lookahead keeps overlapping
# occurrences such as the inner r/ of "(r/a)r/b".
CANDIDATE = "(?:^|[^A-Za-z0-9_])(?=r/([^ \\t\\n\\r\\f\\x0B]+))"

# An acceptable store key: non-empty, ASCII letters, digits and _ only.
STORE_KEY = "\\A[A-Za-z0-9_]+\\z"


def link_target(body: Column | str, pattern: str = EXACT, group: int = 1) -> Column:
    """The first link target in ``body``: '' when there is none, NULL for NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.regexp_extract(body, pattern, group)


def link_candidates(body: Column | str) -> Column:
    """All loose link candidates in ``body`` as an array (empty for none)."""
    body = F.col(body) if isinstance(body, str) else body
    return F.regexp_extract_all(body, F.lit(CANDIDATE), 1)


def is_store_key(key: Column | str) -> Column:
    """True when ``key`` can be used as a key of the keyed store."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(key.rlike(STORE_KEY), F.lit(False))


def ascii_lower(value: Column | str) -> Column:
    """Lower-case only the ASCII letters of ``value``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
