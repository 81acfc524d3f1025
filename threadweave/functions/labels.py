"""Display labels for comment nodes: author, score and a wrapped body."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_WIDTH = 60

# Characters a label body may keep after wrapping: ASCII letters, digits,
# space, line feed and _ + ) ( : . / [ ]
LABEL_DROP = "[^a-zA-Z0-9 _+)(:.\\n/\\[\\]]"

NON_ASCII = "[^\\x00-\\x7F]"


def _wrap_series(bodies: pd.Series, width: int) -> pd.Series:
    import textwrap

    def wrap(text):
        if text is None:
            return ""
        return textwrap.fill(textwrap.dedent(text).strip(), width=width)

    return bodies.map(wrap)


def wrap_udf(width: int = LABEL_WIDTH):
    """A vectorised UDF: dedent, strip and wrap text at ``width`` columns.

    Python's ``textwrap`` rules (long words broken, breaks after hyphens) are
    used as they are rather than imitated in SQL. The function imports only
    the standard library, so workers need nothing but Python.
    """
    @F.pandas_udf(T.StringType())
    def wrap_text(bodies: pd.Series) -> pd.Series:
        return _wrap_series(bodies, width)

    return wrap_text


def comment_label(author: Column | str, score: Column | str, body: Column | str,
                  width: int = LABEL_WIDTH) -> Column:
    """Three lines: author, score, and the body wrapped then filtered.

    Non-ASCII characters are removed from author and body first; NULL parts
    render as ''. The body is dedented, stripped and wrapped at ``width``, and
    only then loses every character other than those of ``LABEL_DROP``'s
    complement, so the wrap sees the words as written.
    """
    a = F.col(author) if isinstance(author, str) else author
    s = F.col(score) if isinstance(score, str) else score
    b = F.col(body) if isinstance(body, str) else body
    ascii_body = F.regexp_replace(b, NON_ASCII, "")
    wrapped = F.regexp_replace(wrap_udf(width)(ascii_body), LABEL_DROP, "")
    return F.concat_ws("\n", F.coalesce(F.regexp_replace(a, NON_ASCII, ""), F.lit("")),
                       F.coalesce(s.cast("string"), F.lit("")), F.coalesce(wrapped, F.lit("")))
