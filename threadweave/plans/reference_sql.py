"""Reference SQL: plain statements of what several results contain.

The texts in ``sql/`` run on DuckDB over views named after the tables. They
use recursive walks, where the Spark jobs use pointer doubling, so they are
an independent statement of the same result and serve as its test. They are
meant for small folders: a recursive walk keeps every path it follows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Link patterns in RE2 syntax, the dialect of DuckDB; same meaning as
# threadweave.functions.links.EXACT and EMBEDDED.
EXACT_RE2 = "^/?r/([A-Za-z0-9_]+)(?:\\r\\n|[\\n\\r\\x{85}\\x{2028}\\x{2029}])?\\z"
EMBEDDED_RE2 = "(?:^|[^A-Za-z0-9_])r/([A-Za-z0-9_]+)"

PROFILE_PARAMS = {
    "default": {"pattern": EXACT_RE2, "min_edges": 1, "max_edges": 1_000_000},
    "as_coded": {"pattern": EXACT_RE2, "min_edges": 2, "max_edges": 10},
    "embedded": {"pattern": EMBEDDED_RE2, "min_edges": 1, "max_edges": 1_000_000},
}


def reference_sql(name: str, profile: str = "default") -> str:
    """The DuckDB text of ``sql/<name>.sql`` with the profile's parameters."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    params = dict(PROFILE_PARAMS[profile])
    for shared in ("latest_clean", "components"):
        if "{" + shared + "}" in text:
            prefix = (SQL_DIR / f"{shared}.sql").read_text().replace("{pattern}", params["pattern"])
            text = text.replace("{" + shared + "}", prefix)
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
