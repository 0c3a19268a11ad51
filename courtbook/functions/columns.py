"""Built-in Column expressions shared across operators (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.split() treat as whitespace, as a
# Java regex character class (Java's own \s covers only the ASCII six).
PY_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_py_space(c: str | Column) -> Column:
    """Trim the way Python's str.strip() does (Spark's trim drops only spaces)."""
    return F.regexp_replace(col(c), f"^{PY_SPACE}+|{PY_SPACE}+$", "")


def collapse_space(c: str | Column, space: str = "\\s") -> Column:
    """Whitespace runs made one space, then trimmed."""
    return F.trim(F.regexp_replace(col(c), f"{space}+", " "))


def url_without_fragment(url: str | Column) -> Column:
    """The URL up to its first '#'; query string and case are kept."""
    return F.substring_index(col(url), "#", 1)


def cache_key(url: str | Column, selector: str | Column) -> Column:
    """Storage key of a fetched page: hex SHA-256 of URL (no fragment), LF, selector."""
    return F.sha2(
        F.concat(url_without_fragment(url), F.lit("\n"), F.coalesce(col(selector), F.lit(""))),
        256,
    )


def status_clean(status: str | Column) -> Column:
    """A line's status trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col(status)))


def slash_path(path: str | Column) -> Column:
    """A path with every backslash turned into '/'."""
    return F.regexp_replace(col(path), "\\\\", "/")


def base_name(path: str | Column) -> Column:
    """Last '/'-separated component of a path."""
    return F.substring_index(col(path), "/", -1)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)
