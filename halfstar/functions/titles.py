"""Column expressions for parsing the release year suffix of a movie title."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits between parentheses or slashes. Unlike `$`, `\z` rejects a trailing line terminator.
YEAR_SUFFIX = r"[/(]([0-9]{4})[/)]\z"


def extract_release_year(title: Column | str) -> Column:
    """Return the year in the title's suffix, or null if there is none."""
    return F.regexp_extract(title, YEAR_SUFFIX, 1).try_cast("int")


def strip_release_year(title: Column | str) -> Column:
    """Remove the year suffix from a title, keeping any space before it."""
    return F.regexp_replace(title, YEAR_SUFFIX, "")
