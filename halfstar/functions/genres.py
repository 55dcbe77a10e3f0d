"""Column expressions for pipe-delimited genre lists. Tokens are compared without normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_tokens(genres: Column | str) -> Column:
    """Split a genre list, keeping duplicate and empty tokens. Returns null for null input."""
    return F.split(genres, r"\|")


def distinct_genre_tokens(genres: Column | str) -> Column:
    """Return the distinct tokens of a genre list, or null for null input."""
    return F.array_distinct(genre_tokens(genres))


def is_valid_pattern(pattern: Column | str) -> Column:
    """Check whether `pattern` compiles as a Java regular expression."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    )
    return match_result.isNotNull()


def matches_genre(genres: Column | str, pattern: Column | str) -> Column:
    """Check whether a case-sensitive regex matches anywhere in the unsplit genre list."""
    return F.regexp_like(genres, pattern)
