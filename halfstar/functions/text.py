"""Column expressions for parsing delimited lines into fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a BIGINT.
UNSIGNED_INT_PATTERN = "[0-9]{1,18}"


def replace_delimiter(line: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a delimiter, from left to right."""
    return F.replace(line, F.lit(old), F.lit(new))


def split_fixed(line: Column | str, delimiter: str, n_fields: int) -> list[Column]:
    """Split a line into exactly `n_fields` fields, padding with empty strings.

    The last field keeps any remaining delimiters.
    """
    fields = F.split(line, re.escape(delimiter), n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def field_matches(field: Column, pattern: str) -> Column:
    """Check whether a field fully matches a regex after trimming surrounding spaces."""
    return F.trim(field).rlike(rf"\A(?:{pattern})\z")
