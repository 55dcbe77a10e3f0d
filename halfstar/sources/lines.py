"""Read and parse raw exports: headerless, unquoted text files delimited by `::`.

Parsing never fails or drops a line. It adds the typed columns and a `reason` column, which is
null for valid lines and holds the rejection reason otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import (
    UNSIGNED_INT_PATTERN,
    field_matches,
    replace_delimiter,
    split_fixed,
)
from halfstar.operators.skew import Lookup

DELIMITER = "::"
# Matches 0.5, 1, ..., 5, with any leading or trailing zeros. Validating the text instead of the
# parsed number rejects values that would only round to a half star in double precision.
RATING_VALUE_PATTERN = r"0*(?:[0-4]\.50*|[1-5](?:\.0+)?)"
# The fields of a rating line in order, each with its validation pattern and data type.
RATING_FIELDS = {
    "user_id": (UNSIGNED_INT_PATTERN, "bigint"),
    "movie_id": (UNSIGNED_INT_PATTERN, "bigint"),
    "rating": (RATING_VALUE_PATTERN, "double"),
    "rated_ts": (f"(?:{UNSIGNED_INT_PATTERN})?", "bigint"),
}
# Fast path: nearly all lines are valid, and matching this pattern skips the per-field checks.
VALID_RATING_LINE_PATTERN = rf"(?:{DELIMITER}|\t)".join(
    f" *+(?:{pattern}) *+" for pattern, _ in RATING_FIELDS.values()
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob into a `line` column, including blank lines."""
    return spark.read.text(path).toDF("line")


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at `path` is added, removed or rewritten.

    Reads only file metadata, not file contents.
    """
    files = spark.read.format("binaryFile").load(path)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse `user_id::movie_id::rating::rated_ts` from a batch or streaming DataFrame.

    Tabs are also accepted as delimiters, spaces around a field are ignored, and an empty timestamp
    becomes null. For invalid lines, `reason` is 'field_count' or the first invalid field's name.
    """
    fields = F.col("_fields")
    reason = F.when(F.size(fields) != len(RATING_FIELDS), "field_count")
    typed_columns = {}
    for index, (name, (pattern, data_type)) in enumerate(RATING_FIELDS.items()):
        field = F.get(fields, index)
        reason = reason.when(~field_matches(field, pattern), name)
        typed_columns[name] = field.try_cast(data_type)
    reason = F.when(~field_matches(F.col("line"), VALID_RATING_LINE_PATTERN), reason)
    return (
        lines.withColumn(
            "_fields", F.split(replace_delimiter("line", DELIMITER, "\t"), "\t")
        )
        .withColumns({**typed_columns, "reason": reason})
        .drop("_fields")
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse `movie_id::title::genres` from lines with a unique `line_no`.

    `reason` is 'movie_id' if the id is not a valid number. Among lines with the same id, the first
    by title, genres and `line_no` is valid, and the duplicates are flagged as 'repeated_id'.
    """
    raw_id, title, genres = split_fixed("line", DELIMITER, 3)
    movie_id = F.when(
        field_matches(raw_id, UNSIGNED_INT_PATTERN), raw_id.try_cast("bigint")
    )
    parsed = lines.withColumns({"movie_id": movie_id, "title": title, "genres": genres})
    first_line_no = F.min(F.struct("title", "genres", "line_no"))["line_no"]
    duplicate_ids = (
        parsed.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("_lines"), first_line_no.alias("_kept"))
        .where("_lines > 1")
        .drop("_lines")
    )
    reason = F.when(F.isnull("movie_id"), "movie_id").when(
        F.col("line_no") != F.col("_kept"), "repeated_id"
    )
    joined = Lookup.computed(duplicate_ids, "movie_id").join(parsed)
    return joined.withColumn("reason", reason).drop("_kept")


def get_rejected_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Return the rejected lines of both exports with their source, line number and reason."""
    ratings, movies = (
        parsed.select(F.lit(source).alias("source"), "line_no", "line", "reason")
        for source, parsed in [
            ("ratings", parse_rating_lines(rating_lines)),
            ("movies", parse_movie_lines(movie_lines)),
        ]
    )
    return ratings.unionByName(movies).where(F.col("reason").isNotNull())
