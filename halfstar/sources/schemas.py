"""Schemas and column names of the library's input tables."""

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_ts BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"
FEED = f"event_id BIGINT, {RATINGS}, arrived_at TIMESTAMP"
LINES = "line_no BIGINT, line STRING"
ORDER_LINES = """
    l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE,
    l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING,
    l_linestatus STRING, l_shipdate TIMESTAMP_NTZ
"""

RATING_KEY_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = (*RATING_KEY_COLUMNS, "rating", "rated_ts")
MOVIE_COLUMNS = ("movie_id", "title", "genres")
