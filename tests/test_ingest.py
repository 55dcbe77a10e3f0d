import gzip

from halfstar.plans.ingest import load_movies, load_ratings
from tests.support import collect_sorted, sort_rows

# All lines, including the malformed ones, are synthetic test data.
GOOD_RATING_LINES = {
    "1::10::4.5::900000000": (1, 10, 4.5, 900000000),
    "2\t20\t5\t": (2, 20, 5.0, None),
    " 003 :: 30 :: 00.500 :: 07 ": (3, 30, 0.5, 7),
    "999999999999999999::4\t1.0::  ": (999999999999999999, 4, 1.0, None),
}
BAD_RATING_LINES = {
    "": "field_count",
    "1,2,3,4": "field_count",
    "1::2::3::4::": "field_count",
    "user::movie::rating::time": "user_id",
    "1000000000000000000::2::3::4": "user_id",
    "١::2::3::4": "user_id",
    "1:::2::3::4": "movie_id",
    '1::"2"::3::4': "movie_id",
    "1::-2::3::4": "movie_id",
    "1::2::3::4\u2028": "rated_ts",
    "1::2::3::2019-04-07 18:30": "rated_ts",
    **{
        f"1::2::{stars}::4": "rating"
        for stars in "0 0.0 5.5 10 3.3 3,5 .5 4. NaN".split()
    },
    "1::2::::4": "rating",
    "1::2::4.5000000000000000000000001::4": "rating",
}


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    source = tmp_path / "export"
    source.mkdir()
    (source / "a.dat").write_text(
        "\r\n".join([*BAD_RATING_LINES, *GOOD_RATING_LINES]), "utf-8"
    )
    (source / "b.dat.gz").write_bytes(
        gzip.compress("\n".join(GOOD_RATING_LINES).encode())
    )
    for _ in range(2):
        output = load_ratings(spark, str(source), str(tmp_path / "out"))
        assert collect_sorted(output.read("ratings")) == sort_rows(
            2 * list(GOOD_RATING_LINES.values())
        )
        assert collect_sorted(output.read("quarantine")) == sorted(
            BAD_RATING_LINES.items()
        )


def test_load_movies_deduplicates_by_id(spark, tmp_path):
    valid_lines = {
        '10::"Q" Film (1995)::A': (10, '"Q" Film (1995)', "A"),
        " 020 ::X::Y (2000)::C": (20, "X", "Y (2000)::C"),
        "30:: Tab\t": (30, " Tab\t", ""),
        "40": (40, "", ""),
    }
    quarantined_lines = [
        *[
            ("20::X::Z", "repeated_id"),
            ("20::a::A", "repeated_id"),
            ("40", "repeated_id"),
        ],
        *[
            ("", "movie_id"),
            ("\t50::Tab::A", "movie_id"),
            ("movie::title::genres", "movie_id"),
        ],
    ]
    source = tmp_path / "movies.dat"
    source.write_text(
        "\n".join([*(line for line, _ in quarantined_lines), *valid_lines])
    )
    output = load_movies(spark, str(source), str(tmp_path / "out"))
    assert collect_sorted(output.read("movies")) == sorted(valid_lines.values())
    assert collect_sorted(output.read("quarantine")) == sorted(quarantined_lines)
