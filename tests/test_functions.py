import pytest
from pyspark.sql import functions as F
from halfstar.functions.genres import distinct_genre_tokens, genre_tokens
from halfstar.functions.scores import clip_to_scale, residual_terms, rmse
from halfstar.functions.text import replace_delimiter, split_fixed
from halfstar.functions.titles import extract_release_year, strip_release_year
from halfstar.runtime.frames import create_literal_df


def evaluate_columns(spark, inputs, data_type, *columns):
    """Evaluate column expressions with `inputs` as column `x`, returning results keyed by input."""
    input_df = create_literal_df(
        spark, [(value,) for value in inputs], f"x {data_type}"
    )
    return {row[0]: row[1:] for row in input_df.select("x", *columns).collect()}


def test_release_year_is_extracted_only_from_title_suffix(spark):
    expected = {
        "Alpha (1995)": (1995, "Alpha "),
        "2001: Far (1968)": (1968, "2001: Far "),
        "Two (1980) (2000)": (2000, "Two (1980) "),
        "Slash /1999/": (1999, "Slash "),
        "Mixed (0999/": (999, "Mixed "),
        None: (None, None),
    }
    for title in [
        "",
        "Mid (1980) Cut",
        "Pad (1995) ",
        "Break (1995)\u2028",
        "Digits (١٩٩٥)",
    ]:
        expected[title] = (None, title)
    columns = extract_release_year("x"), strip_release_year("x")
    assert evaluate_columns(spark, expected, "STRING", *columns) == expected


def test_split_fixed_pads_and_keeps_the_remainder(spark):
    expected = {
        "20::X::Y (2000)::C": ("20", "X", "Y (2000)::C"),
        "30::Short": ("30", "Short", ""),
        "1:::a:::b": ("1", ":a", ":b"),
        "": ("", "", ""),
    }
    assert (
        evaluate_columns(spark, expected, "STRING", *split_fixed("x", "::", 3))
        == expected
    )


def test_delimiters_are_treated_as_literals(spark):
    columns = replace_delimiter("x", "|.", "$1"), *split_fixed("x", "|.", 2)
    assert evaluate_columns(spark, ["a|.b|c"], "STRING", *columns) == {
        "a|.b|c": ("a$1b|c", "a", "b|c")
    }


def test_genre_tokens_preserve_empty_and_duplicate_values(spark):
    expected = {
        "A|A|": (["A", "A", ""], ["A", ""]),
        "": ([""], [""]),
        None: (None, None),
    }
    columns = genre_tokens("x"), distinct_genre_tokens("x")
    assert evaluate_columns(spark, expected, "STRING", *columns) == expected


def test_residuals_and_clipping_propagate_null_predictions(spark):
    expected = {
        6.0: (5.0, -2.0, 2.0, 4.0),
        0.0: (0.5, 4.0, 4.0, 16.0),
        None: (None,) * 4,
    }
    columns = (
        clip_to_scale(F.col("x")),
        *residual_terms(F.lit(4.0), F.col("x")).values(),
    )
    assert evaluate_columns(spark, expected, "DOUBLE", *columns) == expected


@pytest.mark.parametrize(
    ("errors", "expected"), [([1.0, -7.0], 5), ([1.0, None], None), ([], None)]
)
def test_rmse_requires_prediction_for_every_row(spark, errors, expected):
    errors_df = create_literal_df(spark, [(error,) for error in errors], "error DOUBLE")
    assert errors_df.agg(rmse(F.col("error"))).first()[0] == expected
