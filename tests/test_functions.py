"""Edge-case tests for column expressions."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, lit

from propensity.functions.dates import (
    find_matching_format,
    parse_date,
    parse_timestamp,
    weekday_name,
)
from propensity.functions.levels import (
    bucket_values,
    flag_to_int,
    hash_bucket,
    indicator,
)
from propensity.functions.numbers import (
    is_finite,
    nan_to_null,
    quantile_bin,
    ratio_or_zero,
)
from propensity.functions.text import first_item, list_items, list_length, terms
from propensity.functions.vectors import sparse_vector, unpack_sparse_vector
from tests.odd_tables import EDGE_CASE_DATES


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates a function on a column whose name requires quoting."""

    def evaluate(column_fn, values, data_type="string"):
        df = frame([(value,) for value in values], f"`raw.value x` {data_type}")
        return [row[0] for row in df.select(column_fn("raw.value x")).collect()]

    return evaluate


def _parse_with_python(text):
    trimmed = (text or "").strip(" ")
    try:
        parsed = dt.datetime.strptime(trimmed, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == trimmed else None


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_datetime_parsing_is_strict_regardless_of_session_config(
    apply, configure, policy, zone
):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    configure("spark.sql.session.timeZone", zone)
    texts = [
        *EDGE_CASE_DATES,
        "2011-12-30 12:00:00",
        "0000-01-01 00:00:00",
        "２０１９-01-01 00:00:00",
    ]
    expected = [_parse_with_python(text) for text in texts]
    assert apply(parse_timestamp, texts) == expected
    assert apply(parse_date, texts) == [
        timestamp and timestamp.date() for timestamp in expected
    ]


def test_custom_formats_parse_strictly_using_first_match(apply):
    formats = [
        "yyyy-MM-dd'T'HH:mm:ss",
        "dd/MM/yyyy HH:mm",
        "MM/dd/yyyy HH:mm",
        "yyyy.MM.dd",
    ]
    expected = {
        " 2019-03-10T02:30:59 ": (1, dt.datetime(2019, 3, 10, 2, 30, 59)),
        "01/02/2019 03:04": (2, dt.datetime(2019, 2, 1, 3, 4)),
        "01/13/2019 03:04": (3, dt.datetime(2019, 1, 13, 3, 4)),
        "2020.02.29": (4, dt.datetime(2020, 2, 29)),
    }
    invalid = [
        "2019.02.29",
        "2020x02x29",
        "1/02/2019 03:04",
        "01/02/2019 24:00",
        "2020.02.29\n",
    ]
    expected |= dict.fromkeys([*invalid, "2019-03-10t02:30:59", "", None], (None, None))
    format_numbers = apply(
        lambda column: find_matching_format(column, formats), expected
    )
    timestamps = apply(lambda column: parse_timestamp(column, formats), expected)
    assert list(zip(format_numbers, timestamps)) == list(expected.values())


@pytest.mark.parametrize(
    "fmt", ["yy-MM-dd", "yyyy-MM", "yyyy-MM-ddTHH", "yyyy-MM-dd dd", "yyyy-MM-dd'"]
)
def test_parse_date_rejects_unsupported_formats(spark, fmt):
    with pytest.raises(ValueError, match="needs yyyy"):
        parse_date("text", fmt)


def test_weekday_names(apply):
    days = [dt.datetime(2019, 1, 7), dt.datetime(2019, 1, 13, 23, 59, 59), None]
    assert apply(weekday_name, days, "timestamp_ntz") == ["Mon", "Sun", None]


def test_list_functions(apply):
    lists = [" Pizza , Bars", "Pizza", "", ",a,, a,", None]
    assert apply(first_item, lists) == [" Pizza ", "Pizza", "", "", None]
    assert apply(list_length, lists) == [2, 1, 1, 5, None]
    assert apply(list_items, lists) == [
        ["Pizza", "Bars"],
        ["Pizza"],
        [],
        ["a", "a"],
        None,
    ]


def test_separator_is_literal_not_regex(apply):
    assert apply(lambda column: list_length(column, "|"), ["ab|c"]) == [2]
    assert apply(lambda column: list_items(column, "."), ["ab.c"]) == [["ab", "c"]]


def test_terms_tokenizes_on_non_letters(apply):
    texts = ["Don't miss B2B CAFÉ", "cafés Очень", "a 1 👍", None]
    expected = [["don", "miss", "café"], ["cafe", "очень"], [], None]
    assert apply(terms, texts) == expected


def test_flag_to_int_requires_exact_match(apply):
    flags = ["TRUE", "FALSE", "true", "TRUE ", "maybe", None]
    assert apply(flag_to_int, flags) == [1, 0, None, None, None, None]


def test_indicator_is_never_null(apply):
    assert apply(lambda column: indicator(column, "a"), ["a", "A", None]) == [1, 0, 0]


def test_bucket_values_uses_first_matching_bucket(apply):
    buckets = {"first": ["x", "both"], "second": ["both", "y"]}
    actual = apply(
        lambda column: bucket_values(column, buckets, "rest"), ["both", "y", "Y", None]
    )
    assert actual == ["first", "second", "rest", "rest"]


def test_hash_bucket_matches_md5_reference(apply):
    keys = ["42", "é", " b0", ""]
    expected = [
        int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) % 100
        for key in keys
    ]
    assert expected[0] == 3534862273 % 100
    assert apply(lambda column: hash_bucket(column, 123, 100), keys) == expected


def test_numeric_functions_handle_null_non_finite_and_zero_values(apply):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(nan_to_null, values, "double") == [
        1.5,
        None,
        math.inf,
        -math.inf,
        None,
    ]
    assert apply(is_finite, values, "double") == [True, False, False, False, None]
    assert apply(lambda column: ratio_or_zero(lit(3), column), [0, 4], "int") == [
        0.0,
        0.75,
    ]


def test_quantile_bin_boundaries_are_exact_for_large_counts(apply):
    total = 10**17 + 10
    positions = [1, 3 * total // 10, 3 * total // 10 + 1, total]
    bins = apply(lambda column: quantile_bin(column, lit(total), 10), positions, "long")
    assert bins == [1, 3, 4, 10]


def test_sparse_vector_round_trips_without_precision_loss(frame):
    entries = [
        (0, 0.1 + 0.2),
        (1, 0.0),
        (None, 1.0),
        (7, 5e-324),
        (999_999, -1.7976931348623157e308),
    ]
    df = frame([(entries,), ([],)], "entries array<struct<slot: int, value: double>>")
    vectors_df = df.select(sparse_vector(10**6, col("entries")).alias("v"))
    populated, empty = vectors_df.withColumns(unpack_sparse_vector("v")).collect()
    active = {slot: value for slot, value in entries if slot not in (1, None)}
    assert populated == (
        SparseVector(10**6, active),
        10**6,
        list(active),
        list(active.values()),
    )
    assert empty == (SparseVector(10**6, {}), 10**6, [], [])
