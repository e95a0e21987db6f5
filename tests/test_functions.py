import re
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from patronage.functions.batches import apply_to_batches, apply_with_setup
from patronage.functions.delimited import field_at, split_fields
from patronage.functions.months import (
    MONTH_NAMES,
    days_before_campaign_end,
    recode_month,
)
from patronage.functions.values import (
    parse_integer,
    parse_price,
    parse_timestamp,
    seconds_between,
)
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import read_table
from tests import made_up
from tests.brute_force import parse_fields
from tests.comparing import collect_rows

TIMESTAMP_LIKE_PATTERN = (
    r" ?[0-3]?[0-9]/[01]?[0-9]/(19|20|21)?[0-9]{2} [0-2]?[0-9]:[0-6][0-9] ?"
)

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_column(spark, column, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(column))]


def reference_parse_timestamp(text):
    match = re.fullmatch(
        r" *(\d\d?)/(\d\d?)/(19|20)?(\d\d) (\d\d?):(\d\d) *", text or "", re.ASCII
    )
    if not match:
        return None
    day, month, century, year, hour, minute = match.groups("20")
    try:
        return datetime(
            int(century + year), int(month), int(day), int(hour), int(minute)
        )
    except ValueError:
        return None


@batch_settings
@given(st.lists(st.text("0123456789+-. \n", max_size=14), min_size=200))
def test_numeric_parsers_return_null_for_invalid_formats(spark, generated_texts):
    texts = generated_texts + made_up.EDGE_CASE_QUANTITIES + made_up.EDGE_CASE_PRICES
    integer_pattern = r" *[+-]?[0-9]{1,9} *"
    price_pattern = r" *[+-]?[0-9]{1,9}(\.[0-9]{1,3})? *"
    assert evaluate_column(spark, parse_integer(F.col("text")), texts) == [
        int(text) if re.fullmatch(integer_pattern, text or "") else None
        for text in texts
    ]
    assert evaluate_column(spark, parse_price(F.col("text")), texts) == [
        Decimal(text) if re.fullmatch(price_pattern, text or "") else None
        for text in texts
    ]


@batch_settings
@given(st.lists(st.from_regex(TIMESTAMP_LIKE_PATTERN, fullmatch=True), min_size=100))
def test_parse_timestamp_returns_null_for_invalid_datetimes(spark, generated_texts):
    texts = generated_texts + made_up.EDGE_CASE_DATES
    assert evaluate_column(spark, parse_timestamp(F.col("text")), texts) == [
        reference_parse_timestamp(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "text"),
    [("dmy", "25/12/10 8:26"), ("mdy", "12/25/2010 8:26"), ("ymd", "10/12/25 08:26")],
)
def test_parse_timestamp_respects_date_order(spark, order, text):
    assert evaluate_column(spark, parse_timestamp(F.col("text"), order), [text]) == [
        datetime(2010, 12, 25, 8, 26)
    ]


def test_parse_timestamp_rejects_unknown_date_order(spark):
    with pytest.raises(ValueError, match="date order"):
        parse_timestamp(F.col("text"), "ddy")


def test_seconds_between_uses_wall_clock_time_across_dst(spark):
    elapsed = seconds_between(
        parse_timestamp(F.lit("14/3/2010 1:00")), parse_timestamp(F.col("text"))
    )
    assert evaluate_column(
        spark, elapsed, ["14/3/2010 2:30", "14/3/2010 4:00", "13/3/2010 1:00"]
    ) == [5400, 10800, -86400]


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
@batch_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(['"', '""', "SEP", '"SEP"', "a", " ", "\\", "\0"]),
            max_size=7,
        ),
        min_size=300,
    )
)
def test_split_fields_matches_reference_parser(spark, separator, token_lists):
    lines = [
        "".join(tokens).replace("SEP", separator) for tokens in token_lists
    ] + made_up.MALFORMED_LINES
    split_df = create_local_dataframe(
        spark, [(line,) for line in lines], "text string"
    ).select(split_fields(F.col("text"), separator).alias("fields"))
    fields = F.slice(
        F.array(*(field_at("fields", i) for i in range(8))), 1, F.array_size("fields")
    )
    assert [value for (value,) in collect_rows(split_df.select(fields))] == [
        parse_fields(line, separator) for line in lines
    ]


def test_split_fields_handles_very_long_lines(spark):
    lines = [
        '"' + 'a""' * 200_000 + '",b',
        '"x",' * 100_000 + "y",
        '"' + 'a""' * 200_000,
    ]
    assert evaluate_column(
        spark, F.array_size(split_fields(F.col("text"), ",")), lines
    ) == [2, 100_001, None]


def test_recode_month_requires_exact_match_and_is_idempotent(spark):
    texts = ["may", "mayor", "dec", "Aug", "jan ", None]
    recoded = ["5", "mayor", "12", "Aug", "jan ", None]
    assert evaluate_column(spark, recode_month(F.col("text")), texts) == recoded
    assert evaluate_column(spark, recode_month(F.col("text")), recoded) == recoded


def test_campaign_year_starts_in_december(spark):
    calls_df = create_local_dataframe(
        spark,
        [(30, "nov"), (15, "aug"), (1, "jan"), (1, "dec"), (1, "sept")],
        "day int, month string",
    )
    days = collect_rows(
        calls_df.select(days_before_campaign_end(F.col("day"), F.col("month")))
    )
    assert days == [(1,), (106,), (330,), (360,), (None,)]


def test_batches_with_nulls_preserve_integer_precision(spark):
    df = create_local_dataframe(
        spark, [(2**62 + 1, 1), (None, 1), (-1, 2)], "a bigint, b int"
    ).coalesce(1)
    total = apply_to_batches(
        lambda a, b: a + b, F.col("a"), F.col("b"), returns=LongType()
    )
    assert collect_rows(df.select(total)) == [(2**62 + 2,), (None,), (1,)]


def test_apply_with_setup_initializes_once_per_task_and_matches_native_result(
    spark, sample_dir
):
    setup_count, batch_count, teardown_count = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    @contextmanager
    def udf_context():
        months_left = {
            name: 11 - month_number % 12
            for month_number, name in enumerate(MONTH_NAMES, 1)
        }

        def compute_days_before_end(day, month):
            batch_count.add(1)
            return 31 - day + 30 * month.map(months_left).astype("int64[pyarrow]")

        setup_count.add(1)
        yield compute_days_before_end
        teardown_count.add(1)

    columns = F.col("contact_day"), F.col("contact_month")
    expressions = apply_with_setup(
        udf_context, *columns, returns=LongType()
    ), days_before_campaign_end(*columns)
    rows = collect_rows(
        read_table(spark, sample_dir, "campaign_contacts")
        .coalesce(1)
        .select(*expressions)
    )
    assert (
        all(udf_value == native_value for udf_value, native_value in rows)
        and (None, None) in rows
    )
    assert setup_count.value == teardown_count.value == 1 < batch_count.value
