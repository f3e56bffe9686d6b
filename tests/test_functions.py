from datetime import date

import pytest
from pyspark.sql.functions import isnull

from aislerank import Settings
from aislerank.functions import dates
from aislerank.functions.keys import normalize_key
from aislerank.functions.labels import assign_label, segment_id
from tests.support import create_df


def parse_date_id_or_none(value):
    try:
        return (
            dates.parse_date_id(value) if len(str(value)) == 8 and value > 0 else None
        )
    except ValueError:
        return None


def test_date_id_parsing_follows_gregorian_calendar(spark):
    years = (999, 1000, 1582, 1900, 2000, 2024, 2025, 9999, 10000)
    date_ids = [year * 10000 + month_day for year in years for month_day in range(1400)]
    date_ids += [None, 0, -20250101, 2**31 - 1, -(2**31)]
    parsed_df = create_df(spark, [(date_id,) for date_id in date_ids], "id int").select(
        "id",
        dates.is_valid_date_id("id"),
        dates.date_id_to_date_or_null("id"),
        dates.to_date_id(dates.date_id_to_date_or_null("id")),
        isnull(dates.date_id_to_date("id")),
    )
    for date_id, is_valid, parsed_date, round_trip_id, is_null in parsed_df.collect():
        assert parsed_date == parse_date_id_or_none(date_id)
        assert is_valid is (parsed_date is not None)
        assert round_trip_id == (date_id if parsed_date else None)
        assert is_null is (date_id is None)


def test_month_ends_before_handles_year_boundary_and_leap_day():
    month_ends = dates.month_ends_before(date(2024, 3, 31), 3)
    assert month_ends == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_boundary_value_gets_lower_label_and_null_gets_last_label(spark):
    df = create_df(spark, [(v,) for v in (-1, 30, 31, 90, 120, 121, None)], "days int")
    labels = df.select(assign_label("days", (30, 60, 90, 120))).collect()
    assert [row[0] for row in labels] == [10, 10, 20, 30, 40, 50, 50]


def test_segment_id_skips_labels_without_a_digit(spark):
    digits = dict.fromkeys(
        ("recency", "frequency", "monetary"), ["", "2", "3", "4", "5"]
    )
    labels = [(50, 50, 50), (50, 10, 20), (10, 10, 10)]
    df = create_df(spark, labels, "recency_id int, frequency_id int, monetary_id int")
    assert [row[0] for row in df.select(segment_id(digits)).collect()] == [555, 52, 0]


def test_normalize_key_only_uppercases_ascii_and_trims_trailing_spaces(spark):
    keys_df = create_df(
        spark, [("c01  ",), (" é\t",), ("ß",), (" ",), (None,)], "key string"
    )
    normalized = [row[0] for row in keys_df.select(normalize_key("key")).collect()]
    assert normalized == ["C01", " é\t", "ß", "", None]


def test_window_is_open_ended_only_for_current_run():
    settings = Settings()
    assert settings.window().first == date(2023, 6, 12)
    assert settings.window().last is None
    assert settings.window(settings.previous_day).last == date(2025, 4, 2)
    assert Settings(backdated=True).window().last == settings.run_day


@pytest.mark.parametrize(
    "fault",
    [
        {"lookback_days": 0},
        {"recency_bands": (30, 60, 90)},
        {"recency_bands": (30, 20, 90, 120)},
        {"monetary_percentiles": (50, 75, 87, 98)},
    ],
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        Settings(**fault)
