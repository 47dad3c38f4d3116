"""Tests for operator edge cases and for keys and settings that the jobs do not use."""

from datetime import date

import numpy as np
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar

from loadloom.columns import TOTAL_LOAD_COL
from loadloom.functions.calendar import calendar_columns
from loadloom.functions.labels import feature_category, map_codes_to_labels
from loadloom.functions.weather import degree_days
from loadloom.operators import (
    calendar,
    cleaning,
    features,
    history,
    linear,
    ranking,
    splits,
)
from tests.compare import collect_sorted


@pytest.fixture(scope="module")
def series_of(spark):
    def build_series(values, column=TOTAL_LOAD_COL):
        literals = ", ".join(
            "double(NULL)" if value is None else f"double('{value}')"
            for value in values
        )
        projection = f"1L AS series_id, date_add(DATE '2020-01-01', pos) AS cal_date, col AS {column}"
        return spark.sql(f"SELECT {projection} FROM posexplode(array({literals}))")

    return build_series


def collect_in_date_order(df, column):
    return [value for _, value in collect_sorted(df, "cal_date", column)]


def test_federal_holidays_match_pandas(spark):
    start, end = date(1980, 1, 1), date(2035, 12, 31)
    actual = [
        day
        for (day,) in collect_sorted(calendar.us_federal_holidays(spark, start, end))
    ]
    assert actual == list(USFederalHolidayCalendar().holidays(start, end).date)


def test_custom_holidays_replace_federal_holidays(spark):
    dates_df = calendar.date_spine(
        spark, date(2016, 1, 1), date(2016, 1, 4)
    ).withColumns(calendar_columns())
    holidays_df = calendar.date_spine(spark, date(2016, 1, 4), date(2016, 1, 9))
    flagged_df = calendar.flag_holidays(dates_df, holidays_df.union(holidays_df))
    assert (
        collect_in_date_order(flagged_df, "is_holiday"),
        collect_in_date_order(flagged_df, "is_workday"),
    ) == ([0, 0, 0, 1], [1, 0, 0, 0])
    assert collect_sorted(
        dates_df.where("day = 3"), "year", "weekofyear", "dayofweek"
    ) == [(2016, 53, 6)]


def test_gaps_are_filled_forward_then_backward(series_of):
    filled_df = cleaning.fill_gaps(
        series_of([None, 2, None, 5, None], "tavg"), ["tavg"]
    )
    assert collect_in_date_order(filled_df, "tavg") == [2, 2, 2, 5, 5]


def test_drops_sparse_columns_incomplete_rows_and_out_of_range_dates(series_of):
    df = series_of([1, 2, None, None, None], "two").selectExpr(
        "*", "nullif(two, 1) AS one"
    )
    assert cleaning.drop_sparse_columns(df).columns == ["series_id", "cal_date", "two"]
    assert collect_in_date_order(cleaning.drop_incomplete(df), "two") == [2]
    assert collect_in_date_order(
        cleaning.clip_dates(df, date(2020, 1, 2), date(2020, 1, 3)), "two"
    ) == [2, None]


def test_degree_days_propagate_null_temperature(series_of):
    df = series_of([None, 18, 20, 15], "tavg").withColumns(degree_days())
    assert (collect_in_date_order(df, "cdd"), collect_in_date_order(df, "hdd")) == (
        [None, 0, 2, 0],
        [None, 0, 0, 3],
    )


def test_labels_categories_and_inferred_one_hot_levels(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'b'), (2, 'a'), (3, NULL) AS t(code, feature)"
    )
    encoded_df = features.one_hot_encode(df, "feature")
    assert encoded_df.columns == ["code", "feature_a", "feature_b"]
    assert collect_sorted(encoded_df) == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]
    labels_df = df.select(map_codes_to_labels("code", {1: "one"}), feature_category())
    assert collect_sorted(labels_df) == [
        (None, "other"),
        (None, "other"),
        ("one", "other"),
    ]


def test_split_and_fold_sizes(spark):
    df = spark.range(5023).selectExpr(
        "1 AS series_id", "date_from_unix_date(int(id)) AS cal_date"
    )
    holdout_df = splits.chronological_split(df)
    folds_df = splits.rolling_origin_folds(df)
    assert collect_sorted(holdout_df.groupBy("split").count()) == [
        ("test", 754),
        ("train", 3516),
        ("val", 753),
    ]
    train_sizes_df = folds_df.where("split = 'train'").groupBy("fold").count()
    assert collect_sorted(train_sizes_df) == [
        (1, 3198),
        (2, 3563),
        (3, 3928),
        (4, 4293),
    ]
    assert splits.drop_warm_up_rows(folds_df.where("split = 'test'")).count() == 4 * 337


def test_best_model_breaks_ties_by_model_order_and_ignores_null_scores(spark):
    scores_df = spark.sql(
        """SELECT * FROM VALUES (1, 'a', 2D), (1, 'b', 2D), (1, 'c', NULL), (2, 'a', NULL), (3, 'z', 1D)
           AS t(series_id, model_name, mape)"""
    )
    assert collect_sorted(ranking.select_best_model(scores_df, ["c", "b", "a"])) == [
        (1, "b", 2),
        (3, "z", 1),
    ]
