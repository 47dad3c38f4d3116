"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loadloom.columns import FEATURES, LOAD_COLUMNS, WEATHER_COLUMNS
from loadloom.neural.weights import ARCHITECTURES, Weights

NAN = float("nan")
BALANCE_POINT = 16.0
HEATING_SLOPE = 60.0
COOLING_SLOPE = 110.0


def generate_weather(day: date, rng) -> dict:
    tavg = round(
        13 - 12 * np.cos(2 * np.pi * day.timetuple().tm_yday / 365) + rng.normal(0, 1),
        1,
    )
    samples = rng.uniform(
        [2, 2, 0, 5, 980, 40, 0], [7, 7, 9, 30, 1020, 95, 40000]
    ).round(1)
    return dict(
        zip(WEATHER_COLUMNS, [tavg, tavg + samples[0], tavg - samples[1], *samples[2:]])
    )


def daily_series(
    series_id: int,
    n_days: int,
    start: date = date(2014, 1, 1),
    weekend_drop: float = 900,
) -> list[dict]:
    """Generate daily load rows with weekly seasonality and a known temperature response."""
    rng, rows = np.random.default_rng(series_id), []
    for day in (start + timedelta(offset) for offset in range(n_days)):
        weather = generate_weather(day, rng)
        temp_delta = weather["tavg"] - BALANCE_POINT
        temp_response = (
            max(-temp_delta, 0) * HEATING_SLOPE + max(temp_delta, 0) * COOLING_SLOPE
        )
        total = float(
            round(
                5000
                + temp_response
                - weekend_drop * (day.weekday() >= 5)
                + rng.normal(0, 40)
            )
        )
        load = dict(zip(LOAD_COLUMNS, [total, total / 24, total / 20, total / 30]))
        rows.append({"series_id": series_id, "cal_date": day, **load, **weather})
    return rows


def daily_history() -> list[dict]:
    with_gaps = daily_series(2, 430)
    with_gaps[50]["electricity_total"], with_gaps[120]["electricity_total"] = None, NAN
    (
        with_gaps[200]["rhum"],
        with_gaps[390]["tavg"],
        with_gaps[391]["electricity_min"],
    ) = (NAN, None, None)
    with_gaps[415]["prcp"], with_gaps[425]["electricity_total"] = None, None
    del with_gaps[250:257], with_gaps[300]
    with_zero = daily_series(3, 300)
    with_zero[-3]["electricity_total"] = 0.0
    with_zero[10]["electricity_total"] = with_zero[20]["electricity_total"] = 99999.0
    return [
        *daily_series(1, 1160),
        *with_gaps,
        *with_zero,
        *(row | {"electricity_total": 0.1} for row in daily_series(4, 260)),
        *(row | {"tsun": None} for row in daily_series(5, 90)),
        *(row | dict.fromkeys(WEATHER_COLUMNS, NAN) for row in daily_series(6, 40)),
        *(row | dict.fromkeys(LOAD_COLUMNS) for row in daily_series(7, 5)),
        *(row | {"tavg": 20.1} for row in daily_series(8, 70, date(2021, 11, 20))),
        *daily_series(9, 1, date(1985, 1, 21)),
        *(row for n_days in (30, 31, 32, 45) for row in daily_series(n_days, n_days)),
    ]


def weather_outlook(history: list[dict]) -> list[dict]:
    rng, rows = np.random.default_rng(0), []
    for series_id in (1, 2, 3, 5, 32):
        last_date = max(
            row["cal_date"] for row in history if row["series_id"] == series_id
        )
        for hour, lead_days in ((0, range(-1, 33)), (6, range(0, 9))):
            for day in (
                last_date + timedelta(lead)
                for lead in lead_days
                if (series_id, lead) != (3, 12)
            ):
                forecast_key = {
                    "series_id": series_id,
                    "cal_date": day,
                    "issued_at": datetime(2014, 1, 1, hour),
                }
                rows.append(forecast_key | generate_weather(day, rng))
    return [*rows, *rows[:5], rows[0] | {"series_id": 45}, rows[0] | {"series_id": 999}]


def meter_readings(
    series_id: int, meter_id: int, start: datetime, hours: int, step: int = 1
) -> list[dict]:
    rng, rows = np.random.default_rng(meter_id), []
    for ts in (start + timedelta(hours=hour) for hour in range(0, hours, step)):
        load = float(rng.integers(400, 440) - 80 * (ts.weekday() >= 5)) / 4
        arrival = ts + timedelta(days=40 if rng.random() < 0.05 else 1)
        rows.append(
            {
                "series_id": series_id,
                "meter_id": meter_id,
                "ts": ts,
                "load_mw": load,
                "received_at": arrival,
            }
        )
    return rows


def hourly_load() -> list[dict]:
    dirty = meter_readings(2, 20, datetime(2018, 3, 9, 5), 150)
    (
        dirty[3]["load_mw"],
        dirty[30]["load_mw"],
        dirty[31]["load_mw"],
        dirty[32]["load_mw"],
    ) = (None, NAN, 0.0, -5.0)
    dirty[40]["ts"], dirty[41]["ts"] = None, datetime(2000, 1, 1)
    dirty[42]["ts"] += timedelta(minutes=30)
    del dirty[60:120]
    return [
        *meter_readings(1, 10, datetime(2017, 11, 1), 277 * 24, step=6),
        *meter_readings(1, 11, datetime(2018, 7, 10), 72),
        *dirty,
        *dirty[:8],
        *[dirty[0]] * 700,
        *meter_readings(3, 30, datetime(2004, 10, 1, 20), 60),
        *(
            row | {"load_mw": NAN}
            for row in meter_readings(4, 40, datetime(2018, 7, 1), 120)
        ),
        *meter_readings(4, 41, datetime(2018, 7, 6), 24),
        *(row | {"ts": None} for row in meter_readings(5, 50, datetime(2018, 7, 1), 3)),
        *(
            row | {"load_mw": None}
            for row in meter_readings(8, 80, datetime(2018, 7, 1), 3)
        ),
        *meter_readings(6, 60, datetime(2017, 11, 1), 260 * 24, step=24),
    ]


def load_series() -> list[dict]:
    stations = {1: 100, 2: 100, 3: 300, 4: None, 7: 100}
    return [
        {"series_id": key, "series_name": None, "station_id": station}
        for key, station in stations.items()
    ]


def load_files() -> list[dict]:
    # The malformed lines and files are synthetic test data.
    edge_case_lines = [
        *(
            "2018-03-09 05:00:00,1.5",
            " 2018-03-09 06:00:00 , -2 ",
            "2018-03-09 06:00:00,3",
            "",
            "   ",
        ),
        *(
            "2018-03-09 07:00:00,",
            "2018-03-09 08:00:00,NA",
            "2018-03-09 09:00:00,NaN",
            "2018-03-11 02:00:00,4",
        ),
        *(
            "Datetime,A_MW",
            "2018-02-30 00:00:00,1",
            "2018-03-09 24:00:00,1",
            "2018-03-09 10:00:60,1",
            "\t",
        ),
        *(
            "2018-3-9 10:00:00,1",
            "2018-03-09T10:00:00,1",
            "2018-03-09 10:00:00",
            "2018-03-09 10:00:00,1,2",
        ),
        *(
            f"2018-03-09 10:00:00,{value}"
            for value in ("1.", ".5", "+1", "1e3", "nan", '"1"', "\u0661", "1\t")
        ),
    ]
    files = [
        (20, 2, "\ufeff Datetime , A_MW \r\n" + "\r\n".join(edge_case_lines) + "\r\n"),
        (
            20,
            1,
            "Datetime,A_MW\n2018-03-09 05:00:00,7\n2018-03-09 07:00:00,8\n2019-01-01 00:00:00,9",
        ),
        (20, 2, "Datetime,A_MW\n2018-03-11 02:00:00,5\n2018-03-12 00:00:00,6\r"),
        (21, 1, "Datetime,_MW\n2010-01-01 00:00:00,1\n2010-01-01 00:00:00,1\n"),
        (21, 1, "Datetime,A_MW"),
        *((20, 3, text) for text in (None, "", "\ufeff", "<html></html>")),
        *(
            (20, 3, f"{header}\n2018-03-09 05:00:00,1")
            for header in (
                "",
                "datetime,A_MW",
                "Datetime,A_KW",
                "Datetime,A_MW,B_MW",
                "\nDatetime,A_MW",
            )
        ),
    ]
    return [
        {
            "file_id": key,
            "series_id": 2,
            "meter_id": meter,
            "received_at": datetime(2018, 9, day),
            "csv_text": text,
        }
        for key, (meter, day, text) in enumerate(files)
    ]


def forecast_log() -> list[dict]:
    rng, rows = np.random.default_rng(0), []
    eval_windows = [
        ("val", None, 0),
        ("test", None, 20),
        ("cv", 1, 40),
        ("cv", 2, 60),
        ("cv", None, 80),
    ]
    models = {
        1: (*ARCHITECTURES, "linear", "BiLSTM"),
        2: ARCHITECTURES,
        3: ARCHITECTURES,
        4: ARCHITECTURES,
    }
    for series_id, model_names in (
        models | {5: ("bigru",), 6: ("other, model",)}
    ).items():
        for model_name in model_names:
            for stage, fold, start_offset in eval_windows[series_id == 5 :]:
                for offset in range(
                    start_offset, start_offset + (1 if series_id == 5 else 15)
                ):
                    truth = {2: float(offset % 20), 3: 0.1}.get(
                        series_id, 100.0 + offset
                    )
                    error = (
                        offset % 3
                        if series_id == 4
                        else float(rng.integers(-40, 40)) / 8
                    )
                    group_key = {
                        "series_id": series_id,
                        "model_name": model_name,
                        "stage": stage,
                        "fold": fold,
                    }
                    day = date(2018, 1, 1) + timedelta(offset)
                    rows.append(
                        group_key
                        | {"cal_date": day, "truth": truth, "pred": truth + error}
                    )
    (
        rows[1]["pred"],
        rows[16]["truth"],
        rows[17]["pred"],
        rows[18]["truth"],
        rows[19]["pred"],
    ) = (NAN, None, NAN, 7.0, 900)
    del rows[95]
    return [*rows, *rows[10:40], *[rows[20]] * 500]


def training_runs() -> list[dict]:
    runs = [
        (1, "bilstm", 2, 5.0, 9),
        (1, "bilstm", 2, 6.0, 9),
        (1, "bilstm", 1, 7.0, 9),
        (1, "bigru", 1, 3.0, 8),
    ]
    runs += [
        (1, "bigru", 2, NAN, None),
        (2, "bigru", 1, 4.0, 8),
        (99, "bigru", 1, 1.0, 8),
    ]
    return [
        {
            "run_id": run_id,
            "series_id": series_id,
            "model_name": model_name,
            "finished_at": datetime(2018, 9, day),
        }
        | {"training_time": seconds, "params": params}
        for run_id, (series_id, model_name, day, seconds, params) in enumerate(runs)
    ]


def saved_networks() -> list[dict]:
    rng, rows = np.random.default_rng(0), []
    for model_name in ARCHITECTURES:
        weights = Weights.initial(model_name, len(FEATURES), rng)
        weights.flat += rng.normal(0, 0.1, len(weights.flat))
        tensors = [
            tensor | {"weights": tensor["weights"].tolist()}
            for tensor in reversed(weights.to_tensors())
        ]
        rows.append({"model_name": model_name, "tensors": tensors})
    return rows
