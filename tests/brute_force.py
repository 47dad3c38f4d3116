"""Brute-force reference implementations of the forecasting jobs, computed one series, day and equation at a time."""

import numpy as np
import pandas as pd

from loadloom.columns import FEATURES, LOAD_COLUMNS

FEATURE_COLUMNS = list(FEATURES)


def logistic(x):
    return np.exp(-np.logaddexp(0, -x))


def run_rnn_direction(tensors, layer_name, inputs):
    hidden = np.zeros(48)
    cell_state = np.zeros(48)
    outputs = []
    for x in inputs:
        u = tensors[f"{layer_name}.wx"] @ x + tensors[f"{layer_name}.bx"]
        v = tensors[f"{layer_name}.wh"] @ hidden + tensors[f"{layer_name}.bh"]
        if len(u) == 4 * 48:
            i, f, g, o = (u + v).reshape(4, 48)
            cell_state = logistic(f) * cell_state + logistic(i) * np.tanh(g)
            hidden = logistic(o) * np.tanh(cell_state)
        else:
            r, z = logistic(u[:96] + v[:96]).reshape(2, 48)
            hidden = (1 - z) * np.tanh(u[96:] + r * v[96:]) + z * hidden
        outputs.append(hidden)
    return np.array(outputs)


def network_output(tensors, x):
    for block in (1, 2) if "conv1.w" in tensors else ():
        padded = np.pad(x, [(1, 1), (0, 0)])
        x = np.array(
            [
                np.einsum("ocj,jc->o", tensors[f"conv{block}.w"], padded[t : t + 3])
                for t in range(len(x))
            ]
        )
        x = np.maximum(x + tensors[f"conv{block}.b"], 0)
        mean, variance, gain, shift = (
            tensors[f"norm{block}.{param}"]
            for param in ("mean", "var", "gain", "shift")
        )
        x = (x - mean) / np.sqrt(variance + 1e-5) * gain + shift
    for layer in (1, 2):
        forward = run_rnn_direction(tensors, f"rnn{layer}f", x)
        backward = run_rnn_direction(tensors, f"rnn{layer}b", x[::-1])
        x = np.hstack([forward, backward[::-1]])
    dense = np.maximum(tensors["dense1.w"] @ x[-1] + tensors["dense1.b"], 0)
    return (tensors["dense2.w"] @ dense + tensors["dense2.b"]).item()


def tensors_by_name(records) -> dict:
    return {
        record["tensor"]: np.reshape(record["weights"], record["dims"])
        for record in records
    }


def next_day_history_features(totals) -> dict:
    lags = np.concatenate([totals[::-1][:30], np.full(30, np.nan)])
    features = {f"lag_{k}": lags[k - 1] for k in (1, 2, 3, 7, 14, 30)}
    for k in (7, 30):
        features |= {
            f"rolling_mean_{k}": lags[:k].mean(),
            f"rolling_std_{k}": lags[:k].std(ddof=1),
        }
        features |= {
            f"rolling_max_{k}": lags[:k].max(),
            f"rolling_min_{k}": lags[:k].min(),
        }
    return features | {"diff_lag_1": lags[0] - lags[1], "diff_lag_7": lags[6] - lags[7]}


def with_features(days: pd.DataFrame, calendar: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("cal_date").merge(calendar, on="cal_date", how="left")
    totals = days.electricity_total.to_numpy()
    days = days.join(
        pd.DataFrame(
            [
                next_day_history_features(totals[:row_idx])
                for row_idx in range(len(days))
            ]
        )
    )
    season_features = {
        f"season_{name}": 1.0 * (days.season == name)
        for name in ("autumn", "spring", "summer", "winter")
    }
    degree_days = {
        "cdd": np.maximum(days.tavg - 18, 0),
        "hdd": np.maximum(18 - days.tavg, 0),
    }
    temperature_features = {
        "tavg_sq": days.tavg * days.tavg,
        "temp_range": days.tmax - days.tmin,
    }
    return days.assign(
        **season_features,
        **degree_days,
        **temperature_features,
        truth=totals,
        target_diff=totals - days.lag_1,
    )


def compute_scores(truth, pred) -> dict:
    valid_mask = ~np.isnan(np.asarray(truth) + np.asarray(pred))
    truth, error = (
        np.asarray(truth)[valid_mask],
        (np.asarray(truth) - np.asarray(pred))[valid_mask],
    )
    if not valid_mask.any():
        return {"n_days": 0} | dict.fromkeys(("rmse", "mae", "mape", "r2"))
    return {
        "n_days": len(truth),
        "rmse": np.sqrt(np.mean(error**2)),
        "mae": np.mean(np.abs(error)),
        "mape": 100 * np.mean(np.abs(error / truth)) if truth.all() else None,
        "r2": 1 - np.mean(error**2) / truth.var() if np.ptp(truth) else None,
    }


def score_groups(df: pd.DataFrame, group_cols: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        [
            dict(zip(group_cols, key)) | compute_scores(group.truth, group.pred)
            for key, group in df.groupby(group_cols)
        ]
    )


def melt_predictions(wide_df: pd.DataFrame, variable_col: str) -> pd.DataFrame:
    long_df = wide_df.melt(
        [name for name in wide_df if not name.endswith("_pred")],
        var_name=variable_col,
        value_name="pred",
    )
    return long_df.assign(
        **{variable_col: long_df[variable_col].str.removesuffix("_pred")}
    )


class ReferenceModel:
    """Standard scalers and a minimum-norm least-squares model fitted on the training rows."""

    def __init__(self, train_df: pd.DataFrame, target_col: str = "target_diff"):
        values = train_df[[*FEATURE_COLUMNS, target_col]].to_numpy(float)
        self.mean = values.mean(0)
        self.scale = np.where(values.std(0) < 1e-9, 1, values.std(0))
        self.scaled = (values - self.mean) / self.scale
        self.coefficients = (
            np.linalg.pinv(self.scaled[:, :-1], rcond=1e-5) @ self.scaled[:, -1]
        )

    def inputs(self, df: pd.DataFrame) -> np.ndarray:
        return (df[FEATURE_COLUMNS].to_numpy(float) - self.mean[:-1]) / self.scale[:-1]

    def unscale(self, output):
        return output * self.scale[-1] + self.mean[-1]

    def linear(self, df: pd.DataFrame) -> np.ndarray:
        return self.unscale((self.inputs(df) * self.coefficients).sum(1))

    def network(self, tensors, window_df: pd.DataFrame) -> float:
        is_complete = (
            len(window_df) == 28 and not np.isnan(self.inputs(window_df)).any()
        )
        return (
            self.unscale(network_output(tensors, self.inputs(window_df)))
            if is_complete
            else np.nan
        )


class ReferenceSeries:
    def __init__(self, days: pd.DataFrame, calendar: pd.DataFrame):
        self.raw = days
        self.days = with_features(days, calendar)
        self.key = {"series_id": days.series_id.iloc[0]}
        complete_df = self.days.dropna(subset=[*LOAD_COLUMNS, *FEATURE_COLUMNS])
        self.frame = complete_df.assign(prev=complete_df.truth.shift())
        train_end = int(0.7 * len(complete_df))
        val_end = int(0.85 * len(complete_df))
        self.train, self.val, self.test = (
            self.frame[:train_end],
            self.frame[train_end:val_end],
            self.frame[val_end:],
        )
        self.scored = self.test[28:]
        self.fit = ReferenceModel(self.train) if train_end else None

    def linear_change(self, days, row_idx):
        return self.fit.linear(days[row_idx : row_idx + 1]).item()

    def network_change(self, tensors):
        return lambda days, row_idx: self.fit.network(
            tensors, days[max(row_idx - 28, 0) : row_idx]
        )


def backtest_last_30_days(days: pd.DataFrame, predict_diff) -> pd.DataFrame:
    recursive_df = days.copy()
    totals = days.truth.to_numpy(copy=True)
    row_indices = range(len(days) - 30, len(days))
    for row_idx in row_indices:
        history_features = next_day_history_features(totals[:row_idx])
        recursive_df.loc[row_idx, list(history_features)] = list(
            history_features.values()
        )
        totals[row_idx] = totals[row_idx - 1] + predict_diff(recursive_df, row_idx)
    onestep_preds = [
        days.truth[row_idx - 1] + predict_diff(days, row_idx) for row_idx in row_indices
    ]
    horizon_df = days[-30:][["series_id", "cal_date", "truth"]]
    return horizon_df.assign(
        lead_step=range(1, 31), onestep_pred=onestep_preds, recursive_pred=totals[-30:]
    )


def replayed_errors(series: ReferenceSeries) -> dict[int, list[float]]:
    errors = {lead: [] for lead in range(1, 31)}
    days = series.days.to_dict("records")
    model = series.fit
    for origin in series.test.index:
        totals = series.days.truth.to_numpy(copy=True)
        for lead, row_idx in enumerate(range(origin, min(origin + 30, len(days))), 1):
            day = days[row_idx] | next_day_history_features(totals[:row_idx])
            scaled = (
                np.array([day[name] for name in FEATURE_COLUMNS]) - model.mean[:-1]
            ) / model.scale[:-1]
            totals[row_idx] = totals[row_idx - 1] + model.unscale(
                (scaled * model.coefficients).sum()
            )
            if not np.isnan(error := day["truth"] - totals[row_idx]):
                errors[lead].append(error)
    return errors
