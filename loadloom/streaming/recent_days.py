"""A stateful operator that retains only the most recent days of each series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loadloom.columns import DATE_COL, SERIES_KEYS, ColumnNames
from loadloom.functions.sql_text import quoted
from loadloom.operators.arrays import build_output_schema

_STATE_SCHEMA = "n_days BIGINT, packed ARRAY<DOUBLE>"


def track_recent_days(
    daily_df: DataFrame,
    max_days: int,
    value_cols: ColumnNames,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """For each series in a micro-batch, emit its latest ``max_days`` days so far and its total day count, ``n_days``.

    Days may arrive out of order. An evicted day can never be among the latest
    again, so the state size per series is bounded.
    """
    state_cols = ["_day", *value_cols]

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_days, packed = state.get if state.exists else (0, [])
        recent_rows = np.array(packed, np.float64).reshape(-1, len(state_cols))
        for batch in batches:
            n_days += len(batch)
            recent_rows = np.concatenate(
                [recent_rows, batch[state_cols].to_numpy(np.float64)]
            )
            recent_rows = recent_rows[np.argsort(recent_rows[:, 0])[-max_days:]]
        packed = recent_rows.ravel().tolist()
        state.update((n_days, packed))
        yield pd.DataFrame(
            [(*key, n_days, packed)], columns=[*keys, "n_days", "packed"]
        )

    updates_df = (
        daily_df.selectExpr(
            *map(quoted, keys),
            f"unix_date({DATE_COL}) AS _day",
            *map(quoted, value_cols),
        )
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            build_output_schema(daily_df, keys, _STATE_SCHEMA),
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return updates_df.selectExpr(
        "*", f"explode(sequence(0, size(packed) - 1, {len(state_cols)})) AS _start"
    ).selectExpr(
        *map(quoted, keys),
        "n_days",
        f"date_from_unix_date(int(packed[_start])) AS {DATE_COL}",
        *(
            f"nanvl(packed[_start + {offset}], NULL) AS {quoted(name)}"
            for offset, name in enumerate(value_cols, 1)
        ),
    )
