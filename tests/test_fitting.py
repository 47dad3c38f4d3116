"""Tests for scheduling fits of all architectures in a single queue that is committed in batches."""

from loadloom.operators import networks
from tests.compare import collect_sorted

FIT_KEYS = ("series_id", "fold", "model_name")


def test_fits_are_scheduled_by_descending_cost_across_architectures(spark):
    sizes_expr = "stack(3, 'train', 10 + 20 * id, 'val', 40L, 'test', if(id = 5, 28, 29L)) AS (split, size)"
    prepared_df = (
        spark.range(8)
        .selectExpr("id AS series_id", sizes_expr)
        .selectExpr("*", "explode(sequence(1, size))")
    )
    queue = networks.schedule_fits(networks.list_eligible_fits(prepared_df))
    fits = collect_sorted(queue.fits, "_task", "series_id", "model_name")
    costs = [
        (10 + 20 * series_id) * networks.EPOCH_COSTS[model_name]
        for _, series_id, model_name in fits
    ]
    assert [task for task, *_ in fits] == list(range(18)) and costs == sorted(
        costs, reverse=True
    )
    assert {series_id for _, series_id, _ in fits} == {1, 2, 3, 4, 6, 7}

    batches = [
        collect_sorted(batch.fits, "_task", "series_id", "model_name")
        for batch in queue.waves(7)
    ]
    assert [[task for task, *_ in batch] for batch in batches] == [list(range(6))] * 3
    assert [fit[1:] for batch in batches for fit in batch] == [fit[1:] for fit in fits]
