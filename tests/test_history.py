from shelfscope.plans.availability import _period
from shelfscope.config import DEFAULT_PERIOD
from shelfscope.sources.history import merge_into_history, read_history
from shelfscope.streaming.order_lifecycle import apply_command


def test_merge_passes_over_a_part_left_by_a_killed_run(spark, tmp_path):
    place = str(tmp_path / "history")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    first = merge_into_history(spark, place, rows, "id")
    (tmp_path / "history" / "v00000002" / "_temporary").mkdir(parents=True)
    more = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    second = merge_into_history(spark, place, more, "id")
    assert second.endswith("v00000003") and spark.read.parquet(second).count() == 1
    assert spark.read.parquet(first).count() == 2
    assert merge_into_history(spark, place, more, "id") is None
    assert sorted(r.id for r in read_history(spark, place, rows.schema).collect()) == [1, 2, 3]


def test_period_with_one_bound():
    assert _period(None, None) == DEFAULT_PERIOD
    assert _period(DEFAULT_PERIOD.start, None) == DEFAULT_PERIOD


def test_large_item_ids_stay_apart():
    state = {"status": "DRAFT", "deadline": None, "items": {}, "acc": 0, "rej": 0, "blocked": False}
    apply_command(state, 0, "upsert_item", str(2**60), True)
    apply_command(state, 0, "upsert_item", str(2**60 + 1), False)
    assert state["items"] == {str(2**60): True, str(2**60 + 1): False}
