"""Streams against their batch counterparts, including a restart from the checkpoint."""

import os
from datetime import datetime, timedelta
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lifecycle_model import expired_reservations
from shelfscope.operators.batches import batch_intake as batch_intake_operator
from shelfscope.operators.replay import replay_order_commands
from shelfscope.operators.stock import stock_as_of
from shelfscope.sources.tables import Tables
from shelfscope.plans import streams
from shelfscope.streaming import batch_intake, order_lifecycle, stock_level


def _write_parts(table: pa.Table, folder: str, parts: list[tuple[int, int]], first_index: int = 0) -> None:
    for i, (start, length) in enumerate(parts, start=first_index):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(start, length), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _end_marker(table: pa.Table) -> pa.Table:
    # A made-up last command, far in the future and for no existing order: it only moves
    # the watermark past every real command; the join to orders drops it.
    far = pc.max(table["ts"]).as_py().replace(year=2034)
    row = {c: [None] for c in table.column_names}
    row.update(command_id=[-1], order_id=[-1], action=["end_of_stream"], ts=[far], received_at=[far])
    return pa.Table.from_pydict(row, schema=table.schema)


def _states(df) -> dict:
    return {r.order_id: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("files", [1, 8, 50])
def test_order_stream_equals_replay_however_arrivals_are_split(spark, sf, files):
    """Commands reach the folder in two parts, each dealt over files in no order; the job restarts between them."""
    cmds = pq.read_table(f"{sf}/order_commands.parquet").sort_by([("received_at", "ascending"), ("command_id", "ascending")])
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = cmds.num_rows // 2
    for part, rows in enumerate((cmds.slice(0, half), pa.concat_tables([cmds.slice(half), _end_marker(cmds)]))):
        for i in range(files):
            pq.write_table(rows.take(list(range(i, rows.num_rows, files))), os.path.join(source, f"part-{part}-{i:05d}.parquet"))
        got = streams.run_order_lifecycle(spark, sf, source, out)
    assert _states(got) == _states(replay_order_commands(Tables(spark, sf)))


@pytest.mark.parametrize("which, files", [("sf", 7), ("odd", 1)])
def test_expired_reservations_are_released(spark, request, which, files):
    folder = request.getfixturevalue(which)
    cmds = pq.read_table(f"{folder}/order_commands.parquet").sort_by([("received_at", "ascending"), ("command_id", "ascending")])
    orders = {o["order_id"]: o for o in pq.read_table(f"{folder}/sales_orders.parquet").to_pylist()}
    items = {}
    for i in pq.read_table(f"{folder}/order_items.parquet").to_pylist():
        items.setdefault(i["order_id"], {})[i["item_id"]] = i["amount"]
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = cmds.num_rows // 2
    for part, rows in enumerate((cmds.slice(0, half), pa.concat_tables([cmds.slice(half), _end_marker(cmds)]))):
        for i in range(files):
            pq.write_table(rows.take(list(range(i, rows.num_rows, files))), os.path.join(source, f"part-{part}-{i:05d}.parquet"))
        got = streams.run_reservation_releases(spark, folder, source, out)
    rows = [tuple(r) for r in got.collect()]
    want = expired_reservations(orders, items, cmds.to_pylist(), datetime(2024, 4, 29))
    assert want and len(rows) == len(want) and set(rows) == want


def test_late_commands_are_dropped_by_their_arrival(spark, sf):
    """With a delay of an hour, exactly the commands that fall behind an earlier arrival are left out."""
    cmds = pq.read_table(f"{sf}/order_commands.parquet").sort_by([("received_at", "ascending"), ("command_id", "ascending")])
    latest, punctual, hour = datetime.min, [], timedelta(hours=1)
    for i, ts in enumerate(cmds["ts"].to_pylist()):
        if ts >= latest - hour if latest > datetime.min else True:
            punctual.append(i)
        latest = max(latest, ts)
    assert len(punctual) < cmds.num_rows
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _write_parts(cmds, source, [(0, 500), (500, cmds.num_rows - 500)])
    args = (spark, source, f"{out}/punctual", f"{out}/checkpoint", "1 hour", 1, 100)
    order_lifecycle.start_punctual_commands(*args).awaitTermination()
    kept = spark.read.parquet(f"{out}/punctual/commands/*").select("command_id").collect()
    assert sorted(r[0] for r in kept) == sorted(cmds.take(punctual)["command_id"].to_pylist())


def test_batch_intake_stream_passes_repeated_forms_once(spark, sf):
    forms = pq.read_table(f"{sf}/raw_batches.parquet")
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = forms.num_rows // 2
    want = {r.batch_id: (r.valid, r.errors) for r in batch_intake_operator(Tables(spark, sf)).collect()}
    args = (spark, Tables(spark, sf), source, f"{out}/intake", f"{out}/checkpoint", 1)
    _write_parts(forms, source, [(0, half), (half - 50, 100)])
    batch_intake.start_batch_intake(*args).awaitTermination()
    _write_parts(forms, source, [(half, forms.num_rows - half)], first_index=2)
    batch_intake.start_batch_intake(*args).awaitTermination()
    rows = batch_intake.intake_table(spark, f"{out}/intake").collect()
    assert len(rows) == len(want) and {r.batch_id: (r.valid, r.errors) for r in rows} == want
    loaded = spark.read.parquet(f"{out}/intake/batches").count()
    assert loaded == sum(valid for valid, _ in want.values())


def test_stock_level_stream_equals_last_reading(spark, sf):
    t = Tables(spark, sf)
    log = pq.read_table(f"{sf}/stock_log.parquet")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Newest rows first, so later micro-batches carry older log ids.
    log = log.sort_by([("log_id", "descending")])
    half = log.num_rows // 2
    _write_parts(log, source, [(0, half), (half, log.num_rows - half)])
    stock_level.start_stock_levels(spark, t, source, f"{out}/levels", f"{out}/checkpoint", files_per_batch=1).awaitTermination()
    got = {(r.product_id, r.store_id): (r.log_id, r.level) for r in stock_level.stock_level_table(spark, f"{out}/levels").filter("series = 'STORE'").collect()}
    last = stock_as_of(t, datetime(2100, 1, 1)).collect()
    want = {(r.product_id, r.store_id): r.store_level for r in last}
    assert set(got) == set(want)
    assert all((got[k][1] == want[k]) or (got[k][1] is None and want[k] is None) for k in want)


def test_sale_share_stream_equals_daily_counts(spark, sf):
    from oracle import compare, duckdb_frame
    from shelfscope.operators.procurement_sql import SALE_SHARE_STREAM_SQL
    from shelfscope.streaming import sale_share

    samples = pq.read_table(f"{sf}/sale_samples.parquet").sort_by([("ts", "ascending")])
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = samples.num_rows // 2
    _write_parts(samples, source, [(0, half), (half, samples.num_rows - half)])
    # A made-up snapshot far in the future for no listing: it only moves the watermark.
    far = pc.max(samples["ts"]).as_py().replace(year=2034)
    marker = pa.Table.from_pydict({"item_id": [-1], "ts": [far], "ab": [None], "instant": [None]}, schema=samples.schema)
    pq.write_table(marker, os.path.join(source, "part-00002.parquet"))
    os.utime(os.path.join(source, "part-00002.parquet"), (1_000_002, 1_000_002))
    sale_share.start_sale_shares(spark, Tables(spark, sf), source, f"{out}/shares", f"{out}/checkpoint", files_per_batch=1).awaitTermination()
    got = sale_share.sale_share_table(spark, f"{out}/shares").toPandas()
    assert compare(got, duckdb_frame(SALE_SHARE_STREAM_SQL, sf), ["day", "product_id", "store_id"]) == []


def test_commands_reach_an_order_in_one_column(spark, sf):
    """Each further column is converted once for every order, which takes longer than applying its commands."""

    def columns_seen(key, frames, state):
        state.update(("",))
        yield order_lifecycle.update_row(order_id=int(key[0]), status=" ".join(next(frames).columns))

    t, out = Tables(spark, sf), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_parts(pq.read_table(f"{sf}/order_commands.parquet"), source, [(0, 50)])
    order_lifecycle.start_order_lifecycle(spark, source, t.sales_orders, t.order_items, f"{out}/states", f"{out}/checkpoint", advance=columns_seen).awaitTermination()
    assert {r.status for r in spark.read.parquet(f"{out}/states").collect()} == {"order_id event_ts row"}
