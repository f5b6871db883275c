"""Replaying every command of each order through the lifecycle state machine.

Whether a command is legal depends on the outcome of the commands before it, so the
replay is a fold. It is parallelised as a scan over transition functions: the state that
matters for legality is finite (status x blocked x deadline-set, 32 states), so the
effect of a run of commands is a 32-entry table mapping each start state to its end
state, counts and last status and deadline changes. Tables compose associatively, so an
order with very many commands is cut into parts along time, each part folds its own
commands, and the order then composes the parts' tables. All other orders fold their
commands in one go from the state they are stored in.

Whether an order holds a non-zero line at a confirm does not depend on lifecycle state;
it is a prefix sum of per-item changes, computed beforehand with the as-of scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import ITEM_ACTION, ORDER_STATUSES, RESERVATION_HOURS, TRANSITIONS, as_datetime
from shelfscope.functions.timecols import micros_between, to_micros, ts_lit
from shelfscope.operators.orders import commands, is_blocked, target_status
from shelfscope.operators.sequence import asof_sums, in_parts, large_key_cuts, next_in_order, ordered_scan
from shelfscope.sources.tables import Tables

STATES = len(ORDER_STATUSES) + 1  # the last index stands for any status outside the list
OTHER = len(ORDER_STATUSES)
N_STATES = STATES * 4
#: An order with more commands is folded in parts.
MOST_COMMANDS = 50_000
# Total order of commands: (ts, command_id) packed into one exact decimal.
POSITION = "decimal(38,0)"
_ID_OFFSET = 2**63
_ID_SPAN = 2**64


def status_index(col) -> F.Column:
    expr = None
    for i, name in enumerate(ORDER_STATUSES):
        expr = F.when(col == name, F.lit(i)) if expr is None else expr.when(col == name, F.lit(i))
    return expr.otherwise(F.lit(OTHER))


def status_of(state, stored) -> F.Column:
    """Status name of a lifecycle state; ``stored`` when it lies outside the known ones."""
    index = F.floor(state / 4).cast("int")
    names = F.array(*[F.lit(s) for s in ORDER_STATUSES])
    return F.when(index == OTHER, stored).otherwise(F.element_at(names, index + 1))


def position(ts, command_id) -> F.Column:
    span = F.lit(str(_ID_SPAN)).cast(POSITION)
    offset = F.lit(str(_ID_OFFSET)).cast(POSITION)
    return to_micros(ts).cast(POSITION) * span + (command_id.cast(POSITION) + offset)


def _target_case(status: str) -> str:
    """SQL for the status index a legal action leads to from ``status``, else NULL."""
    idx = {name: i for i, name in enumerate(ORDER_STATUSES)}
    arms = " ".join(
        f"WHEN c.action = '{a}' AND {status} = {idx[src]} THEN {idx[dst]}" for a, src, dst in TRANSITIONS
    )
    return f"CASE {arms} END"


def _accepts() -> str:
    """SQL for whether command ``c`` is accepted in state ``x.e``."""
    target = _target_case("(x.e div 4)")
    return f"(c.action = '{ITEM_ACTION}' OR (({target}) IS NOT NULL AND NOT (c.action = 'cancel' AND ((x.e div 2) % 2) = 1)))"


def _step_sql() -> str:
    """One command applied to one table entry ``x`` (its end state ``x.e`` is the current state)."""
    target = _target_case("(x.e div 4)")
    reserved = ORDER_STATUSES.index("RESERVED")
    hour = f"timestampadd(HOUR, {RESERVATION_HOURS}, c.ts)"
    item = f"c.action = '{ITEM_ACTION}'"
    ok = _accepts()
    life_ok = f"(NOT {item} AND {ok})"
    new_status = f"CASE WHEN {life_ok} THEN ({target}) ELSE x.e div 4 END"
    new_blocked = f"CASE WHEN {life_ok} AND c.action IN ('pay', 'cancel', 'delete') THEN 0 ELSE (x.e div 2) % 2 END"
    renew = (
        f"(({item} AND (x.e div 4) = {reserved} AND x.e % 2 = 1) OR "
        f"({life_ok} AND c.action = 'confirm' AND (x.e div 4) = {reserved} AND c.nz AND x.e % 2 = 1))"
    )
    set_dl = f"(({life_ok} AND c.action = 'reserve') OR {renew})"
    clear_dl = f"({life_ok} AND c.action = 'release')"
    new_dl = f"CASE WHEN {set_dl} THEN 1 WHEN {clear_dl} THEN 0 ELSE x.e % 2 END"
    return (
        "named_struct("
        f"'e', ({new_status}) * 4 + ({new_blocked}) * 2 + ({new_dl}), "
        f"'acc', x.acc + CASE WHEN {ok} THEN 1L ELSE 0L END, "
        f"'rej', x.rej + CASE WHEN {ok} THEN 0L ELSE 1L END, "
        f"'sts', CASE WHEN {life_ok} THEN c.ts ELSE x.sts END, "
        f"'dk', CASE WHEN {set_dl} THEN 1 WHEN {clear_dl} THEN 2 ELSE x.dk END, "
        f"'dv', CASE WHEN {set_dl} THEN {hour} WHEN {clear_dl} THEN CAST(NULL AS TIMESTAMP_NTZ) ELSE x.dv END)"
    )


ENTRY_TYPE = "STRUCT<e: INT, acc: BIGINT, rej: BIGINT, sts: TIMESTAMP_NTZ, dk: INT, dv: TIMESTAMP_NTZ>"
TABLE_TYPE = f"ARRAY<{ENTRY_TYPE}>"
IDENTITY_SQL = (
    f"CAST(transform(sequence(0, {N_STATES - 1}), s -> named_struct('e', s, 'acc', 0L, 'rej', 0L, "
    f"'sts', CAST(NULL AS TIMESTAMP_NTZ), 'dk', 0, 'dv', CAST(NULL AS TIMESTAMP_NTZ))) AS {TABLE_TYPE})"
)

COMPOSE_SQL = (
    "transform(f, x -> named_struct("
    "'e', element_at(g, x.e + 1).e, "
    "'acc', x.acc + element_at(g, x.e + 1).acc, "
    "'rej', x.rej + element_at(g, x.e + 1).rej, "
    "'sts', coalesce(element_at(g, x.e + 1).sts, x.sts), "
    "'dk', CASE WHEN element_at(g, x.e + 1).dk != 0 THEN element_at(g, x.e + 1).dk ELSE x.dk END, "
    "'dv', CASE WHEN element_at(g, x.e + 1).dk != 0 THEN element_at(g, x.e + 1).dv ELSE x.dv END))"
)


def _fold_commands_sql(list_col: str) -> str:
    """Fold a position-sorted array of commands into a transition table."""
    return f"aggregate({list_col}, {IDENTITY_SQL}, (t, c) -> CAST(transform(t, x -> {_step_sql()}) AS {TABLE_TYPE}))"


def _compose_tables_sql(list_col: str) -> str:
    """Compose a bucket-sorted array of transition tables, earliest first."""
    body = COMPOSE_SQL.replace("transform(f,", "transform(acc,").replace("element_at(g,", "element_at(b.tbl,")
    return f"aggregate({list_col}, {IDENTITY_SQL}, (acc, b) -> CAST({body} AS {TABLE_TYPE}))"


def start_state() -> F.Column:
    """The lifecycle state that a stored order starts from."""
    return (
        status_index(F.col("status")) * 4
        + F.when(is_blocked(F.col("deliveries")), 2).otherwise(0)
        + F.when(F.col("reserved_until").isNotNull(), 1).otherwise(0)
    )


def _nz(amount) -> F.Column:
    """1 when an amount is non-zero, else 0 (a missing amount counts as 0)."""
    return F.when(F.coalesce(amount, F.lit(0)) != 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def nonzero_before(t: Tables, cmds: DataFrame, cuts: DataFrame | None) -> DataFrame:
    """Each lifecycle command with ``nz``: whether its order holds a non-zero line just before it.

    The count of non-zero lines moves only with upserts: an upsert adds its own
    non-zero-ness and takes back that of the item's previous amount (the item's earlier
    upsert, or its stored line for the first upsert). Those deltas are summed as of each
    command's position.
    """
    items = t.order_items.select("order_id", "item_id", F.col("amount").alias("stored_amount"))
    upserts = cmds.filter(F.col("action") == ITEM_ACTION).select(
        "order_id", F.col("item.item_id").alias("item_id"), F.col("item.amount").alias("amount"), "pos"
    )
    upserts = upserts.filter(F.col("item_id").isNotNull())
    chained = next_in_order(upserts, ["order_id", "item_id"], "pos", ["pos"], cuts)
    own = chained.select("order_id", F.col("pos").alias("at"), _nz(F.col("amount")).alias("delta"))
    handed_on = chained.filter(F.col("next_pos").isNotNull()).select(
        "order_id", F.col("next_pos").alias("at"), (-_nz(F.col("amount"))).alias("delta")
    )
    first = upserts.groupBy("order_id", "item_id").agg(F.min("pos").alias("at")).join(items, ["order_id", "item_id"])
    stored_out = first.select("order_id", "at", (-_nz(F.col("stored_amount"))).alias("delta"))
    events = own.unionByName(handed_on).unionByName(stored_out)
    base = items.groupBy("order_id").agg(F.sum(_nz(F.col("stored_amount"))).alias("nz0"))
    points = cmds.filter(F.col("action") != ITEM_ACTION).select("order_id", F.col("pos").alias("at"), "action", "ts")
    before = asof_sums(events, points, ["order_id"], "at", ["delta"], cuts)
    return before.join(base, "order_id", "left").select(
        "order_id", F.col("at").alias("pos"), "action", "ts", ((F.coalesce(F.col("nz0"), F.lit(0)) + F.col("sum_delta")) > 0).alias("nz")
    )


def placed_commands(t: Tables) -> DataFrame:
    """Distinct commands of existing orders with ``pos``, their place in the order's replay."""
    cmds = commands(t).join(t.sales_orders.select("order_id"), "order_id", "left_semi")
    return cmds.withColumn("pos", position(F.col("ts"), F.col("command_id")))


def command_cuts(t: Tables) -> DataFrame | None:
    """Where the commands of each order with very many are cut."""
    return t.memo(
        "command_cuts", lambda: large_key_cuts(placed_commands(t), ["order_id"], "pos", min(t.large_key, MOST_COMMANDS))
    )


def replay_order_commands(t: Tables) -> DataFrame:
    """Final state of every order with commands after replaying them in (ts, command_id) order."""
    orders = t.sales_orders
    cmds = placed_commands(t)
    cuts = command_cuts(t)
    upserts = cmds.filter(F.col("action") == ITEM_ACTION).select("order_id", "pos", "action", "ts", F.lit(False).alias("nz"))
    c = in_parts(nonzero_before(t, cmds, cuts).unionByName(upserts), F.col("pos"), cuts)
    run = F.array_sort(F.collect_list(F.struct("pos", "action", "ts", "nz"))).alias("cmds")
    start = start_state()
    initial = (
        "named_struct('e', _start, 'acc', 0L, 'rej', 0L, 'sts', CAST(NULL AS TIMESTAMP_NTZ), "
        "'dk', 0, 'dv', CAST(NULL AS TIMESTAMP_NTZ))"
    )
    fold = f"aggregate(cmds, CAST({initial} AS {ENTRY_TYPE}), (x, c) -> CAST({_step_sql()} AS {ENTRY_TYPE}))"
    whole = c.filter(F.col("_bucket").isNull()).groupBy("order_id").agg(run)
    x = whole.join(orders, "order_id").withColumn("_start", start).withColumn("_r", F.expr(fold)).drop("cmds", "_start")
    if cuts is not None:
        per_part = c.filter(F.col("_bucket").isNotNull()).groupBy("order_id", "_bucket").agg(run).select(
            "order_id", "_bucket", F.expr(_fold_commands_sql("cmds")).alias("tbl")
        )
        per_order = per_part.groupBy("order_id").agg(
            F.array_sort(F.collect_list(F.struct("_bucket", "tbl"))).alias("tables")
        ).select("order_id", F.expr(_compose_tables_sql("tables")).alias("fn"))
        cut = per_order.join(orders, "order_id").withColumn("_r", F.element_at(F.col("fn"), start + 1)).drop("fn")
        x = x.unionByName(cut)
    status = status_of(F.col("_r.e"), F.col("status"))
    reserved = (
        F.when(F.col("_r.dk") == 1, F.col("_r.dv"))
        .when(F.col("_r.dk") == 2, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("reserved_until"))
    )
    return x.select(
        "order_id",
        status.alias("status"),
        F.coalesce(F.col("_r.sts"), F.col("status_updated_at")).alias("status_updated_at"),
        reserved.alias("reserved_until"),
        F.col("_r.acc").cast("long").alias("n_accepted"),
        F.col("_r.rej").cast("long").alias("n_rejected"),
    )


def replay_steps(t: Tables) -> DataFrame:
    """Every command of the replay with its verdict and the order's status before and after it.

    Columns: order_id, pos, command_id, action, ts, accepted, from_status, status. The fold keeps
    one number per command. An order with very many commands is folded in parts, each from the
    state that the tables of the parts before it lead to.
    """

    def build() -> DataFrame:
        cuts = command_cuts(t)
        cmds = placed_commands(t).select("order_id", "pos", "command_id", "action", "ts", F.lit(False).alias("nz"))
        run = F.array_sort(F.collect_list(F.struct("pos", "command_id", "action", "ts", "nz"))).alias("cmds")
        runs = in_parts(cmds, F.col("pos"), cuts).groupBy("order_id", "_bucket").agg(run)
        orders = t.sales_orders.select("order_id", F.col("status").alias("_stored"), start_state().alias("_start"))
        x = runs.join(orders, "order_id")
        if cuts is not None:
            tables = runs.filter(F.col("_bucket").isNotNull()).select("order_id", "_bucket", F.expr(_fold_commands_sql("cmds")).alias("tbl"))
            per_order = tables.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("_bucket", "tbl"))).alias("tables"))
            walk = (
                "aggregate(tables, named_struct('e', _start, 'at', CAST(array() AS ARRAY<INT>)), "
                "(x, b) -> named_struct('e', element_at(b.tbl, x.e + 1).e, 'at', array_append(x.at, x.e))).at"
            )
            starts = per_order.join(orders, "order_id").select(
                "order_id", F.explode(F.arrays_zip(F.col("tables._bucket").alias("b"), F.expr(walk).alias("e"))).alias("_p")
            ).select("order_id", F.col("_p.b").alias("_bucket"), F.col("_p.e").alias("_later"))
            x = x.join(starts, ["order_id", "_bucket"], "left").withColumn("_start", F.coalesce("_later", "_start"))
        ok = _accepts()
        moved = f"{ok} AND c.action != '{ITEM_ACTION}'"
        freed = f"({moved} AND c.action IN ('pay', 'cancel', 'delete'))"
        after = (
            f"(CASE WHEN {moved} THEN {_target_case('(x.e div 4)')} ELSE x.e div 4 END) * 4 "
            f"+ CASE WHEN {freed} THEN 0 ELSE x.e % 4 END"
        )
        fold = (
            "aggregate(cmds, named_struct('e', _start, 'codes', CAST(array() AS ARRAY<INT>)), (x, c) -> named_struct("
            f"'e', CAST({after} AS INT), 'codes', array_append(x.codes, CAST(x.e * 2 + CASE WHEN {ok} THEN 1 ELSE 0 END AS INT)))).codes"
        )
        steps = x.withColumn("_codes", F.expr(fold)).select(
            "order_id", "_stored", F.explode(F.arrays_zip("cmds", "_codes")).alias("s")
        )
        before, accepted = F.floor(F.col("s._codes") / 2), F.col("s._codes") % 2 == 1
        from_status = status_of(before, F.col("_stored"))
        return steps.select(
            "order_id", "s.cmds.pos", "s.cmds.command_id", "s.cmds.action", "s.cmds.ts",
            accepted.alias("accepted"), from_status.alias("from_status"),
            F.when(accepted, F.coalesce(target_status(F.col("s.cmds.action"), from_status), from_status)).otherwise(from_status).alias("status"),
        )

    return t.memo("replay_steps", build)


def order_status_history(t: Tables, since=None, before=None) -> DataFrame:
    """Each accepted lifecycle command as a change of status, with the hours spent in the new one.

    ``since`` and ``before`` choose rows by the time of the change; either may be left out. The
    changes are numbered, and end, as in the whole replay.
    """
    changes = replay_steps(t).filter(F.col("accepted") & (F.col("action") != ITEM_ACTION)).withColumn("one", F.lit(1))
    x = ordered_scan(changes, ["order_id"], ["pos"], sums=["one"], after=["ts"], cuts=command_cuts(t))
    if since is not None:
        x = x.filter(F.col("ts") >= ts_lit(as_datetime(since)))
    if before is not None:
        x = x.filter(F.col("ts") < ts_lit(as_datetime(before)))
    return x.select(
        "order_id",
        F.col("sum_one").cast("int").alias("change_no"),
        "command_id",
        "from_status",
        "status",
        F.col("ts").alias("since"),
        F.col("after_ts").alias("until"),
        (micros_between(F.col("ts"), F.col("after_ts")) / F.lit(3.6e9)).alias("hours"),
    )
