"""A sequential, one-order-at-a-time model of the order lifecycle, used to test the
parallel replay. Written for clarity, not speed: it walks each order's commands in order."""

from __future__ import annotations

from datetime import timedelta
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

LEGAL = {
    ("reserve", "DRAFT"): "RESERVED",
    ("release", "RESERVED"): "DRAFT",
    ("confirm", "DRAFT"): "CONFIRMED",
    ("confirm", "RESERVED"): "CONFIRMED",
    ("pay", "CONFIRMED"): "PAID",
    ("cancel", "CONFIRMED"): "CANCELED",
    ("cancel", "PAID"): "CANCELED",
    ("cancel", "IN_PROGRESS"): "CANCELED",
    ("delete", "DRAFT"): "DELETED",
    ("delete", "RESERVED"): "DELETED",
}
HOUR = timedelta(hours=1)


def replay(orders: dict, items: dict, commands: list[dict]) -> dict:
    """orders: id -> dict(status, status_updated_at, reserved_until, deliveries);
    items: order id -> {item id: amount}; commands: dicts with command_id, order_id,
    action, ts, item (dict or None). Returns order id -> final state."""
    seen, per_order = set(), {}
    for c in commands:
        if c["command_id"] in seen or c["order_id"] not in orders:
            continue
        seen.add(c["command_id"])
        per_order.setdefault(c["order_id"], []).append(c)
    out = {}
    for oid, cmds in per_order.items():
        o = orders[oid]
        status, updated, deadline = o["status"], o["status_updated_at"], o["reserved_until"]
        blocked = any(d.get("status") in ("FACT", "SHIPPED") for d in (o["deliveries"] or []))
        amounts = dict(items.get(oid, {}))
        acc = rej = 0
        for c in sorted(cmds, key=lambda c: (c["ts"], c["command_id"])):
            action = c["action"].strip().lower()
            if action == "upsert_item":
                acc += 1
                item = c["item"] or {}
                if item.get("item_id") is not None:
                    amounts[item["item_id"]] = item.get("amount")
                if status == "RESERVED" and deadline is not None:
                    deadline = c["ts"] + HOUR
                continue
            target = LEGAL.get((action, status))
            if target is None or (action == "cancel" and blocked):
                rej += 1
                continue
            acc += 1
            nonzero = any(a not in (None, 0) for a in amounts.values())
            if action == "reserve":
                amounts = {k: a for k, a in amounts.items() if a not in (None, 0)}
                deadline = c["ts"] + HOUR
            elif action == "release":
                deadline = None
            elif action == "confirm":
                if status == "RESERVED" and nonzero and deadline is not None:
                    deadline = c["ts"] + HOUR
            if action in ("pay", "cancel", "delete"):
                blocked = False
            status, updated = target, c["ts"]
        out[oid] = dict(status=status, status_updated_at=updated, reserved_until=deadline, n_accepted=acc, n_rejected=rej)
    return out


def expired_reservations(orders: dict, items: dict, commands: list[dict], at) -> set[tuple]:
    """(order id, deadline, reserved at) of every reservation that a deadline ended: a made-up release takes its place."""
    distinct, found = {c["command_id"]: c for c in commands if c["order_id"] in orders}, set()
    per_order = {oid: [] for oid in orders}
    for c in sorted(distinct.values(), key=lambda c: (c["ts"], c["command_id"])):
        per_order[c["order_id"]].append(c)
    for oid, waiting in per_order.items():
        done = []
        for c in [*waiting, None]:
            s = replay({oid: orders[oid]}, items, done).get(oid, orders[oid])
            limit, number = (at, 0) if c is None else (c["ts"], c["command_id"] - 0.5)
            if s["status"] == "RESERVED" and s["reserved_until"] is not None and s["reserved_until"] <= limit:
                found.add((oid, s["reserved_until"], s["status_updated_at"]))
                done.append({"order_id": oid, "command_id": number, "action": "release", "ts": s["reserved_until"], "item": None})
            done.append(c)
    return found


def _rounded(value, places: int):
    return None if value is None else value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN)


def replay_tables(orders: dict, lines: list[dict], offers: dict, commands: list[dict]) -> tuple[dict, list[tuple]]:
    """Walk every order's commands over its lines; returns (order id, item id) -> line and all changes of status.

    offers: product id -> (price, vat)."""
    now = {(i["order_id"], i["item_id"]): dict(i) for i in lines}
    owner = {i["item_id"]: i["order_id"] for i in lines}
    state = {k: [o["status"], any(d.get("status") in ("FACT", "SHIPPED") for d in (o["deliveries"] or []))] for k, o in orders.items()}
    changes = []
    distinct = {c["command_id"]: c for c in commands if c["order_id"] in orders}
    for c in sorted(distinct.values(), key=lambda c: (c["ts"], c["command_id"])):
        oid, action, s = c["order_id"], c["action"].strip().lower(), state[c["order_id"]]
        if action == "upsert_item":
            i = c["item"] or {}
            if None in (i.get("item_id"), i.get("product_id"), i.get("amount")) or owner.get(i["item_id"], oid) != oid:
                continue
            price, vat = offers.get(i["product_id"], (None, None))
            old = now.get((oid, i["item_id"]))
            status = old["status"] if old else ("RESERVE" if s[0] == "RESERVED" else "NEW")
            now[oid, i["item_id"]] = dict(
                order_id=oid, item_id=i["item_id"], product_id=i["product_id"], amount=i["amount"], status=status,
                price=price if i["price"] is None else i["price"], vat=vat if i["vat"] is None else i["vat"],
            )
            continue
        target = LEGAL.get((action, s[0]))
        if target is None or (action == "cancel" and s[1]):
            continue
        changes.append((oid, c["command_id"], s[0], target, c["ts"]))
        for key in [k for k in now if k[0] == oid]:
            if action in ("reserve", "confirm") and now[key]["amount"] == 0:
                del now[key]
            elif action in ("reserve", "release"):
                now[key]["status"] = "RESERVE" if action == "reserve" else "NEW"
            elif action == "confirm":
                now[key]["price"], now[key]["vat"] = offers.get(now[key]["product_id"], (None, None))
        state[oid] = [target, s[1] and action not in ("pay", "cancel", "delete")]
    with localcontext() as exact:
        exact.prec = 60
        for line in now.values():
            total = None if line["price"] is None else _rounded(line["price"] * line["amount"], 2)
            line["sum"] = total
            line["vat_sum"] = None if None in (total, line["vat"]) else _rounded(total * line["vat"] / (100 + line["vat"]), 4)
    return now, changes
