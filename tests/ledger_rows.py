"""Small transfer ledgers built in tests, and a plain-Python model of the
wallet statistics to check the Spark plan against."""

from __future__ import annotations

import datetime as dt
import random

from tokenflow.schemas import TABLES

ZERO = "0x" + "0" * 40
UTC = dt.timezone.utc


def address(tag: str) -> str:
    """A well-formed address made from a short tag (made up for the tests)."""
    return "0x" + tag.encode().hex().ljust(40, "0")[:40]


def transfer_record(
    n: int,
    time: dt.datetime | None,
    sender: str | None,
    recipient: str | None,
    contract: str | None,
    token: str | None,
    event_ts: dt.datetime | None = None,
    event_id: str | None = None,
    name: str | None = None,
    log_offset: int = 0,
) -> dict:
    """One landed transfer record; ``n`` makes its transaction hash."""
    return {
        "event_id": event_id or f"e{n}",
        "event_timestamp": event_ts or dt.datetime(2024, 6, 1, tzinfo=UTC),
        "tracking_id": f"t{n}",
        "transaction_hash": "0x" + f"{n:064x}",
        "transaction_offset": n % 7,
        "log_offset": log_offset,
        "block_height": 1000 + n,
        "transaction_time": time,
        "chain": "ethereum",
        "event_type": "transfer",
        "from_address": sender,
        "to_address": recipient,
        "contract_address": contract,
        "contract_name": name,
        "contract_symbol": None,
        "token_type": None,
        "token_id": token,
        "quantity": 1,
        "payment_token_symbol": "eth",
        "payment_token_decimals": 18,
        "total_price": "0",
    }


def contract_record(addr: str, standard: str | None, sourced: dt.datetime) -> dict:
    return {
        "address": addr,
        "name": None,
        "slug": None,
        "url": None,
        "created": None,
        "contract_type": None,
        "token_standard": standard,
        "symbol": None,
        "sourced": sourced,
    }


def frame(spark, table: str, rows: list[dict]):
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def random_ledger(seed: int, size: int) -> list[dict]:
    """A random ledger over few wallets, contracts and tokens, so histories
    collide: mixed-case self-transfers, null times, ids and contracts, equal
    times, fungible and unknown contracts."""
    rng = random.Random(seed)
    wallets = [address(t) for t in "ABCDEFG"] + [address("A").upper().replace("0X", "0x"), ZERO, None]
    weights = [5, 5, 3, 3, 2, 2, 1, 1, 2, 0.3]
    contracts = [address("N"), address("M"), address("F"), address("U")]
    tokens = ["1", "2", "3"]
    incomplete_wallet, other = address("G"), address("H")
    rows = []
    for n in range(size):
        day = rng.randint(1, 60)
        time = None if rng.random() < 0.05 else dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(
            days=day, hours=rng.choice([0, 0, 23])
        )
        sender = rng.choices(wallets, weights)[0]
        recipient = sender if rng.random() < 0.1 else rng.choices(wallets, weights)[0]
        contract, token = rng.choice(contracts), rng.choice(tokens)
        # Transfers without a token id or contract only pass between two
        # wallets, so the other wallets keep their statistics.
        if rng.random() < 0.08:
            sender, recipient = rng.choice([(incomplete_wallet, other), (other, incomplete_wallet), (ZERO, other)])
            if rng.random() < 0.5:
                token = None
            else:
                contract = None
        rows.append(
            transfer_record(n, time, sender, recipient, contract, token, name=rng.choice(["Cats", "Dogs", None]))
        )
    return rows


def model_wallet_stats(ledger: list[dict], standards: dict[str, str | None], as_of: dt.datetime):
    """The wallet statistics, computed row by row in Python.

    Returns ``(stats, rejects, held)``: address -> statistics tuple, address ->
    reason, and address -> {contract: tokens held} for wallets with statistics.
    """

    def lower(x):
        return None if x is None else x.lower()

    def days(a, b):
        delta = b - a
        one = dt.timedelta(days=1)
        return delta // one if delta >= dt.timedelta(0) else -((-delta) // one)

    wallets = {a for r in ledger for a in (r["from_address"], r["to_address"]) if a is not None and a != ZERO}
    stats, rejects, held_tokens = {}, {}, {}
    never = dt.datetime.min.replace(tzinfo=UTC)
    for w in wallets:
        mine = [r for r in ledger if r["from_address"] == w or r["to_address"] == w]
        mine = [r for r in mine if standards.get(r["contract_address"]) != "ERC20"]
        groups: dict = {}
        for r in mine:
            groups.setdefault((r["contract_address"], r["token_id"]), []).append(r)
        kept = {}
        for key, rows in groups.items():
            all_self = all(
                lower(r["from_address"]) is not None
                and lower(r["to_address"]) is not None
                and lower(r["from_address"]) == lower(r["to_address"])
                for r in rows
            )
            if not all_self:
                kept[key] = sorted(
                    rows,
                    key=lambda r: (
                        r["transaction_time"] is not None,
                        r["transaction_time"] or never,
                        r["transaction_offset"],
                        r["log_offset"],
                        r["transaction_hash"],
                    ),
                )
        bad = [
            (rows[0]["transaction_time"] is not None, rows[0]["transaction_time"] or never, 0 if key[1] is None else 1)
            for key, rows in kept.items()
            if key[0] is None or key[1] is None
        ]
        if bad:
            rejects[w] = "missing token id" if min(bad)[2] == 0 else "missing contract address"
            continue
        durations, mints, periods, tokens, held = [], 0, 0, 0, {}
        for key, rows in kept.items():
            minted = rows[0]["from_address"] == ZERO
            first = rows[0]["transaction_time"]
            for i in range(0, len(rows), 2):
                pair = rows[i : i + 2]
                signs = [1 if r["to_address"] == w else -1 for r in pair]
                net = sum(signs)
                times = [r["transaction_time"] for r in pair]
                if len(pair) == 2:
                    d = days(times[0], times[1]) if None not in times else None
                elif signs[0] == 1 and times[0] is not None:
                    d = days(times[0], as_of)
                else:
                    d = None
                periods += 1
                mints += int(minted)
                if d is not None:
                    durations.append(d)
                if net > 0:
                    tokens += net
                    per_contract = held_tokens.setdefault(w, {})
                    per_contract[key[0]] = per_contract.get(key[0], 0) + net
                    order = (first is not None, first or never)
                    if key[0] not in held or order < held[key[0]]:
                        held[key[0]] = order
        contracts = [c for c, _ in sorted(held.items(), key=lambda kv: (kv[1], kv[0]))]
        stats[w] = (
            round(sum(durations) / len(durations), 6) if durations else None,
            max(durations) if durations else None,
            min(durations) if durations else None,
            mints,
            periods,
            tokens,
            tuple(contracts),
            len(contracts),
        )
    return stats, rejects, held_tokens
