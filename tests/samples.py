"""Builders for small test tables. All accounts, messages and malformed lines are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerloom.schema import (
    FUNCTION_COUNTERS,
    FUNCTIONS,
    HISTORY_SCHEMA,
    NUMERIC_ATTRIBUTES,
    PREDICTIONS,
    TABLE_SCHEMAS,
    TARGETS,
    TEXT_ATTRIBUTES,
)

START = datetime(2025, 3, 8, 22, tzinfo=UTC)
HOT_USER = 7
NAN = float("nan")

# The last two sort one way by code point and the other way by UTF-16 code unit.
CATEGORIES = [
    "aa",
    "bb",
    "AA",
    " aa",
    "",
    "null",
    "Unknown",
    "q\"u,o'te\\",
    "～",
    "\U0001f600",
]
DEFAULT_ATTRIBUTES = dict.fromkeys(TEXT_ATTRIBUTES, "aa") | {
    "is_organic": 1,
    "child_age": 9,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_rows(data_dir, table: str, rows: list[dict]) -> str:
    """Append ``rows`` to a table as a new Parquet part file and return the data directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), part_path)
    return str(data_dir)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_envelope(user_id, sent_at: datetime | None = None, **overrides) -> bytes:
    timestamp = sent_at and sent_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = {
        "user_id": str(user_id),
        **DEFAULT_ATTRIBUTES,
        "timestamp": timestamp,
        **overrides,
    }
    envelope = {"schema": {"type": "string", "optional": False}, "payload": payload}
    return json.dumps(envelope, separators=(",", ":")).encode()


def message(
    offset: int, value: bytes | None, minute: float = 0, partition=0, key=None
) -> dict:
    return {
        "msg_key": key,
        "msg_value": value,
        "topic_partition": partition,
        "msg_offset": offset,
        "arrived_at": at(minute),
    }


def make_offer(user_id: int, cost: float | None = 1.5, **overrides) -> dict:
    predictions = dict.fromkeys(PREDICTIONS, 0.0) | {"predicted_cost": cost}
    return {"user_id": user_id, **predictions, **overrides}


def add_model(data_dir, seed: int = 0, trees: int = 4, depth: int = 3) -> str:
    """Write a random tree ensemble and return the data directory.

    Includes zero-variance features, a duplicate category and thresholds equal to feature values.
    """
    rng = random.Random(seed)
    feature_specs = [
        (name, category)
        for name in TEXT_ATTRIBUTES
        for category in [*CATEGORIES[:-2], "aa"]
    ]
    feature_specs += [(name, None) for name in NUMERIC_ATTRIBUTES * 8]
    features = [
        {
            "feature_id": 3 * index,
            "attribute_name": name,
            "category": category,
            "std_dev": rng.choice([0.0, 0.25, 0.5, 0.5, 2.0]),
        }
        for index, (name, category) in enumerate(feature_specs)
    ]
    nodes, node_ids = [], count(100)

    def build_subtree(target: str, tree_no: int, node_depth: int) -> int:
        node = {"node_id": next(node_ids), "node_value": rng.randint(-64, 64) / 64}
        nodes.append(node)
        node |= {"target_name": target, "tree_no": tree_no, "node_depth": node_depth}
        if node_depth < depth and rng.random() < 0.9:
            node["feature_id"] = rng.choice(features)["feature_id"]
            node["threshold"] = rng.choice([-1.0, 0.0, 1.0, 2.0, 4.5, 18.0])
            node["left_id"] = build_subtree(target, tree_no, node_depth + 1)
            node["right_id"] = build_subtree(target, tree_no, node_depth + 1)
        return node["node_id"]

    for target in TARGETS:
        for tree_no in range(1, trees + 1):
            build_subtree(target, tree_no, 0)
    rng.shuffle(nodes)
    add_rows(data_dir, "model_features", features)
    return add_rows(data_dir, "model_nodes", nodes)


def add_offer_texts(data_dir) -> str:
    wording = {name: f"{name}, ★" for name in FUNCTIONS}
    wording |= {FUNCTIONS[1]: "", "prefix": "For you: ", "none": "nothing"}
    rows = [{"text_key": key, "wording": text} for key, text in wording.items()]
    return add_rows(data_dir, "offer_texts", rows)


def make_history_rows(rng: random.Random, num_base_rows: int) -> list[dict]:
    """Generate user history with platform-dependent outcomes, nulls, duplicates and an all-null counter."""
    history = []
    for _ in range(num_base_rows):
        row = {
            "user_id": _maybe_null(rng, _random_user_id(rng)),
            **_random_attributes(rng),
        }
        is_engaged = row["platform"] == "aa"
        for counter in FUNCTION_COUNTERS.values():
            row[counter] = _maybe_null(
                rng, rng.choice([0, 2, 5, 9] if is_engaged else [-9, 0, 0, 1])
            )
        row["sos_push_cnt"] = None
        total_payments = rng.choice(
            [NAN, *[round(rng.gauss(60 * is_engaged, 5), 2)] * 9]
        )
        row["total_payments_usd"] = _maybe_null(rng, total_payments)
        row["subscription_days_amount"] = _maybe_null(
            rng, rng.randint(-90, -60) + 90 * is_engaged
        )
        history += [row] * rng.choice([1, 1, 1, 3])
    return history


def make_export_lines(history: list[dict]) -> list[str]:
    def to_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("nan", "NaN")

    quote_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    body = [
        to_csv_line([row[name] for name in HISTORY_SCHEMA], quote_modes[n % 2])
        for n, row in enumerate(history)
    ]
    return [to_csv_line(HISTORY_SCHEMA), *body]


def write_edge_case_tables(data_dir) -> str:
    """Write all tables as Parquet directories and return the data directory.

    Includes nulls, duplicates, ties and a hot user ID that accounts for a third of the sampled IDs.
    """
    rng = random.Random(5)
    history = make_history_rows(rng, 120)
    lines = make_export_lines(history[:40]) + [
        "",
        "  ",
        "5,aa",
        "6" + ",1" * 19,
        "x" + ",2.5" * 17,
    ]
    lines += make_export_lines(history[40:])
    pending_offers = [_random_pending_offer(rng, offer_seq) for offer_seq in range(80)]
    stored_offers = [_random_stored_offer(rng) for _ in range(70)]
    lookups = [_random_lookup(rng, lookup_id) for lookup_id in range(90)]
    tables = {
        "registration_log": [_random_message(rng, index) for index in range(240)],
        "history_csv_lines": [
            {"line_id": line_id, "file_name": f"{line_id // 46}.csv", "line_text": text}
            for line_id, text in enumerate(lines)
        ],
        "user_history": history,
        "user_profiles": [
            {
                "id": user_id,
                **_random_attributes(rng, "unseen"),
                "registered_at": _maybe_null(rng, at(0.01)),
            }
            for user_id in range(-2, 60)
        ],
        "pending_offers": pending_offers
        + pending_offers[:30]
        + pending_offers[:1] * 40,
        "stored_offers": stored_offers + stored_offers[:1] * 35,
        "offer_cache": _random_cache_entries(rng, stored_offers),
        "cache_lookups": lookups + lookups[:20],
    }
    for name, rows in tables.items():
        add_rows(data_dir, name, rows[: len(rows) // 2])
        add_rows(data_dir, name, rows[len(rows) // 2 :])
    add_offer_texts(data_dir)
    return add_model(data_dir)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _random_user_id(rng: random.Random) -> int:
    return HOT_USER if rng.random() < 1 / 3 else rng.randrange(40)


def _random_attributes(rng: random.Random, *extra_categories: str) -> dict:
    categories = ["aa"] * 8 + CATEGORIES + list(extra_categories)
    values = {name: rng.choice(categories) for name in TEXT_ATTRIBUTES}
    values |= {
        "is_organic": rng.choice([0, 1, -3]),
        "child_age": rng.choice([0, 2, 9, 99, -1]),
    }
    return {name: _maybe_null(rng, value) for name, value in values.items()}


def _random_message(rng: random.Random, index: int) -> dict:
    user_id = _random_user_id(rng)
    minute = 15 * rng.randrange(200) + rng.choice([0, 0, 0.001])
    sent_at = rng.choice(
        [None, at(minute), at(minute - 60), at(minute - 61), at(minute + 9000)]
    )
    raw_user_id = rng.choice(
        [user_id] * 12 + [-user_id, f" 0{user_id} ", 2**31, "guest"]
    )
    value = make_envelope(raw_user_id, sent_at, **_random_attributes(rng, "unseen"))
    double_encoded = json.dumps(
        {"schema": "none", "payload": json.dumps(json.loads(value)["payload"])}
    )
    edge_cases = [
        None,
        b"",
        b"\xff\xfe",
        value[:-9],
        b'{"schema":{"type":7},"payload":null}',
        b'{"payload":"[]"}',
        make_envelope(user_id, is_organic=0.5, child_age="9", extra={"nested": [1]}),
        make_envelope(user_id, platform=12, tags=[], flag=True),
        *[make_envelope(HOT_USER), double_encoded.encode()] * 3,
    ]
    value = rng.choice([value] * 20 + edge_cases)
    return message(
        2 * index, value, minute, rng.randrange(3), _maybe_null(rng, str(user_id))
    )


def _random_predictions(rng: random.Random, *extra_values: float | None) -> dict:
    return {
        name: rng.choice([0.0, 1.0] * 12 + [0.5, 0.1, -2.7, *extra_values])
        for name in PREDICTIONS
    }


def _random_pending_offer(rng: random.Random, offer_seq: int) -> dict:
    user_id = rng.choice([_random_user_id(rng)] * 9 + [-1, 2**32 - 1, 2**32])
    metadata = {
        "offer_seq": offer_seq,
        "batch_id": rng.randrange(4),
        "scored_at": at(-offer_seq),
    }
    return {
        **metadata,
        "user_id": user_id,
        **_random_predictions(rng, rng.choice([None, NAN, 1e39, 3e38])),
    }


def _random_stored_offer(rng: random.Random) -> dict:
    offer = {"user_id": _random_user_id(rng), **_random_predictions(rng)}
    return offer | {"inserted_at": at(500 * rng.randrange(6))}


def _random_lookup(rng: random.Random, lookup_id: int) -> dict:
    key = rng.choice(["{}"] * 9 + ["0{}", " {}", "+{}", "user:{}"]).format(
        _random_user_id(rng)
    )
    requested_at = at(500 * rng.randrange(6) + rng.choice([0, -0.001, 3]))
    return {
        "lookup_id": lookup_id,
        "cache_key": _maybe_null(rng, key),
        "requested_at": requested_at,
    }


def _random_cache_entries(rng: random.Random, stored_offers: list[dict]) -> list[dict]:
    entries = {"probe": "ok", "07": "{}", "": ""}
    recent_offers = sorted(stored_offers, key=lambda row: row["inserted_at"])[8:]
    for row in [*recent_offers, make_offer(99, inserted_at=START)]:
        payload = {name: row[name] for name in ("user_id", *PREDICTIONS)}
        payload["predicted_cost"] += rng.choice([0, 1])
        payload["inserted_datetime"] = int(row["inserted_at"].timestamp()) + rng.choice(
            [-1, 0, 1]
        )
        valid_values = [str(payload), json.dumps(payload | {"more": [1]})]
        invalid_values = [
            valid_values[0][:-1],
            valid_values[1] + "}",
            str(payload | {"user_id": "7"}),
        ]
        entries[str(row["user_id"])] = rng.choice(valid_values * 4 + invalid_values)
    return [{"cache_key": key, "cache_value": value} for key, value in entries.items()]
