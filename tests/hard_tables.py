"""Adversarial versions of the sample tables, with hot keys, nulls and duplicate rows."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa

from tallybook.sources.schemas import SCHEMAS
from tests.support import Landing, sample

HOT_KEY_FRACTION = 1 / 3
EDGE_CASE_FRACTION = 0.03

# Columns to skew by assigning a single value to `HOT_KEY_FRACTION` of the rows.
HOT_KEY_COLUMNS = {
    "shop_orders": ("team_id", "order_mp_id", "created_at"),
    "order_timestamps": ("order_id", "timestamp"),
    "journal_entries": ("transaction_id", "team_id", "account_id", "entry_time"),
    "transaction_shops": ("transaction_id", "shop_id"),
    "balance_account_histories": ("account_id", "at"),
    "metric_cells": ("cell_key",),
    "lineitem": ("l_orderkey", "l_partkey"),
}
# Sequence column per log table. Logs have no nulls; rows sharing a sequence number are duplicates.
LOG_SEQUENCE_COLUMNS = {
    "metric_cells": "seq",
    "change_events": "lsn",
    "wal_messages": "lsn",
}


def write_adversarial_tables(landing: Landing, data_dir: Path) -> None:
    """Write an adversarial copy of every table in ``data_dir``, with rows in random order."""
    rng = random.Random(0)
    for name in SCHEMAS:
        table = sample(data_dir, name)
        rows = table.to_pylist()
        if name in LOG_SEQUENCE_COLUMNS:
            rows = list({row[LOG_SEQUENCE_COLUMNS[name]]: row for row in rows}.values())
        for column in HOT_KEY_COLUMNS.get(name, ()):
            second_half_counts = Counter(
                row[column] for row in rows[len(rows) // 2 :] if row[column]
            )
            ((hot_value, _),) = second_half_counts.most_common(1)
            for row in _sample_rows(rng, rows, HOT_KEY_FRACTION):
                row[column] = hot_value
        for row in _sample_rows(rng, rows, HOT_KEY_FRACTION):
            _assign_hot_key(row)
        if name in LOG_SEQUENCE_COLUMNS:
            rows += [rng.choice(rows)] * (len(rows) // 2) + _sample_rows(
                rng, rows, EDGE_CASE_FRACTION
            )
        else:
            for column in (column for column in table.column_names if column != "id"):
                for row in _sample_rows(rng, rows, EDGE_CASE_FRACTION):
                    row[column] = None
        rng.shuffle(rows)
        landing.add(name, pa.Table.from_pylist(rows, table.schema))


def _sample_rows(rng: random.Random, rows: list[dict], fraction: float) -> list[dict]:
    return rng.sample(rows, int(fraction * len(rows)))


def _assign_hot_key(row: dict) -> None:
    """Set the record id in a change event or audit row payload to 7, in place."""
    if "data" in row:
        row["data"] = [
            (key, "7" if key == "id" else value) for key, value in row["data"]
        ]
    elif "new_data" in row:
        for image_column in ("old_data", "new_data"):
            row[image_column] = row[image_column] and re.sub(
                r'"id": ?\d+', '"id":7', row[image_column]
            )
