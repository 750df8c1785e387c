"""Counters per table and month, stored in warehouse metadata and committed with the tables."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, create_map, lit

from fleetmart.functions.columns import zero_if_null
from fleetmart.sources.warehouse import Snapshot, Transaction

KEY_SEPARATOR = " "


def increment_counters(
    txn: Transaction, metadata_key: str, counts: Mapping[tuple[str, ...], int]
) -> None:
    """Add ``counts`` to the counters stored under ``metadata_key``."""
    increments = Counter(
        {KEY_SEPARATOR.join(key): count for key, count in counts.items()}
    )
    txn.notes[metadata_key] = dict(Counter(txn.notes.get(metadata_key)) + increments)


def lookup_counter(snapshot: Snapshot, metadata_key: str, *key_columns: str) -> Column:
    """Return a column with the counter for each row's ``key_columns``, defaulting to 0."""
    entries = [
        lit(part)
        for entry in snapshot.notes.get(metadata_key, {}).items()
        for part in entry
    ]
    return zero_if_null(
        create_map(entries).cast("map<string,long>")[
            concat_ws(KEY_SEPARATOR, *key_columns)
        ]
    )
