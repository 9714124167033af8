"""Reusable DataFrame operators: serial keys, per-key selection, merges, joins, integrity."""

from cadenza.operators.dedup import first_per_key, last_per_key, rows_at_max
from cadenza.operators.integrity import (
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    delete_restrict,
    update_cascade,
)
from cadenza.operators.joins import BroadcastLimit, catalog_join, join_bounded, salted_equi_join
from cadenza.operators.relational import conform, count_rows, preview
from cadenza.operators.serial import assign_serial

__all__ = [
    "BroadcastLimit", "assign_serial", "catalog_join", "check_foreign_keys", "check_not_null",
    "conform", "count_rows", "preview",
    "check_primary_keys", "delete_restrict", "first_per_key", "join_bounded",
    "last_per_key", "rows_at_max", "salted_equi_join", "update_cascade",
]
