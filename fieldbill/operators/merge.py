"""Merging changes into current-state tables as set operations.

A keyed table applied one row at a time ("upsert in arrival order") becomes
one aggregation per key: every row carries an explicit arrival order, stored
rows first; per key the *first* row supplies the columns that never change
and the *winner* (greatest version under the tie rule) supplies the guarded
columns.  ``min``/``max`` of structs combine partially on the map side, so a
key with many versions is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbill.schemas import (INVOICE_DATA, INVOICE_GUARDED, INVOICE_KEY, INVOICE_TABLE,
                               TICKET_DATA, TICKET_GUARDED, TICKET_TABLE)
from fieldbill.session import written

_ARRIVAL = "_arrival"

#: Hidden columns that make a merged table mergeable again in any order: the
#: arrival of each key's first row and of its current winner.
TICKET_STATE = ["_first_arrival", "_winner_arrival"]
STAMPS = ["created_at", "last_updated"]
#: For invoices: the first row's arrival, whether its date was NULL (which
#: freezes the key), its guarded values, and the best dated row so far.
INVOICE_STATE = ["_first_arrival", "_first_frozen", "_first_guarded", "_best", "_best_guarded"]


def stored_arrival(changes: DataFrame, change_order: Sequence[str]) -> Column:
    """The arrival of stored rows: before every change (batch 0)."""
    nulls = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in change_order]
    return F.struct(F.lit(0).alias("_b"), *nulls)


def change_arrival(change_order: Sequence[str]) -> Column:
    """The arrival of changes: after stored rows (batch 1), in ``change_order``."""
    return F.struct(F.lit(1).alias("_b"), *[F.col(c).alias(c) for c in change_order])


def _descending(version: Column) -> Column:
    """Sorts in the reverse order of a timestamp version; NULL sorts last."""
    return F.coalesce(-F.unix_micros(version), F.lit(2 ** 63 - 1))


def ticket_state(rows: DataFrame, arrival: Column, extra: Sequence[str] = ()) -> DataFrame:
    """Ticket rows as merge state: each row is its own first row and winner."""
    return rows.select(*TICKET_DATA, *extra, arrival.alias("_first_arrival"),
                       arrival.alias("_winner_arrival"))


def merge_ticket_state(state: DataFrame, guarded: Sequence[str] = TICKET_GUARDED,
                       stamped: bool = False, also: dict[str, Column] | None = None) -> DataFrame:
    """Merge ticket state rows per ``receipt_id``; the result is state again.

    The first row (least first arrival) supplies every column not in
    ``guarded``; the winner (greatest ``last_action_timestamp``, earliest
    arrival on ties) supplies the guarded columns, NULLs included.  Both picks
    are ``min_by`` aggregations, associative and combinable on the map side,
    so merging batch by batch gives the same table as merging all at once.
    Rows without an arrival are neither.

    With ``stamped``, state rows carry ``created_at`` and ``last_updated``.  A
    stored ticket keeps the time of its creation, which for others is their
    earliest stamp.  Only a new winner or a new
    first row changes its values, so the later stamp of the two is its last
    change.  ``also`` names further aggregates of the key's rows.
    """
    stamps = [F.col(c) for c in STAMPS] if stamped else []
    others = [c for c in TICKET_DATA if c != "receipt_id" and c not in guarded]
    first = F.min_by(F.struct(*[F.col(c) for c in others], F.col("_first_arrival"), *stamps),
                     F.col("_first_arrival"))
    order = F.struct(_descending(F.col("last_action_timestamp")).alias("v"),
                     F.col("_winner_arrival").alias("a"))
    winner = F.min_by(F.struct(*[F.col(c) for c in guarded], F.col("_winner_arrival"), *stamps),
                      F.when(F.col("_winner_arrival").isNotNull(), order))
    created = [F.min("created_at").alias("_created")] if stamped else []
    merged = state.groupBy("receipt_id").agg(first.alias("_f"), winner.alias("_w"), *created,
                                             *[c.alias(name) for name, c in (also or {}).items()])
    stored = F.col("_f._first_arrival._b") == 0
    stamps = [F.when(stored, F.col("_f.created_at")).otherwise(F.col("_created")).alias("created_at"),
              F.greatest("_f.last_updated", "_w.last_updated").alias("last_updated")]
    return merged.select(*[F.col(c) if c == "receipt_id" else
                           F.col(f"_w.{c}").alias(c) if c in guarded else
                           F.col(f"_f.{c}").alias(c) for c in TICKET_DATA],
                         *(stamps if stamped else []),
                         F.col("_f._first_arrival").alias("_first_arrival"),
                         F.col("_w._winner_arrival").alias("_winner_arrival"), *(also or {}))


def split_touched(stored: DataFrame, changes: DataFrame, key: Sequence[str]
                  ) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key the changes touch, and the rest.

    Only the touched rows need to be aggregated again.  The changed keys are
    stored first, so the planner chooses the joins by their size in bytes.
    """
    keys = written(changes.select(*key).distinct(), "changed-keys")
    return (stored.join(keys, list(key), "left_semi"),
            stored.join(keys, list(key), "left_anti"))


def upsert_tickets(stored: DataFrame, changes: DataFrame, change_order: Sequence[str],
                   guarded: Sequence[str] = TICKET_GUARDED) -> DataFrame:
    """Merge conformed ticket versions into the ticket table by ``receipt_id``.

    ``changes`` are conformed rows whose ``change_order`` columns give their
    arrival (for example fetch time, fetch id, position, link index).  A
    strictly newer ``last_action_timestamp`` replaces the ``guarded`` columns;
    a tie keeps the earlier row; other columns keep the first row's values.
    Returns the 32 data columns.
    """
    return _merge_tickets(stored, changes, change_order, guarded, [])


def upsert_tickets_stamped(stored: DataFrame, changes: DataFrame, change_order: Sequence[str],
                           as_of: Column, guarded: Sequence[str] = TICKET_GUARDED) -> DataFrame:
    """:func:`upsert_tickets` with ``created_at`` and ``last_updated`` (34 columns).

    A stored ticket keeps its stamps unless a newer version replaces values.
    """
    changes = changes.withColumns({c: as_of.cast("timestamp") for c in STAMPS})
    return _merge_tickets(stored, changes, change_order, guarded, STAMPS)


def _merge_tickets(stored: DataFrame, changes: DataFrame, change_order: Sequence[str],
                   guarded: Sequence[str], stamps: Sequence[str]) -> DataFrame:
    """The changes are reduced to one row per key and stored before they meet the table,
    so only tickets they touch are aggregated again."""
    before = stored_arrival(changes, change_order)
    new = written(merge_ticket_state(ticket_state(changes, change_arrival(change_order), stamps),
                                     guarded, bool(stamps)), "changes")
    keys = new.select("receipt_id")
    touched = ticket_state(stored.join(keys, "receipt_id", "left_semi"), before, stamps)
    merged = merge_ticket_state(touched.unionByName(new), guarded, bool(stamps))
    return (stored.join(keys, "receipt_id", "left_anti").select(*TICKET_DATA, *stamps)
            .unionByName(merged.select(*TICKET_DATA, *stamps)))


def invoice_state(rows: DataFrame, arrival: Column, extra: Sequence[str] = ()) -> DataFrame:
    """Invoice rows as merge state: each row is its own first row and best row."""
    guarded = F.struct(*[F.col(c) for c in INVOICE_GUARDED])
    dated = F.col("status_date").isNotNull()
    return rows.select(
        *INVOICE_DATA, *extra, arrival.alias("_first_arrival"),
        F.col("status_date").isNull().alias("_first_frozen"), guarded.alias("_first_guarded"),
        F.when(dated, F.struct(F.col("status_date").alias("v"), arrival.alias("a")))
        .alias("_best"),
        F.when(dated, guarded).alias("_best_guarded"))


def merge_invoice_state(state: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Merge invoice state rows per (number, supplier, buyer); the result is state again.

    Folding rows in arrival order, a row replaces the guarded columns when its
    ``status_date`` and the current one are both non-NULL and its date is
    later or equal.  So if the first row's date is NULL the key is frozen on
    the first row; otherwise the winner is the latest arrival among the rows
    with the greatest date.  First row and best row are kept separately, which
    makes the merge associative.
    """
    key = list(INVOICE_KEY)
    others = [c for c in INVOICE_DATA if c not in key and c not in INVOICE_GUARDED] + list(extra)
    first = F.min_by(F.struct(*[F.col(c) for c in others], "_first_arrival", "_first_frozen",
                              "_first_guarded"), F.col("_first_arrival"))
    best = F.max_by(F.struct("_best", "_best_guarded"), F.col("_best"))
    merged = state.groupBy(*key).agg(first.alias("_f"), best.alias("_b"))
    use_first = F.col("_f._first_frozen") | F.col("_b._best").isNull()
    win = F.when(use_first, F.col("_f._first_guarded")).otherwise(F.col("_b._best_guarded"))
    merged = merged.withColumn("_win", win)
    return merged.select(*[F.col(c) if c in key else
                           F.col(f"_win.{c}").alias(c) if c in INVOICE_GUARDED else
                           F.col(f"_f.{c}").alias(c) for c in INVOICE_DATA],
                         *[F.col(f"_f.{c}").alias(c) for c in extra],
                         F.col("_f._first_arrival").alias("_first_arrival"),
                         F.col("_f._first_frozen").alias("_first_frozen"),
                         F.col("_f._first_guarded").alias("_first_guarded"),
                         F.col("_b._best").alias("_best"),
                         F.col("_b._best_guarded").alias("_best_guarded"))


def upsert_invoices(stored: DataFrame, changes: DataFrame, change_order: Sequence[str]
                    ) -> DataFrame:
    """Merge normalised invoice rows into the invoice table by (number, supplier, buyer).

    A row replaces the guarded columns when both its ``status_date`` and the
    current one are non-NULL and its date is later or equal (so the later row
    wins ties).  An incoming NULL date never updates and a stored NULL date
    freezes the key.  ``supplier_duns``, ``buyer_duns`` and ``invoice_type``
    keep the first row's values.  Returns the 13 data columns.
    """
    changes = written(changes, "changes")
    touched, untouched = split_touched(stored, changes, INVOICE_KEY)
    return untouched.select(*INVOICE_DATA).unionByName(
        _merge_invoices(touched, changes, change_order))


def _merge_invoices(touched: DataFrame, changes: DataFrame, change_order: Sequence[str]
                    ) -> DataFrame:
    state = invoice_state(touched, stored_arrival(changes, change_order)).unionByName(
        invoice_state(changes, change_arrival(change_order)))
    return merge_invoice_state(state).select(*INVOICE_DATA)


def upsert_invoices_stamped(stored: DataFrame, changes: DataFrame,
                            change_order: Sequence[str], as_of: Column) -> DataFrame:
    """:func:`upsert_invoices` with ``created_at`` and ``last_updated`` (15 columns)."""
    changes = written(changes, "changes")
    touched, untouched = split_touched(stored, changes, INVOICE_KEY)
    merged = _merge_invoices(touched, changes, change_order)
    stamped = stamp_audit_columns(touched, merged, as_of, key=INVOICE_KEY,
                                  data=INVOICE_DATA).select(*INVOICE_TABLE)
    return untouched.select(*INVOICE_TABLE).unionByName(stamped)


def add_absent_pairs(target: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate (receipt_id, invoice_number) pairs not yet in the bridge."""
    present = target.select("receipt_id", "invoice_number")
    return candidates.join(present, ["receipt_id", "invoice_number"], "left_anti")


def add_unseen_parties(registry: DataFrame, extracted: DataFrame) -> DataFrame:
    """Extracted parties whose id is not registered; registered ids never change."""
    return extracted.join(registry.select("duns"), "duns", "left_anti")


def latest_invoice_numbers(docs: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per receipt, the invoice number text of its latest document that has one, and that document's file."""
    candidates = docs.where(F.col("receipt_id").isNotNull() & F.col("invoice_number").isNotNull())
    pick = F.max_by(F.struct("invoice_number", "file_name"), F.struct(*[F.col(c) for c in order]))
    return candidates.groupBy("receipt_id").agg(pick.alias("_latest")).select("receipt_id", "_latest.*")


def backfill_invoice_numbers(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored tickets whose invoice number an archived document overwrites.

    No insert and no time guard: the latest document wins.  Returns
    (receipt_id, invoice_number, old_invoice_number).
    """
    s = stored.select("receipt_id", F.col("invoice_number").alias("old_invoice_number"))
    return s.join(latest, "receipt_id", "inner").select(
        "receipt_id", "invoice_number", "old_invoice_number")


def apply_invoice_numbers(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored ticket table with overwritten invoice numbers, plus ``changed``."""
    new = latest.select("receipt_id", F.col("invoice_number").alias("_new"))
    joined = stored.join(new, "receipt_id", "left")
    value = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("invoice_number"))
    changed = ~value.eqNullSafe(F.col("invoice_number"))
    cols = [value.alias(c) if c == "invoice_number" else F.col(c) for c in stored.columns]
    return joined.select(*cols, changed.alias("changed"))


def stamp_audit_columns(before: DataFrame, after: DataFrame, as_of: Column,
                        key: Sequence[str] = ("receipt_id",),
                        data: Sequence[str] = TICKET_DATA) -> DataFrame:
    """``created_at`` and ``last_updated`` for the merged rows.

    ``created_at`` is kept for stored keys and is ``as_of`` for new ones.
    ``last_updated`` is ``as_of`` for a new key or when any data column
    changed (NULL-safe), otherwise the stored value.
    """
    key = list(key)
    b = before.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)],
                      *[F.col(c).alias(f"_old_{c}") for c in data if c not in key],
                      F.col("created_at").alias("_old_created"),
                      F.col("last_updated").alias("_old_updated"),
                      F.lit(True).alias("_stored"))
    cond = [after[c].eqNullSafe(b[f"_k{i}"]) for i, c in enumerate(key)]
    j = after.join(b, cond, "left")
    changed = F.lit(False)
    for c in data:
        if c not in key:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    stored = F.col("_stored").isNotNull()
    ts = as_of.cast("timestamp")
    return j.select(*[F.col(c) for c in after.columns],
                    F.when(stored, F.col("_old_created")).otherwise(ts).alias("created_at"),
                    F.when(stored & ~changed, F.col("_old_updated")).otherwise(ts)
                    .alias("last_updated"))


def evolve_table(old: DataFrame, new_schema_rows: DataFrame) -> DataFrame:
    """Read old rows under a newer, wider schema: missing columns are NULL.

    Columns added in ``new_schema_rows`` appear as NULL for ``old`` rows and
    widened types are cast up; no history is rewritten.
    """
    target = new_schema_rows.schema
    cols = []
    for field in target.fields:
        if field.name in old.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return old.select(*cols)
