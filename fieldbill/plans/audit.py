"""Audits: resubmissions, duplicates, bridge repeats and ledger reconciliation.

Group sizes come from aggregations with map-side combining.  Orderings within
a group use :func:`fieldbill.operators.ordering.numbered`, which spreads a
large group over many tasks.  Ledger matches join on collated keys after both
sides are reduced, so no join multiplies more rows than the result needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbill.functions import collated
from fieldbill.functions.text import LEDGER_COLLATION
from fieldbill.functions.channel import AUTOMATED
from fieldbill.operators.ordering import numbered

#: Ignores case and accents but not trailing spaces.
ENTRY_COLLATION = "UNICODE_CI_AI"
AUDIT_COLUMNS = ["receipt_id", "ticket_number", "supplier", "ticket_created_timestamp"]


def _key(column: str, name: str, collation: str):
    """``column`` under ``collation``, named ``name``, for ledger joins and counts."""
    return collated(column, collation).alias(name)


def _created_order(rows: DataFrame) -> DataFrame:
    order = [F.col("ticket_created_timestamp").asc_nulls_first(), F.col("receipt_id").asc()]
    return numbered(rows, ["ticket_number"], order, name="created_order", group_size="cnt")


def resubmitted_tickets(tickets: DataFrame) -> DataFrame:
    """Every row of a ticket number seen more than once (NULL numbers as one group).

    Adds the group's size ``cnt`` and each row's order of creation, NULL times
    first.
    """
    repeated = (tickets.groupBy(F.col("ticket_number").alias("_num"))
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    rows = tickets.select(*AUDIT_COLUMNS)
    kept = rows.join(repeated, rows["ticket_number"].eqNullSafe(repeated["_num"]), "left_semi")
    return _created_order(kept).select(*AUDIT_COLUMNS, "cnt", "created_order")


def resubmitted_tickets_joined(tickets: DataFrame) -> DataFrame:
    """The resubmission audit by joining repeated numbers back to the tickets.

    Plain equality drops NULL ticket numbers, unlike :func:`resubmitted_tickets`.
    """
    repeated = (tickets.groupBy("ticket_number").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(F.col("ticket_number").alias("_num")))
    rows = tickets.select(*AUDIT_COLUMNS)
    kept = rows.join(repeated, rows["ticket_number"] == repeated["_num"], "left_semi")
    out = _created_order(kept)
    return out.select(*AUDIT_COLUMNS, "cnt", "created_order")


def duplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Rows of every ticket number that has a repeated (number, creation time).

    Each duplicate group joins back on the number alone, so a row appears once
    per duplicate group of its number, carrying that group's size.
    """
    groups = (tickets.groupBy("ticket_number", "ticket_created_timestamp")
              .agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
              .select(F.col("ticket_number").alias("_num"), "cnt"))
    rows = tickets.select("receipt_id", "ticket_number", "ticket_created_timestamp")
    return (rows.join(groups, rows["ticket_number"] == groups["_num"], "inner")
            .select("receipt_id", "ticket_number", "ticket_created_timestamp", "cnt"))


def _surplus(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.agg(F.sum(F.col("_n") - 1).cast("long").alias(name))


def resubmission_count(tickets: DataFrame) -> DataFrame:
    """Surplus rows of repeated ticket numbers: sum of (count - 1); NULL if none."""
    return _surplus(tickets, ["ticket_number"], "surplus")


def surplus_bridge_rows(links: DataFrame) -> DataFrame:
    """Bridge rows repeating a present (receipt, invoice number) pair; NULL if none."""
    return _surplus(links, ["receipt_id", "invoice_number"], "surplus")


def singleton_bridge_rows(links: DataFrame) -> DataFrame:
    """Number of (receipt, invoice number) pairs seen exactly once; NULL if none."""
    counts = links.groupBy("receipt_id", "invoice_number").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") == 1).agg(F.sum(F.lit(1)).cast("long").alias("singles"))


def dedupe_ticket_invoices(links: DataFrame) -> DataFrame:
    """Bridge rows that remain after deleting repeats of a pair, lowest id kept.

    Rows with a NULL invoice number never match one another, so all stay.
    """
    cols = ["id", "receipt_id", "invoice_number", "created_at"]
    numbered_rows = links.where(F.col("invoice_number").isNotNull())
    kept = (numbered_rows.groupBy("receipt_id", "invoice_number")
            .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
    return kept.unionByName(links.where(F.col("invoice_number").isNull()).select(*cols))


def flipped_ticket_counts(tickets: DataFrame, ledger_invoices: DataFrame,
                          collation: str = LEDGER_COLLATION) -> DataFrame:
    """Per supplier and buyer, ticket matches against the invoice ledger.

    A ticket matches a ledger row with its supplier and buyer ids when the
    ledger number equals one element of the ticket's invoice list (spaces
    removed), all compared under ``collation`` (by default the ledger
    collation).  ``EMI_flipped_count`` counts (ticket, ledger row) matches;
    ``ticket_count`` counts joined rows, that is matches plus one per
    unmatched ticket.

    Instead of a join on list membership, each ticket's distinct list elements
    are exploded and equi-joined to the ledger reduced to one row per key with
    its multiplicity; only matched tickets are aggregated per ticket, and the
    ticket table itself is only counted per (supplier, buyer), never joined.
    """
    ledger = (ledger_invoices
              .where(F.col("number").isNotNull() & F.col("remit_to_duns").isNotNull()
                     & F.col("bill_to_duns").isNotNull())
              .groupBy(_key("number", "_num", collation), _key("remit_to_duns", "_sup", collation),
                       _key("bill_to_duns", "_buy", collation))
              .agg(F.count(F.lit(1)).alias("_rows")))
    elements = (tickets
                .where(F.col("invoice_number").isNotNull() & F.col("supplier_duns").isNotNull()
                       & F.col("buyer_duns").isNotNull())
                .select("receipt_id", "supplier", "buyer",
                        _key("supplier_duns", "_sup", collation),
                        _key("buyer_duns", "_buy", collation),
                        F.explode(F.split(F.replace(F.col("invoice_number"), F.lit(" "),
                                                    F.lit("")), ",", -1)).alias("_el"))
                .select("receipt_id", "supplier", "buyer", "_sup", "_buy",
                        _key("_el", "_num", collation))
                .distinct())
    per_ticket = (elements.join(ledger, ["_num", "_sup", "_buy"], "inner")
                  .groupBy("receipt_id", "supplier", "buyer").agg(F.sum("_rows").alias("_m")))
    # Matched tickets add m joined rows instead of one; the rest add one each.
    matched = per_ticket.groupBy(F.col("supplier").alias("_ms"),
                                 F.col("buyer").alias("_mb")).agg(
        F.sum("_m").alias("_matches"), F.sum(F.col("_m") - 1).alias("_extra"))
    counts = tickets.groupBy("supplier", "buyer").agg(F.count(F.lit(1)).alias("_tickets"))
    cond = [F.col("supplier").eqNullSafe(F.col("_ms")), F.col("buyer").eqNullSafe(F.col("_mb"))]
    joined = counts.join(matched, cond, "left")
    return joined.select(
        "supplier", "buyer",
        F.coalesce(F.col("_matches"), F.lit(0)).cast("long").alias("EMI_flipped_count"),
        (F.col("_tickets") + F.coalesce(F.col("_extra"), F.lit(0))).cast("long")
        .alias("ticket_count"))


def _distinct_count_per_group(rows: DataFrame, group: list[str], value: str,
                              flags: dict[str, str]) -> DataFrame:
    """Per group, the number of distinct non-NULL ``value``s, and of those with each flag.

    Two aggregations (per group and value, then per group) instead of several
    ``count(DISTINCT ...)`` at once, which Spark would plan by multiplying
    every input row once per distinct count.
    """
    if flags:
        per_value = rows.groupBy(*group, value).agg(
            *[F.max(F.col(src).cast("int")).alias(src) for src in flags.values()])
    else:
        per_value = rows.select(*group, value).distinct()
    present = F.col(value).isNotNull().cast("long")
    return per_value.groupBy(*group).agg(
        F.sum(present).alias(f"_{value}_count"),
        *[F.sum(F.when(F.col(value).isNotNull(), F.col(src))).cast("long").alias(name)
          for name, src in flags.items()])


def reconcile_ledgers(tickets: DataFrame, links: DataFrame, ledger_tickets: DataFrame,
                      ledger_invoices: DataFrame, collation: str = LEDGER_COLLATION
                      ) -> DataFrame:
    """Seven distinct counts per supplier and buyer across tickets, bridge and ledgers.

    Distinct counts are insensitive to row multiplication, so each count is
    computed from its own narrow join, and the per-(supplier, buyer) results
    are joined at the end rather than joining all four inputs row by row.
    Ledger keys compare under the ledger collation, so ledger numbers equal
    under it count once.
    """
    group = ["supplier", "buyer"]
    t = tickets.select("receipt_id", "ticket_number", "supplier", "buyer", "supplier_duns",
                       "buyer_duns", "submission_source", "invoice_number")
    base = _distinct_count_per_group(
        t.withColumns({"_emi": F.col("submission_source") == F.lit(AUTOMATED),
                       "_flip": F.col("invoice_number").isNotNull()}),
        group, "ticket_number",
        {"api_ticket_cnt_EMI": "_emi", "api_flipped_ticket_cnt": "_flip"}
    ).withColumnRenamed("_ticket_number_count", "api_ticket_cnt")

    ledger_t = (ledger_tickets
                .groupBy(_key("number", "_num", collation), _key("vendor_duns", "_sup", collation),
                         _key("ship_to_duns", "_buy", collation))
                .agg(F.max("invoice_operation_id").alias("_flipped")))
    tk = t.where(F.col("ticket_number").isNotNull()).select(
        *group, _key("ticket_number", "_num", collation), _key("supplier_duns", "_sup", collation),
        _key("buyer_duns", "_buy", collation)).distinct()
    ticket_hits = _distinct_count_per_group(
        tk.join(ledger_t, ["_num", "_sup", "_buy"], "inner")
        .withColumn("_has_flip", F.col("_flipped").isNotNull()),
        group, "_num", {"db_flipped_ticket_cnt_EMI": "_has_flip"}
    ).withColumnRenamed("__num_count", "db_ticket_cnt_EMI")

    pairs = links.select("receipt_id", "invoice_number").distinct()
    ti = t.select("receipt_id", *group, "supplier_duns", "buyer_duns").join(
        pairs, "receipt_id", "inner")
    bridge = _distinct_count_per_group(ti, group, "invoice_number", {}).withColumnRenamed(
        "_invoice_number_count", "api_flipped_invoice_cnt")
    ledger_i = (ledger_invoices
                .select(_key("number", "_num", collation), _key("remit_to_duns", "_sup", collation),
                        _key("bill_to_duns", "_buy", collation)).distinct())
    ik = ti.where(F.col("invoice_number").isNotNull()).select(
        *group, _key("invoice_number", "_num", collation), _key("supplier_duns", "_sup", collation),
        _key("buyer_duns", "_buy", collation)).distinct()
    invoice_hits = _distinct_count_per_group(
        ik.join(ledger_i, ["_num", "_sup", "_buy"], "inner"), group, "_num", {}
    ).withColumnRenamed("__num_count", "db_flipped_invoice_cnt_EMI")

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(c).alias(f"_r_{c}") if c in group else F.col(c)
                           for c in right.columns])
        cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in group]
        return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in group])

    out = attach(attach(attach(base, ticket_hits), bridge), invoice_hits)
    zero = F.lit(0).cast("long")
    return out.select(
        *group,
        F.coalesce("api_ticket_cnt", zero).alias("api_ticket_cnt"),
        F.coalesce("api_ticket_cnt_EMI", zero).alias("api_ticket_cnt_EMI"),
        F.coalesce("db_ticket_cnt_EMI", zero).alias("db_ticket_cnt_EMI"),
        F.coalesce("api_flipped_ticket_cnt", zero).alias("api_flipped_ticket_cnt"),
        F.coalesce("db_flipped_ticket_cnt_EMI", zero).alias("db_flipped_ticket_cnt_EMI"),
        F.coalesce("api_flipped_invoice_cnt", zero).alias("api_flipped_invoice_cnt"),
        F.coalesce("db_flipped_invoice_cnt_EMI", zero).alias("db_flipped_invoice_cnt_EMI"))


def unreconciled_invoices(tickets: DataFrame, links: DataFrame, ledger_invoices: DataFrame,
                          collation: str = ENTRY_COLLATION) -> DataFrame:
    """Invoice entries of the tickets and of the ledger that the other side lacks.

    An entry is an invoice number with its supplier and buyer ids, all three
    compared under ``collation``; an entry with a NULL id matches nothing.  NULL
    and empty numbers are no entries.  ``receipts`` counts the receipts behind a
    ticket entry.  Both sides are reduced to distinct entries before they meet.
    """
    parts = ["number", "supplier_duns", "buyer_duns"]
    of_tickets = (links.where(F.col("invoice_number") != "")
                  .select("receipt_id", F.col("invoice_number").alias("number")).distinct()
                  .join(tickets.select("receipt_id", "supplier_duns", "buyer_duns").distinct(),
                        "receipt_id")
                  .groupBy(*parts).agg(F.countDistinct("receipt_id").alias("receipts")))
    of_ledger = (ledger_invoices.where(F.col("number") != "")
                 .select("number", F.col("remit_to_duns").alias("supplier_duns"),
                         F.col("bill_to_duns").alias("buyer_duns"))
                 .distinct().withColumn("receipts", F.lit(None).cast("long")))

    def only_in(entries: DataFrame, others: DataFrame, source: str) -> DataFrame:
        known = others.select(*[_key(c, f"_{c}", collation) for c in parts]).distinct()
        same = [collated(entries[c], collation) == known[f"_{c}"] for c in parts]
        return entries.join(known, same, "left_anti").select(
            F.lit(source).alias("source"), *parts, "receipts")

    return only_in(of_tickets, of_ledger, "tickets").unionByName(
        only_in(of_ledger, of_tickets, "ledger"))


def ticket_invoice_lines(tickets: DataFrame, links: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every ticket line beside its invoice, unmatched lines and invoices included.

    A ticket has one line for each distinct invoice number linked to it, or one
    without a number.  Line and invoice match on number, supplier id and buyer
    id; a NULL matches nothing.
    """
    lines = ticket_lines(tickets, links).withColumn("is_line", F.lit(True))
    ours, theirs = lines.alias("t"), invoices.alias("i")
    key = ["invoice_number", "supplier_duns", "buyer_duns"]
    joined = ours.join(theirs, [F.col(f"t.{c}") == F.col(f"i.{c}") for c in key], "full_outer")
    has_line = F.col("t.is_line").isNotNull()
    shared = ["invoice_number", "supplier", "supplier_duns", "buyer", "buyer_duns"]
    return joined.select(
        "t.receipt_id", "t.ticket_number", "t.ticket_status",
        F.col("t.total_amount").alias("ticket_amount"),
        *[F.when(has_line, F.col(f"t.{c}")).otherwise(F.col(f"i.{c}")).alias(c) for c in shared],
        F.col("i.status").alias("invoice_status"), F.col("i.amount").alias("invoice_amount"))


def ticket_lines(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """One row per ticket and distinct linked invoice number, or with a NULL number."""
    numbers = links.where(F.col("invoice_number") != "").select("receipt_id",
                                                                "invoice_number").distinct()
    return tickets.select("receipt_id", "ticket_number", "ticket_status", "total_amount",
                          "supplier", "supplier_duns", "buyer", "buyer_duns").join(
        numbers, "receipt_id", "left")


def lacking_versions(logged: DataFrame, stored: DataFrame, key: list[str], version: str) -> DataFrame:
    """Rows rebuilt from a log that the current table lacks (``missing``) or holds in an older version (``outdated``)."""
    now = stored.select(*key, F.col(version).alias("stored_version"), F.lit(True).alias("_stored"))
    problem = (F.when(F.col("_stored").isNull(), "missing").when(F.col("stored_version") < F.col("logged_version"), "outdated"))
    return (logged.select(*key, F.col(version).alias("logged_version")).join(now, key, "left")
            .select(*key, problem.alias("problem"), "logged_version", "stored_version").where(F.col("problem").isNotNull()))
