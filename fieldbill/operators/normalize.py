"""Conforming nested receipt documents and invoice report rows to the table contracts.

Everything here is a narrow transformation (no shuffle) except the explicit
deduplication of repeated deliveries, which is an aggregation on the document
identity and combines on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbill.functions import (channel, is_blank, parse_amount, parse_invoice_time,
                                 parse_ticket_time, split_list)
from fieldbill.schemas import TICKET_DATA, UNKNOWN_BUYER, WORKBOOK_CELLS

#: Ticket columns copied from document fields (or nested fields), unchanged.
DOCUMENT_TEXT = {
    "receipt_id": "itemID",
    "ticket_number": "receiptNumber",
    "ticket_status": "status",
    "supplier": "supplierParty.name",
    "buyer": "buyerParty.name",
    "buyer_duns": "buyerParty.partyDUNS",
    "currency": "currencyCode",
    "invoiced_status": "invoicedStatus",
    "invoice_number": "invoiceNumber",
    "receipt_type": "receiptType",
    "gl": "glCoding",
    "afe": "afe.number",
    "cost_center": "costCenter.number",
    "major": "major.code",
    "minor": "minor.code",
}
#: Ticket time columns and the document fields they are parsed from.
DOCUMENT_TIMES = {
    "submitted_timestamp": "submittedDatetime",
    "last_submitted_timestamp": "lastSubmittedDatetime",
    "approved_timestamp": "approvedDatetime",
    "last_action_timestamp": "lastActionDatetime",
    "service_date_from": "serviceDateFrom",
    "service_date_to": "serviceDateTo",
}
CREATION_ACTIONS = ["SAVE", "SUBMIT"]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per document: a delivery repeated whole counts once.

    Rows sharing a document identity (fetch and position, or file and
    position) are whole-row copies, so a plain ``distinct`` suffices: it is a
    hash aggregation that drops copies on the map side, where keeping "the
    first row per identity" would need a sort-based aggregation over the
    nested columns.
    """
    return docs.distinct()


def flatten_receipts(docs: DataFrame, unit: list[str]) -> DataFrame:
    """Ticket text columns per document and link.

    ``unit`` names the columns kept in front (the document identity and any
    already derived columns).  A list
    of n links gives n rows with ``link_index`` 0..n-1; a NULL or empty list
    gives one row with NULL ``link_index`` and ``href``.  ``supplier_duns`` is
    the supplier the request was made for, never a document field.
    """
    text = [F.col(src).alias(dst) for dst, src in DOCUMENT_TEXT.items()]
    exploded = docs.select("*", F.posexplode_outer("links").alias("link_index", "_link"))
    return exploded.select(
        *unit, "link_index", F.col("_link.href").alias("href"),
        text[0], text[1], text[2], text[3],
        F.col("requested_duns").alias("supplier_duns"),
        *text[4:])


def _with_index(actions: Column) -> Column:
    return F.transform(actions, lambda a, i: F.struct(
        a["action"].alias("action"), a["actionSequence"].alias("seq"), i.alias("pos"),
        a["actionDatetime"].alias("time"), a["actionByUserFullName"].alias("name"),
        a["actionByUserEmailAddress"].alias("email")))


def extract_actions(actions: Column) -> dict[str, Column]:
    """Creation, cancellation and last-dispute details from an action history.

    Creation: the last element (in list order) with sequence 0 and action
    ``SAVE`` or ``SUBMIT``.  Cancellation: the last ``CANCEL`` in list order.
    Last dispute: the ``DISPUTE`` with the highest sequence (NULL counts as 0),
    the earliest in list order on ties.  Times stay text.  Native array
    expressions, evaluated inside generated code.
    """
    items = _with_index(actions)
    created = F.try_element_at(F.filter(items, lambda a: (a["seq"] == 0) & a["action"].isin(
        *CREATION_ACTIONS)), F.lit(-1))
    cancelled = F.try_element_at(F.filter(items, lambda a: a["action"] == F.lit("CANCEL")),
                                 F.lit(-1))
    disputes = F.transform(F.filter(items, lambda a: a["action"] == F.lit("DISPUTE")),
                           lambda a: F.struct(F.coalesce(a["seq"], F.lit(0)).alias("seq"),
                                              (-a["pos"]).alias("first"),
                                              a["time"].alias("time")))
    disputed = F.array_max(disputes)
    return {
        "ticket_created_time_text": created["time"],
        "ticket_created_action": created["action"],
        "ticket_created_name": created["name"],
        "ticket_created_email": created["email"],
        "cancelled_time_text": cancelled["time"],
        "last_disputed_time_text": disputed["time"],
    }


def enforce_ticket_schema(docs: DataFrame) -> dict[str, Column]:
    """Typed time and amount columns from a document's text fields."""
    out = {dst: parse_ticket_time(src) for dst, src in DOCUMENT_TIMES.items()}
    out["total_amount"] = parse_amount("totalAmount")
    return out


def conform_tickets(docs: DataFrame, unit: list[str], as_of: Column,
                    channel_rule: str | None = "current_ticket") -> DataFrame:
    """Full ticket rows, one per document and link, in table column order.

    ``unit`` columns, ``link_index`` and any ``_arrival`` column are kept in
    front for lineage and merge order.  ``channel_rule`` None keeps the raw
    submission source, as the append-only log stores it.  ``ingested_at`` is
    ``as_of``.
    """
    acts = extract_actions(F.col("actions"))
    typed = enforce_ticket_schema(docs)
    carried = [c for c in ["_arrival", "fetched_at"] if c in docs.columns]
    source = F.col("submissionSource")
    derived = docs.select(
        *unit, *[c for c in carried if c not in unit], "requested_duns", "links",
        *[F.col(c) for c in
          ["itemID", "receiptNumber", "status", "supplierParty", "buyerParty", "currencyCode",
           "invoicedStatus", "invoiceNumber", "receiptType", "glCoding", "afe", "costCenter",
           "major", "minor"]],
        *[v.alias(k) for k, v in typed.items()],
        parse_ticket_time(acts["ticket_created_time_text"]).alias("ticket_created_timestamp"),
        acts["ticket_created_action"].alias("ticket_created_action"),
        acts["ticket_created_name"].alias("ticket_created_name"),
        acts["ticket_created_email"].alias("ticket_created_email"),
        parse_ticket_time(acts["cancelled_time_text"]).alias("cancelled_timestamp"),
        parse_ticket_time(acts["last_disputed_time_text"]).alias("last_disputed_timestamp"),
        (channel(source, channel_rule) if channel_rule else source).alias("submission_source"),
    )
    flat = flatten_receipts(derived, unit + [c for c in carried if c not in unit] + [
        "submitted_timestamp", "last_submitted_timestamp", "approved_timestamp",
        "last_action_timestamp", "service_date_from", "service_date_to", "total_amount",
        "ticket_created_timestamp", "ticket_created_action", "ticket_created_name",
        "ticket_created_email", "cancelled_timestamp", "last_disputed_timestamp",
        "submission_source"])
    front = unit + [c for c in carried if c not in unit] + ["link_index"]
    cols = [F.col(c) if c != "ingested_at" else as_of.cast("timestamp").alias(c)
            for c in TICKET_DATA]
    return flat.select(*front, *cols)


def document_rejections(docs: DataFrame) -> Column:
    """Why a document cannot be merged, or NULL when it can."""
    return (F.when(F.col("itemID").isNull(), F.lit("null:receipt_id"))
            .when(parse_ticket_time("lastActionDatetime").isNull(),
                  F.lit("unparsable:last_action_timestamp")))


def split_invoice_numbers(rows: DataFrame, receipt_col: str = "receipt_id",
                          numbers_col: str = "invoice_number") -> DataFrame:
    """Distinct (receipt_id, invoice_number) pairs from comma-separated lists.

    Pieces lose leading and trailing white space; empty pieces stay as ''.
    """
    return (rows.where(F.col(numbers_col).isNotNull() & F.col(receipt_col).isNotNull())
            .select(F.col(receipt_col).alias("receipt_id"),
                    F.explode(split_list(numbers_col)).alias("invoice_number"))
            .distinct())


def extract_parties(docs: DataFrame, arrival: list[str]) -> DataFrame:
    """One (duns, name, party_type) per id from the documents' supplier and buyer pairs.

    A duns seen as a supplier takes its earliest supplier pair; otherwise its
    earliest buyer pair.  Pairs with a NULL part are dropped.  A single
    aggregation on ``min`` of (role, arrival, name) picks the row.
    """
    def pair(duns: str, name: str, role: int) -> Column:
        return F.struct(F.col(duns).alias("duns"), F.col(name).alias("name"), F.lit(role).alias("_role"))

    both = F.array(pair("requested_duns", "supplierParty.name", 0), pair("buyerParty.partyDUNS", "buyerParty.name", 1))
    pairs = (docs.select(*arrival, F.explode(both).alias("_pair")).select(*arrival, "_pair.*")
             .where(F.col("duns").isNotNull() & F.col("name").isNotNull()))
    best = F.min(F.struct("_role", *arrival, "name")).alias("_b")
    return pairs.groupBy("duns").agg(best).select(
        "duns", F.col("_b.name").alias("name"),
        F.when(F.col("_b._role") == 0, F.lit("supplier")).otherwise(F.lit("buyer"))
        .alias("party_type"))


# Invoice report rows ---------------------------------------------------------

def normalize_invoices(rows: DataFrame, channel_rule: str | None = "current_invoice"
                       ) -> DataFrame:
    """Workbook rows renamed to invoice columns, still as cell text.

    A NULL, empty or white-space-only buyer becomes ``UNKNOWN_BUYER``; other
    buyers stay untrimmed.  The channel follows ``channel_rule`` (the current
    invoice rule by default; None keeps the cell as written).  Any extra
    columns of ``rows`` (such as the upload time) are kept at the end.
    """
    buyer = F.col("buyer")
    source = F.col("submission_type")
    known = {"file_id", "row_no", "supplier", *WORKBOOK_CELLS}
    return rows.select(
        "file_id", "row_no",
        F.col("invoice_no").alias("invoice_number"), "supplier",
        F.when(is_blank(buyer), F.lit(UNKNOWN_BUYER)).otherwise(buyer).alias("buyer"),
        "invoice_date", "status", "status_date", "current_owner", "amount",
        F.col("doc_type").alias("invoice_type"),
        (channel(source, channel_rule) if channel_rule else source).alias("submission_type"),
        *[c for c in rows.columns if c not in known])


def enforce_invoice_schema(rows: DataFrame) -> DataFrame:
    """Workbook date and amount text typed; unparsable values become NULL."""
    return rows.withColumns({
        "invoice_date": parse_invoice_time("invoice_date"),
        "status_date": parse_invoice_time("status_date"),
        "amount": parse_amount("amount"),
    })

