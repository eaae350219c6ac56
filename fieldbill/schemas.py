"""Table contracts: column order, types, merge column groups and length limits."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(12, 2)

#: Data columns of the current ticket table, in table order.
TICKET_COLUMNS = [
    ("receipt_id", T.StringType()),
    ("ticket_number", T.StringType()),
    ("ticket_status", T.StringType()),
    ("supplier", T.StringType()),
    ("supplier_duns", T.StringType()),
    ("buyer", T.StringType()),
    ("buyer_duns", T.StringType()),
    ("submitted_timestamp", T.TimestampType()),
    ("last_submitted_timestamp", T.TimestampType()),
    ("approved_timestamp", T.TimestampType()),
    ("cancelled_timestamp", T.TimestampType()),
    ("last_disputed_timestamp", T.TimestampType()),
    ("ticket_created_timestamp", T.TimestampType()),
    ("ticket_created_action", T.StringType()),
    ("ticket_created_name", T.StringType()),
    ("ticket_created_email", T.StringType()),
    ("last_action_timestamp", T.TimestampType()),
    ("service_date_from", T.TimestampType()),
    ("service_date_to", T.TimestampType()),
    ("total_amount", AMOUNT),
    ("currency", T.StringType()),
    ("receipt_type", T.StringType()),
    ("invoiced_status", T.StringType()),
    ("invoice_number", T.StringType()),
    ("submission_source", T.StringType()),
    ("afe", T.StringType()),
    ("cost_center", T.StringType()),
    ("major", T.StringType()),
    ("minor", T.StringType()),
    ("gl", T.StringType()),
    ("href", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
TICKET_DATA = [name for name, _ in TICKET_COLUMNS]
AUDIT_COLUMNS = ["created_at", "last_updated"]
TICKET_TABLE = TICKET_DATA + AUDIT_COLUMNS

#: Ticket columns that follow a strictly newer last-action time on merge.
TICKET_GUARDED = [
    "ticket_status", "total_amount", "last_action_timestamp", "submitted_timestamp",
    "last_submitted_timestamp", "approved_timestamp", "cancelled_timestamp",
    "last_disputed_timestamp", "receipt_type", "service_date_from", "service_date_to",
    "currency", "invoiced_status", "invoice_number", "afe", "cost_center", "major",
    "minor", "gl",
]
#: The guarded set as the stored upsert applies it: only these three follow
#: newer versions, because its later guards compare an already updated value.
TICKET_GUARDED_STORED = ["ticket_status", "total_amount", "last_action_timestamp"]

#: Data columns of the current invoice table, in table order.
INVOICE_COLUMNS = [
    ("invoice_number", T.StringType()),
    ("supplier", T.StringType()),
    ("supplier_duns", T.StringType()),
    ("buyer", T.StringType()),
    ("buyer_duns", T.StringType()),
    ("invoice_date", T.TimestampType()),
    ("status", T.StringType()),
    ("status_date", T.TimestampType()),
    ("current_owner", T.StringType()),
    ("amount", AMOUNT),
    ("invoice_type", T.StringType()),
    ("submission_type", T.StringType()),
    ("ingested_at", T.TimestampType()),
]
INVOICE_DATA = [name for name, _ in INVOICE_COLUMNS]
INVOICE_TABLE = INVOICE_DATA + AUDIT_COLUMNS
INVOICE_KEY = ["invoice_number", "supplier", "buyer"]
#: Invoice columns that follow a newer-or-equal status date on merge.
INVOICE_GUARDED = ["invoice_date", "status", "status_date", "current_owner", "amount",
                   "submission_type", "ingested_at"]

#: Character limits of the ticket table's string columns.
TICKET_LENGTHS = {
    "receipt_id": 15, "ticket_number": 40, "ticket_status": 30, "supplier": 200,
    "supplier_duns": 20, "buyer": 200, "buyer_duns": 20, "ticket_created_action": 30,
    "ticket_created_name": 100, "ticket_created_email": 200, "currency": 10,
    "receipt_type": 30, "invoiced_status": 40, "invoice_number": 250,
    "submission_source": 30, "afe": 30, "cost_center": 30, "major": 20, "minor": 20,
    "gl": 40, "href": 200,
}
TICKET_NOT_NULL = ["receipt_id", "last_action_timestamp"]

#: Character limits of the invoice table's string columns.
INVOICE_LENGTHS = {
    "invoice_number": 40, "supplier": 200, "buyer": 200, "supplier_duns": 20,
    "buyer_duns": 20, "status": 30, "current_owner": 100, "invoice_type": 100,
    "submission_type": 50,
}
INVOICE_NOT_NULL = ["invoice_number", "supplier"]

#: Character limits of the bridge and party tables.
BRIDGE_LENGTHS = {"receipt_id": 15, "invoice_number": 40}
PARTY_LENGTHS = {"duns": 20, "name": 200}
PARTY_TYPES = ["supplier", "buyer"]

#: One receipt document as the ticket API returns it.  Times and amounts are
#: read as text and typed later, so one bad value never loses a document.
ACTION = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("actionSequence", T.IntegerType()),
    T.StructField("actionDatetime", T.StringType()),
    T.StructField("actionByUserFullName", T.StringType()),
    T.StructField("actionByUserEmailAddress", T.StringType()),
])
RECEIPT_DOCUMENT = T.StructType([
    T.StructField("itemID", T.StringType()),
    T.StructField("receiptNumber", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("supplierParty", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("buyerParty", T.StructType([
        T.StructField("name", T.StringType()), T.StructField("partyDUNS", T.StringType())])),
    T.StructField("submittedDatetime", T.StringType()),
    T.StructField("lastSubmittedDatetime", T.StringType()),
    T.StructField("approvedDatetime", T.StringType()),
    T.StructField("lastActionDatetime", T.StringType()),
    T.StructField("serviceDateFrom", T.StringType()),
    T.StructField("serviceDateTo", T.StringType()),
    T.StructField("totalAmount", T.StringType()),
    T.StructField("currencyCode", T.StringType()),
    T.StructField("invoicedStatus", T.StringType()),
    T.StructField("invoiceNumber", T.StringType()),
    T.StructField("submissionSource", T.StringType()),
    T.StructField("receiptType", T.StringType()),
    T.StructField("glCoding", T.StringType()),
    T.StructField("afe", T.StructType([T.StructField("number", T.StringType())])),
    T.StructField("costCenter", T.StructType([T.StructField("number", T.StringType())])),
    T.StructField("major", T.StructType([T.StructField("code", T.StringType())])),
    T.StructField("minor", T.StructType([T.StructField("code", T.StringType())])),
    T.StructField("links", T.ArrayType(T.StructType([T.StructField("href", T.StringType())]))),
    T.StructField("actions", T.ArrayType(ACTION)),
])
DOCUMENT_FIELDS = [f.name for f in RECEIPT_DOCUMENT.fields]

#: Report headers of the invoice workbook's Results sheet, in sheet order, and
#: the invoice column each one becomes.
WORKBOOK_HEADERS = {
    "Invoice #": "invoice_number",
    "Invoice Date": "invoice_date",
    "Status": "status",
    "Status Date": "status_date",
    "Current Owner": "current_owner",
    "Amount": "amount",
    "Buyer": "buyer",
    "Type": "invoice_type",
    "Submission Type": "submission_type",
}
#: Cell columns of a stored workbook line, in the header order above.
WORKBOOK_CELLS = ["invoice_no", "invoice_date", "status", "status_date", "current_owner",
                  "amount", "buyer", "doc_type", "submission_type"]

UNKNOWN_BUYER = "UNKNOWN_BUYER"
