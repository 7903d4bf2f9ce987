"""Explicit schemas of every table the jobs read or write.

Identifiers (items, purchase orders, vendor codes) are strings so leading
zeros survive; inspection numbers are longs; dates carry no time zone.
``src_seq`` is the explicit input order of a stored row: the tables have no
row order of their own, so every "keep the last row" rule is stated on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 23 canonical inspection columns, in order, produced by the ingest job.
CANONICAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("po_number", S),
    ("lot_number", S),
    ("vendor_code", S),
    ("vendor", S),
    ("factory", S),
    ("division", S),
    ("inspection_date", D),
    ("inspector", S),
    ("manufacture_date", D),
    ("item_number", S),
    ("qty_ea", L),
    ("results", S),
    ("reject_code", S),
    ("reject_description", S),
    ("comments", S),
    ("created", TS),
    ("created_by", S),
    ("modified", TS),
    ("modified_by", S),
    ("path", S),
    ("shipping_destination", S),
    ("current_phase", S),
]
CANONICAL = _struct(*CANONICAL_FIELDS)
CANONICAL_COLUMNS = [n for n, _ in CANONICAL_FIELDS]

# Stored history: src_seq followed by the canonical columns.
INSPECTION_HISTORY = _struct(("src_seq", L), *CANONICAL_FIELDS)

# The twelve columns the audit job consumes from the stored history.
AUDIT_COLUMNS = [
    "id",
    "po_number",
    "lot_number",
    "vendor_code",
    "vendor",
    "division",
    "inspection_date",
    "inspector",
    "item_number",
    "results",
    "reject_code",
    "path",
]

# Raw export of the online inspection system (16 columns).
STATUS_FIELDS: list[tuple[str, T.DataType]] = [
    ("inspection_number", L),
    ("po_number", S),
    ("lot_number", S),
    ("supplier_number", S),
    ("supplier_name", S),
    ("division", S),
    ("date", D),
    ("inspector_name", S),
    ("manufacturing_year", I),
    ("manufacturing_month", I),
    ("part_number", S),
    ("total_quantity_received", L),
    ("result", S),
    ("re_inspection", S),
    ("ncmr_number", S),
    ("shipping_destination", S),
]
INSPECTION_STATUS = _struct(*STATUS_FIELDS)
STATUS_COLUMNS = [n for n, _ in STATUS_FIELDS]

# Export column headers as they appear on the header row of a workbook,
# paired with the column each one becomes.
STATUS_HEADERS: list[tuple[str, str]] = [
    ("Inspection Number", "inspection_number"),
    ("PO Number", "po_number"),
    ("Lot Number", "lot_number"),
    ("Supplier Number", "supplier_number"),
    ("Supplier Name", "supplier_name"),
    ("Division", "division"),
    ("Date", "date"),
    ("Inspector Name", "inspector_name"),
    ("Manufacturing Year", "manufacturing_year"),
    ("Manufacturing Month", "manufacturing_month"),
    ("Part Number", "part_number"),
    ("Total Quantity Received", "total_quantity_received"),
    ("Result", "result"),
    ("Re-Inspection", "re_inspection"),
    ("NCMR Number", "ncmr_number"),
    ("Shipping Destination", "shipping_destination"),
]

NCMR = _struct(
    ("ncmr_number", S),
    ("description", S),
    ("defect_code", S),
    ("disposition_type", S),
    ("current_phase", S),
)

# Offline list: canonical columns without the audit columns and phase,
# plus three list-only extras that the ingest drops.
OFFLINE_EXTRAS = ["document_links", "item_type", "combine_inspection"]
_OFFLINE_SKIP = {"created", "created_by", "modified", "modified_by", "current_phase"}
OFFLINE_INSPECTIONS = _struct(
    *[f for f in CANONICAL_FIELDS if f[0] not in _OFFLINE_SKIP],
    *[(n, S) for n in OFFLINE_EXTRAS],
)

PRODUCT_FAMILY = _struct(("src_seq", L), ("material_number", S), ("product_family", S))

SHEET_ROWS = T.StructType(
    [
        T.StructField("file_name", S, True),
        T.StructField("row_number", I, True),
        T.StructField("cells", T.ArrayType(S, True), True),
    ]
)

# The second inspection system's export, delivered file by file.
INSPECTION_FEED = _struct(
    ("feed_seq", L),
    ("file_name", S),
    ("delivered_at", TS),
    ("inspection_number", L),
    ("repeats_number", L),
    ("re_inspection", S),
    ("date", D),
    ("supplier_number", S),
    ("supplier_name", S),
    ("part_number", S),
    ("lot_number", S),
    ("inspector_name", S),
    ("total_quantity_received", L),
    ("result", S),
    ("defect_code", S),
)

PARSED_STATUS = _struct(("file_name", S), ("row_number", I), *STATUS_FIELDS)

# Columns added by enrichment and de-duplication.
ENRICHED_EXTRA = [("product_family", S), ("item_key", S), ("product_family_key", S)]
ENRICHED_COLUMNS = ["src_seq", *AUDIT_COLUMNS, *[n for n, _ in ENRICHED_EXTRA]]
DEDUP_COLUMNS = [*ENRICHED_COLUMNS, "branch"]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "inspection_history": INSPECTION_HISTORY,
    "inspection_status": INSPECTION_STATUS,
    "ncmr": NCMR,
    "offline_inspections": OFFLINE_INSPECTIONS,
    "product_family": PRODUCT_FAMILY,
    "sheet_rows": SHEET_ROWS,
    "inspection_feed": INSPECTION_FEED,
}
