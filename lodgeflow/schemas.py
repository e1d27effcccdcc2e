"""Declared schemas of every input table and of the archived reply document.

Reading with a declared schema keeps the plan stable (no inference pass over
the data) and makes a missing or retyped column fail at read time rather than
deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BED_FLAGS = ("Studio", "Bed1", "Bed2", "Bed3", "Bed4")


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


def _flags():
    return [(f, BooleanType()) for f in BED_FLAGS]


RESORTS = _fields(("ResortId", LongType()), ("Name", StringType()), ("VendorId", LongType()))

CODE_NAMES = _fields(("code_set", StringType()), ("code_id", LongType()), ("name", StringType()))

RESORT_ID_MAP = _fields(
    ("ResortId", LongType()), ("external_id", DoubleType()), ("row_no", LongType())
)

LISTINGS = _fields(
    ("ListingId", LongType()),
    ("ResortId", LongType()),
    ("PropertyTypeId", LongType()),
    ("RoomTypeId", LongType()),
    *_flags(),
)

STAY_ORDERS = _fields(
    ("OrderId", LongType()),
    ("CreatedOn", TimestampNTZType()),
    ("Arrival", TimestampNTZType()),
    ("Departure", TimestampNTZType()),
    ("PropertyRef", LongType()),
    ("SourceId", LongType()),
    ("StatusId", LongType()),
)

ORDER_BOOKINGS = _fields(("OrderId", LongType()), ("BookingId", LongType()))

INVENTORY = _fields(
    ("InventoryId", LongType()),
    ("ResortId", LongType()),
    ("PropertyTypeId", LongType()),
    ("RoomTypeId", LongType()),
    *_flags(),
    ("Date", DateType()),
    ("AvailableCount", LongType()),
    ("RunCount", LongType()),
    ("CreationDate", TimestampNTZType()),
    ("IsDeleted", BooleanType()),
)

DEMAND_ORDERS = _fields(
    ("ResortId", LongType()),
    ("Resort", StringType()),
    ("Arrival", StringType()),
    ("Departure", StringType()),
    ("MinUnits", LongType()),
)

FETCH_REPLIES = _fields(("file_name", StringType()), ("body", StringType()))

OFFER_REQUESTS = _fields(
    ("request_no", LongType()),
    ("request_body", StringType()),
    ("sent_at", TimestampNTZType()),
    ("status_code", LongType()),
    ("reply_body", StringType()),
)

TABLES = {
    "resorts": RESORTS,
    "code_names": CODE_NAMES,
    "resort_id_map": RESORT_ID_MAP,
    "listings": LISTINGS,
    "stay_orders": STAY_ORDERS,
    "order_bookings": ORDER_BOOKINGS,
    "inventory": INVENTORY,
    "demand_orders": DEMAND_ORDERS,
    "fetch_replies": FETCH_REPLIES,
    "offer_requests": OFFER_REQUESTS,
}

# Snapshot columns: the inventory without its id and soft-delete flag.
SNAPSHOT_COLUMNS = (
    "ResortId",
    "PropertyTypeId",
    "RoomTypeId",
    *BED_FLAGS,
    "Date",
    "AvailableCount",
    "RunCount",
    "CreationDate",
)

# The reply document: only the fields the extractors read. Counts and points
# must be JSON strings; as variants they keep the type they were written with.
INVENTORY_OFFERING = _fields(("consumerType", StringType()), ("availableCount", VariantType()))
CALENDAR_DAY = _fields(("date", StringType()), ("inventoryOfferings", ArrayType(INVENTORY_OFFERING)))
ACCOMMODATION_CLASS = _fields(
    ("unitType", StringType()),
    ("unitName", StringType()),
    ("totalPointsBeforeDiscount", VariantType()),
    ("totalPointsAfterDiscount", VariantType()),
    ("calendarDays", ArrayType(CALENDAR_DAY)),
)
RESORT_OFFERING = _fields(
    ("offeringName", StringType()), ("accomdationClasses", ArrayType(ACCOMMODATION_CLASS))
)
REPLY_RESORT = _fields(
    ("name", StringType()),
    ("productId", StringType()),
    ("resortOfferings", ArrayType(RESORT_OFFERING)),
)
REQUEST_INFO = _fields(
    ("resort_id", LongType()),
    ("resort_name", StringType()),
    ("product_id", StringType()),
    ("check_in", StringType()),
    ("check_out", StringType()),
    ("fetch_timestamp", StringType()),
)
API_RESPONSE = _fields(("resorts", ArrayType(REPLY_RESORT)))
REPLY_DOCUMENT = _fields(("request_info", REQUEST_INFO), ("api_response", API_RESPONSE))
