"""Open booking requests: extraction, per-resort counts and stays without nights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.schemas import BED_FLAGS

OPEN_ORDER_COLUMNS = (
    "OrderId",
    "Dated",
    "ResortId",
    "Resort",
    "VendorId",
    "Vendor",
    "Arrival",
    "Departure",
    "PropertyType",
    "PropertyTypeId",
    "RoomType",
    "RoomTypeId",
    *BED_FLAGS,
    "Status",
)


def code_lookup(code_names: DataFrame, code_set: str, id_col: str, name_col: str) -> DataFrame:
    """One lookup (`id_col`, `name_col`) out of the shared code table; Spark broadcasts it by its measured size."""
    return code_names.filter(F.col("code_set") == code_set).select(
        F.col("code_id").alias(id_col), F.col("name").alias(name_col)
    )


def open_order_extract(stay_orders: DataFrame, listings: DataFrame, resorts: DataFrame,
                       code_names: DataFrame, order_bookings: DataFrame | None = None,
                       status_id: int = 34, vendor_id: int = 2) -> DataFrame:
    """Open requests of one vendor with listing, resort, type, status and vendor names.

    Orders with `status_id` whose source is a known source code are joined to
    their listing, to resorts of `vendor_id`, and to the names of property
    type, room type, status and vendor; an unknown or null id drops the row.
    The result is the set of distinct output rows, so exact repeated orders
    collapse while a listing mapped to two units yields two rows.

    Bookings are accepted for interface parity but cannot change the result:
    they only ever joined as optional matches under the final DISTINCT.    """
    del order_bookings
    sources = code_names.filter(F.col("code_set") == "source").select(F.col("code_id").alias("SourceId"))
    orders = (
        stay_orders.filter(F.col("StatusId") == status_id)
        .join(sources, "SourceId", "left_semi")
        .select(
            "OrderId",
            F.col("CreatedOn").alias("Dated"),
            "Arrival",
            "Departure",
            F.col("PropertyRef").alias("ListingId"),
            "StatusId",
        )
    )
    vendor_resorts = resorts.filter(F.col("VendorId") == vendor_id).select(
        "ResortId", F.col("Name").alias("Resort"), "VendorId"
    )
    # Dimension side first: listings of the vendor's resorts with their names.
    units = (
        listings.join(vendor_resorts, "ResortId")
        .join(code_lookup(code_names, "property_type", "PropertyTypeId", "PropertyType"), "PropertyTypeId")
        .join(code_lookup(code_names, "room_type", "RoomTypeId", "RoomType"), "RoomTypeId")
        .join(code_lookup(code_names, "vendor", "VendorId", "Vendor"), "VendorId")
    )
    extract = (
        orders.join(units, "ListingId")
        .join(code_lookup(code_names, "status", "StatusId", "Status"), "StatusId")
        .select(*OPEN_ORDER_COLUMNS)
    )
    return extract.distinct()


def orders_per_resort(open_orders: DataFrame) -> DataFrame:
    """Extract rows (not distinct orders) per resort id and name."""
    return open_orders.groupBy("ResortId", "Resort").agg(F.count(F.lit(1)).alias("OrderCount"))


def stay_is_valid() -> F.Column:
    """A stay has at least one night: both dates present and departure day after arrival day."""
    arrival, departure = F.to_date("Arrival"), F.to_date("Departure")
    return arrival.isNotNull() & departure.isNotNull() & (departure > arrival)


def rejected_stays(open_orders: DataFrame) -> DataFrame:
    """Extract rows whose stay has no night, with the reason.

    Exactly the complement of the rows that expand into nights.
    """
    missing = F.col("Arrival").isNull() | F.col("Departure").isNull()
    return open_orders.filter(~stay_is_valid()).select(
        "OrderId",
        "ResortId",
        "Resort",
        "Arrival",
        "Departure",
        F.when(missing, F.lit("missing_date")).otherwise(F.lit("no_nights")).alias("reason"),
    )
