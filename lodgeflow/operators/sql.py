"""Reference SQL for the table-folder queries, for checking the Spark operators.

Each constant is a DuckDB query over views named after the input tables
(`stay_orders`, `listings`, `inventory`, ...). They are written in a
different shape from the DataFrame code on purpose: the nightly match is a
brute-force join with the bed rule in the ON clause, the snapshot uses a
window, and so on, so that agreement means something. Rounding follows the
library: `round_even(x * 100, 0) / 100` is `r2`, and
`CAST(printf('%.1f', x) AS DOUBLE)` rounds from the exact binary value like
`pyround`.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-15'"

_OPEN_ORDERS = """
names AS (SELECT code_set AS kind, code_id AS id, name FROM code_names),
units AS (
  SELECT l.* EXCLUDE (ResortId), r.* EXCLUDE (Name), r.Name AS Resort
  FROM listings l, resorts r
  WHERE l.ResortId = r.ResortId AND r.VendorId = 2
),
wanted AS (
  SELECT * FROM stay_orders
  WHERE StatusId = 34 AND EXISTS (FROM names WHERE kind = 'source' AND id = SourceId)
),
open_orders AS (
  SELECT DISTINCT OrderId, CreatedOn AS Dated, ResortId, Resort, VendorId, vendor.name AS Vendor, Arrival, Departure,
    property.name AS PropertyType, PropertyTypeId, room.name AS RoomType, RoomTypeId,
    Studio, Bed1, Bed2, Bed3, Bed4, state.name AS Status
  FROM wanted, units, names vendor, names property, names room, names state
  WHERE PropertyRef = ListingId
    AND (vendor.kind, vendor.id) = ('vendor', VendorId)
    AND (property.kind, property.id) = ('property_type', PropertyTypeId)
    AND (room.kind, room.id) = ('room_type', RoomTypeId)
    AND (state.kind, state.id) = ('status', StatusId)
)"""

_SNAPSHOT = f"""
eligible AS (
  SELECT *, max(RunCount) OVER (PARTITION BY ResortId) AS top_run
  FROM inventory
  WHERE IsDeleted = false AND CAST(CreationDate AS DATE) = {AS_OF}
),
snapshot AS (
  SELECT ResortId, PropertyTypeId, RoomTypeId, Studio, Bed1, Bed2, Bed3, Bed4, Date,
         AvailableCount, RunCount, CreationDate
  FROM eligible WHERE RunCount = top_run
)"""

_NIGHTLY = """
numbered AS (
  SELECT *, row_number() OVER () AS rid,
    CASE WHEN coalesce(Studio, false) THEN 'Studio' WHEN coalesce(Bed1, false) THEN 'Bed1'
         WHEN coalesce(Bed2, false) THEN 'Bed2' WHEN coalesce(Bed3, false) THEN 'Bed3'
         WHEN coalesce(Bed4, false) THEN 'Bed4' END AS BedType
  FROM open_orders
  WHERE Arrival IS NOT NULL AND Departure IS NOT NULL
    AND CAST(Departure AS DATE) > CAST(Arrival AS DATE)
),
nights AS (
  SELECT n.*, CAST(g.d AS DATE) AS night
  FROM numbered n,
  LATERAL (SELECT unnest(generate_series(CAST(CAST(n.Arrival AS DATE) AS TIMESTAMP),
                                         CAST(CAST(n.Departure AS DATE) AS TIMESTAMP) - INTERVAL 1 DAY,
                                         INTERVAL 1 DAY)) AS d) g
),
nightly AS (
  SELECT n.OrderId, n.ResortId, n.Resort, n.PropertyTypeId, n.RoomTypeId, n.BedType, n.night AS Date,
         CAST(n.Arrival AS DATE) AS Arrival, CAST(n.Departure AS DATE) AS Departure,
         CAST(coalesce(sum(s.AvailableCount), 0) AS BIGINT) AS AvailableCount, n.Status
  FROM nights n
  LEFT JOIN snapshot s
    ON s.ResortId = n.ResortId AND s.PropertyTypeId = n.PropertyTypeId AND s.Date = n.night
   AND (n.BedType IS NULL
        OR (n.BedType = 'Studio' AND coalesce(s.Studio, true))
        OR (n.BedType = 'Bed1' AND coalesce(s.Bed1, true))
        OR (n.BedType = 'Bed2' AND coalesce(s.Bed2, true))
        OR (n.BedType = 'Bed3' AND coalesce(s.Bed3, true))
        OR (n.BedType = 'Bed4' AND coalesce(s.Bed4, true)))
  GROUP BY n.rid, n.night, n.OrderId, n.ResortId, n.Resort, n.PropertyTypeId, n.RoomTypeId, n.BedType,
           n.Arrival, n.Departure, n.Status
)"""

_PER_ORDER = """
details AS (
  SELECT DISTINCT OrderId, RoomType,
    CASE WHEN PropertyType IS NULL
           OR PropertyType IN ('N/A', 'n/a', 'NA', 'na', '', ' ', 'nan', 'NaN', 'null', 'NULL')
         THEN 'None' ELSE PropertyType END AS PropertyType,
    Vendor
  FROM open_orders
),
minima AS (
  SELECT OrderId, Resort, BedType, Arrival, Departure, min(AvailableCount) AS Min_Available
  FROM nightly WHERE BedType IS NOT NULL
  GROUP BY ALL
),
per_order AS (
  SELECT m.Resort, m.BedType, m.Arrival, m.Departure, m.Min_Available, d.RoomType, d.PropertyType, d.Vendor
  FROM minima m LEFT JOIN details d USING (OrderId)
)"""

_OVERALL = """
overall AS (
  SELECT Resort, BedType,
    min(AvailableCount) AS Absolute_Min_Available, max(AvailableCount) AS Max_Available,
    round_even(avg(AvailableCount) * 100, 0) / 100 AS Avg_Available,
    count(*) AS Total_Records, count(DISTINCT OrderId) AS Unique_Orders, count(DISTINCT Date) AS Unique_Dates,
    min(Date) AS Earliest_Date, max(Date) AS Latest_Date,
    CASE WHEN min(AvailableCount) > 0 THEN 'Available' ELSE 'Not Available' END AS Overall_Status,
    CASE WHEN min(AvailableCount) = 0 THEN 'Critical' WHEN min(AvailableCount) <= 1 THEN 'High Risk'
         WHEN min(AvailableCount) <= 3 THEN 'Medium Risk' ELSE 'Low Risk' END AS Risk_Level
  FROM nightly WHERE BedType IS NOT NULL
  GROUP BY Resort, BedType
)"""

_ALERTS = """
alerts AS (
  SELECT coalesce(Vendor, 'Unknown Vendor') AS Vendor, Resort, Arrival, Departure, PropertyType,
    RoomType, BedType,
    CASE trim(BedType) WHEN 'Bed1' THEN '1 Bedroom' WHEN 'Bed2' THEN '2 Bedroom'
         WHEN 'Bed3' THEN '3 Bedroom' WHEN 'Bed4' THEN '4 Bedroom'
         ELSE coalesce(trim(BedType), 'Unknown') END AS RoomTypeDescription,
    Min_Available AS InventoryCount, 'Available' AS Status
  FROM per_order WHERE Min_Available > 0
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


OPEN_ORDER_EXTRACT = _with(_OPEN_ORDERS) + "SELECT * FROM open_orders"

ORDERS_PER_RESORT = _with(_OPEN_ORDERS) + """
SELECT ResortId, Resort, count(*) AS OrderCount FROM open_orders GROUP BY ResortId, Resort"""

REJECTED_STAYS = _with(_OPEN_ORDERS) + """
SELECT OrderId, ResortId, Resort, Arrival, Departure,
  CASE WHEN Arrival IS NULL OR Departure IS NULL THEN 'missing_date' ELSE 'no_nights' END AS reason
FROM open_orders
WHERE Arrival IS NULL OR Departure IS NULL OR CAST(Departure AS DATE) <= CAST(Arrival AS DATE)"""

LATEST_INVENTORY_SNAPSHOT = _with(_SNAPSHOT) + "SELECT * FROM snapshot"

INVENTORY_PROFILE = _with(_SNAPSHOT) + """
SELECT ResortId, min(RunCount) AS MinRunCount, max(RunCount) AS MaxRunCount,
  count(DISTINCT RunCount) AS UniqueRunCounts, min(Date) AS EarliestDate, max(Date) AS LatestDate,
  count(DISTINCT Date) AS UniqueDates, count(*) AS TotalRecords,
  CAST(coalesce(sum(AvailableCount), 0) AS BIGINT) AS TotalAvailableUnits
FROM snapshot GROUP BY ResortId"""

INVENTORY_TOTALS = _with(_SNAPSHOT) + """
SELECT count(*) AS total_rows, count(DISTINCT ResortId) AS unique_resorts,
  min(Date) AS first_date, max(Date) AS last_date,
  CAST(coalesce(sum(AvailableCount), 0) AS BIGINT) AS total_available,
  CAST(printf('%.2f', avg(AvailableCount)) AS DOUBLE) AS avg_available,
  count(*) FILTER (WHERE AvailableCount > 0) AS rows_available,
  CASE WHEN count(*) > 0 THEN CAST(printf('%.1f',
    count(*) FILTER (WHERE AvailableCount > 0) * 100.0::DOUBLE / count(*)) AS DOUBLE) END AS pct_available
FROM snapshot"""

RUN_DISTRIBUTION = _with(_SNAPSHOT) + """
SELECT RunCount, count(*) AS Rows FROM snapshot GROUP BY RunCount ORDER BY RunCount LIMIT 10"""

TOP_RESORTS_BY_RECORDS = _with(_SNAPSHOT) + """
SELECT ResortId, count(*) AS Records, max(RunCount) AS MaxRunCount
FROM snapshot GROUP BY ResortId ORDER BY Records DESC, ResortId LIMIT 10"""

SNAPSHOT_PREVIEW = _with(_SNAPSHOT) + """
SELECT * FROM snapshot
ORDER BY ResortId, PropertyTypeId, RoomTypeId, Date, Studio, Bed1, Bed2, Bed3, Bed4, AvailableCount,
         RunCount, CreationDate NULLS LAST
LIMIT 10"""

SNAPSHOT_HISTORY_BACKFILL = """
WITH live AS (
  SELECT *, CAST(CreationDate AS DATE) AS snapshot_date FROM inventory WHERE IsDeleted = false
),
ranked AS (
  SELECT *, max(RunCount) OVER (PARTITION BY snapshot_date, ResortId) AS top_run FROM live
)
SELECT snapshot_date, ResortId, PropertyTypeId, RoomTypeId, Studio, Bed1, Bed2, Bed3, Bed4, Date,
       AvailableCount, RunCount, CreationDate
FROM ranked WHERE RunCount = top_run"""

NIGHTLY_AVAILABILITY = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY) + "SELECT * FROM nightly"

MINIMUM_AVAILABILITY_PER_ORDER = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _PER_ORDER) + "SELECT * FROM per_order"

_NIGHTLY_BASE = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY)
_PER_ORDER_BASE = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _PER_ORDER)
_OVERALL_BASE = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _OVERALL)
_ALERT_BASE = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _PER_ORDER, _ALERTS)


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _p1(x: str) -> str:
    return f"CAST(printf('%.1f', ({x})::DOUBLE) AS DOUBLE)"


NIGHTLY_TOTALS = _NIGHTLY_BASE + f"""
SELECT count(*) AS total_rows, count(DISTINCT OrderId) AS unique_orders, count(DISTINCT Resort) AS unique_resorts,
  min(Date) AS first_date, max(Date) AS last_date,
  CAST(printf('%.2f', avg(AvailableCount)) AS DOUBLE) AS avg_available,
  CAST(coalesce(sum(AvailableCount), 0) AS BIGINT) AS total_available,
  count(*) FILTER (WHERE AvailableCount = 0) AS zero_rows
FROM nightly"""

ORDER_AVAILABILITY_SUMMARY = _NIGHTLY_BASE + f"""
SELECT OrderId, Resort, BedType, CAST(sum(AvailableCount) AS BIGINT) AS Total_Available,
  {_r2('avg(AvailableCount)')} AS Avg_Available, min(AvailableCount) AS Min_Available,
  max(AvailableCount) AS Max_Available, count(*) AS Days_Checked
FROM nightly WHERE BedType IS NOT NULL GROUP BY OrderId, Resort, BedType"""

RESORT_BEDTYPE_SUMMARY = _NIGHTLY_BASE + f"""
SELECT Resort, BedType, count(DISTINCT OrderId) AS Unique_Orders, count(*) AS Total_Date_Records,
  CAST(sum(AvailableCount) AS BIGINT) AS Total_Available, {_r2('avg(AvailableCount)')} AS Avg_Available
FROM nightly WHERE BedType IS NOT NULL GROUP BY Resort, BedType"""

RESORT_SUMMARY = _NIGHTLY_BASE + f"""
SELECT Resort, count(DISTINCT OrderId) AS Unique_Orders, count(DISTINCT BedType) AS Unique_BedTypes,
  count(*) AS Total_Date_Records, CAST(sum(AvailableCount) AS BIGINT) AS Total_Available,
  {_r2('avg(AvailableCount)')} AS Avg_Available
FROM nightly GROUP BY Resort"""

RESORT_AVAILABILITY_ANALYSIS = _NIGHTLY_BASE + f"""
SELECT ResortId, Resort, CAST(sum(AvailableCount) AS BIGINT) AS Total_Available,
  {_r2('avg(AvailableCount)')} AS Avg_Available, count(*) AS Total_Days,
  count(DISTINCT OrderId) AS Unique_Orders, count(DISTINCT BedType) AS Unique_BedTypes
FROM nightly GROUP BY ResortId, Resort"""

BED_TYPE_ANALYSIS = _NIGHTLY_BASE + """
SELECT Resort, BedType, CAST(sum(AvailableCount) AS BIGINT) AS Total_Available, count(*) AS Total_Records,
  count(DISTINCT OrderId) AS Unique_Orders
FROM nightly WHERE BedType IS NOT NULL GROUP BY Resort, BedType"""

TOP_RESORTS_BY_AVAILABILITY = _NIGHTLY_BASE + f"""
SELECT ResortId, Resort, CAST(sum(AvailableCount) AS BIGINT) AS Total_Available,
  {_r2('avg(AvailableCount)')} AS Avg_Available,
  count(DISTINCT OrderId) AS Unique_Orders, count(DISTINCT BedType) AS Unique_BedTypes
FROM nightly GROUP BY ResortId, Resort
ORDER BY Total_Available DESC, Resort, ResortId LIMIT 10"""

NIGHTLY_PREVIEW = _NIGHTLY_BASE + """
SELECT * FROM nightly
ORDER BY Resort NULLS LAST, BedType NULLS LAST, Date NULLS LAST, OrderId NULLS LAST, ResortId NULLS LAST,
  PropertyTypeId NULLS LAST, RoomTypeId NULLS LAST, Arrival NULLS LAST, Departure NULLS LAST,
  AvailableCount NULLS LAST, Status NULLS LAST
LIMIT 15"""

ORDER_SUMMARY_PREVIEW = ORDER_AVAILABILITY_SUMMARY + """
ORDER BY Resort, BedType, OrderId LIMIT 15"""

ORDER_SUCCESS_RATE = _PER_ORDER_BASE + f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE Min_Available > 0) AS available_rows,
  count(*) FILTER (WHERE Min_Available = 0) AS unavailable_rows,
  CASE WHEN count(*) > 0 THEN {_p1('count(*) FILTER (WHERE Min_Available > 0) * 100.0::DOUBLE / count(*)')} END
    AS success_pct
FROM per_order"""

PROPERTY_TYPE_DISTRIBUTION = _PER_ORDER_BASE + """
SELECT PropertyType, count(*) AS Orders FROM per_order GROUP BY PropertyType"""

VENDOR_DISTRIBUTION = _PER_ORDER_BASE + """
SELECT Vendor, count(*) AS Orders FROM per_order WHERE Vendor IS NOT NULL GROUP BY Vendor"""

RESORT_MINIMUM_SUMMARY = _PER_ORDER_BASE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Resort
    ORDER BY BedType NULLS LAST, Min_Available NULLS LAST, Vendor NULLS LAST) AS rn
  FROM per_order
)
SELECT Resort, count(*) AS Orders_Count, {_r2('avg(Min_Available)')} AS Avg_Min_Available,
  max(Vendor) FILTER (WHERE rn = 1) AS Vendor
FROM ranked GROUP BY Resort"""

_PER_ORDER_REPORT_ORDER = """
ORDER BY Resort NULLS LAST, BedType NULLS LAST, Min_Available NULLS LAST, Arrival NULLS LAST,
  Departure NULLS LAST, RoomType NULLS LAST, PropertyType NULLS LAST, Vendor NULLS LAST"""

UNAVAILABLE_ORDERS = _PER_ORDER_BASE + "SELECT * FROM per_order WHERE Min_Available = 0" \
    + _PER_ORDER_REPORT_ORDER + " LIMIT 10"

AVAILABLE_ORDERS = _PER_ORDER_BASE + "SELECT * FROM per_order WHERE Min_Available > 0" \
    + _PER_ORDER_REPORT_ORDER + " LIMIT 10"

PER_ORDER_PREVIEW = _PER_ORDER_BASE + "SELECT * FROM per_order" + _PER_ORDER_REPORT_ORDER + " LIMIT 15"

OVERALL_MINIMUM_AVAILABILITY = _OVERALL_BASE + "SELECT * FROM overall"

BOTTLENECK_SUCCESS_RATE = _OVERALL_BASE + f"""
SELECT count(*) AS combinations, count(*) FILTER (WHERE Absolute_Min_Available > 0) AS available,
  count(*) FILTER (WHERE Absolute_Min_Available = 0) AS unavailable,
  CASE WHEN count(*) > 0 THEN
    {_p1('count(*) FILTER (WHERE Absolute_Min_Available > 0) * 100.0::DOUBLE / count(*)')} END AS success_pct
FROM overall"""

RISK_DISTRIBUTION = _OVERALL_BASE + f"""
SELECT Risk_Level, count(*) AS Count,
  {_p1('count(*) * 100.0::DOUBLE / (SELECT count(*) FROM overall)')} AS Percentage
FROM overall GROUP BY Risk_Level"""

CRITICAL_COMBINATIONS = _OVERALL_BASE + """
SELECT Resort, BedType, Absolute_Min_Available, Max_Available, Avg_Available, Unique_Orders, Unique_Dates,
  Overall_Status, Risk_Level
FROM overall WHERE Absolute_Min_Available = 0"""

BEST_COMBINATIONS = _OVERALL_BASE + """
SELECT Resort, BedType, Absolute_Min_Available, Max_Available, Avg_Available, Unique_Orders, Unique_Dates,
  Overall_Status, Risk_Level
FROM overall WHERE Absolute_Min_Available > 0
ORDER BY Absolute_Min_Available DESC, Resort, BedType LIMIT 10"""

RESORT_OVERALL_MINIMUM_SUMMARY = _OVERALL_BASE + f"""
SELECT Resort, min(Absolute_Min_Available) AS Resort_Min_of_Mins, max(Absolute_Min_Available) AS Resort_Max_Min,
  {_r2('avg(Absolute_Min_Available)')} AS Resort_Avg_Min, count(*) AS BedType_Count,
  CAST(sum(Unique_Orders) AS BIGINT) AS Total_Orders
FROM overall GROUP BY Resort"""

ALERT_CANDIDATES = _ALERT_BASE + "SELECT * FROM alerts"

ALERT_KPIS = _ALERT_BASE + f"""
SELECT count(DISTINCT Resort) AS resorts, count(*) AS alerts, {_p1('avg(InventoryCount)')} AS avg_inventory,
  max(InventoryCount) AS max_inventory
FROM alerts"""

ALERT_PREVIEW = _ALERT_BASE + """
SELECT * FROM alerts
ORDER BY Resort NULLS LAST, BedType NULLS LAST, InventoryCount NULLS LAST, Vendor NULLS LAST,
  Arrival NULLS LAST, Departure NULLS LAST, PropertyType NULLS LAST, RoomType NULLS LAST,
  RoomTypeDescription NULLS LAST, Status NULLS LAST
LIMIT 5"""

# Demand and planning.

_DEMAND = """
demand AS (
  SELECT DISTINCT ResortId, Resort, Arrival, Departure FROM demand_orders WHERE MinUnits > 1
),
first_rows AS (
  SELECT ResortId, external_id,
    row_number() OVER (PARTITION BY ResortId ORDER BY row_no) AS rn
  FROM resort_id_map
),
mapping AS (
  SELECT ResortId, external_id FROM first_rows WHERE rn = 1 AND external_id IS NOT NULL
),
parsed AS (
  SELECT d.*, m.external_id,
    CASE WHEN regexp_full_match(d.Arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(d.Arrival, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d.Arrival, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(d.Arrival, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(d.Arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(d.Arrival, '%Y-%m-%d %H:%M:%S') AS DATE) END AS check_in_date,
    CASE WHEN regexp_full_match(d.Departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(d.Departure, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(d.Departure, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(d.Departure, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(d.Departure, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(d.Departure, '%Y-%m-%d %H:%M:%S') AS DATE) END AS check_out_date
  FROM demand d LEFT JOIN mapping m USING (ResortId)
),
plan AS (
  SELECT ResortId, Resort, external_id,
    printf('PI|R%012d', CAST(trunc(external_id) AS BIGINT)) AS product_id,
    strftime(check_in_date, '%Y-%m-%d') AS check_in, strftime(check_out_date, '%Y-%m-%d') AS check_out
  FROM parsed
  WHERE external_id IS NOT NULL AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
),
rejects AS (
  SELECT ResortId, Resort, Arrival, Departure,
    CASE WHEN external_id IS NULL THEN 'no_mapping' ELSE 'bad_date' END AS reason
  FROM parsed
  WHERE external_id IS NULL OR check_in_date IS NULL OR check_out_date IS NULL
),
replies AS (
  SELECT file_name,
    CAST(json_extract(body, '$.request_info.resort_id') AS BIGINT) AS rid,
    json_extract_string(body, '$.request_info.check_in') AS rin,
    json_extract_string(body, '$.request_info.check_out') AS rout,
    json_extract_string(body, '$.request_info.fetch_timestamp') AS fetch_timestamp,
    (json_extract_string(body, '$.api_response.status') IS NOT NULL
      OR json_extract_string(body, '$.api_response.resorts') IS NOT NULL) AS ok
  FROM fetch_replies WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
ledger AS (
  SELECT p.ResortId AS resort_id, p.Resort AS resort_name, p.external_id, p.product_id, p.check_in, p.check_out,
    CASE WHEN coalesce(r.ok, false) THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    r.file_name AS filepath, r.fetch_timestamp
  FROM plan p LEFT JOIN replies r
    ON r.rid = p.ResortId AND r.rin = p.check_in AND r.rout = p.check_out
)"""

REQUEST_DEMAND = _with(_DEMAND) + "SELECT * FROM demand"
RESORT_ID_MAPPING = _with(_DEMAND) + "SELECT * FROM mapping"
REQUEST_PLAN = _with(_DEMAND) + "SELECT * FROM plan"
REQUEST_REJECTS = _with(_DEMAND) + "SELECT * FROM rejects"
FETCH_LEDGER = _with(_DEMAND) + "SELECT * FROM ledger"
FETCH_SUMMARY = _with(_DEMAND) + """
SELECT count(*) AS total_requests, count(*) FILTER (WHERE status = 'SUCCESS') AS successful,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'FAILED') + (SELECT count(*) FROM rejects) AS errors
FROM ledger"""
SUCCESSFUL_FETCH_PREVIEW = _with(_DEMAND) + """
SELECT * FROM ledger WHERE status = 'SUCCESS'
ORDER BY fetch_timestamp NULLS LAST, filepath NULLS LAST LIMIT 3"""

# Reply documents. DuckDB's JSON functions walk the raw text with wildcard
# paths; explicit nulls in arrays are dropped like missing elements.

_PATH_CLASSES = "$.api_response.resorts[*].resortOfferings[*].accomdationClasses"

_REPLIES = f"""
docs AS (
  SELECT file_name, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM fetch_replies
),
checked AS (
  SELECT file_name, doc,
    coalesce(json_type(json_extract(doc, '$.request_info')) = 'OBJECT', false) AS has_info,
    json_type(json_extract(doc, '$.api_response')) AS api_type,
    json_type(json_extract(doc, '$.api_response.resorts')) AS resorts_type,
    json_extract_string(doc, '$.api_response.status') AS status,
    len(list_filter(
      list_concat(list_concat(
        coalesce(json_extract_string(doc, '{_PATH_CLASSES}[*].totalPointsBeforeDiscount'), []),
        coalesce(json_extract_string(doc, '{_PATH_CLASSES}[*].totalPointsAfterDiscount'), [])),
        coalesce(json_extract_string(doc, '{_PATH_CLASSES}[*].calendarDays[*].inventoryOfferings[*].availableCount'), [])),
      lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '-?[0-9]+'))) AS bad_numbers,
    len(list_filter(coalesce(json_extract(doc, '{_PATH_CLASSES}[*]'), []),
      lambda x: json_type(x) <> 'NULL')) AS n_classes
  FROM docs
),
verdicts AS (
  SELECT file_name, doc, n_classes,
    CASE WHEN doc IS NULL OR NOT has_info OR bad_numbers > 0
              OR api_type NOT IN ('OBJECT', 'NULL')
              OR (api_type = 'OBJECT' AND resorts_type NOT IN ('ARRAY', 'NULL')) THEN 'malformed'
         WHEN api_type IS NULL OR api_type = 'NULL'
              OR (status IS NULL AND (resorts_type IS NULL OR resorts_type = 'NULL')) THEN 'failed'
         WHEN n_classes = 0 THEN 'no_offers'
         ELSE 'usable' END AS verdict
  FROM checked
),
resorts AS (
  SELECT v.file_name, v.doc, g.res, g.r_pos
  FROM verdicts v,
  LATERAL (SELECT unnest(l) AS res, generate_subscripts(l, 1) AS r_pos
           FROM (SELECT json_extract(v.doc, '$.api_response.resorts[*]') AS l)) g
  WHERE v.verdict = 'usable' AND json_type(g.res) <> 'NULL'
),
offerings AS (
  SELECT r.*, g.off, g.o_pos
  FROM resorts r,
  LATERAL (SELECT unnest(l) AS off, generate_subscripts(l, 1) AS o_pos
           FROM (SELECT coalesce(json_extract(r.res, '$.resortOfferings[*]'), []) AS l)) g
  WHERE json_type(g.off) <> 'NULL'
),
classes AS (
  SELECT o.*, g.cls, g.c_pos
  FROM offerings o,
  LATERAL (SELECT unnest(l) AS cls, generate_subscripts(l, 1) AS c_pos
           FROM (SELECT coalesce(json_extract(o.off, '$.accomdationClasses[*]'), []) AS l)) g
  WHERE json_type(g.cls) <> 'NULL'
),
offer_rows AS (
  SELECT file_name, r_pos, o_pos, c_pos,
    TRY_CAST(json_extract_string(doc, '$.request_info.resort_id') AS BIGINT) AS resort_id,
    coalesce(json_extract_string(doc, '$.request_info.check_in'), '') AS check_in,
    coalesce(json_extract_string(doc, '$.request_info.check_out'), '') AS check_out,
    coalesce(json_extract_string(res, '$.name'), 'Unknown Resort') AS resort_name,
    coalesce(json_extract_string(cls, '$.unitType'), '') AS unit_type,
    coalesce(json_extract_string(res, '$.productId') = json_extract_string(doc, '$.request_info.product_id'), false)
      AS as_requested,
    coalesce(TRY_CAST(json_extract_string(cls, '$.totalPointsAfterDiscount') AS BIGINT), 0) AS current_points,
    coalesce(list_min(list_transform(
      list_filter(coalesce(json_extract(cls, '$.calendarDays[*]'), []), lambda d: json_type(d) <> 'NULL'),
      lambda d: greatest(0, coalesce(list_max(list_transform(
        list_filter(coalesce(json_extract(d, '$.inventoryOfferings[*]'), []), lambda e: json_type(e) <> 'NULL'),
        lambda e: coalesce(TRY_CAST(json_extract_string(e, '$.availableCount') AS BIGINT), 0))), 0)))), 0)
      AS available_count
  FROM classes
),
stay_types AS (
  SELECT resort_id, resort_name, check_in, check_out, unit_type, min((file_name, r_pos, o_pos, c_pos)) AS first_seen
  FROM offer_rows GROUP BY ALL
),
summary AS (
  SELECT o.resort_id, o.resort_name, o.check_in, o.check_out,
    CAST(sum(o.available_count) AS BIGINT) AS total_available_units,
    (SELECT string_agg(t.unit_type, ', ' ORDER BY t.first_seen) FROM stay_types t
      WHERE t.resort_id IS NOT DISTINCT FROM o.resort_id AND t.resort_name = o.resort_name
        AND t.check_in = o.check_in AND t.check_out = o.check_out) AS unit_types_available,
    min(o.current_points) AS min_points_required, max(o.current_points) AS max_points_required,
    count(*) AS accommodation_options
  FROM offer_rows o GROUP BY o.resort_id, o.resort_name, o.check_in, o.check_out
)"""

RESPONSE_QUALITY = _with(_REPLIES) + "SELECT file_name, verdict FROM verdicts"

DAILY_BREAKDOWN = _with(_REPLIES) + """
, days AS (
  SELECT c.*, d.day
  FROM classes c,
  LATERAL (SELECT unnest(coalesce(json_extract(c.cls, '$.calendarDays[*]'), [])) AS day) d
  WHERE json_type(d.day) <> 'NULL'
),
entries AS (
  SELECT d.*, e.entry
  FROM days d,
  LATERAL (SELECT unnest(coalesce(json_extract(d.day, '$.inventoryOfferings[*]'), [])) AS entry) e
  WHERE json_type(e.entry) <> 'NULL'
)
SELECT TRY_CAST(json_extract_string(doc, '$.request_info.resort_id') AS BIGINT) AS resort_id,
  coalesce(json_extract_string(doc, '$.request_info.check_in'), '') AS check_in,
  coalesce(json_extract_string(doc, '$.request_info.check_out'), '') AS check_out,
  coalesce(json_extract_string(res, '$.name'), 'Unknown Resort') AS resort_name,
  coalesce(json_extract_string(day, '$.date'), '') AS date,
  coalesce(json_extract_string(cls, '$.unitName'), '') AS unit_name,
  coalesce(json_extract_string(entry, '$.consumerType'), '') AS consumer_type,
  coalesce(TRY_CAST(json_extract_string(entry, '$.availableCount') AS BIGINT), 0) AS available_count
FROM entries"""

OFFER_SUMMARY = _with(_REPLIES) + "SELECT * FROM summary"

TOP_STAYS = _with(_REPLIES) + """
SELECT resort_id, resort_name, check_in, check_out, total_available_units, accommodation_options
FROM summary
ORDER BY total_available_units DESC, resort_id NULLS LAST, resort_name, check_in, check_out LIMIT 5"""

EXTRACTION_SUMMARY = _with(_REPLIES) + """
SELECT count(*) AS files_processed, count(*) FILTER (WHERE verdict = 'usable' AND n_classes > 0) AS files_with_data,
  CAST(coalesce(sum(n_classes) FILTER (WHERE verdict = 'usable'), 0) AS BIGINT) AS total_offers
FROM verdicts"""

SNAPSHOT_CHANGES = """
WITH live AS (
  SELECT *, CAST(CreationDate AS DATE) AS snapshot_date FROM inventory WHERE IsDeleted = false
),
ranked AS (
  SELECT *, max(RunCount) OVER (PARTITION BY snapshot_date, ResortId) AS top_run FROM live
),
history AS (SELECT * FROM ranked WHERE RunCount = top_run),
units AS (
  SELECT snapshot_date, ResortId, PropertyTypeId, Date, CAST(coalesce(sum(AvailableCount), 0) AS BIGINT) AS units
  FROM history GROUP BY ALL
),
days AS (SELECT DISTINCT ResortId, snapshot_date FROM history),
pairs AS (
  SELECT d.ResortId, d.snapshot_date,
    (SELECT max(p.snapshot_date) FROM days p WHERE p.ResortId = d.ResortId AND p.snapshot_date < d.snapshot_date)
      AS previous_snapshot
  FROM days d
),
keyed AS (
  SELECT p.ResortId, u.PropertyTypeId, u.Date, p.previous_snapshot, p.snapshot_date
  FROM pairs p JOIN units u ON u.ResortId = p.ResortId AND u.snapshot_date IN (p.snapshot_date, p.previous_snapshot)
  WHERE p.previous_snapshot IS NOT NULL
  GROUP BY ALL
)
SELECT k.ResortId, k.PropertyTypeId, k.Date, k.previous_snapshot, k.snapshot_date,
  coalesce(b.units, 0) AS units_before, coalesce(a.units, 0) AS units_after,
  coalesce(a.units, 0) - coalesce(b.units, 0) AS change
FROM keyed k
LEFT JOIN units b ON b.ResortId = k.ResortId AND b.snapshot_date = k.previous_snapshot
  AND b.PropertyTypeId IS NOT DISTINCT FROM k.PropertyTypeId AND b.Date = k.Date
LEFT JOIN units a ON a.ResortId = k.ResortId AND a.snapshot_date = k.snapshot_date
  AND a.PropertyTypeId IS NOT DISTINCT FROM k.PropertyTypeId AND a.Date = k.Date"""

_DATE_LAYOUTS = "['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S']"

DEMAND_COVERAGE = _with(_DEMAND) + f"""
SELECT d.*,
  EXISTS (FROM plan p WHERE (p.ResortId, p.check_in, p.check_out) = (d.ResortId, d.check_in, d.check_out)) AS planned,
  count(r.file_name) AS replies, count(r.file_name) FILTER (WHERE r.ok) AS successful_replies,
  count(r.file_name) > 0 AS fetched
FROM (
  SELECT ResortId, strftime(try_strptime(Arrival, {_DATE_LAYOUTS}), '%Y-%m-%d') AS check_in,
    strftime(try_strptime(Departure, {_DATE_LAYOUTS}), '%Y-%m-%d') AS check_out, count(*) AS demand_rows
  FROM demand_orders
  GROUP BY ALL
) d LEFT JOIN replies r ON (r.rid, r.rin, r.rout) = (d.ResortId, d.check_in, d.check_out)
WHERE d.check_in IS NOT NULL AND d.check_out IS NOT NULL
GROUP BY d.ResortId, d.check_in, d.check_out, d.demand_rows"""

_MINIMA_NOW = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _PER_ORDER) + "SELECT * FROM minima"
_MINIMA_BEFORE = _MINIMA_NOW.replace(AS_OF, "DATE '2026-01-14'")

ALERT_CHANGES = f"""
SELECT OrderId, Resort, BedType, Arrival, Departure, min_before, min_now,
  CASE WHEN min_now > 0 THEN 'opened' ELSE 'closed' END AS change
FROM (
  SELECT n.* EXCLUDE (Min_Available), n.Min_Available AS min_now,
    CASE WHEN o.created < {AS_OF} THEN b.Min_Available END AS min_before
  FROM ({_MINIMA_NOW}) n
  JOIN ({_MINIMA_BEFORE}) b USING (OrderId, Resort, BedType, Arrival, Departure)
  JOIN (SELECT OrderId, CAST(min(CreatedOn) AS DATE) AS created FROM stay_orders GROUP BY OrderId) o USING (OrderId)
) WHERE (min_now > 0) <> coalesce(min_before > 0, false)"""

ORDER_FILL_OPTIONS = _with(_OPEN_ORDERS, _SNAPSHOT, _NIGHTLY, _REPLIES) + """
SELECT *, CASE WHEN inventory_units > 0 THEN 'inventory' WHEN offer_units > 0 THEN 'offer'
               WHEN substitute_units > 0 THEN 'substitute' ELSE 'none' END AS source
FROM (
  SELECT n.*, max(available_count) FILTER (WHERE as_requested) AS offer_units,
    max(available_count) FILTER (WHERE NOT as_requested) AS substitute_units
  FROM (
    SELECT OrderId, ResortId, Resort, BedType, Arrival, Departure, min(AvailableCount) AS inventory_units
    FROM nightly WHERE BedType IS NOT NULL GROUP BY ALL
  ) n LEFT JOIN offer_rows o
    ON o.resort_id = n.ResortId AND o.check_in = strftime(n.Arrival, '%Y-%m-%d')
   AND o.check_out = strftime(n.Departure, '%Y-%m-%d')
   AND n.BedType = CASE upper(trim(o.unit_type)) WHEN 'STUDIO' THEN 'Studio' WHEN '1 BEDROOM' THEN 'Bed1'
     WHEN '2 BEDROOM' THEN 'Bed2' WHEN '3 BEDROOM' THEN 'Bed3' WHEN '4 BEDROOM' THEN 'Bed4' END
  GROUP BY ALL
)"""
