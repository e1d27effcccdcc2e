"""Archived offer-service replies: verdicts, flattened offer tables and summaries.

Each reply document is parsed once with a declared schema (`from_json`), so
only the fields the extractors read are materialised and the nested arrays
are walked with higher-order functions and generators inside the JVM.
Whether a document is usable is decided before anything is exploded, so a
malformed document contributes no row to any table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeflow.functions.columns import archive_slug, discount_percentage, integer_text
from lodgeflow.schemas import REPLY_DOCUMENT

USABLE, FAILED, NO_OFFERS, MALFORMED = "usable", "failed", "no_offers", "malformed"
UNKNOWN_RESORT = "Unknown Resort"
_CORRUPT = "_corrupt_record"

OFFER_COLUMNS = (
    "resort_id",
    "check_in",
    "check_out",
    "resort_name",
    "offering_name",
    "unit_type",
    "unit_name",
    "product_id",
    "original_points",
    "current_points",
    "available_count",
    "savings",
    "discount_percentage",
    "extraction_date",
    "fetch_timestamp",
)


def _document_schema() -> StructType:
    return StructType(REPLY_DOCUMENT.fields + [StructField(_CORRUPT, StringType())])


def _present(arr: Column) -> Column:
    """The array without null elements (an explicit null acts as missing)."""
    return F.filter(F.coalesce(arr, F.array()), lambda x: x.isNotNull())


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(_present(arr), pred), F.lit(False))


def _text(c: Column) -> Column:
    return F.try_variant_get(c, "$", "string")


def _bad_integer(c: Column) -> Column:
    """True for anything but a missing value, a null or a string of an optional minus and digits."""
    written_as_text = (F.schema_of_variant(c) == "STRING") & _text(c).rlike(r"\A-?[0-9]+\z")
    return c.isNotNull() & ~F.is_variant_null(c) & ~written_as_text


def _integer(c: Column) -> Column:
    """Integer in a validated JSON string; missing gives 0."""
    return F.coalesce(integer_text(_text(c)), F.lit(0).cast("bigint"))


def _classes_of(resort: Column) -> Column:
    return F.flatten(F.transform(_present(resort["resortOfferings"]),
                                 lambda o: _present(o["accomdationClasses"])))


def json_objects(text) -> Column:
    """The fields of a text that is one complete JSON object, as a list of one; any other text gives another size or null.

    In brackets, a text with anything but white space around its object is no list of one object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_variant_get(listed, "$", "array<map<string,variant>>")


def is_object(objects) -> Column:
    """Whether `json_objects` found one complete object."""
    return F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))


def has_value(fields: Column) -> Column:
    """Whether any field of an object isn't null."""
    return F.coalesce(F.exists(F.map_values(fields), lambda v: v.isNotNull() & ~F.is_variant_null(v)), F.lit(False))


def _request_info(info: Column) -> Column:
    """What a document says about its request, each field on its own, so that one of a wrong type costs no other."""
    resort_id = F.try_variant_get(info, "$.resort_id", "string")
    texts = ("resort_name", "check_in", "check_out", "fetch_timestamp")
    return F.struct(
        F.when(resort_id.rlike(r"\A-?[0-9]+\z"), integer_text(resort_id)).alias("resort_id"),
        *[F.try_variant_get(info, f"$.{name}", "string").alias(name) for name in texts])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply body and give it one verdict.

    Output keeps `file_name`, `body`, the parsed `doc` struct, `parses` (one
    complete JSON object, whatever the types of its fields), `info` (whose
    reply it is), `responded` (the response isn't null), `answered` (it has a
    non-null field) and `verdict`: 'malformed' when the body is not one complete
    JSON object, lacks `request_info`, or holds a field of a wrong type, such as
    a count or point value that is not an integer string; 'failed' when
    `api_response` is missing, null or has no non-null field; 'no_offers' when
    no accommodation class exists; else 'usable'.
    """
    parsed = replies.select(
        "file_name",
        "body",
        F.from_json("body", _document_schema(), {"mode": "PERMISSIVE",
                                                 "columnNameOfCorruptRecord": _CORRUPT}).alias("doc"),
    )
    doc = F.col("doc")
    parsed = parsed.withColumn("_objects", json_objects(F.col("body")))
    complete = is_object("_objects")
    typed = complete & doc.isNotNull() & doc[_CORRUPT].isNull()
    fields = F.get("_objects", F.lit(0))
    response = fields["api_response"]
    answered = has_value(F.try_variant_get(response, "$", "map<string,variant>"))

    api = doc["api_response"]
    bad_numbers = _any(api["resorts"], lambda r: _any(r["resortOfferings"], lambda o: _any(
        o["accomdationClasses"],
        lambda c: _bad_integer(c["totalPointsBeforeDiscount"])
        | _bad_integer(c["totalPointsAfterDiscount"])
        | _any(c["calendarDays"], lambda d: _any(
            d["inventoryOfferings"], lambda e: _bad_integer(e["availableCount"]))),
    )))
    has_class = _any(api["resorts"], lambda r: F.size(_classes_of(r)) > 0)
    verdict = (
        F.when(~typed | doc["request_info"].isNull() | bad_numbers, F.lit(MALFORMED))
        .when(~answered, F.lit(FAILED))
        .when(~has_class, F.lit(NO_OFFERS))
        .otherwise(F.lit(USABLE))
    )
    return parsed.select(
        "file_name", "body", "doc", complete.alias("parses"), _request_info(fields["request_info"]).alias("info"),
        (response.isNotNull() & ~F.is_variant_null(response)).alias("responded"), answered.alias("answered"),
        verdict.alias("verdict"))


def response_quality(parsed: DataFrame) -> DataFrame:
    return parsed.select("file_name", "verdict")


def _usable_resorts() -> Column:
    """Resorts of a usable document, else null.

    Unpacked with an outer generator and filtered afterwards: a filter on the
    verdict itself would move below the parse and repeat it.
    """
    return F.when(F.col("verdict") == USABLE, _present(F.col("doc.api_response.resorts")))


def _request_fields() -> list[Column]:
    info = F.col("doc.request_info")
    return [
        info["resort_id"].alias("resort_id"),
        F.coalesce(info["check_in"], F.lit("")).alias("check_in"),
        F.coalesce(info["check_out"], F.lit("")).alias("check_out"),
        F.coalesce(info["fetch_timestamp"], F.lit("")).alias("fetch_timestamp"),
    ]


def _run_time_text(run_ts) -> Column:
    if isinstance(run_ts, Column):
        return F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss")
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))


def stay_bottleneck(days: Column) -> Column:
    """Smallest over days of the largest count among a day's entries.

    A day's maximum is floored at 0 and a day without entries counts 0; no
    days at all gives 0. Consumer type is not a key.
    """
    day_max = F.transform(_present(days), lambda d: F.greatest(
        F.lit(0).cast("bigint"),
        F.coalesce(F.array_max(F.transform(_present(d["inventoryOfferings"]),
                                           lambda e: _integer(e["availableCount"]))),
                   F.lit(0).cast("bigint")),
    ))
    return F.coalesce(F.array_min(day_max), F.lit(0).cast("bigint"))


def offer_rows(parsed: DataFrame, run_ts) -> DataFrame:
    """One row per accommodation class of the usable documents.

    Besides the offer columns it keeps `file_name` and the resort, offering
    and class positions, which fix the first-seen order of unit types, and
    `as_requested`: whether the offer is for the product that was asked for.
    """
    resorts = parsed.select(
        "file_name", *_request_fields(), F.col("doc.request_info.product_id").alias("requested_product"),
        F.posexplode_outer(_usable_resorts()).alias("r_pos", "resort"),
    ).filter(F.col("resort").isNotNull())
    offerings = resorts.select(
        "*", F.posexplode(_present(F.col("resort.resortOfferings"))).alias("o_pos", "offering")
    )
    classes = offerings.select(
        "*", F.posexplode(_present(F.col("offering.accomdationClasses"))).alias("c_pos", "cls")
    )
    before = _integer(F.col("cls.totalPointsBeforeDiscount"))
    after = _integer(F.col("cls.totalPointsAfterDiscount"))
    return classes.select(
        "file_name", "r_pos", "o_pos", "c_pos",
        "resort_id",
        "check_in",
        "check_out",
        F.coalesce(F.col("resort.name"), F.lit(UNKNOWN_RESORT)).alias("resort_name"),
        F.coalesce(F.col("offering.offeringName"), F.lit("")).alias("offering_name"),
        F.coalesce(F.col("cls.unitType"), F.lit("")).alias("unit_type"),
        F.coalesce(F.col("cls.unitName"), F.lit("")).alias("unit_name"),
        F.coalesce(F.col("resort.productId"), F.lit("")).alias("product_id"),
        F.coalesce(F.col("resort.productId") == F.col("requested_product"), F.lit(False)).alias("as_requested"),
        before.alias("original_points"),
        after.alias("current_points"),
        stay_bottleneck(F.col("cls.calendarDays")).alias("available_count"),
        (before - after).alias("savings"),
        discount_percentage(before, after).alias("discount_percentage"),
        _run_time_text(run_ts).alias("extraction_date"),
        "fetch_timestamp",
    )


def offer_details(parsed: DataFrame, run_ts) -> DataFrame:
    """Offer table: one row per unit class of each usable document."""
    return offer_rows(parsed, run_ts).select(*OFFER_COLUMNS)


def daily_breakdown(parsed: DataFrame) -> DataFrame:
    """One row per inventory entry per day; an empty list at any level gives no row."""
    resorts = parsed.select(
        *_request_fields(), F.explode_outer(_usable_resorts()).alias("resort")
    ).filter(F.col("resort").isNotNull())
    classes = resorts.select(
        "*",
        F.explode(F.flatten(F.transform(_present(F.col("resort.resortOfferings")),
                                        lambda o: _present(o["accomdationClasses"])))).alias("cls"),
    )
    days = classes.select("*", F.explode(_present(F.col("cls.calendarDays"))).alias("day"))
    entries = days.select("*", F.explode(_present(F.col("day.inventoryOfferings"))).alias("entry"))
    return entries.select(
        "resort_id",
        "check_in",
        "check_out",
        F.coalesce(F.col("resort.name"), F.lit(UNKNOWN_RESORT)).alias("resort_name"),
        F.coalesce(F.col("day.date"), F.lit("")).alias("date"),
        F.coalesce(F.col("cls.unitName"), F.lit("")).alias("unit_name"),
        F.coalesce(F.col("entry.consumerType"), F.lit("")).alias("consumer_type"),
        _integer(F.col("entry.availableCount")).alias("available_count"),
    )


STAY_KEYS = ("resort_id", "resort_name", "check_in", "check_out")


def offer_summary(offers: DataFrame) -> DataFrame:
    """Per requested resort, returned name and stay: units, unit types, points and options.

    Two aggregation levels, no join: first per (stay, unit type), which also
    finds each type's first position (by file name, then resort, offering and
    class position); then per stay, where the unit-type list is built from one
    short row per distinct type rather than from every offer row.
    Refetched documents are not removed and add twice.
    """
    per_type = offers.groupBy(*STAY_KEYS, "unit_type").agg(
        F.min(F.struct("file_name", "r_pos", "o_pos", "c_pos")).alias("first"),
        F.sum("available_count").alias("units"),
        F.min("current_points").alias("low"),
        F.max("current_points").alias("high"),
        F.count(F.lit(1)).alias("options"),
    )
    return per_type.groupBy(*STAY_KEYS).agg(
        F.sum("units").cast("bigint").alias("total_available_units"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("first", "unit_type"))), lambda x: x["unit_type"]),
            ", ",
        ).alias("unit_types_available"),
        F.min("low").alias("min_points_required"),
        F.max("high").alias("max_points_required"),
        F.sum("options").cast("bigint").alias("accommodation_options"),
    )


OFFER_KEYS = ("product_id", "offering_name", "unit_type", "unit_name")


def current_offers(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """What the last answer for each stay offers, and how points and units changed since the answer before it.

    An answer is a usable document or one without offers; failed fetches change
    nothing. `offers` is the output of `offer_rows`. Only the two newest answers
    of a stay count, by fetch time as text and then file name.
    """
    stay = ["resort_id", "check_in", "check_out"]
    answers = parsed.filter(F.col("verdict").isin(USABLE, NO_OFFERS)).select("file_name", *_request_fields())
    newest = Window.partitionBy(*stay).orderBy(F.desc("fetch_timestamp"), F.desc("file_name"))
    whole = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    answers = answers.select(
        "file_name", F.row_number().over(newest).alias("place"), F.first("fetch_timestamp").over(whole).alias("fetched_now"),
        F.nth_value("fetch_timestamp", 2).over(whole).alias("fetched_before")).filter("place <= 2")
    now, before = F.col("place") == 1, F.col("place") == 2
    return offers.join(answers, "file_name").groupBy(*stay, *OFFER_KEYS, "fetched_now", "fetched_before").agg(
        F.min(F.when(now, F.col("current_points"))).alias("points_now"),
        F.max(F.when(now, F.col("available_count"))).alias("units_now"),
        F.min(F.when(before, F.col("current_points"))).alias("points_before"),
        F.max(F.when(before, F.col("available_count"))).alias("units_before"),
    ).select(*stay, *OFFER_KEYS, "points_now", "units_now", "points_before", "units_before", "fetched_now", "fetched_before")


def top_stays(summary: DataFrame, k: int = 5) -> DataFrame:
    """The `k` stays with the most available units; ties to the smaller stay key."""
    return (
        summary.orderBy(F.desc("total_available_units"), *[F.asc_nulls_last(c) for c in STAY_KEYS])
        .limit(k)
        .select(*STAY_KEYS, "total_available_units", "accommodation_options")
    )


def extraction_summary(parsed: DataFrame) -> DataFrame:
    """Documents read, documents with at least one offer row, and offer rows.

    Offer rows are counted per document from the class arrays, without
    exploding them.
    """
    classes = F.aggregate(
        F.transform(_present(F.col("doc.api_response.resorts")), lambda r: F.size(_classes_of(r))),
        F.lit(0).cast("bigint"),
        lambda acc, n: acc + n,
    )
    n_offers = F.when(F.col("verdict") == USABLE, classes).otherwise(F.lit(0).cast("bigint"))
    per_doc = parsed.select(n_offers.alias("n"))
    return per_doc.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.count_if(F.col("n") > 0).alias("files_with_data"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_offers"),
    )


def archive_name(info: Column) -> Column:
    """resort_{id}_{slug}_{check_in}_to_{check_out}_{yyyyMMdd_HHmmss}.json from request_info."""
    stamp = F.date_format(info["fetch_timestamp"].try_cast("timestamp_ntz"), "yyyyMMdd_HHmmss")
    return F.concat(
        F.lit("resort_"), info["resort_id"].cast("string"), F.lit("_"),
        archive_slug(info["resort_name"]), F.lit("_"),
        info["check_in"], F.lit("_to_"), info["check_out"], F.lit("_"),
        stamp, F.lit(".json"),
    )


def reply_archive_lines(parsed: DataFrame) -> DataFrame:
    """Each document that is a JSON object as a one-line envelope with its archive name.

    `record` is the whole document as written, nulls and unknown fields
    included, re-serialised compactly so that it fits on one line. A field of
    another type than expected leaves the columns made from it null.
    """
    return parsed.filter("parses").select(
        "file_name",
        archive_name(F.col("info")).alias("archive_name"),
        "info.resort_id",
        "info.check_in",
        "info.check_out",
        "info.fetch_timestamp",
        F.coalesce("responded", F.lit(False)).alias("success"),
        F.get_json_object("body", "$").alias("record"),
    )


def union_extracts(*frames: DataFrame) -> DataFrame:
    """UNION ALL of extract batches by column name; repeated rows stay."""
    if not frames:
        raise ValueError("union_extracts needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed documents with their path, for the quarantine sink."""
    return parsed.filter(F.col("verdict") == MALFORMED).select("file_name", "body")
