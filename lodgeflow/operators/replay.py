"""Answering planned offer lookups from recorded exchanges with the offer service.

A recording holds the request as it was sent and whatever came back. Requests
are compared by content, so field order and spacing don't matter. A lookup that
was sent several times keeps its last good answer, even if a later attempt failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.offers import archive_name, has_value, is_object, json_objects
from lodgeflow.operators.planning import FAILED, SUCCESS

LOOKUP = ("product_id", "check_in", "check_out")
_SENT_AS = {"product_id": "productId", "check_in": "checkInDate", "check_out": "checkOutDate"}
#: Why a lookup has no answer, from its last attempt.
NO_ANSWER, REFUSED, MALFORMED, EMPTY, NOT_RECORDED = "no_answer", "refused", "malformed", "empty", "not_recorded"
_OK = 200


def _attempts(exchanges: DataFrame) -> DataFrame:
    """Lookup, number, time and fault of every recorded request that names a product and dates; no fault is null."""
    parsed = exchanges.select("request_no", "sent_at", "status_code", json_objects(F.col("request_body")).alias("_request"),
                              json_objects(F.when(F.col("status_code") == _OK, F.col("reply_body"))).alias("_reply"))
    request = F.when(is_object("_request"), F.get("_request", F.lit(0)))
    fault = (F.when(F.col("status_code").isNull(), NO_ANSWER).when(F.col("status_code") != _OK, REFUSED)
             .when(~is_object("_reply"), MALFORMED).when(~has_value(F.get("_reply", F.lit(0))), EMPTY))
    return parsed.select("request_no", "sent_at", fault.alias("fault"), *[
        F.when(F.schema_of_variant(request[sent]) == "STRING", F.try_variant_get(request[sent], "$", "string")).alias(name)
        for name, sent in _SENT_AS.items()])


def replay_lookups(plan: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Each distinct planned lookup with its last good recorded answer, or the reason why there is none.

    `plan` is the output of `request_plan`. Which attempt answers a lookup is
    decided on numbers and times alone; answers themselves are only moved once,
    for the attempts that were chosen.
    """
    when = F.struct("sent_at", "request_no")
    resolved = _attempts(exchanges).groupBy(*LOOKUP).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("fault").isNull(), when)).alias("_good"),
        F.max(F.struct("sent_at", "request_no", "fault")).alias("_last"),
    )
    lookups = plan.select(F.col("ResortId").alias("resort_id"), F.col("Resort").alias("resort_name"), *LOOKUP).distinct()
    answers = exchanges.select("request_no", "reply_body")
    good = F.col("request_no").isNotNull()
    return (
        lookups.join(resolved, list(LOOKUP), "left")
        .withColumn("request_no", F.col("_good.request_no"))
        .join(answers, "request_no", "left")
        .select(
            "resort_id", "resort_name", *LOOKUP, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.when(good, SUCCESS).otherwise(FAILED).alias("status"),
            F.when(~good, F.coalesce("_last.fault", F.lit(NOT_RECORDED))).alias("reason"),
            "request_no", F.col("_good.sent_at").alias("fetch_timestamp"), "reply_body")
    )


def _iso(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def archive_documents(lookups: DataFrame, run_ts) -> DataFrame:
    """One reply document (`file_name`, `body`) for every row of `replay_lookups`, in the form of the reply archive.

    A failed lookup has a null response and the time of the run. Names that
    differ only in punctuation give the same archive name, so the folder in
    front of it comes from the resort's name as written.
    """
    run_time = F.lit(str(run_ts)).cast("timestamp_ntz")
    info = F.struct("resort_id", "resort_name", *LOOKUP, _iso(F.coalesce("fetch_timestamp", run_time)).alias("fetch_timestamp"),
                    (F.col("status") == SUCCESS).alias("success"))
    body = F.concat(F.lit('{"request_info": '), F.to_json("info", {"ignoreNullFields": "false"}),
                    F.lit(', "api_response": '), F.coalesce("reply_body", F.lit("null")), F.lit("}"))
    folder = F.format_string("replay-%08x/", F.crc32(F.coalesce("resort_name", F.lit(""))))
    name = archive_name(F.col("info").withField("resort_name", F.coalesce("resort_name", F.lit(""))))
    return lookups.withColumn("info", info).select(F.concat(folder, name).alias("file_name"), body.alias("body"))
