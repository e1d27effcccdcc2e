"""Column -> Column helpers shared by the operators.

Every helper is a composition of built-in Spark expressions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.schemas import BED_FLAGS

# Property-type values that mean "no property type"; each becomes the string 'None'.
# Exact matches only: 'Na' and two spaces are real names and stay as they are.
NULL_LIKE_PROPERTY_TYPES = ("N/A", "n/a", "NA", "na", "", " ", "nan", "NaN", "null", "NULL")

# Readable bed descriptions for the alert rows; other values pass through unchanged.
BED_LABELS = {"Bed1": "1 Bedroom", "Bed2": "2 Bedroom", "Bed3": "3 Bedroom", "Bed4": "4 Bedroom"}

# Risk buckets of a bottleneck count, tested in this order.
RISK_CRITICAL, RISK_HIGH, RISK_MEDIUM, RISK_LOW = "Critical", "High Risk", "Medium Risk", "Low Risk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c) -> Column:
    """Round to two decimals by rounding x*100 half-to-even (23/40 -> 0.57)."""
    return F.rint(_col(c).cast("double") * 100.0) / 100.0


def pyround(c, digits: int) -> Column:
    """Round to `digits` decimals from the exact binary value of the double.

    Java's decimal formatter rounds the exact binary expansion half-to-even,
    which is the rule of correctly rounded decimal rounding (0.05 -> 0.1,
    0.15 -> 0.1). Thousands separators are removed before the cast back.
    """
    text = F.format_number(_col(c).cast("double"), digits)
    return F.regexp_replace(text, ",", "").cast("double")


def percent(part, whole, digits: int = 1) -> Column:
    """part / whole * 100 rounded like `pyround`; null when whole is 0 or null."""
    return pyround(F.try_divide(_col(part).cast("double"), _col(whole)) * 100.0, digits)


def normalize_property_type(c) -> Column:
    """Null and the null-like tokens become the string 'None'."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*NULL_LIKE_PROPERTY_TYPES), F.lit("None")).otherwise(c)


def bed_type(prefix: str = "") -> Column:
    """Name of the first true flag among Studio, Bed1..Bed4 (null counts as false)."""
    expr = F.lit(None).cast("string")
    for flag in reversed(BED_FLAGS):
        expr = F.when(F.coalesce(F.col(prefix + flag), F.lit(False)), F.lit(flag)).otherwise(expr)
    return expr


def coerce_bed_flags(df, null_flag: bool = True):
    """Cast whichever bed flags exist to boolean; unreadable or null values become `null_flag`.

    Spark's cast accepts true/false, t/f, yes/no, y/n and 1/0 in any case, so
    flags read from text files keep their meaning.
    """
    out = df
    for flag in BED_FLAGS:
        if flag in df.columns:
            out = out.withColumn(flag, F.coalesce(F.col(flag).try_cast("boolean"), F.lit(null_flag)))
    return out


def bed_label(c) -> Column:
    """Trimmed bed type, BedN -> 'N Bedroom', others unchanged, null -> 'Unknown'."""
    trimmed = F.trim(_col(c))
    mapping = F.create_map(*[F.lit(x) for kv in BED_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, trimmed), trimmed, F.lit("Unknown"))


def overall_status(c) -> Column:
    return F.when(_col(c) > 0, F.lit("Available")).otherwise(F.lit("Not Available"))


def risk_level(c) -> Column:
    """Bucket a bottleneck count: 0 critical, <=1 high, <=3 medium, else low.

    The order matters: a negative count is 'High Risk'.
    """
    c = _col(c)
    return (
        F.when(c == 0, F.lit(RISK_CRITICAL))
        .when(c <= 1, F.lit(RISK_HIGH))
        .when(c <= 3, F.lit(RISK_MEDIUM))
        .otherwise(F.lit(RISK_LOW))
    )


# Date layouts accepted in demand exports, tried in this order.
DEMAND_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
DEMAND_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss",)


def parse_date(c, date_formats=DEMAND_DATE_FORMATS, timestamp_formats=DEMAND_TIMESTAMP_FORMATS) -> Column:
    """First successful strict parse among the layouts; null when none fits."""
    c = _col(c)
    tries = [F.try_to_date(c, f) for f in date_formats]
    tries += [F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in timestamp_formats]
    return F.coalesce(*tries)


def product_id(external_id) -> Column:
    """'PI|R' + integer part of the external id, zero-padded to 12 digits, never cut."""
    whole = _col(external_id).cast("double").cast("long")
    return F.format_string("PI|R%012d", whole)


def archive_slug(name) -> Column:
    """Keep Unicode letters, digits, space, '-' and '_'; right-trim; spaces -> '_'."""
    kept = F.regexp_replace(_col(name), r"[^\p{L}\p{N} _-]", "")
    return F.regexp_replace(F.rtrim(kept), " ", "_")


def discount_percentage(before, after) -> Column:
    """(before - after) / before * 100 to one decimal, 0 unless before > 0."""
    before, after = _col(before), _col(after)
    pct = pyround((before - after).cast("double") / before.cast("double") * 100.0, 1)
    return F.when(before > 0, pct).otherwise(F.lit(0.0))


INTEGER_TEXT = r"^-?[0-9]+$"


def integer_text(c) -> Column:
    """The integer written in a JSON string; null when missing or not an integer."""
    return _col(c).try_cast("bigint")
