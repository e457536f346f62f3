"""Landed NAV web-service payloads: structural audit, name check and flattening.

A payload body is normally ``{"meta": {...}, "data": [{"date", "nav"}, ...]}``.
Bodies are parsed once into the fields every check needs; the audit, the
name check and the flattening all read that parsed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mfpulse.functions.text import decimal_value, name_tokens, strip_ws

RECORD_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"
RECORD_SCHEMA = ("payload_id bigint, scheme_code bigint, requested_scheme_name string, scheme_name string, "
                 "date date, nav double")


def _whole_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    The JSON functions stop reading where the first value ends.  Wrapped as
    the only item of a list and as the only field of an object, the text
    parses both ways only if nothing follows that value.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & closed, F.lit(False))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with the JSON fields the checks need, plus the first failure.

    ``meta`` and ``data`` are read by type, so a text that merely spells an
    object or a list is neither, and each record is read for itself.
    """
    body = F.col("body")
    staged = payloads.select(
        "payload_id", "requested_code", "requested_name", "fetched_at",
        _whole_object(body).alias("_is_object"),
        F.from_json(body, "meta map<string,string>, data array<string>").alias("_parts"),
        F.get_json_object(body, "$.meta.scheme_code").alias("_code_text"),
        F.get_json_object(body, "$.meta.scheme_name").alias("_name"))
    staged = staged.select(
        "*", F.col("_parts.meta").isNotNull().alias("_meta_object"),
        F.when(F.col("_parts.data").isNotNull(), F.size("_parts.data")).cast("long").alias("records"),
        F.transform("_parts.data", lambda r: F.from_json(r, "map<string,string>")).alias("_records")).drop("_parts")
    recs = F.col("_records")
    has_date = F.exists(recs, lambda r: F.map_contains_key(r, "date"))
    has_nav = F.exists(recs, lambda r: F.map_contains_key(r, "nav"))
    code = F.col("_code_text")
    code_ok = code.isNotNull() & code.rlike(WHOLE_NUMBER) & (code.try_cast("long") == F.col("requested_code"))
    failure = (F.when(~F.col("_is_object"), F.lit("not_object"))
               .when(~F.coalesce(F.col("_meta_object"), F.lit(False)) | F.col("records").isNull(),
                     F.lit("no_meta_or_data"))
               .when(F.col("records") == 0, F.lit("no_records"))
               .when(~F.coalesce(has_date, F.lit(False)) | ~F.coalesce(has_nav, F.lit(False)),
                     F.lit("missing_fields"))
               .when(~code_ok, F.lit("code_mismatch")))
    return staged.withColumn("failure", failure).withColumn(
        "records", F.when(F.col("_is_object"), F.col("records")))


def nav_payload_audit(parsed: DataFrame) -> DataFrame:
    return parsed.select("payload_id", "requested_code", "failure", "records")


def scheme_name_match(parsed: DataFrame) -> DataFrame:
    """Accepted payloads whose held name has a token the returned name lacks."""
    accepted = parsed.filter(F.col("failure").isNull())
    returned = F.coalesce(F.col("_name"), F.lit(""))
    missing = F.array_except(name_tokens(F.col("requested_name")), name_tokens(returned))
    return accepted.select("payload_id", "requested_name", returned.alias("scheme_name"),
                           (F.size(missing) == 0).alias("name_matches"))


def nav_payload_records(parsed: DataFrame, *also: str) -> DataFrame:
    """One row per record of each accepted payload, with further payload columns; unparseable fields become NULL."""
    accepted = parsed.filter(F.col("failure").isNull())
    rows = accepted.select(
        "payload_id", F.col("_code_text").cast("long").alias("scheme_code"),
        F.col("requested_name").alias("requested_scheme_name"),
        F.coalesce(F.col("_name"), F.lit("")).alias("scheme_name"), *also,
        F.explode("_records").alias("_r"))
    date_text = strip_ws(F.col("_r")["date"])
    return rows.select(
        "payload_id", "scheme_code", "requested_scheme_name", "scheme_name",
        F.when(date_text.rlike(RECORD_DATE), F.try_to_date(date_text, "dd-MM-yyyy")).alias("date"),
        decimal_value(F.col("_r")["nav"]).alias("nav"), *also)


def fetched_navs(parsed: DataFrame) -> DataFrame:
    """The NAV of each fund and date by its latest fetch."""
    records = nav_payload_records(parsed, "fetched_at").filter(F.col("date").isNotNull() & (F.col("nav") > 0))
    return records.groupBy(F.col("scheme_code").alias("amfi_code"), "date").agg(
        F.max(F.struct("fetched_at", "payload_id", "nav"))["nav"].alias("fetched_nav"))


def merge_fetched_navs(clean_nav: DataFrame, fetched: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Published NAVs with their gaps filled from the web service, and whether both agree.

    A published value is never replaced.  Values differ when they are further
    apart than ``tolerance`` times the published one.
    """
    published, other = F.col("history_nav"), F.col("fetched_nav")
    status = (F.when(other.isNull(), "history_only").when(published.isNull(), "fetched_only")
              .when(F.abs(published - other) > tolerance * published, "differ").otherwise("agree"))
    return clean_nav.withColumnRenamed("nav", "history_nav").join(fetched, ["amfi_code", "date"], "full").select(
        "amfi_code", "date", F.coalesce(published, other).alias("nav"), "history_nav", "fetched_nav",
        status.alias("status"))


def failed_payloads(parsed: DataFrame) -> DataFrame:
    """Payloads set aside, with their first failure."""
    return parsed.filter(F.col("failure").isNotNull()).select(
        "payload_id", "requested_code", "requested_name", "fetched_at", "failure")
