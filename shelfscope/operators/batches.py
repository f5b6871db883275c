"""Incoming stock batch forms: cleaning typed fields, validation and customs code rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import BATCH_STATUSES, GTD_PATTERN
from shelfscope.functions.numeric import is_true
from shelfscope.functions.timecols import from_micros
from shelfscope.sources.tables import Tables

DIGITS = r"^[0-9]+$"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,3})?$"
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_blank(col: Column) -> Column:
    """Trim surrounding white space; empty text becomes NULL."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def parse_id(text: Column) -> Column:
    """ASCII digits only, as a bigint; NULL otherwise or when out of range."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def parse_decimal(text: Column, pattern: str, dtype: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd``; anything else is NULL.

    Text is read as UTC wall time (an explicit offset is appended), so no session zone
    can move it, not even across a daylight-saving gap.
    """

    def at_utc(pattern: str) -> Column:
        parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
        return from_micros(F.unix_micros(parsed))

    return (
        F.when(text.rlike(SECOND_TEXT), at_utc("yyyy-MM-dd HH:mm:ss"))
        .when(text.rlike(MINUTE_TEXT), at_utc("yyyy-MM-dd HH:mm"))
        .when(text.rlike(DATE_TEXT), at_utc("yyyy-MM-dd"))
    )


def distinct_batches(raw: DataFrame) -> DataFrame:
    """One row per batch_id; rows repeating a batch_id are identical copies."""
    return raw.dropDuplicates(["batch_id"])


def _texts(raw: DataFrame) -> dict[str, Column]:
    return {c: strip_blank(F.col(c)) for c in raw.columns if c != "batch_id"}


def _typed(texts: dict[str, Column]) -> list[Column]:
    return [
        parse_id(texts["product"]).alias("product_id"),
        parse_id(texts["organization"]).alias("organization_id"),
        parse_id(texts["storage"]).alias("storage_id"),
        parse_decimal(texts["amount"], AMOUNT_TEXT, "decimal(14,3)").alias("amount"),
        parse_decimal(texts["estimate_price"], PRICE_TEXT, "decimal(17,2)").alias("estimate_price"),
        parse_time(texts["product_created_at"]).alias("created_at"),
        parse_time(texts["product_expired_at"]).alias("expired_at"),
        texts["gtd_code"].alias("gtd_code"),
        texts["status"].alias("status"),
    ]


def clean_batches(raw: DataFrame) -> DataFrame:
    """Typed batch rows from all-text forms."""
    r = distinct_batches(raw)
    return r.select("batch_id", *_typed(_texts(r)))


def assess_batches(
    t: Tables, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN, raw: DataFrame | None = None
) -> DataFrame:
    """Typed batches with ``form_errors`` in a fixed order and ``customs_error``, in one pass over the forms."""
    r = distinct_batches(raw if raw is not None else t.raw_batches)
    texts = _texts(r)
    x = r.select("batch_id", *_typed(texts), *[c.isNotNull().alias(f"has_{name}") for name, c in texts.items()])
    products = t.products.select("product_id", "gtd_required", F.lit(True).alias("_p_ok"))
    o = t.organizations
    partners = o.filter(o.kind.isin("PROVIDER", "CLIENT") & (o.status == "ACTIVE")).select(
        "organization_id", F.lit(True).alias("_o_ok")
    )
    storages = o.filter(o.kind == "STORE").select(F.col("organization_id").alias("storage_id"), F.lit(True).alias("_s_ok"))
    x = x.join(products, "product_id", "left").join(partners, "organization_id", "left").join(storages, "storage_id", "left")

    def err(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    def unread(field: str, value: str, name: str) -> Column:
        return err(F.col(f"has_{field}") & F.col(value).isNull(), name)

    coded = F.col("gtd_code").isNotNull() & F.col("gtd_code").rlike(pattern)
    checks = [
        err(~F.col("has_product"), "product_required"),
        unread("product", "_p_ok", "product_invalid"),
        err(~F.col("has_organization"), "organization_required"),
        unread("organization", "_o_ok", "organization_invalid"),
        err(~F.col("has_storage"), "storage_required"),
        unread("storage", "_s_ok", "storage_invalid"),
        err(~F.col("has_status"), "status_required"),
        err(F.col("has_status") & ~F.col("status").isin(*statuses), "status_invalid"),
        err(F.col("gtd_code").isNotNull() & ~coded, "gtd_format"),
        unread("amount", "amount", "amount_invalid"),
        unread("estimate_price", "estimate_price", "price_invalid"),
        unread("product_created_at", "created_at", "created_invalid"),
        unread("product_expired_at", "expired_at", "expired_invalid"),
    ]
    customs = err(is_true(F.col("gtd_required")) & ~coded, "gtd_required").when(
        (F.col("gtd_required") == F.lit(False)) & coded, F.lit("gtd_forbidden")
    )
    return x.select(
        "batch_id", "product_id", "organization_id", "storage_id", "amount", "estimate_price", "created_at", "expired_at",
        "gtd_code", "status", F.array_compact(F.array(*checks)).alias("form_errors"), customs.alias("customs_error"),
        F.col("_p_ok").isNotNull().alias("known_product"),
    )


def validate_batches(
    t: Tables, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN, raw: DataFrame | None = None
) -> DataFrame:
    """Errors of each batch, in a fixed order; an empty array when valid."""
    return assess_batches(t, statuses, pattern, raw).select("batch_id", F.col("form_errors").alias("errors"))


def check_customs_codes(t: Tables, pattern: str = GTD_PATTERN, raw: DataFrame | None = None) -> DataFrame:
    """Imported products need a well-formed customs code; domestic ones must not carry one."""
    x = assess_batches(t, pattern=pattern, raw=raw).filter("known_product")
    return x.select("batch_id", F.col("customs_error").alias("error"))


def batch_intake(t: Tables, statuses=BATCH_STATUSES, pattern: str = GTD_PATTERN, raw: DataFrame | None = None) -> DataFrame:
    """Per batch: all errors (form checks then the customs rule) and whether it is valid."""
    x = assess_batches(t, statuses, pattern, raw)
    errors = F.array_compact(F.concat(F.col("form_errors"), F.array("customs_error")))
    return x.select("batch_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def batches_in_stock(t: Tables) -> DataFrame:
    """Typed batches without any error whose status is IN_STOCK."""
    x = assess_batches(t).filter((F.col("status") == "IN_STOCK") & (F.size("form_errors") == 0) & F.col("customs_error").isNull())
    return x.select("batch_id", "product_id", "storage_id", "amount", "expired_at")


def batch_lookup_lists(t: Tables) -> DataFrame:
    """Form choice lists ordered by title (code point order), ties by id.

    The product list grows with the catalog, so positions come from a distributed row
    number rather than a window over the whole kind.
    """
    from shelfscope.operators.sequence import global_row_number

    o = t.organizations
    rows = (
        t.products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("name").alias("title"))
        .unionByName(
            o.filter(o.kind.isin("PROVIDER", "CLIENT") & (o.status == "ACTIVE")).select(
                F.lit("organization").alias("kind"), F.col("organization_id").alias("id"), "title"
            )
        )
        .unionByName(
            o.filter(o.kind == "STORE").select(F.lit("storage").alias("kind"), F.col("organization_id").alias("id"), "title")
        )
    )
    # Titles compare as UTF-8 bytes, which is code point order.
    return global_row_number(rows, ["kind"], ["title", "id"], "list_position").select("kind", "id", "title", "list_position")
