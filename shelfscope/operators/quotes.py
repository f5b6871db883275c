"""Printable quotes: lines priced at the current offer, VAT extraction, totals, pages, headings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import (
    CURRENCY_SUFFIX,
    FIRST_PAGE_LINES,
    FIRST_PAGE_OFFSET,
    LINES_PER_PAGE,
    PAGE_FOOTER_ROWS,
    PAGE_ROWS,
    PAGE_TOP_MARGIN,
    QUOTE_BASE_URL,
    QUOTE_BUYER,
    QUOTE_HEADING,
    QUOTE_HEADING_DATE,
    QUOTE_LINK_PATH,
    QUOTE_TZ,
)
from shelfscope.functions.numeric import two_decimals_text
from shelfscope.functions.timecols import format_local
from shelfscope.sources.tables import Tables


def included_vat(total: Column, rate: Column) -> Column:
    """VAT inside a VAT-inclusive ``total``: ``bround(total / (100 + rate), 2) * rate``."""
    per_point = F.bround(total / (F.lit(100).cast("decimal(3,0)") + rate), 2)
    return (per_point * rate).cast("decimal(38,4)")


def quote_lines(t: Tables, tz: str = QUOTE_TZ) -> DataFrame:
    """Every order line priced at its product's current package price.

    Lines are numbered per order by item id. The row number is over (order, item), one
    order per window partition; orders have at most a few hundred lines.
    """
    p = t.products.select(
        "product_id", "code", F.col("name").alias("title"), F.col("package_price").alias("_price"),
        F.col("vat").alias("_rate"), "price_valid_until",
    )
    i = t.order_items.select("item_id", "order_id", "product_id", "amount")
    x = i.join(p, "product_id", "left")
    total = (F.col("_price") * F.col("amount")).cast("decimal(32,5)")
    w = Window.partitionBy("order_id").orderBy("item_id")
    return x.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        "item_id",
        "code",
        "title",
        F.col("amount").cast("decimal(14,3)").alias("amount"),
        F.col("_price").cast("decimal(17,2)").alias("price"),
        total.alias("total"),
        included_vat(total, F.col("_rate")).alias("vat"),
        format_local(F.col("price_valid_until"), tz, "dd.MM.yyyy").alias("expiry"),
        F.col("_rate").alias("vat_rate"),
    )


def quote_totals(t: Tables) -> DataFrame:
    """Grand total and VAT per order (0 with no lines), rounded to 3 places, and their text."""
    lines = quote_lines(t)
    sums = lines.groupBy("order_id").agg(F.sum("total").alias("_t"), F.sum("vat").alias("_v"))
    o = t.sales_orders.select("order_id").join(sums, "order_id", "left")
    total = F.bround(F.coalesce(F.col("_t"), F.lit(0)), 3).cast("double")
    vat = F.bround(F.coalesce(F.col("_v"), F.lit(0)), 3).cast("double")
    x = o.select("order_id", total.alias("total"), vat.alias("vat"))
    return x.select(
        "order_id",
        "total",
        "vat",
        F.concat(two_decimals_text(F.col("total")), F.lit(CURRENCY_SUFFIX)).alias("total_text"),
        F.concat(two_decimals_text(F.col("vat")), F.lit(CURRENCY_SUFFIX)).alias("vat_text"),
    )


def quote_headers(t: Tables, base_url: str = QUOTE_BASE_URL, seller: str = "") -> DataFrame:
    o = t.sales_orders
    orgs = t.organizations.select("organization_id", F.col("title").alias("_buyer"))
    x = o.join(orgs, "organization_id", "left")
    link_prefix, link_suffix = QUOTE_LINK_PATH.split("{}")
    return x.select(
        "order_id",
        F.concat(
            F.lit(QUOTE_HEADING), F.col("order_id").cast("string"), F.lit(QUOTE_HEADING_DATE),
            F.date_format(F.col("created_at"), "dd.MM.yyyy HH:mm"),
        ).alias("heading"),
        F.concat(F.lit(QUOTE_BUYER), F.col("_buyer")).alias("buyer"),
        F.lit(seller).alias("seller"),
        F.concat(F.lit(base_url + link_prefix), F.col("order_id").cast("string"), F.lit(link_suffix)).alias("link"),
    )


def sheet_position(line_no: Column) -> tuple[Column, Column]:
    """(page, sheet row) of line ``line_no``: 30 lines on page 1, then 42 per 44-row page."""
    j = line_no - F.lit(FIRST_PAGE_LINES + 1)
    later_page = F.lit(2) + F.floor(j / F.lit(LINES_PER_PAGE)).cast("int")
    page = F.when(line_no <= FIRST_PAGE_LINES, F.lit(1)).otherwise(later_page)
    later_row = F.lit(PAGE_ROWS) * (later_page - 1) + F.lit(PAGE_TOP_MARGIN) + F.pmod(j, F.lit(LINES_PER_PAGE))
    row = F.when(line_no <= FIRST_PAGE_LINES, line_no + F.lit(FIRST_PAGE_OFFSET)).otherwise(later_row)
    return page.cast("int"), row.cast("int")


def page_count(n_lines: Column) -> Column:
    """Pages of a quote with ``n_lines`` lines: the footer follows line n + 1's row."""
    _, row = sheet_position(n_lines + 1)
    return F.ceil((row + F.lit(PAGE_FOOTER_ROWS)) / F.lit(PAGE_ROWS)).cast("int")


def quote_pages(lines: DataFrame) -> DataFrame:
    """Page, sheet row and page count for each quote line."""
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    x = lines.select("order_id", "line_no").join(counts, "order_id")
    page, row = sheet_position(F.col("line_no"))
    return x.select("order_id", "line_no", page.alias("page"), row.alias("sheet_row"), page_count(F.col("_n")).alias("page_count"))


def export_lines(t: Tables, order_ids=None, tz: str = QUOTE_TZ) -> DataFrame:
    """Quote lines of the selected orders with their page layout."""
    lines = quote_lines(t, tz)
    if order_ids is not None:
        lines = lines.filter(F.col("order_id").isin(list(order_ids)))
    pages = quote_pages(lines).select("order_id", "line_no", "page", "sheet_row")
    return lines.join(pages, ["order_id", "line_no"]).select(
        "order_id", "line_no", "code", "title", "amount", "price", "total", "vat", "expiry", "page", "sheet_row"
    )


def order_value_by_vat_rate(t: Tables) -> DataFrame:
    """Quoted value and VAT per order status and product VAT rate."""
    lines = quote_lines(t).join(t.sales_orders.select("order_id", "status"), "order_id")
    return lines.groupBy("status", "vat_rate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").cast("decimal(38,5)").alias("total"),
        F.sum("vat").cast("decimal(38,6)").alias("vat"),
    )
