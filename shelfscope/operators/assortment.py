"""The assortment the network must keep available, active stores and unit thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numeric import is_true, not_true
from shelfscope.sources.tables import Tables


def active_stores(t: Tables) -> DataFrame:
    """Organizations of kind STORE whose status is exactly ACTIVE."""
    o = t.organizations
    return o.filter((o.kind == "STORE") & (o.status == "ACTIVE")).select(
        o.organization_id.alias("store_id")
    )


def store_count(t: Tables) -> DataFrame:
    """One-row frame ``n_stores``: the number of active stores, N in every share formula."""
    return active_stores(t).agg(F.count(F.lit(1)).alias("n_stores"))


def with_store_count(df: DataFrame, t: Tables) -> DataFrame:
    """Attach N to every row; the one-row side is broadcast, so nothing else moves."""
    return df.crossJoin(F.broadcast(store_count(t)))


def live_products(t: Tables) -> DataFrame:
    """Products that are neither deleted (NULL is not deleted) nor internal."""
    p = t.products
    return p.filter(not_true(p.deleted) & p.internal_type_id.isNull())


def listing_dim(t: Tables) -> DataFrame:
    """Every listing with what the availability jobs ask of it, from one join.

    Columns: item_id, product_id, store_id, provider_id, name, known (product exists),
    live (not deleted, not internal), in_active_store, offered (active, not in sell-out),
    threshold. Assortment, thresholds and the log's series mapping all derive from this
    frame, so the listing-product-store join is planned once and its exchanges reused.
    """

    def build() -> DataFrame:
        si = t.store_items
        p = t.products.select(
            "product_id", "name", (not_true(F.col("deleted")) & F.col("internal_type_id").isNull()).alias("live"),
            F.lit(True).alias("known"),
        )
        stores = active_stores(t).withColumn("in_active_store", F.lit(True))
        x = si.join(p, "product_id", "left").join(stores, "store_id", "left")
        return x.select(
            "item_id",
            "product_id",
            "store_id",
            "provider_id",
            "name",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            F.coalesce(F.col("live"), F.lit(False)).alias("live"),
            F.coalesce(F.col("in_active_store"), F.lit(False)).alias("in_active_store"),
            (is_true(F.col("is_active")) & not_true(F.col("in_sellout"))).alias("offered"),
            unit_threshold(F.col("dimension_type"), F.col("unit_id"), F.col("weight")).alias("threshold"),
        )

    return t.memo("listing_dim", build)


def hub_dim(t: Tables) -> DataFrame:
    """Every hub row with its product's existence, activity flags and threshold."""

    def build() -> DataFrame:
        hp = t.hub_products
        known = t.products.select("product_id", F.lit(True).alias("known"))
        x = hp.join(known, "product_id", "left")
        return x.select(
            "hub_product_id",
            "product_id",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            is_true(F.col("is_active")).alias("active"),
            is_true(F.col("is_actual")).alias("actual"),
            unit_threshold(F.col("dimension_type"), F.col("unit_id"), F.col("weight")).alias("threshold"),
        )

    return t.memo("hub_dim", build)


def active_assortment(t: Tables) -> DataFrame:
    """Distinct (product_id, name, store_id) pairs the network is expected to keep available.

    A pair needs a live product, an active listing not in sell-out in an active store, and
    an active hub supply of the product.
    """

    def build() -> DataFrame:
        listings = listing_dim(t).filter("live AND offered AND in_active_store")
        supplied = hub_dim(t).filter("active").select("product_id")
        return (
            listings.join(supplied, "product_id", "left_semi")
            .select("product_id", "name", "store_id")
            .distinct()
        )

    return t.memo("active_assortment", build)


def unit_threshold(dimension_type: Column, unit_id: Column, weight: Column) -> Column:
    """Smallest sellable quantity of one listing or hub row.

    Counted goods (dimension 2 or 3) need 1. Weighed goods (dimension 1) need their
    package weight, converted from grams when the unit is 2. Anything unknown needs 1.
    """
    weighed = dimension_type == 1
    return (
        F.when(dimension_type.isin(2, 3), F.lit(1.0))
        .when(weighed & (unit_id == 2) & weight.isNotNull(), weight / F.lit(1000.0))
        .when(weighed & (unit_id == 1) & weight.isNotNull(), weight)
        .otherwise(F.lit(1.0))
    )


def store_unit_threshold(t: Tables) -> DataFrame:
    """Largest listing threshold of each (product, active store) pair with any listing."""
    return t.memo(
        "store_unit_threshold",
        lambda: listing_dim(t)
        .filter("known AND in_active_store")
        .groupBy("product_id", "store_id")
        .agg(F.max("threshold").alias("threshold")),
    )


def hub_unit_threshold(t: Tables) -> DataFrame:
    """Largest threshold over each product's current (``is_actual``) hub rows."""
    return t.memo(
        "hub_unit_threshold",
        lambda: hub_dim(t).filter("known AND actual").groupBy("product_id").agg(F.max("threshold").alias("threshold")),
    )


def assortment_coverage(t: Tables) -> DataFrame:
    """Per active store: distinct listed products, active listings and assortment pairs."""
    si = t.store_items
    listed = si.groupBy("store_id").agg(
        F.countDistinct("product_id").alias("listed_products"),
        F.count_if(is_true(si.is_active)).alias("active_listings"),
    )
    pairs = active_assortment(t).groupBy("store_id").agg(F.count(F.lit(1)).alias("assortment_products"))
    return (
        active_stores(t)
        .join(listed, "store_id", "left")
        .join(pairs, "store_id", "left")
        .select(
            "store_id",
            F.coalesce("listed_products", F.lit(0)).cast("long").alias("listed_products"),
            F.coalesce("active_listings", F.lit(0)).cast("long").alias("active_listings"),
            F.coalesce("assortment_products", F.lit(0)).cast("long").alias("assortment_products"),
        )
    )
