"""Reference data products: country list with region and currency, the website
product catalog, and flattened hashtags of nested post documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_reference(countries: DataFrame, currency_pairs: DataFrame, nation: DataFrame,
                      region: DataFrame) -> DataFrame:
    """Countries with optional nation key, region and currency: the country list is
    left-joined to nations on the upper-cased name, then to regions, then to the
    distinct country-currency pairs."""
    n = nation.select(F.col("n_nationkey").alias("nation_key"), "n_name", "n_regionkey")
    r = region.select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region_name"))
    cur = currency_pairs.select("iso_country_name", "currency_char_code").distinct()
    j = (countries.join(n, F.upper(countries["iso_country_name"]) == n["n_name"], "left")
         .join(r, "n_regionkey", "left")
         .join(cur, "iso_country_name", "left"))
    return j.select("iso_country_name", F.col("nation_key").cast("int"), "region_name", "currency_char_code")


PROMO_FALLBACK = "Consider: Head Wrist Promo Bundle"


def product_catalog(products: DataFrame, sizes: DataFrame, upsells: DataFrame) -> DataFrame:
    """Each product with the size list (sizes ordered by numeric value, ``' | '``),
    image file and upsell text with a fallback.

    Every product offers every size, so the size list is one value: it is
    aggregated once (a set of distinct sizes, combined map-side) and attached to
    each product as a literal, instead of materializing product x size pairs and
    regrouping them."""
    size_list = (sizes.select(F.col("sizes_available").alias("_s"))
                 .agg(F.array_join(F.transform(
                     F.sort_array(F.collect_set(F.struct(F.col("_s").try_cast("double").alias("_v"), F.col("_s")))),
                     lambda x: x["_s"]), " | ").alias("size_list"))
                 .first()[0])
    up = upsells.select("color_or_style", F.concat(F.lit("Consider: "), F.col("headband_description"), F.lit(" & "),
                                                   F.col("wristband_description")).alias("_u"))
    return (products.join(up, "color_or_style", "left")
            .select("color_or_style", "price", "file_name", F.lit(size_list).cast("string").alias("size_list"),
                    F.coalesce(F.col("_u"), F.lit(PROMO_FALLBACK)).alias("upsell_product_desc")))


POST_SCHEMA = ("struct<id:bigint,created_at:string,user:struct<id:bigint>,"
               "entities:struct<hashtags:array<struct<text:string>>>>")


def hashtags_flat(posts: DataFrame, doc_col: str = "post") -> DataFrame:
    """One row per (user, post, hashtag) of nested JSON post documents; posts with no
    hashtags give no row."""
    p = posts.select(F.from_json(F.col(doc_col), POST_SCHEMA).alias("_p"))
    return p.select(F.col("_p.user.id").alias("user_id"), F.col("_p.id").alias("post_id"),
                    F.col("_p.created_at").alias("created_at"),
                    F.explode("_p.entities.hashtags").alias("_h")).select(
        "user_id", "post_id", "created_at", F.col("_h.text").alias("hashtag"))
