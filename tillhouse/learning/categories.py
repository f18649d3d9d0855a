"""Product category suggestions learned from the other labelled products in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_group, top_per_group
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize


def extract_product_features(products: DataFrame) -> DataFrame:
    """Return one row per product and hashed feature (`clue`): name tokens, supplier, price bucket and a constant."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("nombre_producto", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    extra_features = F.expr(
        "array('supplier:' || proveedor, 'price:' || floor(log2(precio_unitario)), '*')"
    )
    features = products.withColumn(
        "clue", F.explode(F.array_union(name_tokens, F.array_compact(extra_features)))
    )
    return features.selectExpr("product_key", "categoria", "xxhash64(clue) AS clue")


def suggest_categories(products: DataFrame) -> DataFrame:
    """Suggest a category for each product based on its most predictive feature.

    This is a decision list: each feature is scored by the odds of its most frequent category
    among labelled products. Counts are leave-one-out, so a product's own label, which may be
    wrong, cannot leak into its suggestion. Removing one label can only promote the second-ranked
    category, so only the top two categories per feature are needed.
    """
    features = materialize(extract_product_features(products))
    labelled = features.filter("categoria != ''").withColumnRenamed(
        "categoria", "suggested"
    )
    counts = labelled.groupBy("clue", "suggested").agg(F.count("*").alias("votes"))
    top_categories = top_per_group(counts, ["clue"], [F.desc("votes"), "suggested"], 2)
    feature_stats = (
        top_categories.groupBy("clue")
        .agg(F.collect_list(F.struct("suggested", "votes")).alias("leaders"))
        .join(counts.groupBy("clue").agg(F.sum("votes").alias("voters")), "clue")
    )
    candidates = (
        lookup_join(features, feature_stats, "clue", "left")
        .select("product_key", "categoria", "voters", F.inline_outer("leaders"))
        .withColumn("voters", F.expr("voters - int((categoria != '') IS TRUE)"))
        .withColumn("votes", F.expr("votes - int(suggested <=> categoria)"))
        .withColumn("suggested", F.expr("if(votes > 0, suggested, NULL)"))
        .selectExpr(
            "product_key",
            "categoria",
            "suggested",
            "votes / (voters - votes + 1) AS odds",
        )
    )
    return first_per_group(
        candidates, ["product_key"], [F.desc("odds"), "suggested"]
    ).drop("odds")


def product_category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product, to impute missing categories and review mismatches."""
    return suggest_categories(open_star(spark, data_dir).products)
