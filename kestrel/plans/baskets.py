"""Shopping baskets: frequent product sets and association rules.

Itemsets come from Spark ML's parallel FP-growth: each task builds conditional
transaction groups for the items it owns, so no single task sees all baskets.
Baskets are cleaned first: one row per ``basket_id`` (a resent basket repeats
its row), product names trimmed and lower-cased, a product counted once per
basket. Baskets whose list is NULL are left out; empty baskets still count in
the number of baskets ``N``.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.5


def clean_baskets(baskets: DataFrame) -> DataFrame:
    """``basket_id, items``: one row per basket with normalised distinct names."""
    names = F.transform(F.col("products"), lambda p: F.lower(F.trim(p)))
    items = F.array_distinct(F.filter(names, lambda p: p.isNotNull()))
    return (
        baskets.where(F.col("products").isNotNull())
        .dropDuplicates(["basket_id"])
        .select("basket_id", items.alias("items"))
    )


def fit_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> tuple[FPGrowthModel, int]:
    """FP-growth over cleaned baskets; returns the model and ``N``."""
    clean = clean_baskets(baskets).persist()
    n = clean.count()
    model = FPGrowth(
        itemsCol="items", minSupport=min_support, minConfidence=min_confidence
    ).fit(clean)
    return model, n


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sets bought together in at least 2% of baskets, with their counts."""
    model, n = fit_itemsets(read_table(spark, tables_dir, "baskets"))
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("n_items"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def _rule_table(model: FPGrowthModel) -> DataFrame:
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.get(F.col("consequent"), 0).alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules 'these products imply that product' with confidence at least 0.5."""
    model, _ = fit_itemsets(read_table(spark, tables_dir, "baskets"))
    return _rule_table(model)


def apply_rules(baskets: DataFrame, rules: DataFrame, item_counts: DataFrame) -> DataFrame:
    """``basket_id, product, confidence``: what the rules add to each basket (``basket_id, items``).

    A rule (``antecedent, consequent, confidence``) applies to a basket that holds its
    whole antecedent but not its consequent; the most confident rule for a product counts.
    Each rule is filed under the antecedent's rarest product (by ``item_counts``: ``item,
    n``), so a basket meets only rules of which it holds that product, and common
    products bring few rules along.
    """
    products = rules.select("antecedent", F.explode("antecedent").alias("item")).distinct()
    rarest = products.join(item_counts, "item").groupBy("antecedent").agg(F.min(F.struct("n", "item")).alias("rarest"))
    filed = rules.join(rarest, "antecedent").select(F.col("rarest.item").alias("item"), "antecedent", "consequent", "confidence")
    keys = filed.select("item").distinct()
    held = baskets.select("basket_id", "items", F.explode("items").alias("item")).join(keys, "item", "left_semi")
    whole = F.size(F.array_except("antecedent", "items")) == 0
    applied = held.join(filed, "item").where(whole & ~F.array_contains("items", F.col("consequent")))
    return applied.groupBy("basket_id", F.col("consequent").alias("product")).agg(F.max("confidence").alias("confidence"))


def basket_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every basket, the products that the association rules imply and that it lacks."""
    run = new_run_dir(spark, "basket_suggestions")
    baskets = read_table(spark, tables_dir, "baskets")
    model, _ = fit_itemsets(baskets)
    rules = materialize(_rule_table(model), f"{run}/rules")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("item"), F.col("freq").alias("n"))
    return apply_rules(clean_baskets(baskets), rules, materialize(counts, f"{run}/item-counts"))
