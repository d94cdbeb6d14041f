"""What segments buy, what is bought together, and how well segments are told apart."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import normalise_python, service_mode_key
from ticketlens.operators import kmeans as km
from ticketlens.operators.features import HEADER_KEY, pivot_items, pivot_unrepeated
from ticketlens.operators.profiles import shares
from ticketlens.operators.segmentation import Segmentation, quoted, segment
from ticketlens.operators.vocabulary import distinct_vocabulary_list, item_vocabulary_list
from ticketlens.plans.prepare import Prepared, prepare
from ticketlens.plans.segment_jobs import LABEL, Segments, given_start_fits
from ticketlens.session import persist
from ticketlens.sources.shared import transactions_view

CHOSEN_ITEMS = ("burger", "fries", "salad", "shake", "hour")


def menu_prices(menu: DataFrame) -> DataFrame:
    """Category and price per normalised name; of several menu rows for a name, the first stored name counts."""
    first: dict = {}
    rows = menu.where(F.col("item_name").isNotNull()).select("item_name", "category", "price").collect()
    for row in sorted(rows, key=lambda r: r["item_name"]):  # as long as the item vocabulary
        first.setdefault(normalise_python(row["item_name"]), (row["category"], row["price"]))
    return menu.sparkSession.createDataFrame([(name, *rest) for name, rest in first.items()],
                                             "item_name string, category string, price double")


def sales_by_segment(lines: DataFrame, labels: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per cluster and category. ``labels`` has one ``cluster`` per ticket header."""
    units = (lines.select(*HEADER_KEY, "item_name", "item_count").join(labels, HEADER_KEY)
             .groupBy("cluster", "item_name").agg(F.sum("item_count").alias("units")))
    sales = (units.join(menu_prices(menu), "item_name").groupBy("cluster", "category")
             .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("revenue")))
    tickets = labels.groupBy("cluster").agg(F.countDistinct("ticket_id").alias("tickets"))
    total = F.sum("revenue").over(Window.partitionBy("cluster"))
    return sales.join(tickets, "cluster").select(
        "cluster", "category", "units", "revenue",
        F.when(total != 0, F.col("revenue") / total).alias("revenue_share"), "tickets",
        (F.col("revenue") / F.col("tickets")).alias("revenue_per_ticket"))


def segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each fixed-start k = 3 segment spends in every menu category, at list prices."""
    p = prepare(spark, folder)
    labels = Segments(p).rows.select(*HEADER_KEY, F.col(LABEL).alias("cluster"))
    return sales_by_segment(p.clean, labels, p.menu)


def segment_share_by_service_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each fixed-start k = 3 segment among drive-through and among counter tickets."""
    p = prepare(spark, folder)
    modes = (p.waits.select("ticket_id", service_mode_key("service_mode").alias("service_mode"))
             .dropDuplicates(["ticket_id"]).where(F.col("service_mode").isin("drive_thru", "counter")))
    return shares(Segments(p).rows.select("ticket_id", LABEL).join(modes, "ticket_id"), "service_mode", LABEL, "cluster")


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from a set of items to one more item. ``baskets`` has ``items``, an array without repeats."""
    total = baskets.count()
    # Slightly lower, so that rounding cannot lose a rule exactly at the bound; the filter below is exact.
    growth = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence)
    rules = growth.fit(baskets).associationRules
    tickets = F.round(F.col("support") * total).cast("bigint")
    return (rules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                         tickets.alias("tickets"), (tickets / F.lit(float(total))).alias("support"), "confidence", "lift")
            .where(F.col("support") >= min_support))


def item_association_rules(spark: SparkSession, folder: str, min_support: float = 0.01,
                           min_confidence: float = 0.5) -> DataFrame:
    """Which menu items are ordered together on a ticket."""
    p = prepare(spark, folder)
    items = item_vocabulary_list(p.menu)
    names = F.array(*[F.lit(name) for name in items]).cast("array<string>")
    held = F.array_compact(F.transform(names, lambda name, i: F.when(F.get("counts", i) > 0, name)))
    baskets = persist(pivot_items(p.checked.clean, items).select(held.alias("items")))
    return association_rules(baskets, min_support, min_confidence)


def segment_silhouette(spark: SparkSession, folder: str, ks=range(2, 10)) -> DataFrame:
    """Mean silhouette per segment and overall for several numbers of segments."""
    p = prepare(spark, folder)
    sums = km.silhouette_sums(p.vectors, given_start_fits(p, ks), p.space.width, p.layout).withColumnRenamed("fit", "k")
    same_k = Window.partitionBy("k")
    return sums.select("k", "cluster", "tickets", (F.col("total") / F.col("tickets")).alias("silhouette"),
                       (F.sum("total").over(same_k) / F.sum("tickets").over(same_k)).alias("overall"))


def chosen_segments(p: Prepared, features: list[str], k: int, rules: dict[str, str],
                    csv_path: str | None = None, csv_columns: list[str] | None = None) -> Segmentation:
    """Segments found on the named features only, with their model, labelled rows and profile.

    ``features`` may name items, ``hour`` and store flags. The profile is
    also written to the new folder ``csv_path`` if one is given, with
    ``csv_columns`` (the features, if left out) in their order.
    """
    known = {name: F.element_at("counts", i + 1) for i, name in enumerate(p.space.items)}
    known |= {name: F.element_at("store_flags", j + 1) for j, name in enumerate(p.space.flag_names)}
    known["hour"] = F.col("hour")
    unknown = [name for name in features if name not in known]
    if unknown:
        raise ValueError(f"unknown features {unknown}; choose from {p.space.feature_names}")
    found = segment(p.features.select(*HEADER_KEY, *[known[name].alias(name) for name in features]), features, k, rules)
    if csv_path:
        columns = ["cluster", *(csv_columns or features)]
        found.profile.select(*[F.col(quoted(c)) for c in columns]).write.csv(csv_path, header=True)
    return found


def segment_chosen_features(spark: SparkSession, folder: str, features: list[str] | None = None, k: int = 3,
                            rules: dict[str, str] | None = None) -> DataFrame:
    """Profile of segments on chosen features: by default four items, the hour and all stores."""
    p = prepare(spark, folder)
    features = features or [*CHOSEN_ITEMS, *p.space.flag_names]
    rules = rules or {name: "sum" if name in p.space.flag_names else "mean" for name in features}
    found = chosen_segments(p, features, k, rules)
    values = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), F.lit(rules[name]).alias("rule"),
                       F.col(quoted(name)).cast("double").alias("value")) for i, name in enumerate(features)]
    return found.profile.select("cluster", F.inline(F.array(*values)), F.col("rows").alias("tickets"),
                                F.lit(found.fit.inertia).alias("inertia"))


def strict_item_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Item counts per order of the shared order tables; fails if an order has an item twice."""
    rows = persist(transactions_view(spark, folder).select("ticket_id", "item_name", "item_count"))
    return pivot_unrepeated(rows, distinct_vocabulary_list(rows, "item_name"))
