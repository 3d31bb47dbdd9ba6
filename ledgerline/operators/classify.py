"""Entity classification of a whole catalog of tables from their column and file names.

Input: a names frame (source, column_name) for every table and file, plus the
file-name tokens of landed files. Every name is normalized, then matched against
a fixed signal table by substring (a theta join with the small signal table
broadcast). Scores are summed per (source, entity) with one aggregate and the
best entity per source is taken with a window over at most 17 rows per source.

Scoring: +10 per required signal group met, +2 per supporting signal, -6 per
disqualifying signal. An entity counts only when one of its groups is met (all
of them when it requires all groups) and its score is positive. Confidence is the
score over the entity's maximum (10 per group + 2 per supporting signal), capped
at 1. When the runner-up reaches 80 % of the best score the result carries an
ambiguity note.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.catalog import column_names, csv_header_names, normalize_name
from ledgerline.sources import landing
from ledgerline.sources.tables import SOURCE_TABLES, Sources

GROUP_POINTS = 10
SUPPORT_POINTS = 2
DISQUALIFY_POINTS = 6
AMBIGUITY_SHARE = 0.80
REVIEW_BELOW = 0.40

# entity: (required signal groups, supporting signals, disqualifiers, requires all groups, grain)
ENTITIES = [
    ("orders", [["order_id", "order_number", "order_reference"], ["order_date", "purchase", "order_status", "status"]],
     ["customer", "amount", "total", "channel", "ship", "currency", "approved", "delivered"],
     ["pageview", "refund", "return", "review_id"], False, "one row per order"),
    ("order_items", [["order_id", "order_reference"], ["product_id", "sku", "item_id"]],
     ["quantity", "unit_price", "line", "price", "size", "freight", "seller_id"],
     ["session_id", "pageview", "refund", "return"], True, "one row per order line"),
    ("payments", [["payment_type", "payment_method", "payment_value", "payment_id"]],
     ["installment", "payment_sequential", "order_id", "card", "amount"],
     ["refund_id", "pageview"], False, "one row per payment"),
    ("reviews", [["review_id", "review_score", "rating"]],
     ["comment", "review_created", "answered", "order_id", "title"],
     [], False, "one row per review"),
    ("products", [["product_id", "product_name", "sku"]],
     ["category", "weight", "photos", "description", "listed", "brand"],
     ["order_id", "quantity", "session_id"], False, "one row per product"),
    ("customers", [["customer_id", "customer_name", "email"]],
     ["zip", "city", "state", "person", "address", "first_name", "phone"],
     ["order_id", "seller_id", "payment"], False, "one row per customer account"),
    ("sellers", [["seller_id", "vendor_id", "merchant_id"]],
     ["zip", "city", "state", "onboarded"],
     ["order_id", "customer_id"], False, "one row per seller"),
    ("sessions", [["session_id"]],
     ["utm_source", "utm_campaign", "device", "referer", "is_repeat", "user_id"],
     ["pageview_id", "order_id"], False, "one row per web session"),
    ("pageviews", [["pageview_id", "pageview_url"]],
     ["session_id", "url", "created_at"],
     ["order_id"], False, "one row per page view"),
    ("refunds", [["refund_id", "refund_amount", "return_id"]],
     ["order_item_id", "order_id", "reason", "refund", "returned", "note", "currency"],
     ["pageview"], False, "one row per refund or return"),
    ("financials", [["expense", "revenue", "ledger", "total"]],
     ["date", "name", "account", "cost", "profit", "id"],
     ["order_id", "product_id", "session_id"], False, "one row per ledger entry"),
    ("inventory", [["stock", "inventory", "on_hand"]],
     ["sku", "warehouse", "design", "size", "color", "category"],
     ["order_id"], False, "one row per stock keeping unit and location"),
    ("campaigns", [["campaign", "ad_group", "impressions"]],
     ["clicks", "spend", "budget", "channel", "cost"],
     ["order_id"], False, "one row per campaign"),
    ("shipments", [["shipment", "tracking", "carrier", "awb"]],
     ["shipped", "courier", "delivery", "weight", "fee"],
     [], False, "one row per shipment"),
    ("geolocation", [["zip_prefix", "latitude", "longitude", "geolocation"]],
     ["city", "state", "country", "lat", "lng"],
     ["order_id", "customer_id", "seller_id"], False, "one row per zip code"),
    ("promotions", [["promo", "coupon", "voucher", "discount_code"]],
     ["discount", "valid", "start", "end", "percent"],
     ["order_id"], False, "one row per promotion"),
    ("categories", [["category_name", "category_id"]],
     ["english", "translation", "parent", "hierarchy"],
     ["product_id", "order_id", "price"], False, "one row per product category"),
]

# Which warehouse table each entity lands in: transactions and events get their own
# fact table, reference entities a dimension.
FACT_ENTITIES = ["orders", "order_items", "payments", "reviews", "financials", "sessions",
                 "pageviews", "refunds", "shipments", "promotions"]
DIM_ENTITIES = ["products", "customers", "sellers", "inventory", "campaigns", "categories", "geolocation"]

SIGNAL_SCHEMA = "entity string, decl_order int, kind string, grp int, signal string"
ENTITY_SCHEMA = "entity string, decl_order int, n_groups int, n_support int, all_groups boolean, grain string"


def signal_table(spark: SparkSession) -> DataFrame:
    rows = []
    for order, (entity, groups, support, disq, _, _) in enumerate(ENTITIES):
        for g, signals in enumerate(groups):
            rows += [(entity, order, "group", g, s) for s in signals]
        rows += [(entity, order, "support", None, s) for s in support]
        rows += [(entity, order, "disqualify", None, s) for s in disq]
    return spark.createDataFrame(rows, SIGNAL_SCHEMA)


def entity_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(e, i, len(g), len(s), a, grain) for i, (e, g, s, _, a, grain) in enumerate(ENTITIES)],
        ENTITY_SCHEMA)


def classify(spark: SparkSession, names: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """(source, entity, confidence, score, grain, matched, note) for every source.

    ``names``: (source, column_name); ``tokens``: optional (source, token) from file
    names, added to the normalized names as they are.
    """
    norm = names.select("source", normalize_name(F.col("column_name")).alias("name"))
    if tokens is not None:
        norm = norm.unionByName(tokens.select("source", F.col("token").alias("name")))
    norm = norm.where(F.col("name") != "").distinct()
    signals = F.broadcast(signal_table(spark))  # fixed size: the table above
    hits = (norm.join(signals, F.col("name").contains(F.col("signal")), "inner")
            .select("source", "entity", "decl_order", "kind", "grp", "signal", "name"))
    per = hits.groupBy("source", "entity", "decl_order").agg(
        F.countDistinct(F.when(F.col("kind") == "group", F.col("grp"))).alias("groups"),
        F.countDistinct(F.when(F.col("kind") == "support", F.col("signal"))).alias("supports"),
        F.countDistinct(F.when(F.col("kind") == "disqualify", F.col("signal"))).alias("disq"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "disqualify", F.col("signal")))).alias("matched"))
    ents = F.broadcast(entity_table(spark))
    scored = per.join(ents.drop("decl_order"), "entity").withColumn(
        "score", GROUP_POINTS * F.col("groups") + SUPPORT_POINTS * F.col("supports")
        - DISQUALIFY_POINTS * F.col("disq"))
    qualified = scored.where(
        F.when(F.col("all_groups"), F.col("groups") == F.col("n_groups")).otherwise(F.col("groups") >= 1)
        & (F.col("score") > 0))
    w = Window.partitionBy("source").orderBy(F.col("score").desc(), F.col("decl_order"))
    ranked = (qualified.withColumn("rank", F.row_number().over(w))
              .withColumn("next_entity", F.lead("entity").over(w))
              .withColumn("next_score", F.lead("score").over(w))
              .where(F.col("rank") == 1))
    maximum = GROUP_POINTS * F.col("n_groups") + SUPPORT_POINTS * F.col("n_support")
    conf = F.round(F.least(F.col("score") / maximum, F.lit(1.0)), 2)
    note = F.when(F.col("next_score") >= AMBIGUITY_SHARE * F.col("score"),
                  F.concat(F.lit("ambiguous with "), F.col("next_entity"), F.lit(" ("),
                           F.col("next_score").cast("string"), F.lit(" vs "),
                           F.col("score").cast("string"), F.lit(")")))
    best = ranked.select("source", "entity", conf.alias("confidence"), "score", "grain", "matched",
                         note.alias("note"))
    sources = names.select("source").distinct()
    out = sources.join(best, "source", "left")
    return out.select(
        "source", F.coalesce("entity", F.lit("unknown")).alias("entity"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
        F.coalesce("score", F.lit(0)).cast("int").alias("score"),
        F.coalesce("grain", F.lit("unknown")).alias("grain"),
        F.coalesce("matched", F.array().cast("array<string>")).alias("matched"), "note")


def review_queue(classified: DataFrame, threshold: float = REVIEW_BELOW) -> DataFrame:
    return classified.where(F.col("confidence") < threshold).select(
        "source", "entity", "confidence", "note",
        F.lit("confidence below review threshold").alias("reason"))


def entity_to_table(classified: DataFrame) -> DataFrame:
    """Each classified source to its own fact or dimension table; unknown sources excluded."""
    known = classified.where(F.col("entity") != "unknown")
    kind = (F.when(F.col("entity").isin(FACT_ENTITIES), "fact")
            .when(F.col("entity").isin(DIM_ENTITIES), "dim"))
    words = F.transform(F.split(F.col("entity"), "_"),
                        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    base_name = F.array_join(words, "")
    src_words = F.transform(F.filter(F.split(F.regexp_replace(F.col("source"), r"^.*/(?=[^/]*/)|\.[^.]*$", ""),
                                             "[^A-Za-z0-9]+"), lambda w: w != ""),
                            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    # Several sources of one entity never share a table: the source's folder and name are appended.
    n_same = F.coalesce("n", F.lit(1))
    several = known.groupBy("entity").agg(F.count("*").alias("n")).where("n > 1")  # at most one row an entity
    table = F.concat(F.when(kind == "fact", "Fact_").otherwise("Dim_"), base_name,
                     F.when(n_same > 1, F.concat(F.lit("_"), F.array_join(src_words, "_"))).otherwise(F.lit("")))
    return (known.join(F.broadcast(several), "entity", "left")
            .select("source", "entity", kind.alias("kind"), table.alias("table_name")))


# --------------------------------------------------------------------------- jobs

def catalog_names(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Names of the source tables and of every landed file's columns, and file tokens."""
    s = Sources(spark, base)
    tables = column_names(spark, {t: s[t] for t in SOURCE_TABLES})
    files = landing.landing_files(spark, base)
    csv_names = csv_header_names(landing.csv_headers(files))
    xlsx_names = landing.xlsx_cells(files).select(F.col("path").alias("source"), "column_name").distinct()
    json_names = (landing.json_records(files).select(F.col("path").alias("source")).distinct()
                  .select("source", F.explode(F.array(*[F.lit(c) for c in
                          ["return_id", "order_ref", "sku", "qty", "refund_amount", "refund_currency",
                           "reasons", "returned_on", "note"]])).alias("column_name")))
    names = tables.unionByName(csv_names).unionByName(xlsx_names).unionByName(json_names)
    toks = landing.filename_tokens(files).select(F.col("path").alias("source"), F.explode("tokens").alias("token"))
    table_toks = spark.createDataFrame([(t, w) for t in SOURCE_TABLES for w in t.split("_")],
                                       "source string, token string")
    inv = landing.inventory(files).where(F.col("status") == "ok").select(F.col("path").alias("source"))
    return names.join(inv.unionByName(spark.createDataFrame([(t,) for t in SOURCE_TABLES], "source string")),
                      "source", "left_semi"), toks.unionByName(table_toks)


def classify_source_tables_job(spark: SparkSession, base: str) -> DataFrame:
    names, toks = catalog_names(spark, base)
    return classify(spark, names, toks)


def review_queue_job(spark: SparkSession, base: str) -> DataFrame:
    return review_queue(classify_source_tables_job(spark, base))


def entity_to_table_job(spark: SparkSession, base: str) -> DataFrame:
    return entity_to_table(classify_source_tables_job(spark, base))
