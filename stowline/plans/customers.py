"""Customer reports and duties that draw on several tables: sales per customer, the
history by update time, reconciliation with a full extract, and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import OPEN_END, same_values, ts_literal
from stowline.operators import keyed
from stowline.operators.dedup import latest_per_key
from stowline.operators.keyed import COMMIT
from stowline.plans import shop
from stowline.plans.keyed_table import KeyedTable
from stowline.plans.loads import CUSTOMER_UPSERT, load_backlog, load_customers_scd2, store_table
from stowline.plans.orders import refine_order_table
from stowline.session import work_folder

ATTRIBUTES = (*shop.CUSTOMER_ATTRS, "created_date")


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, undelivered orders, spend and last order of every current customer.

    Orders of no known customer make up one more row without id. Orders are summed per
    customer in each task before the shuffle, so a house account is no hot key.
    """
    active = load_customers_scd2(spark, folder).where("is_active").select("id", "effective_start_date", "name", "email")
    customers = latest_per_key(active, ["id"], ["effective_start_date"])
    sums = refine_order_table(spark, folder).groupBy(F.col("customer_id").alias("_customer")).agg(
        F.count("*").alias("orders"), F.count_if(~F.col("status").eqNullSafe(F.lit("delivered"))).alias("undelivered"),
        F.sum("amount").alias("spend"), F.max("created_date").alias("last_order"))
    both = customers.join(sums, F.col("id") == F.col("_customer"), "full")
    return both.groupBy("id").agg(
        F.max("name").alias("name"), F.max("email").alias("email"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("undelivered"), F.lit(0)).alias("undelivered"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"), F.max("last_order").alias("last_order"))


def history_by_update_time(changes: DataFrame) -> DataFrame:
    """Versions of each id, valid from the update that brought them to the next one.

    ``changes`` are typed feed rows in any order. Rows of one id and update time are
    first reduced to one, so repeated deliveries change nothing.
    """
    rows = changes.where("id is not null and updated_date is not null").select("id", "updated_date", *ATTRIBUTES)
    rows = latest_per_key(rows, ["id", "updated_date"], ATTRIBUTES)
    in_order = Window.partitionBy("id").orderBy("updated_date")
    state = F.struct(*ATTRIBUTES)
    starts = rows.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_order))).where("not _same")
    following = F.lead("updated_date").over(in_order)
    return starts.select("id", *ATTRIBUTES, following.isNull().alias("is_active"), F.col("updated_date").alias("effective_start_date"),
                         F.coalesce(following, ts_literal(OPEN_END)).alias("effective_end_date"))


def customer_history_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """A type 2 history from the whole feed in which late and resent changes land where they belong."""
    return history_by_update_time(shop.typed(shop.read(spark, folder, "customer_feed")))


def reconcile_customers_with_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows on which the table kept up by deliveries and the next full extract disagree.

    The table holds the deliveries that came before the extract's first file.
    """
    full = shop.latest_full_extract(spark, folder)
    first = (shop.deliveries(spark, folder, "customers").join(full.select("batch_id"), "batch_id", "left_semi")
             .agg(F.min(COMMIT)).first()[0])
    path = work_folder(spark, "customers_reconciled")
    table = load_backlog(spark, folder, path, "customers", "created_date", before=first or "").snapshot()
    rows = shop.bucket(shop.extract_rows(spark, folder).where("id is not null and updated_date is not null"), "created_date")
    extract = keyed.precombine(rows.select(*shop.CUSTOMER_TABLE.fieldNames()), CUSTOMER_UPSERT)
    t, e = table.alias("t"), extract.alias("e")
    both = t.join(e, (F.col("t.id") == F.col("e.id")) & F.col("t.date").eqNullSafe(F.col("e.date")), "full")
    ours, theirs = F.col("t.updated_date"), F.col("e.updated_date")
    same = same_values([F.col(f"t.{c}") for c in ATTRIBUTES], [F.col(f"e.{c}") for c in ATTRIBUTES])
    finding = (F.when(F.col("t.id").isNull(), "missing").when(F.col("e.id").isNull(), "surplus")
               .when(ours < theirs, "outdated").when(ours > theirs, "newer").when(~same, "conflict"))
    return both.select(F.coalesce("t.id", "e.id").alias("id"), F.coalesce("t.date", "e.date").alias("date"), finding.alias("finding"),
                       ours.alias("table_updated_date"), theirs.alias("extract_updated_date")).where("finding is not null")


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer table without the customers who asked to be erased: all its commits, none of their rows."""
    table = store_table(spark, folder, "customers_before_erasure")
    erased = KeyedTable(spark, work_folder(spark, "customers_erased"), table.spec, shop.CUSTOMER_TABLE)
    table.copy_without(shop.read(spark, folder, "customer_patches"), erased)
    return erased.log()
