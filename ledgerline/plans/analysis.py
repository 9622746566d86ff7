"""Analyses of the loaded movements: cube, ABC classes and what re-sent rows would have changed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.measures import month_start, summed_cost
from ledgerline.functions.text import name_key
from ledgerline.operators.ordering import running_total
from ledgerline.plans.inventory import InventoryModel

CUBE = ["province", "category", "state", "month"]
# Shares of the total cost that end classes A and B.
CLASS_A, CLASS_B = Decimal("0.80"), Decimal("0.95")
# States in which units come into stock and leave it.
RECEIVED, ISSUED = "Recibido", ["Vendido", "Dañado", "Vencido"]
COMPARED = {
    "moved_at": "moved_at", "warehouse": "warehouse_id", "product": "product_id", "state": "state_id",
    "quantity": "quantity", "storage_cost": "storage_cost", "expires_at": "expires_at",
}


def movement_cube(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Movements, units and cost for every subset of CUBE, named in ``grouped_by``.

    Facts are summed once, per member keys and month, then by the names that the keys lead to. All subsets, the grand
    total included, are rolled up from those few sums.
    """
    sums = [F.sum("movements").alias("movements"), F.sum("units").cast("decimal(22,2)").alias("units"), F.sum("total_cost").cast("decimal(24,2)").alias("total_cost")]
    finest = facts.groupBy("warehouse_id", "product_id", "state_id", month_start("moved_at").alias("month")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("units"), summed_cost().alias("total_cost")
    )
    named = (
        finest.join(model.small(model.warehouses.select("warehouse_id", "province"), "warehouse"), "warehouse_id")
        .join(model.small(model.products.select("product_id", "category"), "product"), "product_id")
        .join(model.small(model.states.select("state_id", F.col("name").alias("state")), "state"), "state_id", "left")
    )
    subset = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return named.groupBy(*CUBE).agg(*sums).cube(*CUBE).agg(subset.alias("grouped_by"), *sums).select(
        "grouped_by", *CUBE, "movements", "units", "total_cost"
    )


def product_classes(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Products ranked by total cost, with class A for those that make up the first 80% of it, B up to 95%, else C.

    A product belongs to the class in which its own part begins. Those that cost nothing or less are C without a rank.
    """
    names = model.products.select("product_id", F.col("name").alias("product"), "category")
    costs = facts.groupBy("product_id").agg(summed_cost().alias("total_cost")).join(model.small(names, "product"), "product_id")
    costs = costs.select("product", "category", "total_cost")
    order = [F.desc("total_cost"), F.asc("product"), F.asc("category")]
    ranked, total = running_total(costs.where("total_cost > 0"), order, "total_cost", "running_cost", "cost_rank")
    before = F.col("running_cost") - F.col("total_cost")
    share = lambda part: F.lit(total * part).cast("decimal(38,4)")
    ranked = ranked.withColumn("abc_class", F.when(before < share(CLASS_A), "A").when(before < share(CLASS_B), "B").otherwise("C"))
    rest = costs.where("total_cost <= 0").select(
        "*", F.lit(None).cast("bigint").alias("cost_rank"), F.lit(None).cast("decimal(38,2)").alias("running_cost"), F.lit("C").alias("abc_class")
    )
    columns = ["product", "category", "total_cost", "cost_rank", "running_cost", "abc_class"]
    return ranked.select(*columns).unionByName(rest.select(*columns))


def ignored_resends(model: InventoryModel) -> DataFrame:
    """Valid rows that lost to an earlier row of the same movement but say something else, and what differs.

    Rows compare as typed and looked up, so another spelling of a member or number is no difference. Each row sees the
    first one of its id as it streams by in source order; no id's rows are gathered.
    """
    by_id = Window.partitionBy("movement_id").orderBy("order_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.first(F.struct("order_key", "source_file", "line_no", *COMPARED.values())).over(by_id)
    rows = model.valid_rows().withColumn("kept", kept).where(F.col("order_key") != F.col("kept.order_key"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"kept.{c}")), F.lit(name)) for name, c in COMPARED.items()]
    return rows.select(
        "source_file", "line_no", "movement_id",
        F.col("kept.source_file").alias("kept_file"), F.col("kept.line_no").alias("kept_line"),
        F.concat_ws(",", *differs).alias("changed"),
    ).where("changed <> ''")


def stock_by_lot(facts: DataFrame, model: InventoryModel) -> DataFrame:
    """Received lots with units left, when issued units leave the lots that expire first.

    Lots and issues meet by warehouse and product. Issues are one sum each; lots stream by in the order in which they
    are emptied, and a lot keeps what the running total of lots exceeds the issues by, at most all of it.
    """
    among = lambda names: F.exists(F.array(*map(F.lit, names)), lambda name: name_key(name) == F.col("key"))
    kinds = model.states.select("state_id", among([RECEIVED]).alias("comes"), among(ISSUED).alias("goes")).where("comes or goes")
    moved = facts.join(model.small(kinds, "state"), "state_id")
    place = ["warehouse_id", "product_id"]
    out = F.when(F.col("goes"), F.col("quantity")).when(F.col("quantity") < 0, -F.col("quantity"))
    issued = moved.groupBy(*place).agg(F.greatest(F.sum(out), F.lit(0)).alias("issued"))
    order = Window.partitionBy(*place).orderBy(F.asc_nulls_last("expires_at"), "moved_at", "movement_id")
    so_far = F.sum("quantity").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lots = moved.where("comes and quantity > 0").withColumn("so_far", so_far).join(issued, place)
    left = F.least(F.col("quantity"), F.col("so_far") - F.coalesce("issued", F.lit(0))).cast("decimal(12,2)")
    warehouses = model.warehouses.select("warehouse_id", F.col("name").alias("warehouse"))
    products = model.products.select("product_id", F.col("name").alias("product"), "category")
    return (
        lots.withColumn("units_left", left)
        .where("units_left > 0")
        .join(model.small(warehouses, "warehouse"), "warehouse_id")
        .join(model.small(products, "product"), "product_id")
        .select("movement_id", "warehouse", "product", "category", "expires_at", F.col("quantity").alias("received"), "units_left")
    )
