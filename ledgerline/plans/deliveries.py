"""What was delivered and when: late months, files sent again, and the state of the staged text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.measures import month_start, summed_cost
from ledgerline.functions.text import is_blank, name_key
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.lineage import freeze
from ledgerline.operators.ordering import LINE_BITS
from ledgerline.plans.inventory import InventoryModel, first_rows
from ledgerline.schemas import MOVEMENT_COLUMNS

# A month counts as settled when this percentage of its facts had arrived.
SETTLED_PERCENT = 99


def month_completeness(model: InventoryModel) -> DataFrame:
    """Per month of movement: its facts, those that arrived after its end, and when it was settled and complete.

    Facts are first summed by month and arrival time, so what is put in order is one row per delivery.
    """
    facts = first_rows(model.valid_rows()).withColumn("month", month_start("moved_at"))
    arrived = facts.groupBy("month", "received_at").agg(F.count(F.lit(1)).alias("n"), summed_cost().alias("cost"))
    by_time = Window.partitionBy("month").orderBy("received_at")
    arrived = arrived.withColumns({
        "so_far": F.sum("n").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "all": F.sum("n").over(Window.partitionBy("month")),
        "late": F.col("received_at") >= F.add_months("month", 1).cast("timestamp_ntz"),
    })
    settled = F.col("so_far") * 100 >= F.col("all") * SETTLED_PERCENT
    return arrived.groupBy("month").agg(
        F.sum("n").alias("movements"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_movements"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("cost"))), F.lit(0)).cast("decimal(24,2)").alias("late_cost"),
        F.min(F.when(settled, F.col("received_at"))).alias("settled_at"),
        F.max("received_at").alias("complete_at"),
    )


def resent_files(staged: DataFrame) -> DataFrame:
    """Files that hold rows of earlier files, by the earliest file that holds each row.

    Rows compare as staged text by a 256-bit fingerprint. They are counted per fingerprint and file before anything
    meets, so a row that all files repeat costs one count per file.
    """
    text = F.concat(*[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in MOVEMENT_COLUMNS])
    rank = F.shiftright("order_key", LINE_BITS)
    held = freeze(staged.groupBy(F.sha2(text, 256).alias("print"), rank.alias("file")).agg(F.count(F.lit(1)).alias("n")))
    files = freeze(
        staged.groupBy("source_file").agg(F.min(rank).alias("file"), F.count(F.lit(1)).alias("file_rows"))
    )
    first = held.groupBy("print").agg(F.min("file").alias("first"), F.count(F.lit(1)).alias("files")).where("files > 1")
    repeated = held.join(first, "print").where("file > first").groupBy("file", "first").agg(F.sum("n").alias("repeated_rows"))
    names = files.select(F.col("file").alias("first"), F.col("source_file").alias("first_file"))
    return repeated.join(broadcast_if_small(files), "file").join(broadcast_if_small(names), "first").select(
        "source_file", "first_file", "repeated_rows", "file_rows"
    )


def text_profile(rows: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Per text column: missing values, the longest value, distinct spellings and members, and the most common value.

    One pass counts each column's distinct texts, map side first; all figures follow from those counts.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    texts = freeze(rows.select(pairs.alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n")))
    missing, blank = F.col("value").isNull(), F.col("value").isNotNull() & is_blank("value")
    spelled = F.when(~is_blank("value"), F.struct((-F.col("n")).alias("n"), "value"))
    figures = texts.groupBy("column_name").agg(
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.max(F.length("value")).alias("longest"),
        F.count(spelled).alias("spellings"),
        F.min(spelled).alias("common"),
    )
    names = texts.where(~is_blank("value")).groupBy("column_name", name_key("value").alias("key")).count()
    members = names.groupBy("column_name").agg(F.count(F.lit(1)).alias("members"))
    named = rows.sparkSession.createDataFrame([(table, c) for c in columns], "table_name string, column_name string")
    none = lambda c, kind="bigint": F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return named.join(figures, "column_name", "left").join(members, "column_name", "left").select(
        "table_name", "column_name", none("nulls").alias("nulls"), none("blanks").alias("blanks"), none("longest", "int").alias("longest"),
        none("spellings").alias("spellings"), none("members").alias("members"),
        F.col("common.value").alias("most_common"), F.coalesce(-F.col("common.n"), F.lit(0)).cast("bigint").alias("most_common_rows"),
    )
