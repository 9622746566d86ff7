"""Taking delivered files back out of a built warehouse.

What a file supported falls away with it: a movement that another row also reported now comes from that row, a member
that no other row names disappears, and rows that needed it are rejected. So the remaining rows are judged afresh, as
one file can change the first spelling of a name and with it the choice among products. Only the keys of the remaining
members are taken from the stored tables, so what refers to them stays right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.inventory import build_model
from ledgerline.plans.warehouse import member_keys, store_model
from ledgerline.sources.store import TableSet

WITHDRAWN = "withdrawn_files"


def withdrawn_files(store: TableSet) -> DataFrame:
    """Names of the files withdrawn so far."""
    return store.read(WITHDRAWN) if store.has(WITHDRAWN) else store.spark.createDataFrame([], "source_file string")


def withdraw(store: TableSet, rows: DataFrame, files: DataFrame) -> int:
    """Replace dimensions, fact and rejects by those of the staged ``rows`` without ``files`` (source_file).

    Files withdrawn earlier stay out. Members that were merged by hand come apart again, with new keys for those that
    had lost theirs. Without a file that is new to it, the warehouse stays as it is. Returns the
    current version.
    """
    before = withdrawn_files(store)
    staged = files.select("source_file").distinct().join(rows.select("source_file").distinct(), "source_file", "left_semi")
    if staged.join(before, "source_file", "left_anti").isEmpty():
        return store.current_version()
    gone = before.unionByName(staged).distinct()
    remaining = rows.join(broadcast_if_small(gone), "source_file", "left_anti")
    return store_model(store, build_model(remaining, keys=member_keys(store)), {WITHDRAWN: gone})
