"""Example of a custom step on business tables, run and committed like a built-in step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.jobs.running import commit
from tablelift.operators.joins import join_on_keys
from tablelift.operators.mutations import delete
from tablelift.plans.step import Step, step

ORDERS, LINES = "orders", "lineitem"


@step(changes=[ORDERS, LINES])
def delete_finished_orders(database: Database) -> Database:
    """Delete finished orders and their line items."""
    is_finished = F.col("o_orderstatus") == "F"
    finished_keys = (
        database[ORDERS]
        .filter(is_finished)
        .select(F.col("o_orderkey").alias("l_orderkey"))
    )
    return database.with_tables(
        {
            ORDERS: delete(database[ORDERS], is_finished),
            LINES: join_on_keys(
                database[LINES], finished_keys, ["l_orderkey"], "left_anti"
            ),
        }
    )


def custom_step(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    own_step: Step = delete_finished_orders,
) -> DataFrame:
    """Commit a custom step and return the remaining orders and line items."""
    state = commit(spark, source, [own_step], output).state
    orders = state[ORDERS].select(
        F.lit(ORDERS), "o_orderkey", F.lit(None).cast("int"), "o_orderstatus"
    )
    line_items = state[LINES].select(
        F.lit(LINES), "l_orderkey", "l_linenumber", "l_linestatus"
    )
    return orders.union(line_items).toDF(
        "table_name", "order_key", "line_number", "status"
    )
