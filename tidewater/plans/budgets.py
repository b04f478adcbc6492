"""Budget reports, and refreshing the copied budget table after its full load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.hierarchy import all_ancestors
from tidewater.session import materialize
from tidewater.sinks.tables import table_switch
from tidewater.tables import read_table


def department_budget_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Budget, spending and contracted amounts per department and year, with all departments below it.

    Lines are summed per department first, so that only one row per department and year is handed up.
    """
    code = lambda name: F.rtrim(F.col(name)).alias(name)
    total = lambda name: F.sum(F.col(name).cast("decimal(38,2)")).alias(name)
    contracts = read_table(spark, root, "contract_info").groupBy("bdgt_id").agg(total("ctrt_amt"))
    lines = read_table(spark, root, "budget_lines").join(contracts, "bdgt_id", "left")
    own = materialize(lines.groupBy(code("dept_cd"), "fisc_yr").agg(
        F.count("*").alias("n_lines"), total("bdgt_amt"), total("exec_amt"), total("ctrt_amt")))
    above = all_ancestors(read_table(spark, root, "dept_codes").select(code("dept_cd"), code("upper_dept_cd")))
    itself = own.select("dept_cd", F.col("dept_cd").alias("above"))
    counted_for = above.withColumnRenamed("node", "dept_cd").union(itself).distinct()
    return own.join(counted_for, "dept_cd").groupBy(F.col("above").alias("dept_cd"), "fisc_yr").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("bdgt_amt").cast("decimal(38,2)").alias("budget"),
        F.sum("exec_amt").cast("decimal(38,2)").alias("executed"),
        F.sum("ctrt_amt").cast("decimal(38,2)").alias("contracted"))


def refresh_copy(source: DataFrame, target: str, key: str, created: str, changed: str, since: dt.datetime,
                 path: str) -> DataFrame:
    """Make the table ``target`` equal ``source`` again, and return the rows it touched with their ``action``.

    Rows are 'insert' where the copy lacks their ``key``, 'update' where ``changed`` is at or after
    ``since``, and 'delete' where the source lacks them (all but the key is null then). Whole rows are
    read only where ``created`` or ``changed`` is at or after ``since``; of the others only the key is.
    The new copy is written to ``path``, and a load that fails leaves the earlier one intact. It fails
    when the copy lacks an older row, as then a full load is due. Keys are unique and never null.
    """
    copy = source.sparkSession.table(target)
    rest = [c for c in source.columns if c != key]
    recent = source.filter((F.col(created) >= F.lit(since)) | (F.col(changed) >= F.lit(since)))
    keys = source.select(key, F.lit(True).alias("in_source")).join(
        copy.select(key, F.lit(True).alias("in_copy")), key, "full")
    rows = keys.join(recent.select(key, F.struct(*rest).alias("row")), key, "left")
    action = (F.when(F.col("in_copy").isNull(), "insert").when(F.col("in_source").isNull(), "delete")
              .when(F.col("row")[changed] >= F.lit(since), "update"))
    touched = materialize(rows.withColumn("action", action).filter("action is not null").select(key, "action", "row"))
    missing = touched.filter("action = 'insert' and row is null").count()
    if missing:
        raise ValueError(f"{target} lacks {missing} rows from before {since}: load the whole table again")
    new = touched.filter("action != 'delete'").select(key, "row.*").select(*copy.columns)
    table_switch(copy.join(touched.select(key), key, "left_anti").select(*copy.columns).union(new), target, path)
    return touched.select(key, "action", "row.*")
