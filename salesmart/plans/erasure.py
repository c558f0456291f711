"""Erasing a customer from every stored table that names it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_work_dir
from salesmart.sources.file_table import FileTable
from salesmart.sources.schema import TABLES
from salesmart.sources.star import Star

CUSTOMER_TABLES = [name for name, schema in TABLES.items() if "customer_code" in schema.fieldNames()]

ERASE_CUSTOMER_10000002_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_code = 10000002) AS rows_erased,
       count(*) FILTER (WHERE customer_code IS DISTINCT FROM 10000002) AS rows_left FROM {name}"""
    for name in CUSTOMER_TABLES
)


def customer_tables(spark: SparkSession, stored: str) -> dict[str, FileTable]:
    """The stored tables with a customer code, below the folder ``stored``."""
    return {name: FileTable(spark, f"{stored}/{name}", TABLES[name]) for name in CUSTOMER_TABLES}


def store_by_customer(star: Star, stored: str) -> None:
    """Store the tables in order of customer, so that few files hold any one of them."""
    for name, table in customer_tables(star.spark, stored).items():
        table.change(star.table(name), order_by=["customer_code"], name="first load")


def erase(spark: SparkSession, stored: str, customer_code: int) -> DataFrame:
    """Erase all rows of exactly that code and report, per table, the rows before, erased and left.

    Only files that hold the customer are replaced.  If the work is stopped, the tables done
    so far are in order, and running it again completes the others.  Replaced files are out
    of use but still exist: delete what ``FileTable.unused_files`` lists to be rid of them.
    """
    figures = []
    for name, table in customer_tables(spark, stored).items():
        own = F.col("customer_code") == customer_code
        before = table.read().agg(F.count("*"), F.count_if(own)).first()
        table.change(condition=own)
        figures.append((name, *before, table.read().count()))
    return spark.createDataFrame(figures, "table_name string, rows_before long, rows_erased long, rows_left long")


def erase_customer(spark: SparkSession, path: str, customer_code: int = 10000002, stored: str | None = None) -> DataFrame:
    """Erase one customer from the stored tables at ``stored``; without them, from new copies of the given ones."""
    if stored is None:
        stored = new_work_dir(spark, "customer_tables")
        store_by_customer(Star.read(spark, path), stored)
    return erase(spark, stored, customer_code)
