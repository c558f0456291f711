"""The star: lazily read, schema-checked fact and dimension tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schema import TABLES


def table_path(path: str, name: str) -> str:
    """Location of one table under a star folder (``<path>/<name>.parquet``)."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one star table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(path, name))


@dataclass
class Star:
    """The star's tables, read on first use.

    Each attribute is a plain lazy DataFrame over the Parquet files, so reports
    that touch few columns or one fiscal year read only those columns and, via
    pushed-down date filters, only the matching row groups.
    """

    spark: SparkSession
    path: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Star":
        return cls(spark, path)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    def with_table(self, name: str, rows: DataFrame) -> "Star":
        """The same star with ``rows`` in place of one table, say a stored and partitioned copy."""
        return Star(self.spark, self.path, {**self._cache, name: rows})

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def sales(self) -> DataFrame:
        return self.table("fact_sales_monthly")

    @property
    def forecasts(self) -> DataFrame:
        return self.table("fact_forecast_monthly")

    @property
    def gross_prices(self) -> DataFrame:
        return self.table("fact_gross_price")

    @property
    def pre_invoice(self) -> DataFrame:
        return self.table("fact_pre_invoice_deductions")

    @property
    def post_invoice(self) -> DataFrame:
        return self.table("fact_post_invoice_deductions")

    @property
    def adjustments(self) -> DataFrame:
        return self.table("sales_adjustments")

    @property
    def forecast_versions(self) -> DataFrame:
        return self.table("fact_forecast_versions")

    @property
    def product_costs(self) -> DataFrame:
        return self.table("fact_product_cost")
