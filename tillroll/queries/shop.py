"""Access to a data directory's input tables and the derived tables shared across queries."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.plans import cleaning, lines, reports
from tillroll.sources.tables import read_table


class Shop:
    """Lazy access to a shop's data. Tables are read and planned on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.table("raw_orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, which is never cleaned."""
        return self.table("raw_products")

    @cached_property
    def customers(self) -> DataFrame:
        """Cleaned customers."""
        return cleaning.clean_customers(self.raw_customers)

    @cached_property
    def medians(self) -> DataFrame:
        """Median order amount per product."""
        return cleaning.compute_product_medians(self.raw_orders)

    @cached_property
    def typed_orders(self) -> DataFrame:
        """Cleaned orders without amount imputation, which avoids computing the medians."""
        return cleaning.typed_orders(self.raw_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders with missing amounts imputed."""
        return cleaning.fill_amounts(self.typed_orders, self.medians)

    @cached_property
    def sales(self) -> DataFrame:
        """Order lines for cleaned, completed orders, with their product category."""
        return lines.build_order_lines(
            reports.filter_status(self.orders), self.products
        )

    @cached_property
    def anchor(self) -> Column:
        """The reference date for measuring churn."""
        return reports.get_anchor_date(self.typed_orders).scalar()

    @cached_property
    def accounts(self) -> tuple[DataFrame, Column]:
        """All order lines aggregated per customer, and the anchor date derived without another scan."""
        (customer_totals,) = lines.preaggregate_lines(
            lines.build_order_lines(self.orders, self.products, []), ["customer_id"]
        )
        return customer_totals, reports.get_anchor_date(customer_totals).scalar()

    @cached_property
    def buyers(self) -> DataFrame:
        """Spend and churn metrics per buyer."""
        return reports.compute_buyer_activity(*self.accounts)

    @cached_property
    def spend(self) -> DataFrame:
        """Buyer metrics enriched with customer name and region."""
        customer_totals, anchor_date = self.accounts
        return reports.customer_spend(customer_totals, self.customers, anchor_date)

    @cached_property
    def all_reports(self) -> dict[str, DataFrame]:
        """All four reports keyed by name, for queries that need more than one."""
        return reports.all_reports(self.orders, self.customers, self.products)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return reports.monthly_revenue(self.sales)

    @cached_property
    def top_customers(self) -> DataFrame:
        customer_totals, anchor_date = self.accounts
        return reports.top_customers(customer_totals, self.customers, anchor_date)
