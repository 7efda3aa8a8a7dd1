"""The refresh as one object: Bronze, Silver and Gold tables computed lazily from landed tables.

Layers that several jobs read (typed Bronze, retry routing, classified facts, dimensions,
baskets) are written once as Parquet under the run folder of the shared checkpoint root and
read back, which cuts lineage and spares recomputation. Everything else stays a lazy plan
over those tables, so Catalyst prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config
from tillflow.operators.groups import Keep
from tillflow.plans import bronze as B
from tillflow.plans import dimensions as D
from tillflow.plans import marts as M
from tillflow.plans import returns as R
from tillflow.plans import sales as S
from tillflow.sources.tables import RawTables, TableStore

_RUNS: dict[tuple[str, str], "Medallion"] = {}
_LOCK = threading.Lock()
#: Bytes of the largest method that the JVM compiles. Typing and judging a line takes more in one method, which
#: would be interpreted for every line; Spark then runs these steps in smaller methods.
COMPILED_METHOD = 8000


def _run_key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(folder)


class Medallion:
    def __init__(self, spark: SparkSession, folder: str, cfg: Config = DEFAULT, store: TableStore | None = None,
                 materialize: bool = True, csv_masters: str | None = None):
        self.spark = spark
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD)
        self.raw = RawTables(spark, folder, csv_masters)
        self.cfg = cfg
        self.materialize = materialize
        self.store = store if store is not None else (TableStore(spark) if materialize else None)
        self._marts: dict[str, DataFrame] = {}

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, cfg: Config = DEFAULT) -> "Medallion":
        """One refresh per Spark application and landed folder; later jobs reuse its tables."""
        with _LOCK:
            run = _RUNS.get(_run_key(spark, folder))
        return run or cls.renewed(spark, folder, cfg)

    @classmethod
    def renewed(cls, spark: SparkSession, folder: str, cfg: Config = DEFAULT) -> "Medallion":
        """A new refresh, which sees what has landed since the last one; later jobs read its tables."""
        run = cls(spark, folder, cfg)
        with _LOCK:
            _RUNS[_run_key(spark, folder)] = run
        return run

    def _keep(self, name: str, df: DataFrame, **kw) -> DataFrame:
        if self.materialize and self.store is not None:
            return self.store.put(name, df, **kw)
        return df

    def _part(self, table: str) -> Keep:
        """Keeps small tables that a larger one is put together from."""
        return lambda name, df: self._keep(f"{table}_{name}", df)

    # Bronze --------------------------------------------------------------------------------

    @cached_property
    def bronze_sales(self) -> DataFrame:
        lines = B.bronze_sales(self.raw.read_spread("pos_lines"), self.cfg)
        return self._keep("bronze_sales", B.text_for_repair(lines))

    @cached_property
    def bronze_returns(self) -> DataFrame:
        return self._keep("bronze_returns", B.bronze_returns(self.raw.read_spread("pos_returns"), self.cfg))

    @cached_property
    def bronze_stores(self) -> DataFrame:
        return self._keep("bronze_stores", B.bronze_stores(self.raw.store_master, self.cfg),
                          partition_by=["status"])

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return self._keep("bronze_customers", B.bronze_customers(self.raw.customer_master, self.cfg),
                          partition_by=["status"])

    @cached_property
    def bronze_products(self) -> DataFrame:
        return self._keep("bronze_products", B.bronze_products(self.raw.product_master, self.cfg),
                          partition_by=["status"])

    @cached_property
    def bronze_prices(self) -> DataFrame:
        return self._keep("bronze_prices", B.bronze_price_versions(self.raw.price_versions, self.cfg),
                          partition_by=["status"])

    def bronze_quality_summary(self) -> DataFrame:
        return B.quality_summary({
            "transactions": self.bronze_sales, "returns": self.bronze_returns, "stores": self.bronze_stores,
            "customers": self.bronze_customers, "products": self.bronze_products,
            "product_prices": self.bronze_prices,
        })

    # Dimensions ----------------------------------------------------------------------------

    @cached_property
    def store_conformance(self) -> DataFrame:
        return self._keep("store_conformance", D.store_conformance(self.bronze_stores))

    @cached_property
    def stores(self) -> DataFrame:
        return D.store_dimension(self.store_conformance)

    @cached_property
    def customer_conformance(self) -> DataFrame:
        return self._keep("customer_conformance", D.customer_conformance(self.bronze_customers, self.cfg))

    @cached_property
    def customers(self) -> DataFrame:
        return D.customer_dimension(self.customer_conformance, self.cfg)

    @cached_property
    def product_conformance(self) -> DataFrame:
        return self._keep("product_conformance", D.product_conformance(self.bronze_products, self.cfg))

    @cached_property
    def products(self) -> DataFrame:
        return D.product_dimension(self.product_conformance)

    @cached_property
    def price_versions(self) -> DataFrame:
        return D.price_versions_deduplicated(self.bronze_prices)

    @cached_property
    def price_classified(self) -> DataFrame:
        return self._keep("price_classified", D.price_versions_classified(self.price_versions, self.products, self.cfg))

    @cached_property
    def prices(self) -> DataFrame:
        return D.price_history_trusted(self.price_classified)

    @cached_property
    def terminal_profile(self) -> DataFrame:
        return self._keep("terminal_profile", D.terminal_profile(self.bronze_sales, self.stores, self.cfg))

    @cached_property
    def terminals(self) -> DataFrame:
        return D.terminal_dimension(self.terminal_profile)

    def dimension_quality_summary(self) -> DataFrame:
        acc_sales = B.accepted(self.bronze_sales)
        return D.dimension_quality_summary([
            ("store", B.accepted(self.bronze_stores), self.stores, D.store_review(self.store_conformance)),
            ("customer", B.accepted(self.bronze_customers), self.customers,
             D.customer_review(self.customer_conformance)),
            ("product", B.accepted(self.bronze_products), self.products, D.product_review(self.product_conformance)),
            ("product_price", B.accepted(self.bronze_prices), self.prices,
             D.price_history_review(self.price_classified)),
            ("terminal", acc_sales.select("store_id", "pos_terminal_id").distinct(), self.terminals,
             D.terminal_review(self.terminal_profile)),
        ])

    # Sales ---------------------------------------------------------------------------------

    @cached_property
    def sales_routed(self) -> DataFrame:
        return S.hash_routing(self.bronze_sales, self._part("sales"))

    @cached_property
    def sales_survivors(self) -> DataFrame:
        return S.survivors(self.sales_routed)

    @cached_property
    def transaction_conflicts(self) -> DataFrame:
        return self._keep("transaction_conflicts", S.transaction_context_conflicts(
            self.sales_survivors, self._part("transaction")))

    @cached_property
    def basket_conflicts(self) -> DataFrame:
        return self._keep("basket_conflicts", S.basket_context_conflicts(self.sales_survivors, self._part("basket")))

    @cached_property
    def basket_product_conflicts(self) -> DataFrame:
        return self._keep("basket_product_conflicts", S.basket_product_conflicts(
            self.sales_survivors, self._part("basket_product")))

    @cached_property
    def flagged_survivors(self) -> DataFrame:
        return S.with_conflict_flags(self.sales_survivors, self.transaction_conflicts, self.basket_conflicts,
                                     self.basket_product_conflicts)

    @cached_property
    def price_segments(self) -> DataFrame:
        return self._keep("price_segments", S.price_segments(self.prices))

    @cached_property
    def sales_classified(self) -> DataFrame:
        return self._keep("sales_classified", S.classify_completed(
            self.flagged_survivors, self.stores, self.customers, self.products, self.terminals,
            self.price_segments, self.cfg, self._part("sales")))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return S.fact_sales(self.sales_classified)

    @cached_property
    def voids_classified(self) -> DataFrame:
        return self._keep("voids_classified", S.classify_voids(
            self.flagged_survivors, self.stores, self.customers, self.products, self.terminals,
            self._part("voids")))

    def sales_reconciliation(self) -> DataFrame:
        return S.routing_reconciliation(B.accepted(self.bronze_sales), self.sales_routed, self.sales_classified,
                                        self.voids_classified)

    def price_asof(self) -> DataFrame:
        completed = self.sales_survivors.filter(F.col("order_status") == "Completed")
        return S.price_asof(completed, self.prices, self.cfg)

    # Returns -------------------------------------------------------------------------------

    @cached_property
    def returns_routed(self) -> DataFrame:
        return self._keep("returns_routed", R.return_id_routing(self.bronze_returns))

    @cached_property
    def original_sales(self) -> DataFrame:
        return R.original_sale_lines(self.fact_sales)

    @cached_property
    def returns_classified(self) -> DataFrame:
        returns = R.return_survivors(self.returns_routed)
        return self._keep("returns_classified", R.classify_returns(
            returns, R.original_sale_lines(R.claimed_sales(self.fact_sales, returns)), self.cfg))

    @cached_property
    def fact_returns(self) -> DataFrame:
        return R.fact_returns(self.returns_classified)

    def returns_reconciliation(self) -> DataFrame:
        return R.return_routing_reconciliation(B.accepted(self.bronze_returns), self.returns_routed,
                                               self.returns_classified)

    # Gold ----------------------------------------------------------------------------------

    @cached_property
    def baskets(self) -> DataFrame:
        if not self.materialize:
            return M.basket_analysis(self.fact_sales)
        return self._keep("basket_analysis", M.basket_totals(self.fact_sales), cluster_by=["order_date", "store_id"],
                          finish=M.basket_measures)

    def _mart(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A mart, built once: checks, audits and views read each of them several times."""
        if name not in self._marts:
            self._marts[name] = self._keep(name, build())
        return self._marts[name]

    def daily_sales(self) -> DataFrame:
        return self._mart("daily_sales", lambda: M.daily_sales(self.fact_sales))

    def store_basket_metrics(self) -> DataFrame:
        return M.store_basket_metrics(self.baskets)

    def store_performance(self) -> DataFrame:
        return self._mart("store_performance", lambda: M.store_performance(
            self.stores, self.baskets, self.fact_returns, self.cfg))

    def product_performance(self) -> DataFrame:
        return self._mart("product_performance", lambda: M.product_performance(
            self.products, self.fact_sales, self.fact_returns, self.cfg))

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return self._keep("customer_ltv", M.customer_ltv(self.customers, self.baskets, self.fact_returns, self.cfg,
                                                         store=self.store))

    def return_analysis(self) -> DataFrame:
        return self._mart("return_analysis", lambda: M.return_analysis(self.fact_returns, self.products, self.cfg))

    def hourly_traffic(self) -> DataFrame:
        return self._mart("hourly_traffic", lambda: M.hourly_traffic(self.baskets, self.stores, self.cfg))

    def customer_return_metrics(self) -> DataFrame:
        return M.customer_return_metrics(self.fact_returns)
