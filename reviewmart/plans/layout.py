"""Where the warehouse keeps its tables, and the names it registers them under."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseLayout:
    """Folder layout below one root; every table is one Parquet folder."""

    root: str

    def path(self, table: str) -> str:
        """Folder of a table named ``namespace.table``."""
        namespace, name = table.split(".")
        return f"{self.root}/{namespace}/{name}"

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/catalog/{namespace}.db"

    def scratch(self, name: str) -> str:
        """Folder for a job's own intermediate files."""
        return f"{self.root}/_work/{name}"


STG_LOG = "stg.log_review"
STG_REVIEW = "stg.movie_review"
STG_PURCHASE = "stg.user_purchase"
STG_PURCHASE_JSON = "export.user_purchase_json"
QUARANTINE_LOG = "quarantine.log_review"
QUARANTINE_PURCHASE = "quarantine.user_purchase"
DIM_LOCATION = "dw.dim_location"
DIM_BROWSER = "dw.dim_browser"
DIM_DATE = "dw.dim_date"
DIM_DEVICES = "dw.dim_devices"
DIM_OS = "dw.dim_os"
FACT = "dw.fact_movie_analytics"
DIM_PRODUCT = "dw.dim_product"
DIM_CUSTOMER = "dw.dim_customer"
DIM_COUNTRY = "dw.dim_country"
FACT_SALES = "dw.fact_sales"
REVIEWER_DAYS = "dw.reviewer_days"
DIM_REVIEWER_HISTORY = "dw.dim_reviewer_history"
