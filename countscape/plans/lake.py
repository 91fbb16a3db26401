"""Data lake layout: raw files and the tables of each layer, all under one base folder.

    BASE/manifest/                    the files to download
    BASE/landing/expression/ID/       the downloaded files of each sample
    BASE/carts/CART/                  sample sheets, clinical exports and metadata
    BASE/LAYER/NAME/                  a versioned table

The first three make up a delivery. Each later delivery stores them in its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countscape.session import new_scratch_path
from countscape.sources import catalog
from countscape.sources.storage import Storage
from countscape.sources.tables import Table

DEFAULT_DATABASE = "countscape"
REGISTERED_LAYERS = ("bronze", "silver", "gold")


class Lake:
    """A data lake whose bronze, silver and gold tables are registered as DATABASE.NAME_LAYER."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        database: str = DEFAULT_DATABASE,
        delivery: str | None = None,
    ):
        self.spark = spark
        self.base = Storage(spark).qualify(base)
        self.database = database
        delivery = Storage(spark).qualify(delivery or base)
        self.manifest = f"{delivery}/manifest"
        self.landing = f"{delivery}/landing"
        self.carts = f"{delivery}/carts"
        catalog.create_database(spark, database, f"{self.base}/database")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch space.

        It uses its own database, so its table names never collide with those of another lake.
        """
        base = new_scratch_path(spark, "lake")
        return cls(spark, base, f"scratch_{base[-12:]}")

    def table(self, layer: str, name: str) -> Table:
        catalog_name = f"{self.database}.{name.replace('-', '_')}_{layer}"
        folder = f"{self.base}/{layer}/{name}"
        return Table(
            self.spark, folder, catalog_name if layer in REGISTERED_LAYERS else None
        )

    def register_tables(self) -> None:
        """Register every stored table. Required for sessions without a persistent catalog."""
        for layer in REGISTERED_LAYERS:
            for name in Storage(self.spark).names_in(f"{self.base}/{layer}"):
                table = self.table(layer, name)
                if table.latest():
                    table.register()

    def publish(
        self, layer: str, name: str, df: DataFrame, inputs: dict[str, int] | None = None
    ) -> Table:
        """Overwrite a table, using the standard commit message."""
        table = self.table(layer, name)
        table.overwrite(df, f"creating-{name}-deltatable", inputs)
        return table
