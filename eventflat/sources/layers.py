"""Tables kept in layers, for jobs that apply many small batches to a large table.

Each write adds a layer, which holds only the rows that its batch brings, so its cost follows the batch and not the table.  A
snapshot is the table's first state with the layers written up to then; readers merge them by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflat.sources.tables import SnapshotTable

#: The number of the layer that a row comes from; later layers have greater numbers.
LAYER = "__eventflat_layer"


class LayeredTable:
    """The layers in ``root``; ``merge`` makes the table from them.

    ``in_force`` gives the numbers of the layers that count, for writers that commit elsewhere; by default all complete ones do.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        in_force: Callable[[], list[int]] | None = None,
    ):
        self.spark = spark
        self.merge = merge
        self.files = SnapshotTable(spark, root)
        self.in_force = in_force or self.files.complete_versions

    def write(self, rows: DataFrame, note: dict | None = None) -> int:
        """Add a layer and return its number."""
        self.files.write(rows, note=note)
        return self.files.last_note["version"]

    def layers(self, numbers: list[int]) -> DataFrame:
        """The rows of some layers, which all have the same columns, with ``LAYER``."""
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        read = self.spark.read.parquet(*[self.files.path_of(number) for number in numbers])
        return read.select("*", F.substring(folder, 2, 20).cast("long").alias(LAYER))

    def read(self) -> DataFrame:
        """The whole table as of the newest layer in force; there must be one."""
        return self.merge(self.layers(self.in_force()))
