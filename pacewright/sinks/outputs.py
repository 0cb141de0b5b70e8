"""The output directory for tables, exports and streaming checkpoints."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pacewright.config import Settings
from pacewright.session import get_shared_dir
from pacewright.sinks.table import Table

logger = logging.getLogger(__name__)


class Outputs:
    """The settings' `output_dir`, or a new folder under `spark.checkpoint.dir` if none is set."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._buckets = (
            settings.account_buckets or spark.sparkContext.defaultParallelism
        )
        self.path = (
            settings.output_dir
            or f"{get_shared_dir(spark)}/pacewright-{uuid.uuid4().hex}"
        )
        logger.info("writing to %s", self.path)

    def table(
        self, name: str, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> Table:
        return Table(
            self._spark, f"{self.path}/{name}", partition_by, self._buckets, rebalance
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as a table and return a snapshot that stays readable after later writes."""
        table = self.table(name)
        table.replace_all(df)
        return table.read()
