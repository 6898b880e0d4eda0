"""Raw tables registered in Spark's catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.paging import get_next_load
from tallybook.session import materialize
from tallybook.sources.folder import Source
from tallybook.sources.schemas import conform_to_source_schema

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogSource(Source):
    """Tables stored as ``<database>.<name>``, in any format that the catalog supports.

    Unlike a folder, the catalog provides bucketing metadata. If orders and their status log are
    bucketed identically by order id, the hold jobs join them without a shuffle.
    """

    spark: SparkSession
    database: str

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents."""
        qualified_name = f"{self.database}.{name}"
        self.spark.catalog.refreshTable(qualified_name)
        return conform_to_source_schema(self.spark.table(qualified_name), name)

    def load(
        self, name: str, after: int | None, through: int | None = None
    ) -> DataFrame:
        """Read the rows with ids in ``(after, through]``, materialized to exclude later inserts."""
        return materialize(get_next_load(self.table(name), after, through)[0])

    def snapshot(self, *names: str) -> list[DataFrame]:
        """Read the tables' current contents. The catalog offers no cross-table consistency."""
        if len(names) > 1:
            logger.warning(
                "the catalog can't freeze %s together; pause their writers", names
            )
        return [self.table(name) for name in names]
