"""Stored tables under names that every session of the catalog can query.

With a metastore (``spark.sql.catalogImplementation=hive``) the names last and
other applications see them; Spark's own catalog lasts as long as the
application and serves all its sessions.  A session that has read a table
before sees later changes after ``REFRESH TABLE``, and partitions written since
are listed by ``ALTER TABLE ... RECOVER PARTITIONS`` or another registration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partitions: list[str]) -> None:
    """Name the Parquet table at ``path`` and list its partitions in the catalog.

    The declared schema keeps partition values such as hour 05 as text.  A path
    without data becomes an empty table.  A name of other stored files is
    pointed here and the files stay; a table that owns its data is an error.
    """
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.partitionBy(*partitions).parquet(path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table with data of its own")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(partitions)}) "
              f"LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
