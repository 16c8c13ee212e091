"""Predefined queries over a data directory.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables of
``schema.TABLE_SCHEMAS``. Additional arguments default to the values of the standard run. Queries
that publish output write it to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with reference implementations in plain DuckDB SQL,
written for clarity rather than scale. The tests compare the two.
"""

from datetime import datetime

# Default as-of timestamp for measuring the age of saved files.
PLANNING_TIME = datetime(2026, 1, 1)
