"""Read and write the order table in a relational database over JDBC."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.errors import InvalidSourceError, ReconciliationError
from shelfcast.functions.columns import expr_map
from shelfcast.operators.filters import filter_valid_demand
from shelfcast.sources import files
from shelfcast.sources.order_table import reconcile
from shelfcast.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.shelfcast.jdbc.url"
CONNECTIONS_SETTING = "spark.shelfcast.jdbc.connections"
DEFAULT_CONNECTIONS = 8

# Tables created by this module get numeric helper columns. Hashes let the database index and filter
# text of any length without string comparisons, since collation and quoting rules vary by vendor.
# The slot is the JDBC partition column; it spreads any subset of rows evenly across connections.
_CATEGORY_HASH = "category_hash"
_SLOT = "read_slot"
_SLOTS = 1024
_HASH_SOURCE_COLUMNS = {
    _CATEGORY_HASH: "category_name",
    "mode_hash": "shipping_mode",
    "status_hash": "order_status",
}
_HELPER_COLUMNS = (*_HASH_SOURCE_COLUMNS, _SLOT)
_INDEXES = {
    "category_date": (_CATEGORY_HASH, "order_date"),
    "mode_status": ("mode_hash", "status_hash"),
    "slot": (_SLOT,),
}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table of order lines. ``options`` holds extra JDBC options, such as the user.

    Externally created tables are also supported. They are filtered in Spark, and read in parallel
    if ``options`` specifies a ``partitionColumn`` and its bounds.
    """

    url: str = field(repr=False)
    table: str = "orders"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = 1_000

    def reload(self, lines_df: DataFrame) -> None:
        """Create or truncate the table, insert the order lines and reconcile the row count.

        Each task commits its own inserts. If an executor is lost just after a commit, the retried
        task inserts duplicates, so a row count mismatch triggers one retry of the full load.
        """
        spark = lines_df.sparkSession
        self._require_truncation(spark)
        target_columns = self._stored_columns(spark) or [
            *lines_df.columns,
            *_HELPER_COLUMNS,
        ]
        columns = {name.lower() for name in target_columns}
        if missing_columns := [
            name for name in lines_df.columns if name.lower() not in columns
        ]:
            raise InvalidSourceError(
                f"{self.table} lacks the columns {', '.join(missing_columns)}"
            )
        exprs = {
            name: f"xxhash64({source})"
            for name, source in _HASH_SOURCE_COLUMNS.items()
            if source in lines_df.columns
        }
        exprs[_SLOT] = f"int({_SLOTS} * rand(0))"
        # The cast makes the columns nullable, so other clients can omit them on insert.
        helper_exprs = {
            n: f"try_cast(string({exprs[n]}) AS BIGINT)" for n in exprs if n in columns
        }
        output_df = lines_df.withColumns(expr_map(**helper_exprs))
        row_count = lines_df.count()
        try:
            self._replace_rows(output_df, row_count)
        except ReconciliationError as error:
            log.warning("%s; loading once more", error)
            self._replace_rows(output_df, row_count)

    def read(self, spark: SparkSession, category: str | None = None) -> DataFrame:
        """Read the order lines, optionally filtered to an exact ``category`` match."""
        df = self._load(spark)
        if {_CATEGORY_HASH, _SLOT} <= set(df.columns):
            source = (
                self.table if category is None else self._candidates(spark, category)
            )
            partition_options = {
                "partitionColumn": _SLOT,
                "lowerBound": 0,
                "upperBound": _SLOTS,
            }
            df = self._load(spark, dbtable=source, **partition_options).drop(
                *_HELPER_COLUMNS
            )
        return df if category is None else df.filter(col("category_name") == category)

    def read_demand(self, spark: SparkSession, category: str) -> DataFrame:
        """Read the order lines that count as valid demand for one category."""
        return filter_valid_demand(self.read(spark, category))

    def ensure_indexes(self, spark: SparkSession) -> list[str]:
        """Create missing indexes and return their names. A failed creation only logs a warning."""
        column_map = {name.lower(): name for name in self._load(spark).columns}
        dialect = self._dialect(spark)
        created_indexes = []
        settings = {key: str(value) for key, value in self._connection().items()}
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(spark._jvm.PythonUtils.toScalaMap(settings))
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            existing_indexes = self._index_names(connection)
            for suffix, keys in _INDEXES.items():
                name = f"{self.table.rpartition('.')[2]}_by_{suffix}".lower()
                # Externally created tables have no hash columns, so index the source text columns.
                columns = [
                    column_map.get(key) or column_map.get(_HASH_SOURCE_COLUMNS.get(key))
                    for key in keys
                ]
                if name in existing_indexes or not columns[0]:
                    continue
                quoted = ", ".join(map(dialect.quoteIdentifier, filter(None, columns)))
                try:
                    with closing(connection.createStatement()) as statement:
                        statement.executeUpdate(
                            f"CREATE INDEX {name} ON {self.table} ({quoted})"
                        )
                    created_indexes.append(name)
                except Py4JJavaError as error:
                    log.warning(
                        "the index %s was not created: %s", name, error.java_exception
                    )
        return created_indexes

    def _index_names(self, connection) -> set[str]:
        table = self.table.rpartition(".")[2]
        names = set()
        for table_name in {table, table.upper(), table.lower()}:
            result_set = connection.getMetaData().getIndexInfo(
                None, None, table_name, False, True
            )
            while result_set.next():
                names.add((result_set.getString("INDEX_NAME") or "").lower())
        return names

    def _replace_rows(self, df: DataFrame, expected_count: int) -> None:
        writer = df.write.format("jdbc").options(**self._connection())
        writer.save(mode="overwrite", truncate=True, batchsize=self.batch_size)
        reconcile(self.read(df.sparkSession), expected_count)

    def _load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        """Read without predicate pushdown, since the database collation may differ from Spark's."""
        reader = spark.read.format("jdbc").options(
            **self._connection(), pushDownPredicate=False
        )
        return reader.load(**options)

    def _candidates(self, spark: SparkSession, category: str) -> str:
        category_hash = spark.sql("SELECT xxhash64(:name)", {"name": category}).first()[
            0
        ]
        column = self._dialect(spark).quoteIdentifier(_CATEGORY_HASH)
        # Rows inserted by other clients have a null hash.
        predicate = f"{column} = {category_hash:d} OR {column} IS NULL"
        return f"(SELECT * FROM {self.table} WHERE {predicate}) candidates"

    def _stored_columns(self, spark: SparkSession) -> list[str] | None:
        """Return the table's column names, or None if it cannot be read.

        Any read error other than a missing table will also fail the subsequent write.
        """
        try:
            return self._load(spark).columns
        except (Py4JJavaError, PySparkException):
            return None

    def _connection(self) -> dict[str, str | int]:
        table_options = {
            "url": self.url,
            "dbtable": self.table,
            "numPartitions": self.connections,
        }
        return {"fetchsize": self.batch_size, **self.options, **table_options}

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _require_truncation(self, spark: SparkSession) -> None:
        """Raise if the dialect cannot truncate safely, as Spark would silently drop the table."""
        cascades = self._dialect(spark).isCascadingTruncateTable()
        if cascades.isEmpty() or cascades.get():
            raise ValueError(
                "Spark cannot empty a table of this database without dropping it"
            )


def configured_database(spark: SparkSession, table: str = "orders") -> DatabaseTable:
    """Return the order table at the JDBC URL configured on the session.

    If no URL is set, local mode falls back to Spark's embedded Derby database, stored in the
    scratch folder. Only one process can open that database, so it cannot be used on a cluster.
    """
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    if url := spark.conf.get(URL_SETTING, None):
        return DatabaseTable(url, table, connections=connections)
    sc = spark.sparkContext
    scheme, _, folder = files.qualify_path(spark, get_shared_folder(spark)).partition(
        ":"
    )
    if sc.master.partition("[")[0] != "local" or scheme != "file":
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    db_path = files.join_path(folder, "shelfcast", f"database-{sc.applicationId}")
    return DatabaseTable(
        f"jdbc:derby:{db_path};create=true", table, connections=connections
    )
