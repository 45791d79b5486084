"""A relational warehouse reached by a JDBC URL, loaded in committed batches.

Spark computes each batch exactly as for Parquet (reading the current tables
over JDBC), bulk-loads the rows to staging tables with the JDBC writer, and
then applies them in one database transaction together with the batch
marker: overwrite dimensions by MERGE on their hash key, keep-first
dimensions and facts by INSERT.  A batch whose marker exists is skipped, so a
restart never applies a batch twice.  Needs the database's JDBC driver on the
cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, WAREHOUSE_TABLES
from starloom.plans.warehouse import load

BATCHES = "loader_batches"


class JdbcWarehouse:
    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.props = dict(properties or {})

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.java.util.Properties()
        for k, v in self.props.items():
            p.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, p)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.props)

    def _committed(self, conn, batch_id: int) -> bool:
        st = conn.createStatement()
        try:
            st.executeUpdate(f"CREATE TABLE {BATCHES} (batch_id BIGINT PRIMARY KEY)")
        except Exception:  # the table already exists
            pass
        rs = st.executeQuery(f"SELECT COUNT(*) FROM {BATCHES} WHERE batch_id = {int(batch_id)}")
        rs.next()
        return rs.getLong(1) > 0

    def load_batch(self, messages: DataFrame, batch_id: int) -> bool:
        """Load one batch; False if it was already applied."""
        conn = self._connect()
        try:
            if self._committed(conn, batch_id):
                return False
            stored = {t: self.read(t) for t in WAREHOUSE_TABLES}
            res = load(messages, stored)
            fact_cols = [n for n, _ in FACT_COLUMNS]
            staged = {}
            for dim in DIMENSIONS:
                rows = res.changed[dim.table].unionByName(res.new_rows[dim.table]) \
                    if dim.policy == "overwrite" else res.new_rows[dim.table]
                staged[dim.table] = rows
            staged[FACT_TABLE] = res.new_rows[FACT_TABLE].select(*fact_cols)
            for t, df in staged.items():
                df.write.jdbc(self.url, f"stage_{t}", mode="overwrite",
                              properties={**self.props, "createTableColumnTypes": _varchar_types(df)})
            conn.setAutoCommit(False)
            st = conn.createStatement()
            for dim in DIMENSIONS:
                cols = dim.column_names
                if dim.policy == "overwrite":
                    sets = ", ".join(f"{c} = s.{c}" for c in cols if c != dim.key)
                    st.executeUpdate(
                        f"MERGE INTO {dim.table} t USING stage_{dim.table} s ON t.{dim.key} = s.{dim.key} "
                        f"WHEN MATCHED THEN UPDATE SET {sets} "
                        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
                        f"VALUES ({', '.join('s.' + c for c in cols)})")
                else:
                    st.executeUpdate(f"INSERT INTO {dim.table} ({', '.join(cols)}) "
                                     f"SELECT {', '.join(cols)} FROM stage_{dim.table}")
            st.executeUpdate(f"INSERT INTO {FACT_TABLE} ({', '.join(fact_cols)}) "
                             f"SELECT {', '.join(fact_cols)} FROM stage_{FACT_TABLE}")
            st.executeUpdate(f"INSERT INTO {BATCHES} (batch_id) VALUES ({int(batch_id)})")
            conn.commit()
            return True
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()


def _varchar_types(df: DataFrame) -> str:
    """Text columns as VARCHAR in staging tables (some databases map strings to CLOB)."""
    return ", ".join(f"{f.name} VARCHAR(32672)" for f in df.schema.fields
                     if f.dataType.simpleString() == "string")


__all__ = ["JdbcWarehouse"]
