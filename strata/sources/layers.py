"""Catalog-backed layers with staged, all-or-nothing refreshes.

A layer is a catalog database of external Parquet tables, and a manifest that
names the folder of each table's current rows.  New rows are first written to
fresh folders; then one new manifest replaces the one before it, so readers see
all tables of a refresh or none.  Catalog tables follow the manifest: a job that
stops while it repoints them is finished by the next one that reads views or
writes tables.  Folders of earlier runs stay for the operator to expire.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import WIDTHS
from strata.session import shared_root

LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass
class LoadLog:
    """Elapsed time and written rows per table, as a job reports them."""

    entries: list[tuple] = field(default_factory=list)

    def add(self, layer: str, table: str, started: float, ended: float, rows: int | None) -> None:
        import datetime as dt

        self.entries.append(
            (
                layer,
                table,
                dt.datetime.fromtimestamp(started, dt.timezone.utc),
                dt.datetime.fromtimestamp(ended, dt.timezone.utc),
                round(ended - started, 3),
                rows,
            )
        )

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.entries, LOG_SCHEMA)


def _ddl(schema: T.StructType, widths: Mapping[str, int] | None = None) -> str:
    """Column definitions; text columns with a declared width are ``varchar``."""
    types = {name: f"varchar({width})" for name, width in (widths or {}).items()}
    return ", ".join(f"`{f.name}` {types.get(f.name, f.dataType.simpleString())}" for f in schema.fields)


@dataclass(frozen=True)
class Warehouse:
    """Storage root plus the catalog database of each layer."""

    spark: SparkSession
    root: str
    databases: Mapping[str, str] = field(
        default_factory=lambda: {"bronze": "bronze", "silver": "silver", "gold": "gold"}
    )
    # Folders that this object has written.
    written: list[str] = field(default_factory=list, compare=False, repr=False)

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, **databases: str) -> Warehouse:
        """The warehouse under ``root`` (default: below the shared checkpoint folder)."""
        root = root or f"{shared_root(spark)}/strata/warehouse"
        dbs = {"bronze": "bronze", "silver": "silver", "gold": "gold"}
        dbs.update(databases)
        return cls(spark, root.rstrip("/"), dbs)

    # -- names -----------------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        return f"`{self.databases[layer]}`.`{table}`"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.databases[layer]}`")

    def exists(self, layer: str, table: str) -> bool:
        return table in self.manifest(layer)[1] or self._in_catalog(layer, table)

    def _in_catalog(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.databases[layer]}.{table}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.tables(layer, [table])[table]

    def tables(self, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Several tables as one manifest has them: all from before a refresh, or all from after it."""
        _, current = self.manifest(layer)
        if not set(tables) <= set(current):
            # Views read other tables by name.
            for other in self.databases:
                self.sync_catalog(other)
        return {t: self._stored(*current[t]) if t in current else self.spark.table(self.name(layer, t)) for t in tables}

    def _stored(self, path: str, schema: T.StructType) -> DataFrame:
        # Appended batches lie in subfolders of the table's folder.
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    # -- manifests -------------------------------------------------------
    def _manifests(self, layer: str):
        return self._files(f"{self.root}/_manifests/{self.databases[layer]}")

    def manifest(self, layer: str) -> tuple[int, dict[str, tuple[str, T.StructType]]]:
        """The number of the latest manifest, and the folder and layout of each table in it."""
        folder, files = self._manifests(layer)
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        latest = max((int(n) for n in names if n.isdigit()), default=0)
        if not latest:
            return 0, {}
        source = files.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{latest:012d}"))
        try:
            tables = json.loads(bytes(source.readAllBytes()).decode())
        finally:
            source.close()
        return latest, {t: (e["path"], T.StructType.fromJson(e["schema"])) for t, e in tables.items()}

    def publish_all(self, layer: str, staged: Mapping[str, tuple[str, T.StructType]]) -> None:
        """Make the given folders the current rows of their tables, all in one step."""
        folder, files = self._manifests(layer)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        while True:
            latest, tables = self.manifest(layer)
            tables.update(staged)
            content = {t: {"path": p, "schema": schema.jsonValue()} for t, (p, schema) in tables.items()}
            draft = path(folder, f"draft-{uuid.uuid4().hex}")
            target = files.create(draft)
            target.write(json.dumps(content).encode())
            target.close()
            final = path(folder, f"{latest + 1:012d}")
            # Another job may have taken the number: then its tables are taken up, and the next number is tried.
            if not files.exists(final) and files.rename(draft, final):
                break
            files.delete(draft, False)
        self.sync_catalog(layer)

    def sync_catalog(self, layer: str) -> None:
        """Point the layer's catalog tables at the folders that the manifest names."""
        _, tables = self.manifest(layer)
        if tables:
            self.ensure_layer(layer)
        for table, (path, schema) in tables.items():
            self._repoint(layer, table, path, schema)

    # -- storage ---------------------------------------------------------
    def new_location(self, layer: str, table: str) -> str:
        path = f"{self.root}/{layer}/{table}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        self.written.append(path)
        return path

    def stage(self, df: DataFrame, layer: str, table: str) -> tuple[str, int]:
        """Write ``df`` to a new folder; return the folder and the rows written."""
        path = self.new_location(layer, table)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return path, int(obs.get["rows"])

    def publish(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        """Make ``path`` the current rows of one table (creating the table if needed)."""
        self.publish_all(layer, {table: (path, schema)})

    def _repoint(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        name = self.name(layer, table)
        if self._in_catalog(layer, table):
            if _ddl(self.spark.table(name).schema) == _ddl(schema):
                if self._catalog_location(layer, table).rstrip("/").rsplit("/", 1)[-1] != path.rsplit("/", 1)[-1]:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            # A new layout needs a new definition; the old rows' folder stays.
            self.spark.sql(f"DROP TABLE {name}")
        self._create(layer, table, path, schema)

    def _create(self, layer: str, table: str, path: str, schema: T.StructType) -> None:
        columns = _ddl(schema, WIDTHS.get(layer, {}).get(table))
        # Appended batches lie in subfolders of the table's folder.
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, table)} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")

    def location(self, layer: str, table: str) -> str:
        """The folder that holds the table's current rows."""
        return self.manifest(layer)[1][table][0]

    def _catalog_location(self, layer: str, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def append_batch(self, df: DataFrame, layer: str, table: str, batch: str) -> DataFrame:
        """Add ``df`` to the table as the batch of that name; return the stored batch.

        A batch written again replaces itself, so a replay adds nothing.
        """
        path = f"{self.location(layer, table)}/{batch}"
        df.write.mode("overwrite").parquet(path)
        if self._in_catalog(layer, table):
            self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")
        return self.spark.read.schema(df.schema).parquet(path)

    def full_refresh(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace a table's rows with ``df``; return the stored rows."""
        path, _ = self.stage(df, layer, table)
        self.publish(layer, table, path, df.schema)
        return self.spark.read.parquet(path)

    def refresh_all(
        self, frames: Mapping[str, DataFrame], layer: str, log: LoadLog | None = None
    ) -> dict[str, str]:
        """Stage every table, then publish all of them in one step.

        If any staged write fails, no table of the layer changes.
        """
        staged: dict[str, tuple[str, T.StructType]] = {}
        for table, df in frames.items():
            started = time.time()
            path, rows = self.stage(df, layer, table)
            if log is not None:
                log.add(layer, table, started, time.time(), rows)
            staged[table] = (path, df.schema)
        self.publish_all(layer, staged)
        return {t: p for t, (p, _) in staged.items()}

    def recreate_tables(self, layer: str, schemas: Mapping[str, T.StructType]) -> None:
        """Drop the layer's tables if present and create them empty."""
        self.ensure_layer(layer)
        staged = {}
        for table, schema in schemas.items():
            staged[table] = (self.new_location(layer, table), schema)
            self.spark.createDataFrame([], schema).write.parquet(staged[table][0])
        for table in schemas:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.publish_all(layer, staged)

    def _files(self, path: str):
        """The folder as Hadoop sees it, with its file system."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def older_versions(self, layer: str, table: str) -> list[str]:
        """Folders of the table that no longer hold its current rows."""
        folder, files = self._files(f"{self.root}/{layer}/{table}")
        current = self.location(layer, table).rsplit("/", 1)[1]
        return [f"{self.root}/{layer}/{table}/{f.getPath().getName()}"
                for f in files.listStatus(folder) if f.getPath().getName() != current]

    def delete_own_versions(self, layer: str, table: str) -> None:
        """Delete the older versions that this object has written, and no others."""
        for path in set(self.older_versions(layer, table)).intersection(self.written):
            folder, files = self._files(path)
            files.delete(folder, True)

    def create_or_replace_view(self, layer: str, view: str, sql: str) -> None:
        for other in self.databases:
            self.sync_catalog(other)
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")


def column_profile(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and non-NULL values per stored table and column.

    One aggregation per table (a single scan each), unpivoted to
    ``(table_name, column_name, row_count, non_null)``.
    """
    parts = []
    for table, df in stored.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
        )
        stack = ", ".join(f"'{c}', nn_{i}" for i, c in enumerate(cols))
        parts.append(
            agg.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(cols)}, {stack}) AS (column_name, non_null)",
                "row_count",
            ).select("table_name", "column_name", "row_count", "non_null")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
