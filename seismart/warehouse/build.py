"""Build and open the persisted star schema.

Every warehouse supports updates (see ``incremental``), queries, audits and publishing, regardless
of how its facts were loaded. The fact table and the time dimensions are partitioned by month.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.utc import utc_date
from seismart.operators.audits import (
    find_foreign_key_violations,
    null_report,
    table_summary,
)
from seismart.operators.star import DimensionJoin, star_join
from seismart.runtime import run_concurrently, scratch_scope
from seismart.sources import files
from seismart.sources.inputs import RECORDINGS
from seismart.sources.parquet import write_table
from seismart.sources.stored import UNPARTITIONED, StoredTable, month_partitioning
from seismart.warehouse import cube, dimensions
from seismart.warehouse.cleaning import ingest_recordings, ingest_registry
from seismart.warehouse.facts import calendar_keys, build_labelled_facts
from seismart.warehouse.labels import (
    FACT_SORT_COLUMNS,
    build_label_dimensions,
    default_label_keys,
)
from seismart.warehouse.schema import (
    CONFIGURATION,
    DATA_OBJECT,
    FACT,
    FACT_COLUMNS,
    LABEL_TABLES,
    MEASUREMENT_ROLES,
    PROVIDER,
    SCHEMAS,
    Table,
)

log = logging.getLogger(__name__)

# JSON manifest of a completed build. The file is empty while a build is in progress.
MANIFEST_NAME = "_WAREHOUSE"
REPORTS_DIR = "_reports"


class IncompleteWarehouseError(RuntimeError):
    """Raised when the last build has not completed, so the tables may be inconsistent."""


def build_star_dimensions(
    recordings: DataFrame, periods: DataFrame
) -> dict[Table, DataFrame]:
    """Build the eleven dimensions that the fact table references by hashed key."""
    return {
        PROVIDER: dimensions.build_provider_dimension(periods),
        CONFIGURATION: dimensions.build_configuration_dimension(periods),
        **{
            role.dates: dimensions.build_date_dimension(recordings, role)
            for role in MEASUREMENT_ROLES
        },
        **{
            role.times: dimensions.build_time_dimension(recordings, role)
            for role in MEASUREMENT_ROLES
        },
        **build_label_dimensions(recordings.sparkSession),
    }


def get_stored_table(spark: SparkSession, folder: str, table: Table) -> StoredTable:
    """Return the ``StoredTable`` for a warehouse table, configured with its keys and partitioning."""
    make_table = partial(StoredTable, spark, folder, table.name, SCHEMAS[table])
    if table == FACT:
        partitioning = month_partitioning(F.col("start_date"))
        return make_table(
            FACT_SORT_COLUMNS,
            partitioning,
            calendar_keys(),
            ["registry_id", "start_ts"],
            default_label_keys(),
        )
    if table == DATA_OBJECT:
        return make_table([table.key])
    for role in MEASUREMENT_ROLES:
        if table == role.times:
            partitioning = month_partitioning(utc_date(F.col("timestamp")))
            return make_table(
                ["timestamp"],
                partitioning,
                dimensions.time_attributes(role),
                ["timestamp"],
            )
    # Rows from the manually maintained registry can share a key, so all columns are needed to identify them.
    all_columns = [column.split()[0] for column in SCHEMAS[table].split(",")]
    return make_table(
        all_columns if table in (PROVIDER, CONFIGURATION) else [table.key],
        UNPARTITIONED,
    )


class Warehouse:
    """A fully built warehouse stored in a folder.

    ``has_data_objects`` is true if it includes the file metadata dimension. ``has_own_ids`` is true if
    its record IDs came from the source listing, so new batches can be distinguished from replayed ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.reports = files.join(folder, REPORTS_DIR)
        manifest = files.read_text(spark, files.join(folder, MANIFEST_NAME))
        if not manifest:
            raise IncompleteWarehouseError(
                f"the last build of {folder} has not finished; run it again"
            )
        self.has_data_objects, self.has_own_ids = map(
            json.loads(manifest).get, ("data_objects", "own_ids")
        )
        self._tables: dict[Table, StoredTable] = {}

    @staticmethod
    def is_at(spark: SparkSession, folder: str) -> bool:
        """Return whether a build has ever been started in the folder."""
        return files.exists(spark, files.join(folder, MANIFEST_NAME))

    @classmethod
    def is_complete(cls, spark: SparkSession, folder: str) -> bool:
        """Return whether the last build in the folder has completed."""
        return cls.is_at(spark, folder) and bool(
            files.read_text(spark, files.join(folder, MANIFEST_NAME))
        )

    @classmethod
    def store(
        cls,
        spark: SparkSession,
        folder: str,
        *builders: Callable[[], Mapping[Table, DataFrame]],
        own_ids: bool,
    ) -> Warehouse:
        """Overwrite tables with the DataFrames returned by ``builders``. Builders and writes run concurrently."""

        def write_tables(
            builder: Callable[[], Mapping[Table, DataFrame]],
        ) -> dict[Table, StoredTable]:
            tables = {
                table: (get_stored_table(spark, folder, table), df)
                for table, df in builder().items()
            }
            run_concurrently(
                spark,
                [
                    partial(stored_table.replace, df)
                    for stored_table, df in tables.values()
                ],
            )
            return {table: stored_table for table, (stored_table, _) in tables.items()}

        manifest_path = files.join(folder, MANIFEST_NAME)
        files.write_text(spark, manifest_path, "")
        results = run_concurrently(
            spark, [partial(write_tables, builder) for builder in builders]
        )
        tables = {
            table: stored_table
            for result in results
            for table, stored_table in result.items()
        }
        files.write_text(
            spark,
            manifest_path,
            json.dumps({"data_objects": DATA_OBJECT in tables, "own_ids": own_ids}),
        )
        warehouse = cls(spark, folder)
        warehouse._tables.update(tables)
        return warehouse

    @classmethod
    def build_from(
        cls,
        recordings: DataFrame,
        periods: DataFrame,
        folder: str,
        data_objects: bool = False,
        own_ids: bool = True,
    ) -> Warehouse:
        """Build the fact table and eleven dimensions from cleaned inputs, overwriting existing tables."""
        builders = [
            lambda: {FACT: build_labelled_facts(recordings, periods)},
            lambda: build_star_dimensions(recordings, periods),
        ]
        if data_objects:
            builders.append(
                lambda: {DATA_OBJECT: dimensions.get_latest_file_metadata(recordings)}
            )
        with scratch_scope():
            return cls.store(
                recordings.sparkSession, folder, *builders, own_ids=own_ids
            )

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        raw_dir: str,
        folder: str,
        strict: bool = False,
        data_objects: bool = False,
    ) -> Warehouse:
        """Build the warehouse from the raw inputs, parsing each input once.

        Parse errors and dimension nulls are reported in ``_reports``. With ``strict``, parse errors fail
        the build before any table is modified. ``data_objects`` adds the file metadata dimension.
        """
        report_dir = files.join(folder, REPORTS_DIR)
        ingest_tasks = [
            partial(ingest, spark, raw_dir, report_dir, strict)
            for ingest in (ingest_recordings, ingest_registry)
        ]
        with scratch_scope():
            inputs = (
                df.drop("unreadable") for df in run_concurrently(spark, ingest_tasks)
            )
            warehouse = cls.build_from(
                *inputs, folder, data_objects, RECORDINGS.has_own_ids(spark, raw_dir)
            )
        dimension_dfs = warehouse.read_all(
            [table for table in warehouse.tables if table != FACT]
        )
        write_table(
            null_report({table.name: df for table, df in dimension_dfs.items()}),
            report_dir,
            "dimension_nulls",
        )
        log.info(
            "stored %d tables in %s; see %s for flaws",
            len(warehouse.tables),
            folder,
            report_dir,
        )
        return warehouse

    @property
    def tables(self) -> list[Table]:
        """The tables in this warehouse."""
        return [
            table for table in SCHEMAS if table != DATA_OBJECT or self.has_data_objects
        ]

    def stored(self, table: Table) -> StoredTable:
        """Return the writable ``StoredTable``, which exposes all stored columns."""
        if table not in self._tables:
            self._tables[table] = get_stored_table(self.spark, self.folder, table)
        return self._tables[table]

    def read(self, table: Table) -> DataFrame:
        """Read a table's current contents, keeping only the star schema columns."""
        df = self.stored(table).read()
        return df.select(*FACT_COLUMNS) if table == FACT else df.drop("record_id")

    def read_all(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Read multiple tables, listing their files concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(self.read, table) for table in tables]
                ),
            )
        )

    def summary(self) -> DataFrame:
        """Return the row, distinct key and null counts for each stored table."""
        table_dfs = self.read_all(self.tables)
        return table_summary(
            {t.name: df for t, df in table_dfs.items()},
            {t.name: t.key for t in table_dfs},
        )

    def dangling_keys(self) -> DataFrame:
        """Return the fact table's foreign key values that have no matching dimension row."""
        dimension_dfs = self.read_all([table for table in self.tables if table != FACT])
        violations = find_foreign_key_violations(
            self.read(FACT), {table.key: df for table, df in dimension_dfs.items()}
        )
        return violations.where("problem = 'missing'").select(
            "key_column", "key_value", "fact_count"
        )

    def links_for(self, attributes: Sequence[str]) -> list[DimensionJoin]:
        """Return the dimension joins needed for ``attributes``. Stored facts already include dates and times."""
        return cube.get_dimension_links(
            self.read_all(
                cube.find_dimensions_with_attributes(
                    attributes, among=(PROVIDER, CONFIGURATION, *LABEL_TABLES)
                )
            )
        )

    def facts_with(self, attributes: Sequence[str]) -> DataFrame:
        """Return the stored facts with ``attributes`` and the ``ano`` and ``mes`` partition columns."""
        return star_join(
            self.stored(FACT).read(with_partitions=True),
            self.links_for(attributes),
            attributes,
        )
