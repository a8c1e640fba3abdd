"""Raw input tables and their declared schemas. Each is stored in a data folder as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismart.functions.parsing import read_instant, read_integer
from seismart.sources import files
from seismart.sources.csv_files import read_csv_header, read_csv
from seismart.sources.parquet import table_path

# Parsers from CSV strings to each declared type. Unparseable values become null.
_TEXT_PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": read_integer,
    "double": lambda text: text.try_cast("double"),
    "timestamp": read_instant,
}


@dataclass(frozen=True)
class InputTable:
    """An input table, stored as ``NAME.parquet`` or ``NAME.csv``; either may be a file or a folder.

    The remaining fields apply only to CSV: ``headers`` maps column names to header names where they
    differ, ``optional`` columns may be missing, a missing ``row_id`` column is generated from the row
    order, and ``csv_alias`` is an alternative file stem.
    """

    name: str
    schema: str
    headers: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    row_id: str | None = None
    csv_alias: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column."""
        return dict(column.split() for column in self.schema.split(","))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared types."""
        return self.typed(self.read_raw(spark, folder))

    def read_raw(
        self, spark: SparkSession, folder: str, malformed: str | None = None
    ) -> DataFrame:
        """Read the declared columns as stored (strings for CSV). See ``read_csv`` for ``malformed``."""
        if path := self._csv_path(spark, folder):
            return self._by_header(
                read_csv(spark, path, self.row_id, malformed), path, malformed
            )
        df = spark.read.schema(self.schema).parquet(table_path(folder, self.name))
        return df.withColumn(malformed, F.lit(None).cast("string")) if malformed else df

    def has_own_ids(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the source provides row IDs. Generated IDs restart in every folder."""
        path = self._csv_path(spark, folder)
        return path is None or self.row_id in map(
            str.lower, read_csv_header(spark, path)
        )

    def _csv_path(self, spark: SparkSession, folder: str) -> str | None:
        if files.exists(spark, table_path(folder, self.name)):
            return None
        for stem in filter(None, (self.name, self.csv_alias)):
            if files.exists(spark, path := files.join(folder, f"{stem}.csv")):
                return path
        raise FileNotFoundError(
            f"{folder} holds neither {self.name}.parquet nor {self.name}.csv"
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the string columns of ``raw_df`` into their declared types."""
        string_columns = {
            name for name, stored_type in raw_df.dtypes if stored_type == "string"
        }
        parsers = {
            name: _TEXT_PARSERS[dtype]
            for name, dtype in self.types.items()
            if dtype != "string"
        }
        return raw_df.withColumns(
            {
                name: parse(F.col(name))
                for name, parse in parsers.items()
                if name in string_columns
            }
        )

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        if not files.exists(spark, table_path(folder, self.name)):
            raise FileNotFoundError(f"{folder} has no {self.name}.parquet to watch")
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = files.join(folder, f"{{{self.name}.parquet}}")
        return (
            spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )

    def _by_header(
        self, df: DataFrame, path: str, extra_column: str | None
    ) -> DataFrame:
        """Select the declared columns and ``extra_column``, if given. For duplicate headers, use the first."""
        actual_headers = [name.lower() for name in df.columns]
        df = df.toDF(*(f"_{index}" for index in range(len(actual_headers))))
        columns, missing = [], []
        for name in filter(None, [*self.types, extra_column]):
            header = self.headers.get(name, name)
            indices = [
                actual_headers.index(alias)
                for alias in (header.lower(), name)
                if alias in actual_headers
            ]
            if indices:
                columns.append(F.col(f"_{indices[0]}").alias(name))
            elif name in self.optional:
                columns.append(F.lit(None).cast("string").alias(name))
            else:
                missing.append(header)
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        return df.select(*columns)


RECORDINGS = InputTable(
    "recordings",
    "record_id bigint, harvest_id bigint, filename string, network string, station string, channel string, "
    "starttime string, endtime string, sampling_rate double, delta double, npts bigint, calib double, "
    "file_format string, title string",
    optional=("harvest_id", "channel", "file_format", "title"),
    row_id="record_id",
    csv_alias="metadatalake",
)

# Maps each column of the manually maintained station spreadsheet to its header.
SHEET_HEADERS = {
    "estacao": "Estação",
    "sigla_da_rede": "Sigla da rede",
    "nome_da_rede": "Nome da Rede",
    "lat": "Lat",
    "lon": "Long",
    "alt": "Alt",
    "localidade": "Localidade",
    "estado": "Estado",
    "sensor": "Sensor",
    "tipo_bb_sp": "Tipo BB SP",
    "sn_sensor": "S/N Sensor",
    "das": "DAS",
    "sn_das": "S/N DAS",
    "data_inicio_greg": "Data Início Greg",
    "data_fim_greg": "Data Fim Greg",
    "ativa": "Ativa",
}
SHEET_SCHEMA = ", ".join(
    f"{name} {'bigint' if name.endswith('_greg') else 'string'}"
    for name in SHEET_HEADERS
)

STATION_REGISTRY = InputTable(
    "station_registry",
    f"registry_id bigint, {SHEET_SCHEMA}",
    headers=SHEET_HEADERS,
    row_id="registry_id",
    csv_alias="data_provider",
)
REGISTRY_REVISIONS = InputTable(
    "registry_revisions",
    f"revision_id bigint, registry_id bigint, change_kind string, {SHEET_SCHEMA}",
    headers=SHEET_HEADERS,
)
HARVESTS = InputTable(
    "harvests",
    "harvest_id bigint, collected_at timestamp, tipo_licenca string, papel_requerido string, "
    "anonimizacao_necessaria string",
)
LICENCES = InputTable("licences", "tipo string, descricao string, link_acesso string")
STATUS_UPDATES = InputTable(
    "status_updates",
    "update_id bigint, filename string, status string, update_date string",
)
WEATHER_SITES = InputTable(
    "weather_sites",
    "site_name string, weather_data string, agency string, lat string, lon string",
)
METADATA_FILES = InputTable("metadata_files", "file_path string, body string")
MAPPING_FILES = InputTable("mapping_files", "file_path string, body string")
MAPPING_RULES = InputTable(
    "mapping_rules",
    "rule_id bigint, source_table string, subj_template string, pred string, obj_kind string, obj_template string, "
    "datatype string, lang string, parent_table string, child_column string, parent_column string",
)
GRAPH_TRIPLES = InputTable(
    "graph_triples",
    "graph_name string, subj string, pred string, obj string, obj_kind string, datatype string, lang string",
)
