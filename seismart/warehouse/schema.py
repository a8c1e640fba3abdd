"""Table names, keys and schemas for the warehouse."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A warehouse table. A dimension's ``key`` is also the name of its foreign key in the fact table."""

    name: str
    key: str


@dataclass(frozen=True)
class Role:
    """The timestamp column, date column and role-playing dimensions for a fact's start, end or collection."""

    name: str
    instant: str
    date: str
    times: Table
    dates: Table


PROVIDER = Table("dim_Provedor", "id_provedor")
CONFIGURATION = Table("dim_Configuracao", "id_configuracao")
STATUS = Table("dim_Status", "id_status")
LICENCE = Table("dim_Licenca", "id_licenca")
PERMISSIONS = Table("dim_Permissoes", "id_permissoes")
DATA_OBJECT = Table("dim_ObjetoDados", "id_objeto_dados")
FACT = Table("fact_Medicao", "id_objeto_dados")

START = Role(
    "start",
    "start_ts",
    "start_date",
    Table("dim_TempoInicioMedicao", "id_tempo_inicio_medicao"),
    Table("dim_DataInicioMedicao", "id_data_inicio_medicao"),
)
END = Role(
    "end",
    "end_ts",
    "end_date",
    Table("dim_TempoFimMedicao", "id_tempo_fim_medicao"),
    Table("dim_DataFimMedicao", "id_data_fim_medicao"),
)
COLLECTION = Role(
    "collection",
    "tempo_coleta",
    "data_coleta",
    Table("dim_TempoColeta", "id_tempo_coleta"),
    Table("dim_DataColeta", "id_data_coleta"),
)
MEASUREMENT_ROLES = (START, END)
ROLES = (*MEASUREMENT_ROLES, COLLECTION)

# Fact table columns, in order.
CALENDAR_KEYS = (START.times.key, END.times.key, START.dates.key, END.dates.key)
STATION_KEYS = (PROVIDER.key, CONFIGURATION.key)
LABEL_TABLES = (STATUS, LICENCE, PERMISSIONS, COLLECTION.dates, COLLECTION.times)
LABEL_KEYS = tuple(table.key for table in LABEL_TABLES)
MEASURE_COLUMNS = (
    "tamanho",
    "numero_de_pontos",
    "delta",
    "taxa_de_amostragem",
    "calibracao",
)
FACT_COLUMNS = (
    *CALENDAR_KEYS,
    *STATION_KEYS,
    *LABEL_KEYS,
    *MEASURE_COLUMNS,
    DATA_OBJECT.key,
)

# Stored facts also carry lineage columns and start/end times. These let incremental updates locate affected facts,
# and let queries skip joining the two time dimensions, which are as large as the fact table.
UNLABELLED_FACT_SCHEMA = (
    "id_provedor string, id_configuracao string, tamanho bigint, numero_de_pontos bigint, delta double, "
    "taxa_de_amostragem double, calibracao double, id_objeto_dados string, record_id bigint, registry_id bigint, "
    "network string, station string, start_ts timestamp, end_ts timestamp, start_date date, end_date date"
)
TEMPORAL_COLUMNS = ("start_ts", "end_ts", "start_date", "end_date")

# DDL schema of each stored table.
SCHEMAS = {
    PROVIDER: "estado string, localidade string, cidade string, estacao string, rede string, latitude double, "
    "longitude double, altitude double, pais string, id_provedor string",
    CONFIGURATION: "estacao string, rede string, sensor string, tipo_resposta_sensor string, num_serie_sensor string, "
    "das string, num_serie_das string, data_inicio date, data_fim date, ativa string, id_configuracao string, "
    "id_provedor string",
    **{
        role.dates: f"data date, dia int, mes int, ano int, {role.dates.key} string"
        for role in ROLES
    },
    **{
        role.times: f"timestamp timestamp, hora int, minuto int, segundo int, {role.times.key} string"
        for role in ROLES
    },
    STATUS: "status string, id_status string",
    LICENCE: "tipo string, descricao string, link_acesso string, id_licenca string",
    PERMISSIONS: "papel_requerido string, anonimizacao_necessaria string, id_permissoes string",
    DATA_OBJECT: "id_objeto_dados string, title string, file_format string, channel string, record_id bigint",
    FACT: "".join(f"{key} string, " for key in (*CALENDAR_KEYS, *LABEL_KEYS))
    + UNLABELLED_FACT_SCHEMA,
}


def get_role_by_name(name: str, allowed_roles: tuple[Role, ...] = ROLES) -> Role:
    """Return the role with the given name, or raise ``ValueError`` if it is not in ``allowed_roles``."""
    for role in allowed_roles:
        if role.name == name:
            return role
    raise ValueError(
        f"unknown role {name!r}; use one of {[role.name for role in allowed_roles]}"
    )
