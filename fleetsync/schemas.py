"""Declared schemas, JSON key aliases and merge columns of the telemetry sync."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared schema of every input table, in column order.
TABLE_SCHEMAS: dict[str, str] = {
    "fleet_vehicle": "vehicle_id bigint, plate string, brand_id bigint, model_id bigint, body_type_id bigint",
    "fleet_brand": "brand_id bigint, brand string",
    "fleet_model": "model_id bigint, model string",
    "fleet_modality": "plate string, modality string, updated_at timestamp_ntz",
    "fleet_body_type": "body_type_id bigint, group_id bigint, body_type string",
    "fleet_group": "group_id bigint, group_name string",
    "status_history": "history_id bigint, plate string, status_id bigint, changed_at timestamp_ntz",
    "fleet_status": "status_id bigint, status string",
    "stats_attempts": (
        "attempt_id bigint, run_date date, plate string, window_start string, window_end string, "
        "attempt int, requested_at timestamp_ntz, http_status int, body string"
    ),
    "telemetry_history": (
        "origem string, ano int, mes int, data_registro date, frota string, placa string, "
        "marca string, modelo string, tracao string, grupo_veiculos string, nota_geral double, "
        "km_total double, velocidade_media double, consumo_total double, "
        "media_computador_bordo double, odometro double"
    ),
}

# The eight tables the roster is built from.
REGISTRY_TABLES = (
    "fleet_vehicle",
    "fleet_brand",
    "fleet_model",
    "fleet_modality",
    "fleet_body_type",
    "fleet_group",
    "status_history",
    "fleet_status",
)

# Columns of the roster, in order.
ROSTER_COLUMNS = ("plate", "brand", "model", "modality", "group_name", "status", "changed_at", "traction")

# Columns of the daily fact and of the consolidated history, in the destination's order.
DAILY_FACT_COLUMNS = (
    "origem",
    "ano",
    "mes",
    "data_registro",
    "frota",
    "placa",
    "marca",
    "modelo",
    "tracao",
    "grupo_veiculos",
    "nota_geral",
    "km_total",
    "velocidade_media",
    "consumo_total",
    "media_computador_bordo",
    "odometro",
)

# Unique key of the consolidated history.
MERGE_KEY = ("placa", "data_registro")

# Columns an upsert refreshes on an existing key, in this order.
REFRESHED_COLUMNS = (
    "origem",
    "marca",
    "modelo",
    "nota_geral",
    "km_total",
    "velocidade_media",
    "consumo_total",
    "media_computador_bordo",
    "odometro",
)

# Columns an upsert keeps from the stored row on an existing key.
KEPT_COLUMNS = ("ano", "mes", "frota", "tracao", "grupo_veiculos")

# JSON keys that may hold the array of daily records, tried in this order.
ENVELOPE_KEYS = ("records", "data")

# JSON keys that may hold a record's day, tried in this order.
DATE_ALIASES = ("date", "startDate", "period", "data")

# JSON keys tried in order for each metric, keyed by the output column.
METRIC_ALIASES: dict[str, tuple[str, ...]] = {
    "km_total": ("totalMileage", "mileage", "distance", "kmTotal"),
    "consumo_total": ("totalConsumption", "consumption", "fuelConsumption"),
    "nota_geral": ("generalScore", "score"),
    "velocidade_media": ("averageSpeed", "avgSpeed"),
    "media_computador_bordo": ("boardComputerAverage", "averageConsumption"),
    "odometro": ("odometer", "endOdometer"),
}
METRIC_COLUMNS = tuple(METRIC_ALIASES)

# Source tag written to the history's origem column.
SOURCE_TAG = "TELEMETRY"
# Traction is not known to the registry; rows carry this placeholder.
TRACTION_PLACEHOLDER = "NÃO INFORMADO"
# Modality of own-fleet vehicles, matched exactly.
OWN_FLEET = "FROTA"
# Vehicle-group substrings that mark trailers, matched case-sensitively.
TRAILER_TERMS = ("SEMI REBOQUE", "SEMI-REBOQUE", "REBOQUE")
# Token an upper-cased status must contain to count as active.
ACTIVE_TOKEN = "ATIVO"
# Status label written by trackers when a trip starts.
ON_TRIP_STATUS = "Ativo em viagem"
# Distances above this are metres and are divided once by the divisor.
DISTANCE_RESCALE_THRESHOLD = 100000.0
DISTANCE_RESCALE_DIVISOR = 1000.0
# Attempts per plate and run before a plate is given up.
MAX_ATTEMPTS = 3
# Rows per commit when upserting into a database.
COMMIT_ROWS = 1000
# Day grain asked of the statistics API.
GROUP_BY = "DAY"


def struct_of(name: str) -> StructType:
    """Return the declared schema of a table as a StructType."""
    return StructType.fromDDL(TABLE_SCHEMAS[name])
