"""Schemas for every layer, as ordered ``name: SQL type`` mappings.

Codes are always strings: department ``01`` differs from ``1``, and ``2A`` is not numeric.
"""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Raw string fields of a deed line, named as in the published files.
RAW_FIELDS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_nom_voie",
    "code_commune",
    "nom_commune",
    "code_departement",
    "id_parcelle",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)
RAW_TEXT = dict.fromkeys(RAW_FIELDS, "string")

# Schema of Spark's ``binaryFile`` source. Any partition columns come after these.
BINARY_FILES = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

DOWNLOADS = {
    "file_id": "bigint",
    "ingest_id": "string",
    "file_year": "int",
    "url": "string",
    "content": "binary",
}

DEED_LINES = {
    "line_id": "bigint",
    "ingest_id": "string",
    "file_year": "int",
    **RAW_TEXT,
}

MANIFESTS = {
    "file_id": "bigint",
    "dep": "string",
    "ingest_id": "string",
    "file_year": "int",
    "url": "string",
    "raw_size_bytes": "bigint",
    "raw_sha256": "string",
    "dep_size_bytes": "bigint",
    "dep_sha256": "string",
    "total_rows_scanned": "bigint",
    "kept_rows": "bigint",
    "generated_utc": "string",
}

SILVER = {
    "date_mutation": "date",
    "valeur_fonciere": "double",
    "code_commune": "string",
    "nom_commune": "string",
    "type_local": "string",
    "surface_reelle_bati": "double",
    "dep": "string",
    "annee": "int",
    "ingest_id": "string",
}

LEGACY_SILVER = {
    name: dtype
    for name, dtype in SILVER.items()
    if name not in ("nom_commune", "ingest_id")
}

MONTHLY_METRICS = {
    "code_commune": "string",
    "nom_commune": "string",
    "annee": "int",
    "mois": "int",
    "type_local": "string",
    "nb_ventes": "bigint",
    "prix_m2_median": "double",
    "prix_m2_p25": "double",
    "prix_m2_p75": "double",
}

GOLD = {"dep": "string", "ingest_id": "string", **MONTHLY_METRICS}

UNVERSIONED_GOLD = {"dep": "string", **MONTHLY_METRICS}

SERVING = {**MONTHLY_METRICS, "ingest_id": "string", "dep": "string"}

YEARLY_METRICS = {
    "dep": "string",
    "nom_commune": "string",
    "code_commune": "string",
    "ingest_id": "string",
    "annee": "int",
    "type_local": "string",
    "nb_ventes_year": "bigint",
    "prix_m2_median_year": "double",
    "prix_m2_p25_year": "double",
    "prix_m2_p75_year": "double",
}

COMMUNES = {
    "code_commune": "string",
    "nom_commune": "string",
    "dep": "string",
    "population": "int",
    "merged_into": "string",
}

DEPARTMENTS = dict.fromkeys(
    ("dep", "dep_name", "region_name", "territory_class"), "string"
)

# The two residential values of ``type_local``.
HOUSE = "Maison"
FLAT = "Appartement"


def to_ddl(columns: ColumnTypes) -> str:
    """Format a column mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
