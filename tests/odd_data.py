"""Generate an edge-case dataset for the queries. All data, including malformed text, is synthetic.

Values are sampled from short lists, so duplicate rows, ties and skewed groups occur naturally.
"""

import gzip
import math
import random
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq

from arpent.bronze.manifests import MANIFEST_KEYS
from arpent.sources.tables import INPUT_TABLES
from tests.support import make_arrow_table, make_gzipped_csv

INGEST_IDS = ["2025-04-14T054210Z", "2025-10-20T060233Z", "2026-04-13T055847Z"]
YEARS = [2021, 2023, 2024]
VERSIONS = [
    *product(["01"], YEARS, INGEST_IDS[1:]),
    *product(["2A"], YEARS[1:], INGEST_IDS[:1]),
    *product(["75"], [2024], INGEST_IDS),
]
COMMUNES = ["001", "001", "001", "002", "003", "999"]
COMMUNE_NAMES = [
    "Aubé",
    "Aubé",
    "Aubé",
    "Aubé",
    "AUBÉ",
    " Aubé",
    'L\'"Île", basse',
    "\U0001f3e0",
    "",
]
PROPERTY_TYPES = [
    "Maison",
    "Maison",
    "Maison",
    "Appartement",
    "Appartement",
    "maison",
    "",
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    deed_lines = [_make_deed_line(rng, line_id) for line_id in range(1500)]
    monthly_rows = [_make_monthly_row(rng) for _ in range(1500)]
    silver_rows = [_make_silver_line(rng) for _ in range(1500)]
    unversioned_rows = [row | {"dep": "", "ingest_id": ""} for row in monthly_rows[:20]]
    tables = {
        "source_files": _make_source_files(deed_lines),
        "national_files": _make_national_files(deed_lines),
        "deed_lines": deed_lines,
        "silver_lines": silver_rows + silver_rows[:100],
        "silver_legacy": silver_rows[:50],
        "gold_months": _make_gold_monthly_rows(monthly_rows),
        "price_months": monthly_rows + monthly_rows[:100] + unversioned_rows,
        "communes": [
            ("01001", "Aubé", "01", 100, "01002"),
            ("01002", "Aubé", "01", 0, "01003"),
            ("01003", "Autre", "01", None, "01777"),
            ("2A001", "Aubé", "2A", -5, "2A002"),
            ("2A002", "Aubé", "2A", 7, "2A001"),
            ("2A003", "Aubé", "2A", 7, "2A001"),
            ("75001", "Aubé", "75", 2000000, None),
            ("75002", "Aubé", "75", 9, "75002"),
            ("75003", "Autre", "75", 9, None),
            ("971001", "Déserte", "971", 3, "75001"),
        ],
        "departments": [
            ("01", "Un", "Est", "rural"),
            ("2A", "Deux", None, "coastal"),
            ("75", "Trois", "Est", None),
            ("971", "Quatre", "Loin", "coastal"),
        ],
        "load_scopes": [
            *VERSIONS[1:4],
            *VERSIONS[-2:],
            VERSIONS[1],
            ("2A", 2023, INGEST_IDS[2]),
        ],
        "run_requests": _make_run_requests(),
        "ingest_manifests": _make_manifests(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
        )


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _make_deed_line(rng, line_id):
    dep, year, ingest_id = rng.choice(VERSIONS)
    day = f"{year}-{rng.choice([1, 3, 8, 12]):02d}-0{rng.randint(1, 2)}"
    edge_dates = (
        f" {day}\t",
        f"{day}T10:00",
        f"{year}",
        f"{year}-3",
        f"{year}-02-30",
        "05/03/2024",
    )
    edge_numbers = (
        None,
        "0",
        "-50",
        " 1e2 ",
        "+80.",
        "80,5",
        "80 m2",
        "NaN",
        "80d",
        "0x50",
    )
    return {
        "line_id": line_id,
        "ingest_id": ingest_id,
        "file_year": year,
        "id_mutation": _maybe_edge_case(
            rng, f"{year}-{rng.randrange(150)}", "large", "large", None
        ),
        "date_mutation": _maybe_edge_case(rng, day, *edge_dates, "2019-01-01", None),
        "nature_mutation": _maybe_edge_case(rng, "Vente", "Echange", None),
        "valeur_fonciere": _maybe_edge_case(
            rng, str(rng.randint(1, 9) * 80000), *edge_numbers
        ),
        "adresse_nom_voie": rng.choice(
            ["RUE A", ' "B", C ', "D\\", "E\nF", "G\r\nH", "", None]
        ),
        "code_commune": _maybe_edge_case(rng, dep + rng.choice(COMMUNES), None),
        "nom_commune": _maybe_edge_case(rng, rng.choice(COMMUNE_NAMES), None),
        "code_departement": _maybe_edge_case(
            rng, dep, f" {dep}\t", "1", "2a", " ", None
        ),
        "id_parcelle": _maybe_edge_case(rng, f"P{rng.randrange(4)}", None),
        "type_local": _maybe_edge_case(rng, rng.choice(PROPERTY_TYPES), None),
        "surface_reelle_bati": _maybe_edge_case(
            rng, rng.choice(["80", "100"]), *edge_numbers
        ),
        "nombre_pieces_principales": _maybe_edge_case(
            rng, str(rng.randint(1, 7)), *edge_numbers
        ),
        "surface_terrain": _maybe_edge_case(
            rng, rng.choice(["400", "1000"]), *edge_numbers
        ),
        "longitude": _maybe_edge_case(
            rng, str(rng.randint(-4, 4) / 128), "181", "2,3", None
        ),
        "latitude": _maybe_edge_case(
            rng, str(44 + rng.randint(-2, 2) / 128), "-91", None
        ),
    }


def _make_silver_line(rng):
    dep, year, ingest_id = rng.choice(VERSIONS)
    edge_numbers = (None, 0.0, -0.0, -50.0, math.nan, math.inf)
    return {
        "date_mutation": date(year, rng.choice([1, 3, 12]), 1),
        "valeur_fonciere": _maybe_edge_case(
            rng, rng.randint(1, 9) * 8e4, 2e4, 2e6, *edge_numbers
        ),
        "code_commune": _maybe_edge_case(rng, dep + rng.choice(COMMUNES), None),
        "nom_commune": _maybe_edge_case(rng, rng.choice(COMMUNE_NAMES[:-1]), None),
        "type_local": _maybe_edge_case(rng, rng.choice(PROPERTY_TYPES[:-1]), None),
        "surface_reelle_bati": _maybe_edge_case(
            rng, rng.choice([50.0, 100.0]), *edge_numbers
        ),
        "dep": dep,
        "annee": year,
        "ingest_id": ingest_id,
    }


def _make_monthly_row(rng):
    dep, year, ingest_id = rng.choice(VERSIONS[:-1])
    price = _maybe_edge_case(
        rng, 1000.0 + 250 * rng.randrange(9), 1000.25, 201.0, 19999.0
    )
    return {
        "code_commune": _maybe_edge_case(rng, dep + rng.choice(COMMUNES), ""),
        "nom_commune": rng.choice(COMMUNE_NAMES),
        "annee": year,
        "mois": rng.randint(1, 12),
        "type_local": rng.choice(PROPERTY_TYPES),
        "nb_ventes": _maybe_edge_case(rng, 2025 - year, 3, 20),
        "prix_m2_median": price,
        "prix_m2_p25": price - 0.5,
        "prix_m2_p75": price + 0.5,
        "ingest_id": ingest_id,
        "dep": dep,
    }


def _make_gold_monthly_rows(monthly_rows):
    string_columns = ("code_commune", "nom_commune", "type_local")
    rows_by_key = {
        tuple(row[name] for name in (*string_columns, "dep", "annee", "mois")): row
        for row in monthly_rows[:600]
    }
    return [
        row | {name: row[name] or None for name in string_columns}
        for row in rows_by_key.values()
    ]


def _make_source_files(lines):
    def make_part_file(year, ingest_id, part):
        ingest_lines = [
            x for x in lines if x["file_year"] == year and x["ingest_id"] == ingest_id
        ]
        return (
            ingest_id,
            year,
            f"{year}/piece-{part}",
            make_gzipped_csv(*ingest_lines[part::2]),
        )

    reordered_csv = (
        "\ufeffsurface_reelle_bati,lot,code_departement,Code departement,date_mutation,"
        'valeur_fonciere\r\n50,"a\r\nb",2A, 75 ,2024-07-01,90000\r\n\r\n50,1\r\n'
        "60,,,01,2024-07-02,90000,surplus"
    )
    edge_case_contents = [
        gzip.compress(reordered_csv.encode()),
        gzip.compress(b"code_departement,nom_commune\n75,Caf\xe9\n"),
        gzip.compress(b"code_departement\n"),
        gzip.compress(b"departement\n75\n"),
        gzip.compress(b""),
        b"",
        b"",
        make_gzipped_csv(*lines)[:-20],
    ]
    files = [make_part_file(*key) for key in product(YEARS, INGEST_IDS, (0, 1))]
    files += [
        (INGEST_IDS[2], 2024, "2024/other", content) for content in edge_case_contents
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _make_national_files(lines):
    nonstandard_csv = (
        '\ufeffNo. voie,"Classe énergie, A à G",Code departement,'
        "observations,status,observations\r\n"
        '007,null, 75 ,first,,"a ""b"",\r\nc\\"\r\n\r\n1\r\n NA ,,01\r\n2,B,75,,,"\r",surplus\r\n'
        '3,C,2a\r\n4,D,75,,,"never closed'
    )
    contents = [
        make_gzipped_csv(*lines[:200]),
        gzip.compress(nonstandard_csv.encode()),
        gzip.compress(b"code_departement,code_postal\n"),
        gzip.compress(",".join(f"name {n}" for n in range(45)).encode()),
        b"",
        make_gzipped_csv(*lines)[:-20],
    ]
    files = zip(product(INGEST_IDS, YEARS), contents)
    return [(2000 + n, *key, "all", content) for n, (key, content) in enumerate(files)]


def _make_run_requests():
    departments = [None, "", "all", " 01\t2A  01 "]
    years = [
        None,
        "",
        " , ",
        "2020-2021",
        " 2021 - 2021",
        "2022-2020",
        "2020-",
        "2020,,2020,",
        "x",
    ]
    requested_at = datetime(2025, 3, 30, 2, 30, 59, 999999)
    return [
        (
            request_id,
            requested_at,
            INGEST_IDS[0] if request_id % 2 else None,
            *parameters,
        )
        for request_id, parameters in enumerate(
            product(departments, [None, 2024], years)
        )
    ]


def _make_manifests():
    suffixes = [
        "",
        "kept_rows=0\n",
        "kept_rows=11\n",
        "kept_rows=many\n",
        "no equals sign\nurl=a?b=c\n",
        "year=1999\n",
        "dep=2a",
        "",
        "raw_sha256=other\n",
    ]
    manifests = []
    for (dep, year, ingest_id), suffix in zip(VERSIONS, suffixes):
        fields = dict.fromkeys(MANIFEST_KEYS, 10) | {"dep": dep, "year": year}
        body = "".join(
            f"{k}={v}\n" for k, v in (fields | {"ingest_id": ingest_id}).items()
        )
        path = f"raw/deeds/ingest={ingest_id}/year={year}/dep={{}}/manifest.txt"
        manifests += [
            (path.format(dep), body + suffix),
            (path.format(f"9{dep}"), body[: len(suffix)]),
        ]
    return manifests
