"""Generate a small synthetic dataset with many edge-case rows, malformed CSV lines and corrupt payloads."""

import csv
import io
import json
import math
import os
import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from carbon_strata.functions.csv_cells import MISSING_MARKERS
from carbon_strata.schemas import (
    MEASURES,
    MESSAGE,
    PANEL,
    STORED_CLUSTER_STATS,
    STORED_CLUSTERS,
    build_schema,
)
from tests.builders import timestamp_at, make_line_rows, message, assign_message_ids

WIDE_SCHEMA = StructType(
    [
        *PANEL,
        *build_schema(
            coal_mt=DoubleType(), constant=DoubleType(), never_known=DoubleType()
        ),
    ]
)
CSV_LINES_SCHEMA = build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)
SCHEMAS = {
    "emissions_wide": WIDE_SCHEMA,
    "raw_csv_lines": CSV_LINES_SCHEMA,
    "reduced_csv_lines": CSV_LINES_SCHEMA,
    "topic_messages": MESSAGE,
    "stored_clusters": STORED_CLUSTERS,
    "stored_cluster_stats": STORED_CLUSTER_STATS,
}

EDGE_CASE_COUNTRIES = [
    ("Avalon", "AVA"),
    ("avalon", "AVA"),
    (" Avalon ", "AVA"),
    ("Avalon", "ava"),
    ("Caf\u00e9", "CAF"),
    ("Cafe\u0301", "CAF"),
    ('Isle, "Free" State', "ISL"),
    ('\ufeff"', "QUO"),
    ("#1 \\ Back\\", "BCK"),
    ("\uff5e Wide", "WID"),
    ("\U0001f30d" * 100, "GLB"),
    ("x" * 101, "LNG"),
    ("Longcode", "ELEVENCHARS"),
    ("", ""),
    ("NA", "NA"),
    ("Unquoted", "NaN"),
    ("Quoted", '"NaN"'),
    ('"NaN"', "NAN"),
    ("World", None),
    (None, "NUL"),
    (None, None),
]
COUNTRIES = [
    *EDGE_CASE_COUNTRIES,
    *[(f"Plain {index}", f"P{index}") for index in range(20)],
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b"[1, 2]",
    b"heartbeat",
    b"\xff\xfe\x00",
    b'{"country": "A',
]


def write_table(path: Path, rows: Sequence[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_log_file(
    topic_dir: Path, file_index: int, messages: Sequence[Mapping]
) -> None:
    """Add a file to a topic log, setting its modification time so streams read files in index order."""
    path = topic_dir / f"{file_index:03d}.parquet"
    write_table(path, messages, MESSAGE)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def write_empty_tables(data_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", [], schema)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    clusters, stats = _generate_stored_history(rng)
    tables = {
        "emissions_wide": _generate_wide_rows(rng),
        "raw_csv_lines": _generate_csv_lines(
            rng, _generate_wide_rows(rng), WIDE_SCHEMA.names
        ),
        "reduced_csv_lines": _generate_csv_lines(
            rng, _generate_wide_rows(rng), PANEL.names
        ),
        "topic_messages": _generate_messages(rng, _generate_wide_rows(rng)),
        "stored_clusters": clusters,
        "stored_cluster_stats": stats,
    }
    for name, rows in tables.items():
        write_table(
            data_dir / f"{name}.parquet", rng.sample(rows, len(rows)), SCHEMAS[name]
        )
    return str(data_dir)


def _generate_wide_rows(rng: random.Random) -> list[dict]:
    rows = []
    for index, (country, code) in enumerate(COUNTRIES):
        scale = rng.choice([1, 1, 2, 20, 300])
        edge_values = [
            None,
            math.nan,
            0.0,
            -0.0,
            -2.5,
            *([math.inf, -math.inf] if index % 6 == 0 else []),
        ]
        missing_column = {
            26: "gdp",
            27: "gdp",
            28: "co2",
            29: "population",
            31: "co2_per_capita",
        }.get(index)
        years = [1751, 1799, 1800, 1899, 1900, 1949, 1950, *range(1995, 2025), None]
        for year in rng.sample(years, rng.choice([3, 12, 30, 36, 36])):
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                measures = {
                    "population": scale * 1e6 * rng.randint(2, 4),
                    "gdp": (1e16 if index == 25 else scale * 1e9) * rng.randint(1, 6),
                    "co2": scale * rng.randint(1, 12) / 4,
                    "co2_per_capita": rng.randint(1, 9) / 2,
                    "coal_mt": rng.choice([None, rng.random() * 1e-7]),
                    "constant": 0.1,
                }
                measures |= {
                    name: rng.choice(edge_values)
                    for name in MEASURES
                    if rng.random() < 0.12
                }
                measures.pop(missing_column, None)
                rows += [
                    {"country": country, "year": year, "iso_code": code, **measures}
                ] * rng.choice([1, 1, 1, 3])
    hot_key_row = {
        "country": "Avalon",
        "year": 2015,
        "iso_code": "AVA",
        **dict.fromkeys(MEASURES, 1.5),
    }
    return rows + [hot_key_row] * (len(rows) // 2)


def _generate_csv_lines(
    rng: random.Random, rows: Sequence[Mapping], columns: Sequence[str]
) -> list[dict]:
    files = {
        name: [",".join(columns)] for name in ("a.csv", "b.csv", "only_header.csv")
    }
    for row in rows:
        cells = [
            rng.choice(MISSING_MARKERS) if row.get(name) is None else row[name]
            for name in columns
        ]
        if rng.random() < 0.05:
            numeric_edge_cases = [
                "1990.0",
                "1,5",
                "0x10",
                "1d",
                "Infinity",
                "3000000000",
                ".5",
            ]
            cells[rng.choice([1, 4])] = rng.choice(numeric_edge_cases)
        cells = rng.choice(
            [cells[:3], cells[:1], [*cells, ""], [*cells, "see", "note"], *[cells] * 60]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(cells)
        malformed_lines = [
            "",
            " ",
            ",",
            '"Unclosed',
            'Avalon,2001,"AVA',
            '"Closed ""not""',
        ]
        files[rng.choice(["a.csv", "b.csv"])].append(
            rng.choice([*malformed_lines, *[buffer.getvalue()] * 200])
        )
    return make_line_rows(files)


def _generate_messages(rng: random.Random, rows: Sequence[Mapping]) -> list[dict]:
    messages = []
    for row in rows:
        payload = {name: row.get(name) for name in rng.sample(PANEL.names, len(PANEL))}
        payload = {
            name: rng.choice([None, math.nan]) if value is None else value
            for name, value in payload.items()
        }
        type_errors = [
            {"year": "1990"},
            {"year": 1990.0},
            {"year": 2**31},
            {"co2": "1.5"},
            {"gdp": "NaN"},
            {"co2": [1]},
        ]
        payload |= rng.choice([*type_errors, {"note": {"year": 1}}, *[{}] * 150])
        encoded = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        arrived_at = rng.choice([0, 10, 14.999999, 15, 25.000001, 29, 61, 71, 74.5])
        sent_at = rng.choice(
            [None, arrived_at, arrived_at - 0.25, arrived_at - 7200, arrived_at + 3]
        )
        corrupted = rng.choice([*MALFORMED_PAYLOADS, encoded[:-1]])
        producer = rng.choice(
            [None, "Feeder", "feeder", "feeder", f"rare {rng.randrange(150)}"]
        )
        messages.append(
            message(
                corrupted if rng.random() < 0.04 else encoded,
                arrived_at,
                sent_at,
                producer,
            )
        )
    trailing_messages = [
        message(b"heartbeat", 100),
        message({"country": "World", "year": 2000}, 110),
    ]
    return assign_message_ids([*messages, *trailing_messages])


def _generate_stored_history(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def sample_decimal(scale: int = 1) -> Decimal | None:
        return rng.choice(
            [
                None,
                Decimal("-0.0050"),
                *[Decimal(step * scale) / 200 for step in range(1, 9)],
            ]
        )

    countries = [
        (country[:100], code[:10])
        for country, code in COUNTRIES
        if country is not None and code is not None
    ]
    clusters, stats = [], []
    for _ in range(90):
        offset_seconds = rng.choice([0, 1, 4]) * 86_400 + rng.choice(
            [0, 15, 30.000001, 59, 60, 61, 62, 63, 300, 77_399]
        )
        batch = {
            "batch_id": rng.randrange(30),
            "processing_time": timestamp_at(offset_seconds),
        }
        cluster_ids = rng.choice([[0, 1, 2], [0, 1, 2], [1], [-1, 0, 1, 2, 5]])
        for country, code in [
            countries[0],
            *rng.choices(countries, k=rng.choice([0, 3, 8, 25])),
        ]:
            scales = {
                "avg_co2": 1001,
                "avg_co2_per_capita": 101,
                "avg_population": 10**10,
                "avg_co2_recent": 1,
            }
            means = {name: sample_decimal(factor) for name, factor in scales.items()}
            coverage = {
                "data_points": rng.choice([None, 0, 5, 40]),
                "first_year": rng.choice([None, 1900, 1990]),
            }
            row = {
                **batch,
                **means,
                **coverage,
                "avg_gdp": sample_decimal(2 * 10**17),
                "country": country,
                "iso_code": code,
            }
            clusters += [
                {**row, "cluster": rng.choice(cluster_ids)}
                for _ in range(rng.choice([1, 1, 1, 2]))
            ]
        for cluster in rng.sample(cluster_ids, rng.randint(0, len(cluster_ids))):
            metrics = {
                "avg_co2_cluster": sample_decimal(),
                "silhouette_score": (
                    sample_decimal(20) if offset_seconds > 86_000 else None
                ),
            }
            stats.append(
                {
                    **batch,
                    **metrics,
                    "cluster": cluster,
                    "num_countries": rng.randint(1, 6),
                }
            )
    return tuple(
        [{"id": index, **row} for index, row in enumerate(rows)]
        for rows in (clusters, stats)
    )
