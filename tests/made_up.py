"""Generators for small test input tables. All data, including the deliberately corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from solvara.schema import EXTRACT_COLUMNS, RATIOS, TABLES

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

NOON = datetime(2024, 3, 30, 12)

EDGE_CASE_NUMBERS = [
    " 1.5 ",
    "\t2\x0b",
    "3\n",
    "\r\n-4.25",
    "+.5",
    "5.",
    "1E-2",
    "0." + "3" * 45,
]
MISSING_VALUE_TEXTS = [
    None,
    "",
    " ",
    "?",
    " ?",
    "0",
    " 0",
    "-0",
    "0E0",
    "1e-999",
    "1e999",
    "NaN",
    "-Infinity",
    "n/a",
]
MALFORMED_NUMBERS = [
    "0,5",
    '"1"',
    "1\\",
    "12%",
    "−1",
    "1f",
    "2d",
    "0x1p3",
    "\x011",
    "1 ",
    "1 2",
    ".",
    "1e",
]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLES[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables are empty unless rows are provided."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def cells(
    rng: random.Random, shift: float = 0.0, dirt: float = 0.1
) -> dict[str, str | None]:
    """Generate raw ratio strings, injecting edge-case, missing or malformed values with probability ``dirt``.

    attr5 is constant, attr6 has a very large mean and attr7 is mostly missing.
    """
    values = {name: f"{rng.gauss(shift, 1):.4f}" for name in RATIOS}
    for name in RATIOS:
        if rng.random() < dirt:
            values[name] = rng.choice(
                EDGE_CASE_NUMBERS + MISSING_VALUE_TEXTS + MALFORMED_NUMBERS
            )
    values["attr5"] = rng.choice(["0.1", "1e-1", "0.10", "?" if dirt else ".1"])
    values["attr6"] = f"{10_000 + rng.random():.3f}"
    values["attr7"] = values["attr7"] if rng.random() > 6 * dirt else "?"
    return values


def statements(count: int, bankrupt: int, seed: int = 0) -> list[dict]:
    """Generate distinct statements across three years, labelling the first ``bankrupt`` rows as bankrupt."""
    rng = random.Random(seed)
    return [
        {
            "id": index // 3,
            "year_no": index % 3 + 1,
            "sector_id": rng.choice([1, 1, 1, 2, 3, 99, None]),
        }
        | {"class": int(index < bankrupt)}
        | cells(rng, shift=0.5 * (index < bankrupt), dirt=0.1 * (index % 5 > 0))
        for index in range(count)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables with skewed keys, duplicates, ties, nulls and boundary values."""
    rng = random.Random(1)
    tables = {
        "yearly_ratios": _make_yearly_ratios(rng),
        "extract_lines": _make_extract_lines(rng),
        "filings": _make_filings(rng),
        "outcomes": _make_outcomes(rng),
        "score_log": _make_score_log(rng),
        "sectors": [
            {"sector_id": key, "sector_name": name}
            for key, name in [(1, " Öl "), (2, " Öl "), (3, None)]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_yearly_ratios(rng: random.Random) -> list[dict]:
    rows = statements(150, bankrupt=30)
    rows += [
        rows[1] | {"id": 1000 + index, "year_no": index % 2 + 1} for index in range(12)
    ]
    rows += [
        {"id": 2000 + index, "year_no": 9, "class": code} | cells(rng)
        for index, code in enumerate([None, -1, 9])
    ]
    rows += [
        {"id": -1, "year_no": 1, "class": 1},
        {"id": 2**62, "year_no": 2, "class": 0},
    ]
    rows += [{"id": 2**62 + 1, "year_no": 2, "class": 0} | cells(rng)]
    return rows + [rows[40]] * 90 + rows[:3]


def _make_extract_lines(rng: random.Random) -> list[dict]:
    def make_csv_lines(header: list[str], count: int) -> list[str]:
        lines = []
        for index in range(count):
            fields = cells(rng, dirt=0.02) | {
                "id": rng.choice(
                    [str(index)] * 9 + [" 7 ", "", "+1", "1.0", "9" * 18, "9" * 19, "٣"]
                ),
                "class": rng.choice(["0", "0", "0", "1", " 1\t", "2", "", "01"]),
            }
            line = ",".join(fields.get(name.strip().lower()) or "" for name in header)
            lines.append(line.replace("\n", " ").replace("\r", " "))
        return lines

    standard_header = list(EXTRACT_COLUMNS)
    headers_by_file = {
        "a-1year.csv": standard_header,
        "A-1year.csv": [f" {name.upper()}" for name in standard_header],
        "b 2+%41-2year.csv": rng.sample(standard_header, len(standard_header)),
        "c-3YEAR.csv": [name for name in standard_header if name != "attr37"],
        "_d/4year.csv": standard_header[:-1],
        "e-5year.csv.bak": ["id", "remark", "attr2", "Attr2", "class", "İd", ""],
    }
    lines_by_file = {
        name: [
            ",".join(header),
            *make_csv_lines(header, 90 if header is standard_header else 12),
            None,
            " ",
            ",".join(header),
            "1,2",
        ]
        for name, header in headers_by_file.items()
    }
    lines_by_file |= {
        "null-header.csv": [None, "1,0"],
        "blank-header.csv": [" \t", "1"],
        "header-only.csv": ["id,class"],
        "wide-numbers.csv": [
            "id,class,attr1,attr2",
            f"1,0,{'9' * 400},{'9' * 400}",
            "2,1,1.5,-3",
        ],
    }
    return [
        {"file_name": name, "line_no": 5 + 2 * index, "line_text": text}
        for name, lines in lines_by_file.items()
        for index, text in enumerate(lines)
    ]


def _make_filings(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=40),
    ]
    rows = [
        {
            "filing_id": index,
            "id": rng.choice([45, rng.randrange(40, 70)]),
            "year_no": rng.choice([1, 1, 2]),
        }
        | {"sector_id": rng.choice([1, 2, None]), "received_at": NOON}
        | {"filed_at": rng.choice([None, *(NOON - delay for delay in delays)])}
        | (cells(rng) if index % 9 else {})
        for index in range(80)
    ]
    return rows + rows[:6] + [rows[7]] * 40


def _make_outcomes(rng: random.Random) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(days=3),
        timedelta(days=180),
        timedelta(days=180, microseconds=1),
    ]
    rows = [
        {
            "outcome_id": index,
            "id": rng.choice([45, rng.randrange(35, 70)]),
            "year_no": rng.choice([1, 1, 2]),
        }
        | {
            "class": rng.choice([0, 0, 1, 9, None]),
            "reported_at": NOON + rng.choice([-1, 1]) * rng.choice(offsets),
        }
        for index in range(90)
    ]
    return rows + rows[:10]


def _make_score_log(rng: random.Random) -> list[dict]:
    boundary_scores = [
        0.0,
        -0.0,
        0.5,
        1.0,
        0.07,
        0.29,
        0.57,
        0.5000000000000001,
        5e-324,
    ]
    score_generators = {
        "smooth": rng.random,
        "Smooth ": rng.random,
        "ties": lambda: rng.choice(boundary_scores),
        "narrow": lambda: 0.5 + rng.random() * 1e-12,
        "broken": lambda: rng.choice(
            [None, float("nan"), -1.0, 55.0, float("inf"), 0.3]
        ),
        "\U0001f4c9 never bankrupt": rng.random,
        "Ａlways bankrupt": lambda: 0.25,
        None: rng.random,
    }
    labels_by_model = {"\U0001f4c9 never bankrupt": [0], "Ａlways bankrupt": [1]}
    return [
        {
            "score_id": index,
            "model_name": model,
            "case_id": rng.choice([0, rng.randrange(150), rng.randrange(150)]),
        }
        | {
            "sector_id": rng.choice([1, 1, 1, 2, 99, None]),
            "score": score_generators[model](),
        }
        | {
            "scored_at": rng.choice(
                [None, NOON, datetime(2024, 3, 31, 23, 59, 59), datetime(2024, 4, 1)]
            )
        }
        | {"label": rng.choice(labels_by_model.get(model, [0, 0, 0, 1, 1, -1, None]))}
        for index, model in enumerate(rng.choices(list(score_generators), k=2000))
    ]
