"""Small tables covering the edge cases the jobs must handle. All names, values and corruptions are synthetic."""

import csv
import random

from panelmart.study import (
    LIFE_TOTAL,
    LIVING_CONDITIONS,
    MEASURE_ROUTE,
    PANEL_YEARS,
    POPULATION,
    STUDY_INDICATORS,
    measure_name,
)
from tests.support import (
    LABEL_COLUMNS,
    make_timestamp,
    make_csv_text,
    make_file_row,
    make_panel_row,
    make_revision_row,
)

ONE_LINE_NAMES = [
    "All Reporting Areas",
    "Aland",
    "aland",
    " Aland ",
    "",
    "null",
    'The "Old" Coast, Upper',
    '"',
    "back\\slash\\",
    "#1 ${env:HOME} 100%",
    "Caf\u00e9",
    "Cafe\u0301",
    "\ufeffMarked",
    "\uffe5 last of the basic plane",
    "\U0001f30d beyond it",
    "line\u2028separator\x85",
]
NAMES = [
    *ONE_LINE_NAMES,
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    *(f"Land {i}" for i in range(22)),
]
CODES = [f"ARE{i:04}" for i in range(70)]

CATALOGUE_INDICATORS = [
    *STUDY_INDICATORS,
    POPULATION,
    LIFE_TOTAL,
    "Piped water",
    "piped water",
    'Avg. queue at `one-stop` "desks" ${x} o\'clock',
    "Constant",
    "Never filled",
    "Never reported",
]
INVALID_INDICATOR_NAMES = [
    f" {LIFE_TOTAL}",
    f"{LIFE_TOTAL.upper()}\u00a0",
    f"{LIFE_TOTAL}\u200b",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "raw_panel": _generate_panel_rows(rng),
        "extracted_files": _generate_file_rows(rng),
        "cell_revisions": _generate_revision_rows(rng),
        "measure_requests": _generate_request_rows(rng),
        "countries": _generate_country_rows(rng),
        "indicators": [
            {
                "indicator_code": f"I{i}",
                "indicator_name": name,
                "topic": _get_topic(name),
            }
            for i, name in enumerate(CATALOGUE_INDICATORS)
        ],
    }


def _get_topic(name: str) -> str | None:
    return (
        LIVING_CONDITIONS
        if "water" in name
        else "Health" if name in STUDY_INDICATORS else None
    )


def _generate_values(rng: random.Random, indicator: str | None) -> list[float | None]:
    if indicator in ("Constant", "Never filled"):
        return [0.1 if indicator == "Constant" else None] * len(PANEL_YEARS)
    scale = 1e5 if indicator == POPULATION else 1
    intercept = rng.uniform(62, 76)
    slope = rng.uniform(-0.2, 0.4)
    values = rng.choice(
        [
            *[
                [
                    round(intercept + slope * i + rng.gauss(0, 0.3), 2) * scale
                    for i in range(25)
                ]
            ]
            * 6,
            [70.0] * 25,
            [rng.choice([0.0, -0.0]) for _ in range(25)],
            [-intercept] * 25,
            [rng.choice([69.0, 70.0, 71.0, 700.0]) for _ in range(25)],
        ]
    )
    null_rate = rng.choice([0, 0, 0, 0, 0.05, 0.5, 0.95, 1])
    return [None if rng.random() < null_rate else value for value in values]


def _generate_panel_rows(rng: random.Random) -> list[dict]:
    rows = []
    for name, code in [
        *zip(NAMES, CODES),
        (None, CODES[0]),
        ("Codeless", None),
        ("Stranger", "ZZZ0000"),
    ]:
        for i, indicator in enumerate(
            CATALOGUE_INDICATORS[:-1] + INVALID_INDICATOR_NAMES
        ):
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
                if indicator in CATALOGUE_INDICATORS
                else rng.random() < 0.2
            ):
                codes = {
                    "country_code": (
                        rng.choice([*CODES, None]) if rng.random() < 0.04 else code
                    ),
                    "indicator_code": (
                        rng.choice(["I99", None]) if rng.random() < 0.04 else f"I{i}"
                    ),
                }
                rows.append(
                    make_panel_row(
                        name,
                        indicator,
                        _generate_values(rng, indicator),
                        PANEL_YEARS[0],
                        **codes,
                    )
                )
    rows += rng.choices(rows, k=20) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_header(rng: random.Random) -> list:
    years = list(range(rng.choice([2005, 2011, 2013]), 2025))
    return rng.choice(
        [
            *[[*LABEL_COLUMNS, *years]] * 9,
            [*LABEL_COLUMNS, *years[:-1], ""],
            [*LABEL_COLUMNS[:3], *range(2013, 2025)],
            [*LABEL_COLUMNS, *years, 2025],
            [*LABEL_COLUMNS, 2015, "note", *years],
            [*LABEL_COLUMNS, *years[:-4], *years[-3:], 2025],
            [*LABEL_COLUMNS, *years[:-3], "2022 (est.)", 2023, 2024],
            [*LABEL_COLUMNS, *years[:-3], "", 2023, 2024],
            [*LABEL_COLUMNS, 2023, 2024],
            [*LABEL_COLUMNS[2:], *LABEL_COLUMNS[:2], *years],
            ["Country Name", 2001, "Indicator Name"],
            ["Country Name"],
        ]
    )


def _generate_file_text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [
                None,
                None,
                "",
                "\ufeff",
                "\n\r\n",
                "<html>\n502</html>",
                " \n" + ",".join(LABEL_COLUMNS),
            ]
        )
    header = _generate_header(rng)
    edge_cases = [
        "",
        "..",
        "1,204.5",
        " 1",
        "1.",
        "+1",
        "1e2",
        "-0",
        "007",
        "3000000000",
        "1" + "0" * 19,
        "\u0661",
    ]
    records = [header]
    for _ in range(rng.choice([0, 3, 12, 12])):
        edge_case_rate = rng.choice([0, 0, 0.2])
        cells = [
            rng.choice(edge_cases if rng.random() < edge_case_rate else [68, 69.5, 72])
            for _ in header[4:]
        ]
        record = [
            rng.choice(ONE_LINE_NAMES),
            "7",
            rng.choice([*CATALOGUE_INDICATORS[:4], *INVALID_INDICATOR_NAMES[::3]]),
            "I",
            *cells,
        ]
        bad_records = [
            record[:-3],
            record[:2],
            [*record, 1],
            header,
            records[-1],
            [],
            [" "],
        ]
        records.append(rng.choice([record] * 9 + bad_records))
    dialect = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    }
    text = rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n\n"]) + make_csv_text(
        records, **dialect
    )
    return text[: -rng.randint(2, 90)].rstrip("\r") if rng.random() < 0.3 else text


def _generate_file_rows(rng: random.Random) -> list[dict]:
    folders = [
        "a b",
        "_late",
        "x/.hidden/y",
        "[1]{2}*?",
        "50%+1 %41",
        "year=2024",
        "caf\u00e9",
        "at 10:20",
    ]
    paths = [
        f"{folder}/panel.csv" for folder in folders + [f"office/{i}" for i in range(16)]
    ]
    paths += [
        "panel.csv",
        "x/old_panel.csv",
        "x/panel.csv.bak",
        "x/Panel.csv",
        "old/data.zip",
        "notes.txt.gz",
    ]
    paths += ["data.zip", paths[0]] * 8
    minute_offsets = [0, 20, 20, 40.5, 11_660, 20_159.99, 20_160, 30_000]
    return [
        make_file_row(
            file_id,
            rng.choice(paths),
            _generate_file_text(rng),
            rng.choice(minute_offsets),
            rng.randrange(60),
        )
        for file_id in range(160)
    ]


def _generate_revision_rows(rng: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(500):
        key = (
            rng.choice([*CODES[:5], "ZZZ9999", None]),
            rng.choice(["I2", "I2", "I7", "I5", "I8", "I99", None]),
            rng.choice([1999, 2000, 2013, 2014, 2022, 2023, 2024, 2025, None]),
        )
        # The timestamps span the spring daylight saving transition in New York.
        published_at = 11_600 + 5 * rng.randrange(60)
        received_at = published_at + rng.choice([-5, 0, 20, 20.001, 150])
        value = rng.choice([None, 0.0, 69.99, 70.0, 70.0, 71.5])
        hot_key = (CODES[1], "I2", 2015)
        rows.append(
            make_revision_row(
                revision_id,
                rng.choice([key, key, hot_key]),
                value,
                published_at,
                received_at,
            )
        )
    return rows + rng.choices(rows, k=30) + [rows[0]] * 100


def _generate_request_rows(rng: random.Random) -> list[dict]:
    name = measure_name(LIFE_TOTAL)
    params = [
        name,
        name.upper(),
        f"\t{name}\u00a0\n",
        f"\u3000{name}",
        f"{name}\u200b",
        name[4:],
    ]
    params += [
        "Avg number of infant deaths",
        None,
        "",
        " ",
        "Country",
        " cOUNTRY\u2003",
        "missing",
        "ok",
        "x" * 5000,
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": make_timestamp(
                rng.choice(
                    [-1, 0, 20, 40.49, 59.999, 60, 11_670.01, 11_720, 20_160, 40_000]
                )
            ),
            "caller_id": rng.choice([None, 1, 1, 2, request_id]),
            "route": rng.choice(
                [MEASURE_ROUTE] * 5 + ["/available-data-columns", MEASURE_ROUTE + "/"]
            ),
            "column_param": rng.choice(params),
        }
        for request_id in range(300)
    ]
    return rows + rng.choices(rows, k=20) + [rows[0]] * 100


def _generate_country_rows(rng: random.Random) -> list[dict]:
    """Generate an area hierarchy with cycles of length 7 and 2, a self-reference, a long chain and random trees."""
    parents = [
        *CODES[1:7],
        CODES[0],
        CODES[8],
        CODES[7],
        CODES[9],
        None,
        "ZZZ1234",
        CODES[3],
        *CODES[12:24],
    ]
    parents += [rng.choice(CODES[:i]) for i in range(len(parents), len(CODES))]
    return [
        {
            "country_code": code,
            "country_name": NAMES[i] if i < len(NAMES) - 3 else None,
            "area_kind": rng.choice(["nation", "province", None]),
            "parent_code": parent,
            "continent": rng.choice(["North", "South", None]),
            "income_group": rng.choice(["Low", "High", None]),
        }
        for i, (code, parent) in enumerate(zip(CODES, parents))
    ]
