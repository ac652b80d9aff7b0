"""Small synthetic source tables with edge cases and deliberately malformed data.

They cover nulls in every nullable column, boundary values, near-duplicate spellings, ties, a heavily duplicated
slot, daylight saving time transitions, and files with schema drift or missing headers.
"""

import random
from datetime import date, datetime, time, timedelta

from portillon.functions.parsing import HOUR_SLOTS
from portillon.sources.deliveries import (
    BYTE_ORDER_MARK,
    PROFILE_FILES,
    PUNCTUALITY_FILES,
    STATION_FILES,
)

BIG_ID = 2**53 + 7
STATION_IDS = [1, 1, 1, 2, 2, 5, 10, 0, -5, BIG_ID, 99, None]
LINES = [
    "400",
    "400",
    "400",
    "400",
    "95",
    "95",
    "400 ",
    "0400",
    "",
    "é",
    "\U0001f686",
    "￮",
    "o'k",
    None,
]
DAYS = [date(2025, 1, 18) + timedelta(days=offset) for offset in range(23)]
RARE_DAYS = [
    date(2024, 12, 19),
    date(2024, 12, 20),
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2024, 4, 1),
    None,
]
HOURS = [0, 0, 1, 2, 7, 8, 8, 8, 9, 22, 23, 23, -1, 24, 2**31 - 1, None]
COUNTS = [
    0,
    1,
    900,
    999,
    1000,
    1200,
    4999,
    5000,
    5001,
    5001,
    6000,
    8000,
    -40,
    2**31 - 1,
    -(2**31),
    None,
]
SHARES = [
    0.0,
    0.125,
    0.375,
    0.0025,
    2.99,
    3.0,
    5.0,
    5.01,
    7.0,
    7.01,
    12.5,
    50.0,
    100.0,
    140.5,
    -2.0,
    None,
]
SLOTS = [
    *HOUR_SLOTS[6:11],
    "23H-0H",
    "0H-1H",
    "10H",
    "08H",
    "24H-1H",
    "123H",
    "8h-9h",
    "ND",
    "",
    None,
]
DAY_TYPES = ["JOHV", "JOHV", "JOHV", "SAHV", "SAMEDI", "DIMANCHE", "johv", "", None]
NAMES = ["Gare", "Gare", "gare", "Gare ", "École", "École", 'Le "Pont"', "", None]
RATES = [95.0, 94.9, 80.0, 79.9, 79.9, 91.3, 91.3, 0.0, 100.0, -1.0, 120.0, None]
NUMBER_TEXTS = [
    "91.5",
    "91.5",
    "80",
    "95",
    "79.99",
    " 88.1 ",
    "-3",
    "007",
    "140.25",
] * 2 + [
    *(
        "92,5",
        "1,2,3",
        "91.4 %",
        "n/a",
        "1e2",
        "NaN",
        "+4",
        ".5",
        "5.",
        "7\n",
        "\t7",
        "٧",
        " ",
        "",
        None,
    )
]
MONTH_TEXTS = ["2025-01", "2025-02", "2024-12"] * 4 + [
    "2020-13",
    "2020-00",
    "03/2020",
    "2020-03-15",
    "2020-3",
]
MONTH_TEXTS += [" 2025-01", "2025-01\n", "", None]
ID_TEXTS = [
    "1",
    "1",
    " 2 ",
    "002",
    "7",
    "7",
    "0",
    str(BIG_ID),
    "9" * 18,
    "9" * 19,
    "-5",
    "1.0",
    "3\n",
    "x",
    "",
    None,
]
POSITIONS = ["48.85, 2.35", "0, 0", "-90,180", "90.1, 0", "0, -180.5"]
POSITIONS += ["48,85, 2,35", "48.85", "a, b", " 1 , 2 ", "", None]


def _generate_validations(choice):
    slots = [
        (
            choice(choice([DAYS] * 9 + [RARE_DAYS])),
            choice(HOURS),
            choice(STATION_IDS),
            choice(LINES),
            choice(COUNTS),
        )
        for _ in range(2000)
    ]
    slots += [
        (DAYS[3], 8, 1, "400", choice([5001, 5001, 5001, *COUNTS])) for _ in range(1000)
    ]
    for start_time in (
        datetime(2024, 3, 30, 21),
        datetime(2024, 10, 26, 21),
        datetime(1969, 12, 31, 21),
    ):
        timestamps = [start_time + timedelta(hours=offset) for offset in range(9)]
        slots += [(ts.date(), ts.hour, 2, "95", 7000 + ts.hour) for ts in timestamps]
    delays = [timedelta(hours=hours) for hours in (1, 1, 1, 25, 48, 240)] + [
        timedelta(hours=25, microseconds=1)
    ]
    row_ids = random.Random(1).sample(range(-1000, 2**40), len(slots))

    def generate_arrival_time(day, hour):
        event_time = datetime.combine(
            day or DAYS[0], time(hour if hour in range(24) else 0)
        )
        return event_time + choice(delays)

    return [
        (row_id, *slot, generate_arrival_time(*slot[:2]))
        for row_id, slot in zip(row_ids, slots, strict=True)
    ]


def _generate_delivery_files(choice):
    profile_cols, station_cols, punctuality_cols = (
        list(layout.columns)
        for layout in (PROFILE_FILES, STATION_FILES, PUNCTUALITY_FILES)
    )
    values_by_column = {
        "code_stif_arret": ID_TEXTS,
        "id_station": ID_TEXTS,
        "ArRId": ID_TEXTS,
        "Date": MONTH_TEXTS,
    }
    values_by_column |= {
        "code_stif_trns": LINES,
        "Ligne": LINES,
        "cat_jour": DAY_TYPES,
        "trnc_horr_60": SLOTS,
    }
    headers_by_file = {
        "profils/usual.csv": profile_cols,
        "profils/reversed.csv": profile_cols[::-1],
        "profils/renamed.csv": [
            name.replace("code_stif_arret", "id_station") for name in profile_cols
        ],
        "profils/both ids.csv": ["id_station", *profile_cols, "cat_jour"],
        "profils/narrow.csv": profile_cols[:3],
        "profils/headless.csv": profile_cols,
        "profils_old/other.csv": profile_cols,
        "arrets/usual.csv": station_cols,
        "arrets/padded.csv": [f"{name} " for name in station_cols],
        "ponctualite/usual.csv": punctuality_cols,
        "ponctualite/drifted.csv": [
            " Date ",
            "Taux de ponctualité (%)",
            "Ligne",
            "Taux de ponctualité",
        ],
        "ponctualite/no rate.csv": punctuality_cols[:3],
        "ponctualite/headless.csv": punctuality_cols,
        "historique/years.csv": ["annee", "reseau_ferre"],
        "notes.txt": ["text"],
    }
    lines = [
        ("arrets/header only.csv", 1, ";".join(station_cols)),
        ("profils/blank header.csv", 1, ""),
    ]
    lines += [
        ("profils/blank header.csv", 2, "400"),
        ("profils/blank header.csv", 3, "400;1"),
    ]
    for name, header in headers_by_file.items():
        if "headless" not in name:
            lines.append(
                (
                    name,
                    1,
                    choice([BYTE_ORDER_MARK, BYTE_ORDER_MARK, ""]) + ";".join(header),
                )
            )
        for line_number in range(2, 70):
            fields = [
                choice(values_by_column.get(column.strip(), NUMBER_TEXTS)) or ""
                for column in header
            ]
            fields = choice(
                [fields] * 12
                + [
                    fields[:-1],
                    [*fields, "x" * 3000],
                    [*fields, ""],
                    header,
                    [""],
                    ["  "],
                ]
            )
            lines.append((name, line_number, ";".join(fields)))
    return lines


def build_edge_case_tables():
    """Generate deterministic rows for every source table."""
    choice = random.Random(0).choice
    profiles = [
        (
            choice(LINES),
            choice(["1", None]),
            station,
            choice([None, None, station and station % 3]),
            choice(NAMES),
        )
        + (choice(DAY_TYPES), choice(SLOTS), choice(SHARES))
        for station in (choice(STATION_IDS) for _ in range(2000))
    ]
    return {
        "validations": _generate_validations(choice),
        "profils": profiles
        + [("400", "1", 1, None, "Gare", "JOHV", "8H-9H", 12.5)] * 1000,
        "stations": [
            (
                station,
                choice(NAMES),
                choice(NAMES),
                choice(["1", None]),
                choice(["true", None]),
                position,
            )
            for station, position in zip(
                [1, 2, 3, 4, 5, 6, 0, -5, 11, 12, BIG_ID], POSITIONS, strict=True
            )
        ],
        "arrets": [
            (
                row_id,
                choice(ID_TEXTS),
                choice(NAMES),
                choice(["A", "", None]),
                "1",
                choice(["true", ""]),
                choice(POSITIONS[-3:]),
            )
            for row_id in range(90, 0, -1)
        ],
        "regularite": [
            (
                row_id,
                choice(DAYS + RARE_DAYS),
                choice(LINES),
                choice(RATES),
                choice([0, 3, 2**31 - 1, None]),
            )
            + (choice([-1.0, 1.0, 1.1, 3.0, 3.1, None]),)
            for row_id in range(500, 0, -1)
        ],
        "ponctualite": [
            (
                choice(MONTH_TEXTS),
                choice(LINES),
                choice(NAMES),
                choice(NUMBER_TEXTS),
                choice(NUMBER_TEXTS),
            )
            for _ in range(900)
        ],
        "lignes": [
            ("400", "Grande ligne"),
            ("95", "Petite ligne"),
            ("é", ""),
            ("12", "Sans trafic"),
        ],
        "jours_types": [("JOHV", "Semaine"), ("SAHV", "Samedi"), ("DIJFP", "Dimanche")],
        "noms_stations": [
            (3, "Centre", [1, 1, 77]),
            (9, "Annexe", [77, 78, None]),
            (1, "Zénith", [1]),
            (4, "Vide", []),
        ],
        "fichiers_csv": _generate_delivery_files(choice),
    }
