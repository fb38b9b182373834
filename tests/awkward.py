"""A small synthetic test dataset with many malformed records, ties and edge cases."""

import random
from datetime import date, timedelta

from tests.inputs import inventory_line, message, observation, series, station_line

HOT_STATION_ID = "USW00000001"

# Station clusters straddle the antimeridian, the equator and the prime meridian, or lie near a pole.
CLUSTER_CENTRES = {
    "NZM": (-41.0, 179.99),
    "USC": (40.0, -105.0),
    "GHM": (0.0, 0.0),
    "AYM": (-89.95, 10.0),
    "XXM": (64.99, -20.0),
}

EDGE_CASE_DATES = [
    *(
        "20200230",
        "20190229",
        "20201301",
        "20200100",
        "00000101",
        "00990315",
        "99991231",
    ),
    *(
        "2020011",
        "202001011",
        "2020-01-05",
        "+2020101",
        " 2020101",
        "2020101 ",
        "20200101 ",
    ),
    *("2020.101", "2020", "202", "unknown", "２０２００１０１", None),
]
EDGE_CASE_IDS = [
    "nzm00000001",
    "NZ000000002",
    "USNZK000001",
    "N",
    " NZM0 ",
    'NZM0,"x"',
    "#NZM0\\",
    None,
]
EDGE_CASE_ELEMENTS = ["tmax", "TMIN ", "WT01", "TAVG", None]
EDGE_CASE_NUMBERS = [
    "1e3",
    "NaN",
    "Infinity",
    " 12",
    "12 ",
    ".5",
    "5.",
    "12d",
    "--",
    "",
    "+7",
    "-0.25",
]
REGION_NAMES = [
    " new zealand ",
    "CÔTE D'OR",
    "Côte d'Or",
    'aa, "states"',
    "Empty",
    "",
    None,
]
ELEMENT_DISTRIBUTIONS = {
    "TMAX": (200, 70),
    "TMIN": (80, 70),
    "PRCP": (60, 130),
    "SNOW": (0, 20),
    "SNWD": (0, 50),
}


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    station_ids = [
        f"{prefix}{number:08d}" for prefix in CLUSTER_CENTRES for number in range(6)
    ]
    daily = _daily(rng, station_ids)
    return {
        "daily": daily,
        "daily_lines": _generate_delivery(rng, daily),
        "daily_updates": _generate_feed(rng, daily),
        "station_lines": _generate_stations(rng),
        "inventory_lines": _generate_inventory(rng, station_ids),
        "country_lines": [
            *(
                "NZ New Zealand  ",
                "NZ New Zealand",
                "US United States",
                'US Aa, "States"',
                "",
            ),
            *(
                "GH Côte d'Or",
                "AY Côte d'Or",
                "nz NEW ZEALAND",
                "N  Enn",
                "QQ Empty",
                "XX",
                "   X",
            ),
        ],
        "state_lines": [
            "CO COLORADO",
            "CO COLORADO",
            'TX "T", X',
            "NN",
            "",
            "ZZ NO STATIONS",
        ],
        "map_regions": list(enumerate(REGION_NAMES)),
        "daily_history": _generate_history(rng),
    }


def _generate_stations(rng: random.Random) -> list[str]:
    lines = []
    for prefix, (latitude, longitude) in CLUSTER_CENTRES.items():
        for number in range(25):
            stddev = 0.12 if number < 12 else 0.012
            random_lon = (
                rng.uniform(-180, 180)
                if prefix == "AYM"
                else rng.gauss(longitude, stddev)
            )
            lines.append(
                station_line(
                    f"{prefix}{number:08d}",
                    max(
                        -90, latitude if number % 5 < 2 else rng.gauss(latitude, stddev)
                    ),
                    ((longitude if number % 5 < 2 else random_lon) + 180) % 360 - 180,
                    rng.choice([-999.9, "", *[rng.uniform(0, 2000)] * 10]),
                    rng.choice(["", "CO", "TX", "NN", "??"]),
                    rng.choice(
                        ["", "HILL, UPPER", 'THE "POINT"', "ØRSTED", "𝒜 PEAK", "ﬁ BAY"]
                    ),
                    rng.choice(["", "", "GSN", "gsn"]),
                    rng.choice(["", "HCN", "CRN", "GSN"]),
                    rng.choice(["", "01234"]),
                )
            )
    chain_lines = [
        station_line(f"CHM{rng.randrange(10**8):08d}", 10, n * 0.008) for n in range(40)
    ]
    boundary_lines = [
        station_line(f"COM{number:08d}", *position)
        for number, position in enumerate(
            [
                (90, 0),
                (90, 120),
                (-90, 5),
                (20, 180),
                (20, -180),
                (-0.0, -0.0),
                (-2.5, 180),
            ]
        )
    ]
    dirty_lines = [
        station_line("NZM00000090", 2.5, 0),
        station_line("NZM00000091", -2.5, 180),
        station_line("NZM00000092", -99.9999, 245.1),
        station_line("USC00000002", 39.9, -105.0, name="SECOND LINE"),
        station_line("USC00000003", "", -105.0),
        station_line("XXM00000004", 90, 180),
        station_line("", 1, 1, state="CO"),
        station_line("N", 40.01, -105.01),
        station_line(HOT_STATION_ID, 40.02, -105.02) + " and text past the last field",
        *[
            station_line(f"NZX{n:08d}", text, 1, text)
            for n, text in enumerate(EDGE_CASE_NUMBERS[:2])
        ],
        *[
            station_line(f"AAX{n:08d}", text, 1)
            for n, text in enumerate(reversed(EDGE_CASE_NUMBERS))
        ],
        *("", "   ", "NZM00000093", "NZM00000094 -41.3"),
    ]
    return lines + rng.sample(lines, 12) + chain_lines + boundary_lines + dirty_lines


def _generate_inventory(rng: random.Random, station_ids: list[str]) -> list[str]:
    years = [*range(2010, 2022), *range(2010, 2022), "", "19??", "+999", "20.1"]
    random_lines = [
        inventory_line(station, element, rng.choice(years), rng.choice(years))
        for station in [*station_ids[3:], "", "UNLISTED001"]
        for element in rng.choices(
            [*ELEMENT_DISTRIBUTIONS, *ELEMENT_DISTRIBUTIONS, "", "tmax", "WT01"],
            k=rng.randrange(1, 12),
        )
    ]
    complete_lines = [
        inventory_line(station_ids[0], element, 2000 + n, 2019 - n)
        for n, element in enumerate(ELEMENT_DISTRIBUTIONS)
    ]
    return [
        *random_lines,
        *complete_lines,
        inventory_line(station_ids[1], "", 2000, 2001),
        "",
        "USC0000",
    ]


def _daily(rng: random.Random, station_ids: list[str]) -> list[tuple]:
    def generate_row(station, day, element):
        mean, stddev = ELEMENT_DISTRIBUTIONS.get(element, (0, 9))
        value = rng.choice(
            [None, -9999, 1e-7, *[round(rng.gauss(mean, stddev), -1)] * 60]
        )
        flag = rng.choice(["I", "Z", "i", "Q", "II", *[None] * 60])
        source = rng.choice(["S", "s", None])
        time = rng.choice(["0700", None])
        return observation(station, day, element, value, flag, source, time)

    start_dates = [date(year, 12, 27) for year in range(2013, 2020)]
    days = [start + timedelta(offset) for start in start_dates for offset in range(9)]
    rows = [
        generate_row(station, day, element)
        for station in [*station_ids, "N", "UNLISTED001"]
        for day in days
        for element in ELEMENT_DISTRIBUTIONS
        if rng.random() < 0.85
    ]
    rows += [
        generate_row(
            rng.choice([*EDGE_CASE_IDS, *station_ids[:8]]),
            rng.choice([*EDGE_CASE_DATES, *days[-12:]]),
            rng.choice([*EDGE_CASE_ELEMENTS, *ELEMENT_DISTRIBUTIONS]),
        )
        for _ in range(1200)
    ]
    rows += series(
        "USC00000020", "TMAX", date(2019, 11, 1), [100] * 59 + [300] * 4 + [100] * 70
    )
    rows += series(
        "USC00000020", "PRCP", date(2019, 12, 20), [0] * 20 + [None] + [9, 10] * 30
    )
    rows += series(
        "USC00000021", "TMIN", date(2020, 2, 1), [5] * 4 + [None] * 6 + [5] * 5
    )
    rows += series("USC00000022", "SNOW", date(2020, 6, 22), [5] + [None] * 7 + [5] * 3)
    rows += [observation("NZM00000001", "20050101", "TMAX", 1), (None,) * 8]
    rows += [
        observation("NZM00000001", "20060101", name, None) for name in ("TMAX", "TMIN")
    ]
    rows += [
        observation("GHM00000001", f"{year}0101", "PRCP", None) for year in (2021, 2022)
    ]
    rows += rng.sample(rows, 300)
    rows += [
        generate_row(
            HOT_STATION_ID, rng.choice(days[-9:]), rng.choice([*ELEMENT_DISTRIBUTIONS])
        )
        for _ in rows[::2]
    ]
    rng.shuffle(rows)
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    precipitation = rng.choices([0, 5, 120, 300, None], [80, 15, 3, 0.2, 2], k=12 * 365)
    rows = series("USC00000001", "PRCP", date(1980, 1, 1), precipitation)
    rows += series("NZM00000001", "PRCP", date(1999, 1, 1), precipitation[:694])
    rows += series(
        "NZM00000001", "TMAX", date(1996, 1, 1), rng.choices(range(300), k=4 * 365)
    )
    for month, element in enumerate([*EDGE_CASE_ELEMENTS, "TMIN"] * 2, 1):
        month_values = [rng.choice([0.0, -0.0]), 1, 2, 3] * 5
        rows += series(
            rng.choice(EDGE_CASE_IDS), element, date(1970, month, 2), month_values
        )
        rows += series("GHM00000001", "SNOW", date(1970, month, 1), [0, 1, 2] * 9)
    return rows + rng.sample(rows, 200)


def _generate_delivery(rng: random.Random, daily: list[tuple]) -> list[tuple]:
    template = "USC00000001,20200105,TMAX,{},,,S,0700"
    lines = [
        *[
            ",".join("" if f is None else str(f) for f in row)
            for row in rng.sample(daily, 900)
        ],
        *[template.format(number) for number in EDGE_CASE_NUMBERS],
        *(
            "",
            "   ",
            "\t",
            ",,,,,,,",
            "USC0",
            "ID,DATE,ELEMENT,VALUE,M,Q,S,TIME",
            "#note",
        ),
        *(
            '"' + template.format(1),
            template.format(2) + ",extra",
            template.format(3) * 4000,
        ),
    ]
    return [(f"{rng.choice([2014, 2019, 2020, 2020])}.csv.gz", line) for line in lines]


def _generate_feed(rng: random.Random, daily: list[tuple]) -> list[tuple]:
    keys = [row[:3] for row in rng.sample(daily, 250)] + [
        ("NEW00000001", "20201201", "TMIN")
    ]
    keys += [
        (station, day, "TMAX")
        for station, day, element in keys[:150]
        if element == "TMIN"
    ]
    # Half-hour steps produce many timestamp ties and gaps of exactly 30 minutes or 24 hours.
    minutes = [*range(0, 3000, 30), 30.001, 1440.001]
    messages = [
        message(
            update_id,
            rng.choice(minutes),
            *rng.choice(keys),
            rng.choice([None, *range(-200, 600, 50)]),
            delete=rng.random() < 0.25,
            flag=rng.choice(["I", *[None] * 8]),
            time=rng.choice(["0700", None]),
        )
        for update_id in rng.sample(range(10**6), 1500)
    ]
    messages += rng.choices(messages, k=200)
    rng.shuffle(messages)
    return messages
