"""Small input tables of edge-case rows. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from havenmart.sources.inputs import INCIDENT_COLUMNS
from tests.support import (
    make_sdmx_body,
    make_incident,
    make_incident_csv,
    outcome,
    price,
    reply,
    update,
    make_withdrawal,
    write_tables,
)

SHORT_TEXTS = (
    None,
    "",
    " ",
    "\\N",
    "NULL",
    '""',
    'a "b", c',
    "x\r\ny\nz\r",
    " end\\",
    "#é\t",
)
TEXTS = (*SHORT_TEXTS, "w " * 40_000)

# Candidate values per column. The first value is sampled most often.
_VALUES = {
    "imonth": (3, 1, 7, 12, 0, None),
    "iday": (5, 28, 0, None),
    "country_txt": (
        "United States",
        "South Korea",
        "Zoé",
        "Zoe\u0301",
        "ZOÉ ",
        "A-B",
        "",
        None,
    ),
    "region_txt": ("North", "South", None),
    "city": ("Alpha", "Béta", "alpha", "Unknown", "Eta", "Zeta", "Iota", "", None),
    "latitude": (10.0, 10.25, 10.6, -0.1, 0.0, 90.0, 999.0, None),
    "longitude": (20.0, 20.3, -180.0, 180.0, 1e-7, None),
    "nkill": (1.0, 0.0, 0.5, 0.1, 40.0, None),
    "nwound": (2.0, 0.0, None),
    "attacktype1_txt": ("Raid", "RAID", "", None),
    "targtype1_txt": ("Depot", "Bank", None),
    "gname": ("Grey Band", "Unknown", "grey band", "Red Cell", "", None),
    "weaptype1_txt": ("Blade", "Fire", None),
    "summary": SHORT_TEXTS,
}


def write_edge_case_tables(directory: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        directory,
        raw_incidents=_generate_incidents(rng),
        raw_property_index=_generate_prices(rng),
        incident_updates=_generate_updates(rng),
        lake_objects=_generate_lake_objects(rng),
        price_responses=_generate_replies(),
        task_outcomes=_generate_outcomes(rng),
    )


def _fields(rng: random.Random) -> dict:
    year = rng.choice(
        [*range(1998, 2016), 2001, 2001, 2001, 2018, 1970, 1901, 1900, 0, None]
    )
    sampled = {
        name: rng.choice([values[0], rng.choice(values)])
        for name, values in _VALUES.items()
    }
    return sampled | {"iyear": year}


def _generate_incidents(rng: random.Random) -> list[dict]:
    return [
        *(make_incident(eventid, **_fields(rng)) for eventid in range(1, 1200)),
        make_incident(-(2**63), summary=TEXTS[-1]),
        make_incident(
            2**63 - 1,
            iyear=2000,
            imonth=2,
            iday=29,
            gname="Lone \U0001f43a",
            city="\uffee",
        ),
        make_incident(0, imonth=0, iday=45),
        make_incident(2001, country_txt="A-B", region_txt="C", city="D"),
        make_incident(2002, country_txt="A", region_txt="B-C", city="D"),
        make_incident(2003, latitude=-0.0),
    ]


def _generate_prices(rng: random.Random) -> list[dict]:
    countries = (
        "United States of America",
        "Korea",
        "South Korea",
        "Zoé",
        "zoé",
        "Nowhere",
        "",
    )
    rows = [
        price(
            country,
            f"{year}-Q{quarter}",
            rng.choice([None, 90.0, 100.0, 101.5, 130.25]),
        )
        for country in countries
        for year in (1970, 1971, *range(2000, 2010), 2012, 2013)
        for quarter in rng.sample([1, 2, 3, 4], rng.randint(1, 3))
    ]
    final_period_rows = [price("Zoé", "2015-Q1", None), price("Korea", "2015-Q1", 0.0)]
    return [
        *rows,
        *rows[::9],
        *final_period_rows,
        price("United States", "2015-Q4", 100.0),
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    def make_random_update(update_id: int) -> dict:
        eventid = rng.choice([1, rng.randint(1, 150), rng.randint(5000, 5020)])
        if update_id % 6:
            row = update(update_id, eventid, **_fields(rng))
        else:
            row = make_withdrawal(update_id, eventid)
        return row | {"changed_at": datetime(2021, rng.choice([7, 10, 12]), 1)}

    rows = [
        *map(make_random_update, range(1, 300)),
        update(301, None),
        update(302, None, summary=None),
        make_withdrawal(303, None),
        make_withdrawal(304, 77_777),
        update(
            305, 6001, imonth=2, iday=30, latitude=None, longitude=181.0, nwound=-1.0
        ),
        update(306, 6002, iyear=2100, imonth=2, iday=29),
        update(
            307, 6003, imonth=13, nkill=-5.0, country_txt="Nowhere", weaptype1_txt="New"
        ),
        update(308, 6004, imonth=-1, summary=None),
        update(309, 6004, summary="No summary available"),
    ]
    return rows + rows[::7]


def _generate_lake_objects(rng: random.Random) -> list[dict]:
    def make_records(start_id: int, count: int) -> list[dict]:
        rows = (
            make_incident(start_id + offset, **_fields(rng)) for offset in range(count)
        )
        return [row for row in rows if "\u0301" not in (row["country_txt"] or "")]

    parsing_edge_cases = [
        make_incident(9001, nkill="about 3"),
        make_incident(9002, iyear="2001.0"),
        make_incident(9003, latitude=" 1.5"),
        make_incident(9004, longitude="inf"),
        make_incident("9" * 20),
        make_incident(
            9005, nkill="NA", nwound="N/A", city="NULL", gname="NaN", summary="na"
        ),
        make_incident("+9006", latitude="-1.5e1", summary=TEXTS[-1]),
    ]
    reordered_columns = [*reversed(INCIDENT_COLUMNS[:-1]), "damage"]
    files = {
        "incidents/a.csv": make_incident_csv(make_records(1, 700)),
        "incidents/2021/b [1] +é.csv": make_incident_csv(
            make_records(1000, 50), reordered_columns
        ),
        "incidents/_late/.c.csv": b"\n"
        + make_incident_csv(make_records(2000, 20))
        + b"\n\n1,2,3\n",
        "incidents/d.csv": make_incident_csv(parsing_edge_cases).rstrip(),
        "incidents/header.csv": b"eventid,Eventid,never_filled\n",
        "incidents/blank.csv": b"\r\n\r\n",
        "incidents/empty.csv": b"",
        "incidents/cut.csv.tmp": make_incident_csv(make_records(1, 3))[:-20],
        "incidents/_READY": b"",
        "notes/not incidents.csv": make_incident_csv(make_records(1, 3)),
        "scans/a/b/c/page:1%20.gz": bytes(range(256)),
        ".lock": b"held",
    }
    modified_at = datetime(2021, 7, 1)
    return [
        {"object_key": k, "modified_at": modified_at, "payload": v}
        for k, v in files.items()
    ]


def _generate_replies() -> list[dict]:
    countries = ["United States of America", "Korea", "South Korea", "Korea"]
    periods = [
        "2001-Q2",
        "2001-Q1",
        "1970-Q1",
        "1969-Q4",
        "2021-Q1",
        "2002",
        "2002-M01",
        "soon",
    ]
    all_observations = {
        str(position): [104.0 + position, 0] for position in range(len(periods))
    }
    valid_body = make_sdmx_body(
        countries,
        periods,
        {"0:0:0": all_observations, "1:0": {"0": [90]}, "3": {"0": [95]}},
    )
    revised_body = make_sdmx_body(
        countries, periods, {"0:0:0": {"0": [None], "1": []}, "2:0": {"1": [120, "A"]}}
    )
    with_extra_fields = json.loads(valid_body) | {"header": [1, {"x": None}]}
    with_extra_fields["dataSets"].append({"series": ["in another shape"]})
    bodies = [
        valid_body,
        json.dumps(with_extra_fields, indent=2),
        make_sdmx_body(countries, periods, {}),
        make_sdmx_body(countries, periods, {"1:0:0": {}}),
        make_sdmx_body(countries, periods, {"4:0:0": {}}),
        make_sdmx_body(countries, periods, {"0:0:0": {"0": [1.0], "8": [1.0]}}),
        make_sdmx_body(countries, periods, {"-1:0:0": {"0": [1.0]}}),
        make_sdmx_body(countries, periods, {"0:0:0": {"first": [1.0]}}),
        make_sdmx_body([], [], {}),
        None,
        "",
        valid_body[:-1],
        valid_body + valid_body,
        valid_body + ",0]",
        "<html>Busy</html>",
        '{"errors": [{"code": 100}]}',
        '{"dataSets": [], "structure": 3}',
        "[]",
        "17",
    ]
    return [
        *(reply(fetch_id, body, day=5) for fetch_id, body in enumerate(bodies, 10)),
        reply(1, revised_body, day=5)
        | {"fetched_at": datetime(2021, 8, 5, microsecond=1)},
        reply(
            2,
            make_sdmx_body(countries, periods, {"1:0:0": {"0": [500.0]}}),
            day=9,
            status=503,
        ),
        reply(
            99,
            make_sdmx_body(countries, periods, {"1:0:0": {"0": [1.0], "1": [2.0]}}),
            day=1,
        ),
    ]


def _generate_outcomes(rng: random.Random) -> list[dict]:
    def make_random_outcome(outcome_id: int) -> dict:
        # In some time zones, midnight on 2021-09-05 does not exist because of a DST transition.
        execution_date = rng.choice(
            [datetime(2021, 9, 4), datetime(2021, 9, 5), datetime(2021, 9, 30)]
        )
        task_ids = [
            "load_incidents",
            "load_prices",
            "build_models",
            "train_risk_model",
            "tidy_up",
        ]
        return outcome(
            outcome_id,
            dag_id=rng.choice(["site_a", "site_a", f"site_{rng.randint(1, 9)}", ""]),
            task_id=rng.choice(task_ids),
            status=rng.choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed"]),
            execution_date=execution_date,
            try_number=rng.randint(1, 3),
            duration=rng.choice([None, 0.0, 12.5]),
            exception=rng.choice(SHORT_TEXTS),
            reported_at=execution_date
            + timedelta(hours=rng.choice([0, 0.5, 23.99, 24, 30])),
        )

    rows = [
        make_random_outcome(outcome_id) for outcome_id in rng.sample(range(1000), 200)
    ]
    return rows + rows[::5]
