"""Source tables with edge-case rows. All data here, including the corrupted files, is synthetic test data."""

import hashlib
import json
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.builders import (
    START,
    DownloadHistoryBuilder,
    make_api_number,
    make_archive,
    archive_name,
    make_completion,
    make_database,
    database_name,
    make_filing,
    make_zip,
)
from wellspark.schemas import MEASURES

TEXTS = (None, "", " ", "acme", "ACME ", 'a, "b"', "back\\slash\\")
TEXTS += ("two\nlines", "cr\r\nlf\r", "Ñandú 🛢", "#x" * 1200)
VOLUMES = (None, 0.0, -0.0, 0.75, 6.0, 60.0, 600.0, 6000.0, -6.0, 3e9)
NON_FINITE = (math.nan, math.inf, -math.inf)
DAYS = (None, 0, 1, 64, 256, 256, 365, 366, 367, -8)
YEARS = (2009, 2012, 2013, 2016, 2019, 2020, 2021, 2022, 2023, 2024)
WELLS = range(90_001, 90_041)
HOT_WELL = WELLS[0]
ISSUE_TIMESTAMPS = {
    2023: (datetime(2024, 3, 10, 2, 30), datetime(2026, 1, 1, 0, 0, 0, 1)),
    2020: (datetime(2024, 3, 10, 2, 30),),
    2005: (datetime(2024, 6, 1),),
}


def write_edge_case_tables(output_dir: Path, base_dir: str, seed: int = 7) -> None:
    """Copy the tables in ``base_dir`` to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    downloads = make_edge_case_downloads()
    rows_by_table = {
        "production": odd_filings(rng, YEARS)
        + [make_filing(year=2010, sidetrack_num=None)],
        "completions": odd_completions(rng, YEARS)
        + [make_completion(year=2010, api_num=None)],
        "production_reissues": _make_reissued_rows(rng, odd_filings),
        "completion_reissues": _make_reissued_rows(rng, odd_completions),
        "refresh_runs": downloads.runs,
        "archives": downloads.archives,
        "manifests": make_edge_case_manifests(),
    }
    for name, rows in rows_by_table.items():
        rng.shuffle(rows)
        base = pq.read_table(f"{base_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([base, pa.Table.from_pylist(rows, base.schema)]),
            output_dir / f"{name}.parquet",
        )


def odd_filings(rng: random.Random, years) -> list[dict]:
    rows = []
    for _ in range(90 * len(years)):
        well = HOT_WELL if rng.random() < 1 / 3 else rng.choice(WELLS)
        measures = {
            name: rng.choice(NON_FINITE if rng.random() < 0.004 else VOLUMES)
            for name in MEASURES
        }
        row = make_filing(
            well,
            rng.choice(years),
            api_county_code=rng.choice(("1", "01", "001")),
            formation_code=rng.choice((None, "", "AAAA", "aaaa ", "BBBB")),
            name=rng.choice(TEXTS),
            operator_num=rng.choice((None, -(2**63), 2**63 - 1, 2**63 - 2, *range(8))),
            prod_days=rng.choice(DAYS),
            **({} if well % 5 == 0 and rng.random() < 0.7 else measures),
        )
        if rng.random() < 0.06:
            key_column = rng.choice(("api_county_code", "api_seq_num", "sidetrack_num"))
            row[key_column] = rng.choice(
                (None, "", "-", "-1", "+1", " 1", "1\n", "1A", "٣", "1-2", "1234567")
            )
        rows.append(row)
        if rng.random() < 0.2:
            rows.append({**row, "formation_code": rng.choice(("AAAA", "BBBB", "CCCC"))})
    return rows


def odd_completions(rng: random.Random, years) -> list[dict]:
    choices = {
        "facility_name": TEXTS,
        "facility_num": (None, "", "9", "10", " 9", *map(str, range(200, 500))),
        "well_name": TEXTS,
        "well_bore_status": (None, "", "PR", "pr", "SI", "a,b"),
        "county": TEXTS[:6],
        "lat": (
            None,
            0.0,
            -0.0,
            36.0,
            42.0,
            42.001,
            39.125,
            39.1253,
            39.1257,
            math.nan,
            105.0,
        ),
        "long": (
            None,
            -110.0,
            -101.0,
            -105.0,
            -105.0,
            -105.0003,
            105.0,
            -math.inf,
            39.0,
        ),
        "first_prod_date": (
            None,
            date(1900, 1, 1),
            date(1900, 1, 2),
            date(2012, 2, 29),
            date(2024, 12, 31),
        ),
        "gas_type": (None, "", "CO2", "co2", "CO2 ", "NG"),
        "formation_code": (None, "AAAA"),
    }
    rows = []
    for well in WELLS[:-5]:
        defaults = {name: rng.choice(values) for name, values in choices.items()}
        for year in years:
            for _ in range(12 if well == HOT_WELL else rng.choice((0, 1, 1, 1, 2, 3))):
                overrides = {
                    name: rng.choice(values)
                    for name, values in choices.items()
                    if rng.random() < 0.08
                }
                row = make_completion(well, year, **{**defaults, **overrides})
                if rng.random() < 0.04:
                    row["api_num"] = rng.choice(
                        (
                            None,
                            "",
                            make_api_number(well) + "\n",
                            "05-001-00000-0A",
                            f" 05001{well}00",
                        )
                    )
                rows.append(row)
    return rows


def _make_reissued_rows(rng: random.Random, make_rows) -> list[dict]:
    return [
        {**row, "issued_at": issued_at}
        for year, timestamps in ISSUE_TIMESTAMPS.items()
        for issued_at in timestamps
        for row in make_rows(rng, [year])
    ]


def _make_database(oil: float, **schema_options) -> bytes:
    production = [
        make_filing(1, oil_prod=oil, prod_days=10.0, depth=5, note="é"),
        make_filing(1, oil_prod=float(oil), note=""),
        make_filing(2, prod_days=0, gas_prod=6, name='two\nlines, ["\\ud800 😀\\'),
        make_filing(3, sidetrack_num=None, name="", note={"nested": [1]}),
    ]
    completions = [
        make_completion(
            1, first_prod_date="2001-02-03T04:05:06", well_name=f'"{oil}"', lat=39
        ),
        make_completion(
            1, first_prod_date="2001-02-03", well_name=f'"{oil}"', lat=39.0, depth=0
        ),
        make_completion(4, gas_type=""),
        make_completion(api_num=None),
    ]
    return make_database(production, completions, **schema_options)


ONE, TWO, THREE = map(_make_database, (1, 2, 3))
UNREADABLE_DATABASES = (
    b"",
    b"\xff\xfe",
    b"[]",
    ONE[:-1],
    ONE + b"x",
    json.dumps({"production": {"columns": [], "rows": []}}).encode(),
    ONE.replace(b'"rows": [[', b'"rows": [[1, ', 1),
    ONE.replace(b'"gas_sales"', b'"gas_prod"'),
    make_database([make_filing(prod_days=1.5)]),
    make_database([make_filing(prod_days=2**31)]),
    make_database([make_filing(prod_days=True)]),
    make_database([make_filing(oil_prod="5")]),
    make_database([make_filing(oil_prod=math.nan)]),
    make_database([make_filing(api_seq_num=5)]),
    make_database(completions=[make_completion(first_prod_date="2021-02-30")]),
    make_database([make_filing(oil_prod=[5])]),
    make_database([make_filing(name="half")]).replace(b"half", rb"\\\ud800"),
    make_database([make_filing(name="bytes")]).replace(b"bytes", b"\xff"),
    ONE.replace(b'"rows": [[', b'"rows": [1, [', 1),
    ONE.replace(b"], [", b"] [", 1),
    ONE.replace(b"null", b"nil", 1),
    ONE.replace(b"null]", b"null,]", 1),
)


def make_edge_case_downloads() -> DownloadHistoryBuilder:
    downloads = DownloadHistoryBuilder(first_run_id=9001)
    initial = {2022: make_archive(2022, ONE), 2023: make_archive(2023, TWO)}
    swapped = {2022: make_archive(2022, TWO), 2023: make_archive(2023, ONE)}

    downloads.run(901, initial)
    downloads.run(901, initial, report_years=[2023, 2022, 2023])
    downloads.file("notes.txt", b"stray")
    downloads.file("UPPER.ZIP", initial[2022])
    downloads.file("empty.zip", make_zip(("docs/", b"")))
    downloads.file(archive_name(2022), initial[2022], run_id=-1)
    downloads.run(
        901, {**initial, 2023: make_archive(2023, TWO, comment=b"zipped anew")}
    )
    downloads.run(901, initial, remove_co2_wells=False)
    downloads.run(901, swapped)
    downloads.run(901, {**initial, 2023: make_archive(2023, ONE[:-1])})
    downloads.run(
        901, {**initial, 2023: make_archive(2023, THREE)}, with_transform=None
    )
    downloads.run(901, {2022: initial[2022]}, remove_co2_wells=False)

    # The tables are converted before the two years' contents are swapped; the first export runs after the swap.
    downloads.run(902, initial, with_transform=False)
    downloads.run(902, swapped)

    downloads.run(903, {})
    downloads.run(903, initial, started_at=START)
    downloads.run(903, {2022: initial[2022]}, started_at=START)

    multi_year_zip = make_zip(
        (database_name(1999), THREE),
        (database_name(1999), ONE),
        (database_name(2000), TWO),
        ("é/0", b""),
    )
    downloads.run(904, {1999: multi_year_zip})
    downloads.run(
        904, {1999: multi_year_zip, 2000: multi_year_zip}, remove_co2_wells=False
    )
    downloads.run(
        905,
        {year: make_archive(year, ONE) for year in (2020, 2021, 2022, 2023)},
        report_years=None,
    )

    bad_checksum = bytearray(make_zip(("readme", b"abc"), (database_name(2023), ONE)))
    bad_checksum[37] ^= 0x01
    downloads.run(906, initial, report_years=[2022, None])
    downloads.run(906, initial, report_years=[2026, None, 1998, 2021])
    downloads.run(906, {2022: b""}, report_years=[2022, 2024, 2023])
    downloads.run(
        906, {2021: make_zip(), 2022: initial[2022][:-9], 2023: bytes(bad_checksum)}
    )
    downloads.run(
        906, {2022: make_zip((f"sub/{database_name(2022)}", ONE)), 2023: initial[2022]}
    )

    downloads.run(
        907,
        {2022: make_archive(2022, make_database()), 2023: make_archive(2023, ONE)},
        remove_co2_wells=False,
    )
    downloads.run(
        908,
        {2022: make_archive(2022, ONE), 2023: make_archive(2023, make_database())},
        remove_co2_wells=False,
    )
    downloads.run(
        909,
        {
            2023: make_archive(
                2023,
                _make_database(1, without=["formation_code"], extra=["depth", "note"]),
            )
        },
    )
    downloads.run(910, initial)
    downloads.run(
        910,
        {**initial, 2022: make_archive(2022, _make_database(1, without=["gas_type"]))},
    )
    downloads.run(
        911,
        {
            **initial,
            2023: make_archive(
                2023, _make_database(1, without=["oil_prod"], extra=["Oil_Prod"])
            ),
        },
    )
    downloads.run(
        912,
        {year: make_archive(year, ONE) for year in (2021, 2022, 2023)},
        report_years=[2023, 2021, 2022, 2021],
    )
    for feed_id, content in enumerate(UNREADABLE_DATABASES, start=920):
        downloads.run(feed_id, {**initial, 2023: make_archive(2023, content)})
    return downloads


def make_edge_case_manifests() -> list[dict]:
    def make_entry(year, path=None, **fields) -> dict:
        return {
            "year": year,
            "timestamp": "2025-03-09T02:30:00.5",
            "path": path,
            **fields,
        }

    zip_hash = hashlib.sha256(make_archive(2022, ONE)).hexdigest()
    wrong_types = {
        "a": {
            "year": "2020",
            "timestamp": 5,
            "path": 7,
            "db_path": ["x"],
            "production_path": {"y": 1},
        },
        "b": {"year": 2020.0, "timestamp": "yesterday", "path": 'é "\\\n'},
        "c": {"year": 2020.5, "timestamp": "2025-02-30T00:00:00", "path": True},
        "d": {"year": True, "timestamp": "2025"},
        "e": {"year": 2**40},
        "": {},
    }
    bodies = {
        (901, "zip", "current"): {zip_hash: make_entry(1999), "gone": make_entry(2021)},
        (901, "database", "current"): {
            "a": make_entry(2022, f"C:\\db\\{database_name(2022)}"),
            "b": make_entry(None),
        },
        (901, "database", "20250101-000000"): {
            "a": make_entry(2022, "old"),
            "c": make_entry(2021, "old"),
        },
        (901, "database", "20250102-000000"): {
            "c": make_entry(2021, "newer"),
            "d": make_entry(2020),
        },
        (901, "database", "later"): {"a": make_entry(2022, "sorts after current")},
        (901, "parquet", "current"): {"b": make_entry(2000), "a": make_entry(2001)},
        (901, "export", "current"): {
            "a": make_entry(2022),
            "b": make_entry(None),
            "c": make_entry(2021),
            "d": make_entry(2019),
        },
        (902, "zip", "current"): {},
        (902, "database", "current"): {},
        (903, "database", "current"): wrong_types,
    }
    serialized = {key: json.dumps(body) for key, body in bodies.items()}
    serialized[904, "database", "current"] = ' {"a": {"year": 1}, "a": {"year": 2}}\n'
    serialized[905, "database", "current"] = (
        '{"a": {"year": 2020, "year": 2021, "path": "p"}, "b": {"year": 2022}}'
    )
    serialized[906, "database", "current"] = (
        '{"a": {"path": {"x": 1, "x": 2}, "note": [{"x": 1, "x": 2}], "year": 2021}}'
    )
    malformed = (
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        '{"a": {}',
        '{"a": {}} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1}',
    )
    malformed += (
        '{"a": {}, "b": null}',
        '{"a": []}',
        '{"a": "{}"}',
        "{'a': {}}",
        '{"a": {},}',
        '""',
    )
    malformed += (
        '{"a": {"year": [x]}}',
        '{"a": {"year": [1,]}}',
        '{"a": {"path": "\\q"}}',
        '{"a": {"path": "\n"}}',
    )
    serialized.update(
        {
            (feed_id, "zip", "current"): body
            for feed_id, body in enumerate(malformed, start=903)
        }
    )
    return [
        {
            "feed_id": feed_id,
            "stage": stage,
            "version_tag": tag,
            "folder": "/feed",
            "body": body,
        }
        for (feed_id, stage, tag), body in serialized.items()
    ]
