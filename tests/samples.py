"""Input rows for the tests. All songs, names and malformed export lines are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from hitcurve.sources import schemas

SCHEMAS = {
    "chart_entries": schemas.CHART_ENTRIES,
    "chart_deliveries": schemas.CHART_DELIVERIES,
    "chart_lines": schemas.CHART_LINES,
    "release_lookups": schemas.RELEASE_LOOKUPS,
    "holdout_scores": schemas.HOLDOUT_SCORES,
}

EDGE_CASE_TEXTS = [
    *["", " ", "NA", "null", " Pad ", "pad", "#1", "x" * 2000],
    *["a,b", "a;b", 'say "hi"', '"', '""', "back\\", '\\"'],
    *[
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "\N{BYTE ORDER MARK}mark",
    ],
    *[
        "\N{FULLWIDTH TILDE}",
        "\N{MUSICAL NOTE}",
        "tab\t",
        "two\nlines",
        "return\r",
        "both\r\nends",
    ],
]

# The tilde sorts before the note by code point, but after it in UTF-16.
_SYMBOLS = ["\N{MUSICAL NOTE}", "\N{FULLWIDTH TILDE}"]
_ARTISTS = [
    "Ada",
    "ada",
    "Ada ",
    "Bo",
    "Cy",
    "Ada, Bo",
    "Cy, ",
    "Di,Ed",
    "Fay, Gus",
    "",
    *_SYMBOLS,
    None,
]
_CONTINENTS = [
    "Europe",
    "europe",
    "Asia",
    'N. `America`, "big"',
    "",
    "flags",
    *_SYMBOLS,
    None,
]
_BASE_TIMESTAMP = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)


def make_entry(
    entry_id: int,
    song_id: str = "s1",
    day: str | date = "2022-03-01",
    rank: int = 100,
    **fields,
) -> dict:
    """Build a complete, valid chart row, with ``fields`` overriding the defaults."""
    return {
        "entry_id": entry_id,
        "chart_rank": rank,
        "title": f"Title of {song_id}",
        "artists": "Ada",
        "chart_date": date.fromisoformat(day) if isinstance(day, str) else day,
        **dict.fromkeys(schemas.ACOUSTIC_FEATURES, 0.5),
        "loudness": -5.0,
        "artist_slot": "Artist 1",
        "artist": "Ada",
        "nationality_slot": "Nationality 1",
        "nationality": "Ruritania",
        "continent": "Europe",
        "points_total": 201 - rank,
        "points_share": 201.0 - rank,
        "song_id": song_id,
        "song_url": f"https://music.example/{song_id}",
        "release_date": date(2016, 12, 1),
    } | fields


def make_delivery(delivery_id: int, hour: int = 0, **fields) -> dict:
    """Build a delivery record received ``hour`` hours after the base timestamp."""
    return make_entry(0, **fields) | {
        "delivery_id": delivery_id,
        "received_at": _BASE_TIMESTAMP + timedelta(hours=hour),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``table_name``."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, rows: list[dict], table_name: str = "chart_entries"
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Append the rows to a data folder, writing two new Parquet files per table."""
    for table_name, rows in tables.items():
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        for part in (rows[::2], rows[1::2]):
            pq.write_table(
                make_arrow_table(table_name, part),
                path / f"part-{len(list(path.iterdir()))}.parquet",
            )
    return str(folder)


def _edge_case_deliveries(rng: random.Random, entries: list[dict]) -> list[dict]:
    credits = rng.sample(entries, 60)
    credits += [
        row | {"chart_date": date(2023, rng.choice([6, 7]), 1)}
        for row in rng.sample(entries, 40)
    ]
    credits += [
        make_entry(0, "new", "2023-06-02", artist=None),
        make_entry(0, "new", "2023-08-31", 1, artist="Newcomer"),
    ]
    records = []
    for delivery_id in rng.sample(range(-500, 500), 250):
        rank = rng.choice([2, 50, 51, 150])
        overrides = {"chart_rank": rank, "points_total": 201 - rank}
        overrides |= rng.choice([{}, {}, {"title": None}, {"title": "New"}])
        metadata = {
            "delivery_id": delivery_id,
            "received_at": _BASE_TIMESTAMP + timedelta(hours=rng.randrange(3)),
        }
        records.append(rng.choice(credits) | overrides | metadata)
    return records + rng.choices(records, k=30) + [records[0]] * 100


def _edge_case_lookups(rng: random.Random) -> list[dict]:
    release_texts = [None, "", "0000", "soon", "1899", "1900", "2020-02", "2020-13"]
    release_texts += ["2021-02-29", "1969-12-31", " 2020", "2020\n"]
    return [
        {
            "lookup_id": lookup_id,
            "song_id": f"s{rng.randrange(45)}",
            "fetched_at": _BASE_TIMESTAMP + timedelta(microseconds=rng.randrange(3)),
            "http_status": rng.choice([200, 200, 200, 404, None]),
            "release_text": rng.choice(release_texts),
        }
        for lookup_id in rng.sample(range(1000), 300)
    ]


def _edge_case_scores(rng: random.Random) -> list[dict]:
    scorers = {
        "tied": lambda: rng.choice([0.0, 0.5, 1.0, None]),
        "Tied": lambda: rng.choice([0.0, 0.5, 1.0, None]),
        "piled": lambda: rng.choice([rng.random() * 1e-300, 1 - rng.random() * 1e-12]),
        "unscored": lambda: None,
    }
    rows = []
    for score_id in range(900):
        model_name = rng.choice(list(scorers))
        fold = rng.randint(1, 4)
        classes = {1: [True, False, None], 2: [True], 3: [None], 4: [True, False]}[fold]
        prediction = {
            "actual": rng.choice(classes),
            "predicted": rng.choice(classes),
            "score": scorers[model_name](),
        }
        group_key = {
            "scheme": rng.randint(1, 2),
            "model_name": model_name,
            "fold": fold,
        }
        rows.append({"score_id": score_id} | group_key | prediction)
    return rows + [rows[0]] * 400 + rng.sample(rows, 50)
