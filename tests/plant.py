"""Synthetic test data for a small manufacturing plant, covering the edge cases that the jobs must handle."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Station 0 of line 0 collides with the padding token, and station 24 exists on two lines.
ROUTES = [
    [(0, 0), (0, 1), (3, 24), (3, 30)],
    [(0, 0), (0, 2), (3, 24), (3, 30)],
    [(1, 14), (2, 24), (3, 24), (3, 30)],
    [(1, 14), (3, 24), (3, 5), (3, 24), (3, 30)],
]
STATIONS = sorted({station for route in ROUTES for station in route})
GAUGE_ID = 1000


def make_edge_case_tables(
    seed: int = 0, num_products: int = 160
) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    ids = [-5, 0, 2**40, *range(1, num_products - 2)]
    wide = _make_wide_tables(rng, ids)
    for name, rows in _make_high_failure_shift().items():
        wide[name] = pa.concat_tables(
            [wide[name], pa.Table.from_pylist(rows, wide[name].schema)]
        )
    return (
        wide
        | _make_feed_tables(rng, ids)
        | _make_corrections(rng, wide["train_date"])
        | _make_export_tables()
    )


def write(tables: dict[str, pa.Table], folder: Path) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_csv_files(folder: Path, file_ids: list[int] | None = None) -> None:
    """Write the plant's exports as CSV files, optionally limited to `file_ids`."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_id, (_, dataset, *lines) in EXPORTS.items():
        if file_ids is None or file_id in file_ids:
            (folder / f"{dataset}_{file_id}.csv").write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )


def _generate_visits(rng: random.Random) -> list[tuple[int, int, int]]:
    tick = rng.choice(
        [-700, -5, 0, 55, 1675, 1675, 1675, 18_470, 18_490, rng.randrange(4000)]
    )
    visits = []
    for line, station in rng.choice(ROUTES):
        tick += rng.choice([0, 0, 1, 3, 9, 30, 260])
        if rng.random() > 0.1:
            visits.append((line, station, tick))
    return visits


def _make_wide_tables(rng: random.Random, ids: list[int]) -> dict[str, pa.Table]:
    date, numeric, categorical = [], [], []
    for product_id in ids:
        ticks, readings, codes = {}, {}, {}
        for line, station, tick in (
            _generate_visits(rng) if product_id % 23 != 3 else []
        ):
            prefix, base_value = f"l{line}_s{station}", rng.gauss(0, 1)
            ticks |= {
                f"{prefix}_d{n}": tick + rng.choice([0, 0, 1])
                for n in (1, 2)
                if rng.random() > 0.1
            }
            faulty_value = rng.choice([math.nan, math.inf, -math.inf, None, 25.0])
            readings[f"{prefix}_f1"] = (
                base_value if rng.random() > 0.08 else faulty_value
            )
            readings[f"{prefix}_f2"] = (
                1e6 - base_value / 100 + rng.gauss(0, 0.001) if line else 0.1
            )
            codes[f"{prefix}_f3"] = rng.choice(
                ["K1", "K1", "k1", " K1", "", "UNK", "Ø,1", None]
            )
        date.append({"id": product_id, **ticks, "l3_s30_d3": ticks.get("l3_s30_d1")})
        numeric.append(
            {"id": product_id, **readings, "response": rng.choice([0, 0, 0, 1, None])}
        )
        categorical.append({"id": product_id, **codes})
    numeric[7]["l4_s50_f1"] = 1.5

    def build_table(
        rows: list[dict],
        suffixes: list[str],
        extra_cols: list[str],
        dtype: pa.DataType,
        **trailing_cols: pa.DataType,
    ) -> pa.Table:
        names = [
            f"l{line}_s{station}_{suffix}"
            for line, station in reversed(STATIONS)
            for suffix in suffixes
        ] + extra_cols
        sampled_rows = [row for row in rows if rng.random() > 0.03]
        all_rows = (
            sampled_rows
            + rng.sample(sampled_rows, 8)
            + [sampled_rows[20]] * (len(sampled_rows) // 2)
        )
        rng.shuffle(all_rows)
        return pa.Table.from_pylist(
            all_rows,
            pa.schema(
                {"id": pa.int64(), **dict.fromkeys(names, dtype), **trailing_cols}
            ),
        )

    return {
        "train_date": build_table(
            date, ["d1", "d2"], ["l3_s30_d3", "l2_s19_d1", "l2_s19_d2"], pa.int64()
        ),
        "train_numeric": build_table(
            numeric,
            ["f1", "f2"],
            ["l4_s50_f1", "l2_s19_f1"],
            pa.float64(),
            response=pa.int32(),
        ),
        "train_categorical": build_table(
            categorical, ["f3"], ["l2_s19_f3", "l2_s19_f4"], pa.string()
        ),
    }


def _make_high_failure_shift() -> dict[str, list[dict]]:
    """Build rows for products that visit one station from the first to the last tick of a shift. Nearly all fail."""
    products = dict(
        enumerate(
            [
                (6060, 0),
                *((tick, 1) for tick in range(6070, 6086)),
                (6139, None),
                (6140, 0),
            ],
            501,
        )
    )
    return {
        "train_date": [
            {"id": product_id, "l3_s30_d2": tick}
            for product_id, (tick, _) in products.items()
        ],
        "train_numeric": [
            {"id": product_id, "response": response}
            for product_id, (_, response) in products.items()
        ],
    }


def _make_feed_tables(rng: random.Random, ids: list[int]) -> dict[str, pa.Table]:
    readings = [
        (product_id, *visit)
        for product_id in ids
        for visit in _generate_visits(rng)
        for _ in range(rng.randint(1, 3))
    ]
    gauge_ticks = (
        rng.choice([77, rng.randrange(-50, 19_000)]) for _ in range(len(readings) // 2)
    )
    readings += [(GAUGE_ID, *rng.choice(STATIONS), tick) for tick in gauge_ticks]
    rng.shuffle(readings)
    events = [
        (
            event_id,
            *(None if rng.random() < 0.01 else value for value in reading),
            reading[3] + delay,
        )
        for event_id, reading in enumerate(readings)
        for delay in rng.choices(
            [0, 1, 10, 11, -3, 2400, 17_000], [50, 10, 2, 2, 2, 2, 1]
        )
    ]
    events += rng.sample(events, 60) + [events[0]] * 300
    rng.shuffle(events)
    labelled_ids = rng.choices([*ids, None, 777_777, *[GAUGE_ID] * 20], k=len(ids))
    labels = [
        (product_id, rng.choice([0, 0, 1, None]), rng.choice([5, 18_479, 18_480]))
        for product_id in labelled_ids
    ]
    long, integer = pa.int64(), pa.int32()
    return {
        "event_log": _make_table(
            events,
            event_id=long,
            id=long,
            line=integer,
            station=integer,
            tick=long,
            arrival_tick=long,
        ),
        "event_labels": _make_table(
            labels, id=long, response=integer, arrival_tick=long
        ),
    }


def _make_corrections(rng: random.Random, date_table: pa.Table) -> dict[str, pa.Table]:
    ids = [*date_table["id"].to_pylist()[:12], 888_888, None]
    column_names = [*date_table.column_names, "L0_S0_D1", " l0_s0_d1", "l9_s9_d9", None]
    rows = [
        (
            correction_id,
            rng.choice(ids),
            rng.choice(column_names),
            rng.choice([None, -1, 40]),
            rng.randrange(3),
        )
        for correction_id in range(300)
    ]
    long = pa.int64()
    columns = {
        "correction_id": long,
        "id": long,
        "column_name": pa.string(),
        "tick": long,
        "issued_tick": long,
    }
    return {"date_corrections": _make_table(rows + rows[:20], **columns)}


# Maps file id to (delivery, dataset, header, *lines). The malformed data is intentional.
EXPORTS = {
    1: (
        1,
        "train_numeric",
        "Id,L0_S0_F0,L1_S2_F1,Response",
        "1,0.5,NaN,0",
        "2,1e-3,-Inf,1",
        '2,"1,5",1.5d,0',
        ",1,2,0",
    ),
    2: (
        1,
        "train_categorical",
        '"Id","L0_S0_F3","L1_S2_F4"',
        '1,"a,b",""',
        "2, K1 ,UNK",
        '3,"say ""hi""",',
        "9",
        "",
    ),
    3: (
        1,
        "train_date",
        "Id,L0_S0_D1,L1_S2_D2,X4_Y41_D3,Oven.Start",
        "1,10,10,,7",
        "1,10,10,,7",
        '"2",0.29,-7.125,3,',
        "3, 12,99999999999999999999,,5",
        "4,+8,-700,,,surplus",
        "Id,L0_S0_D1,L1_S2_D2,X4_Y41_D3,Oven.Start",
        "5.0,1,1,1,1",
        "-- a note --",
    ),
    4: (
        2,
        "train_numeric",
        "\ufeffId,L1_S2_F1,Response",
        "4,.5,ok",
        "6,Infinity,3000000000",
        "7,2.,1.0",
    ),
    5: (
        2,
        "train_date",
        "L1_S2_D2,Id,L0_S0_D1,X4_Y41_D3,Oven.Start",
        "4,1,250,,",
        "n/a,6,,,",
        "5,,5,,",
        "5",
    ),
    6: (3, "train_date", "Id,L0_S0_D1,L3_S30_D4,L0_S10_D", "2,20,21,22", "9,1,7.1249,"),
    7: (3, "train_categorical", "Id,L0_S0_F3,L3_S30_F5", "4,Ø,Z", "1,,"),
    8: (3, "train_date", "Id,L0_S0_D1"),
}


def _make_export_tables() -> dict[str, pa.Table]:
    files = [(file_id, *file[:3]) for file_id, file in EXPORTS.items()]
    lines = [(file_id, line) for file_id, file in EXPORTS.items() for line in file[3:]]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
    long, string = pa.int64(), pa.string()
    return {
        "export_files": _make_table(
            files, file_id=long, delivery=pa.int32(), dataset=string, header_text=string
        ),
        "export_lines": _make_table(
            numbered_lines, line_id=long, file_id=long, line_text=string
        ),
    }


def _make_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )
