"""Small input tables covering edge cases. All data, including the malformed CSV text, is synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
from sparksignal.models import convnet
from sparksignal.sources.tables import SAMPLE_COLUMNS
from tests.support import make_bar_deliveries, random_closes, write_table

NAN, INF = math.nan, math.inf
EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -1.0)


def make_bars() -> list[dict]:
    """Build bars with key skew, similar symbols, gaps, halts, corrections, duplicates, late rows and null timestamps."""
    rng = np.random.default_rng(1)
    closes_with_gaps = (
        [None] * 3 + random_closes(80, 2) + [None] * 130 + random_closes(90, 3)
    )
    closes_with_halt = random_closes(40, 4) + [17.3] * 70 + random_closes(40, 5)
    rows = [
        *make_bar_deliveries(
            "BUSY",
            random_closes(700, 1),
            0,
            datetime(2023, 1, 2, 10),
            timedelta(hours=24, microseconds=250),
        ),
        *make_bar_deliveries("busy", closes_with_gaps, 1000, datetime(2024, 2, 1, 12)),
        # 15-minute bars spanning the start of daylight saving time.
        *make_bar_deliveries(
            'Ø.B, "x" ',
            closes_with_halt,
            2000,
            datetime(2024, 3, 10),
            timedelta(minutes=15),
        ),
        *make_bar_deliveries("ONE", [5.0], 3000),
        *make_bar_deliveries("VOID", [NAN, None, -2.0, 0.0] * 20, 4000),
    ]
    for row in rng.choice(rows[:700], 12, replace=False):
        row[rng.choice(["open", "high", "low", "close", "volume"])] = EDGE_CASE_NUMBERS[
            rng.integers(len(EDGE_CASE_NUMBERS))
        ]
    for row in rng.choice(rows, 40, replace=False):
        row["received_at"] = row["ts"] + timedelta(
            hours=int(rng.choice([3, 24, 25, 200]))
        )
    corrections = [
        {
            **row,
            "bar_id": 10_000 + i,
            "close": None if i % 6 == 0 else 40.0 + i,
            "received_at": row["received_at"] + timedelta(hours=5 if i % 2 else 500),
        }
        for i, row in enumerate(rng.choice(rows[:780], 24))
    ]
    null_ts_rows = [
        {**row, "bar_id": 20_000 + i, "ts": None} for i, row in enumerate(rows[::300])
    ]
    null_ts_rows.append({**null_ts_rows[0], "bar_id": 30_000, "symbol": "UNDATED"})
    all_rows = [
        *rows,
        *corrections,
        *null_ts_rows,
        *rng.choice(rows, 30),
        *[rows[350]] * 400,
        null_ts_rows[0],
    ]
    return list(rng.permutation(all_rows))


def make_scores() -> list[dict]:
    """Build forecasts with ties at the thresholds, invalid values, revisions and rows without a matching bar."""
    rng = np.random.default_rng(2)
    targets = sorted(
        {(row["symbol"], row["ts"]) for row in make_bars() if row["ts"]}
    ) + [("NONE", datetime(2024, 5, 5))]
    rows = []
    for symbol, ts in targets:
        probabilities = {
            "coarse/1 %": rng.choice(
                [0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.7, 0.9, 0.1, NAN, 1.5]
            ),
            "fine": rng.random(),
            "007": 0.75,
        }
        for model, p_up in probabilities.items():
            for revision in range(rng.choice([0, 1, 1, 1, 2])):
                lead_time = timedelta(
                    minutes=int(rng.choice([90, 20, 1, 1, 1, 0, -3000]))
                )
                value = [float(p_up), None if len(rows) % 4 == 0 else 1 - float(p_up)][
                    revision
                ]
                fold = None if ts.month == 12 else ts.month % 5 + 1
                rows.append(
                    dict(
                        model=model,
                        symbol=symbol,
                        ts=ts,
                        fold=fold,
                        p_up=value,
                        scored_at=ts - lead_time,
                    )
                    | {"score_id": len(rows)}
                )
    return rows + rows[::50]


def _to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_bar_files() -> dict[str, list[str]]:
    """Return the lines of each vendor price file, keyed by file name."""
    daily_lines = [
        f"{date(2024, 1, 1) + timedelta(days=day)},{close},{day}"
        for day, close in enumerate(random_closes(90, 6))
    ]
    header = "timestamp,close,volume"
    return {
        "VOID_data.csv": [
            header,
            *reversed(daily_lines),
            daily_lines[3],
            "2024-01-05,n/a,1",
            header,
        ],
        "Ø+A B_P_data.csv": [
            'note, "volume",close ,timestamp,close,open',
            '"a, ""quoted"" note",1.5E4," 35.18 ",2024-04-08 09:15:00,9,+.5',
            ',"12,400",35.18d,2024-03-10 02:30:00,9,5.',
            'an "odd" one,NaN,-1,2024-11-29,9,1e999',
            ",1,2,2024-11-29 00:00:01",
            ",1,2,2024-02-30",
            ",1,2,2024-4-8",
            ",1,2,2024-04-08 24:00:00",
            ",1,2,2024-04-08T09:15:00",
            ",1",
            "",
        ],
        "BARE_data.csv": ["timestamp,open,high,low,close,volume"],
        "NOTIME_data.csv": ["Timestamp,close", "2024-01-02,3"],
        "VOID_data.csv.bak": ["timestamp,close", "2024-01-02,3"],
        "LOUD_DATA.CSV": ["timestamp,close", "2024-01-02,3"],
    }


def make_monthly_files() -> dict[str, list[str]]:
    """Return the lines of each monthly series file, keyed by file name."""
    noise = np.random.default_rng(3).normal(0, 3, 200)
    months = [date(2001 + month // 12, month % 12 + 1, 1) for month in range(200)]
    seasonal = [
        f"{day},{100 + 20 * math.sin(day.month * math.pi / 6) + residual:.1f}"
        for day, residual in zip(months, noise)
    ]
    return {
        "wind output.csv": ["Monthly output", "", "month,output", *seasonal],
        "gas 5%.csv": [
            *seasonal[100:0:-1],
            '2009-06-01,"1,204.5"',
            "2009-7-1, 9.5e+01 ,final,",
            *seasonal[103:150],
        ],
        "flat.csv": [f"{day},0.1" for day in months[:40]],
        "rising.csv": [
            f"{day},{min(i, 30) - i % 2 * (i > 30)}"
            for i, day in enumerate(months[:60])
        ],
        "mid-month.csv": "2003-01-15,1 2003-03-01,2 2003-03-20,5 2003-05-02,3 2003-02-30,4 2003-04-01,1d".split(),
        "twice.csv": [*seasonal[:30], "2001-3-1,7"],
        "one day.csv": ["2003-01-15,1"],
        "nothing.csv": ["--", "2003-01-01", "2003-01-01,NaN"],
    }


def walk_points() -> list[dict]:
    """Build readings with non-contiguous and extreme indexes, duplicates, missing values and a constant run."""
    values = [
        *random_closes(150, 7),
        NAN,
        *[3.3] * 12,
        None,
        INF,
        *random_closes(150, 8),
    ]
    rows = [
        {"series_id": 1, "idx": i**2, "value": value} for i, value in enumerate(values)
    ]
    rows += [
        {"series_id": 1, "idx": idx, "value": 1.0} for idx in (-(2**63), 2**63 - 1)
    ]
    for length in (1, 3, 5, 6, 7, 11):
        readings = enumerate(random_closes(length, length))
        rows += [
            {"series_id": -length, "idx": idx, "value": value}
            for idx, value in readings
        ]
    return rows + rows[::9]


def shape(
    label: int, length: int, rng: np.random.Generator, noise_std: float = 0.2
) -> list[float]:
    """Return one of six cosine waveforms, selected by ``label``, with Gaussian noise added."""
    wave = np.cos(np.linspace(0, math.pi * (label // 2 + 1), length)) * (-1) ** label
    return (wave + rng.normal(0, noise_std, length)).tolist()


def make_paths() -> list[dict]:
    """Build paths of varying lengths, including invalid, constant and duplicate paths."""
    rng = np.random.default_rng(4)
    lengths = [
        *rng.integers(52, 69, 60),
        1,
        2,
        3,
        4,
        9,
        10,
        11,
        19,
        20,
        21,
        30,
        33,
        200,
        205,
    ]
    rows = [
        {"points": shape(i % 6, length, rng), "label": i % 6}
        for i, length in enumerate(lengths)
    ]
    rows += [
        {"points": points, "label": 0}
        for points in (None, [], [1.0, None], [NAN] * 60, [INF, 1.0], [0.1] * 60)
    ]
    rows += [
        rows[0],
        rows[1],
        rows[2],
        {"points": [1.0, 2.0, 2.0, 1.0, 1.5, 0.0, 3.0], "label": 9},
    ]
    return [
        row | {"path_id": i} | ({"label": None} if i % 4 == 1 else {})
        for i, row in enumerate(rows)
    ]


def make_patterns() -> list[dict]:
    """Build noise-free patterns, plus one duplicate with a conflicting label and two invalid patterns."""
    rng = np.random.default_rng(5)
    rows = [
        {"points": shape(label, n, rng, 0), "label": label}
        for n in (60, 57, 30, 10)
        for label in range(6)
    ]
    rows += [
        {**rows[0], "label": 3},
        {"points": [], "label": 0},
        {"points": [NAN] * 60, "label": 1},
    ]
    return [{**row, "pattern_id": 100 - i} for i, row in enumerate(rows)]


def make_samples() -> list[dict]:
    """Build two classes of series, including rows with float formatting edge cases."""
    rng = np.random.default_rng(6)
    rows = [
        (np.trunc(rng.normal(2 * (i % 2), 1, 50) * 1000) / 1000).tolist()
        for i in range(200)
    ]
    rows[0][:12] = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        1e-4,
        -2.5e-5,
        1e16,
        1e23,
        98765432.125,
        5e-324,
        9999999999999998.0,
    ]
    rows[1] = [None] * 50
    labels = [None, 2, *[0, 1] * 99]
    return [
        dict(zip(SAMPLE_COLUMNS, row), sample_id=i, label=labels[i])
        for i, row in enumerate(rows)
    ]


def make_vocabulary() -> list[dict]:
    """Build a WordPiece vocabulary with non-contiguous IDs, omitting the ``##7`` and ``+`` tokens."""
    tokens = [
        "[SEP]",
        "[UNK]",
        "[PAD]",
        "[CLS]",
        ".",
        "-",
        "na",
        "##n",
        "##e",
        "##25",
        "123",
    ]
    tokens += [*map(str, range(30)), *(f"##{digit}" for digit in "012345689")]
    return [{"token_id": 7 * i + 3, "token": token} for i, token in enumerate(tokens)]


def make_tensors() -> dict[str, np.ndarray]:
    """Build weights for a linear scorer and a randomly initialized two-channel convolutional network."""
    rng = np.random.default_rng(7)
    network = {
        name: tensor
        + (
            rng.uniform(-0.3, 0.3, tensor.shape)
            if tensor.ndim == 1
            else np.zeros(tensor.shape)
        )
        for name, tensor in convnet.init_weights(2, 3, seed=7).items()
    }
    linear = {
        "linear.center": [50, 0, 0, 0.5, 0.01, 0, 0, 5000, 0],
        "linear.scale": [20, 1, 1, 0.3, 0.1, 1, 3, 5000, 0.1],
        "linear.coef": [0.3, 0.2, -0.2, 0.2, -0.05, 0.04, -0.03, 0.03, 0.1],
        "linear.bias": [0.02],
    }
    return network | {name: np.array(values, float) for name, values in linear.items()}


def _to_tensor_rows(tensors: dict[str, np.ndarray]) -> list[dict]:
    return [
        {"tensor_name": name, "dims": list(tensor.shape), "weights": tensor.ravel()}
        for name, tensor in tensors.items()
    ]
