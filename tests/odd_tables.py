"""Generate a small export of mostly edge cases. All data, including the malformed lines, is synthetic."""

import json
import random
from datetime import date

from tests.builders import log_row, md5, moment, to_epoch_ms
from webtally.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS

INDICATOR_MS = to_epoch_ms("2024-02-27 12:00")
INGEST_MS = to_epoch_ms("2024-03-11 12:03")

UIDS = [f"{i:02x}c0ffee-user" for i in range(12)]
UIDS += ["0" * 32] * 5 + [
    "00c0ffee-twin",
    "0AC0FFEE-USER",
    "guest-0001",
    "ü𝔲ñïcödé-id",
    "null",
    "",
    None,
]
AIDS = [
    "7",
    "7",
    "7",
    "8",
    "10",
    "999999999999999999",
    "1" * 19,
    "07",
    " 7",
    "7\n",
    "7.0",
    "x",
    "null",
    "",
    None,
]
TYPES = (
    ["view"] * 4
    + ["register"] * 3
    + ["pay", "pay", "error", "Register", "register ", "", None]
)
TIDS = [f"device-{i}" for i in range(200)] + [UIDS[0], "", None] * 150
BAD_TIMES = [
    "",
    None,
    "soon",
    "-5",
    "1.5",
    " 1709251200000",
    "1709251200000\n",
    "١٢٣",
    "17092512000000",
]
OUTLIER_TIMES = ["0", "0000000000042", "1709251200", "9999999999999"]
BAD_KEYS = [
    "",
    "junk",
    "aa|20240230120000000|c0ffee",
    "aa|20240301240000000|c0ffee",
    "aa|2024030112000000|c0ffee",
]
MORE_CELLS = [
    None,
    [],
    [("page", "/home"), ("channel", "ads")],
    [("Page", "/x"), ("page", "/Home"), ("page", "/second"), ("channel", "")],
    [("page", ""), ("page", "/hidden"), ("channel", "mail")],
    [("page", None), (None, "nameless"), None],
]
BAD_LINES = [
    "",
    " \t",
    "GET /health 200",
    "[1]",
    '{"time":1709251200000,"data":{"uid":"cut off',
    '{"time":1709251200000,"data":{"uid":"00c0ffee"}} trailing',
    '{"data":{"uid":"00c0ffee"}}',
    '{"time":1.5,"data":{"uid":"00c0ffee"}}',
    '{"time":1709251200000}',
    '{"time":1709251200000,"data":"{\\"uid\\":\\"00c0ffee\\"}"}',
    '{"time":1709251200000,"data":{"UID":"00c0ffee"}}',
]
PATHS = [
    "2019-03-02/too old.log",
    "2024-03-08/done with.log",
    "2024-03-09/a.log",
    "2024-03-10/deep/er/b.log",
    "2024-03-10/c.log",
    "2024-03-11/d.log",
    "2024-03-11/e.LOG",
    "2024-02-30/no such day.log",
    "archive/2024-03-10/f.log",
]


def generate_edge_case_log_rows(count=700, seed=1):
    """Generate log rows on a coarse time grid, so ties and boundary values (e.g. a 30-minute gap) are common."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        event_ms = _random_grid_time(rng)
        rows.append(
            log_row(
                event_ms,
                rng.choice(UIDS),
                delay_ms=rng.choice(
                    [
                        0,
                        0,
                        1,
                        -2_000,
                        3 * MINUTE_MS,
                        4 * MINUTE_MS,
                        31 * MINUTE_MS,
                        2 * DAY_MS,
                    ]
                ),
                time_ms=_random_client_time(rng, event_ms),
                event_type=rng.choice(TYPES),
                aid=rng.choice(AIDS),
                tid=rng.choice(TIDS),
                ip=rng.choice(["192.0.2.1", "192.0.2.2", "2001:db8::1", "-", "", None]),
                more_cells=rng.choice(MORE_CELLS),
            )
        )
    for row, key in zip(rows, BAD_KEYS):
        row["row_key"] = key
    return list({row["row_key"]: row for row in rows}.values())


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    files = {path: [_random_log_line(rng) for _ in range(25)] for path in PATHS}
    lines = [
        (
            path,
            sum(len(previous_line.encode()) + 1 for previous_line in texts[:i]),
            text,
        )
        for path, texts in files.items()
        for i, text in enumerate(texts)
    ]
    sizes = {
        path: len("\n".join(texts).encode()) + 1 for path, texts in files.items()
    } | {"2024-03-11/empty.log": 0}
    days = [date(2024, 2, day) for day in (14, 15, 26, 27, 28)]
    statements = [_random_statement(rng, i, days) for i in range(150)]
    counter_values = [None, 0, 3, 2**31 - 1]
    counter_names = [
        f"2024-02-27|{name}"
        for uid in UIDS[::2]
        for name in (f"7|{uid or 'null'}|uv2", f"{uid}|come")
    ]
    reg_times = [
        "2024-02-24T23:59:59.999",
        "2024-02-26",
        "2024-03-05T00:00",
        "2024-02-30T00:00",
        "2024-2-26",
        "",
        None,
    ]
    job_offsets = {
        "indicator": INDICATOR_MS,
        "ingest": INGEST_MS,
        "seek_day": to_epoch_ms("2024-03-10 09:00"),
        "Ingest": 0,
    }
    return {
        "log_rows": generate_edge_case_log_rows(seed=seed),
        "log_lines": lines + lines[::7],
        "log_files": list(sizes.items()),
        "log_appends": [
            block for path in PATHS[3:6] for block in _random_append_blocks(rng, path)
        ],
        "file_seeks": [
            (md5(PATHS[2]), 301),
            (md5(PATHS[3]), 10**6),
            (md5(PATHS[4]), sizes[PATHS[4]]),
            (md5("x"), 5),
        ],
        "user_profiles": [
            (uid, rng.choice(AIDS), rng.choice(TIDS), reg_time)
            for uid, reg_time in zip(UIDS[6:], reg_times)
        ]
        + [("never-back", "7", "device-1", reg_times[0]), ("", None, "device-2", None)],
        "seen_counters": [
            (md5(name), rng.choice([0, 1, 2**33]))
            for name in dict.fromkeys(counter_names)
        ],
        "report_updates": statements + statements[::5],
        "common_report": [
            (aid, day, *rng.choices(counter_values, k=2))
            for aid in (7, 9)
            for day in days
        ],
        "come_report": [
            (aid, day, *rng.choices(counter_values, k=3))
            for aid in (7, 8)
            for day in days
        ],
        "job_offsets": [
            (name, moment(offset_ms)) for name, offset_ms in job_offsets.items()
        ],
    }


def _random_grid_time(rng):
    day_ms = to_epoch_ms("2024-02-26") + rng.randrange(16) * DAY_MS
    return (
        day_ms
        + rng.choice([0, 7, 12]) * HOUR_MS
        + rng.choice([0, 30, 61]) * MINUTE_MS
        + rng.choice([-1, 0, 1])
    )


def _random_client_time(rng, event_ms):
    typical_times = [str(event_ms), str(event_ms - event_ms % HOUR_MS)] * 30
    return rng.choice(
        [
            *typical_times,
            str(event_ms - 3 * DAY_MS),
            str(event_ms + 365 * DAY_MS),
            *BAD_TIMES,
            *OUTLIER_TIMES,
        ]
    )


def _random_log_line(rng):
    if rng.random() < 0.2:
        return rng.choice(BAD_LINES)
    event_ms = to_epoch_ms("2024-03-10") + rng.choice(
        [0, 1, 7 * HOUR_MS, 2 * DAY_MS - 3 * MINUTE_MS, 2 * DAY_MS]
    )
    fields = [
        ("time", rng.choice([event_ms, _random_client_time(rng, event_ms)])),
        ("type", rng.choice(TYPES)),
        ("aid", rng.choice([7, *AIDS])),
        ("tid", rng.choice(TIDS)),
        (
            "utm.tag",
            rng.choice(
                [
                    'say "hi"\\',
                    "",
                    None,
                    True,
                    -12,
                    10**19,
                    {"w": [1, None]},
                    [],
                    "𝔲\u2028",
                ]
            ),
        ),
    ]
    data = dict([*rng.sample(fields, 4), ("uid", rng.choice([12345678, *UIDS]))])
    return json.dumps(
        {"data": data, "time": rng.choice([event_ms, str(event_ms)])},
        ensure_ascii=rng.random() < 0.5,
    )


def _random_append_blocks(rng, path):
    data = b"".join(
        _random_log_line(rng).encode() + rng.choice([b"\n", b"\r\n"]) for _ in range(40)
    )
    data = data.replace(b"device-", b"device\xff", 2) + b'{"time":17'
    split_offsets = sorted(rng.choices(range(len(data)), k=60))
    blocks = [
        data[start:end]
        for start, end in zip([0, *split_offsets], [*split_offsets, len(data)])
    ]
    return [
        (path, i, moment(INGEST_MS + i * 1000), block) for i, block in enumerate(blocks)
    ]


def _random_statement(rng, statement_id, days):
    issued_at = moment(INGEST_MS + rng.randrange(4) * 1000)
    metric = rng.choice(["pv", "pv", "uv", "come3", "come7", "PV"])
    operation = rng.choice(["inc", "inc", "inc", "set", "set", "SET"])
    aid = rng.choice(["7"] * 15 + AIDS)
    return (
        statement_id,
        issued_at,
        aid,
        rng.choice(days[:2]),
        metric,
        operation,
        rng.choice([0, -4, 5, 2**32]),
    )
