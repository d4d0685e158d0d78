"""A small snapshot covering the edge cases and bad data that the jobs must handle.

All data is synthetic, and the invalid values and malformed files are intentional.
"""

import random

from tests.samples import (
    ACTIVITY_HEADER,
    SLEEP_HEADER,
    make_activity_row,
    activity_csv,
    march_timestamp,
    march_date,
    make_sleep_row,
    sha256,
    sleep_csv,
    step_line,
)

SHARED_ID = 9_999_999_999
INT_MAX = 2**31 - 1

EDGE_CASE_DATES = (
    *(
        None,
        "",
        " ",
        "soon",
        "2025-03-04",
        "3/4/25",
        "003/4/2025",
        "3/4/2025 later",
        "٣/٤/٢٠٢٥",
    ),
    *("02/29/2025", "13/01/2025", "0/1/2025", "1/1/0000", "3/4/2025\n", "\t3/4/2025"),
    *("  3/4/2025 ", "2/29/2024", "1/1/1970", "10/10/1582", "1/8/0001", "12/31/9999"),
)
EDGE_CASE_TIMES = (
    " 11:59:59 pm",
    " 1:02:03 Am ",
    " 13:00:00 PM",
    " 0:10:00 AM",
    " 1:60:00 AM",
    "",
)
EDGE_CASE_DISTANCES = (
    None,
    float("nan"),
    float("inf"),
    1e8,
    99999999.99,
    0.125,
    -0.125,
    0.1 + 0.2,
)
EDGE_CASE_NUMBERS = (
    *(
        "8450.0",
        "12.5",
        "13.5",
        "-0.5",
        "+7",
        " 8 ",
        "0000000000000000000000009",
        "2.50000001",
    ),
    *(
        "2147483647.4",
        "2147483647.5",
        "9223372036854775808",
        "100001",
        "-1",
        "99999999.995",
    ),
    *("", '""', " ", "N/A", '"1,234"', "1e3", ".5", "5.", "NaN", "\t4", "٤"),
)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    drop_files = _make_drop_files(rng)
    return {
        "raw_activity": _make_activity_rows(rng),
        "raw_sleep": _make_sleep_rows(rng),
        "drop_files": [
            (name, body, march_timestamp(len(name) % 3))
            for name, body in drop_files.items()
        ],
        **_make_lake_and_manifests(drop_files),
        **_make_run_tables(),
    }


def _make_activity_rows(rng: random.Random) -> list[tuple]:
    def make_random_row(user, day):
        steps = rng.choice([0, 800, 1000, rng.randrange(20_000), rng.randrange(20_000)])
        minutes = [rng.randrange(60) for _ in range(4)]
        landed_at = march_timestamp(24 * day + rng.choice([-30, 0, 2, 30, 1500]))
        return make_activity_row(
            user,
            march_date(day),
            steps,
            steps / 1250,
            minutes,
            1500 + steps // 9,
            landed_at,
        )

    day_ranges = {
        1: (-9, 40),
        2: (80, 123),
        3: (1, 13),
        4: (28, 32),
        5: (60, 100),
        -6: (1, 20),
    }
    rows = [
        make_random_row(user, day)
        for user, day_range in day_ranges.items()
        for day in range(*day_range)
    ]
    rows += [make_random_row(SHARED_ID, rng.randrange(100)) for _ in range(150)]
    rows += [make_random_row(None, day) for day in range(16)]
    rows += rng.sample(rows, 25)
    rows += [
        make_activity_row(user, day, 500) for day in EDGE_CASE_DATES for user in (1, 7)
    ]
    rows += [
        make_activity_row(8, march_date(1), 10, distance)
        for distance in EDGE_CASE_DISTANCES
    ]
    rows += [
        make_activity_row(1, march_date(20), steps)
        for steps in (None, -1, 100_000, 100_001, INT_MAX)
    ]
    rows += [
        make_activity_row(9, march_date(day), INT_MAX, minutes=[INT_MAX] * 4)
        for day in (1, 1, 2, 3)
    ]
    rows += [make_activity_row(10, march_date(day), 0) for day in range(3)]
    rows += [
        make_activity_row(11, None, 5),
        make_activity_row(None, None, None, None, [None] * 4, None),
    ]
    rows += [make_activity_row(12, march_date(day), 1000) for day in range(14)]
    rows += [
        make_activity_row(12, march_date(14 + n), steps)
        for n, steps in enumerate([799, 0, 1, 800, 2, 3])
    ]
    return rows


def _make_sleep_rows(rng: random.Random) -> list[tuple]:
    rows = [
        make_sleep_row(
            user,
            march_date(day),
            rng.randint(300, 419),
            420,
            march_timestamp(24 * day + rng.randrange(99)),
        )
        for user in (1, 2, 5, 20, SHARED_ID, None)
        for day in rng.sample(range(120), 50)
    ]
    rows += rng.sample(rows, 20)
    rows += [make_sleep_row(1, f"3/5/2025{time}", 10, 20) for time in EDGE_CASE_TIMES]
    rows += [
        make_sleep_row(7, day and f"{day} 12:00:00 AM", 10, 20)
        for day in EDGE_CASE_DATES
    ]
    minutes = [
        (5, 0),
        (None, 9),
        (9, None),
        (-1, 400),
        (500, 400),
        (3, -1),
        (1, 32),
        (-1, 32),
    ]
    rows += [
        make_sleep_row(3, march_date(day), *pair) for day, pair in enumerate(minutes, 1)
    ]
    rows += [
        make_sleep_row(12, march_date(day), 100 * day, 300 * day)
        for day in range(1, 20)
    ]
    return rows


def _make_drop_files(rng: random.Random) -> dict[str, str]:
    valid_rows = [
        (user, march_date(day), rng.randrange(9000))
        for user in (1, 2, 3)
        for day in range(35)
    ]
    number_lines = "".join(
        f"{text},3/9/2025,{text},{text},1,1,1,1,1\n" for text in EDGE_CASE_NUMBERS
    )
    measure_lines = "".join(
        f"4,3/9/2025,{text},1,1,1,1,1,1\n" for text in EDGE_CASE_NUMBERS
    )
    date_rows = [(5, day, 10) for day in EDGE_CASE_DATES if day is not None]
    time_rows = [(1, f"3/5/2025{time}", 400) for time in EDGE_CASE_TIMES]
    return {
        "daily_activity.csv": activity_csv(*valid_rows),
        "Activity (DAILY) copy.csv": activity_csv(*valid_rows),
        "daily activity é😀.csv": activity_csv(
            (1, march_date(2), 5), (1, march_date(2), 5)
        ),
        "daily_activity_é😀.csv": activity_csv((2, march_date(2), 6)),
        "daily_activity_numbers.csv": f"{ACTIVITY_HEADER}\n{number_lines}{measure_lines}",
        "daily_activity_days.csv": activity_csv(*date_rows),
        "daily_activity_windows.csv": (
            '\ufeff\r\n  \r\n"Note",ActivityDate,"Id",TotalSteps,Id\r\n'
            '"a, ""b""",3/7/2025,"6",70,8\r\n\r\n,3/8/2025\r\nx,3/9/2025,6,1,2,3,4\r\n'
            '"Note",ActivityDate,"Id",TotalSteps,Id\r\n,,,\r\ncut,3/1'
        ),
        "daily_activity_lower.csv": activity_csv((1, march_date(1), 1)).lower(),
        "daily_activity_semicolons.csv": activity_csv((1, march_date(1), 1)).replace(
            ",", ";"
        ),
        "daily_activity_iso.csv": activity_csv((1, "2025-03-01", 1)),
        "daily_activity_header.csv": ACTIVITY_HEADER,
        "daily_activity_empty.csv": "",
        "daily_activity_sleep.csv": activity_csv((3, march_date(40), 9)),
        "sleep.csv": sleep_csv(
            (1, march_date(1), 420),
            (2, march_date(2), 500),
            (2, march_date(2), -1),
            *time_rows,
        ),
        "SLEEP-new.csv": sleep_csv(
            (3, march_date(3), 400), ("", march_date(3), 1), (3, march_date(4), "x")
        ),
        "sleep_moved.csv": sleep_csv((2, march_date(5), 300)),
        "sleep_blank.csv": " \r\n\n",
        "_sleep wide.csv": f"{SLEEP_HEADER},, id,Mood\n1,3/6/2025 1:00:00 AM,1,2,0,a,b,c\n",
        "sleep.CSV": sleep_csv((1, march_date(1), 1)),
        "sleep.csv.tmp": "",
        " Heart--Rate (1).csv": "Id,Value,value\n1,60,61\n",
        "heart_rate_1.csv": "Value,Zone\n62,low\n62,low\n",
        "weight.csv": "Id,Kg",
        "--.csv": "a\n1\n",
        ".csv": "a\n2\n",
    }


def _make_lake_and_manifests(drop_files: dict[str, str]) -> dict[str, list[tuple]]:
    checksums = {name: sha256(body) for name, body in drop_files.items()}
    activity_key = "raw/activity/date=2025-02-28/daily_activity.csv"
    duplicate_key = "raw/activity/date=2025-02-28/Activity__DAILY__copy.csv"
    missing_key = "raw/activity/date=2025-03-09/daily_activity_numbers.csv"
    sleep_key = "raw/sleep/date=2025-03-01/sleep.csv"
    truncated_key = "raw/sleep/date=2025-03-03/SLEEP-new.csv"
    moved_key = "raw/sleep/date=2025-03-04/sleep_moved.csv"
    stale_body = (
        drop_files["daily_activity.csv"][:900].replace("6.2", "6.20") + "\n9,1/1/2025,1"
    )
    activity_body = activity_csv((1, march_date(9), 1))
    sleep_body = sleep_csv((2, march_date(4), 300))
    objects = [
        (activity_key, stale_body, sha256(stale_body), 1),
        (
            duplicate_key,
            drop_files["daily_activity.csv"],
            checksums["daily_activity.csv"].upper(),
            1,
        ),
        (sleep_key, drop_files["sleep.csv"], None, 1),
        (
            truncated_key,
            drop_files["SLEEP-new.csv"][:-30],
            checksums["SLEEP-new.csv"],
            1,
        ),
        (moved_key, sleep_body, sha256(sleep_body), 1),
        (
            "raw/activity/date=2025-04-01/late.csv",
            activity_body,
            sha256(activity_body),
            1,
        ),
        ("raw/activity/date=2025-03-31/late.csv", activity_body, "wrong", 1),
        (
            "raw/activity/by hand/date=2025-09-09/daily_activity.csv",
            activity_body,
            None,
            0,
        ),
        ("raw/activity/loose.CSV", drop_files["daily_activity_windows.csv"], None, 2),
        ("raw/activity/old/loose.CSV", "", None, 3),
        ("raw/activity/date=2025-03-01/", "", None, 1),
        ("raw/activity/_SUCCESS", "", None, 1),
        ("raw/Activity/other.csv", activity_body, None, 1),
        ("raw/activity_old/late.csv", activity_body, None, 1),
        ("backup/sleep.csv", sleep_body, None, 1),
    ]
    uploads = [
        (activity_key, "daily_activity.csv", sha256(stale_body), None),
        (duplicate_key, "renamed.csv", checksums["daily_activity.csv"].upper(), 1),
        (
            missing_key,
            "daily_activity_numbers.csv",
            checksums["daily_activity_numbers.csv"],
            1,
        ),
        (sleep_key, "sleep.csv", checksums["sleep.csv"], None),
        (moved_key, "sleep_moved.csv", sha256(sleep_body), len(sleep_body)),
        ("backup/sleep.csv", "gone.csv", "abc", 1),
    ]
    ingests = [
        ("daily_activity.csv", "outdated", "success"),
        ("sleep.csv", checksums["sleep.csv"], "failed"),
        ("SLEEP-new.csv", checksums["SLEEP-new.csv"].upper(), "success"),
        ("weight.csv", checksums["weight.csv"], "success"),
        ("sleep_blank.csv", "ABC", "success"),
        ("gone.csv", sha256(sleep_body), "success"),
        ("s3_bulk::sleep", "abc", "success"),
    ]
    return {
        "lake_objects": [
            (key, body, checksum, "tag", march_timestamp(hour))
            for key, body, checksum, hour in objects
        ],
        "upload_manifest": [
            (*row[:3], None, march_timestamp(0), row[3]) for row in uploads
        ],
        "ingest_manifest": [
            (name, checksum, march_timestamp(0), 3, status)
            for name, checksum, status in ingests
        ],
    }


def _make_run_tables() -> dict[str, list[tuple]]:
    statuses = [
        "failure",
        "success",
        "success",
        "failure",
        "running",
        "Failure ",
        "failure",
    ]
    statuses += ["success", "running", "running", "", "failure", "failure"]
    ledger_rows = [
        (
            f"run-{n:02}",
            march_timestamp(n // 2),
            march_timestamp(n) if n % 3 else None,
            status,
            "x\ny" if n % 4 else None,
        )
        for n, status in enumerate(statuses)
    ]
    started_line = step_line("run-09", "ingest", "started")
    durations = (7, -3, 2**40, 2**63, 1.5, 2.0, "9", None, True, [1])
    messages = [
        step_line("run-04", "ingest", "success", duration_ms=10),
        step_line("run-04", "dbt_run", "failure", duration_ms=30),
        step_line("run-04", "dbt_run", "failure", duration_ms=31),
        step_line("run-04", "pipeline", "success"),
        step_line("run-08", "pipeline", "success", extra={"status": "failure"}),
        step_line("run-01", "ingest", "failure", duration_ms=5),
        step_line("unknown", "pipeline", "Success"),
        step_line('"é"\n ', "", "failure"),
        *(
            step_line(f"n{n}", "ingest", "success", duration_ms=d)
            for n, d in enumerate(durations)
        ),
        *(
            started_line,
            f" \n{started_line}\t",
            started_line[:-1],
            f"{started_line} x",
            f"{started_line},{started_line}",
        ),
        *(
            f"[{started_line}]",
            started_line.replace('"', "'"),
            started_line.replace("run_id", "RUN_ID"),
        ),
        *('{"run_id": 1, "step": "a", "status": "b"}', '{"run_id": "a", "step": null}'),
        *(None, "", "plain text", "{}", "null", "12"),
    ]
    log_rows = [
        (n, march_timestamp(23 + n // 2 % 3), message)
        for n, message in enumerate(messages)
    ]
    return {"run_ledger": ledger_rows, "step_log": log_rows + log_rows[::5]}
