"""Build a small edge-case archive: boundary timestamps, malformed text, nulls, duplicates and one hot client key.

All data is synthetic, including the corrupted lines, logins and session tokens.
"""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.sources.archive import TABLES

HOT_CLIENT = "10.0.0.1"
CLIENTS = [f"10.0.{subnet}.{host}" for subnet in (0, 1, 200) for host in (2, 3, 130)]
EDGE_CASE_CLIENTS = [
    "010.0.0.1",
    "999.1.1.1",
    "255.255.255.255",
    "2001:db8::1",
    "1.2.3",
    "host.example",
    "١.٢.٣.٤",
    "😀",
    "￮",
]
USER_AGENTS = ["Mozilla/5.0 (A)"] * 12 + [
    "Mozilla/5.0 (B)",
    "",
    "-",
    "FindBOT/1 (+HTTP://Find.Example/about)",
    "Spider (+https://example)",
    "Mozilla/5.0 (iPAD) Version/17.1 Mobile/15 Safari/6",
    "Mozilla/5 MOBI Chrome/007 x/y é/1",
    "a-b/1x  Safari/2",
    "crawler +http:// +http://find.example",
    "spİder",
    "+http://\u212aelvin.example",
]
URLS = [
    f"/product/{product_id}/x"
    for product_id in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, "007")
] + [
    "/",
    "/",
    "/cart",
    "/cart?x=1",
    "/checkout",
    "/checkout",
    "/checkout/done",
    "/checkout/done?",
    "/product/x",
    "/product/12abc",
    "/api/v1/7/8",
    "/API/x",
    "/static/a.css",
    "/image/3",
    "12/a",
    "/a//",
    "/é",
    "/😀",
    "/￮",
    "*",
    "?",
    "/?sid=a",
    "/?x=1&sid=b&sid=c",
    "/?sid=&sid=a",
    "/?xsid=a",
    "/?SID=a",
    "/a?b?sid=a",
    "/search?q=Red+%20SHOES+",
    "/search?faq=1&q=red%20shoes&q=other",
    "/search?q=%C3%89t%c3%a9",
    "/search?q=%",
    "/search?q=%+1",
    "/search?q=%C3",
    "/search?q=%ED%A0%80",
    "/search?q=%EF%BF%BD",
    "/search?q=%2B%2541",
    "/search?q=+",
    "/search?q=ΟΔΟΣ",
    "/search?q=a%09",
    "/search?x=1",
]
STATUSES = ["200"] * 14 + [
    "302",
    "304",
    "401",
    "403",
    "404",
    "410",
    "500",
    "503",
    "000",
    "101",
    "199",
    "599",
    "600",
]
SIZES = [
    "0",
    "7",
    "007",
    "512",
    "1048575",
    "1048576",
    "3000000000",
    "999999999999",
    "1000000000000",
    "-",
    "+5",
    "١",
]
EDGE_CASE_TIMESTAMPS = [
    "31/Feb/2024:10:00:00 +0330",
    "28/feb/2024:10:00:00 +0330",
    "28/Foo/2024:10:00:00 +0000",
    "28/Feb/2024:24:00:00 +0000",
    "28/Feb/2024:10:00:60 +0000",
    "28/Feb/2024:10:00 +0000",
    "28/Feb/2024:10:00:00 +1801",
    "28/Feb/2024:10:00:00 +0160",
    "28/Feb/2024:10:00:00 -1800",
    "01/Jan/2001:00:00:01 +0330",
    "31/Dec/1969:23:59:59 +0000",
    "10/Oct/1582:12:00:00 +0000",
    "01/Jun/0000:12:00:00 +0000",
    "01/Jun/9999:12:00:00 -0000",
]
REFERRERS = [
    "-",
    "-",
    "",
    "https://shop.example/",
    "https://shop.example/cart?x",
    "https://shop.example/product/1/x",
    "https://shop.example/island",
    "https://shop.example",
    "HTTP://WWW.Other.Example:80/a",
    "https://www.www.x#y",
    "https://www.",
    "app://home",
    "https://É.example/",
]
HOSTNAMES = [
    "a.find.example",
    "A.Find.Example.",
    "find.example",
    "notfind.example",
    "find.example..",
    " padded ",
    "",
    None,
    'rack 4, "left"',
    "back\\slash",
    "büro.example",
    "Unknown",
    "Alpha",
    "zeta",
]
# Gaps between requests that cover both sides of every threshold used by the analytics.
REQUEST_GAPS_SECONDS = (
    [0] * 8
    + [1] * 8
    + [5] * 12
    + [59, 60, 61, 299, 300, 301, 600, 601, 1800, 1801, 3600, 3601]
)
START_TIMES = [
    datetime(2024, *month_day, 23, 30, tzinfo=timezone.utc)
    for month_day in ((2, 18), (2, 25), (2, 28), (2, 29), (3, 3))
]
LABEL_TIMES = [datetime(2024, 3, day, tzinfo=timezone.utc) for day in (20, 25)]


def write_archive(archive_dir: Path, **tables: list[tuple]) -> str:
    """Write an archive with the given rows. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_archive(
        archive_dir,
        raw_log=[
            (
                line_number * rng.choice([1, -(2**40), 2**20 + 1]),
                rng.choice("aab"),
                _corrupt_line(rng, line),
            )
            for line_number, (line, _) in enumerate(_lines(rng), start=1)
        ],
        landing_lines=[
            (_generate_file_name(rng, day), _generate_load_id(rng, day), line)
            for line, day in _lines(rng)
        ],
        parsed_requests=_generate_requests(rng) + _generate_abusive_requests(rng),
        enriched_requests=_generate_enriched_requests(rng),
        host_lookup=[
            (
                client,
                rng.choice([None, '["a", "b"]']),
                rng.choice([*HOSTNAMES, client]),
                "60",
            )
            for client in [HOT_CLIENT] * 2
            + rng.choices([*CLIENTS, *EDGE_CASE_CLIENTS, "", None, "10.0.0.2 "], k=30)
        ],
        host_updates=_generate_hostname_updates(rng),
        bot_labels=[
            (client, rng.choice([True, False, None]), rng.choice(LABEL_TIMES))
            for client in rng.choices(CLIENTS + EDGE_CASE_CLIENTS, k=25)
        ],
        ip_blocks=[
            (9, "10.0.0.0/8", "wide"),
            (8, "10.0.0.77/24", None),
            (7, "010.0.0.0/24", "first"),
            (6, "10.0.1.128/25", "half"),
            (5, "10.0.0.1/32", "one"),
            (4, "10.0.200.0/33", "bad"),
            (3, "256.0.0.0/1", "bad"),
            (2, None, "bad"),
            (1, "2001:db8::/32", "bad"),
            (10, "128.0.0.0/01", "upper"),
            (11, "10.0.200.0/024", "bad"),
        ],
        run_ledger=[
            (
                stage,
                start_time.date() + timedelta(days=day_offset),
                outcome,
                start_time + timedelta(hours=rng.randrange(2)),
            )
            for stage in ("parse", "enrich", "clean", "Clean")
            for start_time in START_TIMES
            for day_offset in (0, 1)
            for outcome in rng.choices(
                ["started", "failed", "done", "done", "DONE"], k=rng.randrange(3)
            )
        ],
        erasure_requests=[
            (ip, START_TIMES[2] + timedelta(minutes=30, microseconds=-offset_micros))
            for ip, offset_micros in [
                (HOT_CLIENT, 1),
                (CLIENTS[0], 0),
                (CLIENTS[0], 1),
                ("only", 0),
                ("", 0),
                (None, 0),
            ]
        ],
        timed_lines=[
            (day, "a", line + _generate_line_suffix(rng, day))
            for line, day in _lines(rng)
        ],
    )


def _format_log_timestamp(rng: random.Random, event_time: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([210, 210, 0, -300])))
    return event_time.astimezone(tz).strftime("%d/%b/%Y:%H:%M:%S %z")


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for event_time in START_TIMES:
        for _ in range(300):
            event_time += timedelta(
                seconds=rng.choice(REQUEST_GAPS_SECONDS) if rng.random() < 0.4 else 1
            )
            ip = rng.choice(
                [
                    HOT_CLIENT,
                    rng.choice(CLIENTS),
                    rng.choice(CLIENTS + EDGE_CASE_CLIENTS),
                ]
            )
            timestamp = (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.04
                else _format_log_timestamp(rng, event_time)
            )
            fields = map(
                rng.choice,
                (["GET", "GET", "POST", "get"], URLS, STATUSES, SIZES, USER_AGENTS),
            )
            rows += [(ip, timestamp, *fields, event_time.date())] * rng.choice(
                [1] * 9 + [3]
            )
    return rows


def _generate_abusive_requests(rng: random.Random) -> list[tuple]:
    """Generate logins, probes, retries and page views around midnight, plus values no log line could contain."""
    rows = []
    event_time = START_TIMES[2] + timedelta(minutes=15)
    for step in range(240):
        event_time += timedelta(seconds=rng.choice([0, 1, 2, 5, 30, 60]))
        for ip, method, url, statuses in (
            (HOT_CLIENT, "POST", "/account/login", ["401", "401", "302"]),
            (HOT_CLIENT, "GET", f"/product/{rng.randrange(40)}", ["200"]),
            (rng.choice(CLIENTS), "GET", f"/product/{rng.randrange(20)}", ["200"]),
            (
                "10.9.9.9",
                "GET",
                rng.choice([f"/hidden/{step % 30}", "/cart"]),
                ["403", "404"],
            ),
            ("10.8.8.8", "GET", "/flaky", ["500"] * 6 + ["200"]),
            ("10.8.8.7", "GET", "/down", ["503"]),
        ):
            timestamp = _format_log_timestamp(rng, event_time)
            rows.append(
                (
                    ip,
                    timestamp,
                    method,
                    url,
                    rng.choice(statuses),
                    "1",
                    USER_AGENTS[0],
                    event_time.date(),
                )
            )
    blank_row = ("", "", "", "", "", "", "", date(2024, 12, 31))
    trailing_newline_row = (
        "10.0.0.2\n",
        "28/Feb/2024:10:00:00 +0000\n",
        "GET",
        "/a/1\n",
        "200",
        "5\n",
        "",
        date(2024, 2, 28),
    )
    return [*rows, blank_row, trailing_newline_row]


def _generate_enriched_requests(rng: random.Random) -> list[tuple]:
    invalid_values = [None, "", " 200", "3", "2000", "5xx", "OK", "10.0.0.2\n"]
    single_client_by_day = {
        date(2024, 1, 26): "2001:db8::1",
        date(2024, 2, 1): HOT_CLIENT,
        date(2024, 2, 3): HOT_CLIENT,
    }
    rows = [
        (ip, "t", "GET", "/", "200", "1", "", None, day)
        for day, ip in single_client_by_day.items()
    ]
    for *request, day in _generate_requests(rng):
        for _ in range(rng.choice([1, 1, 2])):
            fields = [
                rng.choice(invalid_values) if rng.random() < 0.05 else value
                for value in request
            ]
            rows.append((*fields, rng.choice(HOSTNAMES), day))
    hot_key_rows = [
        (
            HOT_CLIENT,
            None,
            "GET",
            None,
            "200",
            str(size % 3),
            "",
            None,
            date(2024, 2, 29),
        )
        for size in range(200)
    ]
    return rows + hot_key_rows


def _lines(rng: random.Random) -> list[tuple[str, date]]:
    lines = [("only junk [05/Jan/2024", date(2024, 1, 5))]
    for ip, timestamp, method, url, status, size, user_agent, day in _generate_requests(
        rng
    ):
        line = f'{ip} - - [{timestamp}] "{method} {url} HTTP/1.1" {status} {size} "{rng.choice(REFERRERS)}" "{user_agent}"'
        malformed_lines = [
            "",
            " ",
            f" {line}",
            line[: len(line) // 2],
            f'{line} "more"\u2028',
            f"[30/Feb/2024 {line}",
            line * 2,
        ]
        lines.append((rng.choice(malformed_lines) if rng.random() < 0.1 else line, day))
        if rng.random() < 0.1:
            lines.append(
                (line.replace(f'" {status} ', f'" {rng.choice(STATUSES)} '), day)
            )
    cross_day_duplicates = [(line, START_TIMES[1].date()) for line, _ in lines[1:20]]
    return lines + cross_day_duplicates


def _generate_line_suffix(rng: random.Random, day: date) -> str:
    """Return a response-time suffix, with occasional edge cases and a latency spike on one day."""
    edge_cases = ["", " rt=-", " rt= rt=1.000", " urt=9.000 rt=0.001 rt=2.000"]
    edge_cases += ["rt=0.500", " RT=1.000", " rt=1.00", " rt=1,000"]
    seconds = rng.randrange(200) * (9 if day.day == 29 else 1) / 1000
    return (
        rng.choice([*edge_cases, " rt=999999.999", " rt=1000000.000"])
        if rng.random() < 0.2
        else f" rt={seconds:.3f}"
    )


def _corrupt_line(rng: random.Random, line: str) -> bytes:
    encoded = line.encode()
    offset = rng.randrange(len(encoded) + 1)
    invalid_bytes = rng.choice(
        [b""] * 20 + [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xef\xbf\xbd\xc3"]
    )
    return encoded[:offset] + invalid_bytes + encoded[offset:]


def _generate_file_name(rng: random.Random, day: date) -> str:
    invalid_names = [
        "access_log_2024-02-30.log",
        "access_log_0000-01-01.log",
        "access_log_latest.log",
        f"access_log_{day}.log.tmp",
        f"log_date={day}",
        f"../access_log_{day}.log",
        "",
        "_hidden",
    ]
    return rng.choice(invalid_names) if rng.random() < 0.03 else f"access_log_{day}.log"


def _generate_load_id(rng: random.Random, day: date) -> int:
    return rng.choice([[1], [1, 1, 2, 3], [2, 3]][day.day % 3])


def _generate_hostname_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(150):
        client = rng.choice([HOT_CLIENT, rng.choice([*CLIENTS[:6], "", "10.7.7.7"])])
        delay = timedelta(
            seconds=rng.choice([0, 0, rng.randrange(4000)]),
            microseconds=rng.choice([0, 0, 1]),
        )
        rows += [
            (update_id, client, rng.choice(HOSTNAMES), rng.choice(START_TIMES) + delay)
        ] * rng.choice([1, 2])
    return rows
