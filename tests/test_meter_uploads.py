"""Tests for parsing uploaded meter files and converting local timestamps to UTC."""

from datetime import datetime

from tests.comparison import assert_same_rows
from tests.rows import at, collect_as_dict
from wattledger.catalog import METER_CSV_LINES, REJECTED_LINES, UPLOADED_READINGS
from wattledger.plans.uploads import import_uploads
from wattledger.sources.meter_uploads import HEADER, parse_lines, with_utc_hours

TIME = "2025-03-30 02:00:00"

VALID_LINES = {
    f"a,F,{TIME},UTC,-1.5,{TIME}": ("a", "F", at(2), "UTC", -1.5, at(2)),
    f'"a","F","{TIME}","UTC","007","{TIME}"': ("a", "F", at(2), "UTC", 7.0, at(2)),
    ' a,"F, ""annex""",,\\,,': (" a", 'F, "annex"', None, "\\", None, None),
    '"""","","","","",""': ('"', None, None, None, None, None),
    '"' + 'x""' * 20_000 + '",,,,,': ('x"' * 20_000, None, None, None, None, None),
}

# Synthetic, deliberately malformed CSV lines.
MALFORMED_LINES = [
    "a,F,,UTC,1",
    "a,F,,UTC,1,,",
    ",F,,UTC,1,",
    '"",F,,UTC,1,',
    'a,F"x,,UTC,1,',
    'a,"F"x,,UTC,1,',
    'a, "F",,UTC,1,',
    'a,"F,,UTC,1,',
    f"a,F,,UTC,1,{TIME}\n",
    " ",
    HEADER.upper(),
    'junk " ' * 5000,
    *(
        f"a,F,,UTC,{load},"
        for load in ["1e3", "+1", ".5", "5.", " 1", "NaN", '"1,5"', "١"]
    ),
    *(
        line
        for time in [
            "2025-02-30 00:00:00",
            "2025-03-30 24:00:00",
            "2025-03-30 23:59:60",
            "0000-01-01 00:00:00",
            "2025-3-30 02:00:00",
            "2025-03-30T02:00:00",
            "2025-03-30",
            f"{TIME}.5",
        ]
        for line in (f"a,F,{time},UTC,1,", f"a,F,,UTC,1,{time}")
    ),
]


def test_lines_are_parsed_strictly(frame):
    lines = [*VALID_LINES, *MALFORMED_LINES, HEADER, "", None]
    lines_df = frame(
        METER_CSV_LINES, *((line_id, "f", line) for line_id, line in enumerate(lines))
    )
    assert_same_rows(
        parse_lines(lines_df.repartition(2)).drop("line_id", "file_name"),
        [(line, *values, False) for line, values in VALID_LINES.items()]
        + [(line, *[None] * 6, True) for line in MALFORMED_LINES],
    )


def test_rejects_entire_file_with_one_malformed_line(frame, warehouse):
    lines_df = frame(
        METER_CSV_LINES,
        (1, "failed", "shared,F,,,1,"),
        (2, "failed", "lost,F,,,2,"),
        (3, "failed", "broken"),
        (4, "accepted", "shared,F,,,4,"),
        (5, "accepted", "shared,F,,,0,"),
    )
    for _ in range(2):
        result_df = import_uploads(warehouse, lines_df)
        assert collect_as_dict(
            warehouse.read(UPLOADED_READINGS), "reading_id", "load_kwh"
        ) == {"shared": 4}
        assert_same_rows(warehouse.read(REJECTED_LINES), [(3, "failed", "broken")])
    assert_same_rows(
        result_df.select("line_id", "load_kwh", "file_accepted"),
        [
            (1, 1.0, False),
            (2, 2.0, False),
            (3, None, False),
            (4, 4.0, True),
            (5, 0.0, True),
        ],
    )


def test_converts_local_hours_to_utc_across_offset_transitions(frame):
    cases = [
        (None, "Nowhere", None, "no_time"),
        ("2025-03-30 02:00", None, None, "unknown_zone"),
        ("2025-03-30 02:00", "europe/vienna", None, "unknown_zone"),
        ("2025-03-30 02:00", "UTC", "2025-03-30 02:00", "ok"),
        ("2025-03-30 08:00", "Asia/Kolkata", "2025-03-30 02:30", "ok"),
        ("2025-03-30 01:59", "Europe/Vienna", "2025-03-30 00:59", "ok"),
        ("2025-03-30 02:00", "Europe/Vienna", None, "skipped"),
        ("2025-03-30 03:00", "Europe/Vienna", "2025-03-30 01:00", "ok"),
        ("2025-04-06 01:59", "Australia/Sydney", "2025-04-05 14:59", "ok"),
        ("2025-04-06 02:00", "Australia/Sydney", "2025-04-05 15:00", "ambiguous"),
        ("2025-04-06 03:00", "Australia/Sydney", "2025-04-05 17:00", "ok"),
        ("2025-04-06 01:15", "Australia/Lord_Howe", "2025-04-05 14:15", "ok"),
        ("2025-04-06 01:45", "Australia/Lord_Howe", "2025-04-05 14:45", "ambiguous"),
        ("2011-12-30 12:00", "Pacific/Apia", None, "skipped"),
    ]
    expected = [
        (
            local and datetime.fromisoformat(local),
            zone,
            utc and datetime.fromisoformat(utc),
            status,
        )
        for local, zone, utc, status in cases
    ]
    rows = ({"local_hour": local, "time_zone": zone} for local, zone, *_ in expected)
    converted_df = with_utc_hours(frame(UPLOADED_READINGS, *rows).repartition(2))
    assert_same_rows(
        converted_df.select("local_hour", "time_zone", "hour_utc", "status"), expected
    )
