"""Tests for CSV and JSON file ingestion. The malformed files are synthetic."""

import json
import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightloom.feeds import AIRCRAFT, ALERTS, EVENTS, GATES
from flightloom.operators.cleanse import flatten
from flightloom.operators.deliveries import find_unknown_keys
from flightloom.plans import load
from flightloom.queries.loading import json_array_scan
from flightloom.session import session_settings
from flightloom.sources import csv_files, json_exports
from flightloom.sources.landing import read_landing
from flightloom.sources.tables import STAGED_CSV, STAGED_JSON, read_table
from tests.support import assert_same_rows, parse_ts, create_input_df, write_data_dir


def build_staged_file_rows(feed_table, contents):
    return [
        {
            "file_name": name,
            "feed": feed_table,
            "arrived_ts": parse_ts("2026-06-01"),
            "content": content,
        }
        for name, content in contents.items()
    ]


def create_staged_csv_df(spark, feed_table, **contents):
    return create_input_df(
        spark, STAGED_CSV, build_staged_file_rows(feed_table, contents)
    )


def listing(tail="T1", seats="180"):
    return f"AC1,{tail},A320,,{seats},ACTIVE,AAA,2020"


def gate(time):
    return f"GA1,FL1,AAA,G1,T1,ALLOCATED,{time}"


def test_csv_keeps_spaces_and_quotes_and_skips_header_and_empty_lines(spark):
    content = "\r\n".join(
        ["any, header", "", listing(' "é" ', "-00012"), "", listing(seats="")]
    )
    parsed_df = csv_files.parse_valid_files(
        create_staged_csv_df(spark, AIRCRAFT.table, a=content), AIRCRAFT
    )
    actual_df = parsed_df.select("tail_number", "fleet_group", "seating_capacity")
    assert_same_rows(actual_df, [(' "é" ', None, -12), ("T1", None, None)])


def test_all_validation_errors_are_reported_with_line_numbers(spark):
    seats = ["+1", "1.0", " 1", "١", "-", "000001", "9" * 30]
    aircraft_lines = [
        "header",
        "",
        *(listing(seats=value) for value in seats),
        listing("é" * 21, "x"),
    ]
    aircraft_lines += [listing("𝒜" * 20), listing() + ",", " "]
    timestamps = [
        "2026-02-30 10:00:00",
        "2026-6-5 10:00:00",
        "2026-06-05T10:00:00",
        "2026-06-05",
    ]
    gate_lines = ["header", *map(gate, timestamps), gate("2024-03-10 02:30:00")]
    files_df = (
        create_staged_csv_df(spark, AIRCRAFT.table, a="\n".join(aircraft_lines))
        .union(create_staged_csv_df(spark, GATES.table, g="\n".join(gate_lines)))
        .union(create_staged_csv_df(spark, "catering", c="header\nanything"))
    )
    assert_same_rows(
        csv_files.list_validation_errors(files_df),
        [
            *(
                ("a", 3 + i, "seating_capacity", "BAD_NUMBER", v)
                for i, v in enumerate(seats[:5])
            ),
            *(
                ("a", 8 + i, "seating_capacity", "TOO_WIDE", v)
                for i, v in enumerate(seats[5:])
            ),
            ("a", 10, "tail_number", "TOO_WIDE", "é" * 21),
            ("a", 10, "seating_capacity", "BAD_NUMBER", "x"),
            ("a", 12, None, "FIELD_COUNT", None),
            ("a", 13, None, "FIELD_COUNT", None),
            *(
                ("g", 2 + i, "allocation_ts", "BAD_TIMESTAMP", v)
                for i, v in enumerate(timestamps)
            ),
        ],
    )


def test_accepts_valid_timestamps_and_rejects_invalid_ones(spark):
    dates = [f"{year:04}-02-29" for year in range(2500)]
    dates += [
        f"{y}-{m:02}-{d:02}" for y in (2023, 2024) for m in range(14) for d in range(33)
    ]
    timestamps = [f"{date} 00:00:00" for date in dates]
    timestamps += [
        f"2024-01-01 {h}:{m}:{s}" for h in (23, 24) for m in (59, 60) for s in (59, 60)
    ]

    def get_expected_rows(text):
        try:
            return [(text, parse_ts(text))]
        except ValueError:
            return []

    files_df = create_staged_csv_df(
        spark, GATES.table, **{ts: f"h\n{gate(ts)}" for ts in timestamps}
    )
    parsed_df = csv_files.parse_valid_files(files_df, GATES, "file_name").select(
        "file_name", "allocation_ts"
    )
    assert_same_rows(
        parsed_df, [row for ts in set(timestamps) for row in get_expected_rows(ts)]
    )


def test_file_validation_matches_line_by_line_validation(spark):
    rng = random.Random(3)
    fragments = [
        gate(""),
        gate("2024-01-01 10:00:00"),
        "\n",
        "\n",
        "\r\n",
        "\r",
        ",",
        " ",
        "\u2028",
    ]
    contents = {
        str(n): "".join(rng.choices(fragments, k=rng.randrange(9))) for n in range(2000)
    }
    expected = []
    for name, content in contents.items():
        lines = [line.split(",") for line in re.split(r"\r?\n", content)[1:] if line]
        valid_lines = [
            line for line in lines if line[6:] in ([""], ["2024-01-01 10:00:00"])
        ]
        expected.append((name, len(lines), len(lines) - len(valid_lines)))
    validated_df = csv_files.validate_files(
        create_staged_csv_df(spark, GATES.table, **contents)
    )
    assert_same_rows(
        validated_df.select("file_name", "rows_parsed", "bad_rows"), expected
    )


def test_csv_load_rejects_invalid_files_and_is_idempotent(spark, store):
    valid_csv = f"h\n{listing()}\n{listing()}"
    files_df = create_staged_csv_df(
        spark,
        AIRCRAFT.table,
        good=valid_csv,
        twin=valid_csv,
        bad=f"{valid_csv}\n{listing(seats='x')}",
        empty="",
    ).union(create_staged_csv_df(spark, "a/b=c", foreign="h\nline", blank="h\n"))
    report_rows = [
        ("good", AIRCRAFT.table, "LOADED", 2, 0, 2),
        ("twin", AIRCRAFT.table, "LOADED", 2, 0, 2),
        ("empty", AIRCRAFT.table, "LOADED", 0, 0, 0),
        ("foreign", "a/b=c", "FAILED", 1, 1, 0),
        ("blank", "a/b=c", "LOADED", 0, 0, 0),
    ]
    for _ in range(2):
        load.load_csv(store, files_df)
    assert store.snapshot().number == 1 and store.read(AIRCRAFT.table).count() == 4
    failed_row = ("bad", AIRCRAFT.table, "FAILED", 3, 1, 0)
    assert_same_rows(load.build_load_report(store, "csv"), [*report_rows, failed_row])

    load.load_csv(
        store,
        create_staged_csv_df(
            spark, AIRCRAFT.table, bad=valid_csv, good=f"h\n{listing()}"
        ),
    )
    assert store.read(AIRCRAFT.table).count() == 6
    corrected_row = ("bad", AIRCRAFT.table, "LOADED", 2, 0, 2)
    assert_same_rows(
        load.build_load_report(store, "csv"), [*report_rows, corrected_row]
    )


def test_large_file_lines_are_distributed_across_tasks(spark, store):
    tail_numbers = [f"T{i}" for i in range(load.LONG_FILE_LINES + 1)]
    large_csv = "\n".join(["header", *map(listing, tail_numbers)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load.load_csv(
            store,
            create_staged_csv_df(
                spark, AIRCRAFT.table, long=large_csv, short=f"h\n{listing()}"
            ),
        )
    loaded_df = store.read(AIRCRAFT.table)
    expected = [("short", "T1"), *(("long", tail) for tail in tail_numbers)]
    assert_same_rows(loaded_df.select("file_name", "tail_number"), expected)
    rows_per_file = [
        count for _, count in loaded_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) < len(tail_numbers) / 4


def test_bulk_csv_is_split_across_tasks_and_loaded_once(spark, store, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\r\n".join(["header", *(listing(f'#"{n} ') for n in range(500))]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert csv_files.scan_csv(spark, str(path), AIRCRAFT).rdd.getNumPartitions() > 3
        for _ in range(2):
            load.backfill(store, str(path), AIRCRAFT)
    loaded_df = store.read(AIRCRAFT.table).select("file_name", "tail_number")
    assert_same_rows(loaded_df, [("export.csv", f'#"{n} ') for n in range(500)])


def test_bulk_csv_fails_on_invalid_value_in_unselected_column(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(f"header\n{listing('x' * 21)}")
    with pytest.raises(PySparkException, match="Bad aircraft_master line"):
        csv_files.scan_csv(spark, str(path), AIRCRAFT).count()


def test_landing_directory_is_read_like_staged_table(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / AIRCRAFT.table).mkdir(parents=True)
    assert read_landing(spark, str(landing_dir), "csv").count() == 0
    for name in ("day 1.csv", "day 2.csv.part"):
        (landing_dir / AIRCRAFT.table / name).write_text(
            f"h\n{listing('é')}", encoding="utf-8"
        )
    load.load_csv(store, read_landing(spark, str(landing_dir), "csv"))
    loaded_df = store.read(AIRCRAFT.table).select("file_name", "tail_number")
    assert_same_rows(loaded_df, [("aircraft_master/day 1.csv", "é")])


def test_rerun_does_not_open_previously_loaded_files(spark, store, tmp_path):
    feed_dir = tmp_path / "landing" / AIRCRAFT.table
    feed_dir.mkdir(parents=True)

    def write_and_load(*names, num_rows=1):
        for name in names:
            (feed_dir / name).write_text("\n".join(["h", *[listing()] * num_rows]))
        load.load_csv(store, read_landing(spark, str(feed_dir.parent), "csv"))

    write_and_load("b+ 100%.csv", num_rows=50)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        write_and_load()
        write_and_load("a.csv", "c.csv")
    counts_df = (
        store.read(AIRCRAFT.table)
        .groupBy(F.substring_index("file_name", "/", -1))
        .count()
    )
    assert_same_rows(counts_df, [("a.csv", 1), ("b+ 100%.csv", 50), ("c.csv", 1)])


MALFORMED_JSON = [
    "",
    "null",
    "{}",
    '"[]"',
    "[{}",
    "[{}]]",
    "[{}] x",
    "[{}],[{}]",
    "[{},]",
    "[NaN]",
]
MALFORMED_JSON += [
    "[{'a': 1}]",
    '[{"a": 01}]',
    '["a\nb"]',
    '[{"a": 1}, {"a":',
    "[{}]/* note */",
]


def test_rejects_file_that_is_not_a_single_json_array(spark, store):
    contents = {f"bad{n}": content for n, content in enumerate(MALFORMED_JSON)}
    load.load_json(
        store, create_staged_csv_df(spark, ALERTS.table, empty=" [ ]\n", **contents)
    )
    assert_same_rows(
        load.build_load_report(store, "json").drop("feed"),
        [
            ("empty", "LOADED", 0, 0, 0),
            *((name, "FAILED", 0, 0, 0) for name in contents),
        ],
    )
    assert store.read(ALERTS.table).isEmpty()


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(json_exports, "PART_BYTES", 200)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
        yield


@pytest.mark.parametrize("indent", [None, 1])
def test_json_export_is_split_across_tasks_and_loaded_once(
    spark, store, tmp_path, tiny_splits, indent
):
    rng = random.Random(5)
    fragments = ["},{", '"', "\\", "]", "[", "\n", "é😀", '"},', " "]
    recommendations = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(40), 3000, 2]
    ]
    documents = [
        {"recommendation": text, "extra": [{"a": {}}, n]}
        for n, text in enumerate(recommendations)
    ]
    path = tmp_path / "export.json"
    path.write_text(
        json.dumps([*documents, 7], indent=indent, ensure_ascii=False), "utf-8"
    )
    assert json_exports.read_export_parts(spark, str(path)).count() > 10
    assert load.load_export(store, str(path), ALERTS) and load.load_export(
        store, str(path), ALERTS
    )

    landed_rows = load.read_landed_documents(store).orderBy("position").collect()
    expected = list(enumerate([*documents, 7], 1))
    assert [(row.position, json.loads(row.src)) for row in landed_rows] == expected
    assert_same_rows(
        store.read(ALERTS.table).select("recommendation"), zip([*recommendations, None])
    )


def test_rejects_export_that_is_not_a_single_json_array(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_exports, "PART_BYTES", 1)
    contents = ["", "{}", "[{}", "[{}]}", "[{}],[{}]", "[{},]", "[,{}]", "[{},,{}]"]
    contents += ['[{},{"a":01},{}]']
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.json").write_text(content)
        assert not load.load_export(store, str(tmp_path / f"{i}.json"), ALERTS)
    assert store.snapshot().tables.keys() == {load.LOAD_HISTORY}
    statuses_df = load.build_load_report(store, "json").select("status")
    assert_same_rows(statuses_df, [("FAILED",)] * len(contents))


def assert_loads_all_records(spark, data_dir):
    expected = {}
    for file in read_table(spark, data_dir, STAGED_JSON).collect():
        try:
            elements = json.loads(file.content)
        except ValueError:
            continue
        for position, element in enumerate(elements, 1):
            key_count = len(element) if isinstance(element, dict) else None
            expected[file.file_name, file.feed, position] = element, key_count
    landed_rows = json_array_scan(spark, data_dir).collect()
    assert len(landed_rows) == len(expected) > 0
    assert {
        row[:3]: (json.loads(row.src), row.key_count) for row in landed_rows
    } == expected


def test_sample_documents_round_trip(spark, data_root):
    assert_loads_all_records(spark, str(data_root / "sf0.01"))


def test_edge_case_documents_round_trip(spark, tmp_path):
    content = r"""[1, "1", "{}", null, true, [], {}, [{"a": [0.1, -2.50, 1e3]}],
        {"a": 1, "a": 2, "A": null, "": "😀 \"é\"\n", "n": 12345678901234567890123},
        1234567890123456789012345678901234567890123, 1e400, "\ud83d", {"k": ["\ud83d", 1e400]}]"""
    files = build_staged_file_rows(
        EVENTS.table, {"a": content}
    ) + build_staged_file_rows("weather", {"b": content})
    assert_loads_all_records(spark, write_data_dir(tmp_path, {STAGED_JSON: files}))


def test_casts_values_and_quarantines_invalid_documents(spark, store):
    valid_documents = [
        {
            "alert_id": "half",
            "sla_threshold_min": 12.5,
            "current_delay_estimate_min": "-12.5",
        },
        {
            "alert_id": "times",
            "alert_ts": "2024-03-10T02:30:00.25",
            "SLA_THRESHOLD_MIN": "x",
        },
        {"alert_id": {"b": [1, True]}, "alert_ts": None, "sla_threshold_min": 0.49},
        7,
    ]
    invalid_documents = [
        {"sla_threshold_min": value} for value in ("soon", "", True, [1], 1e30)
    ] + [
        {"alert_ts": value}
        for value in ("2026-02-30 10:00:00", "2026-06-01T10:00:00Z", 5)
    ]
    files_df = create_staged_csv_df(
        spark, ALERTS.table, a=json.dumps(valid_documents + invalid_documents)
    )
    for _ in range(2):
        load.load_json(store, files_df)

    columns = (
        "alert_id",
        "alert_ts",
        "sla_threshold_min",
        "current_delay_estimate_min",
    )
    expected = [
        ("half", None, 13, -13),
        ("times", parse_ts("2024-03-10 02:30:00.25"), None, None),
        ('{"b":[1,true]}', None, 0, None),
        (None, None, None, None),
    ]
    assert_same_rows(store.read(ALERTS.table).select(*columns), expected)
    reasons_df = store.read(load.UNREADABLE_DOCUMENTS).selectExpr(
        "array_join(unreadable, ',')"
    )
    assert_same_rows(reasons_df, [("sla_threshold_min",)] * 5 + [("alert_ts",)] * 3)
    assert_same_rows(
        load.build_load_report(store, "json"), [("a", ALERTS.table, "LOADED", 12, 8, 4)]
    )

    load.rebuild_typed_table(store, ALERTS)
    assert_same_rows(store.read(ALERTS.table).select(*columns), expected)


def test_flatten_explodes_events_into_one_row_per_tag(spark, store):
    documents = [
        {
            "event_id": "a",
            "tags": ["x", "x", None, 5, {"k": 1}],
            "ops_context": {"gate": 7},
        },
        {"event_id": "b", "tags": ["y"], "ops_context": '{"gate": "G1"}'},
        *(
            {"event_id": "c", "tags": tags}
            for tags in ([], None, "x", '["x"]', {"k": "x"})
        ),
    ]
    load.load_json(
        store, create_staged_csv_df(spark, EVENTS.table, a=json.dumps(documents))
    )
    flattened_df = flatten(store.read(EVENTS.table), EVENTS).select(
        "event_id", "gate", "tags"
    )
    tags = ["x", "x", None, "5", '{"k":1}']
    assert_same_rows(
        flattened_df, [*(("a", "7", tag) for tag in tags), ("b", None, "y")]
    )


def test_unknown_keys_are_counted_and_matched_to_similar_columns(spark, store):
    content = json.dumps(
        [{"alert_id": "a", "SEVERITY": "x", "note": None}, {"note": 1}, 7]
    )
    files_df = create_staged_csv_df(spark, ALERTS.table, a=content, b=content)
    load.load_json(
        store,
        files_df.union(create_staged_csv_df(spark, "weather", c='[{"severity": 1}]')),
    )
    assert_same_rows(
        find_unknown_keys(load.read_landed_documents(store)),
        [
            (ALERTS.table, "SEVERITY", 2, 2, "severity"),
            (ALERTS.table, "note", 4, 2, None),
            ("weather", "severity", 1, 1, None),
        ],
    )
