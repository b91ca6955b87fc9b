"""Compare the delivery reader with a character-by-character reference parser on real and malformed files."""

from __future__ import annotations

import re
from datetime import date

import pytest

from cohortscore.plans.intake import load_deliveries
from cohortscore.queries import intake
from cohortscore.schema import COHORT_SCHEMA, STANDARD_FEATURES
from cohortscore.sources import deliveries
from cohortscore.sources.tables import load_table, small_table
from tests.comparison import assert_same_rows

LINES_SCHEMA = "file_name string, line_no long, line_text string"
NULL_MARKERS = {"", "NA", "N/A", "NaN", "null", "NULL"}
ROLE_COLUMNS = ["user_id", "cohort_recharge_date", "future_recharged"]
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)

# Synthetic, deliberately corrupted data. Each case pairs a line with its rejection reason, or None if valid.
HEADER = '\N{BYTE ORDER MARK}user_id,"cohort_recharge_date",has_push_enabled,avg_consult_rating,country,country\r'
CASES = [
    ("1,2025-11-10,True,False,a,b\r\r", None),
    ('"2","2025-11-10","1.0","-4.5e-1","x, ""y""",', None),
    ('+3.0,2025-11-10,NA,"N/A", NA ,', None),
    ('4,2025-11-10,"",.5,"""",""', None),
    ('5,2025-11-10,0,1,"' + 'long ""text"", ' * 20_000 + '",', None),
    ('6,2025-11-10,0,1,a,"cut off', "broken_quoting"),
    ('7,2025-11-10,0,1,a"b,c', "broken_quoting"),
    ('8,2025-11-10,0,1,"a"b,c', "broken_quoting"),
    ("9,2025-11-10,0,1,a", "wrong_field_count"),
    ('"10"' + ",x" * 30_000, "wrong_field_count"),
    (" ", "wrong_field_count"),
    ("11,2025-02-30,0,1,a,b", "bad_value:cohort_recharge_date"),
    ("12,2025-1-5,0,1,a,b", "bad_value:cohort_recharge_date"),
    ("13,2025-11-10,0.5,1,a,b", "bad_value:has_push_enabled"),
    ("14,2025-11-10,3000000000,1,a,b", "bad_value:has_push_enabled"),
    ("15,2025-11-10,true,1,a,b", "bad_value:has_push_enabled"),
    ('16,2025-11-10,0,"1,000.5",a,b', "bad_value:avg_consult_rating"),
    ("17,2025-11-10,0,1d,a,b", "bad_value:avg_consult_rating"),
    ("18,2025-11-10,0,Infinity,a,b", "bad_value:avg_consult_rating"),
    ("19 ,2025-11-10,0,1,a,b", "bad_value:user_id"),
    ("NULL,2025-11-10,0,1,a,b", "missing:user_id"),
    (HEADER[1:], "bad_value:user_id"),
]
MALFORMED_LINES = [
    *(
        ("train_a.csv", n, text)
        for n, text in enumerate([HEADER, *(line for line, _ in CASES), "", "\r"], 1)
    ),
    ("train_broken_header.csv", 1, 'user_id,"cohort_recharge_date'),
    ("train_broken_header.csv", 2, "1,2025-11-10"),
    ("train_blank_header.csv", 1, ""),
    ("predict_no_header.csv", 2, "1,2025-11-10"),
    ("other_header_only.csv", 1, "user_id,,note,note"),
]


def split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_files(lines) -> dict[str, tuple[list[str], dict[int, list[str]]]]:
    """Return each file's header and its well-formed records, keyed by line number."""
    files = {name: ([], {}) for name, _, _ in lines}
    for name, line_no, text in sorted(lines):
        header, records = files[name]
        text = text.rstrip("\r")
        if line_no == 1 and text:
            header += split_csv_line(text.removeprefix("\N{BYTE ORDER MARK}")) or []
        elif (
            text and header and len(fields := split_csv_line(text) or []) == len(header)
        ):
            records[line_no] = fields
    return files


def parse_value(text: str, data_type: str):
    if text in NULL_MARKERS:
        return None
    if data_type == "string":
        return text
    numeric_text = {"True": "1", "False": "0"}.get(text, text)
    if data_type == "date" and len(text) == 10:
        return date.fromisoformat(text)
    if data_type == "double" and DECIMAL_PATTERN.fullmatch(numeric_text):
        return float(numeric_text)
    if data_type in ("int", "bigint") and re.fullmatch(
        r"[+-]?[0-9]+(\.0+)?", numeric_text
    ):
        if abs(int_value := int(numeric_text.partition(".")[0])) < 2 ** (
            31 if data_type == "int" else 63
        ):
            return int_value
    raise ValueError(text)


@pytest.fixture(scope="module")
def mangled_dir(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("mangled"))
    small_table(spark, MALFORMED_LINES, LINES_SCHEMA).write.parquet(
        f"{input_dir}/cohort_csv_lines.parquet"
    )
    return input_dir


@pytest.fixture(
    params=[("spark", "data_dir"), ("spread_out", "mangled_dir")],
    ids=["standard", "mangled"],
)
def delivery(request):
    session, input_dir = map(request.getfixturevalue, request.param)
    return (
        session,
        input_dir,
        parse_files(load_table(session, input_dir, "cohort_csv_lines").collect()),
    )


def test_accepted_rows(delivery):
    session, input_dir, files = delivery
    expected = []
    for name, (header, records) in files.items():
        for line_no, fields in records.items():
            raw = dict(reversed(list(zip(header, fields))))
            try:
                row = [
                    parse_value(raw.get(field.name, ""), field.dataType.simpleString())
                    for field in COHORT_SCHEMA
                ]
            except ValueError:
                continue
            if None not in row[:2]:
                expected.append((name, line_no, *row))
    assert expected
    assert_same_rows(intake.read_cohort_csv(session, input_dir), expected)


def test_feature_types(delivery):
    session, input_dir, files = delivery
    expected = []
    for name, (header, records) in files.items():
        for index, feature in enumerate(header):
            values = [
                fields[index]
                for fields in records.values()
                if fields[index] not in NULL_MARKERS
            ]
            is_numeric = all(map(DECIMAL_PATTERN.fullmatch, values)) or set(values) <= {
                "True",
                "False",
            }
            if feature not in ROLE_COLUMNS:
                feature_type = "numeric" if is_numeric else "categorical"
                expected.append(
                    (name, index + 1, feature, feature_type, len(records) - len(values))
                )
    assert_same_rows(intake.infer_feature_types(session, input_dir), expected)


def test_header_checks(delivery):
    session, input_dir, files = delivery
    expected = []
    for name, (header, _) in files.items():
        file_type = "train" if name.startswith("train") else "predict"
        missing_roles = ",".join(
            role
            for role in ROLE_COLUMNS[: 3 if file_type == "train" else 2]
            if role not in header
        )
        missing_feature_count = len(set(STANDARD_FEATURES.names) - set(header))
        extra_count = sum(field not in COHORT_SCHEMA.names for field in header)
        has_target = ROLE_COLUMNS[2] in header
        accepted = not missing_roles and (
            file_type == "train" or not (missing_feature_count or has_target)
        )
        expected.append(
            (
                name,
                file_type,
                missing_roles,
                missing_feature_count,
                extra_count,
                has_target,
                accepted,
            )
        )
    assert_same_rows(intake.check_cohort_headers(session, input_dir), expected)


def test_reload_adds_no_duplicates_and_quarantines_rejects_with_reasons(
    spark, tmp_path
):
    lines = small_table(spark, MALFORMED_LINES, LINES_SCHEMA)
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    load_deliveries(lines.filter("line_no < 4"), table_path, quarantine_path)
    load_deliveries(lines, table_path, quarantine_path)

    assert sorted(row.user_id for row in spark.read.parquet(table_path).collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]
    rejected = [
        ("train_a.csv", line_no, line, reason)
        for line_no, (line, reason) in enumerate(CASES, 2)
        if reason
    ]
    bad_header_rows = [
        (*line, "unreadable_header")
        for line in MALFORMED_LINES
        if "header.csv" in line[0] and line[1] == 2
    ]
    assert_same_rows(spark.read.parquet(quarantine_path), rejected + bad_header_rows)


def test_loading_from_local_table_preserves_per_row_values(spark, tmp_path):
    csv_lines = [
        HEADER,
        *(f'"{user_id}",2025-11-10,0,1,"c{user_id}",' for user_id in range(5000)),
    ]
    lines = small_table(
        spark,
        [("train_a.csv", *line) for line in enumerate(csv_lines, 1)],
        LINES_SCHEMA,
    )
    load_deliveries(lines, f"{tmp_path}/table", f"{tmp_path}/quarantine")

    stored = spark.read.parquet(f"{tmp_path}/table").select("user_id", "country")
    assert_same_rows(stored, [(user_id, f"c{user_id}") for user_id in range(5000)])
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    lines = [
        (name, line_no, "" if line_no == 9 else f"{name} {line_no}\r")
        for name in "ab"
        for line_no in range(1, 300)
    ]
    for name in "ab":
        (tmp_path / name).write_bytes(
            "".join(f"{text}\n" for file, _, text in lines if file == name).encode()
        )
    assert_same_rows(deliveries.read_delivery_lines(session, str(tmp_path)), lines)
