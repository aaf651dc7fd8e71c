"""Tests for CSV exports, splits and raw file deliveries. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
from itertools import product
from random import Random

import pytest

from labelmill.cluster import create_local_dataframe, session_setting
from labelmill.functions.text import NULL_MARKERS
from labelmill.queries.files import reject_broken_split_files, validate_csv_files
from labelmill.sources import csv_ranges
from labelmill.sources.csv_files import (
    LABELLED_COLUMNS,
    UNLABELLED_COLUMNS,
    MalformedCsvError,
    read_csv,
    read_split,
    write_csv,
)
from labelmill.sources.deliveries import (
    find_delivery_errors,
    extract_delivery_records,
    read_deliveries,
    validate_deliveries,
)
from tests import brute_force
from tests.comparing import assert_same_rows, read_exported_records
from tests.made_up_project import EDGE_CASE_FILES, EDGE_CASE_TEXTS, START_TIME

RAW_FILE_SCHEMA = "file_id bigint, file_path string, split_name string, modified_at timestamp, content binary"


def create_raw_files_df(spark, contents, split_name="train"):
    rows = [
        (i, f"{i}.csv", split_name, START_TIME, content)
        for i, content in enumerate(contents)
    ]
    return create_local_dataframe(spark, rows, RAW_FILE_SCHEMA)


def generate_special_char_texts(count: int) -> list[str]:
    rng, characters = Random(0), 'a,"\\\r\n \t#\0\ufeff\u2028ж'
    return ["".join(rng.choices(characters, k=rng.randrange(7))) for _ in range(count)]


def unless_missing(text: str | None) -> str | None:
    return None if text in NULL_MARKERS else text


@pytest.mark.parametrize("columns", [("text", "key"), ("key", "text")])
def test_export_round_trips_through_read_csv_and_independent_reader(
    spark, tmp_path, columns
):
    texts = EDGE_CASE_TEXTS + generate_special_char_texts(3_000)
    path = str(tmp_path / "new" / "export")
    write_csv(
        create_local_dataframe(spark, enumerate(texts), "key int, text string").select(
            *columns
        ),
        path,
    )
    actual_df = read_csv(spark, path, casts={"key": "int"}).select("key", "text")
    assert_same_rows(actual_df, list(enumerate(map(unless_missing, texts))))
    assert [record["text"] for record in read_exported_records(path)] == [
        text or "" for text in texts
    ]


def test_reads_special_characters_with_crlf_line_endings(spark, tmp_path):
    texts = generate_special_char_texts(3_000)
    path = tmp_path / "a.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([("key", "text"), *enumerate(texts)])
    actual = [
        row.text for row in sorted(read_split(spark, str(path), ["text"]).collect())
    ]
    assert actual == list(map(unless_missing, texts))


def test_export_only_overwrites_previous_export(spark, tmp_path):
    path = tmp_path / "export"
    write_csv(spark.range(5), str(path))
    write_csv(spark.range(1), str(path))
    assert read_exported_records(path) == [{"id": "0"}]
    (path / "notes.txt").write_text("mine")
    for existing_path in (path, path / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(existing_path))
    assert (path / "notes.txt").read_text() == "mine"


def test_columns_are_resolved_by_name_and_read_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbflabel,a.b,text\r\n007,x,"NA"\r\n\r\ntrue\r\n'
    )
    df = read_csv(spark, str(tmp_path / "a.csv"), LABELLED_COLUMNS)
    assert df.columns == ["label", "a.b", "text"]
    assert df.collect() == [("007", "x", None), ("true", None, None)]


def test_error_names_missing_file_or_column(spark, tmp_path):
    path = tmp_path / "test.csv"
    with pytest.raises(FileNotFoundError, match="test.csv"):
        read_split(spark, str(path), UNLABELLED_COLUMNS)
    for header, missing in (
        ("", "text"),
        ("other", "text"),
        ("id,Text", "text"),
        ("text", "id"),
    ):
        path.write_text(f"{header}\n")
        with pytest.raises(ValueError, match=f"test.csv has no column '{missing}'"):
            read_split(spark, str(path), UNLABELLED_COLUMNS)


def test_too_many_fields_raises_even_with_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,label\none, two,a\n")
    with pytest.raises(MalformedCsvError, match="too_many_fields on line 2"):
        read_csv(spark, str(tmp_path)).select("label").collect()


def test_rows_without_key_are_ordered_by_file_name_and_position(spark, tmp_path):
    texts = [
        [f"{file_index}-{i}" for i in range(file_index * 7 % 11)]
        for file_index in range(12)
    ]
    for file_index, lines in enumerate(texts):
        (tmp_path / f"{file_index:02d}.csv").write_text("\n".join(["text", *lines]))
    rows = read_split(spark, str(tmp_path), ["text"]).orderBy("row_id").collect()
    assert [row.text for row in rows] == [text for lines in texts for text in lines]


def test_validate_deliveries_assigns_status_per_file(spark):
    validated_df = validate_deliveries(
        create_raw_files_df(spark, [content for _, content in EDGE_CASE_FILES])
    )
    assert [row.status for row in sorted(validated_df.collect())] == [
        status for status, _ in EDGE_CASE_FILES
    ]
    test_split_df = validate_deliveries(
        create_raw_files_df(spark, [b"text,label", b"id,text\n1"], "test")
    )
    assert_same_rows(
        test_split_df.select("status", "record_count"),
        [("missing_id", None), ("ok", 1)],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_extract_delivery_records_parses_stdlib_csv_output(spark, quoting):
    texts = [*generate_special_char_texts(3_000), '"long", ' * 100_000]
    content = io.StringIO()
    records = [("text", "id"), *[(text, i) for i, text in enumerate(texts)]]
    csv.writer(content, quoting=quoting).writerows(records)
    actual_df = extract_delivery_records(
        create_raw_files_df(spark, [content.getvalue().encode()], "test")
    )
    expected = [(i, str(i), unless_missing(text), None) for i, text in enumerate(texts)]
    assert_same_rows(actual_df.select("record_no", "id", "text", "label"), expected)


def test_parsing_matches_reference_parser_for_all_short_files(spark):
    bodies = [
        "".join(chars) for size in range(7) for chars in product('a,"\r\n', repeat=size)
    ]
    expected_statuses, expected_records = [], []
    for file_id, body in enumerate(bodies):
        parsed = brute_force.parse_csv_records(body)
        is_ok = parsed is not None and all(len(fields) <= 2 for fields in parsed)
        expected_statuses.append((file_id, "ok" if is_ok else "malformed"))
        for record_no, fields in enumerate(parsed if is_ok else ()):
            expected_records.append(
                (file_id, record_no, *map(unless_missing, [*fields, ""][:2]))
            )
    raw_files_df = create_raw_files_df(
        spark, [f"text,label\n{body}".encode() for body in bodies]
    )
    assert_same_rows(
        validate_deliveries(raw_files_df).select("file_id", "status"), expected_statuses
    )
    actual_df = extract_delivery_records(raw_files_df).select(
        "file_id", "record_no", "text", "label"
    )
    assert_same_rows(actual_df, expected_records)


def test_error_locations_match_reference_parser_for_all_short_files(spark):
    alphabet = [b"a", b",", b'"', b"\r", b"\n"]
    contents = [
        b"".join(chars) for size in range(7) for chars in product(alphabet, repeat=size)
    ]
    contents += [b'\xef\xbb\xbf"a",b\n\n1,2,', "\ufffd\n".encode() + b'"\n\xe0\n\xff']
    expected = [
        (i, *error)
        for i, c in enumerate(contents)
        if (error := brute_force.find_csv_error(c))
    ]
    actual_df = find_delivery_errors(create_raw_files_df(spark, contents)).filter(
        "line_no IS NOT NULL"
    )
    assert_same_rows(actual_df.select("file_id", "fault", "line_no"), expected)


def test_invalid_files_are_rejected_with_error_details(spark, folder):
    statuses = dict(
        validate_csv_files(spark, folder).select("file_id", "status").collect()
    )
    expected = [
        (
            r["file_id"],
            r["file_path"],
            *(brute_force.find_csv_error(r["content"]) or (status, None)),
        )
        for r in brute_force.ProjectTables(folder).rows("csv_files")
        if (status := statuses[r["file_id"]]) != "ok"
    ]
    assert_same_rows(reject_broken_split_files(spark, folder), expected)


@pytest.mark.parametrize("given", ["file", "folder"])
@pytest.mark.parametrize(
    "content",
    [
        b'text,label\na,b\n"never closed,b\n' + b"more,b\n" * 1000,
        b"text,label\nhello,,human\n",
        "text,label\n\nда,но\n".encode("cp1251"),
        b'text,label\n"two\nlines"x,b\n',
        b'text,label\na,"b"\r',
        b'\n"text"s,label\n',
    ],
    ids=range(6),
)
def test_malformed_split_raises_with_file_name_error_type_and_line(
    spark, tmp_path, content, given
):
    (tmp_path / "a.csv").write_text("text,label\nfine,b\n")
    (tmp_path / "b c.csv").write_bytes(content)
    message = "b c.csv is refused: {} on line {}$".format(
        *brute_force.find_csv_error(content)
    )
    with pytest.raises(MalformedCsvError, match=message):
        read_csv(spark, str(tmp_path / "b c.csv" if given == "file" else tmp_path))


def test_part_files_may_differ_in_column_order_and_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'text,label\r\n"one\r\ntwo",x\r\n')
    (tmp_path / "b.csv").write_bytes(b'\n"label",text\nx,three\r\nx,four\nx,five\r')
    rows = [
        row[1:] for row in sorted(read_split(spark, str(tmp_path), ["text"]).collect())
    ]
    assert rows == [(text, "x") for text in ("one\r\ntwo", "three", "four", "five\r")]
    single_file_df = read_csv(spark, str(tmp_path / "b.csv")).select("text", "label")
    assert single_file_df.collect() == rows[1:]


@pytest.mark.parametrize(
    ("name", "content"), [("b.csv", ""), ("b.csv", "text"), ("_b.csv", "a,b")]
)
def test_part_files_are_never_silently_skipped(spark, tmp_path, name, content):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / name).write_text(content)
    with pytest.raises(MalformedCsvError, match=name):
        read_csv(spark, str(tmp_path))


def test_multi_partition_read_is_materialized_and_preserves_order(spark, tmp_path):
    texts = [
        *generate_special_char_texts(3_000),
        'a "long",\n\n' * 2_000,
        '5" disk',
        "last",
    ]
    content, path = io.StringIO(), tmp_path / "a.csv"
    csv.writer(content).writerows([("two\nlines", "text"), *enumerate(texts[:-2])])
    path.write_bytes(content.getvalue().encode() + b'a,5" disk\nb,last')
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 5_000):
        assert csv_ranges.read_lines(spark, str(path)).rdd.getNumPartitions() > 10
        df = read_split(spark, str(path), ["text"])
    path.write_text("no longer needed")
    assert [row.text for row in sorted(df.collect())] == list(
        map(unless_missing, texts)
    )


def test_every_delivery_gets_status_and_split_from_relative_path(spark, tmp_path):
    expected = {
        "B.CSV": ("", "ok"),
        "d.txt": ("", "passed_over"),
        "test/train_like.csv": ("test", "ok"),
        "train/_c.csv": ("train", "passed_over"),
    }
    input_dir = tmp_path / "dev" / "inbox"
    for name in expected:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text("id,text,label\n")
    rows = validate_deliveries(read_deliveries(spark, str(input_dir))).collect()
    assert {
        r.file_path.split("inbox/")[1]: (r.split_name, r.status) for r in rows
    } == expected


def test_read_deliveries_loads_directory_recursively(spark, tmp_path):
    contents = {
        "dev_full.csv": "text,label\na,b\n",
        "test/empty.csv": "",
        "test/odd name 100%.csv": "id,text\n1,a\n2,b",
        "train/deep/ж.csv": "text\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    validated_df = validate_deliveries(read_deliveries(spark, str(tmp_path)))
    assert sorted(
        validated_df.select("file_id", "split_name", "status", "record_count").collect()
    ) == [
        (0, "dev", "ok", 1),
        (1, "test", "empty", None),
        (2, "test", "ok", 2),
        (3, "train", "missing_label", None),
    ]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_deliveries(spark, str(tmp_path / "nowhere"))
