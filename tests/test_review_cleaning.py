"""Test the JSON jobs against Python's JSON parser. All JSON here is synthetic test data."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from starloom.reviews import cleaning, queries
from starloom.sources import json_files
from starloom.sources.operational import read_source
from tests import plain_python as plain
from tests.support import assert_rows_equal, make_df, read_source_records


def test_clean_lines(spark, data_dir):
    expected = [
        (
            line_id,
            record["id"],
            plain.integer(record.get("product_id"), 64),
            plain.integer(record.get("rating"), 32),
            plain.meta(record, "lang"),
            plain.meta(record, "source"),
            plain.parse_timestamp(record.get("posted_at")),
            *plain.derive_text_columns(record),
        )
        for line_id, record in plain.parse_accepted_lines(
            read_source_records(data_dir, "review_lines")
        ).items()
    ]
    assert_rows_equal(queries.json_clean_transform(spark, data_dir), expected)


def test_quarantined_lines(spark, data_dir):
    expected = plain.rejected(read_source_records(data_dir, "review_lines"))
    assert_rows_equal(queries.quarantine_review_lines(spark, data_dir), expected)


def test_replies(spark, data_dir):
    expected = [
        (
            line_id,
            position,
            record["id"],
            *[plain.string(reply.get(name)) for name in ("author", "text")],
        )
        for line_id, record in plain.parse_accepted_lines(
            read_source_records(data_dir, "review_lines")
        ).items()
        if isinstance(record.get("replies"), list)
        for position, reply in enumerate(record["replies"])
        if isinstance(reply, dict)
    ]
    assert_rows_equal(queries.flatten_review_replies(spark, data_dir), expected)


def test_clean_files(spark, data_dir):
    expected = [
        (
            file["file_id"],
            label,
            plain.integer(record.get("id"), 64),
            plain.integer(record.get("rating"), 32),
            plain.meta(record, "lang"),
            *plain.derive_text_columns(record),
        )
        for file in read_source_records(data_dir, "review_files")
        for label, record in (plain.parse_file_records(file["content"]) or {}).items()
    ]
    assert_rows_equal(queries.clean_review_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("load", "columns", "sound"),
    [
        (cleaning.load_lines, "line_id long, raw string", ['{"id": 7}', '{"id": 8}']),
        (
            cleaning.load_files,
            "file_id long, content string",
            ['[{"id": 7}]', '{"id": {"0": 8}}'],
        ),
    ],
    ids=["lines", "files"],
)
def test_load_scans_input_once_for_reviews_and_quarantine(
    spark, tmp_path, load, columns, sound
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    input_df = make_df(spark, columns, enumerate([*sound, "{", None]))
    result = load(
        input_df.withColumn(input_df.columns[1], count_reads(input_df.columns[1])),
        str(tmp_path),
    )
    assert_rows_equal(result.reviews.select("id"), [(7,), (8,)])
    assert_rows_equal(result.quarantine, [(2, "{", "malformed"), (3, None, "empty")])
    assert rows_read.value == 4


def test_rejected_files_retain_full_content(spark, data_dir):
    files = read_source_records(data_dir, "review_files")
    expected = [
        file.values()
        for file in files
        if plain.parse_file_records(file["content"]) is None
    ]
    rejected_df = json_files.rejected_files(
        read_source(spark, data_dir, "review_files")
    )
    assert_rows_equal(rejected_df.drop("reason"), expected)


def test_field_profile(spark, data_dir):
    occurrences_by_field_type = defaultdict(list)
    for file in read_source_records(data_dir, "review_files"):
        for record in (plain.parse_file_records(file["content"]) or {}).values():
            field_types = {
                (field, plain.json_type_name(value)) for field, value in record.items()
            }
            for field, value in record.items():
                if isinstance(value, dict):
                    field_types |= {
                        (f"{field}.{k}", plain.json_type_name(v))
                        for k, v in value.items()
                    }
            for field_type in field_types:
                occurrences_by_field_type[field_type].append(
                    (file["received_at"], file["file_id"])
                )
    expected = [
        (
            *field_type,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for field_type, occurrences in occurrences_by_field_type.items()
    ]
    assert_rows_equal(queries.infer_json_schema(spark, data_dir), expected)


def test_inferred_table_has_every_record(spark, data_dir):
    expected = [
        (file["file_id"], label)
        for file in read_source_records(data_dir, "review_files")
        for label in plain.parse_file_records(file["content"]) or {}
    ]
    assert_rows_equal(
        queries.scan_json(spark, data_dir).select("_file_id", "_row_label"), expected
    )


def test_infers_types_across_row_and_column_oriented_json(spark):
    contents = [
        '[{"id": 1, "score": 1, "ok": true, "mixed": 7, "meta": {"a": 1}}]',
        '{"id": {"5": null}, "score": {"5": 2.5}, "mixed": {"5": "x"}}',
    ]
    files_df = make_df(spark, "file_id long, content string", enumerate(contents))
    inferred_df = json_files.infer_table(files_df)
    assert inferred_df.dtypes[2:] == [
        ("id", "bigint"),
        ("meta", "string"),
        ("mixed", "string"),
        ("ok", "boolean"),
        ("score", "double"),
    ]
    expected = [
        (0, "0", 1, '{"a":1}', "7", True, 1.0),
        (1, "5", None, None, "x", None, 2.5),
    ]
    assert_rows_equal(inferred_df, expected)


def test_rarest_fields_beyond_column_limit_overflow_into_map(spark, monkeypatch):
    monkeypatch.setattr(json_files, "MAX_INFERRED_COLUMNS", 1)
    content = '[{"a": 1, "b": 2, "c": []}, {"b": 3}]'
    files_df = make_df(spark, "file_id long, content string", [(1, content)])
    expected = [(1, "0", 2, {"a": "1", "c": "[]"}), (1, "1", 3, {})]
    assert_rows_equal(json_files.infer_table(files_df), expected)


def test_inference_preserves_precision_and_resolves_case_collisions(spark, tmp_path):
    big_number = "1234567890" * 5
    content = f"""[{{"id": 9007199254740993, "ID": 1, "id_2": {big_number}, "x": 1e2,
                     "{big_number}": "{big_number}"}},
                   {{"id": 18446744073709551617, "id_2": -7, "x": 0.30000000000000004}}]"""
    inferred_df = json_files.infer_table(
        make_df(spark, "file_id long, content string", [(1, content)])
    )
    inferred_df.write.parquet(f"{tmp_path}/out")
    assert inferred_df.columns[2:] == [big_number, "ID", "id_3", "id_2", "x"]
    expected = [
        (big_number, 1, 2**53 + 1, big_number, 100.0),
        (None, None, 2**64 + 1, "-7", 0.1 + 0.2),
    ]
    assert [
        tuple(row)[2:] for row in inferred_df.orderBy("_row_label").collect()
    ] == expected


def test_parses_valid_json_exceeding_spark_parser_limits(spark):
    oversized_fields = [
        '"n": ' + "7" * 5000,
        '"a": ' + "[" * 1000 + "]" * 1000,
        f'"{"k" * 50_001}": 1',
    ]
    oversized_fields.append(f'"s": "{"x" * 20_000_001}"')
    valid_lines = [
        f'{{"id": 1, {field}, "text": "Ok", "replies": [{{"text": "a"}}]}}'
        for field in oversized_fields
    ]
    malformed_lines = [valid_lines[0] + "x", valid_lines[1][:-1]]
    lines_df = make_df(
        spark, "line_id long, raw string", enumerate(valid_lines + malformed_lines)
    )
    assert_rows_equal(
        cleaning.clean_lines(lines_df).select("id", "clean_text"), [(1, "ok")] * 4
    )
    assert_rows_equal(
        cleaning.rejected_lines(lines_df).select("reason"), [("malformed",)] * 2
    )
    assert cleaning.replies(lines_df).count() == 4
    files_df = lines_df.selectExpr(
        "line_id AS file_id", "concat('[', raw, ']') AS content"
    )
    assert cleaning.clean_files(files_df).count() == 4


def test_excessively_nested_json_is_rejected_as_too_large_or_raises(spark):
    raw = '[{"id": 1, "a": ' + "[" * 100_000 + "]" * 100_000 + "}]"
    lines_df = make_df(spark, "line_id long, raw string", [(1, raw)])
    files_df = lines_df.toDF("file_id", "content")
    for rejected_df in (
        cleaning.rejected_lines(lines_df),
        json_files.rejected_files(files_df),
    ):
        assert_rows_equal(rejected_df.select("reason"), [("too_large",)])
    assert (
        cleaning.clean_lines(lines_df).isEmpty()
        and cleaning.clean_files(files_df).isEmpty()
    )
    for read in (
        cleaning.replies(lines_df).collect,
        lambda: json_files.infer_table(files_df),
    ):
        with pytest.raises(Exception, match="too large or deep"):
            read()


def test_loads_export_directory_with_custom_schema_and_stop_words(spark, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    row_oriented_json = '[\n{"text": "The FISH", "tags": ["a", 1], "on": "2022-01-31"}]'
    (export_dir / "rows.json").write_text(row_oriented_json)
    (export_dir / "columns.json").write_text(
        '{"text": {"7": "fish, Été"}, "weight": {"7": 2}}'
    )
    (export_dir / "cut é+%20.json").write_text('[{"text": "the')
    (export_dir / "nothing + 100%.json").touch()
    (export_dir / "error.json").write_text('{"error": "quota"}')
    schema = StructType.fromDDL(
        "text string, tags array<string>, on date, weight double"
    )

    files_df = json_files.read_json_files(spark, str(export_dir))
    result = cleaning.load_files(
        files_df, str(tmp_path / "out"), schema, stop_words=["Fish"]
    )

    assert_rows_equal(
        result.reviews.drop("file_id"),
        [
            ("0", "The FISH", ["a", None], date(2022, 1, 31), None, "the fish", "the"),
            ("7", "fish, Été", None, None, 2.0, "fish été", "été"),
        ],
    )
    assert_rows_equal(
        result.quarantine.select("file_name", "reason"),
        [
            ("cut é+%20.json", "malformed"),
            ("error.json", "unknown_layout"),
            ("nothing + 100%.json", "empty"),
        ],
    )


def test_json_lines_load_is_lossless_and_idempotent(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"id": 1, "text": "It is"}\n\n{"id": 2\n')
    (tmp_path / "b.jsonl").write_text('{"id": 1, "text": "It is"}\r\n[]')
    for _ in range(2):
        lines_df = json_files.read_json_lines(spark, f"{tmp_path}/*.jsonl")
        result = cleaning.load_lines(lines_df, str(tmp_path / "out"), stop_words=[])

    assert_rows_equal(result.reviews.select("id", "kept_words"), [(1, "it is")] * 2)
    assert_rows_equal(
        result.quarantine.selectExpr("substring_index(file_path, '/', -1)", "reason"),
        [("a.jsonl", "empty"), ("a.jsonl", "malformed"), ("b.jsonl", "not_object")],
    )
    stored_ids_df = result.reviews.select("line_id").union(
        result.quarantine.select("line_id")
    )
    assert_rows_equal(stored_ids_df, lines_df.select("line_id").distinct())
