import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType

from mikomi.errors import MissingInputError
from mikomi.functions.listing import FLAG_SOURCES
from mikomi.plans import loading
from mikomi.queries import intake
from mikomi.schema import CATEGORY_SCHEMA, SHOP_FEATURES, SHOP_SCHEMA, header_name
from mikomi.sources import tables
from tests import brute_force
from tests.awkward_data import to_arrow_table, csv_text, make_shop_row
from tests.support import assert_same_rows, index_by_key


def test_loaded_shop_files_match_python_csv_reader(spark, data_dir):
    expected = brute_force.expected_shop_rows(
        brute_force.read_archive(data_dir, "shop_files")
    )
    assert_same_rows(intake.load_shop_files(spark, data_dir), expected, tolerance=0)


def test_loaded_category_files_match_python_csv_reader(spark, data_dir):
    expected = brute_force.expected_category_rows(
        brute_force.read_archive(data_dir, "category_files")
    )
    assert_same_rows(intake.load_category_files(spark, data_dir), expected, tolerance=0)


def test_validation_counts_records_by_first_error(spark, data_dir):
    expected, first_file_id_by_text = [], {}
    for file_id, text in brute_force.read_archive(data_dir, "shop_files").items():
        header, body = brute_force.parse_csv(text)
        missing = brute_force.find_missing_headers(header, SHOP_SCHEMA)
        counts = Counter(
            brute_force.get_shop_record_error(header, r) or "good"
            for r in body
            if not missing
        )
        outcomes = ("bad_width", "bad_month", "bad_number", "good")
        expected.append(
            {
                "file_id": file_id,
                "status": "refused" if missing else "accepted",
                "missing_columns": missing,
                "extra_columns": sorted(
                    set(header) - set(map(header_name, SHOP_SCHEMA.names))
                ),
                "n_records": len(body),
                **{
                    f"n_{outcome}": None if missing else counts[outcome]
                    for outcome in outcomes
                },
                "same_as_file_id": first_file_id_by_text.get(text),
            }
        )
        first_file_id_by_text.setdefault(text, file_id)
    assert_same_rows(intake.validate_shop_files(spark, data_dir), expected)


def test_quarantine_contains_exactly_the_invalid_records(spark, data_dir):
    expected = {}
    for file_id, text in brute_force.read_archive(data_dir, "shop_files").items():
        header, body = brute_force.parse_csv(text)
        if not brute_force.find_missing_headers(header, SHOP_SCHEMA):
            for record_no, fields in enumerate(body, start=1):
                if error := brute_force.get_shop_record_error(header, fields):
                    expected[file_id, record_no] = error, [fields]
    actual = {
        (row.file_id, row.record_no): (
            row.problem,
            brute_force.parse_csv(f"x\n{row.record}")[1],
        )
        for row in intake.quarantined_shop_records(spark, data_dir).collect()
    }
    assert actual == expected


def test_category_validation_agrees_with_loading(spark, data_dir):
    texts = brute_force.read_archive(data_dir, "category_files")
    validation_results = index_by_key(
        intake.validate_category_files(spark, data_dir), "file_id"
    )
    assert validation_results.keys() == texts.keys()
    for file_id, text in texts.items():
        header, body = brute_force.parse_csv(text)
        is_loaded = len(brute_force.expected_category_rows({file_id: text})) == len(
            body
        )
        is_accepted = is_loaded and not brute_force.find_missing_headers(
            header, CATEGORY_SCHEMA
        )
        assert validation_results[file_id]["status"] == (
            "accepted" if is_accepted else "refused"
        )


def test_column_types_are_inferred_from_all_values(spark, data_dir):
    features = {column.upper() for column in (*FLAG_SOURCES.values(), *SHOP_FEATURES)}
    expected = []
    for file_id, text in brute_force.read_archive(data_dir, "shop_files").items():
        header, body = brute_force.parse_csv(text)
        for name, raw_values in zip(
            header, zip(*(line for line in body if len(line) == len(header)))
        ):
            parsed_values = [
                brute_force.parse_field(value, DoubleType()) for value in raw_values
            ]
            inferred_type = (
                "string" if brute_force.UNPARSEABLE in parsed_values else "double"
            )
            if all(re.fullmatch("[+-]?[0-9]+", value or "") for value in raw_values):
                inferred_type = "integer"
            expected.append(
                {
                    "file_id": file_id,
                    "column_name": name,
                    "n_null": raw_values.count(None),
                    "inferred_type": inferred_type,
                    "numeric_feature": inferred_type != "string" and name in features,
                }
            )
    assert_same_rows(intake.infer_file_column_types(spark, data_dir), expected)


FIELDS = st.text(alphabet='a駅 ,"\n\r\\\t😀', min_size=1, max_size=6)
FILES = st.lists(
    st.fixed_dictionaries({"a": FIELDS, "b": FIELDS | st.none()}), max_size=5
)


def make_shop_csv(shop):
    return csv_text([make_shop_row(shop, 0, 1.0)], SHOP_SCHEMA.names).encode()


def test_invalid_shop_files_and_records_are_reported_with_reason(awkward_dir, output):
    loading.load_shops(f"{awkward_dir}/shop_files.parquet", output)
    rejected = index_by_key(output.read("shop_refused_files"), "file_id")
    assert sorted(rejected) == [7, 8, 10, 11, 12]
    assert rejected[7]["missing_columns"] == ["MONTH", "YEAR"]
    assert len(rejected[10]["missing_columns"]) == 36
    malformed = index_by_key(
        output.read("shop_quarantine").filter("file_id = 5"), "record_no"
    )
    assert {
        record_no: row["problem"] for record_no, row in malformed.items()
    } == dict.fromkeys((2, 3, 4, 5), "bad_width")
    assert malformed[4]["record"] == '""'


def test_rejected_category_files_report_first_error(awkward_dir, output):
    loading.load_categories(f"{awkward_dir}/category_files.parquet", output)
    rejected = index_by_key(output.read("category_refused_files"), "file_id")
    assert (rejected[3]["record_no"], rejected[3]["problem"]) == (2, "bad_DATE")
    assert rejected[8]["problem"] == "bad_NUM_SEATS"
    assert (rejected[16]["problem"], rejected[16]["detail"]) == ("bad_width", "1,2")
    assert (rejected[17]["problem"], rejected[17]["detail"]) == (
        "missing_columns",
        "YEAR",
    )


def test_reloading_overwrites_the_table(output, tmp_path):
    csv_path = tmp_path / "sales.csv"
    for shop in ("0001", "0002"):
        csv_path.write_bytes(
            csv_text([make_shop_row(shop, 0, 1.0)], SHOP_SCHEMA.names).encode()
        )
        loading.load_shops(str(csv_path), output)
    assert list(index_by_key(output.read("shop_rows"), "sakaya_dealer_cd")) == ["0002"]


def test_missing_input_error_includes_hint(output, tmp_path):
    with pytest.raises(MissingInputError, match="Put the delivered CSV files there"):
        loading.load_categories(str(tmp_path / "nowhere"), output)
