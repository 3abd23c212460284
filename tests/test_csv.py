"""Tests for reading, extracting, writing and publishing CSV. The malformed lines are synthetic test data."""

import gzip
import json
import math
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from carbon_strata.functions.csv_cells import MISSING_MARKERS
from carbon_strata.jobs import delivery
from carbon_strata.jobs.extract import audit_lines, extract_panel, load_csv
from carbon_strata.plans import extraction
from carbon_strata.plans.extraction_sql import EXTRACT_PANEL
from carbon_strata.plans.shared_sql import PANEL_COLUMNS, build_csv_ctes
from carbon_strata.schemas import PANEL
from carbon_strata.session import default_settings
from carbon_strata.sources.csv_files import read_csv, write_csv
from tests.builders import PANEL_HEADER, panel, row
from tests.compare import assert_rows, fetch_sql_rows

WIDE_LINES = [
    "note,co2_per_capita,co2,gdp,population,iso_code,year,country",
    "x,4,3,2,1,AAA,1900,A",
    '"y,z",inf,-inf,NA,"1e3",BBB,2022," B, ""the"" second "',
    "",
    "x,4,3,2,1,AAA,1899,Too early",
    "x,4,3,2,1,,2000,World",
    "x,4,3,2,1,AAA,2000.0,No year",
    "x,4,3,2,1,AAA,2000,Surplus,",
    'x,4,3,2,1,AAA,2000,"Unclosed',
    "x,pending,3,2,1,CCC,2000",
]
EXPECTED_ROWS = [
    ("A", 1900, "AAA", 1.0, 2.0, 3.0, 4.0),
    (' B, "the" second ', 2022, "BBB", 1000.0, None, -math.inf, math.inf),
    (None, 2000, "CCC", 1.0, 2.0, 3.0, None),
]


def write_csv_file(path: Path, lines: list[str], ending: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes((ending.join(lines) + ending).encode())
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_extraction_resolves_columns_by_name_and_quarantines_malformed_lines(
    spark, tmp_path, ending
):
    run = extract_panel(
        spark,
        write_csv_file(tmp_path / "wide.csv", WIDE_LINES, ending),
        str(tmp_path / "new" / "panel"),
    )

    assert_rows(run.output.read(), EXPECTED_ROWS)
    quarantined_df = spark.read.parquet(run.quarantine_path)
    assert_rows(
        quarantined_df.drop("file_name"), [(8, WIDE_LINES[7]), (9, WIDE_LINES[8])]
    )
    assert quarantined_df.first().file_name.endswith("wide.csv")
    files = list(Path(run.output.path).glob("*.csv"))
    assert {file.read_text().splitlines()[0] for file in files} == {PANEL_HEADER}
    assert_rows(
        run.summary(),
        [(6, 8, 3, 7, 1900, 2022, 2, sum(file.stat().st_size for file in files))],
    )


def test_round_trip_preserves_carriage_return_in_field(spark, tmp_path):
    source = write_csv_file(
        tmp_path / "wide.csv", [PANEL_HEADER, '"A\rB",2000,AAA,1,1,1,1'], "\r\n"
    )
    extract_panel(spark, source, str(tmp_path / "out"))
    records_df = read_csv(spark, str(tmp_path / "out")).records(PANEL).drop("line_id")
    assert_rows(records_df, [("A\rB", 2000, "AAA", 1.0, 1.0, 1.0, 1.0)])


def test_extraction_supports_roll_ups_and_custom_year_range(spark, tmp_path):
    source = write_csv_file(tmp_path / "wide.csv", WIDE_LINES)
    run = extract_panel(
        spark,
        source,
        str(tmp_path / "out"),
        first_year=None,
        last_year=2000,
        keep_roll_ups=True,
    )
    assert {record.country for record in run.output.read().collect()} == {
        "A",
        "Too early",
        "World",
        None,
    }


def test_extraction_replaces_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    output = tmp_path / "out"
    write_csv_file(output / "notes.txt", ["kept by somebody else"])
    extract_panel(
        spark,
        write_csv_file(tmp_path / "old.csv", [PANEL_HEADER, "Old,2000,OLD,1,1,1,1"]),
        str(output),
    )
    extract_panel(spark, write_csv_file(tmp_path / "new.csv", WIDE_LINES), str(output))

    assert_rows(
        read_csv(spark, str(output)).records(PANEL).drop("line_id"), EXPECTED_ROWS
    )
    assert (output / "notes.txt").exists()


def test_reruns_archive_previous_output_without_exposing_duplicates(spark, tmp_path):
    source = write_csv_file(tmp_path / "wide.csv", WIDE_LINES)
    output = tmp_path / "out"
    for _ in range(3):
        extract_panel(spark, source, str(output))
    assert spark.read.csv(
        str(output), header=True, escape='"', multiLine=True
    ).count() == len(EXPECTED_ROWS)
    assert len(list((output / "_superseded").iterdir())) == 2


def test_extraction_fails_before_writing_when_input_is_invalid(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        extract_panel(spark, str(tmp_path / "absent.csv"), output)
    (tmp_path / "nothing").mkdir()
    with pytest.raises(FileNotFoundError):
        extract_panel(spark, str(tmp_path / "nothing"), output)
    with pytest.raises(ValueError, match="gdp"):
        extract_panel(
            spark,
            write_csv_file(
                tmp_path / "narrow.csv", [PANEL_HEADER.replace("gdp", "GDP")]
            ),
            output,
        )
    write_csv_file(tmp_path / "mixed" / "a.csv", [PANEL_HEADER])
    write_csv_file(tmp_path / "mixed" / "b.csv", WIDE_LINES)
    with pytest.raises(ValueError, match="different headers"):
        extract_panel(spark, str(tmp_path / "mixed"), output)
    assert not Path(output).exists()


def test_audit_assigns_one_outcome_per_line(spark, tmp_path):
    audit_df = audit_lines(
        spark,
        write_csv_file(tmp_path / "wide.csv", WIDE_LINES),
        str(tmp_path / "quarantine"),
    )
    assert_rows(
        audit_df.drop("file_name"),
        [
            ("header", 1, 1),
            ("extracted", 3, 2),
            ("empty_line", 1, 4),
            ("out_of_range", 1, 5),
            ("roll_up", 1, 6),
            ("no_year", 1, 7),
            ("malformed", 2, 8),
        ],
    )


def test_line_numbers_and_order_are_preserved_across_file_splits(spark, tmp_path):
    def make_lines(name: str) -> list[str]:
        return [
            "file,line",
            *[
                f"{name},{line_no}{',surplus' * (line_no % 7 == 0)}"
                for line_no in range(2, 400)
            ],
        ]

    write_csv_file(tmp_path / "a.csv", make_lines("a"))
    write_csv_file(tmp_path / "b.csv", make_lines("b"))
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(make_lines("c")).encode())
    )

    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        csv = read_csv(spark, str(tmp_path))
        expected_malformed = [
            (line_no, f"{name},{line_no},surplus")
            for name in "abc"
            for line_no in range(7, 400, 7)
        ]
        assert_rows(csv.malformed().drop("file_name"), expected_malformed)
        records = csv.records(StructType.fromDDL("file string, line int")).collect()
    expected = [
        (name, line_no) for name in "abc" for line_no in range(2, 400) if line_no % 7
    ]
    assert [record[1:] for record in sorted(records)] == expected


def test_schema_inference_matches_pandas(spark, tmp_path):
    lines = ["\ufeffwhole,real,text,empty,gappy", "1,1,1,,1", '"-2",inf,x y,NA,2.5']
    source = write_csv_file(
        tmp_path / "any.csv",
        lines + [f"3,1e3,{marker},{marker},{marker}" for marker in MISSING_MARKERS],
    )
    loaded = load_csv(spark, source, str(tmp_path / "table"))
    expected = pd.read_csv(source)

    spark_types = {"int64": "bigint", "float64": "double", "object": "string"}
    column_stats = [
        (name, spark_types[str(series.dtype)], series.count(), len(series))
        for name, series in expected.items()
    ]
    assert_rows(
        loaded.columns.drop("column_no"),
        [
            (name, dtype, int(non_null), total)
            for name, dtype, non_null, total in column_stats
        ],
    )
    assert_rows(
        loaded.records,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


def test_load_csv_handles_irregular_column_names_and_bigint_overflow(spark, tmp_path):
    source = write_csv_file(
        tmp_path / "any.csv",
        ['a.b,A.B,,"c,`d`"', "9223372036854775807,9223372036854775808,1"],
    )
    records_df = load_csv(spark, source, str(tmp_path / "table")).records
    assert records_df.dtypes == [
        ("a.b", "bigint"),
        ("A.B_2", "double"),
        ("_3", "bigint"),
        ("c,`d`", "double"),
    ]
    assert_rows(records_df, [(2**63 - 1, 2.0**63, 1, None)])


TEXT_STRATEGY = (
    st.none()
    | st.text(st.sampled_from("a ,\"\\\n\r\t#'é\u2028\ufeff\U0001f30d"), max_size=6)
    | st.just("NA")
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, st.none() | st.floats()),
        min_size=20,
        max_size=40,
    )
)
@example(
    [("\r\n", "\r", 5e-324), ('""', " ", 1.7976931348623157e308), ("", "\\", -0.0)]
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, cells):
    panel_df = panel(
        spark, [row(country, iso_code=code, co2=co2) for country, code, co2 in cells]
    )
    actual_df = (
        write_csv(panel_df, str(tmp_path_factory.mktemp("csv")))
        .read()
        .select("country", "iso_code", "co2")
    )
    expected = [
        (country or None, code or None, co2 if co2 == co2 else None)
        for country, code, co2 in cells
    ]
    assert sorted(repr(tuple(record)) for record in actual_df.collect()) == sorted(
        map(repr, expected)
    )


def test_extract_summary_matches_extracted_data(spark, data_dir):
    summary = extraction.extract_summary(spark, data_dir).first()
    stats_sql = f"SELECT count(*), min(year), max(year), count(DISTINCT country) FROM ({EXTRACT_PANEL})"
    (expected_stats,) = fetch_sql_rows(data_dir, stats_sql)
    ((input_count,),) = fetch_sql_rows(
        data_dir, f"WITH {build_csv_ctes('raw_csv_lines')} SELECT count(*) FROM records"
    )
    assert (
        summary.output_rows,
        summary.min_year,
        summary.max_year,
        summary.countries,
    ) == expected_stats
    assert summary.input_rows == input_count
    assert summary.output_bytes > summary.output_rows


def test_every_record_is_published_once_as_standard_json(spark, data_dir):
    published = extraction.publish_messages(spark, data_dir).collect()
    records = fetch_sql_rows(
        data_dir,
        f"WITH {build_csv_ctes('reduced_csv_lines')} SELECT {PANEL_COLUMNS} FROM records",
    )
    assert sorted(repr(message[1:]) for message in published) == sorted(
        map(repr, records)
    )
    for message in published:
        assert (
            list(json.loads(message.payload, parse_constant=pytest.fail)) == PANEL.names
        )


def test_merge_delivery_is_idempotent_for_panel_values(spark, tmp_path):
    table = delivery.panel_table(spark, str(tmp_path / "panel"))
    delivery.load_base(
        table,
        panel(spark, [row("Kept"), row("Kept", co2=2.0), row("Same"), row("Revised")]),
    )
    lines = [
        "Same,2010,AAA,1e6,1e9,1,1",
        "Revised,2010,AAA,9,9,9,9",
        "Revised,2010,AAA",
        "New,2010,AAA,,,5",
    ]
    merge_args = (
        spark,
        table,
        write_csv_file(tmp_path / "delivery.csv", [PANEL_HEADER, *lines]),
        str(tmp_path / "quarantine"),
    )

    delivery.merge_delivery(*merge_args)
    assert_rows(
        table.read().select("country", "co2", "outcome", "previous_co2"),
        [
            ("Kept", 2.0, "kept", 2.0),
            ("Same", 1.0, "unchanged", 1.0),
            ("Revised", None, "updated", 1.0),
            ("New", 5.0, "inserted", None),
        ],
    )
    first_merge_rows = table.read().select(PANEL.names).collect()
    delivery.merge_delivery(*merge_args)
    assert_rows(table.read().select(PANEL.names), first_merge_rows)
