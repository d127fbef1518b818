"""Tests for CSV ingestion. All input files, including the malformed records, are synthetic."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.odd_tables import generate_csv_files
from tests.support import (
    Stop,
    assert_same_rows,
    column,
    get_physical_plan,
    session_settings,
    table,
)
from tillcast.exceptions import MalformedDateError
from tillcast.functions.text import COMMON_DATE_FORMATS
from tillcast.jobs import ingest
from tillcast.jobs.ingest import DayTable, StoreTable, check_day_files
from tillcast.jobs.prepare import export_wide_features, load_inputs_with_inferred_layout
from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT
from tillcast.plans.features import FeaturePlan
from tillcast.queries.ingest import (
    features_for_any_layout,
    ingest_day_files,
    ingest_store_files,
    recover_quarantined_days,
    validate_day_files,
)
from tillcast.sources import deliveries
from tillcast.sources.deliveries import LINES_PER_BLOCK, OpenFolder, read_quarantine
from tillcast.sources.versions import Versions

MALFORMED_CSV = 'Sales,Store,Date\n5.5,1,2021-01-02\n\n"5,1,2021-01-02\nx,1,2021-02-30\n5,1.5,2021-01-02\n5,1\n'


def make_day_files_df(spark, *contents: str, first_id: int = 1):
    rows = [
        (file_id, f"file_{file_id:04d}.csv", text)
        for file_id, text in enumerate(contents, start=first_id)
    ]
    return table(spark, "day_files", rows)


def write_folder(folder: Path, rows: list[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for _, name, text in rows:
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_quarantines_rejected_lines_with_reason(spark, output):
    day_table = DayTable(spark, output)
    day_table.load(make_day_files_df(spark, MALFORMED_CSV))
    assert day_table.rows().collect() == [
        (1, 2, 1, date(2021, 1, 2), None, 5.5, None, None, None, None, None)
    ]
    assert sorted(day_table.quarantine().collect()) == [
        (1, "file_0001.csv", 4, '"5,1,2021-01-02', "bad_shape"),
        (1, "file_0001.csv", 5, "x,1,2021-02-30", "bad_date"),
        (1, "file_0001.csv", 6, "5,1.5,2021-01-02", "bad_number"),
        (1, "file_0001.csv", 7, "5,1", "bad_shape"),
    ]


def test_strict_load_raises_on_malformed_date_and_adds_no_rows(spark, output):
    day_table = DayTable(spark, output)
    with pytest.raises(MalformedDateError, match="file_0001.csv, line 5"):
        day_table.load(make_day_files_df(spark, MALFORMED_CSV), strict=True)
    assert day_table.rows().count() == 0


def test_load_is_idempotent_even_after_failure(spark, output, monkeypatch):
    day_table = DayTable(spark, output)
    day_table.load(make_day_files_df(spark, "Store\n1\n1"))
    both_files_df = make_day_files_df(spark, "Store\n1\n1", "Store\n2\nx")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ingest, "write_table", Stop.here)
        day_table.load(both_files_df)
    assert column(day_table.rows(), "store_id") == [1, 1]
    day_table.load(both_files_df)
    day_table.load(both_files_df)
    assert sorted(column(day_table.rows(), "store_id")) == [1, 1, 2]
    assert day_table.quarantine().count() == 1


@pytest.mark.parametrize(
    "kind, layout", [(DayTable, DAYS_LAYOUT), (StoreTable, STORES_LAYOUT)]
)
def test_folder_load_matches_table_load(spark, tmp_path, kind, layout):
    contents = [
        text for _, _, text in generate_csv_files(random.Random(3), layout, 20) if text
    ]
    files_df = make_day_files_df(spark, *contents)
    from_table = kind(spark, f"{tmp_path}/a")
    from_folder = kind(spark, f"{tmp_path}/b")
    from_table.load(files_df)
    from_folder.load(write_folder(tmp_path / "in", files_df.collect()))
    assert from_table.rows().count() > 0
    assert_same_rows(from_folder.rows(), from_table.rows())
    assert_same_rows(
        from_folder.quarantine().drop("file_name"),
        from_table.quarantine().drop("file_name"),
    )


def test_folder_load_is_incremental(spark, tmp_path, output):
    day_table = DayTable(spark, output)
    day_table.load(write_folder(tmp_path / "in", [(0, "b.csv", "Store\n1\n")]))
    day_table.load(write_folder(tmp_path / "in", [(0, "a.csv", "Store\n2\n")]))
    assert sorted(day_table.rows().select("file_id", "store_id").collect()) == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("as_folder", [False, True])
def test_preserves_line_numbers_across_file_splits(spark, tmp_path, output, as_folder):
    n_lines = 7 * LINES_PER_BLOCK + 1
    files_df = make_day_files_df(
        spark,
        "Store\r\n" + "".join(f"{line_no}\r\n" for line_no in range(2, n_lines + 2)),
    )
    day_table = DayTable(spark, output)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        day_table.load(
            write_folder(tmp_path / "in", files_df.collect()) if as_folder else files_df
        )
    assert (
        day_table.rows().count()
        == day_table.rows().where("store_id = line_no").count()
        == n_lines
    )


def test_parses_small_files_without_staging_and_skips_loaded_files(spark, tmp_path):
    path = write_folder(
        tmp_path / "in", [(0, "a b.csv", "\ufeffStore\n1\n"), (0, "empty.csv", "")]
    )
    folder = OpenFolder.at(spark, path)
    assert folder.staged is None and "partitioning" not in get_physical_plan(
        folder.lines(DAYS_LAYOUT)
    )
    report_df = check_day_files(spark, path)
    assert sorted(
        report_df.selectExpr(
            "file_id", "n_accepted", "left(missing_columns, 5)"
        ).collect()
    ) == [
        (1, 1, "Date,"),
        (2, 0, "Store"),
    ]
    new_lines_df = OpenFolder.at(
        spark, path, loaded=report_df["file_id", "file_name"]
    ).lines(DAYS_LAYOUT)
    assert new_lines_df.count() == 0 and not any(
        name.endswith(".csv") for name in new_lines_df.inputFiles()
    )


def test_alternate_date_formats_are_parsed_on_request_or_recovered_later(
    spark, tmp_path, monkeypatch
):
    date_cases = {
        "2021-01-04": date(2021, 1, 4),
        "2021-01-04 00:00:00": date(2021, 1, 4),
        "20210104T23:59": date(2021, 1, 4),
        "2021/1/4": date(2021, 1, 4),
        "03.01.2021": date(2021, 3, 1),
        "13.01.2021": date(2021, 1, 13),
        "1-13-2021": date(2021, 1, 13),
        **dict.fromkeys(["2021-02-30", "2020-13-01", "2021-01/04", "13.13.2021"]),
        **dict.fromkeys(["0000.1.1", "2021-01-04 24:00", "1.1.21"]),
    }
    files_df = make_day_files_df(
        spark,
        "\n".join(
            ["Store,Date", *[f"1,{text}" for text in date_cases], "x,20210104", "1"]
        ),
    )
    expected = {
        line_no: sale_date
        for line_no, sale_date in enumerate(date_cases.values(), start=2)
        if sale_date
    }
    lenient_table, recovery_table, pattern_table = (
        DayTable(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    lenient_table.load(files_df, dates=COMMON_DATE_FORMATS)
    assert dict(lenient_table.rows()["line_no", "sale_date"].collect()) == expected
    pattern_table.load(files_df, dates=["dd.MM.yyyy"])
    assert sorted(column(pattern_table.rows(), "sale_date")) == [
        date(2021, 1, 3),
        date(2021, 1, 13),
    ]

    recovery_table.load(files_df)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ingest.files, "touch", Stop.here)
        recovery_table.recover()
    assert recovery_table.rows().count() == 1
    outcome_counts = recovery_table.recover().groupBy("outcome", "store_id").count()
    still_rejected = [
        ("bad_date", None, 7),
        ("bad_number", None, 1),
        ("bad_shape", None, 1),
    ]
    assert sorted(outcome_counts.collect()) == [*still_rejected, ("recovered", 1, 6)]
    recovery_table.recover()
    assert_same_rows(recovery_table.rows(), lenient_table.rows())
    assert_same_rows(recovery_table.quarantine(), lenient_table.quarantine())


def test_recovery_accounts_for_every_rejected_line(spark, data_dir):
    totals = validate_day_files(spark, data_dir).toPandas().sum(numeric_only=True)
    outcome_counts = dict(
        recover_quarantined_days(spark, data_dir).groupBy("outcome").count().collect()
    )
    assert sum(outcome_counts.values()) == totals.n_lines - totals.n_accepted
    assert outcome_counts["bad_shape"] == totals.n_bad_shape


def test_headerless_files_are_quarantined_and_add_no_columns(spark, output):
    headerless_csvs = [f"{n},{n}.5,{n + 1000}\n1,2,3" for n in range(700)]
    day_files_df = make_day_files_df(spark, "Store,Sales\n1,10", "", *headerless_csvs)
    history, _ = load_inputs_with_inferred_layout(
        spark, day_files_df, make_day_files_df(spark, "Store\n1"), output
    )
    assert history.collect() == [(1, 2, 1, 10.0)]
    rejected_df = read_quarantine(
        spark, [f"{Versions(spark, f'{output}/inputs').current()}/days"]
    )
    assert rejected_df.groupBy("reason").count().collect() == [("no_header", 1400)]


def test_store_load_overwrites_table_and_keeps_last_record_per_store(spark, output):
    store_table = StoreTable(spark, output)
    store_table.load(make_day_files_df(spark, "Store\n9"))
    store_table.load(
        make_day_files_df(
            spark,
            "Store,StoreType\n1,a\n2,a\n1,b",
            ',Store,StoreType\n0,2.0,"c,d"\n1,,e',
        )
    )
    assert sorted(store_table.rows().select("store_id", "store_type").collect()) == [
        (1, "b"),
        (2, "c,d"),
    ]
    assert column(store_table.quarantine(), "reason") == ["no_store_id"]


def test_skips_missing_columns_and_passes_through_unknown_columns(spark, output):
    day_files_df = make_day_files_df(
        spark,
        ",Store,Sales,Temp.C,Remark\n0,1,10,3.5,wet\n1,2,20,,",
        "Sales,Store\n30,2\n0,1",
    )
    store_files_df = make_day_files_df(spark, "Store,StoreType,Remark\n1,a,new\n2,A,")
    wide_df = export_wide_features(
        *load_inputs_with_inferred_layout(spark, day_files_df, store_files_df, output),
        output,
    )
    assert wide_df.columns == [
        *("store_id", "sales_amount", "Remark", "Temp.C", "Remark_2"),
        *("store_type_A", "store_type_a_2", "store_freq"),
    ]
    assert wide_df.orderBy("sales_amount").collect() == [
        (1, 10.0, "wet", 3.5, "new", 0, 1, 1 / 3),
        (2, 20.0, None, None, None, 1, 0, 2 / 3),
        (2, 30.0, None, None, None, 1, 0, 2 / 3),
    ]


def test_wide_export_matches_features_of_ingested_tables(spark, data_dir, output):
    history = ingest_day_files(spark, data_dir)
    features = FeaturePlan().fit(history, ingest_store_files(spark, data_dir), output)
    wide_df = features_for_any_layout(spark, data_dir)
    assert "Remark" in wide_df.columns
    assert_same_rows(
        wide_df.drop("Remark", "Remark_2"), features.widen(features.transform(history))
    )


def test_load_avoids_sorting_and_leaves_session_config_unchanged(
    spark, tmp_path, output, monkeypatch
):
    stored_spy = Mock(wraps=deliveries.stored)
    write_spy = Mock(wraps=deliveries.write_table)
    monkeypatch.setattr(deliveries, "stored", stored_spy)
    monkeypatch.setattr(deliveries, "write_table", write_spy)
    day_table = DayTable(spark, output)
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        day_table.load(
            write_folder(
                tmp_path / "days", [(1, "days.csv", "Store\n" + "1\nx\n" * 300)]
            )
        )
    assert stored_spy.called and not any(
        "SortAggregate" in get_physical_plan(call.args[0])
        for call in stored_spy.call_args_list
    )
    assert (
        int(write_spy.call_args.args[0]._jdf.sparkSession().conf().get(max_writers_key))
        > 3
    )
    assert spark.conf.get(max_writers_key) == "0"
    assert (
        sorted(column(day_table.rows(), "line_no")) == list(range(2, 602, 2))
        and day_table.quarantine().count() == 300
    )
