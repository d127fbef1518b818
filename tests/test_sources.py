from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import Stop, assert_same_rows, get_physical_plan, store, table
from tillcast.exceptions import InputError
from tillcast.jobs.ingest import check_day_files
from tillcast.layouts import ENRICHED_STORES_LAYOUT, STORES_LAYOUT
from tillcast.sources import files, listings
from tillcast.sources.csv_tables import read_csv, write_csv
from tillcast.sources.listings import list_files
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.versions import Versions


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "tally").startswith(
        "hdfs:///shared/tillcast/tally-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "tally")


def test_version_is_visible_only_after_commit(spark, output):
    versions = Versions(spark, output)
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publish() as first:
        files.write_json(spark, f"{first}/state.json", "Mär")
    with pytest.raises(Stop), versions.publish() as aborted:
        files.write_json(spark, f"{aborted}/state.json", "half")
        raise Stop
    assert files.read_json(spark, f"{versions.current()}/state.json") == "Mär"
    with versions.publish() as second:
        pass
    assert versions.published() == [first, second]


def test_csv_round_trip_preserves_special_characters(spark, output):
    texts = [
        None,
        "",
        " pad ",
        "a,b",
        'say "x"',
        '"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "#Mär",
    ]
    stores = table(
        spark,
        "stores",
        [
            store(n, store_type=text, promo_interval=text)
            for n, text in enumerate(texts)
        ],
    )
    write_csv(stores.limit(1), output)
    write_csv(stores.repartition(2), output)
    assert_same_rows(read_csv(spark, output, STORES_LAYOUT), stores)


@pytest.mark.parametrize("index", ["", "Unnamed: 0"])
def test_read_csv_drops_dataframe_index_column(spark, tmp_path: Path, index):
    path = tmp_path / "stores.csv"
    path.write_text(
        f'{index},Store,PromoInterval,CustomerPerDay\n0,7.0,"Jan,Apr",713.0\n1,8,,\n'
    )
    df = read_csv(spark, str(path), ENRICHED_STORES_LAYOUT)
    assert df.dtypes == [
        ("store_id", "bigint"),
        ("promo_interval", "string"),
        ("customer_per_day", "bigint"),
    ]
    assert df.collect() == [(7, "Jan,Apr", 713), (8, None, None)]


def test_read_csv_raises_with_column_name_on_malformed_number(spark, tmp_path: Path):
    path = tmp_path / "stores.csv"
    path.write_text('Store,CustomerPerDay\n7,""\n8,"1,200"\n')
    with pytest.raises(
        InputError, match="CustomerPerDay holds the malformed value '1,200'"
    ):
        read_csv(spark, str(path), ENRICHED_STORES_LAYOUT)


class TestListing:
    @pytest.fixture
    def folder(self, tmp_path: Path) -> Path:
        for i in range(40):
            (tmp_path / f"till {i:02d}.csv").write_text("Store\n1\n" if i % 4 else "")
        (tmp_path / "_SUCCESS").touch()
        return tmp_path

    def test_lists_each_file_once_with_its_size(self, spark, folder, monkeypatch):
        monkeypatch.setattr(listings, "NAMES_PER_TASK", 7)
        listing = list_files(spark, str(folder))
        expected = [
            (path.as_uri().replace("///", "/"), path.stat().st_size)
            for path in folder.glob("*.csv")
        ]
        assert sorted(listing["file_name", "length"].collect()) == sorted(expected)
        assert "LocalTableScan" not in get_physical_plan(listing)

    def test_reports_empty_files_without_collecting_file_names(
        self, spark, folder, monkeypatch
    ):
        monkeypatch.setattr(type(spark.range(0)), "inputFiles", Stop.here)
        report = check_day_files(spark, str(folder))
        assert sorted(report["file_id", "n_lines"].collect()) == [
            (n + 1, int(n % 4 > 0)) for n in range(40)
        ]

    def test_empty_directory_returns_no_rows(self, spark, tmp_path):
        assert list_files(spark, str(tmp_path)).collect() == []
