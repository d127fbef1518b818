import json
from pathlib import Path

import pytest

from tests.support import SCHEMAS, assert_same_rows, table
from tillcast.cli import main
from tillcast.jobs.inputs import open_days, open_stores, open_table
from tillcast.layouts import DAYS_LAYOUT, STORES_LAYOUT
from tillcast.models.forecaster import load_forecaster
from tillcast.sources.tables import table_path

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def paths(tmp_path: Path) -> list[str]:
    """Return paths to synthetic CSV files and a model directory. The last sales line is intentionally malformed."""
    sales_lines = [
        f"{n},2021-01-{d:02d},1,{50 * n + 50},{n},1,0,0,0,dry"
        for n in (1, 2)
        for d in range(1, 31)
    ]
    store_lines = ["1,a,a,90,1,2020,1,1,2020,Jan,new", "2,b,a,,,,0,,,,"]
    for name, layout, lines in (
        ("sales", DAYS_LAYOUT, [*sales_lines, "1,soon,1,5,5,1,0,0,0,"]),
        ("stores", STORES_LAYOUT, store_lines),
    ):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join([*layout.headers, "Remark"]), *lines])
        )
    return [str(tmp_path / name) for name in ("sales.csv", "stores.csv", "model")]


@pytest.fixture
def run(capsys):
    """Return a function that runs a CLI command and parses the table it prints."""

    def run_command(*args: str) -> list[dict]:
        main(args)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines
        ] or [[]]
        return [dict(zip(header, row)) for row in rows]

    return run_command


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("model"))
    history_path, stores_path, holdout_path = (
        table_path(odd_dir, name) for name in ("history_days", "stores", "holdout_days")
    )
    main(
        [
            "train",
            history_path,
            stores_path,
            output_dir,
            "--rounds",
            "1",
            "--without-customers",
            "--holdout",
            holdout_path,
        ]
    )
    return output_dir


def test_trains_and_evaluates_from_csv(run, paths):
    sales_path, _, model_dir = paths
    (summary,) = run("train-from-csv", *paths, "--rounds", "2")
    assert (summary["n_accepted"], summary["n_trees"]) == ("60", "2")
    (metrics,) = run(
        "evaluate",
        sales_path,
        model_dir,
        "--refit",
        "--enriched-stores",
        f"{model_dir}/enriched_stores",
    )
    assert metrics["n_scored"] == "60" and float(metrics["rmspe"]) < 1


def test_all_null_column_fails_job_with_column_name(paths):
    Path(paths[0]).write_text("Store,Date,Sales,Customers\n1,2021-01-04,100,\n")
    with pytest.raises(
        SystemExit, match="no value to fill from in the column customers"
    ):
        main(["train", *paths])


def test_missing_column_fails_job_with_column_name(paths, model_dir):
    Path(paths[0]).write_text(
        ",".join(DAYS_LAYOUT.names[:-1]) + "\n1,2021-01-04,1,100,9,1,0,0\n"
    )
    with pytest.raises(SystemExit, match="lacks the column school_holiday$"):
        main(["evaluate", paths[0], model_dir])


def test_longer_training_run_resumes_from_checkpoint(run, paths, tmp_path):
    (tmp_path / "plan.json").write_text(
        json.dumps({"encoding": {"label": ["store_type"]}})
    )
    options = [
        "--trainer",
        "early-stopping",
        "--patience",
        "50",
        "--by-round",
        "--plan",
        f"{tmp_path}/plan.json",
    ]
    short_run, long_run = (
        run("train", *paths, *options, "--rounds", rounds) for rounds in ("10", "15")
    )
    assert [row["valid_rmspe"] for row in long_run[:10]] == [
        row["valid_rmspe"] for row in short_run
    ]
    assert len(long_run) == 15 and len(list(Path(paths[2]).glob("progress/*/0*"))) == 2


def test_loaded_tables_can_be_used_as_inputs(spark, run, paths, tmp_path):
    assert run("check-days", paths[0])[0]["n_bad_date"] == "1"
    with pytest.raises(SystemExit, match="malformed date .* line 62"):
        run("load-days", paths[0], f"{tmp_path}/days", "--strict")
    run("load-days", paths[0], f"{tmp_path}/days")
    run("load-stores", paths[1], f"{tmp_path}/stores")
    assert open_stores(spark, f"{tmp_path}/stores").count() == 2
    open_days(spark, f"{tmp_path}/days").createOrReplaceTempView("loaded_days")
    (month_summary,) = run(
        "backfill", "table:loaded_days", f"{tmp_path}/stores", f"{tmp_path}/features"
    )
    assert (month_summary["sale_month"], month_summary["n_rows"]) == ("2021-01", "60")


def test_writes_full_report_and_prints_truncated_preview(spark, run, output):
    table(
        spark, "day_files", [(n, f"{n}.csv", "Store\nx") for n in range(2500)]
    ).createOrReplaceTempView("faulty")
    assert 0 < len(run("check-days", "table:faulty", "--report", output)) < 100
    assert open_table(spark, output).count() == 2500


def test_timestamp_dates_are_scored_when_enabled_or_recovered_after_load(
    run, paths, model_dir, output
):
    Path(paths[0]).write_text(
        ",".join(DAYS_LAYOUT.headers) + "\n1,2021-01-04 00:00:00,1,100,9,1,0,0,0\n"
    )
    assert (
        run("evaluate", paths[0], model_dir, "--dates", "iso", "with-time")[0][
            "n_scored"
        ]
        == "1"
    )
    run("load-days", paths[0], output)
    assert run("recover-days", output) == [{"outcome": "recovered", "count": "1"}]


def test_merged_stores_and_refreshed_footfall_propagate_to_forecaster(
    spark, run, odd_dir, model_dir, tmp_path
):
    history_path, reports_path, stores_path, revisions_path = (
        table_path(odd_dir, name)
        for name in ("history_days", "day_reports", "stores", "store_revisions")
    )
    run("merge-revisions", stores_path, revisions_path, f"{tmp_path}/stores")
    run(
        "refresh-footfall",
        history_path,
        reports_path,
        stores_path,
        f"{tmp_path}/footfall",
    )
    run("update-stores", f"{tmp_path}/stores", f"{tmp_path}/footfall", model_dir)
    served_df = load_forecaster(spark, model_dir).features.stores
    refreshed_df = open_table(spark, f"{tmp_path}/footfall")
    assert_same_rows(
        *[df["store_id", "customer_per_day"] for df in (served_df, refreshed_df)]
    )


@pytest.mark.parametrize(
    "words, written",
    [
        ("clean history_days", "clean_history"),
        ("export-features history_days stores", "wide_features"),
        ("merge-reports history_days day_reports", "table"),
        ("merge-revisions stores store_revisions", "table"),
        ("refresh-footfall history_days day_reports stores", "table"),
        (
            "retrain --rounds 1 history_days day_reports stores holdout_days",
            "candidate",
        ),
        ("predict holdout_days MODEL", "predictions"),
        ("export-trees MODEL", "tree_nodes"),
        ("forecast planned_days MODEL", "forecasts"),
        ("expire --keep 1", "expiry"),
        ("stream-files day_files", "daily_totals"),
        ("stream-reports day_reports", "store_days"),
        ("stream-gaps day_reports", "fill_tally"),
        ("stream-features day_reports MODEL", "scored_reports"),
        ("stream-predictions day_reports MODEL", "scored_reports"),
        ("stream-footfall history_days stores", "footfall_tally"),
        ("stream-errors forecast_log", "weekly_errors"),
    ],
)
def test_command_writes_output(run, odd_dir, model_dir, output, words, written):
    input_paths = {
        "MODEL": model_dir,
        **{name: table_path(odd_dir, name) for name in SCHEMAS},
    }
    run(*[input_paths.get(arg, arg) for arg in words.split()], output)
    assert list(Path(output).glob(f"**/{written}/**/*.parquet"))
