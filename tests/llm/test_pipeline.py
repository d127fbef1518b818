import pytest

import corpus_pipeline
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.documents import ARROW_BATCH_CONF_KEY
from tillcast.sources import files
from tillcast.sources.scratch import get_shared_folder, stored
from tillcast.sources.tables import read_table, create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return each stage's output for the sample data plus injected rows, whose IDs are null, negative or >= 9001."""
    sample_df = read_table(spark, data_dir, "documents")
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    english_text = " ".join(
        reversed(
            sample_df.filter("lang = 'en'")
            .orderBy("n_chars", ascending=False)
            .first()
            .text.split()
        )
    )
    repeated_lines = "\n".join(
        english_text[start : start + 60] for start in (0, 60, 120)
    )
    texts = {
        -1: None,
        -2: "",
        -3: "1234 !!",
        9001: f"{repeated_lines}\n{english_text[200:900]}",
        9002: f"{english_text[900:1500]}\n{repeated_lines}",
        9003: repeated_lines,
        9004: english_text[1500:3500],
        9005: english_text[1500:3500] + " the end",
        9006: f"{english_text[3500:4000]} {benchmark_text} {english_text[4000:4300]}",
        9007: " ".join(f"the{n} of" for n in range(60_000)),
        9008: "η αλεπού πηδά πάνω από τον σκύλο " * 20,
        None: english_text[4300:4700],
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = sample_df.union(
        create_small_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA).coalesce(1)
    )
    docs_df = with_conflicting_columns(docs_df, "score", "contaminated")
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = stored(stage(spark, docs_df, data_dir), name)
    return stage_outputs


def collect_injected_ids(df) -> list[int]:
    return sorted(
        row.doc_id or 0
        for row in df.filter(
            "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 9000"
        ).collect()
    )


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", [0, 9001, 9001, 9002, 9003, 9004, 9005, 9006, 9007]),
        ("line_dedup", [0, 9001, 9001, 9002, 9004, 9005, 9006, 9007]),
        ("near_duplicates", [0, 9001, 9002, 9004, 9006, 9007]),
        ("decontamination", [0, 9001, 9002, 9004, 9007]),
    ],
)
def test_stage_drops_expected_rows_and_preserves_schema(stages, name, survivors):
    assert collect_injected_ids(stages[name]) == survivors
    assert stages[name].dtypes == stages["input"].dtypes
    assert (
        stages[name].filter("score = 'kept' AND row = 'kept'").count()
        > 0.7 * stages["input"].count()
    )


def test_metadata_is_updated_for_modified_documents(stages):
    row = stages["line_dedup"].filter("doc_id = 9002").first()
    assert (row.n_chars, len(row.text), row.lang) == (600, 600, "en")


def test_all_remaining_documents_are_packed(stages):
    first_pieces_df = stages["packing"].filter("start = 0")
    assert collect_injected_ids(first_pieces_df) == collect_injected_ids(
        stages["decontamination"]
    )
    assert first_pieces_df.count() == stages["decontamination"].count()


def test_lang_and_n_chars_columns_are_optional(spark, data_dir, caplog):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (3, "12"), (4, None)]
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs_df = stage(spark, docs_df, data_dir)
    assert (
        sorted(docs_df.collect()) == [rows[0], (2, "d")]
        and "no document states its language" in caplog.text
    )


def test_run_on_empty_input_returns_no_sequences_and_cleans_up(
    spark, data_dir, tmp_path
):
    for name in ("documents", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    scratch_dir = f"{get_shared_folder(spark)}/tillcast"
    existing_names = set(files.list_names(spark, scratch_dir))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert [
        name.split("-")[0]
        for name in set(files.list_names(spark, scratch_dir)) - existing_names
    ] == ["packing"]
    assert spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None
