"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last preserve their input columns, regardless of
column names, so stages can be chained. Every stage processes texts of any length without truncation, and returns an
empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import flag_contaminated
from tillcast.llm.documents import corpus_job, small_arrow_batches
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.language_id import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.packing import pack_examples
from tillcast.llm.queries import load_word_vocabulary
from tillcast.sources.scratch import Workspace, stored
from tillcast.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5

logger = logging.getLogger(__name__)


@corpus_job
def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    models: LanguageModels | None = None
) -> DataFrame:
    """Drop documents that contain no letters or whose most likely language has a probability below 0.5.

    The probabilities include an unknown-language class, so texts that no fitted model can compress are dropped too, as
    are null and empty texts. Ties between languages are broken alphabetically. Duplicate rows get the same result, and
    a null `lang` is filled with the predicted language.

    If `models` is not given, the models are fitted on documents with a language label. If there are none, no language
    can be rejected: the stage logs a warning and keeps every document that contains a letter.
    """
    models = models or fit_language_models(
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    if models.languages.isEmpty():
        logger.warning(
            "no document states its language, so only texts without a letter are dropped"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_wrap_rows(docs), models).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_rows(identified_df, lang=F.coalesce("row.lang", "lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, and drop documents that are left with only whitespace as a result.

    The first occurrence is kept, ordered by id and then line number. Null and empty texts pass through unchanged. Rows
    with the same id and text count as one occurrence and are all kept. `n_chars` is updated if the column exists.
    """
    cleaned_df = remove_repeated_lines(_wrap_rows(docs))
    is_changed = F.col("n_lines_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    return _unwrap_rows(
        cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with the same id and text are deduplicated. Rows with a null or blank text, or a null id, never match others.
    """
    with small_arrow_batches(spark):
        return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Each row is checked on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    with small_arrow_batches(spark):
        flagged_df = flag_contaminated(
            _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
        )
    return _unwrap_rows(flagged_df.filter(~F.col("contaminated")))


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 4,096 tokens, returning each piece's token ids and checksum.

    Every row is packed; a null or empty text yields only the end token. If rows fit equally well, the earlier is used.
    """
    pieces_df = pack_examples(
        docs, load_word_vocabulary(), fill_gaps=True, powers_of_two=True
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each output is materialized, then released after the next stage."""
    with Workspace(spark) as workspace, small_arrow_batches(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
            workspace.sweep(docs)
        return workspace.keep(docs)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest all input columns in a `row` struct to avoid collisions with operator outputs."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, **updates) -> DataFrame:
    """Flatten the `row` struct back into columns, applying `updates` only to fields that already exist."""
    row = F.col("row")
    for name in updates.keys() & set(wrapped_df.schema["row"].dataType.names):
        row = row.withField(name, updates[name])
    return wrapped_df.select(row.alias("row")).select("row.*")
