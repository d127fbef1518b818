"""Corpus queries with production settings, run on a data directory that stores each table as `<name>.parquet`.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in `sql/<name>.sql`. The tests
compare the results of the two.
"""

import os
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import flag_contaminated
from tillcast.llm.documents import corpus_job
from tillcast.llm.embedding_dedup import embedding_classes
from tillcast.llm.hard_negatives import mine_hard_negatives
from tillcast.llm.jaccard_join import near_duplicate_classes
from tillcast.llm.language_id import fit_language_models, identify_languages
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.neighbours import nearest_neighbours
from tillcast.llm.packing import pack_examples
from tillcast.llm.pii import bootstrap_span_model, detect_pii
from tillcast.llm.pii_patterns import PATTERN_KINDS
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.tokens import Vocabulary
from tillcast.llm.tool_calls import format_conversations
from tillcast.llm.vector_codes import compress, fit_codebooks, with_label_error
from tillcast.llm.warc import read_captures, resolve_revisits, write_deduplicated
from tillcast.sources.scratch import stored, new_temp_folder
from tillcast.sources.tables import read_table


@corpus_job
def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, whether it holds a benchmark item, as it is or with other numbers, names or units."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "max_coverage", "reparameterised"
    )


@corpus_job
def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that already occur earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_lines_removed")


@corpus_job
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and resolve revisit records."""
    archive_dir = new_temp_folder(spark, "archives")
    write_deduplicated(read_table(spark, data_dir, "pages"), archive_dir)
    resolved = resolve_revisits(read_captures(spark, archive_dir))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@corpus_job
def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


@corpus_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, tools: Mapping | None = None
) -> DataFrame:
    """Format each conversation as canonical JSON, linking any tool calls and validating them against `tools`."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), tools or {}
    )


@corpus_job
def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_examples(
        docs, load_word_vocabulary(), fill_gaps=True, powers_of_two=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


@corpus_job
def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return word counts and a checksum of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), separator=" "
    )
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", checksum)


@corpus_job
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a checksum of pattern matches, plus all `spans` as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(docs, bootstrap_span_model(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """For every hundredth embedding, mine ten negatives per top-five positive, at 30% to 90% of its score."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its squared error, its label's error, and the codebook checksum."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    encoded = stored(
        compress(vectors, codebooks).select("vec_id", "label", "code", "error"),
        "vector-codes",
    )
    hex_code = F.lower(F.hex("code")).alias("code")
    checksum = F.lit(codebooks.sha256).alias("codebooks_sha256")
    return with_label_error(encoded).select(
        "vec_id", hex_code, "error", "label_error", checksum
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by Euclidean distance, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=2, by_word=True)


def reference_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
