"""Pipeline that converts raw documents to token ids in training order.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
All but the last return the `documents` schema: `doc_id`, `text`, `lang`, `source`, `n_chars`.
Extra columns are dropped, all columns are nullable, texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
)

from belfry.llm import bpe, curriculum
from belfry.llm.near_duplicates import drop_near_duplicates
from belfry.llm.queries import RANKS_FILE, SCHEDULES, read_table, toxicity_tagger
from belfry.llm.secret_scan import redact_secrets
from belfry.llm.segments import vocabulary_path
from belfry.llm.toxicity import drop_toxic
from belfry.scratch import materialize, new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Spark part file names contain the writer task number, the job id and a per-task file counter.
_PART_FILE_PATTERN = r"part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$"


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on `labels`. Keep null and empty text."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_toxic(
        docs, toxicity_tagger(docs, read_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, preserving all rows and nulls."""
    return redact_secrets(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to twice according to the curriculum.

    Texts without words are excluded, and a null source is treated as a source of its own.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return curriculum.build_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    ).drop("position")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as token `ids` and flag whether it round-trips. Null text has no tokens.

    Documents have no column for their position in the mix, so it is derived from the storage
    order: writer task, file within the task, then row. Spark reads files in arbitrary order, so
    sort by `training_order` to restore the mix order.
    """
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE))
    task_id, file_index = (
        regexp_extract(input_file_name(), _PART_FILE_PATTERN, group) for group in (1, 2)
    )
    storage_position = struct(
        task_id.try_cast("int").alias("task"),
        file_index.try_cast("int").alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    docs = docs.select(*DOCUMENT_COLUMNS, storage_position.alias("training_order"))
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "is_lossless"
        ),
        "training_order",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply `STAGES` to `documents`, with each stage reading the previous stage's Parquet output.

    The last stage writes to `output_dir`, which must not exist yet. If it is omitted, the result
    goes to scratch storage like the intermediate outputs and is deleted when the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    name, last_stage = STAGES[-1]
    output_dir = output_dir or new_scratch_path(spark, name)
    last_stage(spark, docs, data_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
