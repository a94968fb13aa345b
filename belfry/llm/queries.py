"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents`, `labels`, `pages` and `embeddings`, each as `<table>.parquet`.
The jobs return row-level reports, with digests replacing large outputs such as texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from belfry.llm import (
    bpe,
    curriculum,
    indexed_bpe,
    merkle,
    neighbours,
    secret_scan,
    token_store,
    toxicity,
)
from belfry.llm.near_duplicates import find_duplicate_clusters
from belfry.llm.periodic_runs import collapse_runs
from belfry.llm.repeats import remove_repeats
from belfry.llm.segments import vocabulary_path
from belfry.llm.url_rules import ALLOW, BLOCK, ListedRule, classify_urls
from belfry.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2

URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)

# All sources start with equal weights and then diverge. The mean weights are 3, 1 and 2.
SCHEDULES = ((2, 3.25, 3.5), (2, 0.75, 0.5), (2, 2, 2))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    token_store.write_tokens(
        _read_texts(spark, data_dir), store_path, tokenizer_file, END_ID
    )
    tokens_df = token_store.read_tokens(spark, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and holdout flag."""
    docs = _read_texts(spark, data_dir)
    tagger = toxicity_tagger(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxicity.toxic_tokens",
        _format_spans(col("toxicity.spans"), "start", "end").alias("spans"),
    )


def toxicity_tagger(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityTagger:
    """Train a tagger on document labels, holding out 20% of them for evaluation."""
    return toxicity.train_from_labels(docs, labels.filter(~_is_held_out()))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to rules mined from their verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return find_duplicate_clusters(_read_texts(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the ids and the decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode_and_decode(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, ordered by first position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan_df = curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES), keep_text=False
    )
    usage_df = plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )
    # Materialize because a range sort reads its input twice: once to sample, once to sort.
    return materialize(usage_df, "mix-plan").orderBy(
        asc_nulls_last("first_position"), "doc_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of pattern-matched secrets, plus all secret spans."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return secret_scan.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(
            _format_spans(filter_by_kind(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def tokenizer_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with a tokenizer file, and report digests of both results."""
    vocabulary = indexed_bpe.read_vocabulary(
        vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return indexed_bpe.encode_and_decode(
        _read_texts(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def copy_audit(docs: DataFrame, copy_col: str) -> DataFrame:
    """Report each document's Merkle manifest entry and verify its copy against the root hash."""
    return merkle.verify_copies(docs, copy_col).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest(col("proof")).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    longest_position = array_position("runs.length", array_max("runs.length"))
    longest_run = get("runs", longest_position.cast("int") - 1)
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period as exponent_milli"),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
