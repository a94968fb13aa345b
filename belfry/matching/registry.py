"""Registry of durable person keys, stable across both source systems and across syncs.

Matches change as records do, so IDs derived from them, such as those from `build_identity_clusters`,
are unstable. Downstream systems need an immutable key, so each record is registered once, using the
links available when it first appears. If later data suggests that two keys are the same person, a
merge candidate is flagged for staff review and the keys are left unchanged.

The `links` input associates each record with a `link` value, such as an email. Records from different
systems match if they share a value. Keys propagate through that value, avoiding a pairwise join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.operators.latest import top_n_per_key
from belfry.scratch import materialize
from belfry.sources.tables import Table

RECORD_KEYS = ["source", "record_id"]
LINK_COLUMNS = ["match_method", "link"]

# ID column for each source system. Each run registers the sources in this order.
SOURCE_ID_COLUMNS = {"pco": "pco_person_id", "es": "es_user_id"}


def union_source_records(
    people: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Union people and users as `source` and `record_id`, plus the given shared `columns`."""
    return union_all(
        df.selectExpr(
            f"'{source}' as source",
            f"{SOURCE_ID_COLUMNS[source]} as record_id",
            *columns,
        )
        for source, df in zip(SOURCE_ID_COLUMNS, (people, users), strict=True)
    )


def build_exact_links(
    emails: DataFrame, users: DataFrame, phone_pairs: DataFrame
) -> DataFrame:
    """Build links from people's `shared_emails`, users' usernames and `find_unique_phone_pairs`."""
    email_links = union_source_records(
        emails, users, "'email_exact' as match_method", "email as link"
    )
    phone_links = union_source_records(
        phone_pairs, phone_pairs, "'phone_exact' as match_method", "phone_key as link"
    )
    return email_links.filter("link != ''").union(phone_links)


class KeyRegistry:
    """An append-only person key table and the latest merge candidates, stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.keys = Table(spark, f"{folder}/person_keys", lookup_by="record_id")
        self.candidates = Table(spark, f"{folder}/merge_candidates")

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        return self.keys.notes().get("last_run", 0)

    def register(self, records: DataFrame, links: DataFrame, run_number: int) -> None:
        """Assign a `person_key` to each unregistered record, in a single write.

        A record inherits the smallest key among its registered matches, or else gets a new key. Run
        numbers increase from 1, and repeating a completed run is a no-op.
        """
        if run_number <= self.last_run():
            return
        empty_df = records.limit(0).withColumn("person_key", lit(""))
        existing_df = self.keys.read() if self.keys.exists() else empty_df
        new_batches = []
        for source in SOURCE_ID_COLUMNS:
            new_records = records.filter(col("source") == source).join(
                existing_df, RECORD_KEYS, "left_anti"
            )
            keyed_records = _assign_keys(
                new_records, source, links, union_all([existing_df, *new_batches])
            )
            new_batches.append(materialize(keyed_records, f"{source}-keys"))
        inserts = union_all(new_batches).withColumn(
            "first_run", lit(run_number).cast("long")
        )
        self.keys.append(inserts, last_run=run_number)

    def flag_duplicates(self, links: DataFrame) -> None:
        """Store the smallest differing key among each record's matches as its merge candidate.

        Only the two smallest keys per link and source are needed: the second is used when the
        first is the record's own.
        """
        keyed_links = links.join(
            self.keys.read().select(*RECORD_KEYS, "person_key"), RECORD_KEYS
        )
        candidate_keys = keyed_links.selectExpr(
            *LINK_COLUMNS, "source as offered_by", "person_key as offered"
        ).distinct()
        smallest_keys = top_n_per_key(
            candidate_keys, [*LINK_COLUMNS, "offered_by"], ["offered"], 2
        )
        self.candidates.replace(
            skew_safe_lookup(keyed_links, smallest_keys, LINK_COLUMNS, "inner")
            .filter("offered_by != source and offered != person_key")
            .groupBy(RECORD_KEYS)
            .agg(F.min("offered").alias("merge_candidate_key"))
        )

    def read(self) -> DataFrame:
        """Return all registered records with their most recently flagged `merge_candidate_key`."""
        return self.keys.read().join(self.candidates.read(), RECORD_KEYS, "left")


def _assign_keys(
    new_records: DataFrame, source: str, links: DataFrame, registered_records: DataFrame
) -> DataFrame:
    """Assign a key to each new record from `source` and record how the key was derived."""
    is_current_source = col("source") == source
    candidate_keys = (
        links.filter(~is_current_source)
        .join(registered_records.select(*RECORD_KEYS, "person_key"), RECORD_KEYS)
        .groupBy(LINK_COLUMNS)
        .agg(F.min("person_key").alias("person_key"))
    )
    inherited_keys = (
        skew_safe_lookup(
            links.filter(is_current_source), candidate_keys, LINK_COLUMNS, "inner"
        )
        .groupBy(RECORD_KEYS)
        .agg(F.min(struct("person_key", "match_method")).alias("taken"))
    )
    return new_records.join(inherited_keys, RECORD_KEYS, "left").selectExpr(
        *RECORD_KEYS,
        "coalesce(taken.person_key, source || ':' || record_id) as person_key",
        "taken.match_method",
        "taken is null as is_primary_source",
    )
