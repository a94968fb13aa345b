"""Entry points for additional identity resolution. Each reads the raw tables in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from belfry.functions.dates import utc_timestamp
from belfry.matching import clusters, groups, passes, registry, upkeep
from belfry.models.identity import without_email_match
from belfry.plans.warehouse import PeopleWarehouse, Warehouse
from belfry.scratch import materialize, resolve_output_folder
from belfry.session import run_concurrently
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import read_raw

_PERSON_TABLES = ("pco_people", "es_users")


def match_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match people and users with no email match by phone number."""
    return passes.match_by_phone(phone_holders(Warehouse(spark, data_dir)))


def match_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match people and users that the bridge misses because of a nickname or misspelling."""
    return passes.match_fuzzy_names(*_without_email_match(Warehouse(spark, data_dir)))


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster people and users by unambiguous email, name and phone matches to find duplicates."""
    warehouse = Warehouse(spark, data_dir, settings)
    return clusters.build_identity_clusters(
        *warehouse.together("person_keys", "user_keys", "match_blocks", "match_offers"),
        passes.find_unique_phone_pairs(phone_holders(warehouse)),
    )


def merge_contacts_by_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select one email, phone and locality per person, each by source priority."""
    warehouse = PeopleWarehouse(spark, data_dir, settings)
    return upkeep.merge_contacts_by_priority(
        warehouse.dim_person, warehouse.stage_es_users
    )


def unknown_people_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check-ins that staff still need to assign to a person."""
    warehouse = Warehouse(spark, data_dir)
    return upkeep.unknown_people_queue(warehouse.fact_check_ins, warehouse.person_keys)


def match_groups_to_villages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each engagement-system group to the village with the most people in common."""
    warehouse = Warehouse(spark, data_dir, settings)
    matches, *roster = warehouse.together(
        "best_matches", "resolve_roster_chains", "roster_links"
    )
    return groups.find_best_matching_villages(
        warehouse.dim_group,
        warehouse.stage_es_users,
        matches,
        groups.get_village_people(*roster),
    )


def person_key_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign a durable key to every person and user, and flag keys that may be duplicates.

    This backfills in three runs: one as of the start of each of the last two months, then one over
    all data. Use `extend_key_registry` for subsequent runs.
    """
    key_registry = _get_key_registry(spark, output_dir)
    extracted_at = col("extracted_at")
    run_filters = [
        *(extracted_at < utc_timestamp(day) for day in settings.last_two_month_starts),
        lit(True),
    ]
    run_inputs = run_concurrently(
        spark,
        lambda condition: _load_records_and_exact_links(spark, data_dir, condition),
        run_filters,
    )
    for run_number, (records, links) in enumerate(run_inputs, start=1):
        key_registry.register(records, links, run_number)
    key_registry.flag_duplicates(links)
    return key_registry.read()


def extend_key_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly key registry update: register new records and recompute duplicate flags."""
    key_registry = _get_key_registry(spark, output_dir)
    records, links = _load_records_and_exact_links(spark, data_dir, lit(True))
    key_registry.register(records, links, key_registry.last_run() + 1)
    key_registry.flag_duplicates(links)
    return key_registry.read()


def phone_holders(warehouse: Warehouse) -> DataFrame:
    """Return the phone numbers of the people and users eligible for phone matching."""
    return passes.get_phone_owners(
        *_without_email_match(warehouse), warehouse.stage_phone_numbers
    )


def _get_key_registry(
    spark: SparkSession, output_dir: str | None
) -> registry.KeyRegistry:
    return registry.KeyRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/identity"
    )


def _load_records_and_exact_links(
    spark: SparkSession, data_dir: str, is_seen: Column
) -> tuple[DataFrame, DataFrame]:
    """Load source records and their email and phone links from the raw rows matching `is_seen`."""
    raw_tables = {
        name: read_raw(spark, data_dir, name).filter(is_seen) for name in _PERSON_TABLES
    }
    warehouse = Warehouse(spark, raw_tables)
    phone_pairs = passes.find_unique_phone_pairs(phone_holders(warehouse))
    links = registry.build_exact_links(
        warehouse.shared_emails, warehouse.user_keys, phone_pairs
    )
    return registry.union_source_records(
        warehouse.person_keys, warehouse.user_keys
    ), materialize(links, "ties")


def _without_email_match(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return without_email_match(
        *warehouse.together("person_keys", "user_keys", "shared_emails")
    )
