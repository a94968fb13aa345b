"""Entry points that build tables from `data_dir` into `output_dir` and publish them for querying.

If `output_dir` is omitted, a new directory under the shared folder is used.
"""

from pyspark.sql import DataFrame, SparkSession

from belfry.plans.warehouse import WideWarehouse, publish_tables
from belfry.publishing import churches
from belfry.publishing.marts import ReportingMarts
from belfry.scratch import resolve_output_folder
from belfry.session import run_concurrently
from belfry.settings import DEFAULT_SETTINGS, Settings

# Overview for village leaders: each member's engagement inside and outside the village.
MEMBER_OVERVIEW = """
    with members as (
        select
            * except (pco_person_id),
            if(pco_match_confidence in ('exact', 'likely'), pco_person_id, null) as pco_person_id
        from mart_member_engagement
        where not is_retired
    ),
    met as (
        select village_id, max(gathering_date) as last_gathering_date
        from fact_village_gathering
        group by village_id
    )
    select
        members.person_local_id,
        village_id,
        villages.leader_names,
        members.display_name,
        members.engagement_status,
        members.consecutive_misses,
        met.last_gathering_date,
        members.pco_match_confidence,
        pco_person_id,
        people.total_check_ins,
        people.volunteer_check_ins,
        people.last_check_in_at,
        people.is_baptized
    from members
    left join dim_village as villages using (village_id)
    left join met using (village_id)
    left join mart_person_engagement as people using (pco_person_id)
"""


def publish_warehouse_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    sql: str = MEMBER_OVERVIEW,
) -> DataFrame:
    """Write all tables, publish them by name and run `sql` (the member overview by default)."""
    output_dir = resolve_output_folder(spark, output_dir)
    WideWarehouse(spark, data_dir, settings, output_dir).build()
    publish_tables(spark, output_dir)
    return spark.sql(sql)


def publish_church_reporting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the reporting layer, publish the network views and return the church access list."""
    output_dir = resolve_output_folder(spark, output_dir)
    marts = ReportingMarts(spark, data_dir, settings)
    run_concurrently(
        spark, lambda name: marts.store(name, output_dir), churches.REPORTS
    )
    churches.publish_network_views(spark, output_dir)
    return churches.build_access_list(spark, output_dir)
