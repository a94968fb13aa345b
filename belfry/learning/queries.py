"""Entry points for the machine learning jobs. Each reads the raw tables in `data_dir`.

The predictive jobs hold out data from training and return it alongside the predictions, so the
model can be evaluated on every run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from belfry.learning import drift, ranking, segments, turnout
from belfry.models.gatherings import with_attendee_count
from belfry.models.people import primary_contacts
from belfry.plans.warehouse import Warehouse
from belfry.scratch import materialize
from belfry.settings import DEFAULT_SETTINGS, Settings


def predict_member_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each member's drift risk as of the start of last month, with the actual outcome."""
    attendance = Warehouse(spark, data_dir, settings).roll_call
    risks = drift.predict_member_drift(
        attendance, settings.last_month_start, settings.drifting_misses
    )
    return risks.dropna(subset="drifted")


def forecast_village_turnout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return predicted and actual turnout for each gathering since the start of last month."""
    warehouse = Warehouse(spark, data_dir, settings)
    gatherings = with_attendee_count(*warehouse.together("held_gatherings", "presence"))
    return turnout.forecast_village_turnout(
        materialize(gatherings, "turnout"), settings.last_month_start
    )


def learn_match_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's best-matching person with the same surname. Odd user IDs are held out."""
    warehouse = Warehouse(spark, data_dir)
    emails = warehouse.shared_emails
    contacts = primary_contacts(warehouse.stage_contacts.filter("type != 'Email'"))
    return ranking.learn_match_ranking(
        ranking.build_person_features(warehouse.person_keys, contacts),
        ranking.build_user_features(warehouse.stage_es_users, warehouse.dim_campus),
        emails,
        held_out=col("es_user_id").cast("long") % 2 != 0,
    )


def segment_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster active members by attendance, keeping their rule-based status for comparison."""
    return segments.segment_members(
        Warehouse(spark, data_dir, settings).member_engagement
    )
