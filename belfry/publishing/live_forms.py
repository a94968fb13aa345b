"""Form submissions that are in the workbook but not yet reflected in the stored tables.

Marts are only as fresh as the last build, while staging views read the workbook files on every
query. Comparing the two answers a leader's question about why a form has not appeared yet.
"""

from pyspark.sql import DataFrame, SparkSession

from belfry.plans.warehouse import TABLES
from belfry.staging.views import publish_views

FORMS_SINCE_LAST_BUILD = """
    with forms as (
        select
            submission_id,
            max(village_id) as village_id,
            max(gathering_date) as gathering_date,
            max(submitted_at) as submitted_at
        from stage_submissions
        group by submission_id
    ),
    logged as (
        select submission_id, count(*) as attendees
        from stage_attendance_log
        where attended_flag
        group by submission_id
    )
    select
        submission_id,
        if(built.logged_attendee_count is null, 'new', 'grown') as change_kind,
        forms.village_id,
        forms.gathering_date,
        forms.submitted_at,
        built.logged_attendee_count as stored_attendees,
        coalesce(logged.attendees, 0) as live_attendees
    from forms
    left join logged using (submission_id)
    left join fact_village_submission as built using (submission_id)
    where built.logged_attendee_count is distinct from coalesce(logged.attendees, 0)
"""


def register_live_form_views(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Register views of the live forms and log in `data_dir` and the stored forms in `output_dir`."""
    publish_views(spark, data_dir, names=["stage_submissions", "stage_attendance_log"])
    submissions_table = TABLES["fact_village_submission"].table(spark, output_dir)
    submissions_table.read().createOrReplaceTempView("fact_village_submission")


def get_forms_since_last_build(spark: SparkSession) -> DataFrame:
    """Return the workbook forms that are `new` or have `grown` since the last build.

    Call `register_live_form_views` once first; this query can then be run repeatedly. A form whose
    attendee count has decreased is also labeled `grown`, since its stored row is equally stale.
    """
    return spark.sql(FORMS_SINCE_LAST_BUILD)
