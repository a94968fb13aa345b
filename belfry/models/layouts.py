"""Column lists for the wide published tables, in output order."""

# Person attributes sourced from the matched engagement-system user.
USER_PROFILE = """
    es_email belief_status relational_status discipleship_context discipleship_generation
    es_current_groups es_current_teams es_group_leader last_village_activity
    last_discipleship_activity
""".split()

# Village attributes denormalized onto each gathering.
VILLAGE_PROFILE = """
    church_sk church_name village_name leader_names academic_year pco_campus_id campus_name
    village_status
""".split()

DIM_PERSON = """
    pco_person_id es_user_id es_match_method es_match_confidence es_campus_match first_name
    last_name full_name nickname given_name middle_name gender membership status birthdate
    anniversary grade graduation_year school_type is_child avatar_url directory_status
    passed_background_check pco_campus_id pco_email pco_phone pco_phone_carrier pco_street
    pco_city pco_state pco_zip pco_country is_baptized baptism_date baptism_details baptism_site
    school_year demographic major employment vocation ownership_start_date ownership_end_date
    village_leaders huddle_leader serving skills_interests send_trips affinity_group
    apest_result_1 apest_result_2 discipleship_type staff_role archived_campus es_email
    belief_status relational_status discipleship_context discipleship_generation es_current_groups
    es_current_teams es_group_leader last_village_activity last_discipleship_activity
    primary_source inactivated_at created_at updated_at
""".split()

DIM_VILLAGE = """
    village_id church_code church_sk church_name village_name leader_names tab_name academic_year
    village_status village_created_date pco_campus_id campus_name campus_city campus_state
    church_status school_year_start_date church_email church_pastor_email church_manager_email
    church_last_response_at workbook_id form_id form_url page_item_id checkbox_item_id
    correction_item_id newnames_item_id
""".split()

DIM_VILLAGE_MEMBER = """
    person_local_id village_id church_code church_name village_name academic_year pco_campus_id
    display_name choice_label name_completeness has_full_name current_person_local_id is_current
    supersede_hops superseded_by retired_date first_seen_date membership_start_date
    membership_end_date first_attended_date last_attended_date gatherings_attended is_retired
    pco_person_id pco_match_confidence
""".split()

FACT_VILLAGE_SUBMISSION = """
    submission_id village_id church_code church_name village_name academic_year pco_campus_id
    gathering_date gathering_type activity_label reported_attendee_count logged_attendee_count
    has_count_mismatch guest_count submitted_by submitted_at processed_at status submission_seq
    submissions_for_gathering is_resubmission
""".split()

FACT_VILLAGE_GATHERING = """
    village_gathering_sk village_id church_code church_sk church_name village_name leader_names
    academic_year pco_campus_id campus_name village_status gathering_date gathering_iso_year
    gathering_iso_week gathering_week_start_date gathering_type activity_label attendee_count
    eligible_member_count absent_count attendance_rate guest_count max_reported_attendee_count
    submission_count is_resubmitted first_submitted_at last_submitted_at last_submitted_by
""".split()

FACT_VILLAGE_ATTENDANCE = """
    village_gathering_sk village_attendance_sk village_id church_code church_sk church_name
    village_name leader_names pco_campus_id campus_name academic_year gathering_date
    gathering_week_start_date gathering_type person_local_id display_name choice_label
    name_completeness has_full_name member_is_retired attended_flag source_submission_count
    person_name_at_submission pco_person_id pco_match_confidence
""".split()

MART_PERSON_ENGAGEMENT = """
    person_id pco_person_id es_user_id primary_source es_match_method es_match_confidence
    first_name last_name full_name status membership is_child pco_email pco_phone pco_city
    pco_state is_baptized baptism_date baptism_site school_year demographic major
    ownership_start_date ownership_end_date village_leaders huddle_leader serving
    discipleship_type staff_role belief_status relational_status discipleship_context
    discipleship_generation es_group_leader es_current_groups es_current_teams es_email
    total_check_ins check_in_days regular_check_ins volunteer_check_ins first_check_in_at
    last_check_in_at last_village_activity last_discipleship_activity days_since_last_check_in
    pco_created_at
""".split()

MART_VILLAGE_ATTENDANCE = """
    village_gathering_sk village_id church_code church_sk church_name campus_name pco_campus_id
    village_name leader_names academic_year village_status gathering_date
    gathering_week_start_date gathering_iso_year gathering_iso_week gathering_type activity_label
    gathering_number attendee_count eligible_member_count absent_count attendance_rate guest_count
    previous_gathering_date days_since_previous_gathering previous_attendee_count
    attendee_count_change attendee_count_4_gathering_avg is_latest_gathering
    days_since_village_last_gathering submission_count is_resubmitted max_reported_attendee_count
    differs_from_reported_headcount last_submitted_by last_submitted_at
""".split()

MART_MEMBER_ENGAGEMENT = """
    person_local_id village_id village_name church_code church_name academic_year pco_campus_id
    display_name name_completeness has_full_name membership_start_date membership_end_date
    is_retired gatherings_eligible gatherings_attended gatherings_missed attendance_rate
    attendance_rate_last_28_days first_eligible_gathering_date last_eligible_gathering_date
    last_attended_date days_since_last_attended consecutive_misses engagement_status pco_person_id
    pco_match_confidence
""".split()
