"""Linking people to engagement-system users, with which they share no key.

The first pass pairs equal emails. The second pairs equal names among those the first left over,
and grades each pair by how rare the name is and whether the campus agrees.

A common name makes a number of pairs that is quadratic, so pairs are not the working form. People
whom no rule can tell apart form a *block*: those with one email, or with one name and campus.
Each user is *offered* to the blocks they fit, with the grade that holds for the whole block. Both
tables are linear in size, and only the bridge itself multiplies them out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from belfry.functions.text import split_comma_list, normalize_text
from belfry.operators.joins import skew_safe_lookup, salted_join, union_all
from belfry.operators.latest import greatest_per_key

NAME_KEYS = ["first_key", "last_key"]

# Match methods and confidence grades, each from the weakest to the strongest.
MATCH_METHODS = ("name", "email", "manual")
CONFIDENCE_LEVELS = ("ambiguous", "likely", "exact")


def with_name_keys(rows: DataFrame) -> DataFrame:
    """Add `first_key` and `last_key`: the names as they are compared."""
    return rows.withColumns(
        {
            "first_key": normalize_text("first_name"),
            "last_key": normalize_text("last_name"),
        }
    )


def person_keys(people: DataFrame) -> DataFrame:
    """What matching needs to know of each person."""
    nickname = normalize_text("nickname").alias("nickname_key")
    return with_name_keys(
        people.select(
            "pco_person_id", "first_name", "last_name", nickname, "pco_campus_id"
        )
    )


def user_keys(users: DataFrame) -> DataFrame:
    """What matching needs to know of each user. The username is an email."""
    email = normalize_text("username").alias("email")
    return with_name_keys(
        users.select("es_user_id", "first_name", "last_name", email, "phone", "site")
    )


def email_keys(emails: DataFrame) -> DataFrame:
    """Each person's primary, unblocked addresses as they are compared."""
    usable = emails.filter("is_primary and not is_blocked")
    return usable.select(
        "pco_person_id", normalize_text("email_address").alias("email")
    ).distinct()


def shared_emails(emails: DataFrame, people: DataFrame, users: DataFrame) -> DataFrame:
    """The `email_keys` of known people that are also some user's username.

    One compressed column of a million rows looks small enough to broadcast, so the joins merge.
    """
    usernames = users.filter("email != ''").select("email").distinct()
    shared = skew_safe_lookup(emails, usernames.hint("merge"), ["email"], "left_semi")
    return shared.join(people.hint("merge"), "pco_person_id", "left_semi")


def without_email_match(
    people: DataFrame, users: DataFrame, emails: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The people and the users that have no partner among the `shared_emails`."""
    matched_people = emails.select("pco_person_id").distinct().hint("merge")
    matched_emails = emails.select("email").distinct().hint("merge")
    return (
        people.join(matched_people, "pco_person_id", "left_anti"),
        skew_safe_lookup(users, matched_emails, ["email"], "left_anti", "es_user_id"),
    )


def match_blocks(
    people: DataFrame, emails: DataFrame, campuses: DataFrame
) -> DataFrame:
    """Each person in a `block` per shared `email`, or else in that of their name and campus.

    A campus counts only through its `campus_sites`, so a name has at most one block for each known
    campus and one for all the rest.
    """
    sites = campuses.groupBy("pco_campus_id").agg(
        sort_array(collect_set("es_location_id")).alias("campus_sites")
    )
    by_name = when(isnull("email"), struct(*NAME_KEYS, "campus_sites")).alias("name")
    return (
        people.join(emails, "pco_person_id", "left")
        .join(sites, "pco_campus_id", "left")
        .withColumn("block", to_json(struct("email", by_name)))
        .select(
            "block",
            "email",
            *NAME_KEYS,
            "campus_sites",
            "pco_person_id",
            "first_name",
            "last_name"
        )
    )


def match_offers(
    blocks: DataFrame, people: DataFrame, users: DataFrame, whole_items: bool = False
) -> DataFrame:
    """Each user with every `block` they match, and the method, confidence and campus match.

    Name offers also say how many people (`pco_count`) and users (`es_count`) bear the name.
    The campus matches if one of its sites is a substring of the user's site list or, with
    `whole_items`, an item of it.
    """
    email_blocks = blocks.filter(isnotnull("email")).select("email", "block").distinct()
    by_email = skew_safe_lookup(users, email_blocks, ["email"], "inner").withColumns(
        {"match_method": lit("email"), "match_confidence": lit("exact")}
    )

    remaining = skew_safe_lookup(
        users, email_blocks, ["email"], "left_anti", "es_user_id"
    )
    name_blocks = (
        blocks.filter(isnull("email"))
        .select(*NAME_KEYS, "campus_sites", "block")
        .distinct()
        .join(people.groupBy(NAME_KEYS).agg(count("*").alias("pco_count")), NAME_KEYS)
        .join(users.groupBy(NAME_KEYS).agg(count("*").alias("es_count")), NAME_KEYS)
    )
    if whole_items:
        at_campus = arrays_overlap("campus_sites", split_comma_list("site"))
    else:
        at_campus = exists("campus_sites", lambda site: col("site").contains(site))
    evidence = [col("pco_count") == 1, col("es_count") == 1, col("campus_match")]
    points = sum(sign.cast("int") for sign in evidence)
    confidence = (
        when(points >= 2, "exact").when(points == 1, "likely").otherwise("ambiguous")
    )
    by_name = (
        skew_safe_lookup(remaining, name_blocks, NAME_KEYS, "inner")
        .withColumn("campus_match", coalesce(at_campus, lit(False)))
        .withColumns({"match_method": lit("name"), "match_confidence": confidence})
    )
    return union_all([by_email, by_name]).selectExpr(
        "block",
        "es_user_id",
        "first_name as es_first_name",
        "last_name as es_last_name",
        "email as es_email",
        "site as es_site_ids",
        "match_method",
        "match_confidence",
        "campus_match",
        "pco_count",
        "es_count",
    )


def expand_candidate_pairs(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offer once for each person of its block, with that person's id and names."""
    people = blocks.selectExpr(
        "block",
        "pco_person_id",
        "first_name as pco_first_name",
        "last_name as pco_last_name",
    )
    return salted_join(people, offers, ["block"])


def bridge_person_identity(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Every candidate pair of a person and a user; either may appear many times."""
    return expand_candidate_pairs(blocks, offers).select(
        "pco_person_id",
        "es_user_id",
        "pco_first_name",
        "pco_last_name",
        "es_first_name",
        "es_last_name",
        when(col("match_method") == "email", col("es_email")).alias("pco_email"),
        "es_email",
        "es_site_ids",
        "match_method",
        "match_confidence",
        "campus_match",
    )


def ordinal_rank(column: str, scale: tuple[str, ...]) -> Column:
    """The place, from 1, of a method or confidence on its scale."""
    return array_position(lit(list(scale)), col(column))


def match_priority_order() -> list[Column]:
    """The order in which a person's matches compete; the greatest wins."""
    return [
        ordinal_rank("match_method", MATCH_METHODS),
        ordinal_rank("match_confidence", CONFIDENCE_LEVELS),
        col("campus_match"),
        col("es_user_id"),
    ]


def best_matches(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Each matched person's preferred user. One user can be the best match of several people."""
    grades = ["es_user_id", "match_method", "match_confidence", "campus_match"]
    best_offers = greatest_per_key(
        offers.select("block", *grades), ["block"], match_priority_order()
    )
    contenders = skew_safe_lookup(blocks, best_offers, ["block"], "inner").select(
        "pco_person_id", *grades
    )
    return greatest_per_key(contenders, ["pco_person_id"], match_priority_order())
