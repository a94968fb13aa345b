"""Additional matching passes for people and users not matched by email or exact name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, levenshtein, when

from belfry.functions.text import phone_key
from belfry.models.identity import NAME_KEYS
from belfry.operators.joins import skew_safe_lookup, salted_join, union_all
from belfry.operators.spelling import MAX_EDITS, find_similar_words
from belfry.scratch import materialize


def get_phone_owners(
    people: DataFrame, users: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return one row per `phone_key` and owner (`pco_person_id` or `es_user_id`)."""
    person_phones = phones.join(people, "pco_person_id", "left_semi")
    phone_numbers = union_all(
        [
            person_phones.select("phone_number", "pco_person_id"),
            users.selectExpr("phone as phone_number", "es_user_id"),
        ]
    )
    normalized_phones = phone_numbers.withColumn(
        "phone_key", phone_key("phone_number")
    ).drop("phone_number")
    return normalized_phones.dropna(subset="phone_key").distinct()


def find_unique_phone_pairs(phone_owners: DataFrame) -> DataFrame:
    """Return the pairs whose phone number belongs to exactly one person and one user."""
    return (
        phone_owners.groupBy("phone_key")
        .agg(
            F.max("pco_person_id").alias("pco_person_id"),
            F.max("es_user_id").alias("es_user_id"),
            ((count("pco_person_id") == 1) & (count("es_user_id") == 1)).alias(
                "is_sole_pair"
            ),
        )
        .filter("is_sole_pair")
    )


def match_by_phone(phone_owners: DataFrame) -> DataFrame:
    """Match people to users by phone. Numbers shared with others (e.g. family) are `ambiguous`."""
    phone_owners = materialize(phone_owners, "phone-holders")
    unique_pairs = find_unique_phone_pairs(phone_owners).select(
        "es_user_id", "is_sole_pair"
    )
    users = (
        phone_owners.drop("pco_person_id")
        .dropna()
        .join(unique_pairs, "es_user_id", "left")
    )
    return salted_join(
        phone_owners.drop("es_user_id").dropna(), users, ["phone_key"]
    ).selectExpr(
        "pco_person_id",
        "es_user_id",
        "phone_key",
        "if(is_sole_pair, 'exact', 'ambiguous') as match_confidence",
    )


def match_fuzzy_names(people: DataFrame, users: DataFrame) -> DataFrame:
    """Match people and users with no exact name match by nickname or edit distance.

    The inputs are the people and users without an email match. A spelling match requires either the
    first or last name to be equal and the other to be at most two edits away.
    """
    unmatched_people = _exclude_exact_name_matches(people, users)
    unmatched_users = _exclude_exact_name_matches(users, people)
    people = materialize(
        unmatched_people.selectExpr(
            "pco_person_id",
            "first_key as pco_first",
            "last_key as pco_last",
            "nickname_key",
        ),
        "lone-people",
    )
    users = materialize(
        unmatched_users.selectExpr(
            "es_user_id", "first_key as es_first", "last_key as es_last"
        ),
        "lone-users",
    )

    # Build each person's candidate aliases. Nickname matches take precedence over spelling matches.
    person_columns = ["pco_person_id", "pco_first", "pco_last"]
    similar_names = _find_similar_names(people, users).hint("merge")
    spelling_variants = people.join(similar_names, ["pco_first", "pco_last"]).filter(
        "es_last != pco_last or not es_first <=> nickname_key"
    )
    aliases = union_all(
        [
            people.dropna(subset="nickname_key").selectExpr(
                *person_columns,
                "nickname_key as es_first",
                "pco_last as es_last",
                "'nickname' as match_method",
            ),
            spelling_variants.selectExpr(
                *person_columns, "es_first", "es_last", "'spelling' as match_method"
            ),
        ]
    )
    # Only nicknames can exceed MAX_EDITS; elsewhere the threshold makes Levenshtein linear-time.
    first_distance = when(
        col("match_method") == "nickname", levenshtein("pco_first", "es_first")
    ).otherwise(levenshtein("pco_first", "es_first", MAX_EDITS))
    return salted_join(
        materialize(aliases, "aliases"), users, ["es_first", "es_last"]
    ).select(
        "pco_person_id",
        "es_user_id",
        "match_method",
        first_distance.cast("long").alias("first_distance"),
        levenshtein("pco_last", "es_last", MAX_EDITS)
        .cast("long")
        .alias("last_distance"),
    )


def _exclude_exact_name_matches(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the records that have a full name with no exact match in `other_df`."""
    # Force a sort-merge join: names compress so well that Spark would broadcast a million of them.
    other_names = other_df.select(NAME_KEYS).distinct().hint("merge")
    return skew_safe_lookup(
        df.filter("first_key != '' and last_key != ''"),
        other_names,
        NAME_KEYS,
        "left_anti",
    )


def _find_similar_names(people: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct full-name pairs where one part matches exactly and the other is similar."""

    def block_by_name_parts(df: DataFrame, first_col: str, last_col: str) -> DataFrame:
        return union_all(
            df.selectExpr(
                f"('{part}' as part, {exact_col} as name) as block",
                f"{fuzzy_col} as word",
            )
            for part, exact_col, fuzzy_col in (
                ("first", first_col, last_col),
                ("last", last_col, first_col),
            )
        )

    similar_words = find_similar_words(
        block_by_name_parts(people, "pco_first", "pco_last"),
        block_by_name_parts(users, "es_first", "es_last"),
    )
    return similar_words.selectExpr(
        "if(block.part = 'first', block.name, left_word) as pco_first",
        "if(block.part = 'last', block.name, left_word) as pco_last",
        "if(block.part = 'first', block.name, right_word) as es_first",
        "if(block.part = 'last', block.name, right_word) as es_last",
    )
