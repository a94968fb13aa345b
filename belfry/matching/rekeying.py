"""Apply manual identity decisions to the stored check-in fact table.

Staff merge duplicate people and identify check-ins that have no known person. The source
`pco_person_id` is never modified. Instead, each check-in has a `person_key` that reflects these
decisions, and only check-ins whose key or outcome changes are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from belfry.operators.chains import resolve_chains
from belfry.operators.joins import null_safe_join, skew_safe_lookup
from belfry.scratch import materialize
from belfry.sources.ledgers import Ledger

# Sentinel `person_key` for check-ins with no known person.
UNKNOWN_PERSON_ID = "-1"

CHECK_IN_KEY = "pco_check_in_id"
MERGES_SCHEMA = (
    "from_person_id string, to_person_id string, reason string, decided_at timestamp"
)
IDENTIFICATIONS_SCHEMA = (
    "pco_check_in_id string, identified_person_id string, decided_at timestamp"
)


class KeyedCheckIns:
    """The check-in fact table and the decisions that determine its keys, stored in one folder.

    The latest decision per person or check-in applies, and one with a null target person reverts
    earlier decisions. Every step is idempotent and safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.fact = Ledger(
            spark, f"{folder}/fact_check_ins", [CHECK_IN_KEY], ["updated_at"]
        )
        self.merges = Ledger(
            spark,
            f"{folder}/person_merges",
            ["from_person_id"],
            ["decided_at", "to_person_id"],
        )
        self.identifications = Ledger(
            spark,
            f"{folder}/identifications",
            [CHECK_IN_KEY],
            ["decided_at", "identified_person_id"],
        )

    def load(self, check_ins: DataFrame, people: DataFrame) -> None:
        """Upsert new or updated check-ins, deriving `person_key` from the source person ID."""
        if self.fact.table.exists():
            version_keys = [CHECK_IN_KEY, "updated_at"]
            existing_versions = self.fact.table.read().select(version_keys)
            check_ins = null_safe_join(
                check_ins, existing_versions, version_keys, "left_anti"
            )
        known_people = people.selectExpr(
            "pco_person_id", "pco_person_id as known_person_id"
        )
        self.fact.add(
            skew_safe_lookup(
                check_ins, known_people, ["pco_person_id"], row_id=CHECK_IN_KEY
            ).select(
                *check_ins.columns,
                "known_person_id",
                coalesce("known_person_id", lit(UNKNOWN_PERSON_ID)).alias("person_key"),
                expr("if(known_person_id is null, 'unknown', 'kept') as outcome"),
            )
        )

    def record_merges(self, merges: DataFrame) -> None:
        """Store decisions that merge duplicate people. Expects the `MERGES_SCHEMA` columns."""
        self.merges.add(merges.select(self._none(MERGES_SCHEMA).columns))

    def record_identifications(self, identifications: DataFrame) -> None:
        """Store check-in-to-person assignments. Expects the `IDENTIFICATIONS_SCHEMA` columns."""
        self.identifications.add(
            identifications.select(self._none(IDENTIFICATIONS_SCHEMA).columns)
        )

    def rekey(self) -> DataFrame:
        """Update `person_key` and `outcome` from the stored decisions and return the fact table.

        Merge chains are resolved transitively to any depth. If they contain a cycle, nothing is
        written and a `ValueError` identifies an affected person.
        """
        fact = self.fact.read()
        identifications = self._decided(
            self.identifications, IDENTIFICATIONS_SCHEMA
        ).drop("decided_at")
        attributed_df = fact.join(identifications, CHECK_IN_KEY, "left").withColumn(
            "person", coalesce("identified_person_id", "known_person_id")
        )
        new_key = coalesce("survivor", "person", lit(UNKNOWN_PERSON_ID))
        new_outcome = (
            when(isnotnull("identified_person_id"), "identified")
            .when(isnull("person"), "unknown")
            .when(isnotnull("survivor"), "merged")
            .otherwise("kept")
        )
        changed_df = (
            skew_safe_lookup(
                attributed_df, self._survivors(), ["person"], row_id=CHECK_IN_KEY
            )
            .filter((new_key != col("person_key")) | (new_outcome != col("outcome")))
            .withColumns({"person_key": new_key, "outcome": new_outcome})
        )
        return self.fact.add(changed_df.select(fact.columns)).read()

    def _survivors(self) -> DataFrame:
        """Map each merged `person` to the `survivor` at the end of their merge chain."""
        merges = self._decided(self.merges, MERGES_SCHEMA).filter(
            "from_person_id != to_person_id"
        )
        edges = merges.selectExpr("from_person_id as node", "to_person_id as successor")
        chains = resolve_chains(materialize(edges, "merges"))
        if cyclic_row := chains.endless.first():
            raise ValueError(
                f"the merges of person {cyclic_row['node']} run in a circle"
            )
        return chains.ends.selectExpr("node as person", "end as survivor")

    def _decided(self, decisions: Ledger, schema: str) -> DataFrame:
        return decisions.read() if decisions.table.exists() else self._none(schema)

    def _none(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)
