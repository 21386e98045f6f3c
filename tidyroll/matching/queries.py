"""Record matching jobs over the tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidyroll.matching import clusters, crosswalk, reviews
from tidyroll.matching.comparison import build_profiles
from tidyroll.matching.linkage import link_people
from tidyroll.matching.near_duplicates import find_similar_names
from tidyroll.matching.scorer import score_candidate_pairs
from tidyroll.plans.cleaning import clean_roster
from tidyroll.plans.queries import roster_and_responses, roster_keeping_no_email
from tidyroll.sources.tables import read_table

HELD_OUT_FROM = datetime(2025, 10, 1, tzinfo=timezone.utc)


def identity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every roster id to its survivor after deduplication, so that other datasets can be rekeyed."""
    return crosswalk.resolve_survivors(*roster_and_responses(spark, data_dir))


def rekey_responses_to_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey merged fellows' responses to the survivor id, keeping one per person, cohort and week."""
    return crosswalk.rekey_responses(*roster_and_responses(spark, data_dir))


def loose_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates missed by exact matching: ids or emails differing only in case or surrounding whitespace."""
    return crosswalk.find_loose_duplicates(roster_keeping_no_email(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fellows by shared email or phone, including transitive links that a single pass misses."""
    return clusters.cluster_by_contact(*roster_and_responses(spark, data_dir))


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per cluster of fellows, filling missing values from the other members."""
    return clusters.build_golden_records(*roster_and_responses(spark, data_dir))


def near_duplicate_fellows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of fellows with the same birth date and similar names, regardless of their contacts."""
    return find_similar_names(clean_roster(read_table(spark, data_dir, "fellows")))


def learned_duplicate_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair with a model trained on review verdicts before `HELD_OUT_FROM`."""
    profiles = build_profiles(*roster_and_responses(spark, data_dir))
    return score_candidate_pairs(
        read_table(spark, data_dir, "pair_reviews"), profiles, HELD_OUT_FROM
    )


def probabilistic_roster_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the full roster into people, using agreement weights learned without labels."""
    return link_people(build_profiles(*roster_and_responses(spark, data_dir)))


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply review verdicts to the roster, restoring wrongly removed rows and merging missed duplicates."""
    return reviews.apply_verdicts(
        *roster_and_responses(spark, data_dir),
        read_table(spark, data_dir, "pair_reviews")
    )


def dedup_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each deduplication rule's false merges and missed duplicates against the review verdicts."""
    return reviews.evaluate_rule_accuracy(
        *roster_and_responses(spark, data_dir),
        read_table(spark, data_dir, "pair_reviews")
    )
