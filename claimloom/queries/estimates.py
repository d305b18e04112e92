"""Approximate aggregations, sampling and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.models.beneficiaries import estimate_beneficiaries
from claimloom.models.cost_index import fit_cost_index
from claimloom.models.forecast import forecast_drug_volume
from claimloom.models.segments import build_practice_profiles, segment_prescribers
from claimloom.models.specialty import predict_specialties
from claimloom.operators import sketches
from claimloom.operators.identity import resolve_identities
from claimloom.operators.sampling import sample_prescribers
from claimloom.operators.staging import stage_claims, stage_prescribers
from claimloom.queries.release import REPORTING_YEAR
from claimloom.sources.extracts import CLAIM_HISTORY, DRUG_CATALOG, RAW_CLAIMS


def approx_prescriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct prescriber count for each drug, per year and across all years.

    Sketches avoid shuffling every prescriber-drug pair, with an error of about 1 percent.
    """
    return sketches.prescriber_reach(CLAIM_HISTORY.read(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of cost per claim by year and specialty.

    Quantiles are used because a few very expensive drugs skew the mean. Each estimate has a rank
    error of at most 0.5 percent.
    """
    return sketches.cost_quantiles(CLAIM_HISTORY.read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent prescribers, drugs, states and specialties in the fact table.

    These hot keys would skew tasks or storage partitions. Every value that accounts for at least
    1 percent of the rows is included.
    """
    return sketches.find_hot_keys(
        CLAIM_HISTORY.read(spark, data_dir), ["npi", "drug_key", "state", "specialty"]
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5 percent sample of prescribers, stratified by state.

    The sample is intended for manual review: every state is represented, and small and large
    practices are equally likely to be selected.
    """
    return sample_prescribers(CLAIM_HISTORY.read(spark, data_dir))


def provider_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged NPI to a group of NPIs that likely belong to the same person.

    One person may bill under several NPIs. Records with the same full name, city and state are
    linked transitively, and each connected component is identified by its smallest NPI.
    """
    return resolve_identities(stage_prescribers(RAW_CLAIMS.read(spark, data_dir)))


def drug_mix_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's ratio of actual cost to the expected cost of their drug mix.

    Unadjusted cost per claim penalises those who must prescribe expensive drugs. An index above 1
    means higher costs than other prescribers for the same drugs.
    """
    return fit_cost_index(CLAIM_HISTORY.read(spark, data_dir))


def specialty_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prescriber's specialty from their prescriptions.

    Predictions serve to impute missing specialties and cross-check reported ones. One in five NPIs
    is held out from training, so accuracy can be measured from the result.
    """
    raw = RAW_CLAIMS.read(spark, data_dir)
    return predict_specialties(stage_claims(raw), stage_prescribers(raw))


def suppressed_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beneficiaries per generic name, imputing suppressed counts.

    Rates are learned from rows with unsuppressed counts. The holdout fold measures the accuracy of
    the estimates.
    """
    return estimate_beneficiaries(RAW_CLAIMS.read(spark, data_dir))


def prescriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each prescriber's practice profile and assign it to one of eight segments.

    Segments give fairer peer groups than specialties do. They are based on volume, cost per claim,
    brand share and days of supply.
    """
    return segment_prescribers(
        build_practice_profiles(
            CLAIM_HISTORY.read(spark, data_dir), DRUG_CATALOG.read(spark, data_dir)
        )
    )


def drug_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast claim volume per state and drug for the new release.

    The forecast is a baseline for the volumes that the release reports. It extrapolates a linear
    trend fitted to the historical years.
    """
    return forecast_drug_volume(CLAIM_HISTORY.read(spark, data_dir), REPORTING_YEAR)
