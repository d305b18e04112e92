"""Predict a prescriber's specialty from the generic names of the drugs they prescribe."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.models.folds import TRAIN, assign_fold
from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize

# Additive smoothing: a pseudocount of prescribers for every (specialty, generic name) pair.
_SMOOTHING = 0.5


def predict_specialties(claims: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Return each NPI's fold, known specialty (if unambiguous) and predicted specialty.

    The model is multinomial naive Bayes on the set of generic names, fitted on the train fold.
    It is stored as a table with one log-likelihood vector per generic name, so the vocabulary size
    is unbounded and the scoring join does not fan out. Names unseen in training are ignored.
    """
    features = materialize(claims.select("npi", "generic_name").dropna().distinct())
    known_specialty = F.when(
        F.min("specialty") == F.max("specialty"), F.min("specialty")
    )
    fold = F.when(known_specialty.isNull(), "unlabelled").otherwise(
        assign_fold(F.col("npi"))
    )
    labels = materialize(
        prescribers.groupBy("npi")
        .agg(fold.alias("fold"), known_specialty.alias("known_specialty"))
        .join(features.groupBy("npi").agg(F.count("*").alias("substances")), "npi")
    )
    train = labels.filter(F.col("fold") == TRAIN).withColumnRenamed(
        "known_specialty", "specialty"
    )
    classes = _compute_class_stats(train)
    weights = _fit_log_likelihoods(
        lookup(features, train.select("npi", "specialty"), ["npi"]), classes
    )
    log_likelihoods = (
        lookup(features, weights, ["generic_name"])
        .groupBy("npi")
        .agg(vector_to_array(Summarizer.sum(F.col("weights"))).alias("sums"))
    )

    def build_sort_key(specialty: Column, index: Column) -> Column:
        score = _fixed_point_log(specialty["prescribers"]) + F.zeroifnull(
            F.rint(F.col("sums")[index])
        )
        return F.struct(
            (-score).alias("badness"), specialty["specialty"].alias("specialty")
        )

    prediction = F.array_min(F.transform("classes", build_sort_key))["specialty"].alias(
        "predicted_specialty"
    )
    scored = labels.join(log_likelihoods, "npi", "left").withColumn("classes", classes)
    return scored.select("npi", "fold", "known_specialty", prediction)


def _compute_class_stats(train: DataFrame) -> Column:
    """Return a sorted array of specialties, each with its prescriber and total feature counts."""
    counts = train.groupBy("specialty").agg(
        F.count("*").alias("prescribers"), F.sum("substances").alias("prescribed")
    )
    return materialize(
        counts.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("all"))
    ).scalar()


def _fit_log_likelihoods(examples: DataFrame, classes: Column) -> DataFrame:
    """Compute each generic name's log-likelihood under each of the ``classes``."""
    feature_counts = materialize(
        examples.groupBy("generic_name", "specialty")
        .count()
        .groupBy("generic_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("specialty", "count"))).alias(
                "counts"
            )
        )
    )
    total_pseudocount = _SMOOTHING * feature_counts.count()

    def log_likelihood(specialty: Column) -> Column:
        count = F.zeroifnull(F.try_element_at("counts", specialty["specialty"]))
        return _fixed_point_log(
            (count + _SMOOTHING) / (specialty["prescribed"] + total_pseudocount)
        )

    vector = array_to_vector(F.transform("classes", log_likelihood)).alias("weights")
    return materialize(
        feature_counts.withColumn("classes", classes).select("generic_name", vector)
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm scaled by 1e6 and rounded, so near ties resolve deterministically."""
    return F.rint(F.log(value) * 1e6)
