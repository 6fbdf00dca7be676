"""Classify spectra by their shape with boosted trees, one class against the rest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import OneVsRest
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions.core import keyed_unit
from eventfold.operators import models as ml
from eventfold.plans.loans import HOLDOUT_FRACTION
from eventfold.plans.vector_models import per_class_report
from eventfold.session import cut_lineage
from eventfold.sources.sinks import store, write_delimited
from eventfold.sources.tables import read_table

#: Stretches of equal length that a spectrum is summed up by.
STRETCHES = 32


def shape_features(flux: str) -> Column:
    """Mean and lowest value of 32 stretches of a spectrum, after centring it and dividing by its spread.

    Neither brightness nor a constant background changes them; they are rounded to hide rounding errors. Missing
    values lie at the mean; a spectrum without any variation has only zeros.
    """
    known = F.filter(flux, lambda x: x.isNotNull() & ~F.isnan(x))

    def over_known(total: Column) -> Column:
        return F.try_divide(total, F.size(known))

    # Mean and spread are elements of arrays, so that they are worked out once per spectrum and not once per value.
    def centred(mean: Column) -> Column:
        spread = F.sqrt(over_known(F.aggregate(known, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))))
        return F.transform(F.array(spread), lambda s: F.transform(
            flux, lambda x: F.coalesce(F.try_divide(F.nanvl(x, F.lit(None)) - mean, s), F.lit(0.0))))[0]

    return F.transform(F.array(over_known(F.aggregate(known, F.lit(0.0), lambda a, x: a + x))), centred)[0]


def _summed_up(values: str) -> Column:
    def stretch(i: Column) -> Column:
        start = F.floor(i * F.size(values) / STRETCHES).cast("int")
        end = F.greatest(F.floor((i + 1) * F.size(values) / STRETCHES).cast("int"), start + 1)
        return F.slice(values, start + 1, end - start)

    numbers = F.sequence(F.lit(0), F.lit(STRETCHES - 1))
    parts = F.transform(numbers, stretch)
    means = F.transform(parts, lambda p: F.coalesce(F.try_divide(F.aggregate(p, F.lit(0.0), lambda a, x: a + x), F.size(p)), F.lit(0.0)))
    lowest = F.transform(parts, lambda p: F.coalesce(F.array_min(p), F.lit(0.0)))
    return F.transform(F.concat(means, lowest), lambda x: F.round(x, 6))


def spectrum_features(spectra: DataFrame) -> DataFrame:
    """``spectra`` with a vector of ``features``. A missing spectrum is one without variation."""
    flux = F.coalesce(F.col("flux"), F.array().cast("array<double>"))
    return spectra.withColumn("_flux", flux).withColumn("_shape", shape_features("_flux")).drop("_flux").withColumn(
        "features", array_to_vector(_summed_up("_shape"))).drop("_shape")


def fit_uneven_classes(train: DataFrame, label: str = "class", trees: int = 10, depth: int = 3) -> PipelineModel:
    """Boosted trees for each class against the rest. Every class has the same total weight, however rare it is."""
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    weighted = cut_lineage(train.join(F.broadcast(sizes), label).withColumn("_weight", 1.0 / F.col("_size")))  # one row per class
    total = weighted.count()
    weighted = ml.gathered(weighted.withColumn("_weight", F.col("_weight") * total), total)
    names = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(weighted)
    each = ml.classifier("gbt", label="_label", trees=trees, depth=depth, rate=0.3, cols="0.3")
    model = OneVsRest(classifier=each, labelCol="_label", weightCol="_weight", parallelism=4).fit(names.transform(weighted))
    return PipelineModel(stages=[model, IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)])


def macro_report(scored: DataFrame, label: str = "class", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, and their unweighted means in the row ``macro``."""
    codes = scored.select(F.col(label).alias("name")).union(scored.select(predicted)).distinct().withColumn("_code", F.hash("name"))
    report = per_class_report(scored.select(F.hash(label).alias("y"), F.hash(predicted).alias("p")), "y", "p")
    named = report.join(codes, report["class"] == codes["_code"]).select(F.col("name").alias("class"), "precision", "recall", "f1", "support")
    return named.unionByName(named.select(F.lit("macro").alias("class"), *[F.col(c) for c in ("precision", "recall", "f1", "support")]).groupBy("class").agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").alias("support")))


def spectrum_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every spectrum that has none in the index, or isn't in it.

    A model without a fifth of the classified spectra is checked on them, and its report per class is written. The
    model that classifies learns from all, and is saved and reloaded first.
    """
    index = read_table(spark, data_dir, "spectrum_index")
    rows = cut_lineage(spectrum_features(read_table(spark, data_dir, "spectra")).drop("flux").join(index, "spectrum_id", "left"))
    known, held_out = rows.where("class IS NOT NULL"), keyed_unit("spectrum_id") < HOLDOUT_FRACTION
    tried = fit_uneven_classes(known.where(~held_out)).transform(known.where(held_out)).select("class", "predicted")
    store(macro_report(cut_lineage(tried)), "spectrum_classification_report")
    model = ml.save_and_reload(fit_uneven_classes(known), "spectrum_classification", spark)
    out = store(model.transform(rows.where("class IS NULL")).select("spectrum_id", F.col("predicted").alias("class")), "spectrum_classification")
    write_delimited(out, "spectrum_classification_submission", order=["spectrum_id"])
    return out
