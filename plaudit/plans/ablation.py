"""Ablation study of the per-review effect of spelling correction and context tagging."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from plaudit.cluster import checkpoint, run_concurrently
from plaudit.models.bayes import MultinomialBayes
from plaudit.operators import lexical, metrics
from plaudit.operators.lexical import SENSE_SCORE, WORD_LIST
from plaudit.operators.refining import NO_CORRECTION, SPELLINGS, Switches
from plaudit.operators.splits import TEST, TRAIN, filter_split
from plaudit.plans.baselines import NAIVE_BAYES
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder

CONTEXT_SENSE = "Context Sense"


def spelling_and_tagging_ablation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run four classifiers with each spelling correction mode and count the predictions that improve or regress.

    The baseline is the same model without correction; for context-tagged sense scores it also omits the context tags.
    Naive Bayes is evaluated on the 20% holdout set, the others on all labelled reviews. Writes all ``predictions``
    and the returned ``metrics``.
    """
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    preprocessor = inputs.refiner()
    # Checkpoint because all modes share the stages before spelling, and each spelling corrector scans its input twice.
    cleaned = checkpoint(
        preprocessor.refine(
            inputs.holdout(), Switches(tags=False, spelling=False, lemmas=False)
        )
    )
    scorers = {
        WORD_LIST: partial(lexical.word_list_scores, lexicon=inputs.lexicon()),
        SENSE_SCORE: inputs.sense_scorer(),
        CONTEXT_SENSE: inputs.sense_scorer(context_tags=True),
    }

    def predict(spelling_mode: str) -> DataFrame:
        remaining_stages = replace(
            Switches.correcting(spelling_mode, tags=False),
            noise=False,
            lower_case=False,
        )
        preprocessed = checkpoint(preprocessor.refine(cleaned, remaining_stages))
        texts = preprocessed.select("review_id", "text")
        model_predictions = {
            model: scorer(texts).withColumnRenamed("sentiment", "predicted")
            for model, scorer in scorers.items()
        }
        model_predictions[NAIVE_BAYES] = MultinomialBayes.fit(
            filter_split(preprocessed, TRAIN)
        ).predict(texts)
        prediction_dfs = (
            df.select(
                "review_id",
                lit(spelling_mode).alias("spelling"),
                lit(model).alias("model"),
                "predicted",
            )
            for model, df in model_predictions.items()
        )
        return reduce(DataFrame.unionByName, prediction_dfs)

    combined = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(predict, mode) for mode in SPELLINGS]),
    )
    predictions = output.write_table(
        "predictions", combined.join(cleaned.drop("text"), "review_id")
    )
    eval_predictions = predictions.filter(
        (col("model") != NAIVE_BAYES) | (col("side") == TEST)
    )
    group_keys = ["spelling", "model"]
    summary = metrics.summarise_metrics(eval_predictions, group_keys).select(
        *group_keys, "support", "accuracy", "weighted_f1"
    )
    return output.write_csv(
        "metrics", summary.join(_count_gains_and_losses(eval_predictions), group_keys)
    )


def _count_gains_and_losses(predictions: DataFrame) -> DataFrame:
    evaluated = predictions.withColumn(
        "is_right", col("predicted") == col("gold_label")
    )
    uncorrected = evaluated.filter(col("spelling") == NO_CORRECTION)
    baselines = uncorrected.selectExpr(
        "review_id", "model AS baseline", "is_right AS was_right"
    )
    baseline_model = when(col("model") == CONTEXT_SENSE, SENSE_SCORE).otherwise(
        col("model")
    )
    paired = evaluated.withColumn("baseline", baseline_model).join(
        baselines, ["review_id", "baseline"]
    )
    return paired.groupBy("spelling", "model").agg(
        expr("count_if(is_right AND NOT was_right) AS n_gained"),
        expr("count_if(was_right AND NOT is_right) AS n_lost"),
    )
