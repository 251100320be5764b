"""Convert raw model outputs from validation passes into scored samples and predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from fieldmark.functions.vectors import all_finite, argmax, label_at, softmax
from fieldmark.operators import confusion, curves
from fieldmark.operators.joins import join_group_stats, lookup_join

# An evaluation pass is one model's outputs on a validation set.
EVAL_PASS_KEY = ("run_id", "epoch", "model_variant")
EVAL_PASS_CLASS_KEY = (*EVAL_PASS_KEY, "pos_idx", "class_idx")

DEFAULT_BATCH_SIZE = 32
MIN_VALIDATION_BATCH_SIZE = 8


def get_run_configs(runs: DataFrame) -> DataFrame:
    """Return each run's ``n_classes``, positive class ``pos_idx`` (the last by default) and validation batch size."""
    n_classes = array_size("class_names")
    pos_class_position = array_position("class_names", col("pos_class"))
    half_batch_size = floor(coalesce("batch_size", lit(DEFAULT_BATCH_SIZE)) / 2)
    return runs.select(
        "run_id",
        n_classes.alias("n_classes"),
        (when(pos_class_position > 0, pos_class_position).otherwise(n_classes) - 1)
        .cast("int")
        .alias("pos_idx"),
        greatest(half_batch_size, lit(MIN_VALIDATION_BATCH_SIZE)).alias("batch_size"),
    )


def get_valid_predictions(outputs: DataFrame) -> DataFrame:
    """Keep outputs with finite logits and an in-range ``y``; add ``n_classes`` and ``pred``. Supports streaming input."""
    df = outputs.withColumn("n_classes", array_size("logits"))
    is_valid = all_finite("logits") & (col("y") >= 0) & (col("y") < col("n_classes"))
    return df.filter(is_valid).withColumn("pred", argmax("logits"))


def score_samples(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep valid predictions that match their run's class count; add ``probs``, ``score`` and ``positive``."""
    joined = lookup_join(
        get_valid_predictions(outputs),
        get_run_configs(runs),
        ["run_id", "n_classes"],
        "inner",
    )
    return joined.withColumn("probs", softmax("logits")).withColumns(
        {"score": get("probs", "pos_idx"), "positive": col("y") == col("pos_idx")}
    )


def predictions(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return probabilities and the predicted label for all outputs with finite logits, even from unknown runs."""
    joined = lookup_join(
        outputs.filter(all_finite("logits")),
        runs.select("run_id", "class_names"),
        ["run_id"],
    )
    return joined.withColumns(
        {"probs": softmax("logits"), "pred_idx": argmax("logits")}
    ).select(
        *EVAL_PASS_KEY,
        "sample_no",
        "probs",
        "pred_idx",
        get("probs", "pred_idx").alias("confidence"),
        label_at("class_names", "pred_idx").alias("pred_label"),
    )


def count_by_class_and_score(samples: DataFrame) -> DataFrame:
    """Compute one-vs-rest score counts from ``score_samples`` output, grouped by ``EVAL_PASS_CLASS_KEY``."""
    per_class = samples.select(
        *EVAL_PASS_KEY,
        "pos_idx",
        "y",
        posexplode_outer("probs").alias("class_idx", "score"),
    )
    return curves.count_by_score(
        per_class.withColumn("positive", col("y") == col("class_idx")),
        EVAL_PASS_CLASS_KEY,
    )


def filter_best_epoch_samples(samples: DataFrame) -> DataFrame:
    """Keep each run's EMA model samples from the epoch with the highest balanced accuracy."""
    ema_samples = samples.filter(col("model_variant") == "ema")
    epoch_key = ["run_id", "epoch"]
    class_metrics = confusion.class_scores(
        confusion.confusion_cells(ema_samples, epoch_key), epoch_key
    )
    epoch_scores = class_metrics.groupBy(*epoch_key).agg(
        F.round(confusion.balanced_accuracy(), 9).alias("score")
    )
    best_epochs = epoch_scores.groupBy("run_id").agg(
        min_by("epoch", struct(-col("score"), "epoch")).alias("epoch")
    )
    return join_group_stats(ema_samples, best_epochs, epoch_key, "left_semi")


def compute_accuracy_by_state(samples: DataFrame, photo_states: DataFrame) -> DataFrame:
    """Compute accuracy per ``state``, looked up by photo ``name``; unmatched photos are grouped as ``unknown``."""
    joined = lookup_join(
        samples.withColumnRenamed("basename", "name"), photo_states, ["name"]
    )
    return (
        joined.groupBy(
            "run_id", coalesce("state", lit("unknown")).alias("state"), "epoch"
        )
        .agg(
            count("*").alias("n"), count_if(col("y") == col("pred")).alias("n_correct")
        )
        .withColumn("accuracy", col("n_correct") / col("n"))
    )
