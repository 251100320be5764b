"""Jobs that train the hybrid classifier on images.

Each job decodes the images once into ``embeddings`` and creates a ``run_<fold>`` directory per run with its settings,
class counts and one checkpoint of state and metrics per epoch. It also writes ``training_runs`` and ``metric_log``, so
its ``out_dir`` can be the ``data_dir`` of jobs such as ``best_epoch``. Rerunning a job with the same ``out_dir``
resumes it, or fails if the images, sheets, backbone or settings have changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    replace,
    sort_array,
    when,
    zeroifnull,
)

from fieldmark.learning.fusion import FUSION_SETTINGS, FusionTrainer, load_fusion_model
from fieldmark.learning.head import VARIANTS, TrainingSettings
from fieldmark.learning.picture_models import ImageClassifierTrainer
from fieldmark.operators.samples import (
    ALL_SPLITS,
    TRAINING_SPLITS,
    filter_class_files,
    get_image_samples,
)
from fieldmark.operators.splits import random_holdout, split_per_seed
from fieldmark.plans.experiments import fold_summary
from fieldmark.runtime import materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.models import BEST_MODEL_NAME, read_network
from fieldmark.sources.tables import read_table

# Repeated runs do not stop early, so they can be compared epoch by epoch.
REPEATED_SETTINGS = TrainingSettings(epochs=15, tolerance=0.0, ema_decay=0.99)


def _read_image_samples(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> DataFrame:
    return get_image_samples(read_table(spark, data_dir, "image_files"), splits)


def train_image_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    backbone: str = BEST_MODEL_NAME,
    val_share: float = 0.0,
) -> DataFrame:
    """Train the hybrid classifier on images only, weighting both classes equally.

    Saves the epoch with the best balanced accuracy as ``best_model`` and returns its validation predictions.
    If ``val_share`` is set, that fraction of the train folder is held out for validation and the val folder is not read.
    """
    outputs = Outputs(spark, out_dir, "train_image_classifier")
    network = read_network(spark, data_dir, backbone)
    images = _read_image_samples(
        spark, data_dir, ["train"] if val_share else TRAINING_SPLITS
    )
    trainer = ImageClassifierTrainer(network, settings, outputs, images)
    samples = trainer.stored_samples()
    predictions, _ = trainer.train(
        random_holdout(samples, ["path"], val_share) if val_share else samples
    )
    return predictions.filter(col("split") == "val").select(
        "path", "class_name", "p_hybrid", "predicted"
    )


def train_fusion_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = FUSION_SETTINGS,
    backbone: str = BEST_MODEL_NAME,
) -> DataFrame:
    """Train on images combined with location and date features, excluding images without that metadata.

    Saves ``best_model`` with its tabular feature order and returns the hybrid probability of each validation image.
    """
    outputs = Outputs(spark, out_dir, "train_fusion_classifier")
    network = read_network(spark, data_dir, backbone)
    images = _read_image_samples(spark, data_dir, TRAINING_SPLITS)
    sheets = read_table(spark, data_dir, "label_sheets")
    trainer = FusionTrainer(network, settings, outputs, images, sheets)
    predictions, _ = trainer.train(trainer.stored_samples())
    return predictions.filter(col("split") == "val").select(
        "path", "class_name", "p_hybrid"
    )


def predict_with_saved_fusion_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: TrainingSettings = FUSION_SETTINGS,
    backbone: str = BEST_MODEL_NAME,
) -> DataFrame:
    """Load a saved fusion model and score the raw, train and val images with their location and date features.

    Without ``model_dir``, a model is first trained and saved as ``best_model``. ``p_before_saving`` then holds the
    validation predictions from training, to verify the save/load round trip. Writes and returns ``predictions``.
    """
    outputs = Outputs(spark, out_dir, "predict_with_saved_fusion_model")
    files, sheets = (
        read_table(spark, data_dir, name) for name in ("image_files", "label_sheets")
    )
    images = filter_class_files(files, ALL_SPLITS).filter(
        col("class_name").isin(*settings.classes)
    )
    pre_save_predictions = images.select(
        "path", lit(None).cast("double").alias("p_before_saving")
    ).limit(0)
    if not model_dir:
        network = read_network(spark, data_dir, backbone)
        train_val_files = filter_class_files(files, TRAINING_SPLITS)
        trainer = FusionTrainer(network, settings, outputs, train_val_files, sheets)
        scored, _ = trainer.train(trainer.stored_samples())
        pre_save_predictions = scored.filter(col("split") == "val").select(
            "path", col("p_hybrid").alias("p_before_saving")
        )
    model = load_fusion_model(spark, model_dir or outputs.path("best_model"))
    predictions = model.score(
        images.select("path", "split", "class_name", "content"), sheets
    )
    return (
        outputs.table("predictions")
        .replace(predictions.join(pre_save_predictions, "path", "left"))
        .read()
    )


def image_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    backbone: str = BEST_MODEL_NAME,
    folds: int = 5,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return an out-of-fold prediction for every training image.

    Writes the mean and spread of balanced accuracy across folds to ``summary``.
    """
    outputs = Outputs(spark, out_dir, "image_cross_validation")
    network = read_network(spark, data_dir, backbone)
    trainer = ImageClassifierTrainer(
        network, settings, outputs, _read_image_samples(spark, data_dir, ["train"])
    )
    return trainer.cross_validate(trainer.stored_samples(), folds)


def track_repeated_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = REPEATED_SETTINGS,
    backbone: str = BEST_MODEL_NAME,
    folds: int = 5,
    train_ratio: float = 0.8,
) -> DataFrame:
    """Train on one random split of the raw images per seed to measure how sensitive results are to the split.

    Each seed is a fold of one experiment. Saves ``run_<fold>/best_model`` and the experiment's ``fold_summary``, and
    returns the main metrics per fold, epoch and variant, with ``is_best`` flagging the saved models.
    """
    outputs = Outputs(spark, out_dir, "track_repeated_training")
    network = read_network(spark, data_dir, backbone)
    images = _read_image_samples(spark, data_dir, ["raw"]).filter(
        col("class_name").isin(*settings.classes)
    )
    trainer = ImageClassifierTrainer(network, settings, outputs, images)
    samples = trainer.stored_samples()
    splits = split_per_seed(
        images.select("path", "class_name"), train_ratio, range(folds)
    )
    val_folds = sort_array(
        collect_list(when(col("split") == "val", col("seed")))
    ).alias("validates_in")
    runs = trainer.repeat(
        materialize(samples.join(splits.groupBy("path").agg(val_folds), "path")), folds
    )
    outputs.export("fold_summary", fold_summary(spark, outputs.folder))

    metrics = _pivot_epoch_metrics(outputs.table("metric_log").read(), settings)
    best_epoch = get(lit([run.best().number for run in runs.values()]), "fold")
    return metrics.withColumn(
        "is_best", (col("model_variant") == "ema") & (col("epoch") == best_epoch)
    )


def _pivot_epoch_metrics(
    metric_log: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Pivot ``metric_log`` to one row per fold, epoch and variant."""
    positive_class = settings.classes.index(settings.pos_class)
    classes = range(len(settings.classes))
    negative_classes = [index for index in classes if index != positive_class]

    def sum_metrics(*names: str) -> Column:
        matches_name = replace("metric", "model_variant", lit("*")).isin(*names)
        return F.sum(when(matches_name, col("raw_value").cast("double")))

    def sum_confusion_counts(actual: Sequence[int], predicted: Sequence[int]) -> Column:
        return zeroifnull(
            sum_metrics(
                *[
                    f"cm_*_{y_true}_{y_pred}"
                    for y_true in actual
                    for y_pred in predicted
                ]
            )
        ).cast("long")

    log_by_variant = metric_log.withColumn(
        "model_variant", explode(lit(list(VARIANTS)))
    )
    return log_by_variant.groupBy(
        col("run_id").cast("int").alias("fold"),
        col("step").alias("epoch"),
        "model_variant",
    ).agg(
        sum_confusion_counts([positive_class], classes).alias("n_positive"),
        sum_confusion_counts(negative_classes, classes).alias("n_negative"),
        sum_confusion_counts([positive_class], [positive_class]).alias("tp"),
        sum_confusion_counts(negative_classes, [positive_class]).alias("fp"),
        sum_metrics("bal_acc_*").alias("balanced_accuracy"),
        zeroifnull(sum_metrics("mcc_*")).alias("mcc"),
        sum_metrics("*_auroc").alias("auroc"),
    )
