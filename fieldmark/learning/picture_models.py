"""Image classifier training: embed each image with a pretrained backbone and train a new head on the embeddings."""

import json
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    broadcast,
    col,
    explode,
    lit,
    when,
)

from fieldmark.functions.labels import HYBRID, NON_HYBRID
from fieldmark.functions.paths import DATA_ROOT
from fieldmark.functions.vectors import matrix_vector_product, softmax
from fieldmark.kernels.networks import Network
from fieldmark.learning import head
from fieldmark.learning.records import publish_runs
from fieldmark.learning.runs import EpochCheckpoint, RunLog
from fieldmark.operators.augmentation import with_augmented_embeddings
from fieldmark.operators.ordering import with_position
from fieldmark.operators.pictures import accepted
from fieldmark.operators.scoring import with_embeddings
from fieldmark.operators.splits import assign_stratified_folds
from fieldmark.operators.tracking import MONITOR_METRIC
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.models import network_to_table

TRAINED_MODEL = "best"


def embedded(
    pictures: DataFrame, network: Network, classes: Sequence[str]
) -> DataFrame:
    """Return the valid images of the given classes, with ``content`` replaced by the ``features`` embedding."""
    filtered_df = pictures.filter(col("class_name").isin(*classes)).select(
        "path", "split", "class_name", "content"
    )
    return accepted(with_embeddings(filtered_df, network)).drop("verdict")


@dataclass(frozen=True)
class ImageClassifierTrainer:
    """Trains classification heads on samples ``embedded`` by ``network`` and saves the runs to ``outputs``.

    Every run is recorded in ``training_runs``, with its full per-epoch metrics in ``metric_log``. ``files`` holds
    the samples' ``path`` and ``content``; training reads it only for augmentation.
    """

    network: Network
    settings: head.TrainingSettings
    outputs: Outputs
    files: DataFrame

    def stored_samples(self) -> DataFrame:
        """Embed ``files``, keeping ``split`` and ``class_name``, or reuse saved embeddings if inputs are unchanged."""
        self.outputs.bind_to(**self._inputs())
        build_embeddings = partial(
            embedded, self.files, self.network, self.settings.classes
        )
        return self.outputs.table("embeddings").build_once(build_embeddings)

    def train(self, samples: DataFrame) -> tuple[DataFrame, RunLog]:
        """Train on the ``train`` split and save the checkpoint with the best ``val`` score as ``best_model``.

        Return the samples with that model's ``p_hybrid`` and ``predicted`` class, along with the run log.
        """
        val_folds = array_repeat(lit(0), (col("split") == "val").cast("int"))
        samples = self._prepared(samples).withColumn("validates_in", val_folds)
        run = self._tracked_runs(samples, 1)[0]
        self._save_best(run, "best_model")
        predicted = when(col("p_hybrid") >= 0.5, HYBRID).otherwise(NON_HYBRID)
        return (
            self._with_p_hybrid(samples, run, run.best()).withColumn(
                "predicted", predicted
            ),
            run,
        )

    def cross_validate(self, samples: DataFrame, n_folds: int = 5) -> DataFrame:
        """Run stratified k-fold cross-validation, export its ``summary`` and return out-of-fold scores.

        Each fold is scored with its last epoch, since selecting the best one would leak its labels into the scores.
        """
        folds_df = assign_stratified_folds(
            self._prepared(samples), "class_name", ["path"], n_folds
        )
        folds_df = materialize(folds_df.withColumn("validates_in", array("fold")))
        runs = self._tracked_runs(folds_df, n_folds)
        scores = [
            run.epochs[-1].metrics[MONITOR_METRIC]
            for run in runs.values()
            if MONITOR_METRIC in run.epochs[-1].metrics
        ]
        summary = {
            "cv_group": f"{self.network.name}-{DATA_ROOT}-cv{n_folds}",
            "n_folds": len(scores),
            "mean_balanced_accuracy": statistics.fmean(scores),
            "std_balanced_accuracy": statistics.pstdev(scores),
        }
        self.outputs.export(
            "summary",
            self.outputs.spark.createDataFrame(pa.Table.from_pylist([summary])),
        )
        scored_dfs = [
            self._with_p_hybrid(folds_df.filter(head.validates(k)), run, run.epochs[-1])
            for k, run in runs.items()
        ]
        return reduce(DataFrame.union, scored_dfs).select(
            "path", "class_name", "fold", "p_hybrid"
        )

    def repeat(self, samples: DataFrame, n_runs: int) -> dict[int, RunLog]:
        """Train runs with possibly overlapping validation sets (``validates_in``) and save each run's best model."""
        runs = self._tracked_runs(self._prepared(samples), n_runs)
        save_tasks = [
            partial(self._save_best, run, f"run_{fold}/best_model")
            for fold, run in runs.items()
        ]
        run_in_parallel(self.outputs.spark, *save_tasks)
        return runs

    def _inputs(self) -> dict[str, DataFrame]:
        filtered_df = self.files.filter(col("class_name").isin(*self.settings.classes))
        pictures = filtered_df.select("path", "size_bytes", "modified_at", "split")
        return {
            "pictures": pictures,
            "backbone": network_to_table(self.outputs.spark, self.network),
        }

    def _prepared(self, samples: DataFrame) -> DataFrame:
        y = array_position(lit(list(self.settings.classes)), col("class_name")) - 1
        return samples.withColumn("y", y.cast("int"))

    def _tracked_runs(self, samples: DataFrame, n_runs: int) -> dict[int, RunLog]:
        runs = self._fit(
            samples, range(n_runs), {"backbone": self.network.name, "n_runs": n_runs}
        )
        val_df = with_position(
            samples.withColumn("run_id", explode("validates_in")), ["run_id"], ["path"]
        )
        val_df = val_df.withColumn("sample_no", col("position") - 1)
        logits_df = self._with_all_passes(val_df, runs)
        logits_df = logits_df.select(
            col("run_id").cast("long"),
            "epoch",
            "model_variant",
            "sample_no",
            "y",
            "logits",
        )
        run_metadata = self._about() | {"cv_splits": n_runs if n_runs > 1 else 0}
        publish_runs(runs, run_metadata, materialize(logits_df), self.outputs)
        return runs

    def _about(self) -> dict:
        setting_names = (
            "pos_class",
            "epochs",
            "weight_decay",
            "ema_decay",
            "aug_preset",
        )
        metadata = {
            "model": self.network.name,
            "data_dir": DATA_ROOT,
            "class_names": list(self.settings.classes),
        }
        return metadata | {name: getattr(self.settings, name) for name in setting_names}

    def _fit(
        self, samples: DataFrame, folds: Sequence[int], metadata: dict
    ) -> dict[int, RunLog]:
        return head.train(
            samples,
            folds,
            self.settings,
            self.outputs,
            metadata,
            self._with_training_features,
        )

    def _with_training_features(self, samples: DataFrame, epoch_num: int) -> DataFrame:
        """If augmentation is enabled, add ``training_features``: the embedding of this epoch's augmented image."""
        if self.settings.aug_preset == head.NO_AUGMENTATION:
            return samples
        files = self.files.select("path", "content")
        augmented_df = with_augmented_embeddings(
            files, self.network, self.settings.aug_preset, epoch_num
        )
        return samples.join(
            augmented_df.select("path", col("features").alias("training_features")),
            "path",
        )

    def _with_logits(
        self, samples: DataFrame, run: RunLog, epoch: EpochCheckpoint
    ) -> DataFrame:
        return samples.withColumn("logits", head.logits(epoch.arrays["ema"]))

    def _with_all_passes(
        self, samples: DataFrame, runs: dict[int, RunLog]
    ) -> DataFrame:
        """Return one row of ``logits`` per sample for every ``epoch`` and ``model_variant`` of its ``run_id``."""
        weight_rows = [
            {
                "run_id": fold,
                "epoch": epoch.number,
                "model_variant": variant,
                "weights": epoch.arrays[variant].tolist(),
            }
            for fold, run in runs.items()
            for epoch in run.epochs[1:]
            for variant in head.VARIANTS
        ]
        # Safe to broadcast: the size of the weights depends on the settings, not on the data volume.
        weights_df = broadcast(
            self.outputs.spark.createDataFrame(pa.Table.from_pylist(weight_rows))
        )
        logits = matrix_vector_product("weights", array_append("features", 1.0))
        return samples.join(weights_df, "run_id").withColumns(
            {"epoch": col("epoch").cast("int"), "logits": logits}
        )

    def _with_p_hybrid(
        self, samples: DataFrame, run: RunLog, epoch: EpochCheckpoint
    ) -> DataFrame:
        scored_df = self._with_logits(samples, run, epoch).withColumn(
            "p_hybrid", p_hybrid(self.settings.classes)
        )
        return scored_df.select(*samples.columns, "p_hybrid")

    def _card(self, run: RunLog) -> dict:
        class_to_idx = {name: index for index, name in enumerate(self.settings.classes)}
        return {"class_to_idx": class_to_idx, "epoch": run.best().number}

    def _save_best(self, run: RunLog, name: str) -> None:
        """Save the best model as a table that the prediction jobs can load, with a metadata sidecar file."""
        weights = run.best().arrays["ema"]
        classes = list(self.settings.classes)
        model = Network(
            TRAINED_MODEL,
            classes,
            self.network.backbone,
            weights[:, :-1],
            weights[:, -1],
        )
        sidecar_files = {
            "_model.json": json.dumps(self._card(run), ensure_ascii=False, indent=2)
        }
        self.outputs.table(name).replace(
            network_to_table(self.outputs.spark, model), sidecar_files
        )


def p_hybrid(classes: Sequence[str]) -> Column:
    """Compute the softmax probability of the hybrid class from the ``logits`` column."""
    return softmax("logits")[classes.index(HYBRID)]
