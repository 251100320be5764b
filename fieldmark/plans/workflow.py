"""End-to-end pipeline from URL lists to a trained and evaluated classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fieldmark.learning.head import TrainingSettings
from fieldmark.learning.picture_models import ImageClassifierTrainer
from fieldmark.operators import downloads
from fieldmark.operators.pictures import accepted
from fieldmark.operators.samples import in_folders
from fieldmark.operators.scoring import with_embeddings
from fieldmark.operators.splits import split_by_class
from fieldmark.plans.datasets import TRAIN_RATIO
from fieldmark.plans.downloading import (
    union_downloaded_images,
    download_lists,
    make_replay_fetcher,
)
from fieldmark.runtime import materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.models import BEST_MODEL_NAME, network_to_table, read_network
from fieldmark.sources.tables import read_table


def _download_and_consolidate(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Download the listed URLs and return the path and class of each file from this and all previous downloads."""
    url_lists_df, images_df, attempts_df, ledger_df = (
        read_table(spark, data_dir, name)
        for name in ("url_lists", "image_files", "fetch_attempts", "download_ledger")
    )
    download_lists(
        downloads.parse_url_lists(url_lists_df),
        images_df,
        make_replay_fetcher(attempts_df),
        outputs,
    )
    index_df = (
        outputs.table("index")
        .read()
        .unionByName(
            downloads.build_consolidated_index(ledger_df), allowMissingColumns=True
        )
    )
    # Manual edits can give a file conflicting labels. Drop those files, as they are unusable for training.
    label = col("binary_label")
    grouped_by_path = index_df.groupBy(col("path_source").alias("path"))
    return grouped_by_path.agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("class_name")
    ).dropna()


def run_full_workflow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    backbone: str = BEST_MODEL_NAME,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Run the download, consolidation, split, training and evaluation stages.

    The stages write ``download``, ``dataset``, ``samples`` and ``training``. A rerun resumes after the last completed
    stage or epoch, or fails if the inputs have changed. Returns every image in the dataset with its split and the
    best model's prediction.
    """
    outputs = Outputs(spark, out_dir, "run_full_workflow")
    network = read_network(spark, data_dir, backbone)
    outputs.bind_to(
        lists=read_table(spark, data_dir, "url_lists"),
        pictures=read_table(spark, data_dir, "image_files").drop("content"),
        replies=read_table(spark, data_dir, "fetch_attempts").drop("body"),
        ledger=read_table(spark, data_dir, "download_ledger"),
        backbone=network_to_table(spark, network),
        split=spark.range(1).select(lit(train_ratio), lit(list(settings.classes))),
    )
    download_outputs = outputs.part("download")
    dataset_df = outputs.table("dataset").build_once(
        lambda: _download_and_consolidate(spark, data_dir, download_outputs)
    )
    existing_images_df = read_table(spark, data_dir, "image_files").select(
        "path", "content"
    )
    images_df = union_downloaded_images(existing_images_df, download_outputs).filter(
        in_folders(["raw_sources"])
    )

    def embed_and_split() -> DataFrame:
        embeddings_df = accepted(with_embeddings(images_df, network)).select(
            "path", "features"
        )
        labelled_df = dataset_df.filter(col("class_name").isin(*settings.classes))
        return split_by_class(
            materialize(labelled_df.join(embeddings_df, "path")), train_ratio
        )

    trainer = ImageClassifierTrainer(
        network, settings, outputs.part("training"), images_df
    )
    scored_df, run = trainer.train(
        outputs.table("samples", ["split", "class_name"]).build_once(embed_and_split)
    )
    best_epoch = lit(run.best().number).alias("best_epoch")
    return scored_df.select(
        "path", "class_name", "split", "p_hybrid", "predicted", best_epoch
    )
