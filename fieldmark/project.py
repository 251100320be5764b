"""Jobs for projects that read CSV files and image folders instead of stored tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substr

from fieldmark import filesystem
from fieldmark.functions.chance import DEFAULT_SEED
from fieldmark.functions.paths import DATA_ROOT, join_path
from fieldmark.kernels.networks import Network
from fieldmark.learning.fusion import FusionTrainer, load_fusion_model
from fieldmark.learning.geo_trees import BalancedForest, BoostedTrees
from fieldmark.learning.head import TrainingSettings
from fieldmark.learning.picture_models import ImageClassifierTrainer
from fieldmark.operators import downloads, samples
from fieldmark.operators.joins import lookup_join
from fieldmark.operators.locations import with_export_coordinates
from fieldmark.operators.sheets import (
    REQUIRED_SHEET_COLUMNS,
    PrepareOptions,
    get_latest_file_names,
)
from fieldmark.operators.splits import random_holdout
from fieldmark.plans import (
    datasets,
    downloading,
    geo_training,
    imaging,
    ingest,
    preparation,
)
from fieldmark.plans.stocktaking import reconcile
from fieldmark.sinks.outputs import Outputs, OutputTable
from fieldmark.sinks.picture_tree import write_image_tree
from fieldmark.sinks.split_store import SplitStore
from fieldmark.sources.deliveries import inspect_sheet_headers
from fieldmark.sources.folders import read_image_folder, read_text_files
from fieldmark.sources.models import (
    BEST_MODEL_NAME,
    network_from_table,
    read_onnx_network,
)
from fieldmark.sources.photo_host import REQUEST_TASKS, download_photos
from fieldmark.sources.tables import SCHEMAS, create_empty_table, write_table
from fieldmark.validation import InputError

log = logging.getLogger(__name__)

_PHOTO_COLUMNS = ("image_url", "tipo")
_GEO_COLUMNS = ("observed_on", "latitude", "longitude", "place_state_name", "tipo")
_SHEET_COLUMN_RENAMES = {"source_file": "sheet_file", "record_no": "line_no"}
_URL_LIST_COLUMN_RENAMES = {"source_file": "list_file", "record_no": "line_no"}
_MAX_FILES_IN_MESSAGE = 20


class Project:
    """A working ``folder`` where each step writes its outputs and reads those of upstream steps.

    ``pictures`` is an existing image directory tree and is treated as read-only. Parameters named ``exports``,
    ``sheets``, ``lists`` and ``ledger`` are glob patterns for CSV files. ``models`` is the path to an ONNX file, or
    to a model table from which ``model`` or ``backbone`` selects a row.
    """

    def __init__(self, spark: SparkSession, folder: str, pictures: str | None = None):
        self._spark = spark
        self._outputs = Outputs(spark, folder)
        self._tree = (
            read_image_folder(spark, pictures)
            if pictures
            else create_empty_table(spark, SCHEMAS["image_files"])
        )

    def load_exports(self, exports: str) -> DataFrame:
        """Read export files into one typed table."""
        return ingest.load_export_files(exports, self._outputs.part("exports"))

    def merge_exports(self, exports: str) -> DataFrame:
        """Upsert export files into the project's current observations table, keeping one row per id."""
        empty_df = create_empty_table(self._spark, SCHEMAS["observations"])
        files_df = read_text_files(self._spark, exports)
        return ingest.merge_exports(
            empty_df,
            files_df,
            self._outputs.part("merge_exports"),
            *empty_df.drop("id").columns,
        )

    def check_sheets(self, sheets: str) -> DataFrame:
        """Validate each label sheet's header and report any missing columns."""
        return inspect_sheet_headers(read_text_files(self._spark, sheets))

    def read_sheets(self, sheets: str) -> DataFrame:
        """Union label sheets, quarantining invalid files and records."""
        return ingest.load_sheets(
            read_text_files(self._spark, sheets), self._outputs.part("sheets")
        )

    def read_lists(self, lists: str) -> DataFrame:
        """Union lists of labelled photo URLs."""
        return ingest.load_url_lists(
            read_text_files(self._spark, lists), self._outputs.part("lists")
        )

    def store_tables(
        self,
        data_dir: str,
        exports: str | None = None,
        sheets: str | None = None,
        lists: str | None = None,
    ) -> DataFrame:
        """Write the given files, the images and the download ledger as input tables for the other jobs.

        ``data_dir`` must not exist yet. Tables without input data are left empty. Returns each table's row count.
        """
        if filesystem.exists(self._spark, data_dir):
            raise InputError(f"{data_dir} exists already")
        tables = {
            name: create_empty_table(self._spark, schema)
            for name, schema in SCHEMAS.items()
        }
        tables["image_files"] = self._files()
        if exports:
            tables["observations"] = self.load_exports(exports)
        if sheets:
            tables["label_sheets"] = self._sheet_rows(sheets)
        if lists:
            tables["url_lists"] = self.read_lists(lists).withColumnsRenamed(
                _URL_LIST_COLUMN_RENAMES
            )
        if (ledger_df := downloading.read_output_ledger(self._downloads)) is not None:
            tables["download_ledger"] = ledger_df
        row_counts = [
            (name, write_table(df, data_dir, name).count())
            for name, df in tables.items()
        ]
        return self._spark.createDataFrame(row_counts, "table string, n_rows bigint")

    def fix_locations(self, sheets: str, exports: str) -> DataFrame:
        """Update label sheets with coordinates from the exports."""
        outputs = self._outputs.part("fix_locations")
        return preparation.repair_locations(
            self._sheet_rows(sheets, ["url"]), self.load_exports(exports), outputs
        )

    def make_lists(self, sheets: str) -> DataFrame:
        """Extract lists of labelled photo URLs from label sheets."""
        outputs = self._outputs.part("make_lists")
        labelled_urls_df = ingest.load_labelled_urls(
            read_text_files(self._spark, sheets), outputs
        )
        return preparation.write_url_lists(
            labelled_urls_df.withColumnsRenamed(_SHEET_COLUMN_RENAMES), outputs
        )

    def prepare(
        self,
        sheets: str,
        exports: str | None = None,
        ledger: str | None = None,
        options: PrepareOptions = PrepareOptions(),
    ) -> DataFrame:
        """Clean label sheets, add features and look up file names in ``ledger`` or the project's own ledger.

        If ``exports`` is given, coordinates are first updated from those files.
        """
        sheets_df = self._sheet_rows(sheets)
        if exports:
            sheets_df = with_export_coordinates(sheets_df, self.load_exports(exports))
        return preparation.prepare(
            sheets_df, self._file_names(ledger), self._outputs.part("prepare"), options
        )

    def download(
        self,
        lists: str,
        attempts: str | None = None,
        source: str | None = None,
        hybrid_pattern: str | None = None,
        per_class_limit: int = 0,
        dry_run: bool = False,
        workers: int = REQUEST_TASKS,
        split_after_download: float = 0.0,
    ) -> DataFrame:
        """Download the photos in URL lists from the host, or replay a table of recorded fetch attempts.

        ``workers`` tasks send requests concurrently. Set ``split_after_download`` to a train ratio to also split
        the images.
        """
        url_lists_df = self.read_lists(lists).withColumnsRenamed(
            _URL_LIST_COLUMN_RENAMES
        )
        parsed_df = downloads.parse_url_lists(url_lists_df, hybrid_pattern, source)
        if per_class_limit:
            parsed_df = downloads.first_per_class(parsed_df, per_class_limit)
        if dry_run:
            return downloads.summarize_url_lists(parsed_df)
        result_df = downloading.download_lists(
            parsed_df, self._tree, self._replies(attempts, workers), self._downloads
        )
        if split_after_download:
            self.split(split_after_download)
        return result_df

    def download_sheets(
        self, sheets: str, attempts: str | None = None, train_ratio: float = 0.0
    ) -> DataFrame:
        """Download the photos in label sheets by class, and split them if a train ratio is given."""
        sheets_df = self._sheet_rows(sheets, _PHOTO_COLUMNS)
        return downloading.download_sheets(
            sheets_df, self._tree, self._replies(attempts), self._downloads, train_ratio
        )

    def list_samples(self) -> DataFrame:
        """List the labelled images with their class indices."""
        return datasets.list_samples(self._files())

    def verify(self) -> DataFrame:
        """Find files that cannot be decoded as images."""
        return imaging.verify(self._files(), self._outputs.part("verify"))

    def reconcile(self, sheets: str) -> DataFrame:
        """Reconcile the images against the label sheets."""
        return reconcile(
            self._sheet_rows(sheets, _PHOTO_COLUMNS),
            self._files(),
            self._outputs.part("reconcile"),
        )

    def split(
        self,
        train_ratio: float = datasets.TRAIN_RATIO,
        seed: int = DEFAULT_SEED,
        clear: bool = False,
    ) -> DataFrame:
        """Split the downloaded images and those in the raw folder into train and val."""
        outputs = self._outputs.part("split")
        return datasets.split_raw_folder(
            self._files(), outputs, train_ratio=train_ratio, seed=seed, clear=clear
        )

    def export_split(self) -> DataFrame:
        """Export the split as image files in train and val class folders for external training tools.

        Each split version is written to its own directory, so no image ends up in both train and val.
        """
        if not self._split_store.exists():
            raise InputError("there is no split to export yet")
        folder = self._outputs.path(f"export_split/{self._split_store.version()}")
        log.info("writing the pictures to %s", folder)
        return write_image_tree(self._split_tree(), folder)

    def embed(
        self, models: str, model: str = BEST_MODEL_NAME, split: str = samples.UNSPLIT
    ) -> DataFrame:
        """Compute embeddings for the stored split, falling back to the train and val folders, then to all images.

        Images in the stored split are listed under the paths that ``export_split`` assigns them.
        """
        images_df, root = self._files(), DATA_ROOT
        if self._split_store.exists():
            images_df = self._split_tree().select(
                join_path(DATA_ROOT, "path").alias("path"), "content"
            )
        elif not self._has_folder(*samples.TRAINING_SPLITS) and self._has_folder("raw"):
            root = f"{DATA_ROOT}/raw"
        return imaging.embed(
            images_df,
            self._network(models, model),
            self._outputs.part("embed"),
            root,
            split,
        )

    def predict(self, models: str, model: str = BEST_MODEL_NAME) -> DataFrame:
        """Classify every image."""
        return imaging.predict(
            self._files(), self._network(models, model), self._outputs.part("predict")
        )

    def predict_fused(self, model_dir: str, sheets: str) -> DataFrame:
        """Classify every image with a location and date in the sheets, using a fusion run's ``best_model``."""
        model = load_fusion_model(self._spark, model_dir)
        scored_df = model.score(
            self._files().select("path", "content"),
            self._sheet_rows(sheets, ["image_url"]),
        )
        return (
            self._outputs.part("predict_fused")
            .table("predictions")
            .replace(scored_df)
            .read()
        )

    def predict_urls(
        self,
        lists: str,
        models: str,
        model: str = BEST_MODEL_NAME,
        attempts: str | None = None,
    ) -> DataFrame:
        """Classify the photos in URL lists without adding them to the dataset."""
        urls_df = self.read_lists(lists).select("url").distinct()
        network = self._network(models, model)
        outputs = self._outputs.part("predict_urls")
        return imaging.predict_urls(
            urls_df, self._replies(attempts)(urls_df), network, outputs
        )

    def train(
        self,
        models: str,
        backbone: str = BEST_MODEL_NAME,
        run: str = "default",
        fusion_sheets: str | None = None,
        folds: int = 0,
        settings: TrainingSettings = TrainingSettings(),
    ) -> DataFrame:
        """Train the image classifier, or cross-validate it if ``folds`` is greater than 1.

        Passing the name of an interrupted run resumes it, provided the images, split and sheets are unchanged.
        """
        trainer_args = (
            self._network(models, backbone),
            settings,
            self._outputs.part(f"train/{run}"),
            self._sided_pictures(),
        )
        if fusion_sheets:
            trainer = FusionTrainer(
                *trainer_args,
                self._sheet_rows(fusion_sheets, ["image_url"]),
                fusion_sheets,
            )
        else:
            trainer = ImageClassifierTrainer(*trainer_args)
        embeddings_df = trainer.stored_samples()
        is_val = col("split") == "val"
        if folds > 1:
            return trainer.cross_validate(embeddings_df.filter(~is_val), folds)
        if embeddings_df.filter(is_val).isEmpty():
            embeddings_df = random_holdout(embeddings_df, ["path"])
        scored_df, _ = trainer.train(embeddings_df)
        return scored_df.filter(is_val).select(
            "path", "class_name", "p_hybrid", "predicted"
        )

    def train_geo(
        self,
        sheets: str,
        forest: bool = False,
        test_share: float = 0.2,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Train and evaluate a boosted tree or random forest classifier on location and date features."""
        learner = BalancedForest(seed=seed) if forest else BoostedTrees(seed=seed)
        sheets_df = self._sheet_rows(sheets, _GEO_COLUMNS)
        return geo_training.train_and_evaluate(
            sheets_df, learner, self._outputs.part("train_geo"), test_share
        )

    @property
    def _split_store(self) -> SplitStore:
        return SplitStore(self._outputs.part("split"))

    @property
    def _downloads(self) -> Outputs:
        return self._outputs.part("download")

    def _files(self) -> DataFrame:
        return downloading.union_downloaded_images(
            self._tree, self._downloads, consolidated=True
        )

    def _network(self, models: str, model: str) -> Network:
        if models.endswith(".onnx"):
            return read_onnx_network(self._spark, models)
        output_table = OutputTable(self._spark, models)
        models_df = (
            output_table.read()
            if output_table.exists()
            else self._spark.read.parquet(models)
        )
        return network_from_table(models_df, model)

    def _replies(
        self, attempts: str | None, workers: int = REQUEST_TASKS
    ) -> downloading.ResponseFetcher:
        if attempts:
            return lambda urls_df: self._spark.read.schema(
                SCHEMAS["fetch_attempts"]
            ).parquet(attempts)
        attempts_table = self._downloads.table("fetch_attempts")
        return lambda urls_df: attempts_table.append(
            download_photos(urls_df, workers)
        ).read_last_write()

    def _sheet_rows(
        self, pattern: str, required_columns: Sequence[str] = REQUIRED_SHEET_COLUMNS
    ) -> DataFrame:
        files_df = read_text_files(self._spark, pattern)
        invalid_sheets = (
            inspect_sheet_headers(files_df, required_columns)
            .filter(~col("accepted"))
            .take(_MAX_FILES_IN_MESSAGE)
        )
        if invalid_sheets:
            raise InputError(
                "; ".join(
                    f"{f.path}: missing required columns: {f.missing_columns}"
                    for f in invalid_sheets
                )
            )
        sheets_df = ingest.load_sheets(
            files_df, self._outputs.part("sheets"), required_columns
        )
        return sheets_df.withColumnsRenamed(_SHEET_COLUMN_RENAMES)

    def _file_names(self, pattern: str | None) -> DataFrame:
        if pattern and filesystem.glob_exists(self._spark, pattern):
            return ingest.load_ledgers(
                read_text_files(self._spark, pattern), self._outputs.part("ledgers")
            )
        if (
            not pattern
            and (ledger_df := downloading.read_output_ledger(self._downloads))
            is not None
        ):
            return get_latest_file_names(ledger_df)
        ledger_path = pattern or self._downloads.folder
        return preparation.create_empty_file_lookup(
            self._spark, f"there is no download ledger at {ledger_path}"
        )

    def _has_folder(self, *names: str) -> bool:
        return not self._files().filter(samples.in_folders(names)).isEmpty()

    def _split_tree(self) -> DataFrame:
        """Return the images in the project's split, with each path rooted at its split name."""
        relative_path = substr("path", lit(len(f"{DATA_ROOT}/raw/") + 1))
        return self._sided_pictures().withColumn(
            "path", concat_ws("/", "split", relative_path)
        )

    def _sided_pictures(self) -> DataFrame:
        """Return the stored split's images, falling back to the train and val folders, then to all images as train."""
        if self._split_store.exists():
            return lookup_join(
                self._files(), self._split_store.read(), ["path"], "inner"
            )
        if self._has_folder("train"):
            return samples.get_image_samples(self._tree, samples.TRAINING_SPLITS)
        return samples.get_image_samples(self._tree, ()).withColumn(
            "split", lit("train")
        )
