"""Export images as individual files for training tools and viewers that cannot read tables."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from fieldmark import filesystem
from fieldmark.runtime import materialize


def write_image_tree(images_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``output_dir`` from the executors.

    Returns an ``outcome`` for each path: ``written``, ``existing`` if the file already exists, or ``refused`` if the
    path escapes the output directory. Existing files are skipped, so retries and reruns write only missing files.
    """
    uri = filesystem.qualified_uri(images_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            outcomes = [_write_file(arrow_fs, root, **row) for row in batch.to_pylist()]
            yield pa.record_batch(
                {"path": batch["path"], "outcome": pa.array(outcomes, pa.string())}
            )

    return materialize(
        images_df.select("path", "content").mapInArrow(
            write_partition, "path string, outcome string"
        )
    )


def _write_file(system: fs.FileSystem, root: str, path: str, content: bytes) -> str:
    target_path = posixpath.normpath(f"{root}/{path}")
    if not target_path.startswith(f"{root}/"):
        return "refused"
    if system.get_file_info(target_path).type != fs.FileType.NotFound:
        return "existing"
    parent_dir = posixpath.dirname(target_path)
    system.create_dir(parent_dir)
    # Write then rename, so a task that fails mid-write leaves a hidden temp file instead of a truncated image.
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path) as stream:
        stream.write(content)
    system.move(temp_path, target_path)
    return "written"
