"""Ship this package to the executors so they can import it even if it is not installed there."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from tallyvault.sources.files import TemporaryFolder
from tallyvault.sources.scratch import shared_folder

PACKAGE = __package__.partition(".")[0]

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's sources and distribute them through the shared folder, once per application."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, files(PACKAGE), PACKAGE)
        # Jobs must not clean up this folder, because executors that start later also fetch the archive from it.
        target = (
            TemporaryFolder(spark, shared_folder(spark), PACKAGE)
            / f"{PACKAGE}-{app_id}.zip"
        )
        target.create_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified)
        _shipped_app_ids.add(app_id)


def _add_sources(
    archive: zipfile.ZipFile, folder: Traversable, archive_path: str
) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())
