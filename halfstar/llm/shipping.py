"""Make this package importable in tasks, whether or not it is installed on the executors."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from halfstar.runtime.files import Folder
from halfstar.runtime.scratch import create_temp_folder

PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not PACKAGE_DIR.is_dir():
            return
        with ZipFile(buffer := BytesIO(), "w") as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_temp_folder(spark))
        name = f"halfstar-{uuid4().hex}.zip"
        folder.write_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(name))
        _shipped_contexts.add(spark.sparkContext)
