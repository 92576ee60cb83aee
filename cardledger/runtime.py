"""Making the package importable where Spark runs its Python workers.

Arrow folds and pandas state functions are pickled by reference to this
package, so executors must be able to import it.  When it is installed on
the executors nothing is needed; otherwise ``ensure_importable`` zips the
package once per application and adds it with ``SparkContext.addPyFile``,
which ships it to every executor (the same as ``--py-files``).  The zip is
read only by the driver process; executors receive their copy from Spark,
so no folder needs to be shared.
"""

from __future__ import annotations

import contextlib
import os
import sys
import tempfile
import threading
import zipfile
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def _zip_package(target: str) -> None:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, parent))


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the executors once per Spark application, unless
    ``spark.cardledger.shipPackage`` is ``false`` (package installed there)."""
    if spark.conf.get("spark.cardledger.shipPackage", "true").lower() == "false":
        return
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        target = os.path.join(tempfile.mkdtemp(prefix="cardledger-pyfiles-"), "cardledger.zip")
        _zip_package(target)
        sc.addPyFile(target)
        _SHIPPED.add(key)


@contextlib.contextmanager
def sent_by_value() -> Iterator[None]:
    """Functions and classes of this package that are handed to Spark inside
    travel with their code.  Stream processors need this: Spark also loads them
    in a process beside the driver, which does not get the shipped package."""
    package = sys.modules[__name__.partition(".")[0]]
    cloudpickle.register_pickle_by_value(package)
    try:
        yield
    finally:
        cloudpickle.unregister_pickle_by_value(package)
