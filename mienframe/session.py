"""Helpers for creating a Spark session and distributing this package's code to executors."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import DataType

from mienframe import storage

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Training runs many short jobs; these two settings reduce the fixed per-job overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_shipped_applications = weakref.WeakSet()
_java_functions = weakref.WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. All jobs also run on other sessions."""
    builder = SparkSession.builder.appName("mienframe").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default, a batch of wide rows grows with the task's input up to 64 MB, and each worker
    holds several batches in memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed through --py-files.
    if sc in _shipped_applications or not package_dir.is_dir():
        return
    source_files = sorted([*package_dir.rglob("*.py"), *package_dir.rglob("*.java")])
    members = {
        path.relative_to(package_dir.parent).as_posix(): path.read_bytes()
        for path in source_files
    }
    sc.addPyFile(_write_shared_archive(spark, members, "zip"))
    _shipped_applications.add(sc)


def _write_shared_archive(
    spark: SparkSession, members: Mapping[str, bytes], suffix: str
) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    path = f"{storage.create_scratch_folder(spark, 'code')}/mienframe-{uuid.uuid4().hex}.{suffix}"
    storage.write_bytes(spark, path, buffer.getvalue())
    return storage.to_uri(spark, path)


def compile_java_udf(
    spark: SparkSession, source: str, return_type: DataType
) -> Callable[[Column], Column]:
    """Compile a single Java class that implements ``UDF1`` into a column function.

    The source is compiled once per application by Janino, which is bundled with Spark, so no JDK
    or build step is required.
    """
    sc, jvm = spark.sparkContext, spark._jvm
    udf_cache = _java_functions.setdefault(sc, {})
    if source not in udf_cache:
        compiler = jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source)
        ((class_name, bytecode),) = compiler.getBytecodes().items()
        class_file = class_name.replace(".", "/") + ".class"
        sc._jsc.addJar(_write_shared_archive(spark, {class_file: bytecode}, "jar"))
        udf_cache[source] = _as_udf(
            spark, compiler.getClassLoader().loadClass, class_name, return_type
        )
    return lambda column: Column(
        udf_cache[source].apply(jvm.PythonUtils.toSeq([column._jc]))
    )


def _as_udf(
    spark: SparkSession, load_class: Callable, class_name: str, return_type: DataType
):
    """Call ``functions.udf(UDF1, DataType)`` by reflection, as Py4J may pick the wrong overload."""

    def to_java_array(item_class, *items):
        java_array = spark.sparkContext._gateway.new_array(item_class, len(items))
        java_array[:] = items
        return java_array

    functions_class, *param_types = (
        load_class(f"org.apache.spark.sql.{relative_name}")
        for relative_name in ("functions", "api.java.UDF1", "types.DataType")
    )
    method = functions_class.getMethod(
        "udf", to_java_array(spark._jvm.java.lang.Class, *param_types)
    )
    arguments = load_class(
        class_name
    ).newInstance(), spark._jsparkSession.parseDataType(return_type.json())
    return method.invoke(None, to_java_array(spark._jvm.java.lang.Object, *arguments))
