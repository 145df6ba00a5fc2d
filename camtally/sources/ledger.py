"""Track which input files a stateful job has ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from camtally.sources.batch_log import BatchLog
from camtally.sources.folders import is_folder


class InputChangedError(ValueError):
    """Raised when an input no longer matches the data the persisted state was built from."""


class FileLedger:
    """Tracks the files of the Parquet `table`, grouped by the load that first discovered them.

    Each load is recorded before it is processed, so an interrupted run resumes with the same load.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self._spark, self._table = spark, table
        self._log = BatchLog(
            spark, f"{folder}/files", "path string, size bigint, modified bigint"
        )

    def loads(self) -> list[str]:
        """Record new files as a load and return all load labels. Fail if a tracked file changed."""
        files_df = self._listing()
        labels = self._log.labels()
        if labels:
            tracked_df = self._log.read(labels)
            self._refuse(tracked_df.exceptAll(files_df), "has changed or is gone")
            files_df = files_df.exceptAll(tracked_df)
        if not labels or not files_df.isEmpty():
            self._log.append(files_df, f"load-{len(labels)}")
        return self._log.labels()

    def require_unchanged(self) -> None:
        """Record the files on the first call, and fail on later calls if the listing differs."""
        if labels := self._log.labels():
            self._refuse(
                self._listing().exceptAll(self._log.read(labels)),
                "is new or has changed",
            )
        self.loads()

    def read(self, load_label: str) -> DataFrame:
        """Read the data files that belong to a load."""
        paths = [
            path for (path,) in self._log.read([load_label]).select("path").collect()
        ]
        options = (
            {"basePath": self._table} if is_folder(self._spark, self._table) else {}
        )
        return self._spark.read.options(**options).parquet(*paths)

    def _listing(self) -> DataFrame:
        files_df = self._spark.read.format("binaryFile").load(self._table)
        modified = unix_millis("modificationTime").alias("modified")
        return files_df.select("path", col("length").alias("size"), modified)

    def _refuse(self, files_df: DataFrame, reason: str) -> None:
        if file := files_df.first():
            raise InputChangedError(
                f"{file.path} {reason} since the last run; use a new output folder"
            )
