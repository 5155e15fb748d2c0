"""Error log stored as ``.txt`` files, with one JSON line per rejected input."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from eventmill.folders import Folder
from eventmill.functions.encoding import to_json_object
from eventmill.sinks.versions import append_batch


class ErrorLog:
    """Log of rejected input: a nullable ``row``, its ``error``, a UTC ``timestamp`` and context.

    All jobs quarantine records in this format, so any log can be summarized and replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def append(self, errors_df: DataFrame, label: str | None = None) -> None:
        """Log each ``reason`` and optional ``row`` as JSON, with any other columns as context."""
        context_cols = [
            name for name in errors_df.columns if name not in ("reason", "row")
        ]
        row = F.col("row") if "row" in errors_df.columns else F.lit(None).cast("string")
        now = F.current_timestamp().alias("timestamp")
        entry = F.struct(F.col("reason").alias("error"), now, *context_cols)
        self.append_lines(
            errors_df.select(to_json_object(entry, row=row).alias("line_text")), label
        )

    def append_lines(self, lines_df: DataFrame, label: str | None = None) -> None:
        """Append preformatted ``line_text`` rows. No-op if ``label`` is already committed."""
        # Tabs and line breaks are equivalent in JSON, so use tabs to keep each entry on one line.
        single_line = F.regexp_replace("line_text", r"[\r\n]", "\t")
        append_batch(self.folder, label, lines_df.select(single_line).write.text)

    def lines(self) -> DataFrame:
        """Return the ``log_file`` and ``line_text`` of every log line."""
        text_df = self._reader().text(self.folder.path)
        return text_df.selectExpr(
            "_metadata.file_path AS log_file", "value AS line_text"
        )

    def entries(self, context_ddl: str) -> DataFrame:
        """Read ``row``, ``error``, ``timestamp`` and the context columns in ``context_ddl``."""
        schema = f"row string, error string, timestamp string, {context_ddl}"
        self.folder.make()
        return self._reader().schema(schema).json(self.folder.path)

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.option("recursiveFileLookup", True)
