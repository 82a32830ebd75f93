"""SQL access to snapshot rows and console output of results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def query_snapshots(obs: DataFrame, sql: str, view: str = "snapshots") -> DataFrame:
    """Run ``sql`` over ``obs`` registered as the temporary view ``view``.

    Works for tables and streams alike; Catalyst plans the SQL exactly as it
    would the equivalent DataFrame calls.
    """
    obs.createOrReplaceTempView(view)
    return obs.sparkSession.sql(sql)


def show_report(df: DataFrame, rows: int = 20) -> None:
    """Print the first ``rows`` rows of a report without truncating values."""
    df.show(rows, truncate=False)


def show_run(raw: DataFrame, input_rows: int, reports: dict[str, DataFrame]) -> None:
    """Print what a batch run read and found: its number of input rows, their schema and each report."""
    print(f"Input rows: {input_rows}")
    raw.printSchema()
    for name, report in reports.items():
        print(name)
        show_report(report)


def console_stream(
    stream: DataFrame, name: str, mode: str = "append", every: str = "30 seconds", rows: int = 20
) -> StreamingQuery:
    """Print each trigger's rows of a streaming result, untruncated."""
    return (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("truncate", "false")
        .option("numRows", str(rows))
        .trigger(processingTime=every)
        .queryName(name)
        .start()
    )
