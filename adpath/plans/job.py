"""The project's batch job: CSV inputs in, two CSV reports out.

    python -m adpath.plans.job CLICKSTREAM_PATH PURCHASES_PATH [OUTPUT_DIR]

Reads the clickstream and the purchases with their fixed schemas, attributes
purchases to sessions once, and writes the ten campaigns with the most
confirmed revenue to ``OUTPUT_DIR/topTenCampaigns`` and the top channel of
every campaign to ``OUTPUT_DIR/topChannels``, each as one CSV file with a
header, replacing what the folders held.

Both reports are derived from one campaign-by-channel summary (sessions and
confirmed revenue), which is materialized once (in the checkpoint folder when
one is configured). The expensive part, sessions and the ledger match,
therefore runs once, and the two writes read a table with one row per
campaign and channel. Each write replaces its folder as a whole, so running the job again
after a stop leaves exactly the reports of the inputs.
"""

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from adpath.operators import reports as report_ops
from adpath.plans import pipeline
from adpath.plans.storage import materialize
from adpath.sources.csv import read_clickstream_csv, read_purchases_csv, write_csv

TOP_CAMPAIGNS_FOLDER = "topTenCampaigns"
TOP_CHANNELS_FOLDER = "topChannels"


def report_tables(clickstream: DataFrame, purchases: DataFrame, top_n: int = report_ops.DEFAULT_TOP_N):
    """The two reports, computed from one materialized summary of the attribution."""
    summary = materialize(pipeline.report_summary(clickstream, purchases))
    return report_ops.top_campaigns_from_summary(summary, top_n), report_ops.top_channels(summary)


def run_report_job(
    spark: SparkSession,
    clickstream_path,
    purchases_path,
    output_dir: str = ".",
    *,
    top_n: int = report_ops.DEFAULT_TOP_N,
) -> None:
    """Read both CSV inputs, build the attribution once and write both report folders."""
    clickstream = read_clickstream_csv(spark, clickstream_path)
    purchases = read_purchases_csv(spark, purchases_path)
    top, channels = report_tables(clickstream, purchases, top_n)
    write_csv(top, os.path.join(output_dir, TOP_CAMPAIGNS_FOLDER))
    write_csv(channels, os.path.join(output_dir, TOP_CHANNELS_FOLDER))


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3):
        print(__doc__.strip().splitlines()[2].strip(), file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("adpath-report-job").getOrCreate()
    run_report_job(spark, argv[0], argv[1], argv[2] if len(argv) == 3 else ".")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
