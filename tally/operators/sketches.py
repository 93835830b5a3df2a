"""Estimates from sketches: small summaries that can be stored, merged and intersected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.rules import COUNTRY_CODES, valid_country
from tally.operators.summaries import log_measurements
from tally.sources import parts

RUN_GROUP = ("source", "metric", "setting")


def shared_members(raw: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated number of members that bought in both of two countries.

    One pass builds a sketch of the members of each country; pairs are compared by their
    sketches alone.  Only known country codes take part, which bounds the number of pairs.
    Counts are exact up to ``2 ** precision`` members per country; beyond that the error is
    about ``2 ** (-precision / 2)`` of the members of both countries together.
    """
    known = raw.where(valid_country() & F.col("member_id").isNotNull())
    sketches = known.groupBy("country").agg(F.theta_sketch_agg("member_id", precision).alias("sketch"))
    later = F.filter(F.array(*[F.lit(code) for code in COUNTRY_CODES]), lambda code: code > F.col("country"))
    first = sketches.select("country", "sketch", F.explode(later).alias("other_country"))
    other = sketches.select(F.col("country").alias("other_country"), F.col("sketch").alias("other_sketch"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "other_sketch"))
    return (
        first.join(other, "other_country")
        .select("country", "other_country", shared.alias("members_estimate"))
        .where("members_estimate > 0")
    )


def add_new_logs(spark: SparkSession, folder: str, files: DataFrame) -> None:
    """Sketch the results of the log files that ``folder`` does not cover yet, and store them.

    The names of the new files are stored with their sketches, as one part, so that after a
    failure each file is counted once or not yet.
    """
    newest = parts.newest_part(spark, folder)
    fresh = files.join(parts.read_parts(spark, folder, "files"), "path", "left_anti") if newest else files

    def write(path: str) -> None:
        fresh.select("path").write.parquet(f"{path}/files")
        # A file that arrives meanwhile waits for the next call.
        listed = files.join(spark.read.parquet(f"{path}/files"), "path", "left_semi")
        results = log_measurements(listed).where("value is not null")
        sketches = results.groupBy(*RUN_GROUP).agg(F.kll_sketch_agg_double("value").alias("sketch"))
        sketches.write.parquet(f"{path}/sketches")

    parts.add_part(spark, folder, newest[0] + 1 if newest else 0, write)


def run_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """``runs``, median, 90th and 99th percentile of all results sketched in ``folder``.

    ``runs`` is exact.  Percentiles are those of results in the group, about one percent of
    the ranks away from the exact one in large groups.
    """
    merged = parts.read_parts(spark, folder, "sketches").groupBy(*RUN_GROUP).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        *RUN_GROUP,
        F.kll_sketch_get_n_double("sketch").alias("runs"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
          for name, share in (("median", 0.5), ("percentile_90", 0.9), ("percentile_99", 0.99))],
    )
