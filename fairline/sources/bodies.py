"""Reader for responses that a collector saved as raw JSON files, one body per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, xxhash64
from pyspark.sql.types import StructType

from fairline.functions.times import to_utc_ntz
from fairline.sources.feeds import Feed
from fairline.sources.schemas import SCHEMAS


def read_body_files(spark: SparkSession, feed: Feed, directory: str) -> DataFrame:
    """Read the files in a directory as successful feed responses, ready for landing or loading.

    Request metadata comes from the partition directories: ``snapshot=<epoch microseconds>``,
    followed for odds by ``sport=<key>/market=<key>``. Filters on sport or market prune partitions.
    """
    bodies = spark.read.schema("body STRING, snapshot BIGINT").text(
        directory, wholetext=True
    )
    responses = bodies.withColumns(
        {
            "response_id": xxhash64("_metadata.file_path"),
            "snapshot_ts": to_utc_ntz(timestamp_micros("snapshot")),
            "status": lit(200),
        }
    )
    return responses.to(StructType.fromDDL(SCHEMAS[feed.response_table]))
