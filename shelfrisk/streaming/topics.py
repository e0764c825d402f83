"""Tag incoming reviews with a saved topic model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfrisk.learning.embedding import TextEncoder
from shelfrisk.learning.topic_model import load_topic_model
from shelfrisk.operators.reviews import with_final_text
from shelfrisk.operators.tagging import tag_risk
from shelfrisk.sources.json_lines import parse_reviews
from shelfrisk.streaming.upserts import start

_TAGGED_COLUMNS = """
    line_id bigint, parent_asin string, timestamp bigint, rating double, final_text string,
    predicted_topic bigint, risk_category string, is_high_risk int
"""


def live_tagged_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the rated reviews and their tags from all committed micro-batches."""
    return spark.read.schema(_TAGGED_COLUMNS).parquet(f"{base_dir}/tagged")


def start_topic_scoring(
    lines_df: DataFrame,
    model_path: str,
    base_dir: str,
    interval: str | None = None,
    encoder: TextEncoder | None = None,
) -> StreamingQuery:
    """Tag each raw line that has a rating and append it to `live_tagged_reviews`, keeping duplicates and late data.

    The model is loaded once and never refitted, so a review's topic depends only on its text and the stream is
    stateless. Spark's file sink commits each micro-batch atomically, so output is exactly-once across restarts.
    Pass `encoder` if the model was trained with a custom encoder.
    """
    model = load_topic_model(lines_df.sparkSession, model_path, encoder)
    tagged_df = tag_risk(
        with_final_text(parse_reviews(lines_df)), model.assigner(), model.labels()
    )
    output_df = tagged_df.select(*StructType.fromDDL(_TAGGED_COLUMNS).names)
    return start(
        output_df.writeStream.format("parquet").option("path", f"{base_dir}/tagged"),
        base_dir,
        interval,
    )
