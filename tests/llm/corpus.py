"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

# Column names that the operators use or add, which may collide with a caller's input columns.
CONFLICTING_COLUMNS = """
    score lang_pred line line_no place digest document key found word words tokens reading start width count node
    component group shard draw label item size secrets fingerprint contaminated lines_removed pair fork payload address
    grain bounds
""".split()


def vocabulary(
    size: int, syllables: str = "ba do ki lu me no pa ri su to ve za", seed: int = 0
) -> list[str]:
    """Generate a sorted list of `size` distinct synthetic words."""
    rng, words = random.Random(seed), set()
    while len(words) < size:
        words.add("".join(rng.choices(syllables.split(), k=rng.randint(2, 5))))
    return sorted(words)


def random_text(rng: random.Random, words: Sequence[str], length: int) -> str:
    """Return `length` randomly sampled words joined by spaces."""
    return " ".join(rng.choices(words, k=length))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", records).repartition(3)
    )
