"""Builders for small test DataFrames. All data is synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrisk import schemas
from shelfrisk.learning.embedding import ModelEncoder

REVIEW = StructType(list(schemas.REVIEW_SCHEMA)).add("source_category", "string")
PRODUCT = StructType(list(schemas.PRODUCT_SCHEMA)).add("source_category", "string")
LINES_SCHEMA = "line_id bigint, source_file string, landed_at timestamp, line string"

DAY_MS = 86_400_000

THEMES = {
    "leak": "leak drip puddle seal gasket wet water hose".split(),
    "noise": "noise loud rattle hum buzz squeak motor fan".split(),
    "size": "tight small sleeve waist short narrow fit shrank".split(),
}
FILLER_WORDS = "bought ordered item week really just again today".split()


def table(
    spark: SparkSession,
    schema_or_ddl: StructType | str,
    records: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def reviews(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build reviews with the full schema. `source_category` defaults to `Tools`."""
    return table(
        spark, REVIEW, ({"source_category": "Tools", **row} for row in records)
    )


def products(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build product listings with the full schema. `source_category` defaults to `Tools`."""
    return table(
        spark, PRODUCT, ({"source_category": "Tools", **row} for row in records)
    )


def to_json_line(record: Mapping | str) -> str:
    """Serialize a mapping to JSON. Strings are returned unchanged."""
    return record if isinstance(record, str) else json.dumps(record)


def delivery(
    spark: SparkSession, day: int, records: Sequence[Mapping | str]
) -> DataFrame:
    """Build the raw lines of a file that landed on the given day of October 2023."""
    source_file = f"2023-10-{day:02d}/Tools.jsonl"
    landed_at = datetime(2023, 10, day, tzinfo=UTC)
    return table(
        spark,
        LINES_SCHEMA,
        [
            (1000 * day + i, source_file, landed_at, to_json_line(row))
            for i, row in enumerate(records)
        ],
    )


def write_raw_file(path: Path, records: Iterable[Mapping | str]) -> str:
    """Write a JSON Lines file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{to_json_line(record)}\n" for record in records).encode()
    )
    return str(path)


def words(spark: SparkSession, *values: str) -> DataFrame:
    """Build a DataFrame with a single `word` column."""
    return table(spark, "word string", [(word,) for word in values])


def make_keywords(spark: SparkSession) -> DataFrame:
    """Build weighted keywords for three topics; `wet` belongs to two of them."""
    rows = [
        (0, "leak", 3),
        (0, "wet", 1),
        (1, "loud", 2),
        (1, "hum", 1),
        (2, "tight", 3),
        (2, "wet", 1),
    ]
    return table(spark, "topic_id bigint, word string, weight int", rows)


def labels(spark: SparkSession) -> DataFrame:
    """Build labels for the topics in `make_keywords`, leaving topic 2 unlabeled."""
    return table(
        spark,
        "topic_id bigint, label string",
        [(-1, schemas.GENERAL_RISK), (0, "Leak"), (1, "Noise")],
    )


def glossary(spark: SparkSession) -> DataFrame:
    """Build a small glossary for three languages; `no` appears in two of them."""
    translations = {
        "en": {"good": "good", "very": "very", "no": "no"},
        "es": {"bueno": "good", "muy": "very", "no": "not", "rpido": "fast"},
        "de": {"gut": "good", "sehr": "very"},
    }
    entries = [
        (word, lang, english)
        for lang, mapping in translations.items()
        for word, english in mapping.items()
    ]
    return table(spark, "word string, lang string, english string", entries)


def make_themed_texts(texts_per_theme: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (theme, text) pairs, where each text combines random theme words with filler words."""
    rng = np.random.default_rng(seed)
    return [
        (
            theme,
            " ".join(["the", *rng.choice(vocabulary, 5), *rng.choice(FILLER_WORDS, 2)]),
        )
        for _ in range(texts_per_theme)
        for theme, vocabulary in THEMES.items()
    ]


def make_theme_encoder() -> ModelEncoder:
    """Build a stub for a custom sentence encoder that encodes each text as its word count per theme."""
    themes = list(THEMES.values())

    def encode(texts: Sequence[str]) -> np.ndarray:
        return np.array(
            [
                [sum(word in theme for word in text.split()) for theme in themes]
                for text in texts
            ]
        )

    return ModelEncoder(lambda: encode)


def make_gaussian_clusters(
    sizes: Sequence[int], std_devs: Sequence[float], haze: int, dimensions: int = 8
) -> np.ndarray:
    """Generate Gaussian clusters centered on the first basis vectors, then `haze` random unit vectors as noise."""
    rng = np.random.default_rng(1)
    centers = np.eye(dimensions)
    clusters = [
        rng.normal(center, std, (size, dimensions))
        for center, size, std in zip(centers, sizes, std_devs)
    ]
    noise = rng.normal(size=(haze, dimensions))
    return np.vstack(
        [*clusters, noise / np.linalg.norm(noise, axis=1, keepdims=True)]
    ).astype(np.float32)


def points(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Build a DataFrame of `id` and `vector`, using the row index as the ID."""
    return table(
        spark, "id bigint, vector array<float>", enumerate(np.asarray(vectors).tolist())
    )
