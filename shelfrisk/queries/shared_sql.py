"""DuckDB SQL fragments shared across queries."""

# The reviews and products tables with NaN ratings replaced by null.
REVIEWS = "(SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating) FROM reviews)"
PRODUCTS = """(
    SELECT * REPLACE (CASE WHEN NOT isnan(average_rating) THEN average_rating END AS average_rating) FROM products
)"""

NUMERIC_PRICE = r"""
    CAST(nullif(regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '^ *([0-9]+(\.[0-9]+)?) *$', 1), '') AS DOUBLE)
"""

VALID_STORE_PREDICATE = "trim(store, ' ') <> '' AND lower(store) <> 'null'"

WHITE_SPACE = r"\s\v\x{85}\p{Z}"


def topic_text(text_expr: str) -> str:
    """Build an expression that strips HTML tags and URLs from `text_expr` and keeps lowercase alphanumeric tokens."""
    without_html = (
        f"regexp_replace(lower(coalesce({text_expr}, '')), '<.*?>', ' ', 'g')"
    )
    without_urls = rf"regexp_replace({without_html}, '(https?://|www\.)[^{WHITE_SPACE}]+', ' ', 'g')"
    return f"trim(regexp_replace({without_urls}, '[^a-z0-9]+', ' ', 'g'))"


FINAL_TEXT = topic_text("concat_ws(' ', title, text)")


def documents(lines_table: str) -> str:
    """Build a subquery that parses non-blank lines into `doc`, which is null unless the line is a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') THEN line END::JSON AS doc
        FROM {lines_table} WHERE regexp_matches(line, '[^{WHITE_SPACE}]')
    )"""


_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "JSON[]": "'ARRAY'",
    "JSON": "'OBJECT'",
}
_REVIEW_FIELDS = {
    "parent_asin": "VARCHAR",
    "asin": "VARCHAR",
    "user_id": "VARCHAR",
    "timestamp": "BIGINT",
    "rating": "DOUBLE",
    "title": "VARCHAR",
    "text": "VARCHAR",
    "helpful_vote": "BIGINT",
    "verified_purchase": "BOOLEAN",
    "images": "JSON[]",
    "style": "JSON",
}


def _typed_json_field(name: str, sql_type: str) -> str:
    json_operator = "->" if sql_type.startswith("JSON") else "->>"
    cast_expr = f"TRY_CAST(doc {json_operator} '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{name}') IN ({_JSON_TYPES[sql_type]}) THEN {cast_expr} END AS \"{name}\""


_TYPE_MISMATCH_PREDICATE = " OR ".join(
    f"json_type(doc, '{name}') NOT IN ('NULL', {_JSON_TYPES[sql_type]})"
    for name, sql_type in _REVIEW_FIELDS.items()
)

PARSED_REVIEWS = f"""(
    SELECT line_id, source_file, landed_at,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN {_TYPE_MISMATCH_PREDICATE} THEN 'mistyped' ELSE 'ok' END AS status,
           {", ".join(_typed_json_field(name, sql_type) for name, sql_type in _REVIEW_FIELDS.items())}
    FROM {documents("review_lines")}
)"""


def _fill_dimension_defaults(flat_products_sql: str) -> str:
    return f"""(
        SELECT * REPLACE (
            CASE WHEN trim(brand, ' ') <> '' THEN brand ELSE 'Unbranded' END AS brand,
            CASE WHEN trim(manufacturer, ' ') <> '' THEN manufacturer ELSE ' ' END AS manufacturer,
            CASE WHEN trim(store, ' ') <> '' THEN store ELSE ' ' END AS store,
            CASE WHEN trim(price, ' ') <> '' THEN price ELSE ' ' END AS price
        ) FROM ({flat_products_sql})
    )"""


CATALOG_DIMENSION = _fill_dimension_defaults(f"""
    SELECT parent_asin, main_category, categories[1] AS category, details['Brand'] AS brand,
           details['Manufacturer'] AS manufacturer, store, details['Date First Available'] AS date_first_available,
           price, average_rating, rating_number
    FROM {PRODUCTS}
""")

DELIVERED_DIMENSION = _fill_dimension_defaults(f"""
    SELECT {_typed_json_field("parent_asin", "VARCHAR")}, {_typed_json_field("main_category", "VARCHAR")},
           doc ->> '$.categories[0]' AS category, doc ->> '$.details.Brand' AS brand,
           doc ->> '$.details.Manufacturer' AS manufacturer, {_typed_json_field("store", "VARCHAR")},
           doc ->> '$.details."Date First Available"' AS date_first_available,
           CASE WHEN json_type(doc, 'price') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN doc ->> 'price' END AS price,
           {_typed_json_field("average_rating", "DOUBLE")}, {_typed_json_field("rating_number", "BIGINT")}, landed_at, line_id
    FROM {documents("product_lines")}
""")


def review_kpis(reviews: str) -> str:
    """Build a query for per-product review KPIs. A small epsilon ensures half-up rounding."""
    return f"""
        SELECT parent_asin, count(*) AS total_reviews, round(avg(rating) + 1e-11, 2) AS avg_rating,
               round(stddev_samp(rating) + 1e-11, 2) AS rating_volatility,
               count(*) FILTER (verified_purchase) AS verified_reviews,
               count(*) FILTER (NOT verified_purchase) AS unverified_reviews,
               count(*) FILTER (helpful_vote > 0) AS reviews_with_helpful_votes
        FROM {reviews} GROUP BY ALL
    """


def tagged(reviews: str) -> str:
    """Build a subquery that tags rated reviews with a keyword-based topic, risk label and high-risk flag."""
    return f"""(
        WITH rated AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {reviews} WHERE rating IS NOT NULL),
        words AS (SELECT id, unnest(string_split({FINAL_TEXT}, ' ')) AS word FROM rated WHERE rating <= 3),
        scores AS (SELECT id, topic_id, sum(weight) AS score FROM words JOIN topic_keywords USING (word) GROUP BY ALL),
        best AS (SELECT id, first(topic_id ORDER BY score DESC, topic_id) AS topic FROM scores GROUP BY id)
        SELECT rated.* EXCLUDE (id),
               CASE WHEN rating > 3 THEN -2 ELSE coalesce(topic, -1) END AS predicted_topic,
               CASE WHEN rating > 3 THEN 'Safe/No Risk' ELSE coalesce(label, 'General Risk') END AS risk_category,
               CAST(rating <= 3 AS INTEGER) AS is_high_risk
        FROM rated LEFT JOIN best USING (id) LEFT JOIN topic_labels ON topic_id = coalesce(topic, -1)
    )"""


def risk_kpis(reviews: str) -> str:
    """Build a query for the five risk KPIs of every product in the `reviews` relation."""
    return f"""
        WITH tagged AS MATERIALIZED {tagged(reviews)},
        counted AS (
            SELECT parent_asin, count(*) AS n, sum(is_high_risk)::BIGINT AS defects, corr(rating, timestamp) AS trend
            FROM tagged GROUP BY ALL
        ),
        per_label AS (
            SELECT parent_asin, risk_category, count(*) AS n FROM tagged
            WHERE risk_category <> 'General Risk' GROUP BY ALL
        ),
        commonest AS (
            SELECT parent_asin, first(risk_category ORDER BY n DESC, risk_category) AS label FROM per_label GROUP BY ALL
        )
        SELECT parent_asin, coalesce(n, 0) AS analyzed_review_count,
               coalesce((defects + 1) / (n + 3), 0) AS risk_probability,
               coalesce(label, 'Low Risk / No Defects') AS dominant_risk_driver, coalesce(defects, 0) AS defect_count,
               CASE WHEN isfinite(trend) THEN trend ELSE 0 END AS sentiment_velocity
        FROM (SELECT DISTINCT parent_asin FROM {reviews})
        LEFT JOIN counted USING (parent_asin) LEFT JOIN commonest USING (parent_asin)
    """
