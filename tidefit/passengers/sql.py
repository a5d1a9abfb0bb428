"""DuckDB SQL fragments for passenger transformations, shared by the jobs' ``*_sql`` modules.

These are kept separate from the Spark code so that the tests compare two independent implementations.
"""

RAW_TITLE = "regexp_extract(name, '([A-Za-z]+)[.]', 1)"

TITLE = f"""
CASE WHEN {RAW_TITLE} IN ('Mlle', 'Mme', 'Ms') THEN 'Miss'
     WHEN {RAW_TITLE} IN ('Capt', 'Don', 'Dr', 'Major', 'Sir') THEN 'Mr'
     WHEN {RAW_TITLE} IN ('Countess', 'Lady') THEN 'Mrs'
     WHEN {RAW_TITLE} IN ('Col', 'Jonkheer', 'Rev') THEN 'Other'
     ELSE {RAW_TITLE} END"""

AGE_BY_TITLE = """
CASE title WHEN 'Master' THEN 5 WHEN 'Miss' THEN 22 WHEN 'Mr' THEN 33 WHEN 'Mrs' THEN 36
           WHEN 'Other' THEN 46 END"""

ATTRIBUTES = "pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"

FEATURES = """
pclass::DOUBLE AS pclass, age::DOUBLE AS age, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch,
fare::DOUBLE AS fare, family_size::DOUBLE AS family_size, alone::DOUBLE AS alone,
sex_index::DOUBLE AS sex_index, embarked_index::DOUBLE AS embarked_index, title_index::DOUBLE AS title_index"""

ALL_PASSENGERS = f"""(
SELECT 'passengers' AS source, passenger_id, {ATTRIBUTES} FROM passengers
UNION ALL
SELECT 'new_passengers', passenger_id, {ATTRIBUTES} FROM new_passengers)"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM passenger_feed)"

CURRENT_RECORDS = """(
SELECT * FROM passenger_feed WHERE passenger_id IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC, record_id DESC) = 1)"""

CONFIRMED_OUTCOMES = """(
SELECT passenger_id, survived FROM outcomes WHERE survived IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY confirmed_at DESC, survived DESC) = 1)"""

USABLE_SCORES = """(
SELECT scorer, passenger_id, probability[2] AS score, survived AS label, scored_at,
       (probability[2] > 0.5)::INT AS prediction
FROM score_log WHERE survived IN (0, 1) AND probability[2] BETWEEN 0 AND 1)"""

LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"


def is_missing(column: str) -> str:
    return (
        f"({column} IS NULL OR isnan({column}))"
        if column in ("age", "fare")
        else f"({column} IS NULL)"
    )


def with_title(relation: str) -> str:
    return f"(SELECT *, {TITLE} AS title FROM {relation})"


def with_family(relation: str) -> str:
    return f"""(
    SELECT *, sibsp::BIGINT + parch AS family_size, CASE WHEN sibsp::BIGINT + parch = 0 THEN 1 ELSE 0 END AS alone
    FROM {relation})"""


def cleaned(relation: str) -> str:
    """Add the title and family columns, and impute age and port with fixed defaults."""
    fill_exprs = (
        f"coalesce(age, {AGE_BY_TITLE}) AS age, coalesce(embarked, 'S') AS embarked"
    )
    return with_family(f"(SELECT * REPLACE ({fill_exprs}) FROM {with_title(relation)})")


def dictionary(relation: str, column: str) -> str:
    return f"""(
    SELECT {column} AS value, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS idx, count(*) AS n
    FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column})"""


def with_category_indexes(relation: str, train_relation: str) -> str:
    """Add the three category index columns. Null or unseen values map to the dictionary size."""
    return f"""(
    WITH learning AS (SELECT * FROM {train_relation}), sexes AS {dictionary("learning", "sex")},
         ports AS {dictionary("learning", "embarked")}, titles AS {dictionary("learning", "title")}
    SELECT p.*, coalesce(sexes.idx, (SELECT count(*) FROM sexes)) AS sex_index,
           coalesce(ports.idx, (SELECT count(*) FROM ports)) AS embarked_index,
           coalesce(titles.idx, (SELECT count(*) FROM titles)) AS title_index
    FROM {relation} p LEFT JOIN sexes ON sexes.value = sex LEFT JOIN ports ON ports.value = embarked
         LEFT JOIN titles ON titles.value = title)"""


def complete_rows(relation: str) -> str:
    """Apply fixed preprocessing and select the rows that have all ten features."""
    return f"""(
    SELECT * FROM {with_category_indexes(cleaned(relation), cleaned(relation))}
    WHERE isfinite(age) AND isfinite(fare) AND pclass IS NOT NULL AND family_size IS NOT NULL
      AND sex IS NOT NULL AND title IS NOT NULL)"""


def examples(relation: str = "passengers") -> str:
    return f"(SELECT * FROM {complete_rows(relation)} WHERE survived IN (0, 1))"


def mode(relation: str, column: str, predicate: str = "true") -> str:
    return f"""(
    SELECT {column} FROM {relation} WHERE {column} IS NOT NULL AND {predicate}
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def with_age_fill(relation: str, train_relation: str) -> str:
    """Add ``title`` and ``age_fill``: the title's rounded mean training age, falling back to the overall mean."""
    return f"""(
    SELECT p.*, coalesce(fill, (SELECT round(avg(age)) FROM {train_relation} WHERE isfinite(age))) AS age_fill
    FROM {with_title(relation)} p LEFT JOIN (
        SELECT title, round(avg(age)) AS fill FROM {with_title(train_relation)} WHERE isfinite(age) GROUP BY title
    ) means ON means.title IS NOT DISTINCT FROM p.title)"""


def encoded(relation: str, train_relation: str) -> str:
    """Impute missing values and build all ten features, using statistics from ``train_relation``."""

    def impute(source: str) -> str:
        return with_family(f"""(
        SELECT * REPLACE (
            CASE WHEN isfinite(age) THEN age ELSE age_fill END AS age,
            CASE WHEN isfinite(fare) THEN fare ELSE {mode(train_relation, "fare", "isfinite(fare)")} END AS fare,
            coalesce(pclass, {mode(train_relation, "pclass")}) AS pclass,
            coalesce(sibsp, {mode(train_relation, "sibsp")}) AS sibsp,
            coalesce(parch, {mode(train_relation, "parch")}) AS parch,
            coalesce(embarked, {mode(train_relation, "embarked")}) AS embarked)
        FROM {with_age_fill(source, train_relation)})""")

    return with_category_indexes(impute(relation), impute(train_relation))


def boundaries(relation: str, column: str, bins: int) -> str:
    """Select the distinct exact quantiles of the column's finite values."""
    return f"""(
    SELECT DISTINCT unnest([ordered[(k * len(ordered) + {bins - 1}) // {bins}] FOR k IN range(1, {bins})]) AS boundary
    FROM (SELECT list({column} ORDER BY {column}) AS ordered FROM {relation} WHERE isfinite({column})))"""


def bucket(salt: str) -> str:
    return f"(('0x' || substr(md5('42:{salt}:' || passenger_id), 1, 8))::BIGINT % 10000)::INT"


def label_position(category: str) -> str:
    return f"coalesce(list_position({category}_labels, {category}) - 1, len({category}_labels))::INT"


def with_scores(relation: str, models: str = LATEST_MODEL) -> str:
    """Score every passenger with every model, adding ``margin``, ``probability`` and ``prediction``."""
    return f"""(
    WITH numbers AS (
        SELECT *, coalesce(pclass, fill_pclass) AS x1, CASE WHEN isfinite(age) THEN age ELSE fill_age END AS x2,
               coalesce(sibsp, fill_sibsp) AS x3, coalesce(parch, fill_parch) AS x4,
               CASE WHEN isfinite(fare) THEN fare ELSE fill_fare END AS x5
        FROM {cleaned(relation)}, {models}
    ), margins AS (
        SELECT *, intercept + weights[1] * x1 + weights[2] * x2 + weights[3] * x3 + weights[4] * x4
                  + weights[5] * x5 + weights[6] * (x3 + x4) + weights[7] * (x3 + x4 = 0)::INT
                  + weights[8] * {label_position("sex")} + weights[9] * {label_position("embarked")}
                  + weights[10] * {label_position("title")} AS margin
        FROM numbers
    )
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS prediction FROM margins)"""


def class_metrics(predictions: str, group_by: str) -> str:
    """Compute ``n``, accuracy, weighted precision and weighted F1 per group from ``label`` and ``prediction``."""
    return f"""(
    WITH classes AS (
        SELECT {group_by}, count(*) FILTER (label = k) AS actual, count(*) FILTER (prediction = k) AS predicted,
               count(*) FILTER (label = k AND prediction = k) AS correct
        FROM (SELECT *, unnest([0, 1]) AS k FROM {predictions}) GROUP BY {group_by}, k
    )
    SELECT {group_by}, sum(actual)::BIGINT AS n, sum(correct) / sum(actual) AS accuracy,
           sum(coalesce(actual * correct / nullif(predicted, 0), 0)) / sum(actual) AS weighted_precision,
           sum(coalesce(actual * 2 * correct / nullif(actual + predicted, 0), 0)) / sum(actual) AS weighted_f1
    FROM classes GROUP BY {group_by})"""


def areas(predictions: str, group_by: str) -> str:
    """Compute ROC AUC per group by the rank-sum formula, with counts of positives, negatives and correct predictions."""
    return f"""(
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM {predictions}
    )
    SELECT {group_by}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (label = prediction) AS n_correct,
           (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY {group_by})"""
