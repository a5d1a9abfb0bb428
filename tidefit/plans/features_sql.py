"""DuckDB reference queries for the ``features`` jobs."""

from tidefit.passengers import sql

CATEGORY_DICTIONARIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, value, idx::INT AS idx, n
        FROM {sql.dictionary(sql.cleaned("passengers"), column)}"""
    for column in ["sex", "embarked", "title"]
)

TICKET_INDEXES = f"""
WITH tickets AS {sql.dictionary("passengers", "ticket")}
SELECT source, passenger_id, coalesce(idx, (SELECT count(*) FROM tickets)) AS ticket_index,
       idx IS NOT NULL AS known
FROM {sql.ALL_PASSENGERS} LEFT JOIN tickets ON value = ticket
"""

MODEL_CATEGORY_INDEXES = f"""
SELECT passenger_id, {sql.label_position("sex")} AS sex_index,
       {sql.label_position("embarked")} AS embarked_index, {sql.label_position("title")} AS title_index,
       CASE WHEN list_contains(sex_labels, sex) THEN sex END AS sex,
       CASE WHEN list_contains(embarked_labels, embarked) THEN embarked END AS embarked,
       CASE WHEN list_contains(title_labels, title) THEN title END AS title
FROM {sql.cleaned("new_passengers")}, {sql.LATEST_MODEL}
"""

FITTED_FEATURES = f"SELECT source, passenger_id, {sql.FEATURES} FROM {sql.encoded(sql.ALL_PASSENGERS, 'passengers')}"

HOLDOUT_FEATURES = f"""
WITH sides AS (
    SELECT *, CASE WHEN {sql.bucket("outer")} < 8000 THEN 'train' ELSE 'test' END AS side FROM passengers
), train AS (SELECT * FROM sides WHERE side = 'train')
SELECT passenger_id, side, survived, {sql.FEATURES} FROM {sql.encoded("sides", "train")}
"""

FEATURE_STATISTICS = (
    f"WITH examples AS (SELECT survived, {sql.FEATURES} FROM {sql.examples()})"
    + " UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, count(*) AS n, count(*) FILTER ({feature} <> 0) AS n_nonzero, min({feature}) AS min_value,
               max({feature}) AS max_value, avg({feature}) AS mean, stddev_samp({feature}) AS stddev,
               CASE WHEN count(DISTINCT {feature}) > 1 AND count(DISTINCT survived) > 1
                    THEN corr({feature}, survived) END AS label_correlation
        FROM examples"""
        for feature in "pclass age sibsp parch fare family_size alone sex_index embarked_index title_index".split()
    )
)

TRAVEL_GROUPS = """
WITH people AS (
    SELECT *, CASE WHEN name LIKE '%,%' THEN nullif(trim(split_part(name, ',', 1), ' '), '') END AS surname
    FROM passengers
)
SELECT passenger_id, surname,
       CASE WHEN ticket <> '' THEN count(*) OVER (PARTITION BY ticket) END AS n_on_ticket,
       CASE WHEN ticket <> '' AND surname IS NOT NULL
            THEN count(*) OVER (PARTITION BY ticket, surname) END AS n_same_surname,
       sibsp::BIGINT + parch AS family_size
FROM people
"""

FARE_BINS = f"""
SELECT passenger_id, CASE WHEN isfinite(fare) THEN count(*) FILTER (boundary <= fare) END::INT AS bin,
       max(boundary) FILTER (boundary <= fare) AS bin_from, min(boundary) FILTER (boundary > fare) AS bin_to
FROM passengers LEFT JOIN {sql.boundaries("passengers", "fare", 10)} ON isfinite(fare)
GROUP BY passenger_id, fare
"""
