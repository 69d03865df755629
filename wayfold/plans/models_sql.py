"""DuckDB reference queries for the models with a closed-form solution."""

from wayfold.plans.inputs_sql import LABELLED_REQUESTS

DISTANCE_DECAY = f"""
    WITH rings AS (
        SELECT poi_id, log10(pow(2, k)) AS x, log10(count(*) / (3.14::DOUBLE * 3 * pow(4, k))) AS y
        FROM ({LABELLED_REQUESTS}) JOIN range(-200, 200) AS exponents(k)
        ON distance >= pow(2, k) AND distance < pow(2, k + 1) GROUP BY poi_id, k)
    SELECT poi_id, count(*) AS ring_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
    FROM rings GROUP BY poi_id HAVING count(*) >= 3"""
