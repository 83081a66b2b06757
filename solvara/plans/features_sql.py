"""DuckDB SQL equivalents of the analyses in ``solvara.plans.features`` that can be expressed in SQL."""

from solvara.plans.shared_sql import STATEMENTS, unpivot_sql


def _scaled_features_sql(train_predicate: str) -> str:
    return f"""(
    WITH cells AS (SELECT *, {train_predicate} AS fits FROM {unpivot_sql(STATEMENTS)}),
    means AS (SELECT attr_no, avg(v) AS mean, min(v) < max(v) AS varies FROM cells WHERE fits GROUP BY attr_no),
    filled AS (SELECT *, coalesce(v, mean) AS f FROM cells LEFT JOIN means USING (attr_no)),
    spreads AS (SELECT attr_no, stddev_samp(f) AS deviation FROM filled WHERE fits GROUP BY attr_no)
    SELECT year_no, id, label, NOT fits AS held_out,
        list(if(varies, f / deviation, 0) ORDER BY attr_no) AS features
    FROM filled LEFT JOIN spreads USING (attr_no) GROUP BY year_no, id, label, fits
)"""


IMPUTED_CELLS = f"""(
    SELECT year_no, id, label, attr_no, attr,
        coalesce(min(v) OVER ratio < max(v) OVER ratio, false) AS varies,
        if(varies, coalesce(v, avg(v) OVER ratio), 0) AS f
    FROM {unpivot_sql(STATEMENTS)} WINDOW ratio AS (PARTITION BY attr_no)
)"""

MEAN_IMPUTED = f"""
SELECT year_no, id, label, (count(f) - count(v))::INT AS n_filled, list(f ORDER BY attr_no) AS ratios
FROM (SELECT *, coalesce(v, avg(v) OVER (PARTITION BY attr_no)) AS f FROM {unpivot_sql(STATEMENTS)})
GROUP BY year_no, id, label
"""

COMPLETE_VECTORS = f"""
SELECT year_no, id, label, ratios AS features FROM {STATEMENTS} WHERE list_count(ratios) = 64
"""

SCALED_BY_EARLIER_YEARS = (
    f"SELECT * FROM {_scaled_features_sql('year_no < max(year_no) OVER ()')}"
)

NEAREST_MINORITY_NEIGHBOURS = f"""
WITH scaled AS (FROM {_scaled_features_sql("true")}),
minority AS (FROM scaled WHERE label = (SELECT (avg(label) <= 0.5)::INT FROM scaled)),
pairs AS (
    SELECT a.year_no, a.id, b.year_no AS neighbour_year_no, b.id AS neighbour_id,
        list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b ON (a.year_no, a.id) <> (b.year_no, b.id)
)
SELECT year_no, id,
    row_number() OVER (PARTITION BY year_no, id ORDER BY distance, neighbour_year_no, neighbour_id)::INT AS rank,
    neighbour_year_no, neighbour_id, distance
FROM pairs QUALIFY rank <= 5
"""

COVARIANCES = f"""
WITH cells AS (FROM {IMPUTED_CELLS})
SELECT a.attr_no AS attr_a, b.attr_no AS attr_b, covar_samp(a.f, b.f) AS covariance,
    if(bool_and(a.varies AND b.varies), corr(a.f, b.f), NULL) AS correlation
FROM cells a JOIN cells b USING (year_no, id) WHERE a.attr_no <= b.attr_no GROUP BY a.attr_no, b.attr_no
"""
