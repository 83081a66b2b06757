"""DuckDB SQL reference queries for ``solvara.plans.profiling``."""

from solvara.plans.shared_sql import (
    ALL_ROWS,
    CELLS,
    LABELLED_ROWS,
    unpivot_sql,
    number,
    trim_sql,
)
from solvara.schema import NAMED_RATIOS

_IMPUTED_NAMED_VALUES = f"""(
    SELECT attr, label,
        coalesce(v, greatest(min(v) OVER ratio, least(max(v) OVER ratio, avg(v) OVER ratio))) AS v
    FROM {unpivot_sql(ALL_ROWS)} WHERE attr IN {NAMED_RATIOS} WINDOW ratio AS (PARTITION BY attr)
)"""

MISSING_BY_CAUSE = f"""
WITH cells AS (
    SELECT attr_no, coalesce({trim_sql("cell")}, '') AS text, {number("cell")} AS v
    FROM (SELECT unnest({CELLS}) AS cell, unnest(range(1, 65)) AS attr_no FROM yearly_ratios)
)
SELECT 'attr' || attr_no AS attr,
    count(*) FILTER (v <> 0) AS n_present,
    count(*) FILTER (text = '') AS n_blank,
    count(*) FILTER (text = '?') AS n_question,
    count(*) FILTER (v = 0) AS n_zero,
    count(*) FILTER (v IS NULL AND text NOT IN ('', '?')) AS n_unreadable,
    count(text) - n_present AS n_missing,
    n_missing / nullif(count(text), 0) AS missing_share
FROM range(1, 65) AS ratios(attr_no) LEFT JOIN cells USING (attr_no) GROUP BY attr_no
"""

MISSING_BY_YEAR_AND_CLASS = f"""
SELECT year_no, label, attr, count(*) AS n_rows, count(*) - count(v) AS n_missing,
    n_missing / n_rows AS missing_share
FROM {unpivot_sql(LABELLED_ROWS)} GROUP BY year_no, label, attr
"""

RATIO_SCREENING = f"""
SELECT attr, count(v) AS n_present, count(*) - count(v) AS n_missing, min(v) AS lowest, max(v) AS highest,
    CASE
        WHEN n_present = 0 THEN 'empty'
        WHEN lowest = highest THEN 'constant'
        WHEN 3 * n_missing > count(*) THEN 'sparse'
        ELSE 'keep'
    END AS verdict
FROM {unpivot_sql(ALL_ROWS)} GROUP BY attr
"""

CLASS_SHARES = """
SELECT class AS label, count(*) AS n_rows,
    floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS percent,
    row_number() OVER (ORDER BY count(*) DESC, class)::INT AS rank
FROM yearly_ratios WHERE class IS NOT NULL GROUP BY class
"""

SECTOR_RATES = """
SELECT year_no, sector_id, sector_name, count(*) AS n_statements, sum(class)::BIGINT AS n_bankrupt,
    avg(class) AS rate, sum(sum(class)) OVER same_year / sum(count(*)) OVER same_year AS year_rate
FROM (SELECT DISTINCT year_no, id, sector_id, class FROM yearly_ratios WHERE class IN (0, 1))
LEFT JOIN sectors USING (sector_id)
GROUP BY year_no, sector_id, sector_name WINDOW same_year AS (PARTITION BY year_no)
"""

RATIO_SUMMARIES = f"""
SELECT label, attr, count(v) AS n_values, avg(v) AS mean,
    if(count(v) > 1 AND min(v) = max(v), 0, stddev_samp(v)) AS deviation, min(v) AS lowest, max(v) AS highest
FROM {unpivot_sql(LABELLED_ROWS)} GROUP BY label, attr
"""

BANKRUPT_HISTOGRAMS = f"""
WITH bankrupt AS (FROM {_IMPUTED_NAMED_VALUES} WHERE label = 1),
layouts AS (
    SELECT attr, count(v) AS n, min(v) AS lowest, max(v) - min(v) AS span,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
        ceil(greatest(log2(n) + 1, span * pow(n, 1 / 3) / nullif(2 * iqr, 0)))::BIGINT AS n_bins
    FROM bankrupt GROUP BY attr HAVING span > 0
)
SELECT attr, bin, n_bins, lowest + bin * (span / n_bins) AS left_edge, span / n_bins AS width,
    count(*) AS n_values, count(*) / (n * width) AS density
FROM (
    SELECT *, least(floor((v - lowest) / span * n_bins)::BIGINT, n_bins - 1) AS bin
    FROM bankrupt JOIN layouts USING (attr)
)
GROUP BY attr, bin, n_bins, lowest, span, n
"""

CLASS_HISTOGRAMS = f"""
WITH cells AS (FROM {unpivot_sql(LABELLED_ROWS)} WHERE v IS NOT NULL),
layouts AS (
    SELECT attr, min(v) AS lowest, max(v) - min(v) AS span, ceil(log2(count(*)))::INT + 1 AS n_bins
    FROM cells GROUP BY attr HAVING span > 0
),
counts AS (
    SELECT attr, label, least(floor((v - lowest) / span * n_bins), n_bins - 1)::INT AS bin, count(*) AS n
    FROM cells JOIN layouts USING (attr) GROUP BY ALL
),
bars AS (SELECT *, unnest(range(n_bins))::INT AS bin FROM (SELECT *, unnest([0, 1]) AS label FROM layouts))
SELECT attr, label, bin, lowest + bin * (span / n_bins) AS left_edge, span / n_bins AS width,
    coalesce(n, 0) AS n_values, n_values / (width * sum(n) OVER (PARTITION BY attr, label)) AS density
FROM bars LEFT JOIN counts USING (attr, label, bin)
"""

DENSITY_CURVES = f"""
WITH cells AS (FROM {_IMPUTED_NAMED_VALUES} WHERE label IN (0, 1)),
curves AS (
    SELECT attr, label, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lowest, max(v) AS highest
    FROM cells GROUP BY attr, label HAVING lowest < highest
),
points AS (
    SELECT *, lowest - 3 * h + point * (highest - lowest + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves)
)
SELECT attr, label, point, h AS bandwidth, x,
    avg(exp(-0.5 * pow((x - v) / h, 2))) / (h * sqrt(2 * pi())) AS density,
    least(density, CASE attr WHEN 'attr1' THEN 0.2 WHEN 'attr3' THEN 0.25 WHEN 'attr10' THEN 0.15 END) AS shown
FROM points JOIN cells USING (attr, label) GROUP BY attr, label, point, h, x
"""
