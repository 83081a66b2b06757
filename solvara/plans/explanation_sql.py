"""DuckDB SQL equivalents of the analyses in ``solvara.plans.explanation`` that can be expressed in SQL."""

from solvara.plans.evaluation_sql import AUC, with_midranks
from solvara.plans.features_sql import IMPUTED_CELLS
from solvara.plans.shared_sql import STATEMENTS, unpivot_sql

ANOVA_RANKING = f"""
WITH classes AS (
    SELECT attr_no, attr, count(*) AS n, avg(f) AS mean, if(min(f) < max(f), n * var_pop(f), 0) AS squares,
        sum(sum(f)) OVER ratio / sum(count(*)) OVER ratio AS overall
    FROM {IMPUTED_CELLS} GROUP BY attr_no, attr, label WINDOW ratio AS (PARTITION BY attr_no)
),
tested AS (
    SELECT attr_no, attr,
        if(count(*) = 2, sum(n * pow(mean - overall, 2)) * (sum(n) - 2) / nullif(sum(squares), 0), NULL) AS f_value
    FROM classes GROUP BY attr_no, attr
)
SELECT attr, f_value, row_number() OVER (ORDER BY f_value DESC NULLS LAST, attr_no)::INT AS rank,
    rank <= 10 AND f_value IS NOT NULL AS selected
FROM tested
"""

_VALUES_AS_SCORES = f"""(
    SELECT attr, v AS score, if(v IS NULL, NULL, label) AS label FROM {unpivot_sql(STATEMENTS)}
)"""

AUC_PER_RATIO = f"""
SELECT attr, count(*) FILTER (label = 1) AS n_bankrupt, count(*) FILTER (label = 0) AS n_surviving,
    {AUC} AS auc, greatest(auc, 1 - auc) AS strength
FROM {with_midranks(_VALUES_AS_SCORES, "attr")} GROUP BY attr
"""
