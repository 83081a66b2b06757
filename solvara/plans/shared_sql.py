"""DuckDB SQL fragments shared by the ``*_sql`` modules, which define reference queries for the tests."""

from solvara.schema import RATIOS

CELLS = f"[{', '.join(RATIOS)}]"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"


def number(expr: str, dtype: str = "DOUBLE") -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, yielding null if it is not one."""
    value = f"TRY_CAST({trim_sql(expr)} AS {dtype})"
    is_decimal = rf"regexp_full_match({trim_sql(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_ratios_sql(list_expr: str = CELLS) -> str:
    """Return SQL that parses a list of strings as ratios, converting zeros and unparseable values to null."""
    return f"list_transform({list_expr}, lambda cell: nullif({number('cell')}, 0))"


def unpivot_sql(relation: str) -> str:
    """Return SQL that unpivots ``relation`` to one row per ratio, with number ``attr_no``, name ``attr`` and value ``v``."""
    return f"""(
    SELECT *, 'attr' || attr_no AS attr
    FROM (SELECT * EXCLUDE (ratios), unnest(ratios) AS v, unnest(range(1, 65))::INT AS attr_no FROM {relation})
)"""


ALL_ROWS = f"(SELECT year_no, id, sector_id, class AS label, {parse_ratios_sql()} AS ratios FROM yearly_ratios)"
LABELLED_ROWS = f"(FROM {ALL_ROWS} WHERE label IN (0, 1))"
STATEMENTS = f"(SELECT DISTINCT * FROM {LABELLED_ROWS})"

FILINGS = f"""(
    SELECT DISTINCT filing_id, year_no, id, sector_id, filed_at, received_at, {parse_ratios_sql()} AS ratios
    FROM filings
)"""

LATEST_FILINGS = f"""(
    SELECT *, count(*) OVER (PARTITION BY year_no, id) AS n_filings FROM {FILINGS}
    QUALIFY row_number() OVER (PARTITION BY year_no, id ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1
)"""

VALID_SCORES = "(FROM score_log WHERE model_name IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1)"
LABELLED_SCORES = f"(SELECT *, (score > 0.5)::INT AS prediction FROM {VALID_SCORES} WHERE label IN (0, 1))"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""

PRECISION_AND_RECALL = (
    "tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall"
)
