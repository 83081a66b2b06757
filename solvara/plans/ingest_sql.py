"""DuckDB SQL reference queries for ``solvara.plans.ingest``."""

import string

from solvara.plans.shared_sql import (
    ALL_ROWS,
    CELLS,
    LATEST_FILINGS,
    number,
    parse_ratios_sql,
    trim_sql,
)
from solvara.schema import EXTRACT_COLUMNS, RATIOS

_FILE_CTES = f"""
lines AS (
    SELECT *,
        list_transform(string_split(line_text, ','), lambda field: {trim_sql("field")}) AS fields,
        coalesce({trim_sql("line_text")}, '') = '' AS blank,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM extract_lines
),
headers AS (
    SELECT file_name, list_transform(
        if(blank, [], fields),
        lambda field: translate(field, '{string.ascii_uppercase}', '{string.ascii_lowercase}')
    ) AS names
    FROM lines WHERE is_header
),
data_lines AS (FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND NOT blank)
"""

VALIDATED_LINES = f"""(
    WITH {_FILE_CTES}
    SELECT file_name, line_no, line_text,
        fields[list_position(names, 'id')] AS id_text,
        fields[list_position(names, 'class')] AS class_text,
        CASE
            WHEN NOT (list_contains(names, 'id') AND list_contains(names, 'class')) THEN 'header'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(id_text, '[0-9]{{1,18}}') THEN 'id'
            WHEN class_text NOT IN ('0', '1') THEN 'class'
        END AS reason,
        {parse_ratios_sql(f"list_transform({list(RATIOS)}, lambda attr: fields[list_position(names, attr)])")} AS ratios
    FROM data_lines
)"""

HEADER_CHECKS = f"""
WITH {_FILE_CTES},
layouts AS (SELECT *, {list(EXTRACT_COLUMNS)} AS expected FROM headers),
counts AS (
    SELECT file_name, count(*) AS n, count(*) FILTER (len(fields) <> len(names)) AS ragged
    FROM data_lines GROUP BY file_name
)
SELECT file_name,
    len(names)::INT AS n_columns,
    len(list_filter(expected, lambda name: NOT list_contains(names, name)))::INT AS n_absent,
    len(list_filter(names, lambda name: NOT list_contains(expected, name)))::INT AS n_unknown,
    len(list_filter(expected, lambda name, place: list_position(names, name) <> place))::INT AS n_misplaced,
    names = expected AS stackable,
    coalesce(n, 0) AS n_lines,
    coalesce(ragged, 0) AS n_ragged
FROM layouts LEFT JOIN counts USING (file_name)
"""

COLUMN_TYPES = f"""
WITH {_FILE_CTES},
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS cell
    FROM data_lines WHERE len(fields) = len(names)
),
typed AS (
    SELECT file_name, position, column_name, count(cell) AS n_values,
        CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count({number("cell")}) = count(cell) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM header_fields LEFT JOIN cells USING (file_name, position)
    GROUP BY file_name, position, column_name
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS conflict FROM typed
"""

LOADED_ROWS = rf"""
SELECT file_name, TRY_CAST(regexp_extract(file_name, '([0-9])year\.csv$', 1) AS INT) AS year_no,
    TRY_CAST(id_text AS BIGINT) AS id, TRY_CAST(class_text AS INT) AS label, ratios
FROM {VALIDATED_LINES} WHERE reason IS NULL
"""

QUARANTINED_LINES = f"""
SELECT file_name, line_no, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

NUMBERED_ROWS = f"""
SELECT row_number() OVER (ORDER BY year_no, id) - 1 AS row_index, year_no, id, class AS label,
    {CELLS} AS ratios
FROM yearly_ratios
"""

CLEAN_ROWS = f"SELECT year_no, id, label, ratios FROM {ALL_ROWS}"

EXACT_SENTINEL_CLEAN_ROWS = f"""
SELECT year_no, id, label, len(list_filter(ratios, lambda v: v = 0))::INT AS n_zeros_kept, ratios
FROM (
    SELECT year_no, id, class AS label,
        list_transform({CELLS}, lambda c: if(c IN ('0', '?'), NULL, {number("c", "FLOAT")})) AS ratios
    FROM yearly_ratios
)
"""

MERGED_STATEMENTS = f"""
SELECT year_no, id,
    CASE WHEN filing_id IS NULL THEN history.sector_id ELSE filed.sector_id END AS sector_id,
    filing_id, label, coalesce(filed.ratios, history.ratios) AS ratios
FROM (SELECT DISTINCT * FROM {ALL_ROWS}) AS history FULL JOIN {LATEST_FILINGS} AS filed USING (year_no, id)
"""

LABELLED_FILINGS = f"""
SELECT year_no, id, filing_id, outcome_id, class AS label, ratios
FROM {LATEST_FILINGS} JOIN (
    FROM outcomes WHERE class IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY year_no, id ORDER BY reported_at DESC, outcome_id DESC) = 1
) USING (year_no, id)
"""
