"""Column names and table schemas.

A *statement* is one firm's financial data for one year, keyed by ``(year_no, id)``. It has 64 financial
ratios, delivered as strings, and a class: 1 if the firm went bankrupt, 0 if it did not. Cleaning
renames the class to ``label`` and packs the ratios into a single ``ratios`` array column, which keeps
query plans small however many transformations are applied.
"""

N_RATIOS = 64
RATIOS = tuple(f"attr{attr_no}" for attr_no in range(1, N_RATIOS + 1))
STATEMENT_KEY = ("year_no", "id")

# Net profit, total liabilities, working capital and equity, each divided by total assets.
NAMED_RATIOS = ("attr1", "attr2", "attr3", "attr10")

EXTRACT_COLUMNS = ("id", *RATIOS, "class")

_CELLS = ", ".join(f"{name} STRING" for name in RATIOS)

YEARLY_CSV = f"id BIGINT, {_CELLS}, class INT"

TABLES = {
    "yearly_ratios": f"id BIGINT, year_no INT, sector_id BIGINT, {_CELLS}, class INT",
    "extract_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "filings": (
        "filing_id BIGINT, id BIGINT, year_no INT, sector_id BIGINT, "
        f"filed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, {_CELLS}"
    ),
    "outcomes": "outcome_id BIGINT, id BIGINT, year_no INT, class INT, reported_at TIMESTAMP_NTZ",
    "score_log": (
        "score_id BIGINT, model_name STRING, case_id BIGINT, sector_id BIGINT, "
        "scored_at TIMESTAMP_NTZ, score DOUBLE, label INT"
    ),
    "sectors": "sector_id BIGINT, sector_name STRING",
}
