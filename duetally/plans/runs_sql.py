"""DuckDB SQL equivalent of a run summary row."""


def summary_line(stage: str, query: str, amount: str, accepted: str = "true") -> str:
    """Build a query for a stage's accepted and rejected row counts and total accepted amount."""
    return f"""
SELECT '{stage}' AS stage, count(*) FILTER ({accepted}) AS rows_out,
    count(*) FILTER (NOT ({accepted})) AS rows_rejected,
    coalesce(sum({amount}) FILTER ({accepted}), 0)::DECIMAL(38, 2) AS total
FROM ({query})
"""
