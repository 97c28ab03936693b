"""DuckDB SQL equivalents of the model input queries in :mod:`.prediction`."""

from cellcohort.queries.shared_sql import (
    ANALYSIS_FILTER,
    COMPARISON_FILTER,
    POPULATION_COLUMNS,
    NON_CONFLICTING_ROWS,
)
from cellcohort.schemas import POPULATIONS

_LABEL_EXPR = "CASE response WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label"
_PERCENTAGE_EXPRS = ", ".join(
    f"{name}::DOUBLE / total * 100 AS {name}" for name in POPULATIONS
)

FEATURE_MATRIX = f"""
    SELECT sample, {_PERCENTAGE_EXPRS}, age, if(sex = 'M', 1, 0) AS is_male, response, {_LABEL_EXPR}
    FROM (SELECT *, nullif(list_sum([{POPULATION_COLUMNS}]), 0) AS total FROM {NON_CONFLICTING_ROWS} WHERE {ANALYSIS_FILTER})"""

BALANCED_WEIGHTS = f"""
    SELECT sample, {_LABEL_EXPR},
           count(*) OVER ()
           / (count(DISTINCT response) OVER () * count(*) OVER (PARTITION BY response)) AS weight
    FROM {NON_CONFLICTING_ROWS} WHERE {COMPARISON_FILTER}"""
