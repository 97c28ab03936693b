"""DuckDB SQL equivalent of the z-score standardization in :mod:`.structure`."""

from cellcohort.queries.prediction_sql import FEATURE_MATRIX
from cellcohort.schemas import POPULATIONS

_Z_SCORE_EXPRS = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in POPULATIONS
)

STANDARDIZED_FEATURES = f"""
    SELECT sample, {_Z_SCORE_EXPRS} FROM ({FEATURE_MATRIX})
    WHERE {" + ".join(POPULATIONS)} IS NOT NULL"""
