"""Brazilian geography: state code to region."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five regions and the two-letter codes of their states.
REGION_STATES = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Center-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}


def state_region(col: str | Column) -> Column:
    """Region of an exact two-letter state code; any other text or NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = [(s, r) for r, states in REGION_STATES.items() for s in states]
    lookup = F.create_map(*chain.from_iterable((F.lit(s), F.lit(r)) for s, r in pairs))
    return F.when(c.isNotNull(), F.try_element_at(lookup, c))
