"""Map conditions and codes to labels."""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions count as false."""
    if not rules:
        return F.lit(default)
    (label, condition), *remaining_rules = rules.items()
    cases = reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        remaining_rules,
        F.when(condition, label),
    )
    return cases.otherwise(default)


def map_values(code: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up ``code`` in a small mapping, falling back to ``default``."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, code), F.lit(default))
