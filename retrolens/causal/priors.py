"""Prior knowledge that constrains the edges of a causal graph."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

DRUG_PREFIX = "exposure_"
CONDITION_PREFIX = "condition_"


class VariableSelector(NamedTuple):
    """Matches variable names against ``text``, either exactly or by prefix if ``is_prefix`` is set."""

    text: str
    is_prefix: bool = False

    def include(self, name):
        """Return whether ``name`` matches, as a bool for a string or as a boolean Column for a Column."""
        return name.startswith(self.text) if self.is_prefix else name == self.text


ALL_VARIABLES = VariableSelector("", is_prefix=True)
DRUG_VARIABLES = VariableSelector(DRUG_PREFIX, is_prefix=True)
CONDITION_VARIABLES = VariableSelector(CONDITION_PREFIX, is_prefix=True)


@dataclass(frozen=True)
class PriorKnowledge:
    """Forbidden edges, expressed as pairs of source and target selectors."""

    forbidden: tuple[tuple[VariableSelector, VariableSelector], ...] = ()

    @classmethod
    def minimal(cls, outcome: str, age: str = "age_at_outcome") -> PriorKnowledge:
        """Build a prior that forbids edges into age and edges out of the outcome."""
        return cls(
            (
                (ALL_VARIABLES, VariableSelector(age)),
                (VariableSelector(outcome), ALL_VARIABLES),
            )
        )

    @classmethod
    def tiered(
        cls,
        outcome: str,
        age: str = "age_at_outcome",
        outcome_comes_last: bool = True,
        drugs_follow_conditions: bool = True,
    ) -> PriorKnowledge:
        """Build a prior in which age is exogenous, conditions precede drugs, and both precede the outcome."""
        rules = [(ALL_VARIABLES, VariableSelector(age))]
        if outcome_comes_last:
            rules += [
                (VariableSelector(outcome), CONDITION_VARIABLES),
                (VariableSelector(outcome), DRUG_VARIABLES),
            ]
        if drugs_follow_conditions:
            rules.append((DRUG_VARIABLES, CONDITION_VARIABLES))
        return cls(tuple(rules))

    def forbids(self, source: str, target: str) -> bool:
        """Return whether the edge from ``source`` to ``target`` is forbidden."""
        return any(
            sources.include(source) and targets.include(target)
            for sources, targets in self.forbidden
        )

    def forbids_edge(self) -> Column:
        """Return ``forbids`` as a Column expression over ``source_feature`` and ``target_feature``."""
        is_forbidden = lit(False)
        for sources, targets in self.forbidden:
            is_forbidden |= sources.include(col("source_feature")) & targets.include(
                col("target_feature")
            )
        return is_forbidden
