"""Convert agreement levels into match probabilities."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Weights:
    """Log-odds weights for one class of pairs relative to non-matches.

    The log odds are the sum of the `prior`, each field's weight in `fields` for its agreement level,
    and each rarity multiplied by its coefficient in `rarities`.
    """

    prior: float
    fields: list[list[float]]
    rarities: list[float]

    def log_odds(self) -> str:
        """Return SQL for the log odds of a row with `levels` and `rarities` columns."""
        terms = [f"double({self.prior})"]
        for i, weights in enumerate(self.fields):
            terms.append(
                f"array({', '.join(f'double({weight})' for weight in weights)})[levels[{i}]]"
            )
        terms += (
            f"double({weight}) * rarities[{i}]"
            for i, weight in enumerate(self.rarities)
        )
        return f"({' + '.join(terms)})"


def match_probability(match: Weights, *other_classes: Weights) -> Column:
    """Return the probability that a compared pair is a match rather than a non-match or one of `other_classes`."""
    relative_odds = (
        f"exp({log_odds} - {match.log_odds()})"
        for log_odds in ("0", *(weights.log_odds() for weights in other_classes))
    )
    return expr(f"1 / (1 + {' + '.join(relative_odds)})")
