"""SQL expressions that convert model margins to probabilities, risk scores and credit decisions."""

from riskloom.functions.sql import number

RISK_THRESHOLD = 0.5
DECISION_COLUMNS = ("risk_label", "probability_bad", "risk_score")

# Epsilon for clipping probabilities away from 0 and 1 when computing log loss.
PROBABILITY_CLIP = 2.0**-52


def margin_to_probability(margin: str) -> str:
    """Convert a log-odds margin to a probability of default."""
    return f"1 / (1 + exp(-({margin})))"


PROBABILITY_EXPR = f"{margin_to_probability('margin')} AS probability"


def is_declined(
    probability: str = "probability", threshold: float = RISK_THRESHOLD
) -> str:
    """Build a predicate that is true if the probability is at or above the threshold."""
    return f"({probability} >= {number(threshold)})"


def decision_columns(threshold: float = RISK_THRESHOLD) -> list[str]:
    """Derive the risk label, rounded probability and risk score from ``probability``.

    The probability has four decimal places. The score ranges from 0 to 1000; higher is safer.
    """
    return [
        f"CASE {is_declined(threshold=threshold)} WHEN true THEN 'bad' WHEN false THEN 'good' END"
        " AS risk_label",
        "round(probability, 4) AS probability_bad",
        "int(rint((1 - probability) * 1000)) AS risk_score",
    ]


def log_loss_expr(probability: str) -> str:
    """Build the log loss expression from the predicted probability of the true class."""
    low = number(PROBABILITY_CLIP)
    high = number(1 - PROBABILITY_CLIP)
    return f"(-ln(least(greatest({probability}, {low}), {high})))"
