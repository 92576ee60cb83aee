"""Business thresholds of authorisation and rescoring, in one place.

The defaults are the issuer's published rules:

* rule 1 exempts exactly the transaction types ``refund`` and ``cancellation``
  from the negative-amount check (case and blanks matter);
* rule 2 declines when the absolute amount is at least half the limit;
* rule 3 declines when the merchant and home ZIPs start with different digits;
* rule 4 declines when the running balance plus the amount exceeds the limit.

Rescoring maps credit usage (percent of limit) to a score change through
inclusive upper bounds, and a falling score cuts every card limit of the
customer by a factor, rounded to a multiple of 100 with ties to even.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Transaction types exempt from the negative-amount rule, matched exactly.
    exempt_types: tuple[str, ...] = ("refund", "cancellation")
    # Rule 2 declines when |amount| is at least this share of the limit, given as
    # (numerator, denominator).
    large_amount_share: tuple[int, int] = (1, 2)
    # Rule 3 compares the merchant's region with the cardholder's.
    compare_locations: bool = True
    # Usage bands: (inclusive upper bound in percent, score change); usage
    # below zero gives 0 and usage above the last bound gives above_bands.
    usage_bands: tuple[tuple[int, int], ...] = (
        (10, 15),
        (20, 10),
        (30, 5),
        (50, -5),
        (70, -15),
    )
    above_bands: int = -25
    negative_usage_change: int = 0
    # Limit cuts: (score change at or below, factor); any other fall uses
    # default_cut_factor.  Results are rounded to limit_rounding_digits.
    cut_factors: tuple[tuple[int, Decimal], ...] = field(
        default_factory=lambda: ((-20, Decimal("0.85")), (-10, Decimal("0.90")))
    )
    default_cut_factor: Decimal = Decimal("0.95")
    limit_rounding_digits: int = -2


DEFAULT_POLICY = Policy()

# Decline reasons, in the order the rules are applied.
NEGATIVE_AMOUNT = "negative_amount"
LARGE_AMOUNT = "large_amount"
FAR_LOCATION = "far_location"
OVER_LIMIT = "over_limit"
DECLINE_REASONS = (NEGATIVE_AMOUNT, LARGE_AMOUNT, FAR_LOCATION, OVER_LIMIT)

PENDING = "pending"
DECLINED = "declined"
APPROVED = "approved"
