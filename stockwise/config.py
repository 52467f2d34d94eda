"""Default parameters of the inventory method."""

from __future__ import annotations

from dataclasses import dataclass

# Service factor z for each service level the method names (90, 95 and 99 percent).
SERVICE_LEVELS = (("90%", 1.28), ("95%", 1.65), ("99%", 2.33))


@dataclass(frozen=True)
class PolicyParams:
    """Knobs of the ABC and reorder-point method.

    window_days: length of the trailing sales window; the cutoff is ``as_of - window_days``
        and is inclusive, with no upper bound.
    z: service factor of the safety stock (1.65 is about 95 percent).
    a_pct, b_pct: cumulative revenue shares closing classes A and B.
    default_lead_time: lead time in days used when a part has none recorded.
    """

    window_days: int = 365
    z: float = 1.65
    a_pct: int = 80
    b_pct: int = 95
    default_lead_time: int = 7


DEFAULTS = PolicyParams()
