"""Per-run reporting parameters and their current defaults."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

REPORTING_TIME = datetime(2026, 8, 1)

# Load-time boundaries between consecutive batches of source data.
LOAD_CUTOFFS = (date(2026, 9, 1), date(2026, 10, 1))

# Load times at which the SAR-value fact table was published.
PUBLICATION_CUTOFFS = (date(2026, 8, 1),)

# Models are trained on data before this date and score data from this date onwards.
TRAINING_CUTOFF = date(2026, 1, 1)


@dataclass(frozen=True)
class Sample:
    """Settings for sampling one in ``buckets`` of the scopes that have an event in ``[start, end)``."""

    start: date = date(2026, 9, 1)
    end: date = date(2026, 10, 1)
    buckets: int = 64

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError(f"a sample needs at least one bucket, not {self.buckets}")


@dataclass(frozen=True)
class MaturePeriod:
    """The period from ``start`` whose payments have had ``maturity_days`` to be labelled by ``as_of``."""

    start: date = date(2025, 1, 1)
    as_of: date = date(2026, 8, 1)
    maturity_days: int = 90

    @property
    def cutoff(self) -> date:
        """The first day whose payments are not yet mature."""
        return self.as_of - timedelta(days=self.maturity_days)
