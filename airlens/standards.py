"""Domain settings that operators use as overridable defaults."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

# Pollutants to ingest and report on.
CORE_PARAMETERS = ("pm25", "pm10", "no2", "so2", "co", "o3")

# Maximum plausible daily mean per pollutant. Higher values are treated as sensor faults.
SANITY_CAPS = {
    "pm25": 1000,
    "pm10": 1000,
    "no2": 1000,
    "so2": 2000,
    "co": 30000,
    "o3": 500,
}

# (WHO guideline, national CPCB standard) per pollutant, used to seed a new warehouse.
DEFAULT_LIMITS = {
    "pm25": (15, 60),
    "pm10": (45, 100),
    "no2": (25, 80),
    "so2": (40, 80),
    "co": (4000, 4000),
    "o3": (100, 100),
}
LIMIT_UNIT = "µg/m³"

# Percentage of days on which the national standard may be exceeded, but never on two consecutive days.
ALLOWED_EXCEEDANCE_PERCENT = 2

# Conversion factors from ppb to µg/m³ for each gas, at 25 °C and sea-level pressure.
MICROGRAMS_PER_PPB = {
    "no2": Decimal("1.88"),
    "so2": Decimal("2.62"),
    "co": Decimal("1.145"),
    "o3": Decimal("1.96"),
}

# Inclusive upper bound of each severity tier, as a multiple of the national standard.
SEVERITY_TIERS = {
    "Good": Decimal("0.5"),
    "Satisfactory": Decimal("1"),
    "Moderate": Decimal("1.5"),
    "Poor": Decimal("2"),
    "Very Poor": Decimal("3"),
}
WORST_TIER = "Severe"

# Cities to ingest, and aliases that are then mapped to a canonical city name.
TARGET_CITIES = ("Delhi", "New Delhi", "Mumbai", "Hyderabad", "Bengaluru", "Pune")
CITY_ALIASES = {"New Delhi": "Delhi"}

LOOKBACK_DAYS = 180

# Approximate input bytes per micro-batch when a stream processes a backlog.
MICRO_BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class PullScope:
    """The cities, pollutants and date range (``first_date`` to ``run_date``, inclusive) covered by one pull."""

    run_date: date
    lookback_days: int = LOOKBACK_DAYS
    cities: Sequence[str] = TARGET_CITIES
    parameters: Sequence[str] = CORE_PARAMETERS

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    @property
    def first_date(self) -> date:
        return self.run_date - timedelta(days=self.lookback_days)
