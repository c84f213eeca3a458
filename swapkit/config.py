"""Business definitions shared by every job.

They are parameters, not literals scattered through queries: one frozen
dataclass holds them and every job takes it (or uses the default).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The five outcomes a swap attempt can have; anything but the first is a failure.
EVENT_TYPES = (
    "swap_completed",
    "failed_no_charged_battery",
    "abandoned_queue",
    "cancelled_by_rider",
    "failed_system_error",
)
COMPLETED = "swap_completed"

# Failure types reported as separate rates by the service KPIs, with their column stems.
FAILURE_TYPE_RATES = (
    ("failed_no_charged_battery", "failed_no_battery"),
    ("abandoned_queue", "abandoned"),
    ("cancelled_by_rider", "cancelled"),
    ("failed_system_error", "system_error"),
)

# The six canonical cities of the network.
CANONICAL_CITIES = ("Bengaluru", "Delhi NCR", "Hyderabad", "Pune", "Mumbai", "Jaipur")

# Spellings of rider home cities (after stripping white space) and the canonical
# city each one stands for.  Matching is exact and case-sensitive.
CITY_VARIANTS = {
    "Bengaluru": ("Bengaluru", "bengaluru", "Bangalore", "BLR"),
    "Delhi NCR": ("Delhi NCR", "New Delhi", "Delhi", "Gurgaon"),
    "Hyderabad": ("Hyderabad", "hyderabad", "Hyd", "HYD"),
    "Pune": ("Pune", "pune", "PUN"),
    "Mumbai": ("Mumbai", "Bombay", "MUM"),
    "Jaipur": ("Jaipur", "jaipur", "JAI"),
}
CITY_MAP = {variant: city for city, variants in CITY_VARIANTS.items() for variant in variants}

# Weather bands of a city-day: (label, upper bound inclusive), ascending; a value
# takes the first band whose bound it does not exceed, the last band (None) the rest.
RAIN_BANDS_MM = (("dry", 0.0), ("light", 10.0), ("moderate", 30.0), ("heavy", None))
TEMP_BANDS_C = (("cool", 20.0), ("mild", 30.0), ("hot", 35.0), ("very_hot", None))

# Words left out of the ticket vocabulary: English and Hindi filler words plus
# words that appear in almost every complaint.
TICKET_STOP_WORDS = (
    "the a an is are was were i my me to of and or in on at for with "
    "hai ka ki ke ho gaya nahi bhi se bohot kam mil raha aaj usual bina bataye "
    "than extra amount this but sab since not"
).split()


@dataclass(frozen=True)
class CleaningRules:
    """Rules that turn raw swap attempts into the cleaned event table."""

    # Device retries: a row at most this many seconds after its predecessor
    # within the same retry key is a retry (inclusive bound).
    retry_window_sec: int = 120
    # Firmware whose station clock ran 5 h 30 min early during a known window.
    clock_bug_firmware: str = "v3.2.0"
    clock_bug_start: dt.datetime = dt.datetime(2025, 3, 10, 0, 0, 0)
    clock_bug_end: dt.datetime = dt.datetime(2025, 4, 14, 23, 59, 59)
    clock_bug_offset_minutes: int = 330
    # Odometer readings outside [km_min, km_max] are outliers.
    km_min: float = 0.0
    km_max: float = 500.0
    # State-of-charge / health readings above this are sensor drift.
    pct_max: float = 100.0
    # Internal test stations carry this id prefix.
    test_station_prefix: str = "STN-TST"
    # Granularity of the time slices that split one retry key across tasks.
    retry_slice: str = "day"


@dataclass(frozen=True)
class Economics:
    """Unit-economics constants of the contribution margin."""

    # A battery pack is written off over this many swaps.
    battery_life_swaps: float = 1500.0


@dataclass(frozen=True)
class Settings:
    """All locked definitions in one place."""

    cleaning: CleaningRules = field(default_factory=CleaningRules)
    economics: Economics = field(default_factory=Economics)
    retention_window_days: int = 30
    as_of_date: dt.date = dt.date(2025, 7, 1)
    pilot_cities: tuple[str, ...] = ("Bengaluru", "Pune")
    pilot_start: dt.datetime = dt.datetime(2024, 10, 1)
    placebo_start: dt.datetime = dt.datetime(2024, 6, 1)


DEFAULT = Settings()
