"""Vehicle register codes and market study configuration."""

from dataclasses import dataclass
from datetime import date

# Values of im_ri: first registration of a new vehicle, re-registration of a used one.
NEW_VEHICLE_CODE = 10
USED_VEHICLE_CODE = 20

# Passenger and utility vehicles.
MARKETS = ("VP", "VU")

# Label for the overall total series and the "all values" filter option.
FILTER_ALL = "Tous"

BASELINE = "baseline"
SCENARIOS = (BASELINE, "optimiste", "prudent")


@dataclass(frozen=True)
class Study:
    """Date range, brands and model parameters for a market study.

    History runs from ``first_year`` through ``test_year``. Its last two years are held out for validation and
    test, and forecasts cover the first ``horizon`` months of the following year. ``share_trees`` and
    ``daily_trees`` set the number of trees in the boosted models for monthly shares and daily sales, respectively.
    """

    first_year: int = 2019
    test_year: int = 2025
    horizon: int = 6
    focus_brands: tuple[str, ...] = ("VELMORA", "ORVANTE", "ZUKARIS")
    share_trees: int = 500
    daily_trees: int = 400

    def __post_init__(self) -> None:
        if not 1 <= self.horizon <= 12:
            raise ValueError(f"horizon must be 1 to 12 months, not {self.horizon}")
        if self.first_year >= self.validation_year:
            raise ValueError(
                "a study needs at least one training year before its validation and test years"
            )

    @property
    def validation_year(self) -> int:
        return self.test_year - 1

    @property
    def forecast_year(self) -> int:
        return self.test_year + 1

    @property
    def history_years(self) -> range:
        return range(self.first_year, self.forecast_year)

    @property
    def history_start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def validation_start(self) -> date:
        return date(self.validation_year, 1, 1)

    @property
    def test_start(self) -> date:
        return date(self.test_year, 1, 1)

    @property
    def last_history_month(self) -> date:
        return date(self.test_year, 12, 1)

    @property
    def forecast_start(self) -> date:
        return date(self.forecast_year, 1, 1)

    @property
    def last_forecast_month(self) -> date:
        return date(self.forecast_year, self.horizon, 1)


DEFAULT_STUDY = Study()
