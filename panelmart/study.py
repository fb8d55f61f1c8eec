"""Study definitions: indicators, year ranges and column names."""

from collections.abc import Iterable

# Short name to publisher's name for the six study indicators, in ascending order of publisher's name.
STUDY = {
    "life_female": "Life expectancy at birth, female (years)",
    "life_male": "Life expectancy at birth, male (years)",
    "life_total": "Life expectancy at birth, total (years)",
    "mortality_female": "Mortality rate, adult, female (per 1,000 female adults)",
    "mortality_male": "Mortality rate, adult, male (per 1,000 male adults)",
    "infant_deaths": "Number of infant deaths",
}
STUDY_INDICATORS = tuple(STUDY.values())
LIFE_TOTAL = STUDY["life_total"]
INFANT_DEATHS = STUDY["infant_deaths"]

# Rates are comparable across countries of any size; absolute death counts are not.
RATES = {
    short_name: name for short_name, name in STUDY.items() if name != INFANT_DEATHS
}

POPULATION = "Resident population (people)"
LIVING_CONDITIONS = "Living conditions"
LOW_LIFE_EXPECTANCY = 70

PANEL_YEARS = range(2000, 2025)
TRUSTED_YEARS = range(2013, 2024)
# The last trusted year is stored but excluded from averages.
DECADE = TRUSTED_YEARS[:-1]

# Column names in the source files and in the trusted and refined zones.
COUNTRY_HEADER = "Country Name"
INDICATOR_HEADER = "Indicator Name"
COUNTRY_KEY = "Country"
MEASURE_PREFIX = "Avg "

# The downloaded archive, the panel files inside it and the route that serves one measure.
ARCHIVE_PATH = "data.zip"
PANEL_SUFFIX = "/panel.csv"
MEASURE_ROUTE = "/all-countries-data-column"

UNKNOWN = "(unknown)"

# Key columns that identify a series, or a single cell within one.
NAME_KEYS = ("country_name", "indicator_name")
AREA_KEYS = ("country_code", "indicator_name")
CODE_KEYS = ("country_code", "indicator_code")
CELL_KEYS = (*CODE_KEYS, "obs_year")


def year_column(year: int) -> str:
    """Return the panel column name for a year."""
    return f"y{year}"


def year_columns(years: Iterable[int] = PANEL_YEARS) -> list[str]:
    """Return the panel column names for the given years."""
    return [year_column(year) for year in years]


def measure_name(indicator: str) -> str:
    """Return the refined zone column name for an indicator."""
    return MEASURE_PREFIX + indicator
