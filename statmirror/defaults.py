"""Publisher conventions and default report parameters."""

from typing import NamedTuple

BASE_URL = "https://files.tallyhouse.example/pub/time.series/"

# File suffixes for a dataset's recent years, full history (two naming variants) and series titles.
CURRENT_SUFFIX = ".data.0.Current"
HISTORY_SUFFIX = ".data.1.History"
ALL_DATA_SUFFIX = ".data.1.AllData"
CATALOG_SUFFIX = ".catalog.tsv"


class FileSuffixes(NamedTuple):
    """Key suffixes of a dataset's files. The part before the suffix is the dataset name."""

    current: tuple[str, ...] = (CURRENT_SUFFIX,)
    history: tuple[str, ...] = (HISTORY_SUFFIX,)
    catalog: str = CATALOG_SUFFIX


DEFAULT_SUFFIXES = FileSuffixes()
ALL_SUFFIXES = FileSuffixes(history=(HISTORY_SUFFIX, ALL_DATA_SUFFIX))

# Period codes. The annual period holds the yearly average and is not a fifth quarter.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
FIRST_QUARTER = QUARTERS[0]
ANNUAL_PERIOD = "Q05"
PERIODS = (*QUARTERS, ANNUAL_PERIOD)

HEADLINE_DIR = "pr"
HEADLINE_SERIES = "PRS30006032"
NATIONAL_ENDPOINT = "api_data"

# The population report selects six records by position, which are expected to match these six
# years. Both ranges are inclusive.
REPORT_POSITIONS = (2, 7)
REPORT_YEARS = (2013, 2018)
