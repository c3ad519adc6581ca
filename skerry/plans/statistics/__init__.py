"""Official statistics jobs: municipalities, population, income, prices and GDP."""

from skerry.plans.statistics.codes import (
    centrality_2020,
    change_log_edited,
    code_crosswalk,
    code_snapshots,
    code_successors,
)
from skerry.plans.statistics.demography import (
    age_structure,
    cohort_change_by_centrality,
    population_projection,
)
from skerry.plans.statistics.income import (
    household_income,
    income_cube_wide,
    real_income,
)
from skerry.plans.statistics.national import cpi_monthly, cpi_yearly, gdp_population
from skerry.plans.statistics.panel import municipal_panel
from skerry.plans.statistics.population import (
    population_by_age,
    population_reconciliation,
    stable_region_population,
)
from skerry.plans.statistics.quality import cube_quality_report
from skerry.plans.statistics.quarters import regional_population_quarterly

__all__ = [
    "age_structure",
    "centrality_2020",
    "change_log_edited",
    "code_crosswalk",
    "code_snapshots",
    "code_successors",
    "cohort_change_by_centrality",
    "cpi_monthly",
    "cpi_yearly",
    "cube_quality_report",
    "gdp_population",
    "household_income",
    "income_cube_wide",
    "municipal_panel",
    "population_by_age",
    "population_projection",
    "population_reconciliation",
    "real_income",
    "regional_population_quarterly",
    "stable_region_population",
]
